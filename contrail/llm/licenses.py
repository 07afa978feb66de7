"""License notices in documents, by voting on diagonals.

Every run of k words of every document is joined with the places where the same k words stand in
a template. A hit at word i of the document and word j of the template votes for the diagonal
i - j. Words inserted or left out move later votes to a neighbouring diagonal, so neighbours are
merged; the span they cover is a notice if enough of the template's words are in it.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.near_duplicates import with_row_id
from contrail.llm.text_arrays import rolling, text_groups, words

#: Names by which texts refer to a license; each must stand word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Standard notices; enough of their words must stand in about their order.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files, to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software""",
    "apache": """Unless required by applicable law or agreed to in writing, software distributed
        under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
        ANY KIND, either express or implied""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International
        License""",
}

#: Lines that name a license with its version. One word tells versions apart, so all must be there.
REFERENCES = {
    "apache license version 2.0": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license version 2.1": "lgpl-2.1",
    "gnu lesser general public license version 3": "lgpl-3.0",
    "gnu affero general public license version 3": "agpl-3.0",
    "mozilla public license version 2.0": "mpl-2.0",
    "eclipse public license version 2.0": "epl-2.0",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
} | {f"cc {terms.replace('-', ' ')} {version}": f"cc-{terms}-{version}"
     for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
     for version in ("2.0", "2.5", "3.0", "4.0")}

SHORT, LONG = 2, 4  # words in a run, for phrases and for longer templates
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def _runs(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Each text's rolling k-word hashes, in order."""
    out = []
    for group in text_groups(texts):
        found, bounds = rolling(words(group, separators=_SEPARATORS), k)
        out += [found[a:b] for a, b in zip(bounds, bounds[1:])]
    return out


def template_places(spark: SparkSession, phrases: Mapping[str, str], references: Mapping[str, str],
                    notices: Mapping[str, str], min_part: float) -> DataFrame:
    """(run, template, label, exact, need, runs, at): where each run of words stands in a template,
    and the part of its runs that a text must have."""
    templates = [(SHORT, True, 1.0, label, text) for text, label in phrases.items()]
    templates += [(LONG, False, 1.0, label, text) for text, label in references.items()]
    templates += [(LONG, False, min_part, label, text) for label, text in notices.items()]
    rows = []
    for number, (k, exact, need, label, text) in enumerate(templates):
        runs = _runs(pa.array([text]), k)[0].view(np.int64).tolist()
        if not runs:
            raise ValueError(f"template {text!r} has fewer than {k} words")
        rows += [(run, number, label, exact, need, len(runs), i) for i, run in enumerate(runs)]
    return spark.createDataFrame(rows, "run bigint, template int, label string, exact boolean,"
                                       " need double, runs int, at int")


def _document_runs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(row_id, key, n_words, runs): the short runs of every text, then its long ones."""
    schema = T.StructType([docs.schema["row_id"], docs.schema[key]]) \
        .add("n_words", T.LongType()).add("runs", T.ArrayType(T.LongType()))

    def hash_runs(batches):
        for batch in batches:
            for group in text_groups(batch.column(text)):
                found = words(group, separators=_SEPARATORS)
                parts, bounds = zip(*(rolling(found, k) for k in (SHORT, LONG)))
                both = [runs[b[i]:b[i + 1]] for i in range(len(found.bounds) - 1)
                        for runs, b in zip(parts, bounds)]
                rows = batch.slice(group.first, len(found.bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row_id"), rows.column(key), pa.array(np.diff(found.bounds)),
                     pa.ListArray.from_arrays(pa.array(sum(bounds).astype(np.int32)),
                                              pa.array(np.concatenate(both).view(np.int64)))],
                    names=schema.names)

    return docs.select("row_id", key, text).mapInArrow(hash_runs, schema)


def find_licenses(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                  phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  references: Mapping[str, str] = REFERENCES, slack: int = 3,
                  min_part: float = 0.6) -> DataFrame:
    """One row per document: (row_id, key, n_words, places).

    ``places`` holds (start, end, label, exact, part), sorted, for each phrase (exact, part 1),
    reference and notice found; start and end count words from 0, and ``part`` is the share of the
    template's word runs that its span has. ``phrases`` and ``references`` map a text to its label,
    ``notices`` a label to its text. Diagonals up to ``slack`` words apart belong to one span; a
    notice counts from ``min_part`` on, a reference if all of it is there. Words are runs of ASCII
    letters and digits and of all characters beyond ASCII; A-Z count as a-z. An empty or null text
    has no words and no places; equal rows each get their own. ``docs`` must be read from files (see
    near_duplicates.with_row_id).
    """
    # The templates are an argument of this job and don't grow with the documents.
    templates = F.broadcast(template_places(docs.sparkSession, phrases, references, notices,
                                            min_part))
    rows = _document_runs(with_row_id(docs.select(F.col(key), F.col(text))), key, text)
    short = F.greatest(F.col("n_words") - SHORT + 1, F.lit(0))
    hits = (rows.select("row_id", key, "n_words", F.posexplode_outer("runs").alias("i", "run"))
            .join(templates, "run", "left")
            # A document's first run stays even without a hit and stands for the document.
            .filter("template IS NOT NULL OR i IS NULL OR i = 0")
            .withColumn("i", F.col("i") - F.when(F.col("exact"), 0).otherwise(short)))
    votes = (hits.groupBy("row_id", key, "n_words", "template", "label", "exact", "need", "runs",
                          (F.col("i") - F.col("at")).alias("diagonal"))
             .agg(F.count("at").alias("votes"), F.min("i").alias("low"), F.max("i").alias("high")))
    line = Window.partitionBy("row_id", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(line)
    spans = (votes.withColumn("new", F.when(F.col("exact") | (step > slack), 1).otherwise(0))
             .withColumn("span", F.sum("new").over(line))
             .groupBy("row_id", key, "n_words", "template", "label", "exact", "need", "runs", "span")
             .agg(F.sum("votes").alias("votes"), F.min("low").alias("start"),
                  F.max("high").alias("high")))
    part = F.least(F.col("votes") / F.col("runs"), F.lit(1.0))
    width = F.when(F.col("exact"), SHORT).otherwise(LONG)
    whole = F.when(F.col("exact"), part == 1.0).otherwise(
        (part >= F.col("need")) & (F.col("high") - F.col("start") < 2 * F.col("runs")))
    place = F.struct("start", (F.col("high") + width).alias("end"), "label", "exact",
                     part.alias("part"))
    return (spans.groupBy("row_id", key, "n_words")
            .agg(F.sort_array(F.collect_list(F.when(whole, place))).alias("places")))
