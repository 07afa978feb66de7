"""Removal of passages that repeat across documents, by content-defined chunks.

A rolling hash over the last 16 bytes decides where a text is cut, so equal passages are cut
alike wherever they stand, and words inserted before them move no later cut. Chunks are whole
words, about four of them. What is compared are windows of neighbouring chunks that are long
enough to be a passage and no mere phrase. Each distinct window belongs to the first place that
has it and is removed elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.near_duplicates import WITH_FIRST, stored_rows, with_first
from contrail.llm.text_arrays import WHITE_SPACE, TextGroup, byte_codes, span_hashes, text_groups
from contrail.operators.enrich import small_side
from contrail.operators.graph import Steps


def chunk_starts(group: TextGroup, bits: int = 2) -> np.ndarray:
    """Byte positions where chunks begin, all text starts included.

    The gear hash shifts left by one with each byte and adds that byte's code; after 16 bytes a
    code has left its 16-bit state. A chunk begins where a word does if the state before it has
    its top ``bits`` clear, and never in the first 16 bytes of a text. Scripts without spaces may
    be cut before any character of three or more bytes, at a quarter of that rate.
    """
    data, bounds = group.data, group.bounds
    if not len(data):
        return np.zeros(0, np.int64)
    state = (byte_codes(False) >> np.uint64(48)).astype(np.uint16)[data]
    for reach in (1, 2, 4, 8):
        older = state[:-reach] << np.uint16(reach)
        state[reach:] += older
    space = np.zeros(256, bool)
    space[list(WHITE_SPACE)] = True
    blank = space[data]
    before = state[:-1]
    cut = blank[:-1] & ~blank[1:] & (before < (1 << (16 - bits)))
    cut |= (data[1:] >= 0xE0) & (before < (1 << (14 - bits)))
    found = np.flatnonzero(cut) + 1
    found = found[found - bounds[np.searchsorted(bounds, found, "right") - 1] >= 16]
    return np.union1d(found, bounds[:-1][bounds[:-1] < bounds[1:]])


def _windows(docs: DataFrame, text: str, min_bytes: int) -> DataFrame:
    """(row_id, start, length, digest, again) of windows of whole chunks; positions in bytes.

    From each chunk's start and to each chunk's end, the shortest window of at least ``min_bytes``
    is taken. Those that lie in a run of chunks of that length cover all of it. ``again`` tells
    whether the window's first place in the same text ends before this one begins.
    """

    def cut(batches):
        for batch in batches:
            rows = batch.column("row_id").to_numpy()
            for group in text_groups(batch.column(text)):
                starts = chunk_starts(group)
                ends = np.append(starts[1:], len(group.data)).astype(np.int64)[:len(starts)]
                of = np.searchsorted(group.bounds, starts, "right") - 1
                last = np.searchsorted(ends, starts + min_bytes)
                first = np.searchsorted(starts, ends - min_bytes, "right") - 1
                onward = np.flatnonzero(starts + min_bytes <= group.bounds[of + 1])
                back = np.flatnonzero(ends - min_bytes >= group.bounds[of])
                back = back[last[first[back]] != back]  # the others are there already
                starts, ends, of = (np.append(starts[onward], starts[first[back]]),
                                    np.append(ends[last[onward]], ends[back]),
                                    np.append(of[onward], of[back]))
                digests = span_hashes(group.data, starts, ends)
                order = np.lexsort((starts, digests))
                new = np.ones(len(order), bool)
                new[1:] = ((digests[order[1:]] != digests[order[:-1]])
                           | (of[order[1:]] != of[order[:-1]]))
                again = np.zeros(len(order), bool)
                again[order] = starts[order] >= ends[order[new]][np.cumsum(new) - 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[group.first + of]),
                     pa.array((starts - group.bounds[of]).astype(np.int64)),
                     pa.array((ends - starts).astype(np.int32)),
                     pa.array(digests.view(np.int64)), pa.array(again)],
                    ["row_id", "start", "length", "digest", "again"])

    return docs.select("row_id", text).mapInArrow(
        cut, "row_id bigint, start bigint, length int, digest bigint, again boolean")


def repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                      min_bytes: int = 100) -> DataFrame:
    """Passages to remove: one row per row of ``docs`` that has any, as
    (row_id, key, passages: array of (start, end) in bytes, repeated_bytes).

    A passage is a run of chunks of at least ``min_bytes`` that an earlier place has whole, in the
    order of rows and then of positions, also within one text if the two don't overlap.
    Neighbouring and overlapping passages join into one. Shorter texts have none. Equal rows
    repeat each other, so all but the first are removed whole.
    """
    steps = Steps(docs.sparkSession, "passages")
    return _repeats(stored_rows(docs.select(F.col(key), F.col(text)), steps), steps, key, text,
                    min_bytes)


def _repeats(docs: DataFrame, steps: Steps, key: str, text: str, min_bytes: int) -> DataFrame:
    """The result of repeated_passages for stored rows (row_id, key, text)."""
    rows = docs.select("row_id", key)
    windows = _windows(docs, text, min_bytes)
    # Windows cross the network once, in the order of places, so each one's first place comes first.
    places = windows.select("digest", "row_id", F.expr(
        "shiftleft(start, 32) | shiftleft(CAST(length AS BIGINT), 1) | CAST(again AS BIGINT)")
        .alias("facts"))
    repeats = (places.repartition("digest").sortWithinPartitions("digest", "row_id", "facts")
               .mapInArrow(with_first, WITH_FIRST).filter("row <> first_row OR facts & 1 = 1")
               .groupBy(F.col("row").alias("row_id"))
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.expr("shiftright(facts, 32)").alias("start"),
                   F.expr(f"shiftright(facts, 1) & {(1 << 31) - 1}L").alias("length")))).alias("at")))

    def join_runs(batches):
        for batch in batches:
            rows, spans = [], []
            for row, at in zip(batch.column(0).to_pylist(), batch.column(1)):
                start = at.values.field(0).to_numpy()
                end = np.maximum.accumulate(start + at.values.field(1).to_numpy())
                new = np.append(True, start[1:] > end[:-1])
                rows.append(row)
                spans.append([{"start": int(a), "end": int(b)}
                              for a, b in zip(start[new], end[np.append(new[1:], True)])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(spans, pa.list_(pa.struct(
                    [("start", pa.int64()), ("end", pa.int64())])))], ["row_id", "passages"])

    found = repeats.mapInArrow(
        join_runs, "row_id bigint, passages array<struct<start: bigint, end: bigint>>")
    size = F.aggregate("passages", F.lit(0).cast("long"),
                       lambda s, p: s + p["end"] - p["start"])
    return (rows.join(small_side(steps.materialize(found)), "row_id")
            .select("row_id", key, "passages", size.alias("repeated_bytes")))


def remove_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                             min_bytes: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts; a document of which only white
    space is left goes. Other columns stay as they are. Options: see repeated_passages."""
    steps = Steps(docs.sparkSession, "passages")
    stored = stored_rows(docs, steps, "__row")
    found = _repeats(stored.select(F.col("__row").alias("row_id"), key, text), steps, key, text,
                     min_bytes).select(F.col("row_id").alias("__row"), F.col("passages").alias("__cut"))
    names = docs.columns
    joined = stored.join(small_side(steps.materialize(found)), "__row", "left").drop("__row")
    schema = T.StructType([docs.schema[c] for c in names])

    def cut(batches):
        for batch in batches:
            texts, keep = [], []
            for body, spans in zip(batch.column(text), batch.column("__cut")):
                if not spans.is_valid:
                    texts.append(body.as_py())
                    keep.append(True)
                    continue
                raw, parts, at = body.as_py().encode(), [], 0
                for span in spans.as_py():
                    parts.append(raw[at:span["start"]])
                    at = span["end"]
                left = b"".join([*parts, raw[at:]])
                texts.append(left.decode())
                keep.append(bool(left.strip()))
            columns = [pa.array(texts, batch.column(text).type) if c == text else batch.column(c)
                       for c in names]
            out = pa.RecordBatch.from_arrays(columns, names)
            yield out.filter(pa.array(keep, pa.bool_()))

    return joined.mapInArrow(cut, schema)
