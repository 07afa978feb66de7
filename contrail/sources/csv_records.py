"""Records of CSV files whose quoted fields span lines, read by many tasks.

A line break ends a record unless an odd number of quotes stands before it in the file. Each task
reads a block of a file without knowing how many quotes stand before the block, so it counts the
records for both cases. A running sum over the blocks, one row each, then tells which case holds
and how many records came before. Only the lines of records that span lines are shuffled.

This needs standard quoting: quotes around whole fields, and doubled within them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.workspace import fresh_dir

_BLOCK = ["file", "block"]
_LINES = ("file string, block bigint, line bigint, value string, quotes int, "
          "inside boolean, outer bigint, inner bigint")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        "value", quotes.alias("quotes"))


def has_broken_records(spark: SparkSession, path: str) -> bool:
    """Whether any record spans lines: if none does, every line has an even number of quotes."""
    odd = F.max(F.col("quotes") % 2 == 1).alias("odd")
    return bool(_lines(spark, path).agg(odd).first()["odd"])


def _count_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each block and say, as if the block began outside quotes, whether each
    line begins ``inside`` them. ``outer`` and ``inner`` count the lines so far that do not and do."""
    block, line, quotes, inner = None, 0, 0, 0
    for batch in batches:
        starts = batch.column(1).to_numpy()
        files = batch.column(0).dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0)) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
            if low == high:
                continue
            part = batch.slice(low, high - low)
            here = part.column(0)[0].as_py(), part.column(1)[0].as_py()
            if here != block:
                block, line, quotes, inner = here, 0, 0, 0
            found = part.column(3).to_numpy().astype(np.int64)
            total = quotes + np.cumsum(found)
            inside = (total - found) % 2 == 1
            numbers = line + np.arange(1, len(found) + 1)
            inners = inner + np.cumsum(inside)
            line, quotes, inner = int(numbers[-1]), int(total[-1]), int(inners[-1])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(numbers), part.column(2), part.column(3),
                 pa.array(inside), pa.array(numbers - inners), pa.array(inners)],
                names=["file", "block", "line", "value", "quotes", "inside", "outer", "inner"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, number, value): each record's text, numbered from 1 in its file, line breaks kept.

    The lines are stored once in the work folder, as a later scan may cut files into other blocks.
    A file that ends within quotes raises ``ValueError``.
    """
    from contrail.operators.enrich import small_side

    stored = fresh_dir(spark, "csv-lines")
    _lines(spark, path).mapInArrow(_count_in_blocks, _LINES).write.parquet(stored)
    lines = spark.read.schema(_LINES).parquet(stored)

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy(*_BLOCK)
              .agg(F.sum("quotes").alias("quotes"), F.max("outer").alias("outer"),
                   F.max("inner").alias("inner"))
              .withColumn("flipped", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1))
    begun = F.when(F.col("flipped"), F.col("inner")).otherwise(F.col("outer"))
    summary = fresh_dir(spark, "csv-blocks")
    (blocks.withColumn("before", F.coalesce(F.sum(begun).over(earlier), F.lit(0)))
     .select(*_BLOCK, "flipped", "before", F.col("quotes").alias("block_quotes"))
     .write.parquet(summary))
    blocks = spark.read.parquet(summary)
    open_end = (blocks.groupBy("file").agg(F.sum("block_quotes").alias("n"))
                .filter(F.col("n") % 2 == 1).first())
    if open_end:
        raise ValueError(f"{open_end['file']} ends within quotes; if quotes also stand within "
                         "unquoted fields, say with multi_line whether fields span lines")

    placed = (lines.join(small_side(blocks.drop("block_quotes")), _BLOCK)
              .withColumn("number", F.col("before") + begun))
    whole = (F.col("inside") == F.col("flipped")) & (F.col("quotes") % 2 == 0)
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = (placed.filter(~whole).groupBy("file", "number")
              .agg(F.array_join(pieces["value"], "\n").alias("value")))
    return (placed.filter(whole).select("file", "number", "value").unionByName(joined)
            .withColumn("value", F.regexp_replace("value", "\r$", "")))
