"""Leaving out repeated rows of a Parquet table without moving whole rows.

Only a digest and the place of each row are shuffled. They tell which row of each kind comes first,
and one bit per row tells the tasks that read the table again which rows to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import row_digest
from contrail.operators.enrich import small_side
from contrail.workspace import fresh_dir

# Bits in one value of Spark's bitmap functions.
_BITS = 32768


def _placed(table: DataFrame, *columns) -> DataFrame:
    """``columns`` of a Parquet table with each row's file, range of ``_BITS`` rows and place there."""
    row = F.col("_metadata.row_index")
    return table.select(*columns, F.xxhash64("_metadata.file_path").alias("__file"),
                        F.floor(row / _BITS).alias("__range"), (row % _BITS).alias("__bit"))


def first_rows(spark: SparkSession, table: DataFrame) -> DataFrame:
    """(__file, __range, __first): a bitmap of the rows that equal no earlier row of ``table``."""
    digest = row_digest(table.columns)
    place = ["__file", "__range", "__bit"]
    rows = _placed(table, *[c.alias(name) for name, c in digest.items()])
    firsts = rows.groupBy(*digest).agg(F.min(F.struct(*place)).alias("place")).select("place.*")
    stored = fresh_dir(spark, "first-rows")
    (firsts.repartition("__file", "__range").groupBy("__file", "__range")
     .agg(F.bitmap_construct_agg("__bit").alias("__first")).write.parquet(stored))
    return spark.read.parquet(stored)


def with_first_mark(spark: SparkSession, table: DataFrame) -> DataFrame:
    """A Parquet ``table``, as read, with ``__is_first``: false for rows that equal an earlier one.

    Equal means equal in all columns, null equal to null. The bitmaps are broadcast up to about two
    billion rows; beyond that the table is shuffled to meet them.
    """
    firsts = small_side(first_rows(spark, table))
    byte = F.conv(F.hex(F.substring("__first", F.floor(F.col("__bit") / 8).cast("int") + 1, 1)), 16, 10)
    is_first = F.getbit(byte.cast("int"), (F.col("__bit") % 8).cast("int")) == 1
    return (_placed(table, "*").join(firsts, ["__file", "__range"], "left")
            .select(*table.columns, F.coalesce(is_first, F.lit(False)).alias("__is_first")))
