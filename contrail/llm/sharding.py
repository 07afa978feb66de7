"""Stable shards by rendezvous hashing.

Every shard draws a number from the record's key and its own number; the shard with the best
draw, stretched by its weight, gets the record. A record's shard thus depends on its key and the
list of shards alone. A shard added at the end takes records only into itself, about its share
of them, and one removed from the end gives up only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.workspace import fresh_dir


def _draw(key: Column, shard: int, weight: float) -> Column:
    """The shard's bid for a key: -weight / ln(u), with u even between 0 and 1."""
    bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
    return F.lit(-float(weight)) / F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53)))


def rendezvous_shards(key: Column, weights: Sequence[float], *sizes: int) -> list[Column]:
    """The key's shard, from 0, among the first ``n`` shards, for each n in ``sizes``.

    ``weights`` has one positive number a shard; shards get keys in proportion. Without sizes,
    all shards take part. Keys compare by their text, so 7 and '7' share a shard; all null keys
    share one too.
    """
    if not weights or any(not w > 0 for w in weights):
        raise ValueError("every shard needs a weight above 0")
    sizes = sizes or (len(weights),)
    if min(sizes) < 1 or max(sizes) > len(weights):
        raise ValueError("sizes must lie between 1 and the number of weights")
    bids = [F.struct(_draw(key, i, w), F.lit(-i).alias("shard")) for i, w in enumerate(weights)]
    return [-F.array_max(F.array(*bids[:n]))["shard"] for n in sizes]


def number_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    The rows are written once with the number of the task that wrote them. Rows are then
    numbered within each task's share of a shard and moved up by what earlier tasks put there, so
    neither a large shard nor a key that many rows repeat ever meets in one task. Expects narrow
    rows: leave texts out and join them by key.
    """
    if {"__task", "__before", slot} & set(rows.columns):
        raise ValueError(f"rows may not have columns named __task, __before or {slot}")
    path = fresh_dir(rows.sparkSession, "slots")
    rows = rows.withColumn("__task", F.spark_partition_id())
    rows.write.parquet(path)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
    counts = rows.groupBy("__task", shard).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(shard).orderBy("__task").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.select("__task", F.col(shard), F.coalesce(F.sum("n").over(earlier), F.lit(0))
                           .alias("__before"))
    others = [c for c in rows.columns if c != "__task"]
    own = Window.partitionBy("__task", shard).orderBy(*others)
    return (rows.withColumn(slot, F.row_number().over(own).cast("long") - 1)
            .join(counts, ["__task", shard])
            .select(*[F.col(c) for c in others], (F.col(slot) + F.col("__before")).alias(slot)))


def assign_shards(docs: DataFrame, weights: Sequence[float], *, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One narrow row per document: (key, size, text_crc32, shard, slot, grown_shard).

    The shards are all but the last of ``weights``; ``grown_shard`` is where the document would
    go once the last one is added. ``size`` is the text's UTF-8 bytes plus 16 for its record
    header, ``text_crc32`` the unsigned checksum of those bytes; a null text counts as empty.
    ``slot`` numbers the documents of a shard from 0. Equal rows each get a slot of their own.
    """
    if len(weights) < 2:
        raise ValueError("give the weights of at least one shard and of the one to be added")
    body = F.coalesce(F.col(text), F.lit(""))
    now, grown = rendezvous_shards(F.col(key), weights, len(weights) - 1, len(weights))
    rows = docs.select(F.col(key), (F.octet_length(body).cast("long") + 16).alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"),
                       now.alias("shard"), grown.alias("grown_shard"))
    return number_slots(rows)
