"""The corpus jobs over a folder of tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (licenses, mixing, near_duplicates, packing, passages, quality, sharding,
                          subwords, top_products, url_rules, whitening)
from contrail.tables import read_table

SHARDS = 40
#: Relative weights in the mix; nodes not named have weight 1.
MIX_WEIGHTS = {("crawl",): 1.0, ("sites",): 2.0, ("crawl", "en"): 2.0, ("sites", "en"): 2.0}


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Stable shard and slot of every document, and its shard once one more is added."""
    found = sharding.assign_shards(read_table(spark, folder, "documents"), [1.0] * (SHARDS + 1))
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                        "grown_shard")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl, by listed and mined URL rules."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, each named by its smallest doc_id."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector."""
    found = top_products.top_products(read_table(spark, folder, "embeddings"),
                                      F.expr("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an earlier document has already."""
    found = passages.repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "passages", "repeated_bytes")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a training mix: the large crawl against all other sources, then languages,
    then sources."""
    docs = by_domain(read_table(spark, folder, "documents"))
    mixed = mixing.mix_sources(docs, ["domain", "lang", "source"], MIX_WEIGHTS)
    return mixed.select("doc_id", "domain", "lang", "source", "epoch")


def by_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with their domain: ``crawl`` for the bulk source src0, ``sites`` for others."""
    return docs.withColumn("domain", F.when(F.col("source") == "src0", "crawl").otherwise("sites"))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the documents that were labelled as good."""
    return read_table(spark, folder, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, score and verdict of every document."""
    found = quality.judge_quality(read_table(spark, folder, "documents"),
                                  trusted_documents(spark, folder))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that documents name or quote."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"))
    named = F.filter("places", lambda p: p["exact"])
    text = lambda places: F.array_join(
        F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(named, lambda p: p["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        text(named).alias("base_labels"), text(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["part"])), F.lit(0.0))
        .alias("score"))


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Size and checksums of every document's subword ids and of the text decoded from them.

    The model defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = subwords.encode_documents(docs, model_file)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place along the eight main axes of all vectors, one row per axis."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"))
    axes = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "axis")
    # A long holds the deviations of about ten million vectors; beyond that the cast fails.
    return (found.select("vec_id", "n", F.col("deviation").cast("long"), "identity_error", axes)
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation",
                    "axis.whitened", "axis.explained", "identity_error"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None
                     ) -> DataFrame:
    """Where each document's tokens go in training sequences of 4096.

    The tokenizer defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_file)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length",
                                      F.crc32("tokens").alias("ids_crc32")))
