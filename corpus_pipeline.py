"""From raw documents to encoded training data, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import mixing, near_duplicates, passages, quality, queries, subwords
from contrail.operators.graph import Steps
from contrail.tables import read_table


def _carried(docs: DataFrame, *names: str) -> DataFrame:
    """The named columns beside ``doc``, the whole row, so that no new column can replace one."""
    return docs.select(F.struct("*").alias("doc"), *names)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality.judge_quality(_carried(docs, "doc_id", "text"),
                                   queries.trusted_documents(spark, folder))
    return judged.filter("kept").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has already."""
    return passages.remove_repeated_passages(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their target weights; small ones repeat, large ones give a part."""
    rows = queries.by_domain(_carried(docs, "doc_id", "text", "lang", "source"))
    mixed = mixing.mix_sources(rows, ["domain", "lang", "source"], queries.MIX_WEIGHTS)
    return mixed.select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode texts into subword ids."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subwords.encode_documents(docs, model_file).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeats),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    steps, docs = Steps(spark, "pipeline"), read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = steps.materialize(stage(spark, docs, sf_dir))
    return docs
