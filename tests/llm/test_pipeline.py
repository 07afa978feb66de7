"""The corpus pipeline stage by stage. Its documents are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts, a near copy, an exact copy, a shared passage, short and odd rows."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = text(80)
    texts = [text(200) for _ in range(60)]
    texts[1] = texts[0] + " one more"
    texts[2] = texts[0]
    texts[10], texts[11] = text(120) + " " + passage, passage + " " + text(120)
    rows = [(i, t, "en", f"src{i % 3}", len(t), "kept") for i, t in enumerate(texts)]
    rows += [(100, "too short", "en", "src0", 9, ""), (101, None, None, None, None, None),
             (102, "", "de", "src1", 0, ""), (59, texts[59], "en", "src2", len(texts[59]), "again")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                "n_chars long, kept string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_works_on_what_the_last_one_kept(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder)
        assert i == len(corpus_pipeline.STAGES) - 1 or out.columns == columns
        out.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        kept.append({r["doc_id"]: r for r in docs.collect()})
    good, single, cut, _, encoded = kept
    assert set(good) == set(range(60))
    assert set(single) == set(range(60)) - {1, 2}
    assert set(cut) == set(single) and len(cut[10]["text"]) == len(single[10]["text"])
    assert len(cut[11]["text"]) < len(single[11]["text"]) - 200
    assert cut[20]["text"] == single[20]["text"]
    assert set(encoded) <= set(cut) and all(r["ids"][-1] == 2 for r in encoded.values())


def test_an_empty_corpus_passes_through(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
