"""Corpus jobs on texts, against brute-force versions. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from contrail.llm import licenses, near_duplicates, passages, quality, sharding, subwords

SCHEMA = "doc_id long, text string, row_id string, words int, ids int"


def _sentence(rng, n):
    return " ".join(rng.choice(["tal", "mer", "sonu", "rik", "ova", "pe", "lun", "Dar", "ést"])
                    + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    base = _sentence(rng, 120)
    near = [" ".join(w if i != k else "other" for i, w in enumerate(base.split()))
            for k in (3, 60, 100)]
    far = " ".join(w if i % 9 else "changed" for i, w in enumerate(base.split()))
    passage = _sentence(rng, 70)
    shared = [f"{_sentence(rng, 40)} {passage} {_sentence(rng, 40)}" for _ in range(3)]
    odd = [None, "", " \n\t ", "one", "ONE", "a b c", "漢字仮名" * 30, "line\nline\n\nline\r\n"]
    return [base, base, *near, far, *shared, *odd, "spam " * 300, _sentence(rng, 5000)]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    rows = [(i if i != 4 else None, t, "x", 1, 2) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("docs") / "t")
    spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "none")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r["doc_id"], _shingles(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for g, (i, _) in zip(group, rows):
        least[g] += [i] if i is not None else []
    want = Counter((i, len(s), min(least[g], default=None)) for g, (i, s) in zip(group, rows))
    found = near_duplicates.near_duplicates(docs)
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"])
                   for r in found.collect()) == want
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    linked = {g for g in group if group.count(g) > 1}
    assert kept.count() == len(rows) - sum(group.count(g) - 1 for g in linked)


def test_rows_keep_their_numbers_when_files_are_split_anew(spark, tmp_path, changing_splits):
    rng = random.Random(11)
    texts = [_sentence(rng, 60 + 5 * i) for i in range(24)]
    copies = {24: texts[3], 25: texts[17], 26: texts[20]}
    spark.createDataFrame(list(enumerate(texts)) + list(copies.items()), "doc_id long, text string") \
        .repartition(6, "doc_id").write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    kept = near_duplicates.drop_near_duplicates(table).collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(24))
    left = passages.remove_repeated_passages(table).collect()
    assert sorted(r["text"] for r in left) == sorted(texts)


def test_shards_are_gapless_and_grow_only_into_the_new_one(docs):
    rows = sharding.assign_shards(docs, [1.0, 1.0, 2.0, 1.0]).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (r["doc_id"], len((r["text"] or "").encode()) + 16, zlib.crc32((r["text"] or "").encode()))
        for r in docs.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_follow_weights(spark):
    keys = spark.range(20000).withColumnRenamed("id", "k")
    shard, = sharding.rendezvous_shards(keys["k"], [1.0, 3.0])
    assert keys.select(shard.alias("s")).filter("s = 1").count() == pytest.approx(15000, rel=0.03)


def test_repeated_passages_stay_once(docs, texts):
    kept = passages.remove_repeated_passages(docs)
    assert kept.schema == docs.schema
    after = {r["doc_id"]: r["text"] for r in kept.collect()}
    middle = " ".join(texts[6].split()[60:95])  # well inside the shared passage
    assert sum(middle in (t or "") for t in after.values()) == 1
    for i in (6, 7, 8):  # what only one document has stays whole
        assert " ".join(texts[i].split()[:38]) in after[i]
    assert after[len(texts) - 1] == texts[-1] and after[10] == ""


def test_common_phrases_alone_are_no_repeated_passage(spark, tmp_path):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["tal", "merova", "sonu", "rik"]) for _ in range(3000))
             for _ in range(6)]
    copied = f"{texts[0][:2000]} {texts[5]}"
    spark.createDataFrame(list(enumerate([*texts[:5], copied])), "doc_id long, text string") \
        .coalesce(1).write.parquet(f"{tmp_path}/t")
    (found,) = passages.repeated_passages(spark.read.parquet(f"{tmp_path}/t")).collect()
    (cut,) = found["passages"]
    assert found["doc_id"] == 5 and cut["start"] == 0 and 1900 < cut["end"] <= 2010


def test_passages_repeated_within_one_text_stay_once(spark, tmp_path):
    passage, phrase = _sentence(random.Random(9), 60), _sentence(random.Random(8), 12)
    spark.createDataFrame([(0, f"{passage} {passage} {passage}"), (1, f"{phrase} " * 50)],
                          "doc_id long, text string").write.parquet(f"{tmp_path}/t")
    left = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(
        spark.read.parquet(f"{tmp_path}/t")).collect()}
    assert left[0].startswith(passage) and len(left[0]) < 1.5 * len(passage)
    assert 100 <= len(left[1]) < 300


def test_quality_counts_match_plain_python(spark, docs):
    def want(text):
        words = (text or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        inside = {i + d for i, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        return (len(words), sum(len(w.decode()) for w in words),
                len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))

    found = quality.judge_quality(docs, spark.createDataFrame([(0,), (None,)], "doc_id long"))
    rows = found.collect()
    assert all((r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                r["n_repeat_words"]) == want(r["text"]) for r in rows)
    assert all(r["base_failed"] for r in rows if r["n_words"] < 50 or "spam" in r["text"])


def test_quality_tells_held_out_documents_apart(spark, tmp_path):
    rng = random.Random(3)
    good = [_sentence(rng, 90) for _ in range(80)]
    bad = [" ".join(f"buy{rng.randrange(40)}!!" for _ in range(90)) for _ in range(40)]
    spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string") \
        .write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    trusted = spark.range(40).withColumnRenamed("id", "doc_id")
    kept = {r["doc_id"] for r in quality.judge_quality(table, trusted).filter("kept").collect()}
    assert kept == set(range(80))


def test_licenses_match_a_plain_search(spark, tmp_path):
    notice = licenses.NOTICES["bsd"].replace("source", "source code")  # one word put in
    rows = ["MIT License", "the mit, license; CC-BY 4.0 and Apache License", "mit licenses", None, "x",
            f"start {notice} end", "gnu general public gnu general public license"]
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").write.parquet(f"{tmp_path}/t")
    found = {r["doc_id"]: [(p["start"], p["end"], p["label"]) for p in r["places"]]
             for r in licenses.find_licenses(spark.read.parquet(f"{tmp_path}/t")).collect()}
    assert found == {0: [(0, 2, "mit")], 1: [(1, 3, "mit"), (3, 5, "cc-by"), (3, 7, "cc-by-4.0"), (8, 10, "apache")],
                     2: [], 3: [], 4: [], 5: [(1, 23, "bsd")], 6: [(3, 7, "gpl")]}


def test_license_versions_are_told_apart(spark, tmp_path):
    rows = ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0, not CC BY-SA 3.0",
            "under the GNU General Public License, version 3.", "GNU Lesser General Public License version 3",
            "Apache License, Version 1.1", "Apache License, Version 2.0", "general public license version 3"]
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").write.parquet(f"{tmp_path}/t")
    found = {r["doc_id"]: [p["label"] for p in r["places"] if not p["exact"]]
             for r in licenses.find_licenses(spark.read.parquet(f"{tmp_path}/t")).collect()}
    assert found == {0: ["cc-by-nc-4.0"], 1: ["cc-by-4.0", "cc-by-sa-3.0"], 2: ["gpl-3.0"],
                     3: ["lgpl-3.0"], 4: [], 5: ["apache-2.0"], 6: []}


def test_encoding_equals_the_library(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in subwords.encode_documents(docs, model).collect():
        assert r["ids"] == sp.encode(r["text"] or "", add_eos=True)
        assert r["decoded"] == sp.decode(r["ids"])


def test_empty_tables_give_empty_results(spark, empty):
    trusted = spark.createDataFrame([], "doc_id long")
    for found in (near_duplicates.near_duplicates(empty), near_duplicates.drop_near_duplicates(empty),
                  sharding.assign_shards(empty, [1.0, 1.0]), passages.repeated_passages(empty),
                  passages.remove_repeated_passages(empty), quality.judge_quality(empty, trusted),
                  licenses.find_licenses(empty)):
        assert found.count() == 0


def test_histograms_never_understate_what_sets_share():
    rng = np.random.default_rng(8)
    for _ in range(300):
        pool = np.unique(rng.integers(0, 1 << 63, rng.integers(1, 900), dtype=np.uint64) * np.uint64(2))
        x, y = (np.sort(rng.choice(pool, rng.integers(1, len(pool) + 1), replace=False)) for _ in "xy")
        common = len(np.intersect1d(x, y))
        assert near_duplicates._common(x, y) == common
        assert common <= near_duplicates._most_common(
            near_duplicates._histogram(x), near_duplicates._histogram(y)) <= min(len(x), len(y))
