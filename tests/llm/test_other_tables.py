"""Corpus jobs on vectors, pages, conversations and mixes. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import mixing, preferences, top_products, url_rules


def _stored(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/t")
    return spark.read.parquet(f"{path}/t")


def test_top_products_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 6)) * rng.uniform(0.1, 3, (300, 1))
    vectors[40:80] = vectors[40]  # one vector many times
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 6), (1003, [1.0] * 3),
           (1020, [0.0] * 6), (None, [9.0] * 6)]
    table = _stored(spark, rows + odd, "vec_id long, embedding array<double>", tmp_path)
    found = top_products.top_products(table, F.expr("vec_id % 20 = 0"), k=7).collect()
    ids = np.array([*range(300), 1020, 1 << 60])
    whole = np.floor(64 * np.vstack([vectors, np.zeros(6), np.full(6, 9.0)]))
    want = set()
    for i in np.flatnonzero((ids % 20 == 0) & (ids < 1 << 60)):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:7]
        want |= {(int(ids[i]), n + 1, int(ids[j]) if ids[j] < 1 << 60 else None, int(scores[j]))
                 for n, j in enumerate(order)}
    assert {(r["query_id"], r["rank"], r["id"], r["score"]) for r in found} == want
    assert len(found) == len(want)


def test_queries_leave_out_only_themselves_when_files_are_split_anew(spark, tmp_path,
                                                                     changing_splits):
    rows = [(i, [float(i + 1), 1.0]) for i in range(40)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(6, "vec_id") \
        .write.parquet(f"{tmp_path}/t")
    found = top_products.top_products(spark.read.parquet(f"{tmp_path}/t"), F.expr("vec_id >= 0"),
                                      k=39).collect()
    assert {(r["query_id"], r["id"]) for r in found} == {
        (a, b) for a in range(40) for b in range(40) if a != b}


def test_search_rows_do_not_grow_with_the_number_of_files(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(600, 4)))]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/t")
    table, name = spark.read.parquet(f"{tmp_path}/t"), "spark.sql.shuffle.partitions"
    before, sizes = spark.conf.get(name), []
    try:
        for partitions in (2, 60):
            spark.conf.set(name, partitions)
            found = top_products.top_products(table, F.expr("vec_id % 20 = 0"), k=5)
            plan = found._jdf.queryExecution().optimizedPlan()
            while plan.nodeName() != "MapInArrow":
                plan = plan.children().head()
            sizes.append(spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
                spark._jsparkSession, plan).count())
    finally:
        spark.conf.set(name, before)
    assert sizes[0] == sizes[1] <= 30 * 5 * top_products.SLICES[0]


def test_urls_follow_listed_rules_and_then_mined_ones(spark, tmp_path):
    urls = ["http://a.example.org/es/x", "https://example.org/en/12?q", "http://EXAMPLE.org/en/2",
            "http://badexample.org/es/", "ftp://x.com/de/9#f", "x.com/de/", None, "", "http://x.org"]
    urls += [f"http://h{i}.com/de/{i}" for i in range(60)] + [f"http://h{i}.com/fr/{i}" for i in range(60)]
    urls += ["http://new.net/de/5", "http://new.net/fr/5"]
    pages = _stored(spark, list(enumerate(urls)), "page_id long, url string", tmp_path)
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in url_rules.judge_urls(pages).collect()}
    assert len(got) == len(urls)
    assert got[0] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert got[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[2] == ("example.org", "/en/2", "org/", "allow")
    assert got[3][2:] == ("org/", "allow") and got[4] == ("x.com", "/de/9", "com/de/", "block")
    assert got[5][:3] == got[6][:3] == got[7][:3] == ("", "", None)
    assert got[8] == ("x.org", "", None, got[8][3])
    assert got[len(urls) - 2][2:] == (None, "block") and got[len(urls) - 1][2:] == (None, "allow")
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_labelled_pages_teach_rules_that_no_listed_one_has(spark, tmp_path):
    rows = [(i, f"http://{'casino' if i % 2 else 'garden'}.h{i}.net/a/{i}",
             None if i >= 90 else "block" if i % 2 else "allow") for i in range(100)]
    rows += [(100, "http://x.com/de/1", "allow"), (101, None, "block"), (102, "http://x.net/", "maybe")]
    pages = _stored(spark, rows, "page_id long, url string, seen string", tmp_path)
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages, label="seen").collect()}
    assert [got[i] for i in range(90, 100)] == ["allow", "block"] * 5
    assert got[100] == "block" and len(got) == len(rows)  # the listed rule decides


def test_a_late_token_can_decide(spark):
    rows = []
    for i in range(200):
        own = [f"host:h{i}"] + [f"path:w{i}-{n}" for n in range(14)]
        rows.append((own + ["path:ad" if i % 2 else "path:news"], "block" if i % 2 else "allow"))
    found = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"))
    assert {(r["anchor"], r["verdict"], r["confidence"]) for r in found.collect()} == {
        ("path:ad", "block", 1.0), ("path:news", "allow", 1.0)}


@pytest.fixture(scope="module")
def leaves(spark):
    rows = [("a", "x", 100.0), ("a", "y", 10.0), ("b", "x", 1000.0), ("b", "y", 1000.0)]
    return spark.createDataFrame(rows, "d string, s string, supply double")


def test_shortages_go_to_siblings_before_ancestors(leaves):
    def budgets(total, weights=None):
        out = mixing.share_budget(leaves, ["d", "s"], total, weights or {}, 1)
        return {(r["d"], r["s"]): round(r["budget"], 6) for r in out.collect()}

    assert budgets(40) == {("a", "x"): 10, ("a", "y"): 10, ("b", "x"): 10, ("b", "y"): 10}
    # y gives 10 of its 50; its sibling takes the rest, and b keeps its half
    assert budgets(200) == {("a", "x"): 90, ("a", "y"): 10, ("b", "x"): 50, ("b", "y"): 50}
    # a is used up as a whole, so b takes what is left
    assert budgets(1000) == {("a", "x"): 100, ("a", "y"): 10, ("b", "x"): 445, ("b", "y"): 445}
    assert budgets(60, {("a",): 2.0, ("b", "x"): 0.0}) == {
        ("a", "x"): 30, ("a", "y"): 10, ("b", "x"): 0, ("b", "y"): 20}


def test_mix_meets_its_budgets(spark, tmp_path):
    rows = [(i, "t" * 40, "big" if i % 10 else None) for i in range(3000)]
    docs = _stored(spark, rows, "doc_id long, text string, s string", tmp_path)
    mixed = mixing.mix_sources(docs, ["s"], {}, total=8000, max_epochs=2)
    got = {r["s"]: (r["n"], r["top"]) for r in mixed.groupBy("s").agg(
        F.count("*").alias("n"), F.max("epoch").alias("top")).collect()}
    assert got[None] == (400, 1) and got["big"] == (400, 0)
    assert mixed.groupBy("doc_id", "epoch").count().filter("count > 1").count() == 0
    assert mixing.mix_sources(docs.limit(0), ["s"], {}).count() == 0


def test_a_mix_does_not_depend_on_how_its_end_is_found(spark, tmp_path, monkeypatch):
    rows = [(i, "t" * (i % 50), "big" if i % 10 else "small") for i in range(2000)]
    docs = _stored(spark, rows, "doc_id long, text string, s string", tmp_path)
    found = []
    for bits in (1, 3, 12):
        monkeypatch.setattr(mixing, "PART_BITS", bits)
        mixed = mixing.mix_sources(docs, ["s"], {}, total=5000)
        found.append(sorted((r["doc_id"], r["epoch"]) for r in mixed.collect()))
    assert found[0] == found[1] == found[2] and len(found[0]) > 100


def test_preferences_share_a_prompt_and_mark_what_is_trained(spark):
    turn = "array<struct<role:string,text:string>>"
    hi, good, bad = ("user", "hi"), ("assistant", "fine <|im_end|>"), ("assistant", "no")
    rows = [(1, [hi, good], [hi, bad]), (2, [hi], [hi]), (3, None, [bad]), (4, [hi, good, hi], [hi])]
    found = {r["id"]: r for r in preferences.format_preferences(spark.createDataFrame(
        rows, f"id int, chosen {turn}, rejected {turn}")).collect()}
    first = found[1]
    assert first["prompt"] == "<|im_start|>user\nhi<|im_end|>\n" and first["prompt_turns"] == 1
    (start, end), = first["chosen_trained"]
    assert first["chosen"][start:end] == "fine <| im_end|><|im_end|>"
    (start, end), = first["rejected_trained"]
    assert first["rejected"][start:end] == "no<|im_end|>"
    assert found[2]["chosen"] == found[2]["rejected"] == "" and found[2]["prompt_turns"] == 1
    assert found[3]["prompt"] == found[3]["chosen"] == "" and found[4]["rejected"] == ""


def test_conversations_gather_their_turns(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"),
            (None, 0, "user", "x"), (2, 0, None, None)]
    got = preferences.conversations(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got} == {
        1: [("user", "a"), ("assistant", "b")], 2: [("user", "")]}


def test_conversations_keep_all_messages_but_exact_copies(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "user", "late"),
            (1, 1, "assistant", None), (1, 1, "assistant", "real"), (2, None, "user", "alone")]
    got = preferences.conversations(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"]: [t["text"] for t in r["turns"]] for r in got} == {
        1: ["a", "b", "", "real", "late"], 2: ["alone"]}
