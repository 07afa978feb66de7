"""The enrichment join: null, duplicate, case and blank keys; strategies; plans; budgets."""

from __future__ import annotations

import pytest
from hypothesis import strategies as st
from contrail.operators.enrich import enrich, measure_lookup
from contrail.operators.report import top_k_by_count
from contrail.plans import jobs

# Made-up fact and lookup rows covering every key case the join must handle.
FACT = [(1, "AA"), (2, "AA"), (3, "BB"), (4, "CC"), (5, "ZZ"), (6, None), (7, "aa"), (8, "DD"),
        (9, "EE"), (10, "FF")]
LOOKUP = [("AA", "Alpha Air"), ("BB", "Beta Air"), ("BB", "Beta Cargo"), ("CC", "Alpha Air"),
          (None, "No Code"), ("DD", None), ("EE", " "), ("FF", "\t"), ("UU", "Unused Air")]


@pytest.fixture(scope="module")
def tables(spark):
    fact = spark.createDataFrame(FACT, "id int, k string")
    lookup = spark.createDataFrame(LOOKUP, "c string, v string")
    return fact, lookup


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_inner_join_drops_unmatched_and_multiplies_duplicates(tables, strategy):
    fact, lookup = tables
    out = enrich(fact, lookup, "k", "c", how="inner", strategy=strategy).collect()
    assert len(out) == 8
    assert sum(r["v"] is None for r in out) == 1
    assert sorted(r["id"] for r in out) == [1, 2, 3, 3, 4, 8, 9, 10]


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_left_join_keeps_every_fact(tables, strategy):
    fact, lookup = tables
    out = enrich(fact, lookup, "k", "c", how="left", strategy=strategy)
    rows = out.collect()
    assert out.columns == ["id", "k", "v"]
    assert len(rows) == 11
    assert sum(r["v"] is None for r in rows) == 4


def test_top_five_of_left_join_breaks_ties_by_label(tables):
    fact, lookup = tables
    left = enrich(fact, lookup, "k", "c", how="left", strategy="broadcast")
    top = [(r["v"], r["flights"]) for r in top_k_by_count(left, "v", 5, nulls_last=False).collect()]
    assert top == [(None, 4), ("Alpha Air", 3), ("\t", 1), (" ", 1), ("Beta Air", 1)]


def test_rename_applies_under_both_strategies_and_requires_the_column(tables):
    fact, lookup = tables
    for strategy in ("broadcast", "shuffle"):
        out = enrich(fact, lookup, "k", "c", strategy=strategy, rename={"v": "name"})
        assert out.columns == ["id", "k", "name"]
    with pytest.raises(ValueError):
        enrich(fact, lookup, "k", "c", rename={"missing": "name"})


def test_other_join_types_are_refused(tables):
    fact, lookup = tables
    with pytest.raises(ValueError):
        enrich(fact, lookup, "k", "c", how="full")
    with pytest.raises(ValueError):
        enrich(fact, lookup, "k", "c", strategy="nested")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_plan_never_shuffles_the_fact(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    lookup = spark.read.parquet(f"{sf001}/carrier_codes.parquet")
    out = enrich(fact, lookup, "UniqueCarrier", "Code", how="inner", strategy="broadcast")
    out.write.format("noop").mode("overwrite").save()
    plan = _plan(out)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "hashpartitioning" not in plan


def test_shuffle_plan_sort_merges_both_sides(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    lookup = spark.read.parquet(f"{sf001}/carrier_codes.parquet")
    out = enrich(fact, lookup, "UniqueCarrier", "Code", how="left", strategy="shuffle")
    out.write.format("noop").mode("overwrite").save()
    plan = _plan(out)
    assert "SortMergeJoin" in plan
    assert plan.count("hashpartitioning(") >= 2


def test_lookup_over_budget_is_joined_by_shuffle(tables):
    fact, lookup = tables
    size = measure_lookup(lookup, max_rows=3)
    assert not size.within_budget and size.rows == 4
    out = enrich(fact, lookup, "k", "c", how="left", strategy="broadcast", max_broadcast_rows=3)
    assert out.count() == 11
    assert "BroadcastHashJoin" not in _plan(out)


keys = st.sampled_from(["A", "B", "b", "C ", None])


def test_null_keys_spread_over_the_partitions_of_a_left_join(spark):
    fact = spark.range(20000).selectExpr("CASE WHEN id % 2 = 0 THEN NULL ELSE concat('k', id % 50) "
                                         "END AS k", "id")
    lookup = spark.createDataFrame([(f"k{i}", f"n{i}") for i in range(50)], "c string, name string")
    joined = enrich(fact, lookup, "k", "c", how="left", strategy="shuffle")
    assert joined.count() == 20000 and joined.filter("k IS NULL AND name IS NULL").count() == 10000
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = (enrich(fact, lookup, "k", "c", how="left", strategy="shuffle")
                 .filter("k IS NULL").selectExpr("spark_partition_id() AS p").groupBy("p").count())
        assert max(r["count"] for r in parts.collect()) < 2 * 10000 / 8
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_job_reports_counts_with_an_empty_lookup(spark, tmp_path, how, strategy):
    spark.createDataFrame([("a",), (None,)], "k string").write.parquet(f"{tmp_path}/f")
    spark.createDataFrame([], "c string, name string").write.parquet(f"{tmp_path}/l")
    report = jobs.enrich_to_parquet(spark, f"{tmp_path}/f", f"{tmp_path}/l", f"{tmp_path}/o", how=how,
                                    strategy=strategy, fact_key="k", lookup_key="c",
                                    rename={"name": "label"})
    assert (report.fact_rows, report.lookup_rows) == (2, 0)
    assert report.output_rows == (2 if how == "left" else 0)
