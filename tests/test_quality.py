"""Every data-quality check is seen to pass and to fail; passed is never null."""

from __future__ import annotations

import pytest

from contrail.operators import quality as q


def _rows(df):
    return {(r["check_name"], r["subject"]): (r["observed"], r["passed"]) for r in df.collect()}


def _table(spark, n):
    return spark.range(n).selectExpr("cast(id as string) AS k")


def test_source_sizes(spark):
    ok = _rows(q.check_source_sizes(_table(spark, 5), _table(spark, 2), "f", "l"))
    assert ok[("fact_not_empty", "f")] == (5, True)
    assert ok[("fact_larger_than_lookup", "f vs l")] == (5, True)
    equal = _rows(q.check_source_sizes(_table(spark, 3), _table(spark, 3), "f", "l"))
    assert equal[("fact_larger_than_lookup", "f vs l")] == (3, False)
    empty = _rows(q.check_source_sizes(_table(spark, 0), _table(spark, 0), "f", "l"))
    assert all(v == (0, False) for v in empty.values())


def test_conversion_counts(spark):
    rows = _rows(q.check_conversion_counts({"a": (_table(spark, 4), _table(spark, 4)),
                                            "b": (_table(spark, 4), _table(spark, 5))}))
    assert rows[("conversion_count", "a")] == (4, True)
    assert rows[("conversion_count", "b")] == (5, False)


def test_join_preserves_rows_only_counts(spark):
    assert _rows(q.check_join_preserves_rows(_table(spark, 3), _table(spark, 3)))[
        ("join_preserves_rows", "enriched")] == (3, True)
    assert _rows(q.check_join_preserves_rows(_table(spark, 3), _table(spark, 4)))[
        ("join_preserves_rows", "enriched")] == (4, False)


def test_schema_contract_is_case_sensitive(spark):
    good = spark.createDataFrame([("AA", "x")], "UniqueCarrier string, AirlineName string")
    bad = spark.createDataFrame([("AA", "x", "AA")], "UniqueCarrier string, airlinename string, Code string")
    ok = _rows(q.check_schema_contract(spark, good, ["UniqueCarrier", "AirlineName"], ["Code"]))
    assert all(p for _, p in ok.values())
    failed = _rows(q.check_schema_contract(spark, bad, ["UniqueCarrier", "AirlineName"], ["Code"]))
    assert failed[("has_column", "AirlineName")] == (0, False)
    assert failed[("lacks_column", "Code")] == (1, False)
    typed = _rows(q.check_schema_contract(spark, good, ["AirlineName"], [], {"AirlineName": "int"}))
    assert typed[("has_column", "AirlineName")] == (1, False)


def test_not_null_and_missing_columns(spark):
    df = spark.createDataFrame([("AA", None), ("BB", ""), (None, "x")], "a string, b string")
    rows = _rows(q.check_not_null(df, ["a", "b", "c"]))
    assert rows[("not_null", "a")] == (1, False)
    assert rows[("not_null", "b")] == (1, False)
    assert rows[("not_null", "c")] == (None, False)
    clean = spark.createDataFrame([("AA", " ")], "a string, b string")
    assert all(p for _, p in _rows(q.check_not_null(clean, ["a", "b"])).values())


def test_labels_not_blank_samples_in_order(spark):
    names = spark.createDataFrame([(v,) for v in ["b", "a", "c", "d", "e", "f", "\t"]],
                                  "AirlineName string")
    rows = _rows(q.check_labels_not_blank(names, "AirlineName", 5))
    assert rows[("sample_not_empty", "AirlineName")] == (5, True)
    assert rows[("no_blank_names", "AirlineName")] == (1, False)
    nbsp = spark.createDataFrame([(" ",), ("x",)], "AirlineName string")
    assert _rows(q.check_labels_not_blank(nbsp, "AirlineName"))[
        ("no_blank_names", "AirlineName")] == (0, True)
    late_blank = spark.createDataFrame([(v,) for v in ["a", "b", "c", "d", "e", "f", "zz "]]
                                       + [("  ",)], "AirlineName string")
    assert _rows(q.check_labels_not_blank(late_blank, "AirlineName", None))[
        ("no_blank_names", "AirlineName")] == (1, False)
    empty = spark.createDataFrame([], "AirlineName string")
    assert _rows(q.check_labels_not_blank(empty, "AirlineName"))[
        ("sample_not_empty", "AirlineName")] == (0, False)


@pytest.mark.parametrize("n,passed", [(2, False), (3, True), (4, True), (5, False)])
def test_row_count_bounds_are_exclusive(spark, n, passed):
    assert _rows(q.check_row_count_bounds(_table(spark, n), 2, 5))[
        ("row_count_bounds", "enriched")] == (n, passed)


def test_gate_raises_on_first_failed_step(spark):
    ok = q.with_step(q.check_row_count_bounds(_table(spark, 3), 2, 5), 1)
    bad = q.with_step(q.check_row_count_bounds(_table(spark, 1), 2, 5), 2)
    assert len(q.gate(ok)) == 1
    with pytest.raises(q.CheckFailed, match="step 2"):
        q.gate(ok.unionByName(bad))
