"""What jobs over flights move between tasks. All legs are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail import queries
from contrail.functions import row_digest
from contrail.operators import connections, flights as fl
from contrail.operators.copies import with_first_mark
from contrail.operators.enrich import enrich
from contrail.plans import jobs
from contrail.sources import parquet
from contrail.sources.csv import write_csv
from contrail.tables import FLIGHT_COLUMNS

NUMBERS = ("Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime", "FlightNum",
           "Cancelled", "Diverted")


@pytest.fixture
def legs(spark):
    schema = ", ".join(f"{c} {'int' if c in NUMBERS else 'string'}" for c in FLIGHT_COLUMNS)
    row = dict.fromkeys(FLIGHT_COLUMNS) | dict(
        Year=2014, Month=1, DayofMonth=2, DayOfWeek=4, CRSDepTime=900, CRSArrTime=1000, FlightNum=1,
        Cancelled=0, Diverted=0, TailNum="N1", Origin="AAA", Dest="BBB", UniqueCarrier="XX")
    rows = [row, row, row | {"SecurityDelay": "1"}, row | {"WeatherDelay": "1"}]
    return spark.createDataFrame([tuple(r[c] for c in FLIGHT_COLUMNS) for r in rows], schema)


def _wide_steps(df, capsys) -> list[str]:
    """Aggregations and exchanges with so many columns that the plan shortens their list."""
    capsys.readouterr()
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines()
            if ("Aggregate" in line or "Exchange" in line) and "more fields" in line]


def test_digests_tell_where_nulls_stand(legs):
    found = legs.select(*row_digest(FLIGHT_COLUMNS).values()).collect()
    assert len(set(found)) == 3


def test_copies_are_found_without_moving_whole_legs(legs, capsys):
    found = connections.scheduled_legs(legs)
    assert found.count() == 3
    assert not _wide_steps(found, capsys)


def test_turnarounds_move_only_what_orders_legs(legs, capsys):
    found = fl.aircraft_turnaround_gaps(legs)
    assert sorted(r["leg_no"] for r in found.collect()) == [2, 3]
    assert not _wide_steps(found, capsys)


def test_monthly_tables_leave_flights_where_they_are_read(spark, legs, tmp_path, monkeypatch, capsys):
    written = []
    monkeypatch.setattr(jobs, "write_partitions_overwrite", lambda df, *_, **__: written.append(df))
    carriers = spark.createDataFrame([("XX", "Example Air")], "Code string, Description string")
    jobs.enrich_by_month(spark, legs, carriers, f"{tmp_path}/months")
    capsys.readouterr()
    written[0].explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_rewritten_flights_move_in_compressed_blocks(spark, legs, tmp_path, monkeypatch, capsys):
    moved, spread = [], parquet.spread_evenly
    monkeypatch.setattr(parquet, "spread_evenly", lambda *a: moved.append(spread(*a)) or moved[-1])
    legs.write.parquet(f"{tmp_path}/flight_legs.parquet")
    found = queries.rewrite_flights_into_files(spark, str(tmp_path), 3)
    assert sorted(map(str, found.collect())) == sorted(map(str, legs.collect()))
    assert len(moved) == 1 and not _wide_steps(moved[0], capsys)


def test_converted_flights_move_in_compressed_blocks(spark, legs, tmp_path, monkeypatch, capsys):
    moved, spread = [], parquet.spread_evenly
    monkeypatch.setattr(parquet, "spread_evenly", lambda *a: moved.append(spread(*a)) or moved[-1])
    legs = legs.fillna("NA")
    write_csv(legs, f"{tmp_path}/csv")
    assert jobs.convert_csv_to_parquet(spark, f"{tmp_path}/csv", f"{tmp_path}/legs", 3) == 4
    found = spark.read.parquet(f"{tmp_path}/legs")
    assert sorted(map(str, found.collect())) == sorted(map(str, legs.collect()))
    assert len(moved) == 1 and not _wide_steps(moved[0], capsys)


def test_facts_with_many_keys_or_nested_columns_are_joined_row_by_row(spark, tmp_path):
    lookup = spark.range(0, 900, 2).selectExpr("id AS c", "'even' AS name")
    for column in ("id % 900 AS k", "id % 9 AS k, array(id) AS more"):
        fact = spark.range(3000).selectExpr("id", *column.split(", "))
        found = enrich(fact, lookup, "k", "c", how="left", strategy="shuffle", as_read=True)
        plain = enrich(fact, lookup, "k", "c", how="left")
        assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def test_blocks_keep_every_type(spark):
    fact = spark.sql("""
        SELECT * FROM VALUES
          (date'1582-10-04', timestamp'1600-01-01 00:00:00', 1.50BD, X'00ff', true, 1Y, 2S, float('nan'), -0D),
          (date'2014-01-02', timestamp'2900-12-31 23:59:59.999999', null, X'', false, null, 3S, 0F, null)
        AS t(day, at, price, raw, flag, tiny, small, real, wide)""")
    for key in fact.columns:
        lookup = fact.select(F.col(key).alias("c"), F.col("at").alias("seen"), F.lit(7).alias("n"))
        found = enrich(fact, lookup, key, "c", how="left", strategy="shuffle", as_read=True)
        plain = enrich(fact, lookup, key, "c", how="left")
        assert found.dtypes == plain.dtypes
        assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def test_repeated_rows_are_left_out_where_they_are_read(spark, legs, tmp_path, capsys):
    legs.write.parquet(f"{tmp_path}/legs")
    marked = with_first_mark(spark, spark.read.parquet(f"{tmp_path}/legs"))
    assert marked.filter("__is_first").count() == 3
    assert not _wide_steps(marked, capsys)


def test_repeats_are_found_across_files_and_far_apart(spark, tmp_path):
    rows = spark.range(0, 140_000, 1, 2).selectExpr("nullif(id % 50000, 7) AS n", "'x' AS text")
    rows.write.parquet(f"{tmp_path}/rows")
    report = jobs.deduplicate_to_parquet(spark, f"{tmp_path}/rows", f"{tmp_path}/once")
    assert (report.rows_read, report.rows_written) == (140_000, 50_000)
    assert spark.read.parquet(f"{tmp_path}/once").distinct().count() == 50_000
