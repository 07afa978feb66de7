"""Core use of logged runs, measured join runs, and the audit of tables that exist.

Logs and tables are made up for the tests.
"""

from __future__ import annotations

import json
import random

import pytest

from contrail.__main__ import main
from contrail.plans import jobs
from contrail.sources.eventlog import parse_events
from contrail.tables import table_path


def _log(spark, runs):
    lines = []
    for path, cores, tasks in runs:
        events = [{"Event": "SparkListenerExecutorAdded", "Executor Info": {"Total Cores": c}}
                  for c in cores]
        events += [{"Event": "SparkListenerTaskEnd", "Stage ID": 0,
                    "Task Info": {"Task ID": i, "Launch Time": a, "Finish Time": b}}
                   for i, (a, b) in enumerate(tasks)]
        lines += [(path, n, json.dumps(e)) for n, e in enumerate(events)] + [(path, 999999, '{"Event"')]
    return parse_events(spark.createDataFrame(lines, "log_path string, line_no long, line string"))


def test_join_runs_are_measured_alike(spark, sf0001, tmp_path):
    flights, carriers = (table_path(sf0001, t) for t in ("flight_legs", "carrier_codes"))
    row = jobs.compare_join_runs(spark, flights, carriers, f"{tmp_path}/runs").first()
    assert row["broadcast_rows"] == spark.read.parquet(f"{tmp_path}/runs/broadcast").count()
    assert row["shuffle_rows"] == spark.read.parquet(f"{tmp_path}/runs/shuffle").count()
    assert spark.read.parquet(f"{tmp_path}/runs/top_carriers").count() == 5
    for run in ("broadcast", "shuffle"):
        assert row[f"{run}_seconds"] > 0
        assert 0 < row[f"{run}_avg_bytes"] <= row[f"{run}_peak_bytes"]
    assert 0 <= row["shuffle_seconds"] / row["broadcast_seconds"] - row["speedup"] < 0.01
    assert row["seconds_saved"] == row["shuffle_seconds"] - row["broadcast_seconds"]
    with pytest.raises(Exception):
        jobs.compare_join_runs(spark, flights, f"{tmp_path}/none", f"{tmp_path}/again")


@pytest.fixture
def tables(spark, tmp_path):
    """Three flights of two carriers, whole in every layer; names hold quoted line breaks."""
    flights = spark.createDataFrame([("A", "x\ny"), ("B", "z"), ("B", 'say "hi"')],
                                    "UniqueCarrier string, note string")
    carriers = spark.createDataFrame([("A", "Air\nOne"), ("B", "Bee, Inc")],
                                     "Code string, Description string")
    paths = jobs.TablePaths(*(f"{tmp_path}/{n}" for n in ("rf", "rc", "f", "c", "e")))
    for df, raw, stored in ((flights, paths.raw_flights, paths.flights),
                            (carriers, paths.raw_carriers, paths.carriers)):
        df.write.options(header=True, escape='"').csv(raw)
        df.write.parquet(stored)
    jobs.enrich_to_parquet(spark, paths.flights, paths.carriers, paths.enriched)
    return paths


def _steps(result):
    return [r["status"] for r in result.steps.orderBy("step").collect()]


def test_existing_tables_are_audited_up_to_the_first_failure(spark, tables, monkeypatch):
    result = jobs.audit_existing_tables(spark, tables)
    assert _steps(result) == ["passed"] * 7 + ["failed"] and "row_count_bounds" in result.failure
    spark.read.parquet(tables.flights).limit(2).write.mode("append").parquet(tables.flights)
    result = jobs.audit_existing_tables(spark, tables)
    assert _steps(result) == ["passed"] * 2 + ["failed"] + ["skipped"] * 5
    assert "conversion_count" in result.failure

    monkeypatch.setattr(type(spark), "stop", lambda self: None)  # other tests go on with the session
    parts = [tables.raw_flights, tables.raw_carriers, tables.flights, tables.carriers]
    assert main(["audit", *parts, tables.enriched]) == 1
    absent = jobs.TablePaths(*parts, f"{tables.enriched}-none")
    result = jobs.audit_existing_tables(spark, absent)
    assert _steps(result) == ["failed"] + ["skipped"] * 7 and absent.enriched in result.failure
