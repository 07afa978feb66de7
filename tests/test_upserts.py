"""A keyed table reaches the same rows however its changes arrive. All reports are made up."""

from __future__ import annotations

import random

import pytest
from contrail.streaming import upserts

SCHEMA = ("report_id long, leg_id long, flight_date date, UniqueCarrier string, Origin string, "
          "Dest string, status string, dep_delay int, reported_ms long, received_ms long")


def _reports():
    rng = random.Random(3)
    return [(i, rng.randrange(25), None, rng.choice(["AA", None]), "A", "B",
             rng.choice(["scheduled", "departed", "arrived", "withdrawn"]), rng.choice([None, 5]),
             rng.randrange(12), i) for i in range(400)]


def _expected(rows):
    last = {}
    for r in rows:
        if r[1] not in last or (r[8], r[0]) > (last[r[1]][8], last[r[1]][0]):
            last[r[1]] = r
    return {(r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8]) for r in last.values()
            if r[6] != "withdrawn"}


def _files(spark, rows, path, n):
    for i in range(n):
        spark.createDataFrame(rows[i::n], SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path).schema


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    rows = _reports()
    batch = spark.createDataFrame(rows, SCHEMA)
    table = upserts.leg_status_table(f"{tmp_path}/table", batch.schema, 100)
    table.apply(batch, 0)
    (tmp_path / "table" / "versions" / "upto=5").mkdir(parents=True)
    assert {tuple(r) for r in upserts.listed_legs(table.read(spark)).collect()} == _expected(rows)
