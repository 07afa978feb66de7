"""Sketches and samples stay within their stated error against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from contrail.functions import measure
from contrail.operators import approx


def test_distinct_tails_within_ten_percent(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    est = {r["UniqueCarrier"]: r["tails_est"]
           for r in approx.approx_distinct_tails_per_carrier(flights).collect()}
    exact = {r["UniqueCarrier"]: r["n"] for r in
             flights.filter("UniqueCarrier IS NOT NULL AND TailNum IS NOT NULL")
             .groupBy("UniqueCarrier").agg(F.countDistinct("TailNum").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_percentiles_within_rank_error(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    got = {r["Origin"]: r for r in approx.approx_delay_percentiles_by_airport(flights).collect()}
    values = (flights.filter("Origin IS NOT NULL").withColumn("d", measure("DepDelay"))
              .filter("d IS NOT NULL").groupBy("Origin").agg(F.sort_array(F.collect_list("d")).alias("v"))
              .collect())
    assert len(values) == len(got)
    for row in values:
        v, r = row["v"], got[row["Origin"]]
        n = len(v)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[name]]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (row["Origin"], name)


def test_sampled_counts_within_five_sigma(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    f = 0.01
    est = approx.sampled_flights_per_carrier(flights, f).collect()
    exact = {r["UniqueCarrier"]: r["count"] for r in flights.groupBy("UniqueCarrier").count().collect()}
    assert est
    for r in est:
        c = exact[r["UniqueCarrier"]]
        assert abs(r["flights_est"] - c) <= 5 * math.sqrt(c * (1 - f) / f) + 1 / f


def test_heavy_hitters_are_exactly_the_routes_over_support(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    total = flights.count()
    got = {(r["Origin"], r["Dest"]): r["flights_est"]
           for r in approx.heavy_hitter_routes(flights).collect()}
    exact = {(r["Origin"], r["Dest"]): r["count"] for r in
             flights.filter("Origin IS NOT NULL AND Dest IS NOT NULL").groupBy("Origin", "Dest")
             .count().collect()}
    must = {k for k, c in exact.items() if c >= 0.005 * total}
    assert must <= set(got)
    assert all(exact[k] >= 0.004 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)
