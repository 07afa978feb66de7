"""Answers from stored daily summaries against exact figures, and renewal of single days."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from contrail.functions import flight_date, measure
from contrail.operators.daily_figures import carrier_figures, store_daily_figures

FIRST, LAST = datetime.date(2015, 6, 1), datetime.date(2015, 8, 31)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_range_answers_stay_within_their_error(spark, tables, request):
    flights = spark.read.parquet(f"{request.getfixturevalue(tables)}/flight_legs.parquet")
    path = tempfile.mkdtemp(prefix="contrail-days-") + "/figures"
    store_daily_figures(flights, path)
    got = {r["UniqueCarrier"]: r for r in carrier_figures(spark, path, FIRST, LAST).collect()}
    exact = (flights.filter(flight_date().between(FIRST, LAST) & F.col("UniqueCarrier").isNotNull())
             .groupBy("UniqueCarrier")
             .agg(F.count(F.lit(1)).alias("flights"), F.countDistinct("TailNum").alias("tails"),
                  F.sort_array(F.collect_list(measure("DepDelay"))).alias("delays")).collect())
    assert exact and len(got) == len(exact)
    for row in exact:
        r, n = got[row["UniqueCarrier"]], len(row["delays"])
        assert (r["flights"], r["delays"]) == (row["flights"], n)
        assert abs(r["tails_est"] - row["tails"]) <= 0.1 * row["tails"]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, d in enumerate(row["delays"]) if d == r[name]]
            assert (r[name] is None and n == 0) or \
                any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (row["UniqueCarrier"], name)


def test_renewing_a_day_leaves_other_days_alone(spark):
    # Made-up flights; an empty tail number is a tail number, and 31 June is no date.
    columns = ("Year int, Month int, DayofMonth int, UniqueCarrier string, TailNum string, "
               "DepDelay string")
    rows = [(2015, 6, 1, "AA", "", "NA"), (2015, 6, 2, "AA", "N1", "5"), (2015, 6, 31, "AA", "N2", "9")]
    path = tempfile.mkdtemp(prefix="contrail-days-") + "/figures"
    store_daily_figures(spark.createDataFrame(rows, columns), path)
    kept = os.listdir(f"{path}/day=2015-06-01")
    store_daily_figures(spark.createDataFrame([(2015, 6, 2, "AA", "N1", "7"),
                                               (2015, 6, 2, "AA", "N3", "8")], columns), path)
    assert os.listdir(f"{path}/day=2015-06-01") == kept
    row = carrier_figures(spark, path, FIRST, LAST).first()
    assert (row["flights"], round(row["tails_est"]), row["delays"], row["p50"]) == (3, 3, 2, 7)
    only_first = carrier_figures(spark, path, FIRST, FIRST).first()
    assert (only_first["flights"], only_first["delays"], only_first["p50"]) == (1, 0, None)
