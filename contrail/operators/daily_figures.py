"""Stored daily summaries per carrier, from which questions about any range of dates are answered.

A summary holds exact counts and two sketches that merge: a HyperLogLog sketch of the aircraft
and a KLL sketch of the departure delays. An aircraft seen on several days counts once, and
percentiles come out as delays that occurred. Sketches have a bounded size, so what a range query
reads grows with its carriers and days, not with the flights.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import flight_date, measure
from contrail.sources.parquet import write_partitions_overwrite

TAIL_BITS = 12       # standard error of the aircraft count about 1.6%
DELAY_ITEMS = 1600   # rank error of a percentile about 0.3%

_SCHEMA = ("UniqueCarrier string, flights bigint, tails binary, delays bigint, delay_sketch binary, "
           "day date")


def daily_figures(flights: DataFrame) -> DataFrame:
    """One summary per carrier and day. Flights without a carrier or a real date are left out."""
    # The sketch ignores empty text, so each tail number gets a character in front.
    tail = F.concat(F.lit("="), "TailNum")
    return (flights.select("UniqueCarrier", tail.alias("tail"), measure("DepDelay").alias("delay"),
                           flight_date().alias("day"))
            .filter(F.col("UniqueCarrier").isNotNull() & F.col("day").isNotNull())
            .groupBy("UniqueCarrier", "day")
            .agg(F.count(F.lit(1)).alias("flights"), F.hll_sketch_agg("tail", TAIL_BITS).alias("tails"),
                 F.count("delay").alias("delays"),
                 F.kll_sketch_agg_bigint("delay", DELAY_ITEMS).alias("delay_sketch")))


def store_daily_figures(flights: DataFrame, path: str) -> None:
    """Summarise ``flights`` and replace the summaries of the days in it; other days stay.

    To renew a day, pass all of its flights.
    """
    figures = daily_figures(flights)
    write_partitions_overwrite(figures.repartition("day"), path, ["day"])


def carrier_figures(spark: SparkSession, path: str, first: datetime.date,
                    last: datetime.date) -> DataFrame:
    """Flights, distinct aircraft and delay percentiles per carrier from ``first`` to ``last``, both
    included, from the stored summaries alone."""
    merged = (spark.read.schema(_SCHEMA).parquet(path).filter(F.col("day").between(first, last))
              .groupBy("UniqueCarrier")
              .agg(F.sum("flights").alias("flights"),
                   F.hll_sketch_estimate(F.hll_union_agg("tails")).cast("double").alias("tails_est"),
                   F.sum("delays").alias("delays"),
                   F.kll_merge_agg_bigint(F.when(F.col("delays") > 0, F.col("delay_sketch")))
                   .alias("sketch")))
    at = lambda q: F.when(F.col("delays") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)))
    return merged.select("UniqueCarrier", "flights", "tails_est", "delays",
                         *[at(q).cast("int").alias(name)
                           for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))])
