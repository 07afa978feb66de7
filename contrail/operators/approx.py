"""Cheap estimates: distinct counts, percentiles, row samples and heavy-hitter routes.

The sketches are Spark's mergeable aggregates (HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for percentiles), so each task builds a small sketch per group and only
sketches cross the shuffle, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import measure


def approx_distinct_tails_per_carrier(flights: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct tail numbers per carrier (relative standard error ``rsd``)."""
    return (flights.filter(F.col("UniqueCarrier").isNotNull() & F.col("TailNum").isNotNull())
            .groupBy("UniqueCarrier")
            .agg(F.approx_count_distinct("TailNum", rsd).cast("double").alias("tails_est")))


def approx_delay_percentiles_by_airport(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile departure delay per origin.

    The rank error of each percentile is at most n / ``accuracy``.
    """
    dep = measure("DepDelay")
    stats = (flights.filter(F.col("Origin").isNotNull() & dep.isNotNull())
             .withColumn("dep", dep)
             .groupBy("Origin").agg(
                 F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("dep", [0.5, 0.9, 0.99], accuracy).alias("p")))
    return stats.select("Origin", F.col("n").cast("bigint"),
                        *[F.col("p")[i].cast("int").alias(name)
                          for i, name in enumerate(["p50", "p90", "p99"])])


def sampled_flights_per_carrier(flights: DataFrame, fraction: float = 0.01,
                                seed: int = 17) -> DataFrame:
    """Flights per carrier estimated from a Bernoulli sample that keeps each row with ``fraction``.

    The sample is seeded per partition, so a retried task keeps the same rows.
    """
    sample = flights.select("UniqueCarrier").sample(withReplacement=False, fraction=fraction,
                                                    seed=seed)
    return (sample.groupBy("UniqueCarrier").agg(F.count(F.lit(1)).alias("sampled"))
            .withColumn("flights_est", (F.col("sampled") / F.lit(fraction)).cast("double")))


def heavy_hitter_routes(flights: DataFrame, support: float = 0.005) -> DataFrame:
    """Directed routes that carry at least ``support`` of all flight rows.

    Route counts are exact: the group-by pre-aggregates per task, so the shuffle carries at most
    one row per route and task, and the threshold needs one more number, the total row count.
    """
    total = flights.count()
    threshold = support * total
    return (flights.filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
            .groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= F.lit(threshold))
            .select("Origin", "Dest", F.col("n").cast("double").alias("flights_est")))
