"""Connections between flights at an airport, and how many of them delays and cancellations broke.

Legs meet as counts, not one by one. All legs that reach an airport at one scheduled minute with
one delay form a cell, and so do all that leave it; cells within the connection band are joined
and their counts multiplied. Pairs that would fly straight back are counted the same way, with the
other airport in the cell, and subtracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import flight_date, hhmm_minutes, measure, row_digest
from contrail.functions.text import DATE_SQL, MINUTES_SQL, measure_sql
from contrail.operators.graph import Steps

DAY = 24 * 60


def _clock(column: str) -> F.Column:
    """Minutes after midnight of a real clock time, else null."""
    c = F.col(column)
    return F.when(c.between(0, 2359) & (c % 100 < 60), hhmm_minutes(column))


def scheduled_legs(flights: DataFrame) -> DataFrame:
    """Distinct legs with their scheduled minutes since 1970-01-01 as ``out`` and ``back``, and
    their delays as ``late_out`` and ``late_in``, null if no number.

    A leg arrives on its date, or the day after if its arrival time is the smaller one. Legs
    without a real date, time or airport are left out. Copies are found by a digest of all columns,
    so only what is needed later is moved.
    """
    digest = row_digest(flights.columns)
    day = F.unix_date(flight_date()).cast("bigint") * DAY
    out, back = _clock("CRSDepTime"), _clock("CRSArrTime")
    return (flights.withColumns(digest).select(
        "TailNum", "Origin", "Dest", (day + out).alias("out"),
        (day + back + F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), DAY).otherwise(0)).alias("back"),
        measure("ArrDelay").alias("late_in"), measure("DepDelay").alias("late_out"), *digest)
        .dropna(subset=["Origin", "Dest", "out", "back"]).distinct().drop(*digest))


def airport_minutes(flights: DataFrame) -> DataFrame:
    """Distinct legs counted by (airport, leaves, other, at, real).

    Each leg counts at both ends; ``leaves`` tells which, and ``other`` is the airport at its other
    end. ``at`` is the scheduled minute since 1970-01-01, ``real`` the minute with the delay added,
    or null if the delay is no number.
    """
    legs = scheduled_legs(flights)

    def end(leaves: bool, airport: str, other: str, at: str, late: str) -> F.Column:
        return F.struct(F.lit(leaves).alias("leaves"), F.col(airport).alias("airport"),
                        F.col(other).alias("other"), F.col(at).alias("at"),
                        (F.col(at) + F.col(late)).alias("real"))

    ends = F.array(end(False, "Dest", "Origin", "back", "late_in"),
                   end(True, "Origin", "Dest", "out", "late_out"))
    return (legs.select(F.inline(ends)).groupBy("airport", "leaves", "other", "at", "real")
            .agg(F.count(F.lit(1)).alias("n")))


def _band_pairs(cells: DataFrame, keys: list[str], shortest: int, longest: int) -> DataFrame:
    """Connections and kept connections per airport, between cells with equal ``keys``.

    Time is cut into slots as long as the band is wide, so each arrival looks into two at most.
    """
    width = longest - shortest + 1
    slot = lambda minute: F.floor(minute / width)
    first, last = slot(F.col("at") + shortest), slot(F.col("at") + longest)
    a = cells.filter("NOT leaves").select(
        *keys, F.explode(F.array_distinct(F.array(first, last))).alias("slot"),
        F.struct("at", "real", "n").alias("a"))
    b = cells.filter("leaves").select(*keys, slot(F.col("at")).alias("slot"),
                                      F.struct("at", "real", "n").alias("b"))
    both = F.col("a.n") * F.col("b.n")
    kept = F.coalesce(F.col("b.real") - F.col("a.real") >= shortest, F.lit(False))
    return (a.join(b, [*keys, "slot"])
            .filter((F.col("b.at") - F.col("a.at")).between(shortest, longest))
            .groupBy("airport").agg(F.sum(both).alias("connections"),
                                    F.sum(F.when(kept, both).otherwise(0)).alias("kept")))


def missed_connections(flights: DataFrame, shortest: int = 30, longest: int = 120) -> DataFrame:
    """Scheduled and missed connections per airport: (airport, connections, missed, missed_share).

    A connection is a leg in and a leg out, not back to where the first came from, that is
    scheduled to leave ``shortest`` to ``longest`` minutes after the first arrives. It is missed if
    either delay is no number, as for cancelled legs, or fewer than ``shortest`` minutes remain.
    A leg arrives on its date, or the day after if its arrival time is the smaller one. Exact
    copies of a leg count once; legs without a real date, time or airport take no part.
    """
    cells = Steps(flights.sparkSession, "connections").materialize(airport_minutes(flights))
    merged = cells.groupBy("leaves", "airport", "at", "real").agg(F.sum("n").alias("n"))
    pairs = _band_pairs(merged, ["airport"], shortest, longest)
    back = _band_pairs(cells, ["airport", "other"], shortest, longest)
    total = (pairs.unionByName(back.select("airport", (-F.col("connections")).alias("connections"),
                                           (-F.col("kept")).alias("kept")))
             .groupBy("airport").agg(F.sum("connections").alias("connections"),
                                     F.sum("kept").alias("kept"))
             .filter("connections > 0"))
    missed = F.col("connections") - F.col("kept")
    return total.select("airport", "connections", missed.alias("missed"),
                        (missed / F.col("connections")).alias("missed_share"))


# --- cross-check SQL (DuckDB) over the view ``flight_legs``: every pair of legs ---

SCHEDULED_LEGS_SQL = f"""d AS (SELECT DISTINCT * FROM flight_legs
           WHERE Origin IS NOT NULL AND Dest IS NOT NULL
             AND CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60
             AND CRSArrTime BETWEEN 0 AND 2359 AND CRSArrTime % 100 < 60),
t AS (SELECT TailNum, Origin, Dest, {measure_sql('ArrDelay')} AS late_in, {measure_sql('DepDelay')} AS late_out,
             ({DATE_SQL} - DATE '1970-01-01') * 1440 + {MINUTES_SQL.format(c='CRSDepTime')} AS dep,
             ({DATE_SQL} - DATE '1970-01-01') * 1440 + {MINUTES_SQL.format(c='CRSArrTime')}
                 + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END AS arr FROM d)"""

MISSED_CONNECTIONS_BY_AIRPORT_SQL = f"""
WITH {SCHEDULED_LEGS_SQL},
p AS (SELECT a.Dest AS airport,
             coalesce((b.dep + b.late_out) - (a.arr + a.late_in) < 30, true) AS missed
      FROM t a JOIN t b ON a.Dest = b.Origin AND b.Dest <> a.Origin
           AND b.dep BETWEEN a.arr + 30 AND a.arr + 120)
SELECT airport, count(*)::BIGINT AS connections, count_if(missed)::BIGINT AS missed,
       count_if(missed) / count(*)::DOUBLE AS missed_share
FROM p GROUP BY airport
"""
