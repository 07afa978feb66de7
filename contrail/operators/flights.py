"""Flight analytics per carrier and per time unit.

All of these are aggregations with map-side partial aggregation, so a carrier that flies a
third of all legs still leaves one partial row per task before the shuffle. Windows run only
over already-aggregated rows (one per carrier and day or month), never over raw legs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import flight_date, hhmm_minutes, measure, operated, row_digest
from contrail.functions.text import DATE_SQL, MINUTES_SQL, measure_sql
from contrail.operators.graph import Steps

ON_TIME_MINUTES = 15


def _ratio(num, den) -> F.Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num, den).cast("double")


def flights_per_carrier_month(flights: DataFrame) -> DataFrame:
    """Flights and cancellations per carrier code and calendar month; null code is a group."""
    return flights.groupBy("UniqueCarrier", "Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
    )


def carrier_on_time_rate(flights: DataFrame) -> DataFrame:
    """Share of operated flights with a numeric arrival delay under 15 minutes, per carrier."""
    arr = measure("ArrDelay")
    counted = operated() & arr.isNotNull()
    agg = flights.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(counted).alias("operated"),
        F.count_if(counted & (arr < ON_TIME_MINUTES)).alias("on_time"),
        F.avg(F.when(counted, arr)).alias("mean_arr_delay"),
    )
    return agg.select("UniqueCarrier", "flights", "operated", "on_time",
                      _ratio(F.col("on_time"), F.col("operated")).alias("on_time_rate"),
                      F.col("mean_arr_delay").cast("double"))


def cancellations_by_carrier_and_cause(flights: DataFrame) -> DataFrame:
    """Cancelled flights per carrier and cause code, with their share of the carrier's rows."""
    per_code = flights.groupBy("UniqueCarrier", "CancellationCode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
    )
    carrier_rows = F.sum("rows").over(Window.partitionBy("UniqueCarrier"))
    return (per_code.withColumn("carrier_rows", carrier_rows)
            .filter(F.col("cancelled") > 0)
            .select("UniqueCarrier", "CancellationCode", "cancelled",
                    (F.col("cancelled") / F.col("carrier_rows")).cast("double").alias("share")))


def delay_cause_minutes_by_carrier(flights: DataFrame) -> DataFrame:
    """Rows with a numeric carrier delay and the minutes reported for each delay cause."""
    causes = [("CarrierDelay", "carrier_min"), ("WeatherDelay", "weather_min"),
              ("NASDelay", "nas_min"), ("SecurityDelay", "security_min"),
              ("LateAircraftDelay", "late_aircraft_min")]
    return flights.groupBy("UniqueCarrier").agg(
        F.count_if(measure("CarrierDelay").isNotNull()).alias("delayed"),
        *[F.coalesce(F.sum(measure(src)), F.lit(0)).cast("bigint").alias(dst)
          for src, dst in causes],
    )


def departure_hour_delay_profile(flights: DataFrame) -> DataFrame:
    """Per scheduled departure hour: flights, cancellations, mean delay, share delayed 15+."""
    dep = measure("DepDelay")
    return (flights.withColumn("hour", F.expr("CRSDepTime div 100").cast("int"))
            .groupBy("hour").agg(
                F.count(F.lit(1)).alias("flights"),
                F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
                F.avg(dep).cast("double").alias("mean_dep_delay"),
                _ratio(F.count_if(dep >= ON_TIME_MINUTES), F.count(dep)).alias("delayed_share"),
            ))


def delay_by_day_of_week(flights: DataFrame) -> DataFrame:
    """Arrival delay per carrier and day of week, over operated flights with a numeric delay."""
    arr = measure("ArrDelay")
    return (flights.filter(operated() & arr.isNotNull())
            .groupBy("UniqueCarrier", "DayOfWeek").agg(
                F.count(F.lit(1)).alias("flights"),
                F.avg(arr).cast("double").alias("mean_arr_delay"),
                (F.count_if(arr >= ON_TIME_MINUTES) / F.count(F.lit(1))).cast("double")
                .alias("p_late"),
            ))


def airport_daily_departures(flights: DataFrame) -> DataFrame:
    """Scheduled departures and cancellations per origin airport and valid calendar day."""
    return (flights.withColumn("flight_date", flight_date())
            .filter(F.col("flight_date").isNotNull())
            .groupBy("Origin", "flight_date").agg(
                F.count(F.lit(1)).alias("departures"),
                F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
            ))


def tail_daily_utilisation(flights: DataFrame) -> DataFrame:
    """Legs flown, airborne minutes and carriers per tail number and day."""
    flown = F.col("Cancelled") == 0
    return (flights.withColumn("flight_date", flight_date())
            .filter(F.col("flight_date").isNotNull() & F.col("TailNum").isNotNull())
            .groupBy("TailNum", "flight_date").agg(
                F.count_if(flown).alias("legs"),
                F.coalesce(F.sum(F.when(flown, measure("AirTime"))), F.lit(0)).cast("bigint")
                .alias("air_minutes"),
                F.countDistinct("UniqueCarrier").alias("carriers"),
            ))


def aircraft_turnaround_gaps(flights: DataFrame, partitions: int | None = None) -> DataFrame:
    """Scheduled ground time between consecutive legs of one aircraft on one day.

    Exact repeated rows count once. Legs are ordered by scheduled departure, then Origin, Dest
    and flight number, then by the columns up to the scheduled arrival; legs that still tie give the
    same result in any order. Later columns only tell copies apart, for which a digest stands in.

    No (tail, day) group is ever handled by one task as a whole, since junk tail numbers can
    gather many legs: the legs are range-partitioned by their full order, numbered and lagged
    within each (partition, tail, day) piece, and pieces are stitched together from a small
    summary (rows and last leg per piece) that carries numbering offsets and the previous leg
    across partition boundaries.
    """
    digest = row_digest(flights.columns)
    cols = flights.columns[:flights.columns.index("CRSArrTime") + 1]
    keys = ["CRSDepTime", "Origin", "Dest", "FlightNum"]
    cols = keys + [c for c in cols if c not in [*keys, "TailNum"]]
    legs = (flights.withColumns(digest).filter((F.col("Cancelled") == 0) & F.col("TailNum").isNotNull())
            .withColumn("flight_date", flight_date())
            .filter(F.col("flight_date").isNotNull())
            .select("TailNum", "flight_date", *cols, *digest).distinct().drop(*digest))
    order = [F.asc_nulls_last(c) for c in cols]
    n = partitions or int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (legs.repartitionByRange(n, F.col("TailNum"), F.col("flight_date"), *order)
              .withColumn("piece", F.spark_partition_id()))
    group = ["TailNum", "flight_date"]
    w = Window.partitionBy("piece", *group).orderBy(*order)
    # Written once: both uses below need the same pieces, and neither sorts the legs again.
    local = Steps(flights.sparkSession, "turnarounds").materialize(ranged.select(
        *group, "piece", "Origin", "Dest", "CRSDepTime", "CRSArrTime",
        F.row_number().over(w).alias("pos"), F.lag("Dest").over(w).alias("prev_dest"),
        F.lag("CRSArrTime").over(w).alias("prev_arr")))
    pieces = local.groupBy("piece", *group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by(F.struct("Dest", "CRSArrTime"), "pos").alias("last"))
    across = Window.partitionBy(*group).orderBy("piece")
    stitched = pieces.select(
        "piece", *group,
        F.coalesce(F.sum("rows").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"),
        F.lag("last").over(across).alias("before"))
    seq = (local.join(stitched, ["piece", *group])
           .select(*group, "Origin", "CRSDepTime",
                   (F.col("pos") + F.col("offset")).alias("leg_no"),
                   F.when(F.col("pos") == 1, F.col("before.Dest")).otherwise(F.col("prev_dest"))
                   .alias("prev_dest"),
                   F.when(F.col("pos") == 1, F.col("before.CRSArrTime"))
                   .otherwise(F.col("prev_arr")).alias("prev_arr")))
    return (seq.filter(F.col("leg_no") >= 2).select(
        "TailNum", "flight_date", F.col("leg_no").cast("int"), "prev_dest", "Origin",
        (hhmm_minutes("CRSDepTime") - hhmm_minutes("prev_arr")).cast("int").alias("gap_minutes"),
        (F.col("prev_dest") == F.col("Origin")).alias("same_airport")))


def _operated_arrivals(flights: DataFrame) -> DataFrame:
    arr = measure("ArrDelay")
    return (flights.filter(operated() & arr.isNotNull() & F.col("UniqueCarrier").isNotNull())
            .withColumn("arr", arr))


def carrier_monthly_delay_rank(flights: DataFrame) -> DataFrame:
    """Carriers ranked within each month by mean arrival delay, worst first (competition rank)."""
    monthly = (_operated_arrivals(flights).groupBy("Year", "Month", "UniqueCarrier")
               .agg(F.count(F.lit(1)).alias("flights"),
                    F.avg("arr").cast("double").alias("mean_arr_delay")))
    w = Window.partitionBy("Year", "Month").orderBy(F.desc("mean_arr_delay"))
    return monthly.withColumn("rank", F.rank().over(w).cast("int"))


def carrier_daily_on_time(flights: DataFrame) -> DataFrame:
    """Per carrier and valid day: operated flights with a numeric delay and the on-time ones."""
    return (_operated_arrivals(flights).withColumn("flight_date", flight_date())
            .filter(F.col("flight_date").isNotNull())
            .groupBy("UniqueCarrier", "flight_date").agg(
                F.count(F.lit(1)).alias("n"),
                F.count_if(F.col("arr") < ON_TIME_MINUTES).alias("on_time"),
                F.avg("arr").alias("mean_delay")))


def carrier_on_time_rolling_7day(flights: DataFrame) -> DataFrame:
    """Each carrier's on-time rate over calendar days d-6 .. d, for every day it flew."""
    daily = carrier_daily_on_time(flights).withColumn("day", F.unix_date("flight_date"))
    w = Window.partitionBy("UniqueCarrier").orderBy("day").rangeBetween(-6, 0)
    rolled = daily.select("UniqueCarrier", "flight_date",
                          F.sum("n").over(w).alias("flights_7d"),
                          F.sum("on_time").over(w).alias("on_time_7d"))
    return rolled.select("UniqueCarrier", "flight_date",
                         F.col("flights_7d").cast("bigint"), F.col("on_time_7d").cast("bigint"),
                         (F.col("on_time_7d") / F.col("flights_7d")).cast("double")
                         .alias("rate_7d"))


def carrier_delay_anomaly_days(flights: DataFrame, min_flights: int = 5,
                               z_threshold: float = 3.0) -> DataFrame:
    """Days when a carrier's mean arrival delay is ``z_threshold`` deviations above its usual.

    The usual level is the mean and population deviation of the carrier's daily means.
    """
    daily = carrier_daily_on_time(flights)
    w = Window.partitionBy("UniqueCarrier")
    scored = (daily.withColumn("mu", F.avg("mean_delay").over(w))
              .withColumn("sigma", F.stddev_pop("mean_delay").over(w))
              .withColumn("z", (F.col("mean_delay") - F.col("mu")) / F.col("sigma")))
    return (scored.filter((F.col("n") >= min_flights) & (F.col("sigma") > 0)
                          & (F.col("z") >= z_threshold))
            .select("UniqueCarrier", "flight_date", F.col("n").cast("bigint").alias("flights"),
                    F.col("mean_delay").cast("double"), F.col("z").cast("double")))


def flights_rollup_by_year_month_carrier(flights: DataFrame) -> DataFrame:
    """Flight counts at (year, month, carrier), (year, month), (year) and grand-total levels.

    The finest level is aggregated first, so the rollup's row expansion runs over one row per
    carrier and month instead of over every leg.
    """
    finest = flights.groupBy("Year", "Month", "UniqueCarrier").agg(
        F.count(F.lit(1)).alias("n"))
    rolled = finest.rollup("Year", "Month", "UniqueCarrier").agg(
        F.sum("n").alias("flights"), F.grouping_id().alias("gid"))
    level = (F.lit(3) - F.bit_count(F.col("gid"))).cast("int")
    return rolled.select(level.alias("level"), "Year", "Month", "UniqueCarrier",
                         F.col("flights").cast("bigint"))


def carrier_year_over_year_growth(flights: DataFrame, base_year: int = 2014,
                                  next_year: int = 2015) -> DataFrame:
    """Flights per carrier in two years and the relative growth from the first to the second."""
    base, nxt = f"flights_{base_year}", f"flights_{next_year}"
    counts = (flights.filter(F.col("UniqueCarrier").isNotNull()
                             & F.col("Year").isin(base_year, next_year))
              .groupBy("UniqueCarrier").agg(
                  F.count_if(F.col("Year") == base_year).alias(base),
                  F.count_if(F.col("Year") == next_year).alias(nxt)))
    return counts.withColumn(
        "growth", _ratio(F.col(nxt) - F.col(base), F.col(base)))


# --- cross-check SQL (DuckDB) over the view ``flight_legs``, used to test the functions above ---

_ARR = measure_sql("ArrDelay")
_DEP = measure_sql("DepDelay")
_OPERATED = "Cancelled = 0 AND Diverted = 0"

FLIGHTS_PER_CARRIER_MONTH_SQL = """
SELECT UniqueCarrier, Year, Month, count(*)::BIGINT AS flights,
       count_if(Cancelled = 1)::BIGINT AS cancelled
FROM flight_legs GROUP BY UniqueCarrier, Year, Month
"""

CARRIER_ON_TIME_RATE_SQL = f"""
WITH t AS (SELECT UniqueCarrier, ({_OPERATED}) AND {_ARR} IS NOT NULL AS counted, {_ARR} AS arr
           FROM flight_legs)
SELECT UniqueCarrier, count(*)::BIGINT AS flights, count_if(counted)::BIGINT AS operated,
       count_if(counted AND arr < 15)::BIGINT AS on_time,
       (CASE WHEN count_if(counted) > 0
             THEN count_if(counted AND arr < 15) / count_if(counted) END)::DOUBLE AS on_time_rate,
       avg(CASE WHEN counted THEN arr END)::DOUBLE AS mean_arr_delay
FROM t GROUP BY UniqueCarrier
"""

CANCELLATIONS_BY_CARRIER_AND_CAUSE_SQL = """
WITH c AS (SELECT UniqueCarrier, count(*) AS n FROM flight_legs GROUP BY UniqueCarrier)
SELECT f.UniqueCarrier, f.CancellationCode, count(*)::BIGINT AS cancelled,
       (count(*) / any_value(c.n))::DOUBLE AS share
FROM flight_legs f JOIN c ON f.UniqueCarrier IS NOT DISTINCT FROM c.UniqueCarrier
WHERE f.Cancelled = 1
GROUP BY f.UniqueCarrier, f.CancellationCode
"""

DELAY_CAUSE_MINUTES_BY_CARRIER_SQL = f"""
SELECT UniqueCarrier, count({measure_sql("CarrierDelay")})::BIGINT AS delayed,
       coalesce(sum({measure_sql("CarrierDelay")}), 0)::BIGINT AS carrier_min,
       coalesce(sum({measure_sql("WeatherDelay")}), 0)::BIGINT AS weather_min,
       coalesce(sum({measure_sql("NASDelay")}), 0)::BIGINT AS nas_min,
       coalesce(sum({measure_sql("SecurityDelay")}), 0)::BIGINT AS security_min,
       coalesce(sum({measure_sql("LateAircraftDelay")}), 0)::BIGINT AS late_aircraft_min
FROM flight_legs GROUP BY UniqueCarrier
"""

DEPARTURE_HOUR_DELAY_PROFILE_SQL = f"""
WITH t AS (SELECT (CRSDepTime // 100)::INTEGER AS hour, Cancelled, {_DEP} AS dep FROM flight_legs)
SELECT hour, count(*)::BIGINT AS flights, count_if(Cancelled = 1)::BIGINT AS cancelled,
       avg(dep)::DOUBLE AS mean_dep_delay,
       (CASE WHEN count(dep) > 0 THEN count_if(dep >= 15) / count(dep) END)::DOUBLE AS delayed_share
FROM t GROUP BY hour
"""

DELAY_BY_DAY_OF_WEEK_SQL = f"""
WITH t AS (SELECT UniqueCarrier, DayOfWeek, {_ARR} AS arr FROM flight_legs WHERE {_OPERATED})
SELECT UniqueCarrier, DayOfWeek, count(*)::BIGINT AS flights, avg(arr)::DOUBLE AS mean_arr_delay,
       (count_if(arr >= 15) / count(*))::DOUBLE AS p_late
FROM t WHERE arr IS NOT NULL GROUP BY UniqueCarrier, DayOfWeek
"""

AIRPORT_DAILY_DEPARTURES_SQL = f"""
WITH t AS (SELECT Origin, {DATE_SQL} AS flight_date, Cancelled FROM flight_legs)
SELECT Origin, flight_date, count(*)::BIGINT AS departures,
       count_if(Cancelled = 1)::BIGINT AS cancelled
FROM t WHERE flight_date IS NOT NULL GROUP BY Origin, flight_date
"""

TAIL_DAILY_UTILISATION_SQL = f"""
WITH t AS (SELECT TailNum, {DATE_SQL} AS flight_date, Cancelled, {measure_sql("AirTime")} AS air,
                  UniqueCarrier
           FROM flight_legs WHERE TailNum IS NOT NULL)
SELECT TailNum, flight_date, count_if(Cancelled = 0)::BIGINT AS legs,
       coalesce(sum(CASE WHEN Cancelled = 0 THEN air END), 0)::BIGINT AS air_minutes,
       count(DISTINCT UniqueCarrier)::BIGINT AS carriers
FROM t WHERE flight_date IS NOT NULL GROUP BY TailNum, flight_date
"""

AIRCRAFT_TURNAROUND_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM flight_legs WHERE Cancelled = 0 AND TailNum IS NOT NULL),
t AS (SELECT *, {DATE_SQL} AS flight_date FROM d),
s AS (SELECT TailNum, flight_date, Origin, CRSDepTime,
             row_number() OVER w AS leg_no, lag(Dest) OVER w AS prev_dest,
             lag(CRSArrTime) OVER w AS prev_arr
      FROM t WHERE flight_date IS NOT NULL
      WINDOW w AS (PARTITION BY TailNum, flight_date
                   ORDER BY CRSDepTime, Origin, Dest, FlightNum, Year, Month, DayofMonth,
                            DayOfWeek, DepTime, ArrTime, CRSArrTime, UniqueCarrier, TailNum,
                            ActualElapsedTime, CRSElapsedTime, AirTime, ArrDelay, DepDelay,
                            Distance, TaxiIn, TaxiOut, Cancelled, CancellationCode, Diverted,
                            CarrierDelay, WeatherDelay, NASDelay, SecurityDelay,
                            LateAircraftDelay))
SELECT TailNum, flight_date, leg_no::INTEGER AS leg_no, prev_dest, Origin,
       ({MINUTES_SQL.format(c="CRSDepTime")} - {MINUTES_SQL.format(c="prev_arr")})::INTEGER
           AS gap_minutes,
       prev_dest = Origin AS same_airport
FROM s WHERE leg_no >= 2
"""

_OPERATED_ARRIVALS_SQL = f"""
SELECT Year, Month, UniqueCarrier, {DATE_SQL} AS flight_date, {_ARR} AS arr FROM flight_legs
WHERE {_OPERATED} AND UniqueCarrier IS NOT NULL AND {_ARR} IS NOT NULL
"""

CARRIER_MONTHLY_DELAY_RANK_SQL = f"""
WITH t AS ({_OPERATED_ARRIVALS_SQL}),
g AS (SELECT Year, Month, UniqueCarrier, count(*) AS flights, avg(arr) AS mean_arr_delay
      FROM t GROUP BY Year, Month, UniqueCarrier)
SELECT Year, Month, UniqueCarrier, flights::BIGINT AS flights, mean_arr_delay::DOUBLE AS mean_arr_delay,
       (rank() OVER (PARTITION BY Year, Month ORDER BY mean_arr_delay DESC))::INTEGER AS rank
FROM g
"""

CARRIER_ON_TIME_ROLLING_7DAY_SQL = f"""
WITH t AS ({_OPERATED_ARRIVALS_SQL}),
d AS (SELECT UniqueCarrier, flight_date, count(*) AS n, count_if(arr < 15) AS ot
      FROM t WHERE flight_date IS NOT NULL GROUP BY UniqueCarrier, flight_date)
SELECT UniqueCarrier, flight_date, (sum(n) OVER w)::BIGINT AS flights_7d,
       (sum(ot) OVER w)::BIGINT AS on_time_7d, (sum(ot) OVER w / sum(n) OVER w)::DOUBLE AS rate_7d
FROM d
WINDOW w AS (PARTITION BY UniqueCarrier ORDER BY flight_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

CARRIER_DELAY_ANOMALY_DAYS_SQL = f"""
WITH t AS ({_OPERATED_ARRIVALS_SQL}),
d AS (SELECT UniqueCarrier, flight_date, count(*) AS n, avg(arr) AS mean_delay
      FROM t WHERE flight_date IS NOT NULL GROUP BY UniqueCarrier, flight_date),
s AS (SELECT *, avg(mean_delay) OVER (PARTITION BY UniqueCarrier) AS mu,
             stddev_pop(mean_delay) OVER (PARTITION BY UniqueCarrier) AS sigma FROM d)
SELECT UniqueCarrier, flight_date, n::BIGINT AS flights, mean_delay::DOUBLE AS mean_delay,
       ((mean_delay - mu) / sigma)::DOUBLE AS z
FROM s WHERE n >= 5 AND sigma > 0 AND (mean_delay - mu) / sigma >= 3
"""

FLIGHTS_ROLLUP_BY_YEAR_MONTH_CARRIER_SQL = """
SELECT (3 - grouping(Year) - grouping(Month) - grouping(UniqueCarrier))::INTEGER AS level,
       Year, Month, UniqueCarrier, count(*)::BIGINT AS flights
FROM flight_legs GROUP BY ROLLUP (Year, Month, UniqueCarrier)
"""

CARRIER_YEAR_OVER_YEAR_GROWTH_SQL = """
SELECT UniqueCarrier, count_if(Year = 2014)::BIGINT AS flights_2014,
       count_if(Year = 2015)::BIGINT AS flights_2015,
       (CASE WHEN count_if(Year = 2014) > 0
             THEN (count_if(Year = 2015) - count_if(Year = 2014)) / count_if(Year = 2014)
        END)::DOUBLE AS growth
FROM flight_legs WHERE UniqueCarrier IS NOT NULL AND Year IN (2014, 2015)
GROUP BY UniqueCarrier
"""

DAILY_DEPARTURE_WINDOWS_SQL = f"""
WITH t AS (SELECT Origin, {DATE_SQL} AS d, {MINUTES_SQL.format(c="CRSDepTime")} AS m FROM flight_legs),
e AS (SELECT Origin, d::TIMESTAMP + to_minutes(m::BIGINT) AS event_time FROM t WHERE d IS NOT NULL)
SELECT Origin, date_trunc('day', event_time)::TIMESTAMP AS window_start, count(*)::BIGINT AS departures
FROM e WHERE event_time IS NOT NULL GROUP BY Origin, date_trunc('day', event_time)
"""
