"""Column profiles, row validation rules and exact de-duplication of raw flight rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import flight_date, is_integer_text
from contrail.functions.text import DATE_SQL
from contrail.operators.enrich import small_side
from contrail.tables import MEASURE_COLUMNS


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, 'NA' texts, non-numeric texts and distinct non-null values.

    All columns are unpivoted into (column, value) pairs and reduced to distinct pairs with a
    count in one aggregation (deduplicated per task before the shuffle), then folded per column.
    One pass and one shuffle cover every column's exact distinct count.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    pairs = as_text.unpivot([], df.columns, "column_name", "value")
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.col("column_name").isin(list(text_cols)) if text_cols else F.lit(False)
    value = F.col("value")
    per_col = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(is_text & (value == "NA"), F.col("n"))), F.lit(0)).alias("na_text"),
        F.coalesce(F.sum(F.when(is_text & value.isNotNull() & ~is_integer_text(value),
                                F.col("n"))), F.lit(0)).alias("non_numeric"),
        F.count(value).alias("distinct_values"),
    )
    return per_col.select("column_name", *[F.col(c).cast("bigint") for c in
                                           ["rows", "nulls", "na_text", "non_numeric",
                                            "distinct_values"]])


RULES = ["valid_date", "carrier_known", "airports_present", "times_hhmm", "measures_numeric"]


def _hhmm_ok(c: str) -> F.Column:
    col = F.col(c)
    return col.between(0, 2400) & (F.pmod(col, F.lit(100)) < 60)


def with_rule_failures(flights: DataFrame, carriers: DataFrame, key: str = "Code") -> DataFrame:
    """Flights with ``failed_rules``: the names of the basic field rules each row breaks.

    Carrier codes are checked against the distinct non-null lookup codes by a checked broadcast
    join, which cannot multiply rows.
    """
    codes = (carriers.select(F.col(key).alias("__code")).filter(F.col("__code").isNotNull())
             .distinct().withColumn("__known", F.lit(True)))
    joined = flights.join(small_side(codes), flights["UniqueCarrier"] == F.col("__code"), "left")
    measures_ok = F.lit(True)
    for c in MEASURE_COLUMNS:
        measures_ok = measures_ok & ((F.col(c) == "NA") | is_integer_text(c))
    checks = {
        "valid_date": flight_date().isNotNull(),
        "carrier_known": F.col("__known").isNotNull(),
        "airports_present": (F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
                             & (F.col("Origin") != F.col("Dest"))),
        "times_hhmm": _hhmm_ok("CRSDepTime") & _hhmm_ok("CRSArrTime"),
        "measures_numeric": measures_ok,
    }
    failed = F.filter(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks.items()]),
        lambda x: x.isNotNull())
    return joined.select(*flights.columns, failed.alias("failed_rules"))


# --- cross-check SQL (DuckDB) over the views ``flight_legs`` and ``carrier_codes`` ---

_INT_COLUMNS = ["Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime",
                "FlightNum", "Cancelled", "Diverted"]

FLIGHT_COLUMN_PROFILE_SQL = f"""
WITH t AS (SELECT COLUMNS(*)::VARCHAR FROM flight_legs),
u AS (FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
k AS (SELECT *, column_name NOT IN ({", ".join(repr(c) for c in _INT_COLUMNS)}) AS is_text FROM u)
SELECT column_name, count(*)::BIGINT AS rows, count_if(value IS NULL)::BIGINT AS nulls,
       count_if(is_text AND value = 'NA')::BIGINT AS na_text,
       count_if(is_text AND value IS NOT NULL AND NOT regexp_full_match(value, '-?[0-9]+'))::BIGINT
           AS non_numeric,
       count(DISTINCT value)::BIGINT AS distinct_values
FROM k GROUP BY column_name
"""

_MEASURES_OK_SQL = " AND ".join(
    f"({c} = 'NA' OR regexp_full_match({c}, '-?[0-9]+'))" for c in MEASURE_COLUMNS)

VALIDATE_AND_QUARANTINE_FLIGHTS_SQL = f"""
WITH t AS (
  SELECT coalesce({DATE_SQL} IS NOT NULL, false) AS valid_date,
         coalesce(UniqueCarrier IN (SELECT Code FROM carrier_codes WHERE Code IS NOT NULL), false)
             AS carrier_known,
         coalesce(Origin IS NOT NULL AND Dest IS NOT NULL AND Origin <> Dest, false)
             AS airports_present,
         coalesce(CRSDepTime BETWEEN 0 AND 2400 AND CRSDepTime % 100 < 60
                  AND CRSArrTime BETWEEN 0 AND 2400 AND CRSArrTime % 100 < 60, false) AS times_hhmm,
         coalesce({_MEASURES_OK_SQL}, false) AS measures_numeric
  FROM flight_legs)
SELECT 'valid_date' AS rule, count_if(NOT valid_date)::BIGINT AS failed FROM t
UNION ALL SELECT 'carrier_known', count_if(NOT carrier_known)::BIGINT FROM t
UNION ALL SELECT 'airports_present', count_if(NOT airports_present)::BIGINT FROM t
UNION ALL SELECT 'times_hhmm', count_if(NOT times_hhmm)::BIGINT FROM t
UNION ALL SELECT 'measures_numeric', count_if(NOT measures_numeric)::BIGINT FROM t
"""
