"""Publish flights with exactly one airline name each, once an audit of the new rows has passed.

Layout of a published table: ``data/version=<n>`` holds all flights of a run, those with a name
apart from those without. ``approved/version=<n>`` is written after the audit. Readers take the
newest approved version, so they see the old table or the new one whole, and what a failed or
stopped run has left is never read. One run at a time may publish to a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import is_blank
from contrail.operators.enrich import enrich
from contrail.sources.folders import path_exists, subfolders
from contrail.tables import FACT_KEY, LABEL, LOOKUP_KEY, LOOKUP_LABEL

_LOWER = "abcdefghijklmnopqrstuvwxyz"


class AuditFailed(RuntimeError):
    """The new rows were not published."""


def trimmed(c: str | Column) -> Column:
    """Text without characters up to U+0020 at both ends."""
    return F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def _code(c: str) -> Column:
    """A code as it is compared: trimmed, a-z in upper case; null if blank."""
    return F.nullif(F.translate(trimmed(c), _LOWER, _LOWER.upper()), F.lit(""))


def named_flights(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Every flight once, with the first name (in code point order) listed for its code.

    Codes match whatever their case and padding. A flight with a name gets its code repaired, one
    without stays as it is.
    """
    names = (carriers.select(_code(LOOKUP_KEY).alias("__listed"), trimmed(LOOKUP_LABEL).alias(LABEL))
             .filter(F.col("__listed").isNotNull() & (F.col(LABEL) != ""))
             .groupBy("__listed").agg(F.min(LABEL).alias(LABEL)))
    joined = enrich(flights.withColumn("__code", _code(FACT_KEY)), names, "__code", "__listed",
                    how="left", strategy="broadcast")
    repaired = F.when(F.col(LABEL).isNotNull(), F.col("__code")).otherwise(F.col(FACT_KEY))
    return joined.withColumn(FACT_KEY, repaired).drop("__code")


def _versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(n.removeprefix("version=")) for n in subfolders(spark, folder)
                  if n.startswith("version="))


def _rows(spark: SparkSession, table: str, named: bool) -> DataFrame:
    approved = [n for n in _versions(spark, f"{table}/approved")
                if path_exists(spark, f"{table}/approved/version={n}/_SUCCESS")]
    if not approved:
        raise FileNotFoundError(f"nothing has been published at {table}")
    return _version_rows(spark, f"{table}/data/version={approved[-1]}", named)


def _version_rows(spark: SparkSession, version: str, named: bool) -> DataFrame:
    return spark.read.parquet(version).filter(F.col("named") == named).drop("named")


def published_flights(spark: SparkSession, table: str) -> DataFrame:
    """The flights of the newest approved version that have a name."""
    return _rows(spark, table, True)


def quarantined_flights(spark: SparkSession, table: str) -> DataFrame:
    """The flights that the newest approved version left out, unchanged."""
    return _rows(spark, table, False).drop(LABEL)


def publish_flights(flights: DataFrame, carriers: DataFrame, table: str) -> int:
    """Write a new version, audit it and approve it; returns its number.

    The audit: published and quarantined rows add up to all flights, and no published code or name
    is blank. Otherwise ``AuditFailed`` is raised and the published table stays as it was.
    """
    spark = flights.sparkSession
    number = max(_versions(spark, f"{table}/data"), default=0) + 1
    version = f"{table}/data/version={number}"
    (named_flights(flights, carriers).withColumn("named", F.col(LABEL).isNotNull())
     .write.partitionBy("named").parquet(version))

    blank = F.col("named") & (is_blank(FACT_KEY) | is_blank(LABEL))
    found = spark.read.parquet(version).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("named").alias("published"),
        F.count_if(blank).alias("blank")).first()
    expected = flights.count()
    if found["rows"] != expected or found["blank"]:
        raise AuditFailed(f"version {number} of {table}: {found['rows']} rows for {expected} flights, "
                          f"{found['blank']} with a blank code or name")
    (spark.createDataFrame([(found["published"], expected - found["published"])],
                           "published bigint, quarantined bigint")
     .write.parquet(f"{table}/approved/version={number}"))
    return number


# --- cross-check SQL (DuckDB) over the views ``flight_legs`` and ``carrier_codes`` ---

_TRIM = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_CODE = f"translate({_TRIM}, '{_LOWER}', '{_LOWER.upper()}')"

PUBLISHED_FLIGHTS_SQL = f"""
WITH names AS (SELECT {_CODE.format(c='Code')} AS code, min({_TRIM.format(c='Description')}) AS name
               FROM carrier_codes
               WHERE {_TRIM.format(c='Description')} <> '' AND {_TRIM.format(c='Code')} <> ''
               GROUP BY 1)
SELECT f.* REPLACE (names.code AS UniqueCarrier), names.name AS AirlineName
FROM flight_legs f JOIN names ON {_CODE.format(c='f.UniqueCarrier')} = names.code
"""
