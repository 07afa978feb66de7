"""Health of a lookup against the fact table that joins to it.

Codes match by exact SQL equality, as in the enrichment join: case and spaces matter and null
matches nothing. The fact side is always reduced to one row per code before it meets the
lookup, so the joins here move at most one row per distinct code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import is_blank, truncate_label
from contrail.functions.text import BLANK_SQL, TRUNCATE_SQL
from contrail.operators.enrich import small_side


def duplicate_codes(lookup: DataFrame, key: str = "Code", label: str = "Description") -> DataFrame:
    """Lookup codes listed two or more times, with the number of distinct non-null labels."""
    return (lookup.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("copies"),
                              F.countDistinct(label).alias("distinct_names"))
            .filter(F.col("copies") >= 2))


def fact_code_counts(fact: DataFrame, fact_key: str = "UniqueCarrier") -> DataFrame:
    """Rows per distinct fact code, null included: the fact table reduced to one row per code."""
    return fact.groupBy(fact_key).agg(F.count(F.lit(1)).alias("flights"))


def unmatched_codes(fact: DataFrame, lookup: DataFrame, fact_key: str = "UniqueCarrier",
                    key: str = "Code") -> DataFrame:
    """Fact codes equal to no lookup code, with their row counts; null codes form one row."""
    codes = lookup.select(F.col(key).alias("__code")).filter(F.col("__code").isNotNull()).distinct()
    per_code = fact_code_counts(fact, fact_key)
    return per_code.join(small_side(codes), per_code[fact_key] == F.col("__code"), "left_anti")


def join_fanout(fact: DataFrame, lookup: DataFrame, fact_key: str = "UniqueCarrier",
                key: str = "Code") -> DataFrame:
    """For each duplicated code that some fact uses: facts, copies and the extra joined rows."""
    dups = duplicate_codes(lookup, key).select(key, "copies")
    per_code = fact_code_counts(fact, fact_key)
    joined = per_code.join(small_side(dups), per_code[fact_key] == dups[key])
    return joined.select(
        dups[key].alias(key), F.col("flights").cast("bigint"), F.col("copies").cast("bigint"),
        (F.col("flights") * (F.col("copies") - 1)).cast("bigint").alias("extra_rows"))


def unused_codes(fact: DataFrame, lookup: DataFrame, fact_key: str = "UniqueCarrier",
                 key: str = "Code") -> DataFrame:
    """Lookup rows whose code no fact uses; null codes are always listed, repeats stay."""
    used = fact.select(F.col(fact_key).alias("__used")).filter(F.col("__used").isNotNull()).distinct()
    return lookup.join(used, lookup[key] == F.col("__used"), "left_anti")


def flag_blank_labels(lookup: DataFrame, label: str = "Description") -> DataFrame:
    """Every lookup row with ``blank``: null, empty, or only characters up to U+0020."""
    return lookup.withColumn("blank", is_blank(label))


def truncate_labels(lookup: DataFrame, label: str = "Description", width: int = 28,
                    out: str = "short_name") -> DataFrame:
    """Every lookup row with the label shortened to ``width`` code points for display."""
    return lookup.withColumn(out, truncate_label(label, width))


def join_key_skew(fact: DataFrame, lookup: DataFrame, partitions: int,
                  fact_key: str = "UniqueCarrier", key: str = "Code") -> DataFrame:
    """How hot each fact join key is, to decide on salting before a shuffle join.

    Per fact code: its rows, share of all fact rows, the lookup rows it matches, and
    ``fair_shares`` = rows / (all rows / ``partitions``), the number of partitions' worth of
    rows a plain hash partitioning would put in one task. Keys above 1 need splitting.
    """
    per_code = fact_code_counts(fact, fact_key)
    copies = (lookup.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("lookup_rows")))
    total = F.lit(fact.count())
    joined = per_code.join(small_side(copies), per_code[fact_key] == copies[key], "left")
    return joined.select(
        fact_key, F.col("flights").cast("bigint"),
        (F.col("flights") / total).cast("double").alias("share"),
        F.coalesce("lookup_rows", F.lit(0)).cast("bigint").alias("lookup_rows"),
        (F.col("flights") * F.lit(partitions) / total).cast("double").alias("fair_shares"))


def near_miss_codes(fact: DataFrame, lookup: DataFrame, fact_key: str = "UniqueCarrier",
                    key: str = "Code") -> DataFrame:
    """Unmatched fact codes that would match a lookup code after trimming and upper-casing.

    One row per (fact code, lookup code) pair with the fact code's row count: candidates for a
    cleaning rule, since exact matching drops or nulls these flights.
    """
    unmatched = unmatched_codes(fact, lookup, fact_key, key).filter(F.col(fact_key).isNotNull())
    norm = lambda c: F.upper(F.trim(c))
    codes = (lookup.select(F.col(key).alias("match")).filter(F.col("match").isNotNull()).distinct()
             .withColumn("__norm", norm(F.col("match"))))
    return (unmatched.withColumn("__norm", norm(F.col(fact_key)))
            .join(small_side(codes), "__norm")
            .select(fact_key, F.col("match").alias(key), F.col("flights").cast("bigint")))



def coverage_by_month(fact: DataFrame, lookup: DataFrame, fact_key: str = "UniqueCarrier",
                      key: str = "Code") -> DataFrame:
    """Per (Year, Month): flights, flights whose code matches a lookup code, and their share.

    The fact is reduced to one row per month and code before it meets the distinct lookup
    codes, so the join moves only those rows whatever the size of the fact table.
    """
    per_code = fact.groupBy("Year", "Month", fact_key).agg(F.count(F.lit(1)).alias("n"))
    codes = (lookup.select(F.col(key).alias("__code")).filter(F.col("__code").isNotNull())
             .distinct().withColumn("__known", F.lit(True)))
    marked = per_code.join(small_side(codes), per_code[fact_key] == F.col("__code"), "left")
    return (marked.groupBy("Year", "Month").agg(
        F.sum("n").cast("bigint").alias("flights"),
        F.coalesce(F.sum(F.when(F.col("__known"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("matched"))
        .withColumn("matched_share", (F.col("matched") / F.col("flights")).cast("double")))

# --- cross-check SQL (DuckDB) over the views ``flight_legs`` and ``carrier_codes`` ---

DUPLICATE_CARRIER_CODES_SQL = """
SELECT Code, count(*)::BIGINT AS copies, count(DISTINCT Description)::BIGINT AS distinct_names
FROM carrier_codes WHERE Code IS NOT NULL GROUP BY Code HAVING count(*) >= 2
"""

UNMATCHED_CARRIER_CODES_SQL = """
SELECT UniqueCarrier, count(*)::BIGINT AS flights FROM flight_legs f
WHERE NOT EXISTS (SELECT 1 FROM carrier_codes c WHERE c.Code = f.UniqueCarrier)
GROUP BY UniqueCarrier
"""

JOIN_FANOUT_BY_CODE_SQL = """
WITH d AS (SELECT Code, count(*) AS copies FROM carrier_codes WHERE Code IS NOT NULL
           GROUP BY Code HAVING count(*) >= 2),
f AS (SELECT UniqueCarrier, count(*) AS flights FROM flight_legs GROUP BY UniqueCarrier)
SELECT d.Code, f.flights::BIGINT AS flights, d.copies::BIGINT AS copies,
       (f.flights * (d.copies - 1))::BIGINT AS extra_rows
FROM d JOIN f ON f.UniqueCarrier = d.Code
"""

UNUSED_CARRIER_CODES_SQL = """
SELECT Code, Description FROM carrier_codes c
WHERE NOT EXISTS (SELECT 1 FROM flight_legs f WHERE f.UniqueCarrier = c.Code)
"""

FLAG_BLANK_CARRIER_NAMES_SQL = f"""
SELECT Code, Description, {BLANK_SQL.format(c="Description")} AS blank FROM carrier_codes
"""

TRUNCATE_CARRIER_NAMES_SQL = f"""
SELECT Code, Description, {TRUNCATE_SQL.format(c="Description")} AS short_name FROM carrier_codes
"""

JOIN_KEY_SKEW_SQL = """
WITH f AS (SELECT UniqueCarrier, count(*) AS flights FROM flight_legs GROUP BY UniqueCarrier),
c AS (SELECT Code, count(*) AS lookup_rows FROM carrier_codes WHERE Code IS NOT NULL GROUP BY Code)
SELECT f.UniqueCarrier, f.flights::BIGINT AS flights,
       (f.flights / sum(f.flights) OVER ())::DOUBLE AS share,
       coalesce(c.lookup_rows, 0)::BIGINT AS lookup_rows,
       (f.flights * 200 / sum(f.flights) OVER ())::DOUBLE AS fair_shares
FROM f LEFT JOIN c ON f.UniqueCarrier = c.Code
"""

NEAR_MISS_CARRIER_CODES_SQL = """
WITH u AS (SELECT UniqueCarrier, count(*) AS flights FROM flight_legs f
           WHERE UniqueCarrier IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM carrier_codes c WHERE c.Code = f.UniqueCarrier)
           GROUP BY UniqueCarrier),
c AS (SELECT DISTINCT Code FROM carrier_codes WHERE Code IS NOT NULL)
SELECT u.UniqueCarrier, c.Code, u.flights::BIGINT AS flights
FROM u JOIN c ON upper(trim(u.UniqueCarrier)) = upper(trim(c.Code))
"""

ENRICHMENT_COVERAGE_BY_MONTH_SQL = """
SELECT Year, Month, count(*)::BIGINT AS flights,
       count_if(UniqueCarrier IN (SELECT Code FROM carrier_codes WHERE Code IS NOT NULL))::BIGINT
           AS matched,
       (count_if(UniqueCarrier IN (SELECT Code FROM carrier_codes WHERE Code IS NOT NULL))
        / count(*))::DOUBLE AS matched_share
FROM flight_legs GROUP BY Year, Month
"""
