"""Group counts, top-k reports and ordered previews.

Top-k is a sort with a limit, which Spark plans as a bounded per-task top-k followed by a merge
of k rows per task; the numbering window then sees only those k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import truncate_label
from contrail.operators.enrich import enrich


def group_count(df: DataFrame, label: str, count_name: str = "flights") -> DataFrame:
    """Rows per distinct value of ``label``; null is one group."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(count_name))


def top_k_by_count(df: DataFrame, label: str, k: int = 5, count_name: str = "flights",
                   nulls_last: bool = True) -> DataFrame:
    """The ``k`` groups with most rows, ties broken by label ascending (code points)."""
    label_order = F.asc_nulls_last(label) if nulls_last else F.asc_nulls_first(label)
    return group_count(df, label, count_name).orderBy(F.desc(count_name), label_order).limit(k)


def label_counts(fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                 label: str, *, how: str = "inner", out_label: str | None = None,
                 count_name: str = "flights") -> DataFrame:
    """Rows of the enriched table per label, without building the enriched table.

    Equal to ``group_count(enrich(fact, lookup, ...), label)``: the fact is first reduced to one
    row per key with its row count (partial aggregation, one column read), that small table is
    joined to the lookup, and counts are summed per label. A key listed twice in the lookup
    still counts its facts twice, and with ``how='left'`` unmatched facts form the null group.
    """
    out_label = out_label or label
    per_key = fact.groupBy(fact_key).agg(F.count(F.lit(1)).alias("__n"))
    names = lookup.select(lookup_key, label)
    joined = enrich(per_key, names, fact_key, lookup_key, how=how, strategy="broadcast",
                    rename={label: out_label})
    return (joined.groupBy(out_label)
            .agg(F.sum("__n").cast("bigint").alias(count_name)))


def top_k_of_counts(counts: DataFrame, label: str, k: int = 5, width: int | None = 28,
                    out_label: str = "airline_name", count_name: str = "flights") -> DataFrame:
    """Ranked top-k of an already counted table, ties by label ascending with null last."""
    top = counts.orderBy(F.desc(count_name), F.asc_nulls_last(label)).limit(k)
    ranked = rank_rows(top, [F.desc(count_name), F.asc_nulls_last(label)])
    shown = truncate_label(label, width) if width else F.col(label)
    return ranked.select(F.col("rank").cast("int"), shown.alias(out_label),
                         F.col(count_name).cast("bigint"))


def rank_rows(top: DataFrame, order: list, rank_name: str = "rank") -> DataFrame:
    """Number the rows of an already bounded table 1..n in ``order``; ties get distinct numbers."""
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def top_k_report(df: DataFrame, label: str, k: int = 5, width: int | None = 28,
                 out_label: str = "airline_name", count_name: str = "flights") -> DataFrame:
    """Ranked top-k groups of ``label`` with long labels shortened for display."""
    top = top_k_by_count(df, label, k, count_name)
    ranked = rank_rows(top, [F.desc(count_name), F.asc_nulls_last(label)])
    shown = truncate_label(label, width) if width else F.col(label)
    return ranked.select(F.col("rank").cast("int"), shown.alias(out_label),
                         F.col(count_name).cast("bigint"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, null included."""
    return df.select(column).distinct()


def preview(df: DataFrame, column: str, n: int | None = 5) -> DataFrame:
    """The first ``n`` distinct values in ascending code-point order with null first.

    ``n=None`` keeps every distinct value.
    """
    values = distinct_values(df, column)
    if n is None:
        return values
    return values.orderBy(F.asc_nulls_first(column)).limit(n)


def numbered_preview(df: DataFrame, column: str, n: int = 5) -> DataFrame:
    """``preview`` with a 1-based position column."""
    top = preview(df, column, n)
    return (rank_rows(top, [F.asc_nulls_first(column)], "position")
            .select(F.col("position").cast("int"), column))
