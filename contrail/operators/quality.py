"""Data-quality checks that return check rows instead of throwing.

Every check yields rows of ``(check_name, subject, observed, expected, passed)``; ``passed`` is
never null. The numbers a check needs come from one aggregation over a union of its inputs, each
reduced to a tag and a few boolean flags first (``Stats``), so a check, or a whole suite of
checks, is a single job that scans every input once and moves one partial row per task.
``gate`` is the one place that acts: it collects the bounded check rows and raises on failure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import is_blank
from contrail.operators.report import preview

CHECK_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("expected", T.StringType()),
    T.StructField("passed", T.BooleanType()),
])
CHECK_COLUMNS = [f.name for f in CHECK_SCHEMA.fields]


class CheckFailed(RuntimeError):
    """Raised by ``gate`` when a check row did not pass; ``step`` is its step, if it has one."""

    def __init__(self, message: str, step: int | None = None):
        super().__init__(message)
        self.step = step


def _row(name: str, subject: str, observed: Column, expected: Column | str,
         passed: Column) -> Column:
    exp = F.lit(expected) if isinstance(expected, str) else expected
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(subject).alias("subject"),
        observed.cast("bigint").alias("observed"),
        exp.cast("string").alias("expected"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


class Stats:
    """Counts over several inputs gathered in one aggregation.

    ``add(name, df, **flags)`` registers an input with optional boolean flag columns; after
    ``table()``, ``rows(name)`` and ``flag(name, flag)`` are columns of its single row.
    """

    def __init__(self) -> None:
        self._parts: list[tuple[str, DataFrame, dict[str, Column]]] = []

    def add(self, name: str, df: DataFrame, **flags: Column) -> Stats:
        self._parts.append((name, df, flags))
        return self

    def table(self) -> DataFrame:
        flag_names = sorted({f for _, _, flags in self._parts for f in flags})
        tagged = None
        for name, df, flags in self._parts:
            part = df.select(F.lit(name).alias("__input"),
                             *[F.coalesce(flags[f], F.lit(False)).alias(f) if f in flags
                               else F.lit(False).alias(f) for f in flag_names])
            tagged = part if tagged is None else tagged.unionByName(part)
        aggs = []
        for name, _, flags in self._parts:
            is_input = F.col("__input") == name
            aggs.append(F.count_if(is_input).alias(f"{name}__rows"))
            aggs += [F.count_if(is_input & F.col(f)).alias(f"{name}__{f}") for f in flags]
        return tagged.agg(*aggs)

    @staticmethod
    def rows(name: str) -> Column:
        return F.col(f"{name}__rows")

    @staticmethod
    def flag(name: str, flag: str) -> Column:
        return F.col(f"{name}__{flag}")


def _rows(one_row: DataFrame, rows: Sequence[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*rows)))


def source_size_rows(fact: str, lookup: str, fact_name: str, lookup_name: str) -> list[Column]:
    f, l_ = Stats.rows(fact), Stats.rows(lookup)
    return [
        _row("fact_not_empty", fact_name, f, "> 0", f > 0),
        _row("lookup_not_empty", lookup_name, l_, "> 0", l_ > 0),
        _row("fact_larger_than_lookup", f"{fact_name} vs {lookup_name}", f,
             F.concat(F.lit("> "), l_.cast("string")), f > l_),
    ]


def check_source_sizes(fact: DataFrame, lookup: DataFrame, fact_name: str = "flights",
                       lookup_name: str = "carriers") -> DataFrame:
    """Both tables have rows, and the fact table has strictly more rows than the lookup."""
    stats = Stats().add("fact", fact).add("lookup", lookup).table()
    return _rows(stats, source_size_rows("fact", "lookup", fact_name, lookup_name))


def conversion_rows(pairs: Sequence[tuple[str, str, str]]) -> list[Column]:
    out = []
    for name, source, target in pairs:
        s_, t = Stats.rows(source), Stats.rows(target)
        out.append(_row("conversion_count", name, t, F.concat(F.lit("= "), s_.cast("string")),
                        t == s_))
    return out


def check_conversion_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """For each table, the converted (target) count equals the source count."""
    stats, names = Stats(), []
    for i, (name, (source, target)) in enumerate(pairs.items()):
        stats.add(f"s{i}", source).add(f"t{i}", target)
        names.append((name, f"s{i}", f"t{i}"))
    return _rows(stats.table(), conversion_rows(names))


def preserves_rows(fact: str, enriched: str, subject: str) -> list[Column]:
    f, e = Stats.rows(fact), Stats.rows(enriched)
    return [_row("join_preserves_rows", subject, e, F.concat(F.lit("= "), f.cast("string")),
                 e == f)]


def check_join_preserves_rows(fact: DataFrame, enriched: DataFrame,
                              subject: str = "enriched") -> DataFrame:
    """The enriched count equals the fact count (a lost and a doubled row cancel out)."""
    stats = Stats().add("fact", fact).add("enriched", enriched).table()
    return _rows(stats, preserves_rows("fact", "enriched", subject))


def check_schema_contract(spark: SparkSession, df: DataFrame, required: Sequence[str],
                          forbidden: Sequence[str],
                          types: Mapping[str, str] | None = None) -> DataFrame:
    """Required columns are present and forbidden ones absent, by case-sensitive name.

    ``types`` optionally names the expected simple type of a required column, such as 'string';
    a present column of another type then fails. Only the schema is read, never the data.
    """
    return _rows(spark.range(1), schema_rows(df, required, forbidden, types))


def null_flags(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    return {f"null{i}": F.col(c).isNull() for i, c in enumerate(columns) if c in df.columns}


def not_null_rows(df: DataFrame, name: str, columns: Sequence[str]) -> list[Column]:
    rows = []
    for i, c in enumerate(columns):
        if c in df.columns:
            n = Stats.flag(name, f"null{i}")
            rows.append(_row("not_null", c, n, "= 0", n == 0))
        else:
            rows.append(_row("not_null", c, F.lit(None), "= 0", F.lit(False)))
    return rows


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Zero nulls in each column; a missing column gives null observed and a failed row."""
    stats = Stats().add("t", df, **null_flags(df, columns)).table()
    return _rows(stats, not_null_rows(df, "t", columns))


def sample_input(df: DataFrame, column: str, sample: int | None = 5) -> tuple[DataFrame, dict]:
    """The sampled label values and their blank flag, for ``Stats.add``."""
    if column not in df.columns:
        return df.sparkSession.range(0).select(), {}
    return preview(df, column, sample), {"blank": is_blank(column)}


def sample_rows(df: DataFrame, name: str, column: str) -> list[Column]:
    if column not in df.columns:
        return [_row("sample_not_empty", column, F.lit(None), "> 0", F.lit(False)),
                _row("no_blank_names", column, F.lit(None), "= 0", F.lit(False))]
    n, blank = Stats.rows(name), Stats.flag(name, "blank")
    return [_row("sample_not_empty", column, n, "> 0", n > 0),
            _row("no_blank_names", column, blank, "= 0", blank == 0)]


def check_labels_not_blank(df: DataFrame, column: str, sample: int | None = 5) -> DataFrame:
    """A sample of distinct labels (ascending, null first) is non-empty and has no blank label.

    Blank is null, empty, or only characters up to U+0020; ``sample=None`` checks every label.
    """
    values, flags = sample_input(df, column, sample)
    stats = Stats().add("sample", values, **flags).table()
    return _rows(stats, sample_rows(df, "sample", column))


def bounds_rows(name: str, low: int, high: int, subject: str) -> list[Column]:
    n = Stats.rows(name)
    return [_row("row_count_bounds", subject, n, f"> {low} and < {high}", (n > low) & (n < high))]


def check_row_count_bounds(df: DataFrame, low: int = 1_000_000, high: int = 200_000_000,
                           subject: str = "enriched") -> DataFrame:
    """``low < rows < high``, both bounds exclusive."""
    return _rows(Stats().add("t", df).table(), bounds_rows("t", low, high, subject))


def schema_rows(df: DataFrame, required: Sequence[str], forbidden: Sequence[str],
                types: Mapping[str, str] | None = None) -> list[Column]:
    """The schema rules as constant rows: only the schema is read, never the data."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    types = dict(types or {})
    rows = []
    for c in required:
        present = c in fields
        want = types.get(c)
        ok = present and (want is None or fields[c] == want)
        rows.append(_row("has_column", c, F.lit(int(present)),
                         "present" if want is None else f"present as {want}", F.lit(ok)))
    for c in forbidden:
        present = c in fields
        rows.append(_row("lacks_column", c, F.lit(int(present)), "absent", F.lit(not present)))
    return rows


def with_step(checks: DataFrame, step: int) -> DataFrame:
    return checks.select(F.lit(step).cast("int").alias("step"), *CHECK_COLUMNS)


def stepped(step: int, rows: Sequence[Column]) -> list[Column]:
    """Check-row structs with a leading step number."""
    return [F.struct(F.lit(step).cast("int").alias("step"), r["check_name"].alias("check_name"),
                     r["subject"].alias("subject"), r["observed"].alias("observed"),
                     r["expected"].alias("expected"), r["passed"].alias("passed"))
            for r in rows]


def gate(checks: DataFrame) -> list:
    """Collect the (few) check rows and raise ``CheckFailed`` naming the first failed step."""
    order = [F.col("step")] if "step" in checks.columns else []
    rows = checks.orderBy(*order).collect() if order else checks.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        first = failed[0]
        step = first["step"] if "step" in checks.columns else None
        where = "" if step is None else f"step {step}: "
        raise CheckFailed(f"{where}{first['check_name']} on {first['subject']} "
                          f"observed {first['observed']}, expected {first['expected']}", step)
    return rows
