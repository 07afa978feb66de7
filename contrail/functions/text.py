"""Column rules for the on-time export's text measures, dates and display labels.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measure is a whole number only when it is an optional minus sign followed by ASCII digits.
INTEGER_TEXT = r"\A-?[0-9]+\z"
# Blank: nothing but characters U+0000 .. U+0020 (what the JVM's String.trim removes).
BLANK_TEXT = r"\A[\x00-\x20]*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: str | Column) -> Column:
    """True when the text is an optional minus sign followed by digits; null for null."""
    return _col(c).rlike(INTEGER_TEXT)


def measure(c: str | Column) -> Column:
    """The whole number a text measure holds, or null for 'NA', null and any other text.

    Digits beyond the 64-bit range also give null instead of failing the task.
    """
    col = _col(c)
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def flight_date(year: str | Column = "Year", month: str | Column = "Month",
                day: str | Column = "DayofMonth") -> Column:
    """The calendar date of the three parts, or null when they form no real date."""
    return F.try_make_timestamp_ntz(
        _col(year), _col(month), _col(day), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def hhmm_minutes(c: str | Column) -> Column:
    """Minutes after midnight of an hhmm clock value (2400 gives 1440).

    Hours are hhmm divided by 100 truncated toward zero, minutes its remainder, as in SQL.
    """
    col = _col(c)
    rest = col % 100
    return ((col - rest) / 100 * 60 + rest).cast("int")


def scheduled_departure(date: Column, hhmm: str | Column = "CRSDepTime") -> Column:
    """Local timestamp of a scheduled time on a date; 2400 rolls over to the next midnight."""
    return F.timestamp_add("MINUTE", hhmm_minutes(hhmm), date.cast("timestamp_ntz"))


def operated() -> Column:
    """True for a flight that was flown to its destination: neither cancelled nor diverted."""
    return (F.col("Cancelled") == 0) & (F.col("Diverted") == 0)


def is_blank(c: str | Column) -> Column:
    """True for null, empty, or only characters up to U+0020; never null.

    Spark's own ``trim`` removes spaces only, so tabs and line breaks need this rule.
    U+00A0 and other Unicode spaces are not blank.
    """
    return F.coalesce(_col(c), F.lit("")).rlike(BLANK_TEXT)


def truncate_label(c: str | Column, width: int = 28) -> Column:
    """Labels longer than ``width`` code points become their first ``width - 3`` plus '...'."""
    if width < 4:
        raise ValueError("width must leave room for the '...' suffix")
    col = _col(c)
    return F.when(
        F.length(col) > width, F.concat(F.substring(col, 1, width - 3), F.lit("..."))
    ).otherwise(col)


# The same rules in DuckDB's SQL dialect, for the cross-check SQL the queries are tested against.
# Each is a template over one column name (``{c}``) or the three date parts.
MEASURE_SQL = "(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END)"
DATE_SQL = ("(try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d')"
            "::DATE)")
BLANK_SQL = r"regexp_full_match(coalesce({c}, ''), '[\x00-\x20]*')"
TRUNCATE_SQL = "(CASE WHEN length({c}) > 28 THEN substr({c}, 1, 25) || '...' ELSE {c} END)"
MINUTES_SQL = "(({c} // 100) * 60 + {c} % 100)"


def measure_sql(c: str) -> str:
    return MEASURE_SQL.format(c=c)
