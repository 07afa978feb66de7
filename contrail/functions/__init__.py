"""Column expressions shared by the operators."""

from contrail.functions.rows import row_digest
from contrail.functions.text import (
    flight_date,
    hhmm_minutes,
    is_blank,
    is_integer_text,
    measure,
    operated,
    scheduled_departure,
    truncate_label,
)

__all__ = [
    "flight_date",
    "hhmm_minutes",
    "is_blank",
    "is_integer_text",
    "measure",
    "operated",
    "row_digest",
    "scheduled_departure",
    "truncate_label",
]
