"""Readers and writers: CSV, Parquet, SQL on a path, and Spark event logs."""

from contrail.sources.csv import inferred_types, read_csv_inferred, read_csv_text, write_csv
from contrail.sources.eventlog import EVENT_SCHEMA, parse_events, task_events
from contrail.sources.parquet import (
    check_output_path,
    check_replaceable,
    read_parquet,
    sql_on_path,
    write_overwrite,
    write_partitions_overwrite,
)

__all__ = [
    "EVENT_SCHEMA",
    "inferred_types",
    "check_output_path",
    "check_replaceable",
    "read_parquet",
    "parse_events",
    "read_csv_inferred",
    "read_csv_text",
    "sql_on_path",
    "task_events",
    "write_csv",
    "write_overwrite",
    "write_partitions_overwrite",
]
