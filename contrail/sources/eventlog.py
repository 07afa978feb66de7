"""Spark event logs as tables.

An event log is one JSON object per line, told apart by its ``Event`` field. Lines are parsed
with a declared schema (no inference pass); a line that is not valid JSON, such as the truncated
last line of a run that was cut off, is marked and counted, not fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of the listener events the job-run reports use, as Spark writes them.
EVENT_SCHEMA = T.StructType([
    T.StructField("Event", T.StringType()),
    T.StructField("App ID", T.StringType()),
    T.StructField("App Name", T.StringType()),
    T.StructField("Timestamp", T.LongType()),
    T.StructField("Job ID", T.IntegerType()),
    T.StructField("Stage IDs", T.ArrayType(T.IntegerType())),
    T.StructField("Properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("Executor Info", T.StructType([T.StructField("Total Cores", T.IntegerType())])),
    T.StructField("Stage ID", T.IntegerType()),
    T.StructField("Stage Attempt ID", T.IntegerType()),
    T.StructField("Task End Reason", T.StructType([T.StructField("Reason", T.StringType())])),
    T.StructField("Task Info", T.StructType([
        T.StructField("Task ID", T.LongType()),
        T.StructField("Attempt", T.IntegerType()),
        T.StructField("Launch Time", T.LongType()),
        T.StructField("Finish Time", T.LongType()),
        T.StructField("Failed", T.BooleanType()),
    ])),
    T.StructField("Task Metrics", T.StructType([
        T.StructField("Peak Execution Memory", T.LongType()),
        T.StructField("Shuffle Write Metrics", T.StructType([
            T.StructField("Shuffle Bytes Written", T.LongType()),
        ])),
        T.StructField("Output Metrics", T.StructType([
            T.StructField("Records Written", T.LongType()),
        ])),
    ])),
])

JOB_GROUP = "spark.jobGroup.id"


def parse_events(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``ev`` (the parsed event) and ``parsed`` (false for lines that are not valid JSON).

    Validity does not depend on the schema: a field of an unexpected type leaves the line valid,
    and text after the JSON value makes it invalid. As the only element of an array, the value
    must be followed by the array's end.
    """
    line = F.col(line_col)
    alone = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>")
    return (lines.withColumn("ev", F.from_json(line, EVENT_SCHEMA))
            .withColumn("parsed", F.coalesce(F.size(alone) == 1, F.lit(False))))


def read_event_log_files(spark: SparkSession, path: str,
                         pattern: str = "events_*") -> DataFrame:
    """Event-log files as written by Spark (rolling ``eventlog_v2_*`` folders, plain or
    compressed) as (log_path, line_no, line), one row per line.

    A distributed text read has no line numbers, so ``line_no`` is null here; every report
    that needs only the events works the same. Files not matching ``pattern`` (such as the
    rolling folder's status marker) are skipped.
    """
    return (spark.read.option("pathGlobFilter", pattern).text(path, recursiveFileLookup=True)
            .select(F.col("_metadata.file_path").alias("log_path"),
                    F.lit(None).cast("bigint").alias("line_no"),
                    F.col("value").alias("line")))


def task_events(parsed: DataFrame) -> DataFrame:
    """One typed row per TaskEnd event, all attempts; metrics are null when the task failed."""
    ev = F.col("ev")
    info = ev["Task Info"]
    metrics = ev["Task Metrics"]
    return (parsed.filter(F.col("parsed") & (ev["Event"] == "SparkListenerTaskEnd"))
            .select(
                "log_path",
                "line_no",
                ev["Stage ID"].alias("stage_id"),
                info["Task ID"].alias("task_id"),
                info["Attempt"].alias("attempt"),
                info["Launch Time"].alias("launch_ms"),
                info["Finish Time"].alias("finish_ms"),
                info["Failed"].alias("failed"),
                ev["Task End Reason"]["Reason"].alias("reason"),
                metrics["Peak Execution Memory"].alias("peak_memory"),
                metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"].alias("shuffle_bytes"),
                metrics["Output Metrics"]["Records Written"].alias("records_written"),
            ))


# --- cross-check SQL (DuckDB) over the view ``job_event_log`` ---

TASK_EVENTS_SQL = """
SELECT log_path, line_no,
       json_extract(line, '$."Stage ID"')::INTEGER AS stage_id,
       json_extract(line, '$."Task Info"."Task ID"')::BIGINT AS task_id,
       json_extract(line, '$."Task Info".Attempt')::INTEGER AS attempt,
       json_extract(line, '$."Task Info"."Launch Time"')::BIGINT AS launch_ms,
       json_extract(line, '$."Task Info"."Finish Time"')::BIGINT AS finish_ms,
       json_extract(line, '$."Task Info".Failed')::BOOLEAN AS failed,
       json_extract_string(line, '$."Task End Reason".Reason') AS reason,
       json_extract(line, '$."Task Metrics"."Peak Execution Memory"')::BIGINT AS peak_memory,
       json_extract(line, '$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"')::BIGINT
           AS shuffle_bytes,
       json_extract(line, '$."Task Metrics"."Output Metrics"."Records Written"')::BIGINT
           AS records_written
FROM job_event_log
WHERE json_valid(line) AND json_extract_string(line, '$.Event') = 'SparkListenerTaskEnd'
"""
