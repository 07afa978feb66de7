"""Per-run job metrics maintained from event-log lines arriving as a stream.

Lines can arrive in any order (a TaskEnd before the JobStart that tags its stage), so the stream
keeps one partial aggregate per (log, stage): task time bounds and metric sums from TaskEnd
lines, the job groups that list the stage from JobStart lines, and per log the application id.
These combine by min, max, sum and set union, which do not depend on arrival order. State is one
row per logged stage; each micro-batch folds the partials into the finished metrics table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.sources.eventlog import JOB_GROUP, parse_events
from contrail.streaming.common import run_available


def stage_partials(lines: DataFrame) -> DataFrame:
    """One partial aggregate per log and stage; stage -1 holds the log's application id."""
    ev = F.col("ev")
    parsed = parse_events(lines).filter(F.col("parsed"))
    kind = ev["Event"]
    tag = ev["Properties"][JOB_GROUP]
    is_task = kind == "SparkListenerTaskEnd"
    is_job = (kind == "SparkListenerJobStart") & F.coalesce(tag.contains("/"), F.lit(False))
    is_app = kind == "SparkListenerApplicationStart"
    stage = (F.when(is_task, F.array(ev["Stage ID"]))
             .when(is_job, ev["Stage IDs"])
             .when(is_app, F.array(F.lit(-1))))
    metrics = ev["Task Metrics"]
    rows = parsed.filter(is_task | is_job | is_app).select(
        "log_path", F.explode(stage).alias("stage_id"),
        F.when(is_job, tag).alias("tag"),
        F.when(is_app, ev["App ID"]).alias("app_id"),
        F.when(is_task, ev["Task Info"]["Launch Time"]).alias("launch_ms"),
        F.when(is_task, ev["Task Info"]["Finish Time"]).alias("finish_ms"),
        F.when(is_task, metrics["Peak Execution Memory"]).alias("peak"),
        F.when(is_task, metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]).alias("shuffle"),
        F.when(is_task, metrics["Output Metrics"]["Records Written"]).alias("written"),
        is_task.alias("is_task"))
    return rows.groupBy("log_path", "stage_id").agg(
        F.collect_set("tag").alias("tags"),
        F.min("app_id").alias("app_id"),
        F.count_if("is_task").alias("tasks"),
        F.min("launch_ms").alias("launch_ms"),
        F.max("finish_ms").alias("finish_ms"),
        F.sum("peak").alias("peak_sum"),
        F.count("peak").alias("peak_n"),
        F.max("peak").alias("peak_max"),
        F.sum("shuffle").alias("shuffle"),
        F.sum("written").alias("written"))


def finish_metrics(partials: DataFrame) -> DataFrame:
    """Fold per-stage partials into one row per log and job group (as ``run_metrics``)."""
    apps = (partials.filter(F.col("stage_id") == -1)
            .groupBy("log_path").agg(F.min("app_id").alias("app_id")))
    tagged = (partials.filter((F.col("stage_id") != -1) & (F.col("tasks") > 0))
              .withColumn("tag", F.explode("tags")))
    runs = (tagged.withColumn("workload", F.substring_index("tag", "/", 1))
            .withColumn("strategy", F.expr("substr(tag, instr(tag, '/') + 1)"))
            .groupBy("log_path", "workload", "strategy").agg(
                ((F.max("finish_ms") - F.min("launch_ms")) / F.lit(1000.0)).alias("seconds"),
                F.try_divide(F.sum("peak_sum"), F.sum("peak_n")).alias("avg_bytes"),
                F.max("peak_max").alias("peak_bytes"),
                F.sum("shuffle").alias("shuffle_bytes"),
                F.sum("written").alias("result_rows")))
    return (runs.join(apps, "log_path", "left")
            .select("app_id", "workload", "strategy", F.col("seconds").cast("double"),
                    F.col("avg_bytes").cast("double"), F.col("peak_bytes").cast("bigint"),
                    F.col("shuffle_bytes").cast("bigint"), F.col("result_rows").cast("bigint")))


def run_metrics_stream(lines: DataFrame, output: str, checkpoint: str,
                       every: str | None = None) -> StreamingQuery:
    """Keep ``output`` equal to the run metrics of every line received so far."""
    partials = stage_partials(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        finish_metrics(batch).write.mode("overwrite").parquet(output)

    writer = partials.writeStream.outputMode("complete").foreachBatch(write)
    return run_available(writer, checkpoint, every)
