"""Batch jobs: convert, enrich, clean, validate, audit, and the whole flow in one session.

Every job writes with Spark's commit protocol in overwrite mode, so a rerun after a failure
replaces whatever a stopped attempt left. Row counts are taken with ``DataFrame.observe`` during
the write itself rather than by running the plan a second time. Output paths that equal or lie
inside an input path are refused before anything is written.
"""

from __future__ import annotations

import logging
import math
import time
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.operators import quality as q
from contrail.operators.copies import with_first_mark
from contrail.operators.enrich import enrich
from contrail.operators.profile import RULES, with_rule_failures
from contrail.operators.report import top_k_report
from contrail.sources.csv import read_csv_inferred, read_csv_text
from contrail.sources.csv_records import has_broken_records
from contrail.sources.eventlog import parse_events, read_event_log_files, task_events
from contrail.sources.folders import path_exists
from contrail.sources.parquet import (
    check_output_path, check_replaceable, read_parquet, write_overwrite,
    write_partitions_overwrite,
)
from contrail.tables import FACT_KEY, LABEL, LOOKUP_KEY, LOOKUP_LABEL

log = logging.getLogger(__name__)


def _write_counted(df: DataFrame, path: str, *, files: int | None = None,
                   inputs: tuple[str, ...] = (), name: str = "written",
                   as_read: bool = False) -> int:
    obs = Observation(name)
    write_overwrite(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, files=files,
                    inputs=inputs, as_read=as_read)
    return int(obs.get["rows"])


def convert_csv_to_parquet(spark: SparkSession, source: str, target: str, files: int | None = None,
                           *, multi_line: bool | None = None, **read_options) -> int:
    """Read a CSV with a header and inferred types, spread it over ``files`` files and replace
    ``target``. Returns the number of rows processed. Line breaks within quotes do not end a row.

    ``files`` defaults to twice the session's default parallelism.
    """
    n = files if files is not None else 2 * spark.sparkContext.defaultParallelism
    if multi_line is None and not has_broken_records(spark, source):
        multi_line = False
    df = read_csv_inferred(spark, source, multi_line=multi_line, **read_options)
    # Records that span lines are put together by a shuffle, so their order may change.
    rows = _write_counted(df, target, files=n, inputs=(source,), name="converted",
                          as_read=multi_line is not None)
    log.info("converted %s -> %s: %d rows in %d files", source, target, rows, n)
    return rows


@dataclass(frozen=True)
class EnrichReport:
    fact_rows: int
    lookup_rows: int
    output_rows: int
    strategy: str
    how: str


def enrich_to_parquet(spark: SparkSession, fact_path: str, lookup_path: str, output: str, *,
                      how: str = "inner", strategy: str = "broadcast",
                      fact_key: str = FACT_KEY, lookup_key: str = LOOKUP_KEY,
                      rename: dict[str, str] | None = None) -> EnrichReport:
    """Join the fact Parquet table to the lookup and replace ``output`` with the result.

    The lookup's label is renamed (default ``Description`` -> ``AirlineName``) under either
    strategy; a missing label is an error. Reports both input counts and the output count.
    """
    check_output_path(output, (fact_path, lookup_path))
    fact = read_parquet(spark, fact_path)
    lookup = spark.read.parquet(lookup_path)
    rename = rename if rename is not None else {LOOKUP_LABEL: LABEL}
    joined = enrich(fact, lookup, fact_key, lookup_key, how=how, strategy=strategy,
                    rename=rename, as_read=True)
    out_rows = _write_counted(joined, output, inputs=(fact_path, lookup_path), name="enriched")
    report = EnrichReport(fact.count(), lookup.count(), out_rows, strategy, how)
    log.info("enriched %s by %s (%s join): %d facts, %d lookup rows, %d output rows",
             fact_path, strategy, how, report.fact_rows, report.lookup_rows, report.output_rows)
    return report


@dataclass(frozen=True)
class DedupReport:
    rows_read: int
    rows_written: int

    @property
    def rows_removed(self) -> int:
        return self.rows_read - self.rows_written


def deduplicate_to_parquet(spark: SparkSession, source: str, target: str) -> DedupReport:
    """Write one row per distinct row of ``source`` (all columns equal, null equal to null)."""
    check_output_path(target, (source,))
    src_obs = Observation("read")
    marked = with_first_mark(spark, read_parquet(spark, source))
    firsts = (marked.observe(src_obs, F.count(F.lit(1)).alias("rows"))
              .filter("__is_first").drop("__is_first"))
    written = _write_counted(firsts, target, inputs=(source,), name="dedup")
    report = DedupReport(int(src_obs.get["rows"]), written)
    log.info("de-duplicated %s: %d rows read, %d removed", source, report.rows_read,
             report.rows_removed)
    return report


@dataclass(frozen=True)
class TaskTableReport:
    lines: int
    unparseable_lines: int
    task_rows: int


def write_task_events(lines: DataFrame, target: str) -> TaskTableReport:
    """Parse event-log lines with the declared schema and replace ``target`` with one typed row
    per TaskEnd; lines and unparseable lines are counted during the same pass."""
    obs = Observation("event_lines")
    parsed = parse_events(lines).observe(obs, F.count(F.lit(1)).alias("lines"),
                                         F.count_if(~F.col("parsed")).alias("bad"))
    rows = _write_counted(task_events(parsed), target, name="task_rows")
    got = obs.get
    report = TaskTableReport(int(got["lines"]), int(got["bad"]), rows)
    log.info("task events: %d lines, %d unparseable, %d task rows", report.lines,
             report.unparseable_lines, report.task_rows)
    return report


@dataclass
class ValidationResult:
    rule_counts: DataFrame
    valid_rows: int
    quarantined_rows: int
    valid_path: str
    quarantine_path: str


def validate_and_quarantine(spark: SparkSession, flights: DataFrame, carriers: DataFrame,
                            target: str, inputs: tuple[str, ...] = ()) -> ValidationResult:
    """Split flight rows into a valid table and a quarantine table that names the failed rules.

    One pass writes both, as the ``status=valid`` and ``status=quarantined`` folders of
    ``target``; the quarantine rows carry ``failed_rules``. Row and per-rule failure counts are
    observed during that write. Valid plus quarantined rows equal the input rows.
    """
    checked = with_rule_failures(flights, carriers)
    ok = F.size("failed_rules") == 0
    labelled = checked.withColumn("status", F.when(ok, "valid").otherwise("quarantined"))
    obs = Observation("validation")
    observed = labelled.observe(
        obs, F.count_if(ok).alias("valid"), F.count_if(~ok).alias("quarantined"),
        *[F.count_if(F.array_contains("failed_rules", r)).alias(r) for r in RULES])
    check_output_path(target, inputs)
    check_replaceable(target)
    observed.write.mode("overwrite").partitionBy("status").parquet(target)
    counts = obs.get
    log.info("validated flights: %d valid, %d quarantined", counts["valid"],
             counts["quarantined"])
    rule_counts = spark.createDataFrame([(r, int(counts[r])) for r in RULES],
                                        "rule string, failed bigint")
    return ValidationResult(rule_counts, int(counts["valid"]), int(counts["quarantined"]),
                            f"{target}/status=valid", f"{target}/status=quarantined")


def enrich_by_month(spark: SparkSession, flights: DataFrame, carriers: DataFrame, target: str,
                    inputs: tuple[str, ...] = ()) -> None:
    """Write carrier-enriched flights (left join) partitioned by Year and Month, replacing only
    the months present in ``flights``. Flights stay where they are read while the lookup is small."""
    joined = enrich(flights, carriers, FACT_KEY, LOOKUP_KEY, how="left", strategy="broadcast",
                    rename={LOOKUP_LABEL: LABEL})
    write_partitions_overwrite(joined, target, ["Year", "Month"], inputs=inputs)


def read_by_month(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """Read a Year/Month-partitioned table back with the original column order and types."""
    df = spark.read.option("basePath", target).parquet(target)
    return df.select(*[F.col(c).cast("int") if c in ("Year", "Month") else F.col(c)
                       for c in columns])


@dataclass
class AuditInputs:
    raw_fact: DataFrame
    raw_lookup: DataFrame
    fact: DataFrame
    lookup: DataFrame
    enriched: DataFrame
    low: int = 1_000_000
    high: int = 200_000_000
    sample: int | None = 5
    names: tuple[str, str] = ("flights", "carriers")


def quality_suite(spark: SparkSession, a: AuditInputs) -> DataFrame:
    """The seven ordered audit steps over the raw, converted and enriched layers, every rule
    reported with its step number.

    All the numbers come from one aggregation over the tagged inputs, so the whole audit is one
    job that reads each layer once (the enriched table twice: for its counts and for the sorted
    sample of distinct names). The schema step reads only the schema.
    """
    fact_name, lookup_name = a.names
    labels = [FACT_KEY, LABEL]
    values, sample_flags = q.sample_input(a.enriched, LABEL, a.sample)
    stats = (q.Stats()
             .add("raw_fact", a.raw_fact).add("raw_lookup", a.raw_lookup)
             .add("fact", a.fact).add("lookup", a.lookup)
             .add("enriched", a.enriched, **q.null_flags(a.enriched, labels))
             .add("sample", values, **sample_flags)
             .table())
    rows = (q.stepped(1, q.source_size_rows("raw_fact", "raw_lookup", fact_name, lookup_name))
            + q.stepped(2, q.conversion_rows([(fact_name, "raw_fact", "fact"),
                                              (lookup_name, "raw_lookup", "lookup")]))
            + q.stepped(3, q.preserves_rows("fact", "enriched", "enriched"))
            + q.stepped(4, q.schema_rows(a.enriched, labels, [LOOKUP_KEY]))
            + q.stepped(5, q.not_null_rows(a.enriched, "enriched", labels))
            + q.stepped(6, q.sample_rows(a.enriched, "sample", LABEL))
            + q.stepped(7, q.bounds_rows("enriched", a.low, a.high, "enriched")))
    return stats.select(F.inline(F.array(*rows)))


class FlowFailed(RuntimeError):
    """A stage of the flow failed; ``report`` holds the top-k report if it was produced."""

    def __init__(self, message: str, report: DataFrame | None = None,
                 audit: DataFrame | None = None):
        super().__init__(message)
        self.report = report
        self.audit = audit


@dataclass
class FlowResult:
    report: DataFrame
    audit: DataFrame
    paths: dict[str, str] = field(default_factory=dict)


def flow_paths(work_dir: str) -> dict[str, str]:
    """Every output location of the flow, derived from one work folder."""
    base = work_dir.rstrip("/")
    return {
        "flights": f"{base}/parquet/flights",
        "carriers": f"{base}/parquet/carriers",
        "broadcast": f"{base}/output/broadcast_join_result",
        "shuffle": f"{base}/output/shuffle_join_result",
        "report": f"{base}/output/top_carriers",
        "audit": f"{base}/output/audit",
    }


def convert_enrich_report_audit(spark: SparkSession, flights_csv: str, carriers_csv: str,
                                work_dir: str, *, files: int | None = None, k: int = 5,
                                low: int = 1_000_000, high: int = 200_000_000,
                                gate: bool = True) -> FlowResult:
    """Convert both CSVs, enrich by broadcast (inner) and shuffle (left), report the top ``k``
    airline names of the broadcast output, then audit all layers.

    Stages run in order; any stage that raises stops the flow. With ``gate`` a failed audit rule
    raises ``FlowFailed`` after the report and audit rows have been written.
    """
    paths = flow_paths(work_dir)
    for p in paths.values():
        check_output_path(p, (flights_csv, carriers_csv))
    check_output_path(flights_csv, (work_dir,))
    check_output_path(carriers_csv, (work_dir,))

    convert_csv_to_parquet(spark, flights_csv, paths["flights"], files)
    convert_csv_to_parquet(spark, carriers_csv, paths["carriers"], 1, multi_line=True)
    enrich_to_parquet(spark, paths["flights"], paths["carriers"], paths["broadcast"],
                      how="inner", strategy="broadcast")
    enrich_to_parquet(spark, paths["flights"], paths["carriers"], paths["shuffle"],
                      how="left", strategy="shuffle")

    broadcast_out = spark.read.parquet(paths["broadcast"])
    write_overwrite(top_k_report(broadcast_out, LABEL, k), paths["report"], files=1)
    report = spark.read.parquet(paths["report"])
    for row in report.orderBy("rank").collect():
        log.info("%d. %s  %d", row["rank"], row["airline_name"], row["flights"])

    audit_in = AuditInputs(
        raw_fact=read_csv_text(spark, flights_csv, multi_line=None),
        raw_lookup=read_csv_text(spark, carriers_csv, multi_line=True),
        fact=spark.read.parquet(paths["flights"]),
        lookup=spark.read.parquet(paths["carriers"]),
        enriched=broadcast_out, low=low, high=high)
    write_overwrite(quality_suite(spark, audit_in), paths["audit"], files=1)
    audit = spark.read.parquet(paths["audit"])
    if gate:
        try:
            q.gate(audit)
        except q.CheckFailed as exc:
            raise FlowFailed(f"audit failed at {exc}", report, audit) from exc
    return FlowResult(report, audit, paths)


@contextmanager
def event_log(spark: SparkSession, folder: str):
    """Write an event log of what runs inside the block into ``folder``, a new one.

    The session's own event log, if it keeps one, is not touched. Read the result with
    ``contrail.sources.eventlog.read_event_log_files``.
    """
    sc, jvm = spark.sparkContext, spark.sparkContext._jvm
    hadoop = sc._jsc.hadoopConfiguration()
    where = jvm.org.apache.hadoop.fs.Path(folder)
    where.getFileSystem(hadoop).mkdirs(where)
    conf = sc._jsc.sc().conf().clone().set("spark.eventLog.rolling.enabled", "false")
    conf = conf.set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        f"events_{sc.applicationId}", jvm.scala.Option.empty(), jvm.java.net.URI(folder), conf, hadoop)
    listener.start()
    sc._jsc.sc().addSparkListener(listener)
    try:
        yield
        sc._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        sc._jsc.sc().removeSparkListener(listener)
        listener.stop()


@contextmanager
def job_group(spark: SparkSession, group: str, description: str | None = None):
    """Tag the jobs run inside the block with ``group`` (such as 'enrich_flights/broadcast'),
    so their stages can be found again in the event log by ``operators.compare.run_metrics``."""
    sc = spark.sparkContext
    sc.setJobGroup(group, description or group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc.setLocalProperty("spark.job.description", None)


def compare_strategies(spark: SparkSession, fact_path: str, lookup_path: str, work_dir: str, *,
                       workload: str = "enrich_flights", how: str = "left") -> DataFrame:
    """Run the enrichment once per strategy with the same join type and compare the runs.

    Each run is tagged ``<workload>/<strategy>`` for the event log and timed on the driver from
    the start of its jobs to the commit of its output; the outputs are then compared as
    multisets. One row per strategy: workload, strategy, seconds, output_rows, and whether the
    two outputs hold the same rows.
    """
    from contrail.operators.compare import join_equivalence

    outputs, rows = {}, []
    for strategy in ("broadcast", "shuffle"):
        out = f"{work_dir.rstrip('/')}/{workload}_{strategy}"
        with job_group(spark, f"{workload}/{strategy}"):
            started = time.perf_counter()
            report = enrich_to_parquet(spark, fact_path, lookup_path, out, how=how,
                                       strategy=strategy)
            seconds = time.perf_counter() - started
        outputs[strategy] = out
        rows.append((workload, strategy, seconds, report.output_rows))
    same = join_equivalence(spark.read.parquet(outputs["broadcast"]),
                            spark.read.parquet(outputs["shuffle"])).first()["identical"]
    return spark.createDataFrame(
        [r + (bool(same),) for r in rows],
        "workload string, strategy string, seconds double, output_rows bigint, identical boolean")


def compare_join_runs(spark: SparkSession, fact_path: str, lookup_path: str, work_dir: str, *,
                      k: int = 5) -> DataFrame:
    """Run the broadcast (inner) and the shuffle (left) enrichment, and return what each run cost.

    One row: rows written, seconds from the start of the join to the commit of its output, and
    average and peak execution memory of the run's tasks, all per strategy; then ``speedup``
    (shuffle over broadcast seconds, truncated to two places), ``seconds_saved`` and
    ``memory_saved_gb`` (truncated, null unless positive). Both outputs stay under ``work_dir``,
    which must be a new folder, with the ``k`` most frequent names of the broadcast output in
    ``top_carriers``. A run that fails raises and ends the comparison.
    """
    base = work_dir.rstrip("/")
    fact, lookup = read_parquet(spark, fact_path), spark.read.parquet(lookup_path)
    runs = {}
    for strategy, how in (("broadcast", "inner"), ("shuffle", "left")):
        with event_log(spark, f"{base}/events/{strategy}"):
            started = time.perf_counter()
            joined = enrich(fact, lookup, FACT_KEY, LOOKUP_KEY, how=how, strategy=strategy,
                            rename={LOOKUP_LABEL: LABEL}, as_read=True)
            rows = _write_counted(joined, f"{base}/{strategy}", inputs=(fact_path, lookup_path),
                                  name=strategy)
            seconds = time.perf_counter() - started
        events = parse_events(read_event_log_files(spark, f"{base}/events/{strategy}"))
        memory = task_events(events).agg(F.avg("peak_memory"), F.max("peak_memory")).first()
        runs[strategy] = (rows, seconds, float(memory[0] or 0), int(memory[1] or 0))
        log.info("%s join: %d rows in %.1f s, peak task memory %d bytes", strategy, rows, seconds,
                 runs[strategy][3])

    top = top_k_report(spark.read.parquet(f"{base}/broadcast"), LABEL, k)
    write_overwrite(top, f"{base}/top_carriers", files=1)
    for row in spark.read.parquet(f"{base}/top_carriers").orderBy("rank").collect():
        log.info("%d. %s  %d", row["rank"], row["airline_name"], row["flights"])
    (b_rows, b_sec, b_avg, b_peak), (s_rows, s_sec, s_avg, s_peak) = runs["broadcast"], runs["shuffle"]
    saved = s_peak - b_peak
    row = (b_rows, s_rows, b_sec, s_sec, b_avg, s_avg, b_peak, s_peak,
           math.floor(100 * (s_sec / b_sec)) / 100, s_sec - b_sec,
           100 * saved // 1024 ** 3 / 100 if saved > 0 else None)
    return spark.createDataFrame([row], (
        "broadcast_rows bigint, shuffle_rows bigint, broadcast_seconds double, shuffle_seconds double, "
        "broadcast_avg_bytes double, shuffle_avg_bytes double, broadcast_peak_bytes bigint, "
        "shuffle_peak_bytes bigint, speedup double, seconds_saved double, memory_saved_gb double"))


@dataclass(frozen=True)
class TablePaths:
    """Where the audited tables lie: both raw CSVs, both converted tables, the enriched one."""

    raw_flights: str
    raw_carriers: str
    flights: str
    carriers: str
    enriched: str


@dataclass(frozen=True)
class AuditResult:
    """``steps`` has (step, status) for steps 0 to 7; ``failure`` says what failed first, if any."""

    steps: DataFrame
    failure: str | None


def audit_existing_tables(spark: SparkSession, paths: TablePaths) -> AuditResult:
    """Audit tables as they are, reading them only.

    Step 0 is that all five paths exist; steps 1 to 7 are those of ``quality_suite``. The first
    step with a failed check is ``failed``, those before it are ``passed`` and those after it
    ``skipped``. Line breaks within quotes do not end a row of a raw file.
    """
    missing = [p for p in astuple(paths) if not path_exists(spark, p)]
    failed, failure = None, None
    if missing:
        failed, failure = 0, f"step 0: no table at {', '.join(missing)}"
    else:
        rows = quality_suite(spark, AuditInputs(
            raw_fact=read_csv_text(spark, paths.raw_flights, multi_line=None),
            raw_lookup=read_csv_text(spark, paths.raw_carriers, multi_line=True),
            fact=spark.read.parquet(paths.flights), lookup=spark.read.parquet(paths.carriers),
            enriched=spark.read.parquet(paths.enriched)))
        try:
            q.gate(rows)
        except q.CheckFailed as found:
            failed, failure = found.step, str(found)
    status = lambda n: "passed" if failed is None or n < failed else \
        "failed" if n == failed else "skipped"
    return AuditResult(spark.createDataFrame([(n, status(n)) for n in range(8)],
                                             "step int, status string"), failure)
