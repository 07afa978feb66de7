"""Command line for the batch jobs: ``python -m contrail <command> ...`` (or via spark-submit).

Commands:
  convert CSV OUT [--files N] [--multiline]      CSV with header and inferred types -> Parquet
  enrich FACT LOOKUP OUT [--strategy S] [--how H] enrich a Parquet fact table from a lookup
  flow FLIGHTS_CSV CARRIERS_CSV WORK_DIR           convert, enrich both ways, report, audit
  compare FACT LOOKUP WORK_DIR [--how H]           run both join strategies, time and compare
  runs FACT LOOKUP WORK_DIR                        run both joins, report speedup and memory saved
  audit RAW_FLIGHTS RAW_CARRIERS FLIGHTS CARRIERS ENRICHED
                                                   check tables that exist; changes nothing
  query NAME FOLDER [--rows N]                     show one named query over a folder of tables

The session comes from ``SparkSession.builder.getOrCreate()``, so master and settings are the
launcher's. A failed audit or stage exits with status 1.
"""

from __future__ import annotations

import argparse
import logging
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contrail")
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("convert")
    c.add_argument("csv"), c.add_argument("out")
    c.add_argument("--files", type=int), c.add_argument("--multiline", action="store_true")
    e = sub.add_parser("enrich")
    e.add_argument("fact"), e.add_argument("lookup"), e.add_argument("out")
    e.add_argument("--strategy", default="broadcast", choices=["broadcast", "shuffle"])
    e.add_argument("--how", default="inner", choices=["inner", "left"])
    f = sub.add_parser("flow")
    f.add_argument("flights_csv"), f.add_argument("carriers_csv"), f.add_argument("work_dir")
    f.add_argument("--files", type=int)
    cmp_ = sub.add_parser("compare")
    cmp_.add_argument("fact"), cmp_.add_argument("lookup"), cmp_.add_argument("work_dir")
    cmp_.add_argument("--how", default="left", choices=["inner", "left"])
    r = sub.add_parser("runs")
    r.add_argument("fact"), r.add_argument("lookup"), r.add_argument("work_dir")
    a = sub.add_parser("audit")
    for name in ("raw_flights", "raw_carriers", "flights", "carriers", "enriched"):
        a.add_argument(name)
    q = sub.add_parser("query")
    q.add_argument("name"), q.add_argument("folder"), q.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    from pyspark.sql import SparkSession

    from contrail import queries
    from contrail.plans import jobs

    spark = SparkSession.builder.appName(f"contrail-{args.command}").getOrCreate()
    try:
        if args.command == "convert":
            rows = jobs.convert_csv_to_parquet(spark, args.csv, args.out, args.files,
                                               multi_line=args.multiline or None)
            print(f"rows processed: {rows}")
        elif args.command == "enrich":
            report = jobs.enrich_to_parquet(spark, args.fact, args.lookup, args.out,
                                            how=args.how, strategy=args.strategy)
            print(report)
        elif args.command == "flow":
            result = jobs.convert_enrich_report_audit(spark, args.flights_csv, args.carriers_csv,
                                                      args.work_dir, files=args.files)
            result.report.orderBy("rank").show(truncate=False)
            result.audit.orderBy("step").show(50, truncate=False)
        elif args.command == "compare":
            jobs.compare_strategies(spark, args.fact, args.lookup, args.work_dir,
                                    how=args.how).show(truncate=False)
        elif args.command == "runs":
            jobs.compare_join_runs(spark, args.fact, args.lookup, args.work_dir).show(vertical=True)
        elif args.command == "audit":
            found = jobs.audit_existing_tables(spark, jobs.TablePaths(
                args.raw_flights, args.raw_carriers, args.flights, args.carriers, args.enriched))
            found.steps.orderBy("step").show()
            if found.failure:
                print(f"FAILED: {found.failure}", file=sys.stderr)
                return 1
        else:
            fn = getattr(queries, args.name, None)
            if fn is None or args.name.startswith("_"):
                parser.error(f"unknown query {args.name!r}")
            fn(spark, args.folder).show(args.rows, truncate=False)
    except jobs.FlowFailed as failure:
        if failure.report is not None:
            failure.report.orderBy("rank").show(truncate=False)
        if failure.audit is not None:
            failure.audit.orderBy("step").show(50, truncate=False)
        print(f"FAILED: {failure}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
