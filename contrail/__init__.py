"""contrail: enrich large fact tables from small lookups on Spark, report and audit the result.

The library is a set of plain DataFrame functions grouped by role:

- ``contrail.sources``   reading and writing CSV, Parquet and Spark event logs
- ``contrail.functions`` column expressions (text measures, dates, blank and width rules)
- ``contrail.operators`` joins, reports, data-quality checks, flight analytics, graphs, models
- ``contrail.plans``     end-to-end jobs that read, transform and write
- ``contrail.streaming`` Structured Streaming versions of the enrichment and counting jobs
- ``contrail.queries``   one function of ``(spark, folder)`` per named query over the tables

Nothing here sets the master or changes session settings; jobs that need a work folder take
it from ``spark.checkpoint.dir`` (see ``contrail.workspace``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
