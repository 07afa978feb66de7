"""Structured Streaming jobs over arriving flight files and event-log lines.

Each job is a streaming query with a checkpoint folder: progress and operator state live there,
so a stopped job restarted with the same checkpoint resumes without losing or repeating rows.
Sinks are either Spark's exactly-once Parquet file sink (append) or ``foreachBatch`` writers
that replace one folder per micro-batch id, which makes a replayed batch overwrite itself.
"""
