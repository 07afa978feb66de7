"""A stored table that keeps the latest row of every key while changes stream in.

Each micro-batch adds one small folder with the latest change per key, deletions included. From
time to time all changes so far are merged into a new version of the table. A reader takes the
newest complete version and the changes after it. Which change is the latest depends only on the
rows themselves, so late, repeated or shuffled changes, and batches that run again after a
failure, lead to the same table.

Layout of a table folder: ``changes/batch=<id>``, and ``versions/upto=<id>`` with everything up to
that batch. A version counts once its success marker is there. Folders that a newer version
replaces are never read again and may be removed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from contrail.sources.folders import path_exists, subfolders
from contrail.streaming.common import run_available


@dataclass(frozen=True)
class KeyedTable:
    """The table at ``path``: of the rows with one ``key``, the one with the greatest ``order``
    columns is valid. ``merge_every`` batches lie between two versions."""

    path: str
    schema: StructType
    key: str
    order: tuple[str, ...]
    merge_every: int = 20

    def latest(self, rows: DataFrame) -> DataFrame:
        """One row per key, its latest; rows with a null key are one key."""
        best = F.max_by(F.struct(*self.schema.names), F.struct(*self.order))
        return rows.groupBy(F.col(self.key).alias("__key")).agg(best.alias("row")).select("row.*")

    def _batches(self, spark: SparkSession, folder: str, prefix: str) -> list[int]:
        """Numbers of the complete subfolders, in order."""
        found = [int(name[len(prefix):]) for name in subfolders(spark, f"{self.path}/{folder}")
                 if name.startswith(prefix)]
        return sorted(n for n in found
                      if path_exists(spark, f"{self.path}/{folder}/{prefix}{n}/_SUCCESS"))

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest row of every key, those that mark a deletion included."""
        versions = self._batches(spark, "versions", "upto=")
        base = versions[-1] if versions else -1
        parts = [f"{self.path}/versions/upto={base}"] if versions else []
        parts += [f"{self.path}/changes/batch={n}"
                  for n in self._batches(spark, "changes", "batch=") if n > base]
        if not parts:
            return spark.createDataFrame([], self.schema)
        return self.latest(spark.read.schema(self.schema).parquet(*parts))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch; running it again replaces what it wrote before."""
        spark = batch.sparkSession
        (self.latest(batch.select(*self.schema.names))
         .write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id}"))
        if (batch_id + 1) % self.merge_every == 0 and \
                batch_id not in self._batches(spark, "versions", "upto="):
            self.read(spark).write.mode("overwrite").parquet(f"{self.path}/versions/upto={batch_id}")


def leg_status_table(path: str, schema: StructType, merge_every: int = 20) -> KeyedTable:
    """Status reports by flight leg: the one made last is valid, among equals the last numbered."""
    return KeyedTable(path, schema, "leg_id", ("reported_ms", "report_id"), merge_every)


def listed_legs(table: DataFrame) -> DataFrame:
    """The legs that are not withdrawn, with their latest status."""
    return (table.filter(~F.col("status").eqNullSafe("withdrawn"))
            .select("leg_id", "flight_date", "UniqueCarrier", "Origin", "Dest", "status", "dep_delay",
                    "reported_ms"))


def upsert_stream(changes: DataFrame, table: KeyedTable, checkpoint: str,
                  every: str | None = None) -> StreamingQuery:
    """Bring ``table`` up to date with a stream of changes. It must belong to this checkpoint
    alone, as batch numbers name its folders."""
    return run_available(changes.writeStream.foreachBatch(table.apply), checkpoint, every)


# --- cross-check SQL (DuckDB) over the view ``leg_reports`` ---

LATEST_LEG_STATUS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY leg_id
                                        ORDER BY reported_ms DESC, report_id DESC) AS place
           FROM leg_reports)
SELECT leg_id, flight_date, UniqueCarrier, Origin, Dest, status, dep_delay, reported_ms
FROM r WHERE place = 1 AND status IS DISTINCT FROM 'withdrawn'
"""
