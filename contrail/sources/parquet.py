"""Parquet writes that replace their target, and SQL that names a Parquet location directly."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.packed import can_pack, spread_evenly


def _norm(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    return os.path.normpath(path) if "://" not in path else path.rstrip("/")


def check_output_path(output: str, inputs: Iterable[str]) -> None:
    """Refuse an output that equals or lies inside an input: overwriting would destroy it."""
    out = _norm(output)
    for src in inputs:
        base = _norm(src)
        if out == base or out.startswith(base.rstrip("/") + "/"):
            raise ValueError(f"output {output!r} equals or lies inside input {src!r}")


def _is_table_entry(name: str) -> bool:
    return (name.startswith(("part-", "_", ".")) or "=" in name
            or name.endswith((".parquet", ".csv", ".json", ".crc")))


def check_replaceable(path: str) -> None:
    """Refuse to replace a local folder that holds anything but a table's own files.

    Overwriting deletes the target first; a mistyped target such as a home or data folder must
    not be wiped. A table folder holds only data files, partition folders (``key=value``) and
    marker files, so anything else stops the write. Paths on other file systems are left to
    their own permissions.
    """
    local = _norm(path)
    if "://" in local or not os.path.exists(local):
        return
    if not os.path.isdir(local):
        raise ValueError(f"{path!r} exists and is not a folder; refusing to replace it")
    foreign = [n for n in os.listdir(local) if not _is_table_entry(n)]
    if foreign:
        raise ValueError(f"{path!r} holds files that are not part of a table "
                         f"({', '.join(sorted(foreign)[:3])}); refusing to replace it")


def write_overwrite(df: DataFrame, path: str, *, files: int | None = None,
                    inputs: Iterable[str] = (), as_read: bool = False) -> None:
    """Write Parquet, replacing everything at ``path``.

    ``files`` spreads rows evenly over exactly that many partitions (and so files)
    without regard to any key. ``as_read`` says that the rows come straight from files, in the
    same order each time; they are then moved in compressed blocks. Spark's commit protocol only publishes complete output,
    so a rerun after a failure replaces whatever an earlier attempt left.
    """
    check_output_path(path, inputs)
    check_replaceable(path)
    if files is not None:
        if files < 1:
            raise ValueError("files must be at least 1")
        packed = as_read and can_pack(df.schema)
        df = spread_evenly(df, files) if packed else df.repartition(files)
    df.write.mode("overwrite").parquet(path)


def write_partitions_overwrite(df: DataFrame, path: str, partition_by: list[str], *,
                               inputs: Iterable[str] = ()) -> None:
    """Write a table partitioned by ``partition_by``, replacing only the partitions present.

    Dynamic partition overwrite is requested for this write alone, so other folders stay.
    There is no shuffle by partition value: one hot month would land in a single task. Each
    task sorts its own rows by the partition columns and writes the folders it touches.
    """
    check_output_path(path, inputs)
    check_replaceable(path)
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def sql_on_path(spark: SparkSession, sql_template: str, path: str) -> DataFrame:
    """Run SQL over a Parquet location without registering a table.

    ``sql_template`` names the table as ``{table}``; it becomes ``parquet.`path```.
    """
    if "`" in path:
        raise ValueError("path may not contain a backquote")
    return spark.sql(sql_template.format(table=f"parquet.`{path}`"))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with the splits that its files give."""
    return spark.read.parquet(path)
