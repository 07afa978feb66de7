"""Moving wide rows between tasks in compressed blocks of columns.

Row by row, a shuffled flight takes five times the space that it has in a Parquet file. Here a task
first turns its rows into small Parquet blocks, and only these are shuffled.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# A task packs so many rows or bytes at a time, whichever comes first.
PACKED_ROWS = 400_000
PACKED_BYTES = 64 * 1024 * 1024
# A block of fewer rows is hardly smaller than its rows, so only larger groups are cut into several.
LEAST_ROWS = 2_000

_FLAT_TYPES = {"string", "binary", "boolean", "tinyint", "smallint", "int", "bigint", "float",
               "double", "decimal", "date", "timestamp", "timestamp_ntz"}


def can_pack(schema: StructType) -> bool:
    """Whether blocks keep every column's type: nested and rarer types move row by row instead."""
    return all(f.dataType.simpleString().split("(")[0] in _FLAT_TYPES for f in schema)


def pack(rows: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    pq.write_table(rows, out, compression="zstd", write_statistics=False)
    return out.getvalue().to_pybytes()


def unpack(block: pa.Scalar) -> pa.Table:
    return pq.read_table(pa.BufferReader(block.as_buffer()), use_threads=False)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables that are large enough to compress well."""
    held, rows, size = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, size = rows + batch.num_rows, size + batch.nbytes
        if rows >= PACKED_ROWS or size >= PACKED_BYTES:
            yield pa.Table.from_batches(held)
            held, rows, size = [], 0, 0
    if rows:
        yield pa.Table.from_batches(held)


def spread_evenly(df: DataFrame, parts: int) -> DataFrame:
    """``df`` in exactly ``parts`` partitions of nearly equal row counts, without regard to any key.

    Rows are dealt out in the order in which they come. That order must be the same whenever a
    task runs again, as it is for rows read from files and not shuffled since.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = random.Random(TaskContext.get().partitionId()).randrange(parts)
        for table in gathered(batches):
            share, more = divmod(table.num_rows, parts)
            start = 0
            for k in range(parts if share else more):
                rows = share + (k < more)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(turn + k) % parts], pa.int32()),
                     pa.array([pack(table.slice(start, rows))], pa.binary())],
                    names=["part", "block"])
                start += rows
            turn = (turn + more) % parts

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(1):
                yield from unpack(block).to_batches(max_chunksize=10_000)

    dealt = df.mapInArrow(deal, "part int, block binary").repartitionById(parts, "part")
    return dealt.mapInArrow(rows_of, df.schema)


def packed_by_key(df: DataFrame, key: str, splits: dict, null_parts: int) -> DataFrame:
    """``df`` as blocks of rows that are equal in ``key``, in columns ``key``, ``part`` and ``block``.

    The rows of a key are dealt out over as many parts as ``splits`` says, else one, and those
    without a key over ``null_parts``. Rows must come in the same order whenever a task runs again,
    as for ``spread_evenly``.
    """
    names = df.columns
    at = names.index(key) if key in names else [c.lower() for c in names].index(key.lower())

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deal = random.Random(TaskContext.get().partitionId())
        for table in gathered(batches):
            codes = (table.column(at).combine_chunks().dictionary_encode(null_encoding="encode")
                     .indices.to_numpy())
            order = np.argsort(codes, kind="stable")
            table = table.take(pa.array(order))
            starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
            for low, high in zip(starts, [*starts[1:], len(order)]):
                value = table.column(at).slice(low, 1).combine_chunks()
                parts = null_parts if value.null_count else splits.get(value[0].as_py(), 1)
                cuts = np.linspace(low, high, 1 + min(parts, -(-(high - low) // LEAST_ROWS)), dtype=int)
                turn = deal.randrange(parts)
                for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    yield pa.RecordBatch.from_arrays(
                        [value, pa.array([(turn + k) % parts], pa.int32()),
                         pa.array([pack(table.slice(start, end - start))], pa.binary())],
                        names=["key", "part", "block"])

    return df.mapInArrow(pack_groups, StructType().add("key", df.schema[at].dataType)
                         .add("part", "integer").add("block", "binary"))


def unpacked_with(blocks: DataFrame, schema: StructType) -> DataFrame:
    """The rows of the blocks in the first column, which have ``schema``, each followed by the
    other columns of its block."""
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.column(0)):
                table = unpack(block)
                same = pa.array(np.full(table.num_rows, i))
                for name, column in zip(batch.schema.names[1:], batch.columns[1:]):
                    table = table.append_column(name, column.take(same))
                yield from table.to_batches(max_chunksize=10_000)

    return blocks.mapInArrow(rows_of, StructType(schema.fields + blocks.schema.fields[1:]))
