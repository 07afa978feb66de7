"""Exact search for the largest inner products, in cells of queries and candidates.

Queries fall into groups that one task can hold, candidates into a few slices, and each group
meets each slice in a cell of its own. A cell's task keeps its queries and their best k in memory
while the candidates stream past, longest first. The k-th best score so far, divided by the query's
length, is the least length with which a vector could still enter the result, so queries that the
remaining vectors can't serve are skipped. What is left is multiplied out, so results are exact.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.near_duplicates import stored_rows
from contrail.operators.graph import Steps

# Most queries in a group (fewer if vectors are long), and values that a group holds at most.
GROUP, GROUP_VALUES = 16_384, 1 << 23
# Candidates in a slice, and the least and greatest number of slices. Beyond that, slices grow.
SLICE, SLICES = 16_384, (4, 16)
# Candidates that are multiplied at once, with a fourth as many queries.
BLOCK = 2048
# Below this, single precision holds sums of whole numbers exactly, at half the cost.
_SINGLE = 1 << 24
_KINDS = {1: np.int8, 2: np.int16, 8: np.float64}
_ENTRY = np.dtype([("score", "f8"), ("keyless", "?"), ("id", "i8"), ("row", "i8")])


def _packed(x: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold each of them."""
    most = np.abs(x).max(initial=0)
    return x.astype(np.int8 if most < 128 else np.int16 if most < 32_768 else np.float64).tobytes()


def _matrix(packed: list[bytes], dim: int) -> np.ndarray:
    out = np.empty((len(packed), dim))
    widths = np.array([len(p) for p in packed]) // max(dim, 1)
    for width, kind in _KINDS.items():
        own = np.flatnonzero(widths == width)
        if len(own):
            out[own] = np.frombuffer(b"".join([packed[i] for i in own]), kind).reshape(-1, dim)
    return out


def _whole_vectors(rows: DataFrame, key: str, vector: str, scale: float) -> DataFrame:
    """(row_id, id, asked, dim, length, packed) of the usable vectors, each value
    floor(scale * x)."""

    def pack(batches):
        for batch in batches:
            ids, asked, out = batch.column(1).to_pylist(), batch.column(2).to_pylist(), []
            for i, row in enumerate(batch.column(3)):
                values = row.values if row.is_valid else None
                if values is None or values.null_count:
                    continue
                x = np.floor(scale * values.to_numpy(zero_copy_only=False).astype(np.float64))
                if np.isfinite(x).all():
                    out.append((batch.column(0)[i].as_py(), ids[i], bool(asked[i]), len(x),
                                float(np.sqrt(x @ x)), _packed(x)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, (
                    pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.float64(), pa.binary()))],
                ["row_id", "id", "asked", "dim", "length", "packed"])

    return rows.select("row_id", key, "__asked", vector).mapInArrow(
        pack, "row_id bigint, id bigint, asked boolean, dim int, length double, packed binary")


class _Cell:
    """A group of queries with the best k candidates that each has met so far."""

    def __init__(self, k: int, dim: int):
        self.k, self.dim, self.parts = k, dim, []
        self.queries, self.best = np.zeros(0, _ENTRY), np.zeros((0, k), _ENTRY)

    def add_queries(self, queries: np.ndarray, lengths: np.ndarray, packed: list[bytes]) -> None:
        self.parts.append((queries, lengths, _matrix(packed, self.dim)))

    def meet(self, others: np.ndarray, lengths: np.ndarray, packed: list[bytes]) -> None:
        """Let candidates enter the results of the queries, which are all there by now."""
        if self.parts:
            self.queries, self.lengths, self.vectors = map(np.concatenate, zip(*self.parts))
            self.parts, self.best = [], np.zeros((len(self.queries), self.k), _ENTRY)
            self.best["score"] = -np.inf
            if self.lengths.max() * lengths.max() < _SINGLE:
                self.vectors = self.vectors.astype(np.float32)
        if not len(self.queries):
            return
        vectors = _matrix(packed, self.dim).astype(self.vectors.dtype)
        longest = lengths.max()
        for first in range(0, len(self.queries), BLOCK // 4):
            floors = self.best["score"][first:first + BLOCK // 4, -1]
            reach = self.lengths[first:first + BLOCK // 4] * longest
            near = np.flatnonzero(reach * (1 + 1e-9) >= floors)
            if not len(near):
                continue
            scores = self.vectors[first + near] @ vectors.T
            floors = floors[near].astype(scores.dtype)
            new = np.isneginf(floors)
            if new.any() and len(others) > self.k:
                # One more than k, as the query itself may be among them.
                floors[new] = np.partition(scores[new], -self.k - 1)[:, -self.k - 1]
            q, c = np.divmod(np.flatnonzero(scores >= floors[:, None]), len(others))
            places, entries = first + near[q], others[c]
            entries["score"] = scores[q, c]
            last = self.best[places, -1]
            after = (entries["keyless"] > last["keyless"]) | (
                (entries["keyless"] == last["keyless"]) & (entries["id"] > last["id"]))
            good = ((entries["row"] != self.queries["row"][places])
                    & ((entries["score"] > last["score"]) | ~after))
            if good.any():
                self._enter(places[good], entries[good])

    def _enter(self, places: np.ndarray, entries: np.ndarray) -> None:
        touched = np.unique(places)
        places = np.concatenate([np.repeat(touched, self.k), places])
        entries = np.concatenate([self.best[touched].ravel(), entries])
        order = np.lexsort((entries["row"], entries["id"], entries["keyless"], -entries["score"],
                            places))
        places, entries = places[order], entries[order]
        starts = np.searchsorted(places, touched)
        rank = np.arange(len(places)) - np.repeat(starts, np.diff(starts, append=len(places)))
        kept = rank < self.k
        self.best[places[kept], rank[kept]] = entries[kept]

    def result(self) -> pa.RecordBatch:
        place = np.nonzero(self.best["score"] > -np.inf)
        query, found = self.queries[place[0]], self.best[place]
        return pa.RecordBatch.from_arrays(
            [pa.array(query["row"]), pa.array(query["id"], mask=query["keyless"]),
             pa.array(found["id"], mask=found["keyless"]), pa.array(found["row"]),
             pa.array(found["score"].astype(np.int64))],
            ["query_row", "query_id", "id", "row_id", "score"])


def _search(k: int, batches):
    """Each query's best k of its cell, from rows (cell, dim, candidate, length, id, row_id, packed)
    sorted by cell and dim, queries first, then candidates with falling length."""
    cell = now = None
    for batch in batches:
        cells, dims, candidate, lengths = (batch.column(i).to_numpy(zero_copy_only=False)
                                           for i in range(4))
        ids, packed = batch.column(4), batch.column(6).to_pylist()
        entries = np.zeros(len(packed), _ENTRY)
        entries["keyless"] = ids.is_null().to_numpy(zero_copy_only=False)
        entries["id"], entries["row"] = ids.fill_null(0).to_numpy(), batch.column(5).to_numpy()
        turns = np.flatnonzero((np.diff(cells) != 0) | (np.diff(dims) != 0)
                               | (candidate[1:] != candidate[:-1])) + 1
        for start, end in zip([0, *turns], [*turns, len(packed)]):
            for i in range(start, end, BLOCK):
                part = slice(i, min(i + BLOCK, end))
                if (cells[i], dims[i]) != now:
                    if cell:
                        yield cell.result()
                    now, cell = (cells[i], dims[i]), _Cell(k, int(dims[i]))
                enter = cell.meet if candidate[i] else cell.add_queries
                enter(entries[part], lengths[part], packed[part])
    if cell:
        yield cell.result()


def top_products(table: DataFrame, queries: Column, *, k: int = 20, key: str = "vec_id",
                 vector: str = "embedding", scale: float = 64.0) -> DataFrame:
    """The k rows with the largest inner product for each row where ``queries`` holds, as
    (query_id, rank, id, score).

    Values are first turned into floor(scale * x); products are exact up to 2**53. All other rows
    are candidates, also those that repeat the query's key or vector; equal scores rank by key,
    nulls last. Vectors that are null or hold a null, NaN or infinity take no part, and vectors
    of different sizes never meet. With fewer than k candidates a query gets them all. Every
    query meets every vector it can't rule out, so work grows with queries times rows; what a task
    holds does not grow, and neither do the rows found for each query.
    """
    steps = Steps(table.sparkSession, "top-products")
    rows = stored_rows(table.select(F.col(key), F.col(vector), queries.alias("__asked")), steps)
    vectors, seen = steps.save(_whole_vectors(rows, key, vector, scale), rows=F.count(F.lit(1)),
                               asked=F.count_if("asked"), dim=F.max("dim"))
    held = max(1, min(GROUP, GROUP_VALUES // max(seen["dim"] or 1, 1)))
    groups = max(1, math.ceil(seen["asked"] / held))
    slices = min(max(math.ceil(seen["rows"] / SLICE), SLICES[0]), SLICES[1])

    def share(n: int) -> Column:
        return F.pmod(F.xxhash64("row_id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def side(rows: DataFrame, group: Column, part: Column, candidate: bool) -> DataFrame:
        return (rows.withColumn("group", group).withColumn("slice", part)
                .select((F.col("group") * slices + F.col("slice")).alias("cell"), "dim",
                        F.lit(candidate).alias("candidate"), "length", "id", "row_id", "packed"))

    cells = side(vectors.filter("asked"), share(groups), each(slices), False).unionByName(
        side(vectors, each(groups), share(slices), True))
    found = (cells.repartitionById(groups * slices, F.col("cell"))
             .sortWithinPartitions("cell", "dim", "candidate", F.desc("length"),
                                   F.asc_nulls_last("id"), "row_id")
             .mapInArrow(partial(_search, k),
                         "query_row bigint, query_id bigint, id bigint, row_id bigint, "
                         "score bigint"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("id"),
                                                    "row_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
