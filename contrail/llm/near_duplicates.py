"""Near-duplicate documents by an exact Jaccard join over word shingles.

A document is the set of its distinct five-word shingles. Two documents link when their sets'
Jaccard similarity reaches 80 percent. The join filters pairs by prefixes: with all shingles in
one global order, rare ones first, two sets that overlap in ``a`` shingles share at least ``m``
of them among the first ``size - a + m`` of each. Each document chooses its own ``m``: the more
candidates its prefix is estimated to bring, the longer the prefix and the more shared shingles
a pair needs before its full sets are compared.

The estimates come from a table of counts of fixed size, filled from every document. They only
steer order and prefix length, so the result is exact whatever their error.

Groups of copies never turn into all their pairs. Rows with equal sets are compared as one. Each
shingle first proposes one partner, the most typical document that has it in its prefix; links
found so join documents into components, and afterwards only pairs that lie in different
components are still compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.text_arrays import rolling, text_groups, words
from contrail.operators.enrich import small_side
from contrail.operators.graph import Steps, component_labels

CELLS = 1 << 18  # counts kept for the estimates: 2 MB, whatever the corpus
MOST_SHARED = 8  # so that shared - 1 fits three bits
# Row numbers travel in 47 bits: up to a million splits of 134 million rows each.
_ROW, _SPLIT = (1 << 27) - 1, (1 << 20) - 1
GROUP = 4096  # rows compared with one row in one task
PARTS = 64  # of the rows with one set, so that a set that many rows share meets in no task


def with_row_id(docs: DataFrame, name: str = "row_id") -> DataFrame:
    """Number the rows (with gaps), for use within one job over files. Another job may split the
    files differently and so give a row another number; see stored_rows for numbers that last."""
    return docs.withColumn(name, F.monotonically_increasing_id())


def stored_rows(docs: DataFrame, steps: Steps, name: str = "row_id") -> DataFrame:
    """``docs`` with numbered rows, written once, so that all jobs that read it see the same
    numbers."""
    return steps.materialize(with_row_id(docs, name))


def _sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes."""
    for group in text_groups(texts):
        found, bounds = rolling(words(group), k, short=True)
        for i in range(len(bounds) - 1):
            yield np.unique(found[bounds[i]:bounds[i + 1]])


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(46)).astype(np.int64)


def estimate_counts(docs: DataFrame, text: str, k: int) -> np.ndarray:
    """Documents per cell of shingle hashes, over the whole table."""

    def count(batches):
        seen = np.zeros(CELLS, np.int64)
        for batch in batches:
            parts = []
            for one in _sets(batch.column(0), k):
                parts.append(_cells(one))
                if len(parts) == 512:
                    seen += np.bincount(np.concatenate(parts), minlength=CELLS)
                    parts = []
            if parts:
                seen += np.bincount(np.concatenate(parts), minlength=CELLS)
        cell = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(seen[cell])], ["cell", "n"])

    rows = (docs.select(text).mapInArrow(count, "cell bigint, n bigint")
            .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(CELLS, np.int64)
    out[rows["cell"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def _prefixes(docs: DataFrame, key: str, text: str, k: int, percent: int,
              counts: np.ndarray) -> DataFrame:
    """Per row: set size, shared shingles asked for, how typical it is, its prefix, and a digest
    of the whole set."""
    usual = float(max(1.0, np.median(counts)))
    level = np.floor(16 * np.log2(1.0 + counts)).astype(np.uint64) << np.uint64(48)
    tables = docs.sparkSession.sparkContext.broadcast((level, counts / usual))
    schema = T.StructType([docs.schema["row_id"], docs.schema[key]]).add("size", T.IntegerType()) \
        .add("shared", T.IntegerType()).add("typical", T.IntegerType()) \
        .add("prefix", T.ArrayType(T.LongType())).add("digest", T.BinaryType())

    def prefix(batches):
        level, load = tables.value
        for batch in batches:
            size, shared, typical, prefixes, digests, ends = [], [], [], [], [], [0]
            for one in _sets(batch.column(text), k):
                n = len(one)
                need = -(-percent * n // 100)
                order = np.argsort(level[_cells(one)] | (one >> np.uint64(16)), kind="stable")
                cost = float(load[_cells(one[order[:n - need + 1]])].mean()) if n else 0.0
                m = max(1, min(1 + int(np.log2(1.0 + cost)), MOST_SHARED, need))
                part = one[order[:n - need + m]] if n else one
                size.append(n)
                shared.append(m)
                typical.append(min((1 << 15) - 1, int(1024 * np.log2(1.0 + cost))))
                digests.append(blake2b(one.tobytes(), digest_size=16).digest())
                prefixes.append(part)
                ends.append(ends[-1] + len(part))
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column(key), pa.array(size, pa.int32()),
                 pa.array(shared, pa.int32()), pa.array(typical, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(flat.view(np.int64))),
                 pa.array(digests, pa.binary())],
                names=schema.names)

    return docs.select("row_id", key, text).mapInArrow(prefix, schema)


WITH_FIRST = "value bigint, row bigint, facts bigint, first_row bigint, first_facts bigint"


def with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the first row of its value to each row (value, row, facts), of rows sorted by value;
    drop values that only one row has. Rows pass one batch at a time, however many share a value."""
    held, first = np.zeros((3, 0), np.int64), None
    for batch in batches:
        rows = np.hstack([held, np.stack([c.to_numpy() for c in batch.columns])])
        if not rows.size:
            continue
        begins = np.append(first is None or rows[0, 0] != first[0], rows[0, 1:] != rows[0, :-1])
        # Whether a value's first row is its only one shows in the next batch.
        last = rows.shape[1] - int(begins[-1])
        held, rows, begins = rows[:, last:], rows[:, :last], begins[:last]
        if not last:
            continue
        at = np.maximum.accumulate(np.where(begins, np.arange(last), -1))
        partner = rows[:, at]
        if first is not None:
            partner[:, at < 0] = first[:, None]
        first = partner[:, -1]
        found = ~begins | np.append(~begins[1:], False)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[found]) for c in (*rows, *partner[1:])],
            ["value", "row", "facts", "first_row", "first_facts"])


def _shared_shingles(table: DataFrame) -> DataFrame:
    """Every shingle of a prefix that other prefixes have too: (shingle, row_id, size, shared,
    place), and as ``p`` the same facts of the most typical row with it.

    Rows cross the network once, as three numbers each: most shingles occur once and go no further.
    """
    post = table.select("row_id", "size", "shared", "typical",
                        F.posexplode("prefix").alias("place", "shingle"))
    packed = post.select(
        "shingle", F.expr(f"shiftleft(CAST(typical AS BIGINT), 47) | (row_id & {_ROW}L)"
                          f" | shiftleft(shiftright(row_id, 33) & {_SPLIT}L, 27)").alias("row"),
        F.expr("shiftleft(CAST(place AS BIGINT), 33) | shiftleft(CAST(size AS BIGINT), 3)"
               " | (shared - 1)").alias("facts"))

    def unpacked(row: str, facts: str) -> list[Column]:
        return [F.expr(f"({row} & {_ROW}L) | shiftleft(shiftright({row}, 27) & {_SPLIT}L, 33)")
                .alias("row_id"),
                F.expr(f"CAST(shiftright({facts}, 3) & {(1 << 30) - 1}L AS INT)").alias("size"),
                F.expr(f"CAST({facts} & 7 AS INT) + 1").alias("shared"),
                F.expr(f"CAST(shiftright({facts}, 33) AS INT)").alias("place")]

    return (packed.repartition("shingle").sortWithinPartitions("shingle", F.desc("row"))
            .mapInArrow(with_first, WITH_FIRST)
            .select(F.col("value").alias("shingle"), *unpacked("row", "facts"),
                    F.struct(*unpacked("first_row", "first_facts")).alias("p")))


def _end(row: str, a: str, b: str, percent: int, m: str) -> str:
    """SQL for where the part of ``row``'s order ends in which similar sets share m shingles."""
    return (f"({row}.size - ceil({percent} * ({a}.size + {b}.size) / {100 + percent}.0D - 1e-9)"
            f" + {m})")


def _counts_for(a: str, b: str, percent: int, m: str | None = None) -> Column:
    """Whether a shingle at ``place`` lies in the part of both prefixes that this pair compares."""
    m = m or f"least({a}.shared, {b}.shared)"
    return F.expr(f"100L * least({a}.size, {b}.size) >= {percent}L * greatest({a}.size, {b}.size)"
                  f" AND {a}.place < {_end(a, a, b, percent, m)}"
                  f" AND {b}.place < {_end(b, a, b, percent, m)}")


def _histogram(one: np.ndarray) -> np.ndarray:
    """How many shingles of a set begin with each value of some bits, about three per value."""
    bits = max(len(one).bit_length() - 2, 0)
    return np.bincount((one >> np.uint64(32) >> np.uint64(32 - bits)).astype(np.int64),
                       minlength=1 << bits).astype(np.uint32)


def _most_common(x: np.ndarray, y: np.ndarray) -> int:
    """The most shingles that two sets with these histograms can share."""
    if len(x) < len(y):
        x, y = y, x
    return int(np.minimum(x.reshape(len(y), -1).sum(axis=1), y).sum())


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """Shingles that two sorted sets share."""
    return int(np.count_nonzero(x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y))


def _encoded_sets(text: str, k: int, roughly: bool, batches: Iterator[pa.RecordBatch]
                  ) -> Iterator[pa.RecordBatch]:
    """Replace texts by their shingle sets or these sets' histograms, some at a time."""
    for batch in batches:
        others, sizes, found = batch.drop_columns([text]), [], []
        for i, one in enumerate(_sets(batch.column(text), k), 1):
            sizes.append(len(one))
            found.append((_histogram(one) if roughly else one).tobytes())
            if i == len(batch) or i % 512 == 0:
                part = others.slice(i - len(found), len(found))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(sizes), pa.array(found, pa.binary())],
                    [*part.schema.names, "size", "shingles"])
                sizes, found = [], []


def _compare(percent: int, roughly: bool, batches: Iterator[pa.RecordBatch]
             ) -> Iterator[pa.RecordBatch]:
    """Pairs of rows that are similar enough to their group's target, which comes first."""
    kind, shared = (np.uint32, _most_common) if roughly else (np.uint64, _common)
    target, target_size = np.zeros(1, kind), 0
    for batch in batches:
        src, dst = [], []
        for to, row, size, data in zip(*(batch.column(c).to_pylist()
                                         for c in ("dst", "row_id", "size", "shingles"))):
            one = np.frombuffer(data, kind)
            if row == to:
                target, target_size = one, size
                continue
            common = shared(target, one)
            if 100 * common >= percent * (size + target_size - common):
                src.append(row)
                dst.append(to)
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())],
                                         ["src", "dst"])


def _links(docs: DataFrame, pairs: DataFrame, steps: Steps, text: str, k: int, percent: int
           ) -> DataFrame:
    """Those of the pairs (src, dst) whose whole sets are similar enough.

    Histograms, a tenth of the sets' size, rule out most other pairs before whole sets travel.
    """
    for roughly in (True, False):
        pairs = steps.materialize(_similar(docs, pairs, roughly, text, k, percent))
    return pairs


def _similar(docs: DataFrame, pairs: DataFrame, roughly: bool, text: str, k: int, percent: int
             ) -> DataFrame:
    """The pairs that are similar enough, or with ``roughly`` may be.

    Each set travels once, to the row that it is compared with. Where many rows are compared with
    one, they are dealt over groups, and that row's set goes to each group.
    """
    many = (pairs.groupBy("dst").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("groups"))
            .filter("groups > 1"))
    pairs = (pairs.join(small_side(many), "dst", "left")
             .withColumn("groups", F.coalesce("groups", F.lit(1))))
    asked = pairs.select(F.col("src").alias("row_id"), "dst",
                         F.pmod(F.xxhash64("src"), "groups").cast("int").alias("part"))
    targets = pairs.select("dst", "groups").distinct().select(
        F.col("dst").alias("row_id"), "dst",
        F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"))
    return (docs.select("row_id", text).join(small_side(asked.unionByName(targets)), "row_id")
            .mapInArrow(partial(_encoded_sets, text, k, roughly),
                        "row_id bigint, dst bigint, part int, size bigint, shingles binary")
            .repartition("dst", "part")
            .sortWithinPartitions("dst", "part", F.col("row_id") != F.col("dst"))
            .mapInArrow(partial(_compare, percent, roughly), "src bigint, dst bigint"))


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                    **options) -> DataFrame:
    """One row per row of ``docs``: (row_id, key, n_shingles, component_id, first_row).

    ``component_id`` is the smallest key that can be reached over links, its own included;
    ``first_row`` is the row_id of the one row to keep of each component: its smallest key, then
    its first row. A text of fewer words than a shingle has its whole word sequence as its only
    shingle; an empty or null text has none and links with nothing. Words are parted by ASCII
    white space, and A-Z count as a-z. Rows that repeat a key or are equal stay separate rows.
    Columns other than key and text are not looked at. Options: ``words_per_shingle`` (5) and
    ``percent`` (80), the least similarity of a link.
    """
    steps = Steps(docs.sparkSession, "near-duplicates")
    return _groups(stored_rows(docs.select(F.col(key), F.col(text)), steps), steps, key, text,
                   **options)


def _groups(docs: DataFrame, steps: Steps, key: str, text: str, words_per_shingle: int = 5,
            percent: int = 80) -> DataFrame:
    """The result of near_duplicates for stored rows (row_id, key, text)."""
    counts = estimate_counts(docs, text, words_per_shingle)
    table = steps.materialize(_prefixes(docs, key, text, words_per_shingle, percent, counts))

    part = F.pmod("row_id", F.lit(PARTS)).alias("part")
    equal = steps.materialize(
        table.filter("size > 0").groupBy("digest", part).agg(
            F.min("row_id").alias("row_id"),
            F.min(F.struct(F.col(key).isNull(), F.col(key).alias("key"), F.col("row_id")))
            .alias("first")))
    one = steps.materialize(equal.groupBy("digest").agg(F.min("row_id").alias("row_id")))

    post = steps.materialize(_shared_shingles(table.join(small_side(one), "row_id", "left_semi")))

    a = post.select("p", F.struct("row_id", "size", "shared", "place").alias("a"))
    first = (a.filter("a.row_id <> p.row_id").filter(_counts_for("a", "p", percent))
             .groupBy(F.col("a.row_id").alias("src"), F.col("p.row_id").alias("dst"))
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.expr("least(a.shared, p.shared)")).alias("m"))
             .filter("n >= m").select("src", "dst"))
    first = steps.materialize(first)
    links = _links(docs, first, steps, text, words_per_shingle, percent)
    labels = steps.materialize(component_labels(links, steps))

    apart = (post.drop("p").join(labels.withColumnRenamed("id", "row_id"), "row_id", "left")
             .withColumn("comp", F.coalesce("comp", "row_id")))
    apart = steps.materialize(apart)
    open_ = (apart.groupBy("shingle").agg(F.min("comp").alias("lo"), F.max("comp").alias("hi"))
             .filter("lo < hi").select("shingle"))
    # Of m shared shingles, the first in order has m - 1 others behind it in both rows, so it lies
    # in the part that must share one. Only such shingles form pairs. The last ones before the
    # end, often those of common passages, do not; they still count for pairs found.
    behind = F.row_number().over(Window.partitionBy("row_id").orderBy(F.desc("place")))
    apart = steps.materialize(apart.join(open_, "shingle", "left_semi")
                              .withColumn("behind", behind))
    member = F.struct("row_id", "size", "shared", "place", "comp", "behind")
    m = "least(a.shared, b.shared)"
    rest = (apart.select("shingle", member.alias("a"))
            .join(apart.select("shingle", member.alias("b")), "shingle")
            .filter(f"a.comp < b.comp AND {m} <= least(a.behind, b.behind)")
            .filter(_counts_for("a", "b", percent, "1"))
            .groupBy(F.col("a.row_id").alias("src"), F.col("b.row_id").alias("dst"))
            .agg(F.min(F.expr(m)).alias("m"),
                 F.min(F.expr(_end("a", "a", "b", percent, m))).alias("x_end"),
                 F.min(F.expr(_end("b", "a", "b", percent, m))).alias("y_end")))
    lists = apart.groupBy("row_id").agg(F.collect_list(F.struct("place", "shingle")).alias("open"))
    compared = "transform(filter({0}, s -> s.place < {0}_end), s -> s.shingle)"
    rest = (rest.join(lists.select(F.col("row_id").alias("src"), F.col("open").alias("x")), "src")
            .join(lists.select(F.col("row_id").alias("dst"), F.col("open").alias("y")), "dst")
            .filter(f"size(array_intersect({compared.format('x')}, {compared.format('y')})) >= m")
            .select("src", "dst"))
    rest = steps.materialize(rest)
    more = _links(docs, rest, steps, text, words_per_shingle, percent)
    labels = steps.materialize(component_labels(links.unionByName(more), steps))

    comps = (one.join(labels.withColumnRenamed("id", "row_id"), "row_id", "left")
             .select("digest", F.coalesce("comp", "row_id").alias("comp")))
    members = equal.join(comps, "digest")
    best = members.groupBy("comp").agg(F.min("first").alias("best"))
    groups = members.join(best, "comp").select("digest", "part", "best")
    return (table.select("row_id", key, F.col("size").cast("long").alias("n_shingles"), "digest",
                         part).join(groups, ["digest", "part"], "left")
            .select("row_id", key, "n_shingles",
                    F.when(F.col("best").isNull(), F.col(key)).otherwise(F.col("best.key"))
                    .alias("component_id"),
                    F.coalesce("best.row_id", "row_id").alias("first_row")))


def drop_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                         **options) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one of the smallest key.

    Takes the options of near_duplicates. Documents without words all stay.
    """
    steps = Steps(docs.sparkSession, "near-duplicates")
    rows = stored_rows(docs, steps, "__row")
    found = _groups(rows.select(F.col("__row").alias("row_id"), key, text), steps, key, text,
                    **options)
    gone = found.filter("first_row <> row_id").select(F.col("row_id").alias("__row"))
    return rows.join(gone, "__row", "left_anti").drop("__row")
