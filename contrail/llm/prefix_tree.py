"""The tree of conversation prefixes: which conversations begin alike, and what sharing saves.

Conversations are sorted by their turns and cut into pieces. Each piece builds a ternary search
tree: turns are numbered within the piece, every node holds a search tree of the turns that follow
it, and conversations are inserted from the middle outwards, which keeps those trees flat. Only
nodes on the way to a piece's first or last conversation can occur in other pieces. Their partial
figures move on to a next, much smaller run of the same step, until one piece holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.enrich import small_side
from contrail.operators.graph import Steps

PIECE_TURNS = 1 << 14
LISTED_IDS = 1 << 16  # ids in one row on their way to a digest
_DIGEST = 16
_NO_ID = (1 << 63) - 1

_LISTS = "path binary, words array<bigint>, n bigint, first bigint, ids string"
_PARTS = ("array<struct<depth: int, n: bigint, first: bigint, children: bigint, leaves: bigint, "
          "saved: bigint, ends: string>>")
_NODES = ("conv_id bigint, depth int, parent_conv_id bigint, parent_name binary, name binary, "
          "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
          "ends_sha256 string")
_OPEN = f"path binary, words array<bigint>, parts {_PARTS}"


class PrefixTree:
    """Parallel lists with one entry per node; node 0 is the root, and parents come before their
    children. ``less``, ``more`` and ``inner`` are the ternary search tree's links, 0 for none."""

    def __init__(self):
        self.turn, self.less, self.more, self.inner = [-1], [0], [0], [0]
        self.up, self.depth, self.words = [-1], [0], [0]
        self.n, self.first, self.ends = [0], [_NO_ID], [None]
        self.children, self.leaves, self.saved = [0], [0], [0]

    def _add(self, up: int, turn: int, words: int) -> int:
        for column, value in ((self.turn, turn), (self.less, 0), (self.more, 0), (self.inner, 0),
                              (self.up, up), (self.depth, self.depth[up] + 1), (self.words, words),
                              (self.n, 0), (self.first, _NO_ID), (self.ends, None),
                              (self.children, 0), (self.leaves, 0), (self.saved, 0)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], words: list[int]) -> list[int]:
        """The nodes from the root to the end of a sequence of turns."""
        trail = [0]
        for turn, n_words in zip(turns, words):
            links, at = self.inner, trail[-1]
            while links[at] and self.turn[links[at]] != turn:
                at = links[at]
                links = self.less if turn < self.turn[at] else self.more
            if not links[at]:
                links[at] = self._add(trail[-1], turn, n_words)
            trail.append(links[at])
        return trail

    def gather(self, node: int, n: int, first: int, children: int, leaves: int, saved: int,
               ends: str | None = None) -> None:
        self.n[node] += n
        self.first[node] = min(self.first[node], first)
        self.children[node] += children
        self.leaves[node] += leaves
        self.saved[node] += saved
        self.ends[node] = self.ends[node] or ends

    def close(self, still_open: set[int]) -> None:
        """Finish all other nodes, from the leaves up, and hand their figures to their parents."""
        for node in reversed(range(len(self.turn))):
            if node not in still_open:
                self.leaves[node] = self.leaves[node] or 1
                self.saved[node] += (self.n[node] - 1) * self.words[node]
                if node:
                    self.gather(self.up[node], self.n[node], self.first[node], 1,
                                self.leaves[node], self.saved[node])


def _from_the_middle(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middles of both halves, and so on."""
    spans = [(0, n)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def _fold(items: list[tuple], whole: bool, again: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes of a sorted piece, and what is left open on its borders."""
    turns = [[path[i:i + _DIGEST] for i in range(0, len(path), _DIGEST)] for path, _, _ in items]
    digests = sorted({turn for one in turns for turn in one})
    number = {digest: i for i, digest in enumerate(digests)}
    tree, trails = PrefixTree(), {}
    for i in _from_the_middle(len(items)):
        _, words, parts = items[i]
        trail = tree.insert([number[t] for t in turns[i]], words)
        for p in parts:
            tree.gather(trail[p["depth"]], p["n"], p["first"], p["children"], p["leaves"],
                        p["saved"], p["ends"])
        if i in (0, len(items) - 1):
            trails[i] = trail
    still_open = set() if whole else {node for trail in trails.values() for node in trail}
    tree.close(still_open)

    # Nodes that were open once are known to children in other pieces by a name.
    names = {-1: b""}
    for node in range(len(tree.turn)) if again else sorted(still_open):
        turn = digests[tree.turn[node]] if node else b""
        names[node] = blake2b(names[tree.up[node]] + turn, digest_size=_DIGEST).digest()
    done = [node for node in range(len(tree.turn)) if node not in still_open]
    ups = [tree.up[node] for node in done]
    known = [up >= 0 and up not in still_open for up in ups]
    pick = lambda column: [column[node] for node in done]
    yield _rows(_NODES, [
        pick(tree.first), pick(tree.depth), [tree.first[u] if k else None for u, k in zip(ups, known)],
        [names[u] if u in still_open else None for u in ups], [names.get(node) for node in done],
        pick(tree.n), pick(tree.children), pick(tree.leaves), pick(tree.saved), pick(tree.ends)])
    for i in sorted(trails, reverse=True) if still_open else []:
        parts = [{"depth": depth, "n": tree.n[node], "first": tree.first[node],
                  "children": tree.children[node], "leaves": tree.leaves[node],
                  "saved": tree.saved[node], "ends": tree.ends[node]}
                 for depth, node in enumerate(trails[i]) if node in still_open]
        still_open -= set(trails[i])
        yield _rows(_OPEN, [[items[i][0]], [items[i][1]], [parts]])


def _rows(filled: str, columns: list[list]) -> pa.RecordBatch:
    """A batch of the step's output with the columns of ``filled`` set and the others null."""
    part = pa.struct([("depth", pa.int32()), ("n", pa.int64()), ("first", pa.int64()),
                      ("children", pa.int64()), ("leaves", pa.int64()), ("saved", pa.int64()),
                      ("ends", pa.string())])
    own = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(),
           pa.int64(), pa.int64(), pa.string()]
    rest = [pa.binary(), pa.list_(pa.int64()), pa.list_(part)]
    n = len(columns[0])
    if filled == _NODES:
        arrays = [pa.array(c, t) for c, t in zip(columns, own)] + [pa.nulls(n, t) for t in rest]
    else:
        arrays = [pa.nulls(n, t) for t in own] + [pa.array(c, t) for c, t in zip(columns, rest)]
    return pa.RecordBatch.from_arrays(
        arrays, ["conv_id", "depth", "parent_conv_id", "parent_name", "name", "n_convs",
                 "n_children", "n_leaves", "saved_tokens", "ends_sha256", "path", "words", "parts"])


def _fold_pieces(most: float, again: bool, batches: Iterator[pa.RecordBatch]
                 ) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into pieces of about ``most`` turns; infinity means that all are one."""
    items, size, whole = [], 0, most == float("inf")
    for batch in batches:
        for item in zip(*(c.to_pylist() for c in batch.columns)):
            items.append(item)
            size += 1 + len(item[1])
            if size > most:
                yield from _fold(items, whole, again)
                items, size = [], 0
    if items:
        yield from _fold(items, whole, again)


def _list_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of neighbouring rows with equal paths."""
    names = ["path", "words", "n", "first", "ids"]
    kinds = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]

    def row():
        return path, words, len(ids), ids[0], ",".join(map(str, ids))

    path, words, ids = None, None, []
    for batch in batches:
        out = []
        for next_path, next_words, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if ids and (next_path != path or len(ids) == LISTED_IDS):
                out.append(row())
                ids = []
            path, words = next_path, next_words
            ids.append(conv)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
    if ids:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row(), kinds)], names)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path, with the digest of all its ids; lists pass one after the other."""
    names = ["path", "words", "n", "first", "ids"]
    kinds = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
    now, digest = None, None
    for batch in batches:
        out = []
        for path, words, n, first, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if now and now[0] == path:
                now[2] += n
                digest.update(b",")
            else:
                if now:
                    out.append([*now, digest.hexdigest()])
                now, digest = [path, words, n, first], sha256()
            digest.update(ids.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
    if now:
        last = [*now, digest.hexdigest()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, kinds)], names)


def _paths(turns: DataFrame, also: DataFrame | None, key: str) -> DataFrame:
    """(conv, path, words): each conversation's turns as digests in one string, and their words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)
    said = turns.select(
        F.col(key).cast("bigint").alias("conv"),
        F.struct("turn", F.substring(digest, 1, 2 * _DIGEST).alias("digest"),
                 F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
        .alias("said"))
    if also is not None:
        said = said.unionByName(also.select(F.col(key).cast("bigint").alias("conv")),
                                allowMissingColumns=True)
    in_order = F.sort_array(F.collect_list("said"))
    return (said.filter("conv IS NOT NULL").groupBy("conv").agg(in_order.alias("said"))
            .select("conv", F.unhex(F.array_join("said.digest", "")).alias("path"),
                    F.col("said.words").alias("words")))


def prefix_nodes(turns: DataFrame, *, also: DataFrame | None = None, key: str = "conv_id",
                 piece_turns: int = PIECE_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations, from rows of (key, turn, role, text).

    A node of depth d stands for a sequence of d turns; the root has depth 0. Its members are the
    conversations that begin with it. Columns: ``conv_id``, the smallest member; ``depth``;
    ``parent_conv_id``, null for the root; ``n_convs``, ``n_children`` and ``n_leaves`` (nodes
    without children below it, or itself); ``saved_tokens``: over all nodes of its subtree, the
    words of the last turn times the members beyond the first; ``ends_sha256``: the digest of the
    ids of members that end here, in rising order and joined by commas.

    Turns are sorted by number, null first, and those of one number in a fixed order. A null role
    or text counts as empty; repeated rows are turns of their own. Keys must be whole numbers;
    rows with a null key are left out. ``also`` names more conversations by their key, which may
    have no turns; they end at the root. Without any conversation there are no nodes. Other
    columns are not looked at. One conversation's turns, at about 50 bytes each, must fit into a
    task's memory, and the ids behind one digest pass through one task, many to a row. Tasks hold
    the trees of about ``piece_turns`` turns.
    """
    steps = Steps(turns.sparkSession, "prefixes")
    paths = steps.materialize(_paths(turns, also, key))
    lists = (paths.select("path", "words", "conv").repartitionByRange("path", "conv")
             .sortWithinPartitions("path", "conv").mapInArrow(_list_ids, _LISTS))
    ends = (lists.repartition("path").sortWithinPartitions("path", "first")
            .mapInArrow(_digest_ids, _LISTS))
    none = F.lit(0).cast("bigint")
    end = F.struct(F.size("words").alias("depth"), "n", "first", none.alias("children"),
                   none.alias("leaves"), none.alias("saved"), F.col("ids").alias("ends"))
    left = {"n": F.count("path"), "turns": F.sum(F.when(F.col("path").isNotNull(),
                                                        1 + F.size("words")))}
    items, seen = steps.save(ends.select("path", "words", F.array(end).alias("parts")), **left)

    found, before = None, None
    while seen["n"]:
        # Pieces halve the rows at least unless single conversations fill them.
        whole = seen["turns"] <= piece_turns or seen["n"] == before
        parts = -(-seen["turns"] // piece_turns)
        rows = items.coalesce(1) if whole else items.repartitionByRange(parts, "path")
        before = seen["n"]
        fold = partial(_fold_pieces, float("inf") if whole else piece_turns, found is not None)
        out, seen = steps.save(rows.sortWithinPartitions("path")
                               .mapInArrow(fold, f"{_NODES}, {_OPEN}"), **left)
        nodes = out.filter("depth IS NOT NULL").drop("path", "words", "parts")
        found = nodes if found is None else found.unionByName(nodes)
        items = out.filter("path IS NOT NULL").select("path", "words", "parts")
    if found is None:
        found = turns.sparkSession.createDataFrame([], _NODES)
    names = found.filter("name IS NOT NULL").select(
        F.col("name").alias("parent_name"), F.col("conv_id").alias("named"))
    return (found.join(small_side(names), "parent_name", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "named").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
