"""Packing of tokenized documents into training sequences of one size.

Each document goes where the squared numbers of open sequences per remaining gap, summed over all
gaps, become smallest. That keeps sequences with every gap at hand, so most documents find one
that they fill up. The shorter half of the documents comes last and starts a sequence only if no
open one has room.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from contrail.llm.near_duplicates import with_row_id
from contrail.operators.graph import Steps

LANE_ROWS = 1 << 15  # packed together, about one second of work; each lane leaves a few gaps
BLOCK_ROWS = 1 << 10  # of a lane's longer half, placed in falling order of length
KNOWN_WORDS = 2_000_000  # that a Python worker remembers, about 400 MB
_BREAK = "\0"
_CONTROLS = re.compile("[\x1c-\x1f]")  # Python counts these as white space, tokenizers don't


class WordTokens(dict):
    """Maps words, as parted by white space, to their ids as packed 32-bit integers."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.end = self.whole(_BREAK)
        parts = ["It's", "12", "mm.", "Été"]
        if len(self.end) != 4 or self.whole("\n ".join(parts)) != b"".join(map(self.whole, parts)):
            raise ValueError("the tokenizer must part words at white space and drop it")

    def whole(self, text: str) -> bytes:
        found, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4").tobytes()

    def learn(self, texts: list[list[str]]) -> None:
        """Encode all words of the texts that are not known yet, some at a time."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        new = [word for word in set().union(*texts) if word not in self and _BREAK not in word]
        for i in range(0, len(new), 24):
            group = new[i:i + 24]
            ids = self.whole(f" {_BREAK} ".join(group))
            cuts = np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.end, "<u4"))
            start = 0
            for word, cut in zip(group, [*(4 * cuts).tolist(), len(ids)]):
                self[word] = ids[start:cut]
                start = cut + 4

    def __missing__(self, word: str) -> bytes:
        return self.whole(word)


@lru_cache(maxsize=1)
def _word_tokens(definition: str) -> WordTokens:
    """Kept by a Python worker from task to task."""
    return WordTokens(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, *, size: int = 4096, end_id: int = 1,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents as pieces of at most ``size`` tokens: (key, piece, start, length, tokens).

    A document's ids are those of the tokenizer without special tokens, then ``end_id``; a null
    or empty text has the end id alone. Only a document of more than ``size`` ids is cut, into
    pieces of that size and a last one with the rest. ``start`` counts the ids before a piece;
    ``tokens`` holds the ids as little-endian 32-bit integers. Rows that repeat a key stay
    separate. Columns other than key and text are not looked at. The tokenizer must drop white
    space between words. Its file is read on the driver and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    WordTokens(definition)
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    schema = (T.StructType([T.StructField(key, docs.schema[key].dataType)])
              .add("piece", T.IntegerType()).add("start", T.LongType())
              .add("length", T.LongType()).add("tokens", T.BinaryType()))
    close = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        known = _word_tokens(sent.value)
        for batch in batches:
            for first in range(0, len(batch), 256):
                texts = [t or "" for t in batch.column(1).slice(first, 256).to_pylist()]
                words = [t.split() for t in texts]
                known.learn(words)
                rows, pieces, starts, tokens = [], [], [], []
                for i, body in enumerate(texts):
                    plain = not _CONTROLS.search(body)
                    ids = b"".join(map(known.__getitem__, words[i])) if plain else known.whole(body)
                    ids += close
                    for piece, start in enumerate(range(0, len(ids), 4 * size)):
                        rows.append(first + i)
                        pieces.append(piece)
                        starts.append(start // 4)
                        tokens.append(ids[start:start + 4 * size])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32()),
                     pa.array(starts), pa.array([len(t) // 4 for t in tokens]),
                     pa.array(tokens, pa.binary())], schema.names)

    return docs.select(key, text).mapInArrow(cut, schema)


class OpenSequences:
    """Sequences of ``size`` with room left, by the size of their gap."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)
        self.by_gap: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int, name: int, fill: bool = False) -> tuple[int, int]:
        """(sequence, offset) for a document; a new sequence takes ``name``. With ``fill`` there
        is a new one only if the document fits no other."""
        gap = self.size
        if length < gap:
            # Placing it turns a gap g into g - length: how the sum of squares then changes.
            now, then = self.count[length:-1], self.count[:gap - length]
            change = np.where(now > 0, 2 * (then - now) + 2, np.iinfo(np.int64).max)
            if now[0]:
                change[0] = 1 - 2 * now[0]
            best = int(change.argmin())
            if now[best] and (fill or change[best] <= 2 * self.count[gap - length] + 1):
                gap = length + best
        if gap < self.size:
            name = self.by_gap[gap].pop()
            self.count[gap] -= 1
        if gap > length:
            self.by_gap[gap - length].append(name)
            self.count[gap - length] += 1
        return name, self.size - gap


def pack(rows: DataFrame, *, length: str = "length", size: int = 4096) -> DataFrame:
    """``rows`` with two more columns, the ``sequence_id`` and ``offset`` where each one goes.

    Rows fill their sequence from offset 0 without gaps or overlaps. Only rows of one lane, a
    random share of about LANE_ROWS rows, meet in a sequence. A null length or one below 1 takes
    no place and gets null for both columns; a length above ``size`` is an error. Equal rows stay
    separate. Older columns of the two names are replaced. The rows are stored once, without
    what isn't in ``rows``: leave out tokens that are not needed.
    """
    steps = Steps(rows.sparkSession, "packing")
    stored, seen = steps.save(with_row_id(rows.drop("sequence_id", "offset"), "__row"),
                              n=F.count(F.lit(1)), longest=F.max(length),
                              middle=F.percentile_approx(length, 0.5, 100))
    if (seen["longest"] or 0) > size:
        raise ValueError(f"a row of length {seen['longest']} fits no sequence of {size}")
    lanes = -(-seen["n"] // LANE_ROWS) or 1
    dealt, middle = F.xxhash64("__row"), seen["middle"] or 0
    block = F.when(F.col(length) > middle, F.pmod(F.shiftright(dealt, 32),
                                                  F.lit(LANE_ROWS // BLOCK_ROWS)))
    schema = T.StructType([*stored.schema.fields, T.StructField("__lane", T.LongType()),
                           T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches):
        lane, room = None, OpenSequences(size)
        for batch in batches:
            found = []
            for row, own, n in zip(*(batch.column(c).to_pylist() for c in ("__row", "__lane", length))):
                if own != lane:
                    lane, room = own, OpenSequences(size)
                found.append(room.place(n, row, n <= middle) if n and n > 0 else (None, None))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.int64()),
                 pa.array([f[1] for f in found], pa.int64())], schema.names)

    return (stored.withColumn("__lane", F.pmod(dealt, F.lit(lanes)))
            .repartition(lanes, "__lane")
            .sortWithinPartitions("__lane", F.asc_nulls_last(block), F.desc(length), "__row")
            .mapInArrow(place, schema).drop("__row", "__lane"))
