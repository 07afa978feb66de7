"""SentencePiece BPE encoding in linear time, and decoding.

Byte-pair encoding merges neighbours step by step, yet each prefix of a text has exactly one last
piece. An automaton lists the vocabulary's pieces that end at a position; the one that can stand
beside the last piece of the text before it is the prefix's last piece. With these stored for
every prefix, the encoding is read off backwards from the end.

Two pieces can stand side by side if no merge across their border would have come first. That is
decided by undoing the merges on both sides, latest first, and looking for a pair at the border
that would have merged sooner.
"""

from __future__ import annotations

from array import array
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"  # how the model writes a space
CACHED = 1_500_000  # words and pairs that a task remembers, about 200 MB


class Merges(NamedTuple):
    """``pieces``: text to id of every piece that merging can reach; ``rank``: when its last
    merge comes (-1 for single characters); ``halves``: what that merge joined; ``join``: the
    rank at which two neighbours merge; ``byte_ids``: id for each byte of an unknown character;
    ``by_space``: whether spaces only ever begin a piece; ``end_id``: what closes a text."""

    pieces: dict[str, int]
    rank: dict[int, int]
    halves: dict[int, tuple[int, int]]
    join: dict[tuple[int, int], int]
    byte_ids: list[int]
    by_space: bool
    end_id: int


def _merge_alone(piece: str, ranks: dict[str, int]) -> tuple[str, str] | None:
    """The two parts whose merge yields ``piece`` when it is encoded by itself, if it is."""
    parts: list[str] = list(piece)
    while len(parts) > 2:
        best = min(range(len(parts) - 1),
                   key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        if parts[best] + parts[best + 1] not in ranks:
            return None
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def load_merges(model: bytes) -> Merges:
    """Read a serialized BPE model with byte fallback and derive its merge tables."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = sp.get_piece_size()
    byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(sp.is_byte(i) for i in byte_ids):
        raise ValueError("the model has no byte pieces")
    normal = {sp.id_to_piece(i): i for i in range(n)
              if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
    if any(sp.is_unused(i) for i in normal.values()):
        raise ValueError("models with unused pieces are not supported")
    scores = sorted({sp.get_score(i) for p, i in normal.items() if len(p) > 1}, reverse=True)
    place = {s: r for r, s in enumerate(scores)}
    ranks = {p: place[sp.get_score(i)] for p, i in normal.items() if len(p) > 1}
    pieces = {p: i for p, i in normal.items() if len(p) == 1}
    rank, halves, join = {i: -1 for i in pieces.values()}, {}, {}
    for p in sorted(ranks, key=len):
        parts = _merge_alone(p, ranks)
        if parts and parts[0] in pieces and parts[1] in pieces:
            i, pair = normal[p], (pieces[parts[0]], pieces[parts[1]])
            pieces[p], rank[i], halves[i], join[pair] = i, ranks[p], pair, ranks[p]
    by_space = all(SPACE not in p.lstrip(SPACE) for p in pieces)
    return Merges(pieces, rank, halves, join, byte_ids, by_space, sp.eos_id())


def side_by_side(m: Merges, a: int, b: int) -> bool:
    """Whether encoding the joined text of pieces a and b gives back a and b."""
    until, first_wins = len(m.rank) + 1, False
    while True:
        at = m.join.get((a, b))
        if at is not None and (at < until or first_wins and at == until):
            return False
        if m.rank[b] >= m.rank[a]:
            if m.rank[b] < 0:
                return True
            # Of equal merges the left one comes first, and the border lies to the left here.
            until, first_wins, b = m.rank[b], True, m.halves[b][0]
        else:
            until, first_wins, a = m.rank[a], False, m.halves[a][1]


class Encoder(dict):
    """Maps a word, as parted by spaces, to its ids as packed 32-bit integers."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges
        self.fits: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in merges.pieces.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        ids = self[word] = self.encode(SPACE + word)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text that is already normalized."""
        n, fits, pieces = len(text), self.fits, self.merges.pieces
        last, back = [-1] * (n + 1), [0] * (n + 1)  # each prefix's last piece, and its start
        for end, (piece, size) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - size
            before = last[start]
            if before >= 0:
                pair = before << 32 | piece
                ok = fits.get(pair)
                if ok is None:
                    if len(fits) >= CACHED:
                        fits.clear()
                    ok = fits[pair] = side_by_side(self.merges, before, piece)
                if not ok:
                    continue
            elif start and text[start - 1] in pieces:
                continue  # the text before is known but has no such prefix
            last[end], back[end] = piece, start
        ids, at = [], n
        while at:
            if last[at] >= 0:
                ids.append(last[at])
                at = back[at]
            else:  # a character outside the vocabulary parts what stands around it
                at -= 1
                ids.extend(self.merges.byte_ids[b] for b in reversed(text[at].encode()))
        ids.reverse()
        return array("i", ids).tobytes()

    def encode_text(self, text: str) -> bytes:
        """Ids of a normalized text of any length."""
        if not text:
            return b""
        if not self.merges.by_space:
            return self.encode(text)
        first, *rest = text.split(SPACE)
        if "" not in rest:
            return (self.encode(first) if first else b"") + b"".join(map(self.__getitem__, rest))
        out, spaces = [self.encode(first)] if first else [], ""
        for word in rest:
            if word:
                out.append(self.encode(spaces + SPACE + word) if spaces else self[word])
                spaces = ""
            else:
                spaces += SPACE
        return b"".join([*out, self.encode(spaces)] if spaces else out)


def encode_documents(docs: DataFrame, model_file: str, *, text: str = "text") -> DataFrame:
    """``docs`` with two more columns, ``ids: array<int>`` and ``decoded: string``.

    ``ids`` equal what the sentencepiece library gives for the model, without sampling and closed
    by the end id; ``decoded`` is the text that the library makes of them. A null text counts as
    empty and has the end id alone. Older columns of these two names are replaced. The model is read on the driver and sent to the tasks.
    """
    docs = docs.drop("ids", "decoded")
    with open(model_file, "rb") as f:
        model = f.read()
    sent = docs.sparkSession.sparkContext.broadcast((model, load_merges(model)))
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def encode(batches):
        model, merges = sent.value
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        encoder, close = Encoder(merges), np.array([merges.end_id], np.int32).tobytes()
        for batch in batches:
            texts = batch.column(text)
            for start in range(0, len(texts), 256):
                packed, decoded, ends = [], [], [0]
                for body in texts.slice(start, 256).to_pylist():
                    ids = (encoder.encode_text(sp.normalize(body)) if body else b"") + close
                    packed.append(ids)
                    ends.append(ends[-1] + len(ids) // 4)
                    decoded.append(sp.decode(np.frombuffer(ids, np.int32).tolist()))
                part = batch.slice(start, 256)
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()),
                    pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, lists, pa.array(decoded, pa.string())], schema.names)

    return docs.mapInArrow(encode, schema)
