"""Whitening, prefix trees and packing against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm import packing, prefix_tree, queries, whitening


def test_main_axes_match_the_library_solver():
    rng = np.random.default_rng(3)
    wide = np.cov(rng.normal(size=(400, 40)) * rng.uniform(0.1, 9, 40), rowvar=False)
    few = np.cov(rng.normal(size=(5, 30)), rowvar=False)
    for matrix in (wide, few, np.diag([3.0, 3, 3, 1, 5]), np.eye(6), np.ones((4, 4)), np.array([[2.0]])):
        values, vectors = whitening.main_axes(matrix, 8)
        want = np.linalg.eigvalsh(matrix)[::-1][:8]
        assert np.allclose(values, want, atol=1e-12 * want[0])
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * want[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(4)
    whole = rng.normal(size=(300, 12)) * rng.uniform(0.05, 1, 12)
    whole[50:90] = whole[50]  # one vector many times
    rows = [(i, [float(v) for v in x], "kept apart") for i, x in enumerate(whole)]
    odd = [(900, None, ""), (901, [1.0, None] * 6, ""), (902, [float("inf")] * 12, None),
           (903, [], ""), (904, [1.0, 2.0], ""), (905, [1.0, 2.0], ""), (906, [1e300] * 12, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string")
    found = {r["vec_id"]: r for r in whitening.whiten(table, components=5).collect()}
    assert set(found) == {*range(300), 904, 905}
    assert found[904]["whitened"] == [] and found[904]["n"] == 2  # equal vectors have no spread
    x = np.floor(1024 * whole).astype(np.int64) + 100_000
    values = np.linalg.eigvalsh(np.cov(x, rowvar=False, bias=True))[::-1]
    got = np.array([found[i]["whitened"] for i in range(300)])
    assert np.abs(got.T @ got / 300 - np.eye(5)).max() < 1e-9
    assert np.allclose(found[0]["explained"], values[:5] / values.sum(), rtol=1e-9)
    assert found[0]["identity_error"] < 1e-9
    deviation = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(found[i]["deviation"]) for i in range(300)] == deviation.tolist()
    assert whitening.whiten(table.limit(0)).count() == 0


def test_deviations_stay_exact_beyond_64_bits():
    apart = np.array([[3 * 10 ** 15, -1], [5, 7]], np.int64)
    assert [int(x) for x in whitening._squared(apart).to_pylist()] == [9 * 10 ** 30 + 1, 74]


def _nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every beginning with its figures, by comparing all conversations."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    inner = {start[:-1] for start in members if start}
    out = set()
    for start, convs in members.items():
        below = [s for s in members if s[:len(start)] == start]
        ends = sorted(c for c in convs if len(conversations[c]) == len(start))
        out.add((min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs),
                 sum(len(s) == len(start) + 1 for s in below), sum(s not in inner for s in below),
                 sum((len(members[s]) - 1) * len(s[-1][1].split()) for s in below if s),
                 sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("piece_turns", [20, 1 << 14])
def test_prefix_nodes_match_brute_force(spark, piece_turns):
    rng = random.Random(7)
    said = [("user", "hi there"), ("assistant", "a b c"), ("user", ""), ("", "x\ty")]
    talks = {i: [rng.choice(said) for _ in range(rng.randrange(6))] for i in range(150)}
    talks |= {200 + i: [said[0]] * 3 for i in range(40)}  # a group of copies
    talks[300] = [said[1]] * 90  # longer than a piece
    rows = [(c, n if n else None, r or None, t or None, "extra")
            for c, turns in talks.items() for n, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 0, "user", "nobody", "")],
                                  "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_tree.prefix_nodes(table, also=ids, piece_turns=piece_turns).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _nodes(talks)


def test_no_conversations_have_no_prefixes(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree.prefix_nodes(none).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizer_ids(spark, tokenizer_file):
    texts = ["It's GOOD, isn't it? Yes été Été ́x", None, "", " \n\t ", "a\x1cb \x1f", "\0 a\0b",
             "<|endoftext|> next", "word " * 9000, "x" * 30000, "Σίσυφος ΣΑΣ İstanbul ß 🙂👍🏽 １２ ½ ​", "12:30 '''s"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "same", 1), (None, "same", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int")
    found = packing.token_pieces(docs, tokenizer_file, size=1000).collect()
    plain = Tokenizer.from_file(tokenizer_file)
    plain.encode_special_tokens = True
    by_doc = defaultdict(list)
    for r in sorted(found, key=lambda r: r["start"]):
        by_doc[r["doc_id"]].append(r)
    assert len(by_doc.pop(None)) == 2
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids + [1]
        own = by_doc.pop(i)
        assert b"".join(r["tokens"] for r in own) == np.array(want, "<u4").tobytes()
        assert [r["length"] for r in own[:-1]] == [1000] * (len(own) - 1)
        assert [(r["piece"], r["start"]) for r in own] == [(n, 1000 * n) for n in range(len(own))]
    assert not by_doc
    assert packing.token_pieces(docs.limit(0), tokenizer_file).count() == 0


def test_packed_rows_fill_sequences_without_gaps(spark):
    rng = random.Random(5)
    lengths = [rng.choice([rng.randrange(1, 80), 100, 9]) for _ in range(3000)] + [None, 0, 1, 1]
    rows = spark.createDataFrame([(i, n, "old") for i, n in enumerate(lengths)],
                                 "id long, length long, offset string")
    found = packing.pack(rows, size=100).collect()
    assert sorted(r["id"] for r in found) == list(range(len(lengths)))
    placed = defaultdict(list)
    for r in found:
        if r["length"]:
            placed[r["sequence_id"]].append((r["offset"], r["length"]))
        else:
            assert r["sequence_id"] is None and r["offset"] is None
    for own in placed.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 100
    total = sum(n or 0 for n in lengths)
    assert len(placed) <= 1.002 * total / 100 + 1
    with pytest.raises(ValueError):
        packing.pack(rows, size=99)
    assert packing.pack(rows.limit(0)).count() == 0


def test_a_place_is_where_squares_grow_least():
    rng, room = random.Random(2), packing.OpenSequences(30)
    for name in range(400):
        length, before = rng.randrange(1, 31), room.count.copy()
        squares = []
        for gap in [g for g in range(length, 30) if before[g]] + [30]:
            after = before.copy()
            after[gap] -= gap < 30
            after[gap - length] += gap > length
            squares.append(int((after ** 2).sum()))
        room.place(length, name)
        assert int((room.count ** 2).sum()) == min(squares)


def test_registered_columns(spark, sf0001):
    vectors = queries.whitened_vectors(spark, sf0001)
    assert dict(vectors.dtypes)["deviation"] == "bigint"
    assert {r["component"] for r in vectors.select("component").distinct().collect()} == set(range(1, 9))
    pieces = queries.packed_documents(spark, sf0001)
    assert pieces.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert pieces.filter("offset + length > 4096").count() == 0
