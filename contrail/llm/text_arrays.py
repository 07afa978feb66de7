"""Words and rolling word groups of many texts at once, as flat arrays of 64-bit hashes.

Tasks that compare texts by their words read an Arrow batch's text buffer as it is and hash it
with array operations, which costs a few nanoseconds a byte. Texts are taken in groups of about
a megabyte, so memory follows the longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15  # odd, so powers have inverses modulo 2**64
_U = np.uint64

#: The six ASCII characters that part words: space, and 0x09 to 0x0D.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


class TextGroup(NamedTuple):
    """Some consecutive texts of a batch: ``data`` holds their UTF-8 bytes, text i of the group
    (row ``first + i`` of the batch) lies from ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """``hashes`` of all words in order, with each word's byte range; the words of text i are
    those from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_groups(column: pa.Array) -> Iterator[TextGroup]:
    """Cut a column of texts into groups of about GROUP_BYTES; a null is an empty text."""
    flat = column.cast(pa.large_binary())
    if flat.null_count:
        flat = flat.fill_null(b"")
    n = len(flat)
    if not n:
        return
    _, offsets, data = flat.buffers()
    bounds = np.frombuffer(offsets, np.int64)[flat.offset:flat.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1,
                   int(np.searchsorted(bounds, bounds[first] + GROUP_BYTES, "right")) - 1)
        last = min(last, n)
        yield TextGroup(first, raw[bounds[first]:bounds[last]],
                        bounds[first:last + 1] - bounds[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = x ^ (x >> _U(32))
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64, ``size`` of each from exponent 0."""
    out = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


@lru_cache(maxsize=8)
def byte_codes(lower: bool) -> np.ndarray:
    """A fixed random 64-bit code for each byte; with ``lower``, A-Z have the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _U(0xA0761D6478BD642F))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range, whatever its place in the data."""
    size = 1 << max(GROUP_BYTES.bit_length(), int(len(data)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes(lower)[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@lru_cache(maxsize=8)
def _inside(separators: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def words(group: TextGroup, *, separators: bytes = WHITE_SPACE, lower: bool = True) -> Words:
    """Hash every run of bytes that holds no separator; runs end where their text ends."""
    data, bounds = group.data, group.bounds
    inside = _inside(separators)[data]
    cut = bounds[:-1][bounds[:-1] < bounds[1:]]  # where a text with content begins
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cut] = inside[cut]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(span_hashes(data, starts, ends, lower), starts, ends,
                 np.searchsorted(starts, bounds))


def rolling(found: Words, k: int, *, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every k consecutive words, and bounds by text like those of ``found``.

    With ``short``, a text of fewer than k words (but at least one) gives its whole sequence.
    """
    n = np.diff(found.bounds)
    count = np.maximum(n - k + 1, 0)
    if short:
        count = np.where((n > 0) & (n < k), 1, count)
    bounds = np.concatenate([[0], np.cumsum(count)])
    if not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    text = np.repeat(np.arange(len(n)), count)
    at = np.arange(bounds[-1]) - bounds[:-1][text] + found.bounds[:-1][text]
    end = found.bounds[1:][text]
    padded = np.concatenate([found.hashes, np.zeros(k, np.uint64)])
    total = np.zeros(bounds[-1], np.uint64)
    few = n.min() < k
    for j in range(k):
        part = padded[at + j]
        if few and short:
            part = np.where(at + j < end, part, _U(0))
        total = (total + part) * _U(_STEP)
    return mix(total), bounds
