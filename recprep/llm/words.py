"""Word hashes of whole texts, computed on the bytes of Arrow string columns.

A word is a run of bytes other than space and the five control characters
from tab to carriage return.  All words of a block of documents are hashed at
once with numpy: no Python object is made per word, and a text of any length
is handled in pieces that end between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


class Words(NamedTuple):
    """Words of the documents ``first .. first + len(counts) - 1`` of a column, in order."""

    first: int
    counts: np.ndarray  # words per document
    rows: np.ndarray  # document of each word, from 0
    starts: np.ndarray  # byte position of each word in data
    ends: np.ndarray
    hashes: np.ndarray  # 64-bit hash of each word
    data: np.ndarray  # bytes of the block
    row_starts: np.ndarray  # byte position of each document in data


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(33))) * _MIX[0]
    h = (h ^ (h >> np.uint64(33))) * _MIX[1]
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=4)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def separators(signs: bool = False) -> np.ndarray:
    """Which bytes stand between words: white space, with ``signs`` also all other ASCII signs."""
    between = np.zeros(256, bool)
    between[[9, 10, 11, 12, 13, 32]] = True
    if signs:
        between[[b for b in range(128) if not chr(b).isalnum()]] = True
    return between


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return tuple(out)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return offsets, np.frombuffer(data or b"", np.uint8)


def _hash_piece(data: np.ndarray, breaks: np.ndarray, lower: bool, signs: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in ``data``; a word never runs over a break."""
    inside = ~separators(signs)[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    start[breaks] = inside[breaks]
    end[breaks[breaks > 0] - 1] = inside[breaks[breaks > 0] - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    size = max(BLOCK_BYTES * 2, 1 << int(len(data)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[data] * power[: len(data)], out=total[1:])
    return starts, ends, mix((total[ends] - total[starts]) * inverse[starts])


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut one long text between words into pieces of about a block."""
    at = 0
    while at < len(data):
        stop = min(len(data), at + BLOCK_BYTES)
        while stop < len(data):
            gaps = np.flatnonzero(separators()[data[stop : stop + BLOCK_BYTES]])
            if len(gaps):
                stop += int(gaps[0])
                break
            stop = min(len(data), stop + BLOCK_BYTES)
        yield at, stop
        at = stop


def blocks(column: pa.Array, lower: bool = False, signs: bool = False) -> Iterator[Words]:
    """The words of every text of a string column, a block of documents at a time.

    With ``lower``, the letters A-Z hash like a-z.  With ``signs``, words also
    end at ASCII punctuation.
    """
    offsets, data = buffers(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(column))
        own = data[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        if last - first == 1:
            parts = [(a, *_hash_piece(own[a:b], np.zeros(0, np.int64), lower, signs)) for a, b in _pieces(own)]
            starts, ends, hashes = (
                np.concatenate([p[i] + (p[0] if i < 3 else np.uint64(0)) for p in parts] or [np.zeros(0, kind)])
                for i, kind in ((1, np.int64), (2, np.int64), (3, np.uint64))
            )
        else:
            breaks = bounds[:-1]
            starts, ends, hashes = _hash_piece(own, breaks[breaks < len(own)], lower, signs)
        rows = np.searchsorted(bounds, starts, "right") - 1
        yield Words(first, np.bincount(rows, minlength=last - first), rows, starts, ends, hashes, own, bounds[:-1])
        first = last


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, by doubling; runs may cross documents."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    done, out, power, run = 0, np.zeros(len(hashes), np.uint64), hashes, 1
    size = len(hashes) - n + 1
    while run <= n:
        if n & run:
            tail = power[done : done + size]
            out = (out[:size] * np.uint64(pow(_BASE, run, 1 << 64))) + tail
            done += run
        if run * 2 <= n:
            power = power[:-run] * np.uint64(pow(_BASE, run, 1 << 64)) + power[run:]
        run *= 2
    return mix(out[:size])
