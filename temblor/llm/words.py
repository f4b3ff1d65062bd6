"""Words and word shingles of whole Arrow columns as 64-bit hashes, without a loop per word.

A word is a run of bytes other than the ASCII white space characters (space, tab to carriage
return) unless told otherwise. A word's hash is a polynomial over its bytes, taken from one running sum over the
column's buffer, so the cost is a few array operations per byte in any number of words. The
hashes depend on the bytes alone: they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
"""Text handled at once. One text is never cut: a longer one is a chunk of its own."""

_BASE = 0x9E3779B97F4A7C15
SPACES = np.zeros(256, bool)
"""Bytes between words: ASCII white space."""
SPACES[[0x20, *range(0x09, 0x0E)]] = True
SIGNS = np.ones(256, bool)
"""Bytes between words if signs count as gaps too: all ASCII but letters and digits."""
SIGNS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Word hashes of several texts in order; text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that each output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64; only tables of the usual chunk size are kept."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= CHUNK_BYTES + 1:
            _powers[base] = table
    return table


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about CHUNK_BYTES: first row, end row, the rows'
    bytes, and each row's byte bounds in them. Null texts count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield (first, end, data[offsets[first]:offsets[end]],
               offsets[first:end + 1] - offsets[first])
        first = end


def hash_words(data: np.ndarray, bounds: np.ndarray, lower: bool = True,
               gaps: np.ndarray = SPACES) -> Words:
    """Hash the words of texts given as bytes and byte bounds.

    ``lower`` folds A-Z first. ``gaps`` says of each byte whether it separates words.
    """
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    inside = ~gaps[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~inside[1:]
    edge[bounds] = True
    # Word ends: the last byte before white space or the end of the text.
    ends = np.flatnonzero(inside & edge[1:]) + 1
    edge[1:-1] = ~inside[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(inside & edge[:-1])
    codes = _BYTE_CODES[_LOWER[data] if lower else data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    undo = _power_table(pow(_BASE, -1, 1 << 64), len(data))
    return Words(mix((sums[ends] - sums[starts]) * undo[starts]),
                 np.searchsorted(starts, bounds))


def shingles(words: Words, size: int) -> Words:
    """Hashes of every run of ``size`` words, repeats kept. A text with fewer words gives its
    whole sequence as one shingle; a text without words gives none."""
    h, bounds = words
    counts = np.diff(bounds)
    left = np.repeat(bounds[1:], counts) - np.arange(len(h))
    sums = np.minimum(left, size).astype(np.uint64)
    for j in range(size):
        part = mix(h[j:] + np.uint64(j + 1))
        part[left[:len(part)] <= j] = 0
        sums[:len(part)] += part * np.uint64(2 * j + 3)
    keep = left >= size
    short = (counts > 0) & (counts < size)
    keep[bounds[:-1][short]] = True
    total = np.concatenate([[0], np.cumsum(keep)])
    return Words(mix(sums[keep]), total[bounds])
