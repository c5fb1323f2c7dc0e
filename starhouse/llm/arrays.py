"""Words and rolling hashes of whole text columns as numpy arrays, for use inside tasks.

A column of texts arrives as Arrow batches. ``chunks`` cuts a batch into runs of rows of
about ``CHUNK_BYTES`` of text (one row at least), so memory follows that size and not the
batch. Words are runs of bytes other than ASCII white space; every hash is a polynomial of
randomly mapped bytes modulo 2**64, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = 0x9E3779B97F4A7C13
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base % 2**64, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:][: len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any run of bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs ``[starts, ends)``; equal runs have equal hashes anywhere."""
    inverse = powers(pow(BASE, -1, 2**64), len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of a text column: byte spans, and ``first[i]:first[i + 1]`` for row ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def words(column: pa.Array, lower: bool = True, cuts: Callable[[np.ndarray], np.ndarray] | None = None) -> Words:
    """All words of a column; with ``lower``, hashes take A-Z as a-z. ``cuts`` may name
    places inside words, before a byte, that divide them further."""
    data, offsets = utf8(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    if cuts:
        edge[cuts(data)] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    sums = prefix_sums(data, LOWER_VALUES if lower else BYTE_VALUES)
    return Words(starts, ends, np.searchsorted(starts, offsets), span_hashes(sums, starts, ends))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive word hashes."""
    count = max(len(hashes) - n + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for j in range(n):
        total = total * np.uint64(BASE) + hashes[j:j + count]
    return mix(total + np.uint64(n))


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingles of ``size`` words. A row with fewer words has
    its whole sequence as its one shingle; a row without words has none."""
    found = words(column)
    for a, b in zip(found.first[:-1], found.first[1:], strict=True):
        own = found.hashes[a:b]
        yield np.unique(ngrams(own, min(size, len(own)))) if len(own) else own


def gather(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of several runs one after the other, and where each run begins there."""
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    return np.arange(sizes.sum()) + np.repeat(starts - begins, sizes), begins
