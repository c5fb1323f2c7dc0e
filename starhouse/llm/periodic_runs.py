"""Periodic runs of words: stretches in which a sequence of words repeats itself.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
equal) that is at least ``MIN_WORDS`` and ``MIN_REPEATS * q`` words long and that no
neighbouring word extends. Runs are found with an enhanced suffix array of words:

1. In a run, two suffixes ``q`` apart share ``LEAST_MATCH`` words or more, so documents
   in which no window of that many words occurs twice have none and are done.
2. Suffixes of the others are sorted within their document by prefix doubling. The ranks
   of every step are kept: two of them compare any two stretches of words at once.
3. Every LCP interval of depth ``q`` is a word sequence of that length followed by
   different words in its children. For each suffix ``i`` outside the largest child, the
   inverse suffix array tells whether ``i + q`` and ``i - q`` lie in the interval too, in
   another child: then a square of period ``q`` ends there and can't shift to the right.
   Only smaller children are looked through, so a suffix is tested at most log n times.
4. Each square is shifted to the left as far as its words repeat; squares that cover the
   same stretch merge into one run, whose period is the smallest of theirs.

All documents of a chunk are handled together, as whole arrays; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starhouse.llm.arrays import Words, chunks, gather, mix, ngrams, utf8, words

MIN_WORDS = 24
MIN_REPEATS = 3
# A run of L words and period q matches itself q words on, for L - q words: two thirds of L or more.
LEAST_MATCH = MIN_WORDS - MIN_WORDS // MIN_REPEATS

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeating_rows(found: Words) -> np.ndarray:
    """Rows in which some window of ``LEAST_MATCH`` words occurs twice."""
    row = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    grams = ngrams(found.hashes, LEAST_MATCH)
    inside = row[:len(grams)] == row[len(row) - len(grams):]
    keys = mix(grams[inside] ^ mix(row[:len(grams)][inside].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    return np.unique(row[:len(grams)][inside][order[1:][same]])


def doubled_ranks(hashes: np.ndarray, row: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes within their rows, by their first 1, 2, 4, ... words. Two are
    equal when so many words are equal; in the last ranks, all differ."""
    n = len(hashes)
    order = np.lexsort((hashes, row))
    new = np.ones(n, dtype=bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, step = [rank], 1
    size = np.bincount(rank, minlength=n)
    open_ = np.flatnonzero(size[rank] > 1)
    while len(open_):
        after = open_ + step
        second = np.where(after < end[open_], rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.lexsort((second, rank[open_]))
        open_, second = open_[order], second[order]
        old = rank[open_]
        at = np.arange(len(open_))
        first = np.ones(len(open_), dtype=bool)
        first[1:] = old[1:] != old[:-1]
        place = old + at - np.maximum.accumulate(np.where(first, at, 0))
        first[1:] |= second[1:] != second[:-1]
        rank = rank.copy()
        rank[open_] = np.maximum.accumulate(np.where(first, place, 0))
        ranks.append(rank)
        alone = first & np.append(first[1:], True)
        open_, step = open_[~alone], step * 2
    return ranks


def common_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two different suffixes of a row share from their starts."""
    n, shared = len(ranks[0]), np.zeros(len(a), dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        i, j = a + shared, b + shared
        able = np.flatnonzero(np.maximum(i, j) < n)
        shared[able[ranks[k][i[able]] == ranks[k][j[able]]]] += 1 << k
    return shared


def common_words_before(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are equal going back from just before ``a`` and ``b``, where ``a < b``."""
    shared = np.zeros(len(a), dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        i, j = a - shared - (1 << k), b - shared - (1 << k)
        able = np.flatnonzero(i >= 0)
        shared[able[ranks[k][i[able]] == ranks[k][j[able]]]] += 1 << k
    return shared


class NearestSmaller:
    """Finds the closest entry below a limit to the left or right of a place."""

    def __init__(self, values: np.ndarray) -> None:
        self.minima = [np.concatenate([[-1], values, [-1]])]
        while (1 << len(self.minima)) <= len(values) + 2:
            last, step = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def right(self, at: np.ndarray, limit: np.ndarray) -> np.ndarray:
        place = at + 2
        for k in range(len(self.minima) - 1, -1, -1):
            table = self.minima[k]
            able = np.flatnonzero(place < len(table))
            place[able[table[place[able]] >= limit[able]]] += 1 << k
        return place - 1

    def left(self, at: np.ndarray, limit: np.ndarray) -> np.ndarray:
        place = at.copy()
        for k in range(len(self.minima) - 1, -1, -1):
            first = place - (1 << k) + 1
            able = np.flatnonzero(first >= 0)
            place[able[self.minima[k][first[able]] >= limit[able]]] -= 1 << k
        return place - 1


def branching_squares(suffixes: np.ndarray, inverse: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares that can't shift to the right."""
    n = len(suffixes)
    near = NearestSmaller(lcp)
    cut = np.flatnonzero(lcp > 0)  # where a child of an interval of this depth begins
    depth = lcp[cut]
    low, high = near.left(cut, depth), near.right(cut, depth)
    before = near.left(cut, depth + 1)
    opens = before == low  # the interval's first cut: a child lies before it as well
    start = np.concatenate([cut, low[opens]])
    stop = np.concatenate([near.right(cut, depth + 1), cut[opens]])
    depth, low, high = (np.concatenate([x, x[opens]]) for x in (depth, low, high))
    order = np.lexsort((stop - start, depth, low))
    largest = np.ones(len(order), dtype=bool)
    largest[:-1] = (low[order[1:]] != low[order[:-1]]) | (depth[order[1:]] != depth[order[:-1]])
    small = order[~largest]
    places, _ = gather(start[small], stop[small] - start[small])
    child = np.repeat(small, stop[small] - start[small])
    here, period = suffixes[places], depth[child]
    starts, periods = [], []
    for other, first in ((here + period, here), (here - period, here - period)):
        able = np.flatnonzero((other >= 0) & (other < n))
        rank, own = inverse[other[able]], child[able]
        inside = (rank >= low[own]) & (rank < high[own]) & ((rank < start[own]) | (rank >= stop[own]))
        starts.append(first[able[inside]])
        periods.append(period[able[inside]])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, by first word and period."""
    rows = repeating_rows(found)
    sizes = np.diff(found.first)[rows]
    if not len(rows):
        return (np.zeros(0, dtype=np.int64),) * 3
    word, begins = gather(found.first[rows], sizes)
    row, end = np.repeat(rows, sizes), np.repeat(begins + sizes, sizes)
    ranks = doubled_ranks(found.hashes[word], row, end)
    inverse = ranks[-1]
    suffixes = np.empty_like(inverse)
    suffixes[inverse] = np.arange(len(inverse))
    lcp = np.zeros(len(suffixes), dtype=np.int64)
    lcp[1:] = common_words(ranks, suffixes[:-1], suffixes[1:])
    squares, period = branching_squares(suffixes, inverse, lcp)
    back = common_words_before(ranks, squares, squares + period)
    start, length = squares - back, back + 2 * period
    able = (length >= MIN_WORDS) & (length >= MIN_REPEATS * period)
    start, length, period = start[able], length[able], period[able]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(order), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return word[start[order]], length[order], period[order]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        found = words(batch.column("text"), lower=False)
        start, length, period = find_runs(found)
        row = np.searchsorted(found.first, start, "right") - 1
        ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        runs = pa.StructArray.from_arrays(
            [pa.array(start - found.first[row]), pa.array(length), pa.array(period)], fields=list(RUN)
        )
        change = np.zeros(len(found.starts) + 1, dtype=np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "runs": pa.ListArray.from_arrays(ends, runs),
            "collapsed": joined(batch.column("text"), found, kept),
        })


def joined(column: pa.Array, found: Words, kept: np.ndarray) -> pa.Array:
    """Each row's ``kept`` words with one space between them."""
    data, _ = utf8(column)
    sizes = found.ends[kept] - found.starts[kept] + 1
    first = np.searchsorted(kept, found.first)  # of each row, among kept words
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at, _ = gather(found.starts[kept], sizes)
    text = np.append(data, np.uint8(32))[at]
    text[ends[1:] - 1] = 32
    last = first[1:][first[1:] > first[:-1]]  # no space after a row's last word
    text = np.delete(text, ends[last] - 1)
    offsets = ends[first] - np.concatenate([[0], np.cumsum(first[1:] > first[:-1])])
    return pa.LargeStringArray.from_buffers(
        len(column), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)
    ).cast(pa.string())


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for each row of ``documents`` (``doc_id`` and
    ``text``; other columns are ignored).

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and ``period``
    in words, by start and period. ``collapsed`` holds the text's words with one space
    between them, without those that only repeat: a word goes if a run holds it after that
    run's first period. Null texts and texts without words have no runs and collapse to ''.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its most repetitive run (greatest length for its
    period; ties: the first), and digests of all runs and of the collapsed text."""
    most = """aggregate(runs, cast(null as struct<start: long, length: long, period: long>),
        (a, r) -> if(a is null or r.length * a.period > a.length * r.period, r, a))"""
    return collapse_runs(documents).selectExpr("*", f"{most} AS most").selectExpr(
        "doc_id",
        "cast(size(runs) AS long) AS n_runs",
        "most.start", "most.length", "most.period",
        "1000 * most.length div most.period AS exponent_milli",
        "sha2(array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
