"""Benchmark leaks in training text: BM25 retrieval with block-max pruning, then overlap.

Test items are indexed by word with BM25 weights; every training passage is a query. An
item is found if its score reaches what a passage holding 80 per cent of the item's
shingles scores at least, so retrieval loses no such passage. Upper bounds skip most work.
A passage's most common words, as long as they make up half of the least score at most,
open no postings; the others add up one bound per word and block of items; only blocks that
can reach their threshold are scored. Found items are verified in the whole text: a text
holds an item if it has 80 per cent of the item's shingles of five words. How much of the
question (by shingles) and of the answer (by words) it has is reported only: an answer is
often so short that one changed word would hide a passage that is there.

The index is built by grouped aggregates, over all items, and stored in shards of about
``SHARD_WORDS`` words. Passages are matched with one shard after the other, so memory
follows the size of a shard and not that of the benchmark.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.arrays import chunks, gather, ngrams, words
from starhouse.llm.storage import stored
from starhouse.sources.raw import read_raw

SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
SHARD_WORDS = 1 << 20
BLOCK_ITEMS = 16
BOUNDS_AT_ONCE = 1 << 12  # passages times blocks
COMMON_SHARE = 0.5  # of the least score, that common words may add before they are looked up
K1, B = 1.2, 0.75
SENTENCE = re.compile(r"(?<=[.?!])\s+")
ITEM = "key long, item_id long, size long, terms array<long>, counts array<long>, shingles array<long>, question array<long>, answer array<long>"


@dataclass
class Index:
    """Sparse BM25 postings of a shard of items. Terms are numbered by rising bound; an
    entry is a term in a block of items, and holds the postings of up to ``BLOCK_ITEMS``."""

    ids: np.ndarray
    shingles: list[np.ndarray]
    question: list[np.ndarray]
    answer: list[np.ndarray]
    least: np.ndarray  # per item: the score that a leak reaches
    block_least: np.ndarray
    reach: int  # words of the longest item
    hashes: np.ndarray  # of the terms, sorted
    numbers: np.ndarray  # the term of each hash
    known: np.ndarray  # whether some term has these low bits in its hash
    bounds: np.ndarray  # per term: its highest weight
    entry_first: np.ndarray  # per term: its entries are entry_first[t]:entry_first[t + 1]
    entry_key: np.ndarray  # term * blocks + block, sorted
    entry_bound: np.ndarray
    posting_first: np.ndarray  # per entry, likewise
    posting_item: np.ndarray
    posting_weight: np.ndarray


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence is the answer; a single sentence is a question and an answer."""
    parts = SENTENCE.split(text.strip(" \t\n\v\f\r"))
    return (" ".join(parts[:-1]) or text), parts[-1]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts and shingles of each item that has words, in the columns of ``ITEM``."""

    def hashes(texts: list[str]) -> list[np.ndarray]:
        found = words(pa.array(texts, pa.string()))
        return [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]

    def shingles(x: np.ndarray) -> np.ndarray:
        return np.unique(ngrams(x, min(SHINGLE_WORDS, len(x))))

    for batch in chunks(batches, "text"):
        rows = []
        for key, item, text in zip(*(batch.column(c).to_pylist() for c in ("key", "item_id", "text")), strict=True):
            own, question, answer = hashes([text or "", *question_and_answer(text or "")])
            if len(own):
                terms, counts = np.unique(own, return_counts=True)
                sets = [x.view(np.int64) for x in (shingles(own), shingles(question), np.unique(answer))]
                rows.append((key, item, len(own), terms.view(np.int64), counts, *sets))
        if rows:
            types = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 5
            names = [c.split()[0] for c in ITEM.split(", ")]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _firsts(changes: np.ndarray) -> np.ndarray:
    """Where runs begin in a sorted column, and its end; ``changes`` compares neighbours."""
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(changes) + 1]])


def _assemble(items: pa.Table, postings: pa.Table) -> pa.Table:
    """The index of one shard, from its items and their weighted words."""

    def sets(name: str) -> list[np.ndarray]:
        return [np.array(x.as_py(), dtype=np.int64).view(np.uint64) for x in items[name]]

    shingles = sets("shingles")
    order = np.argsort([x.min() for x in shingles], kind="stable")  # similar items in one block
    take = lambda values: [values[i] for i in order]
    shingles, keys = take(shingles), items["key"].to_numpy()[order]
    by_key = np.argsort(keys)
    item = by_key[np.searchsorted(keys, postings["item"].to_numpy(), sorter=by_key)]
    weight, term = postings["weight"].to_numpy(), postings["term"].to_numpy().view(np.uint64)

    least, rising = np.zeros(len(keys)), np.lexsort((weight, item))
    firsts = _firsts(np.diff(item[rising]))
    for i, own in enumerate(shingles):
        # Each absent word costs one shingle or more, so a leak lacks this many words at most.
        absent = int((1 - LEAST_OVERLAP) * len(own) + 1e-9)
        least[i] = weight[rising[firsts[i]:firsts[i + 1] - absent]].sum() * 0.999

    hashes, term = np.unique(term, return_inverse=True)
    bounds = np.zeros(len(hashes))
    np.maximum.at(bounds, term, weight)
    numbers = np.empty(len(hashes), dtype=np.int64)
    numbers[np.argsort(bounds, kind="stable")] = np.arange(len(hashes))
    sort = np.lexsort((item, numbers[term]))
    term, item, weight = numbers[term][sort], item[sort], weight[sort]
    block = item // BLOCK_ITEMS
    posting_first = _firsts((np.diff(term) != 0) | (np.diff(block) != 0))
    entry = posting_first[:-1]
    block_least = np.minimum.reduceat(least, np.arange(0, len(least), BLOCK_ITEMS))
    known = np.zeros(1 << max(16, int(len(hashes) * 8).bit_length()), dtype=bool)
    known[(hashes & np.uint64(len(known) - 1)).astype(np.int64)] = True
    index = Index(
        np.array([-1 if x is None else x for x in items["item_id"].to_pylist()])[order],
        shingles, take(sets("question")), take(sets("answer")),
        least, block_least, int(items["size"].to_numpy().max()),
        hashes, numbers, known, np.sort(bounds),
        _firsts(np.diff(term[entry])), (term * len(block_least) + block)[entry], np.maximum.reduceat(weight, entry), posting_first, item, weight,
    )
    return pa.table({"shard": items["shard"][:1], "postings": pa.array([pickle.dumps(index)], pa.binary())})


def build_index(benchmark: DataFrame) -> DataFrame:
    """``shard, postings``: a pickled ``Index`` for each shard of the items with words. Rarity
    and mean length are those of the whole benchmark; repeated rows are one item."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    items = stored(rows.withColumn("key", F.xxhash64("item_id", "text")).mapInArrow(_describe, ITEM), "benchmark_items")
    total = items.agg(F.count("*").alias("items"), F.avg("size").alias("mean"), F.sum("size").alias("words")).first()
    shard = F.pmod("key", F.lit(-(-(total.words or 1) // SHARD_WORDS))).cast("int").alias("shard")
    found = items.select("key", shard, "size", F.explode(F.arrays_zip("terms", "counts")).alias("x")).select("key", "shard", "size", "x.*")
    having = found.groupBy("terms").agg(F.count("*").alias("having"))
    rarity = F.log1p((F.lit(total.items) - F.col("having") + 0.5) / (F.col("having") + 0.5))
    weight = rarity * F.col("counts") * (K1 + 1) / (F.col("counts") + K1 * (1 - B + B * F.col("size") / F.lit(total["mean"])))
    postings = found.join(having, "terms").select("shard", F.col("key").alias("item"), F.col("terms").alias("term"), weight.alias("weight"))
    shards = items.select("*", shard).drop("terms", "counts").groupBy("shard").cogroup(postings.groupBy("shard"))
    return stored(shards.applyInArrow(_assemble, "shard int, postings binary"), "benchmark_index")


def look_up(index: Index, hashes: np.ndarray) -> np.ndarray:
    """The term of each word, or -1."""
    term = np.full(len(hashes), -1)
    maybe = np.flatnonzero(index.known[(hashes & np.uint64(len(index.known) - 1)).astype(np.int64)])
    place = np.minimum(np.searchsorted(index.hashes, hashes[maybe]), len(index.hashes) - 1)
    term[maybe] = np.where(index.hashes[place] == hashes[maybe], index.numbers[place], -1)
    return term


def retrieve(index: Index, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """``(row, item position, score)`` of each item that some passage of the row scores at
    or above its threshold. Passages are twice as long as the longest item and start every
    item length, so each run of that length lies in one whole."""
    step = max(index.reach, 16)
    term = look_up(index, hashes)
    at = np.flatnonzero(term >= 0)
    if not len(at):
        return
    row = np.searchsorted(first, at, "right") - 1
    starts = np.concatenate([[0], np.cumsum(-(-np.diff(first) // step))])
    passage = starts[row] + (at - first[row]) // step  # and the passage before it
    count = np.int64(len(index.bounds))
    later = passage > starts[row]
    keys = np.unique(np.concatenate([passage * count + term[at], (passage[later] - 1) * count + term[at][later]]))
    passage, term = keys // count, keys % count
    edges = _firsts(np.diff(passage))
    total = np.add.reduceat(index.bounds[term], edges[:-1])
    able = np.flatnonzero(total >= index.least.min())
    blocks = len(index.block_least)
    for a in range(0, len(able), max(1, BOUNDS_AT_ONCE // blocks)):
        these = able[a:a + max(1, BOUNDS_AT_ONCE // blocks)]
        size = edges[these + 1] - edges[these]
        own, begins = gather(edges[these], size)
        for p, item, score in _score(index, term[own], np.append(begins, len(own)), blocks):
            yield int(np.searchsorted(starts, passage[edges[these[p]]], "right") - 1), item, score


def _score(index: Index, term: np.ndarray, first: np.ndarray, blocks: int) -> Iterator[tuple[int, int, float]]:
    """``(passage, item position, score)`` for passages with the terms
    ``term[first[p]:first[p + 1]]``, each in rising order."""
    size = np.diff(first)
    passage = np.repeat(np.arange(len(size)), size)
    summed = np.cumsum(index.bounds[term])
    summed -= np.repeat(summed[first[:-1]] - index.bounds[term[first[:-1]]], size)
    common = summed <= index.least.min() * COMMON_SHARE
    rest = np.bincount(passage[common], index.bounds[term[common]], len(size))

    rare = term[~common]
    held = index.entry_first[rare + 1] - index.entry_first[rare]
    entry, _ = gather(index.entry_first[rare], held)
    cell = np.repeat(passage[~common], held) * blocks + index.entry_key[entry] % blocks
    bound = np.bincount(cell, index.entry_bound[entry], len(size) * blocks).reshape(-1, blocks)
    p, block = np.nonzero(bound + rest[:, None] >= index.block_least * (1 - 1e-9))
    if not len(p):
        return

    # The entries of all terms of these passages in these blocks.
    own, _ = gather(first[p], size[p])
    pair = np.repeat(np.arange(len(p)), size[p])
    wanted = term[own] * blocks + block[pair]
    entry = np.minimum(np.searchsorted(index.entry_key, wanted), len(index.entry_key) - 1)
    there = index.entry_key[entry] == wanted
    entry, pair = entry[there], pair[there]
    reached = np.bincount(pair, index.entry_bound[entry], len(p)) >= index.block_least[block] * (1 - 1e-9)
    entry, pair = entry[reached[pair]], pair[reached[pair]]
    held = index.posting_first[entry + 1] - index.posting_first[entry]
    posting, _ = gather(index.posting_first[entry], held)
    slot = np.repeat(pair, held) * BLOCK_ITEMS + index.posting_item[posting] % BLOCK_ITEMS
    score = np.bincount(slot, index.posting_weight[posting])
    for s in np.flatnonzero(score):
        item = int(block[s // BLOCK_ITEMS] * BLOCK_ITEMS + s % BLOCK_ITEMS)
        if score[s] >= index.least[item]:
            yield int(p[s // BLOCK_ITEMS]), item, float(score[s])


def _match(shared: Broadcast[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def share(part: np.ndarray, whole: np.ndarray) -> float:
        return float(np.isin(part, whole).mean())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pickle.loads(shared.value)
        for batch in chunks(batches, "text"):
            found = words(batch.column("text"))
            best: dict[tuple[int, int], float] = {}
            for row, item, score in retrieve(index, found.hashes, found.first):
                best[row, item] = max(score, best.get((row, item), 0.0))
            out = []
            for (row, item), score in sorted(best.items()):
                own = found.hashes[found.first[row]:found.first[row + 1]]
                cut = np.concatenate([ngrams(own, n) for n in range(1, SHINGLE_WORDS + 1)])
                overlaps = [share(x, cut) for x in (index.shingles[item], index.question[item])]
                answer = share(index.answer[item], own)
                if overlaps[0] >= LEAST_OVERLAP:
                    out.append((batch.column("doc_id")[row].as_py(), int(index.ids[item]), score, *overlaps, answer))
            if out:
                names = ["doc_id", "item_id", "score", "overlap", "question_overlap", "answer_overlap"]
                types = [pa.int64()] * 2 + [pa.float64()] * 4
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

    return run


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, overlap, question_overlap, answer_overlap`` for each test
    item (``item_id, text``) that a document (``doc_id, text``) holds.

    ``overlap`` is 0.8 or more. Texts and items without words match nothing; an item of
    fewer than five words matches as one sequence. An item without ``item_id`` is reported
    as -1. Repeated documents are reported as often as they occur, repeated items once; other
    columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, score double, overlap double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    index = build_index(benchmark)
    for (shard,) in index.select("shard").orderBy("shard").collect():
        shared = spark.sparkContext.broadcast(bytes(index.filter(F.col("shard") == shard).first().postings))
        found = found.unionByName(texts.mapInArrow(_match(shared), schema))
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items held by the stored documents."""
    return leaked_items(read_raw(spark, folder, "documents"), read_raw(spark, folder, "benchmark"))
