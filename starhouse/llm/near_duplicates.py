"""Groups of near-duplicate documents: MinHash banding, then sequential Bayesian verification.

A document's set holds its distinct shingles of five lower-cased words. Two documents are
linked when ``100 * |intersection| >= threshold * |union|``, with a threshold of 85 unless
told otherwise; a group is what links connect.

1. One pass over the texts makes each set's size, a 128-value MinHash signature and band
   keys of 4 values, so many that a pair at the threshold shares a band with probability
   1 - 4e-7: 20 bands at a threshold of 85, 28 at 80.
2. Documents with equal sets collapse to the smallest id. The others are tied to the
   smallest id of each band they share, and connected components of these ties are the
   candidate clusters: a group of n documents costs n ties, never n * n pairs.
3. Each cluster is compared in blocks of bounded size (large clusters: one task per pair of
   blocks). Signatures are compared 32 values at a time; a pair is given up as soon as the
   posterior probability of reaching the threshold falls below ``MISS``. Survivors are
   verified on their full sets, and pairs already connected are not compared again, so a
   task returns fewer links than it has documents.
4. Connected components of the verified links are the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.arrays import chunks, gather, mix, shingle_sets
from starhouse.llm.storage import stored
from starhouse.operators.components import connected_components
from starhouse.sources.raw import read_raw

SHINGLE_WORDS = 5
THRESHOLD = 85  # per cent of the union, unless told otherwise
SIGNATURE = 128
BAND_ROWS = 4
BAND_MISS = 4e-7  # chance that a pair at the threshold shares no band
BATCH = 32
MISS = 1e-9
BLOCK_SHINGLES = 1 << 20  # shingles of a cluster that one task holds, twice over

_random = np.random.default_rng(85)
MULTIPLIERS = _random.integers(0, 2**31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 2**32, SIGNATURE, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each of the random orders over a non-empty set."""
    low = np.full(SIGNATURE, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at:at + 4096] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, (MULTIPLIERS[:, None] * part + SHIFTS[:, None]).min(axis=1), out=low)
    return low


def band_count(threshold: int) -> int:
    """Bands with which a pair at the threshold is missed with probability ``BAND_MISS``."""
    bands = round(np.log(BAND_MISS) / np.log1p(-((threshold / 100) ** BAND_ROWS)))
    if not 1 <= bands <= SIGNATURE // BAND_ROWS:
        raise ValueError(f"no signature of {SIGNATURE} values finds pairs at a threshold of {threshold}")
    return bands


def band_keys(low: np.ndarray, bands: int) -> np.ndarray:
    rows = low[: bands * BAND_ROWS].reshape(bands, BAND_ROWS).astype(np.uint64)
    key = np.arange(bands, dtype=np.uint64)
    for j in range(BAND_ROWS):
        key = mix(key + rows[:, j])
    return key.view(np.int64)


def least_matches(threshold: float, miss: float = MISS) -> list[int]:
    """After 32, 64, ... compared values, the fewest matches with which the similarity still
    reaches ``threshold`` with posterior probability ``miss`` or more (uniform prior).
    Signatures keep one byte a value, so unequal values match once in 256."""
    rate = (np.arange(20000) + 0.5) / 20000
    at_least = threshold + (1 - threshold) / 256
    bounds = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(rate) + (n - m) * np.log1p(-rate)
            weight = np.exp(log - log.max())
            if weight[rate >= at_least].sum() >= miss * weight.sum():
                bounds.append(m)
                break
    return bounds


def _sketches(n_bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sizes, keys, bands = [], [], []
            for own in shingle_sets(batch.column("text"), SHINGLE_WORDS):
                sizes.append(len(own))
                keys.append(own.sum().tobytes() + mix(own).sum().tobytes() if len(own) else None)
                bands.append(band_keys(signature(own), n_bands) if len(own) else np.zeros(0, np.int64))
            offsets = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array(keys, pa.binary()),
                "bands": pa.ListArray.from_arrays(offsets, np.concatenate(bands)),
            })

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        sets = list(shingle_sets(batch.column("text"), SHINGLE_WORDS))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "cluster": batch.column("cluster"),
            "blocks": batch.column("blocks"),
            "shingles": pa.array([x.tobytes() for x in sets], pa.binary()),
            "signature": pa.array([signature(x).astype(np.uint8).tobytes() for x in sets], pa.binary()),
        })


def verified_links(
    ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray,
    across: bool, threshold: int, bounds: list[int],
) -> list[tuple[int, int]]:
    """Links that connect what all linked pairs would connect: within the rows, or only
    between rows of different blocks with ``across``."""
    sizes = np.array([len(x) for x in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    distinct, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    mine = np.zeros(len(distinct), dtype=np.int64)
    group, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        able = (group[rest] != group[i]) & (
            100 * np.minimum(sizes[rest], sizes[i]) >= threshold * np.maximum(sizes[rest], sizes[i])
        )
        if across:
            able &= blocks[rest] != blocks[i]
        left = np.flatnonzero(able) + i + 1
        matches = np.zeros(len(left), dtype=np.int64)
        for k, least in enumerate(bounds):
            if not len(left):
                break
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches += (signatures[left, part] == signatures[i, part]).sum(axis=1)
            left, matches = left[matches >= least], matches[matches >= least]
        if not len(left):
            continue
        own = shingle[starts[i]:starts[i] + sizes[i]]
        mine[own] = 1
        at, begins = gather(starts[left], sizes[left])
        common = np.add.reduceat(mine[shingle[at]], begins)
        mine[own] = 0
        linked = left[100 * common >= threshold * (sizes[left] + sizes[i] - common)]
        groups, first = np.unique(group[linked], return_index=True)
        links += [(int(ids[i]), int(ids[j])) for j in linked[first]]
        group[np.isin(group, groups)] = group[i]
    return links


def _link_block(threshold: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    bounds = least_matches(threshold / 100)

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        links = verified_links(
            rows["doc_id"].to_numpy(), rows["block"].to_numpy(),
            [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()],
            np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE),
            key[1].as_py() != key[2].as_py(), threshold, bounds,
        )
        return pa.table({
            "src": pa.array([a for a, _ in links], pa.int64()),
            "dst": pa.array([b for _, b in links], pa.int64()),
        })

    return run


def near_duplicate_groups(documents: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``documents`` (``doc_id``
    and ``text``; other columns are ignored), linked at ``threshold`` per cent of the union.

    ``component_id`` is the smallest ``doc_id`` of the group, and ``kept`` marks it. A text
    of fewer than five words is compared as one shingle; a null text or one without words
    has an empty set and stays alone. Rows that share a ``doc_id`` count as one document.
    A row without ``doc_id`` is measured, belongs to no group and is kept.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(
        texts.mapInArrow(_sketches(band_count(threshold)), "doc_id long, n_shingles long, set_key binary, bands array<long>"),
        "near_duplicates",
    )
    able = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    first = able.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    banded = (
        able.join(first, [able["set_key"] == first["set_key"], able["doc_id"] == first["first_id"]], "left_semi")
        .select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    )
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("dst"), F.max("doc_id").alias("last")).filter("dst < last")
    ties = banded.join(shared, "band").select(F.col("doc_id").alias("src"), "dst").filter("src <> dst").distinct()
    ties = stored(ties, "near_duplicates")
    ends = ties.select(F.explode(F.array("src", "dst")).alias("node"))
    clusters = connected_components(ends, ties).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    sized = clusters.join(able.select("doc_id", "n_shingles"), "doc_id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = clusters.join(blocks, "cluster")
    sets = texts.join(members, "doc_id").filter(F.length("text") > 0).mapInArrow(
        _sets, "doc_id long, cluster long, blocks int, shingles binary, signature binary"
    ).filter(F.length("shingles") > 0)
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    dealt = sets.withColumn("block", block).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    links = (
        dealt.select(
            "cluster", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
            "doc_id", "block", "shingles", "signature",
        )
        .groupBy("cluster", "a", "b")
        .applyInArrow(_link_block(threshold), "src long, dst long")
    )
    links = stored(links, "near_duplicates")
    linked = links.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = connected_components(linked, links).select(F.col("node").alias("first_id"), "component")
    by_set = first.join(groups, "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("set_component")
    )
    return sketches.join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("set_component", "doc_id")).alias("component_id"),
        F.coalesce(F.coalesce("set_component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every stored document."""
    return near_duplicate_groups(read_raw(spark, folder, "documents"))
