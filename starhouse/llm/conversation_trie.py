"""Prefix trie of conversations: which opening turns are shared, and what sharing saves.

A node of depth ``d`` is a distinct sequence of the first ``d`` turns; the root has none.
The trie is peeled from its deepest turns to the root:

1. A conversation becomes a path: a hash and the length in code points of each turn. Equal
   conversations merge before anything is compared, in pieces of ``CHUNK`` ids.
2. Paths are sorted by range, so that a task holds neighbours and the tasks' ranges don't
   overlap. However common an opening is, its conversations spread over as many tasks as
   others of that size.
3. Each task starts at its greatest depth. At every depth it merges the conversations that
   end there with the nodes that survived from below, which is where nodes are discovered
   and counted, then strips the last turn off each and groups them again.
4. Only the openings of a range's first and last path can lie in other ranges too. These
   few nodes (at most twice the longest conversation per task) are summed over all tasks
   and peeled once more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.arrays import BASE, mix, powers
from starhouse.llm.storage import stored

CHUNK = 4096  # width of the id ranges in which equal conversations are first merged

NODE = (
    "key long, parent_key long, depth long, chars long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, shared boolean"
)
NO_IDS = hashlib.sha256(b"").hexdigest()


class Paths:
    """The distinct paths of one range, in order, with the conversations that end there."""

    def __init__(self) -> None:
        self.keys, self.chars, self.sizes, self.rows, self.digests = [], [], [], [], []
        self.last, self.hasher = None, None

    def add(self, batch: pa.RecordBatch) -> None:
        path = batch.column("path")
        ends = path.offsets.to_numpy()
        turns = path.values.slice(ends[0], ends[-1] - ends[0])
        ends = ends.astype(np.int64) - ends[0]
        sizes = np.diff(ends)
        place = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
        hashes = mix(turns.field("hash").to_numpy().view(np.uint64)) * powers(BASE, int(sizes.max(initial=0)) + 1)[place]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
        # Keys of the root and of every opening of a path, one path after the other.
        first = np.repeat(np.arange(len(sizes)), sizes + 1)
        depth = np.arange(len(first)) - (ends[:-1] + np.arange(len(sizes)))[first]
        keys = mix(sums[ends[first] + depth] - sums[ends[first]] + depth.astype(np.uint64))
        whole = keys[ends[1:] + np.arange(len(sizes))]
        chars = np.zeros(len(keys), dtype=np.int64)
        chars[depth > 0] = turns.field("chars").to_numpy()
        new = np.ones(len(sizes), dtype=bool)
        new[1:] = whole[1:] != whole[:-1]
        new[0] = self.last is None or whole[0] != self.last
        self.last = whole[-1]
        self.keys.append(keys[new[first]])
        self.chars.append(chars[new[first]])
        self.sizes.append(sizes[new])
        columns = (batch.column(c).to_pylist() for c in ("n_convs", "conv_id", "ids"))
        for fresh, n, least, ids in zip(new.tolist(), *columns, strict=True):
            if fresh:
                self.close()
                self.rows.append([n, least])
                self.hasher = hashlib.sha256(ids.encode())
            else:
                self.rows[-1][0] += n
                self.rows[-1][1] = min(self.rows[-1][1], least)
                self.hasher.update(b"," + ids.encode())

    def close(self) -> None:
        if self.hasher is not None:
            self.digests.append(self.hasher.hexdigest())
            self.hasher = None


def _peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = Paths()
    for batch in batches:
        if batch.num_rows:
            paths.add(batch)
    paths.close()
    if not paths.rows:
        return
    keys, chars, sizes = (np.concatenate(x) for x in (paths.keys, paths.chars, paths.sizes))
    root = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])  # where each path's keys begin
    n_convs, least = np.array(paths.rows, dtype=np.int64).T
    digests = np.array(paths.digests)
    by_size = np.argsort(sizes, kind="stable")
    bounds = np.searchsorted(sizes[by_size], np.arange(sizes.max() + 2))
    below = None
    for depth in range(int(sizes.max()), -1, -1):
        ended = by_size[bounds[depth]:bounds[depth + 1]]
        path, count, low = ended, n_convs[ended], least[ended]
        if below:
            path = np.concatenate([below["path"], path])
            count = np.concatenate([below["n_convs"], count])
            low = np.concatenate([below["conv_id"], low])
        own = keys[root[path] + depth]
        key, first, node = np.unique(own, return_index=True, return_inverse=True)
        level = {"key": key, "path": path[first], "n_convs": np.zeros(len(key), np.int64), "conv_id": np.full(len(key), 2**63 - 1)}
        np.add.at(level["n_convs"], node, count)
        np.minimum.at(level["conv_id"], node, low)
        children, leaves, saved = (np.zeros(len(key), dtype=np.int64) for _ in range(3))
        if below:
            up, done = node[:len(below["path"])], ~below["shared"]
            np.add.at(children, up[done], 1)
            np.add.at(leaves, up[done], below["leaves"][done])
            np.add.at(saved, up[done], below["saved"][done])
        level["shared"] = np.zeros(len(key), dtype=bool)
        for edge in (0, len(sizes) - 1):
            if sizes[edge] >= depth:
                level["shared"] |= key == keys[root[edge] + depth]
        if below:
            yield _nodes(below, depth + 1, level["key"][up], np.ma.array(level["conv_id"][up], mask=level["shared"][up]))
        length = chars[root[level["path"]] + depth]
        whole = ~level["shared"]
        leaves[whole & (children == 0)] = 1
        saved[whole] += ((level["n_convs"] - 1) * length)[whole]
        ends = np.full(len(key), NO_IDS, dtype=object)
        ends[node[len(path) - len(ended):]] = digests[ended]
        below = level | {"children": children, "leaves": leaves, "saved": saved, "chars": length, "ends": ends}
    yield _nodes(below, 0, np.zeros(1, np.uint64), np.ma.array([0], mask=[True]))


def _nodes(level: dict[str, np.ndarray], depth: int, parent_key: np.ndarray, parent: np.ma.MaskedArray) -> pa.RecordBatch:
    return pa.record_batch({
        "key": level["key"].view(np.int64),
        "parent_key": parent_key.view(np.int64),
        "depth": np.full(len(parent), depth),
        "chars": level["chars"],
        "conv_id": level["conv_id"],
        "parent_conv_id": pa.array(parent.data, pa.int64(), mask=np.ma.getmaskarray(parent)),
        "n_convs": level["n_convs"],
        "n_children": level["children"],
        "n_leaves": level["leaves"],
        "saved_tokens": level["saved"],
        "ends_sha256": pa.array(level["ends"], pa.string()),
        "shared": level["shared"],
    })


def _peel_shared(nodes: pa.Table) -> pa.Table:
    """The nodes that several ranges may hold, each summed already, from the deepest up."""
    rows = sorted(nodes.to_pylist(), key=lambda r: -r["depth"])
    by_key = {(r["depth"], r["key"]): r for r in rows}
    for r in rows:
        r["n_leaves"] += r["n_children"] == 0
        r["saved_tokens"] += (r["n_convs"] - 1) * r["chars"]
        parent = by_key.get((r["depth"] - 1, r["parent_key"]))
        if parent:
            r["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += r["n_leaves"]
            parent["saved_tokens"] += r["saved_tokens"]
    return pa.Table.from_pylist(rows, schema=nodes.schema)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the prefix trie of ``conversations``: ``conv_id``, an integer, and
    ``turns``, an array of structs of ``role`` and ``text`` in order. Other columns are ignored.

    A node is named by ``depth`` and ``conv_id``, the smallest id that starts with it.
    ``n_convs`` conversations do; the root holds them all. ``n_children`` counts its
    children and ``n_leaves`` the childless nodes in its subtree, itself included.
    ``saved_tokens`` sums, over that subtree, the code points of each node's last text times
    the conversations after the first that needn't store it. ``ends_sha256`` identifies the
    ids of the conversations that end at the node, ascending and joined by commas.

    A null role or text equals an empty one and a null array an empty one. Each row is one
    conversation, also if its id repeats; rows without an id are left out. No rows: no nodes.
    """
    turn = F.transform("turns", lambda t: F.struct(
        F.xxhash64(F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))).alias("hash"),
        F.coalesce(F.length(t["text"]), F.lit(0)).cast("long").alias("chars"),
    ))
    empty = F.array().cast("array<struct<hash: bigint, chars: bigint>>")
    named = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.coalesce(turn, empty).alias("path"))
    merged = named.groupBy("path", F.expr(f"conv_id div {CHUNK}").alias("chunk")).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"),
    )
    ranges = stored(merged, "conversation_trie").repartitionByRange("path").sortWithinPartitions("path", "chunk")
    nodes = stored(ranges.mapInArrow(_peel, NODE), "conversation_trie")
    shared = nodes.filter("shared").groupBy("depth", "key").agg(
        F.first("parent_key").alias("parent_key"), F.first("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        # One range at most holds the conversations that end here.
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_IDS, F.col("ends_sha256"))), F.lit(NO_IDS)).alias("ends_sha256"),
        F.lit(True).alias("shared"),
    ).select(*nodes.columns)
    shared = stored(shared.groupBy().applyInArrow(_peel_shared, NODE), "conversation_trie")
    parents = shared.select(F.col("key").alias("parent_key"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("shared_id"))
    whole = nodes.filter("NOT shared").join(F.broadcast(parents), ["depth", "parent_key"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "shared_id")
    )
    return whole.select(*nodes.columns).unionByName(shared).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
