"""Exact removal of long passages that occur elsewhere in the corpus.

A byte goes if a string of 400 bytes that covers it also starts at another place, in the
same document or in any other.

Sorting every suffix of a large corpus is out of reach, so suffixes are sampled, dealt to
buckets and compared one bucket at a time, and long ties are resolved by names given in
advance:

1. Every string of 400 bytes has an anchor, the place of its least gram of 100 bytes. Equal
   strings have equal anchors at the same distance. Neighbouring strings with one anchor
   form a run (about 150 strings), named by a fingerprint of all its bytes.
2. A gram that occurs once settles its strings: none is repeated. A run whose name occurs
   twice is repeated as a whole. Both follow from grouped counts of names.
3. What is left, about one string in fifteen, lies where copies begin, end or differ. The
   bytes of these runs, with one example of each repeated run, go to the bucket of their
   gram, where the strings are sorted by fingerprint. A gram with very many different
   surroundings is split into blocks, and each pair of blocks is a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.arrays import chunks, gather, mix, prefix_sums, span_hashes, utf8
from starhouse.llm.storage import stored
from starhouse.sources.raw import read_raw

LENGTH = 400  # bytes
GRAM = 100
BUCKET_RUNS = 20_000  # runs of a bucket, twice over
SALTS = 8  # tasks over which the runs of one repeated name are dealt
RUN = "doc_id long, text_key long, start long, strings long"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of ``width`` neighbours."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1:n])


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Strings of ``LENGTH`` bytes grouped by anchor.

    The anchor of a string is the place of its least gram hash (the first, if equal), which
    depends on its content alone. Returns for each run of neighbouring strings with one
    anchor: row, start, number of strings, hash of the anchor's gram, hash of all bytes.
    """
    sums = prefix_sums(data)
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(sums, at, at + GRAM)
    bits = np.uint64(max(24, int(len(data)).bit_length()))
    least = sliding_minimum((grams >> bits << bits) | at.astype(np.uint64), LENGTH - GRAM + 1)
    anchor = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    whole = np.arange(len(anchor)) + LENGTH <= offsets[row + 1]
    new = np.ones(len(anchor), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(new & whole)
    edges = np.append(np.flatnonzero(new | ~whole), len(anchor))
    ends = edges[np.searchsorted(edges, starts, "right")]
    place = anchor[starts] - starts
    content = mix(span_hashes(sums, starts, ends - 1 + LENGTH) + (place * 1024 + ends - starts).astype(np.uint64))
    return row[starts], starts, ends - starts, grams[anchor[starts]], content


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        row, start, count, gram, content = anchored_runs(data, offsets)
        texts = span_hashes(prefix_sums(data), offsets[:-1], offsets[1:])
        yield pa.record_batch({
            "doc_id": batch.column("doc_id").take(pa.array(row)), "text_key": texts.view(np.int64)[row],
            "start": (start - offsets[row]), "strings": count, "gram": gram.view(np.int64), "content": content.view(np.int64),
        })


def _wanted_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed run of a text."""
    for batch in chunks(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        texts = span_hashes(prefix_sums(data), offsets[:-1], offsets[1:]).view(np.int64)
        lists = batch.column("runs")
        own = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        runs = pa.RecordBatch.from_struct_array(lists.flatten()).append_column("row", pa.array(own))
        runs = runs.filter(pa.array(texts[own] == batch.column("text_key").to_numpy()[own]))  # not another text of this id
        start, row = runs.column("start").to_numpy(), runs.column("row").to_numpy()
        first = offsets[row] + start
        last = first + runs.column("strings").to_numpy() - 1 + LENGTH
        yield pa.record_batch({
            "doc_id": batch.column("doc_id").take(runs.column("row")), "text_key": texts[row],
            **{c: runs.column(c) for c in ("start", "strings", "copied", "gram", "blocks")},
            "bytes": pa.array([data[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary()),
        })


def intervals(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    steps = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _repeated(rows: pa.Table) -> pa.Table:
    """Strings of the bucket that occur twice in it, as runs."""
    data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), dtype=np.uint8)
    strings = rows["strings"].to_numpy()
    begins = np.concatenate([[0], np.cumsum(strings + LENGTH - 1)[:-1]])
    at, first = gather(begins, strings)
    hashes = span_hashes(prefix_sums(data), at, at + LENGTH)
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = np.zeros(len(ranked) + 1, dtype=bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    again = np.zeros(len(ranked), dtype=bool)
    again[order] = same[1:] | same[:-1]
    row = np.repeat(np.arange(len(strings)), strings)
    again &= ~rows["copied"].to_numpy()[row]  # settled as a whole
    gaps = np.insert(again, first, False)  # so that no interval crosses two rows
    a, b = intervals(gaps)
    a, b = a - row_of(a, first) - 1, b - row_of(a, first) - 1
    taken = row[a]
    return pa.table({
        "doc_id": rows["doc_id"].take(pa.array(taken)), "text_key": rows["text_key"].take(pa.array(taken)),
        "start": rows["start"].to_numpy()[taken] + a - first[taken], "strings": b - a,
    })


def row_of(places: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Row of each place in a sequence with one gap before every row."""
    return np.searchsorted(first + np.arange(len(first)), places, "right") - 1


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        texts = span_hashes(prefix_sums(data), offsets[:-1], offsets[1:]).view(np.int64)
        kept, removed, spans = [], [], []
        for i, runs in enumerate(batch.column("runs").to_pylist()):
            own = data[offsets[i]:offsets[i + 1]]
            gone = np.zeros(len(own) + 1, dtype=np.int32)
            for x in runs or ():
                if x["text_key"] == texts[i]:
                    gone[x["start"]] += 1
                    gone[x["start"] + x["strings"] - 1 + LENGTH] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            kept.append(own[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(len(intervals(gone)[0]))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()), "kept_text": pa.array(kept, pa.binary()),
        })


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_text`` (UTF-8 bytes, joined over the gaps).

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Every copy of a
    passage goes, the first one too, so rows that repeat a text of 400 bytes or more lose
    all of it. Null and shorter texts lose nothing. A character is cut through where a
    repeated string ends inside it.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    runs = stored(texts.mapInArrow(_runs, f"{RUN}, gram long, content long"), "repeated_passages")
    place = F.struct("doc_id", "text_key", "start", "strings")
    named = runs.groupBy("gram", "content").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("example"))
    grams = named.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    again = named.filter("n > 1").select("gram", "content", salts.alias("salt"))
    salted = runs.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS)).cast("int"))
    copied = salted.join(again, ["gram", "content", "salt"], "left_semi").select("doc_id", "text_key", "start", "strings")
    wanted = named.join(grams, "gram").select(
        "example.*", (F.col("n") > 1).alias("copied"), "gram", F.ceil(F.col("kinds") / BUCKET_RUNS).cast("int").alias("blocks")
    )
    lists = wanted.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "strings", "copied", "gram", "blocks")).alias("runs")
    ).withColumnRenamed("doc_id", "owner")
    surroundings = texts.join(lists, F.col("doc_id").eqNullSafe(F.col("owner"))).select("doc_id", "text", "text_key", "runs").mapInArrow(
        _wanted_bytes, f"{RUN}, copied boolean, gram long, blocks int, bytes binary"
    )
    buckets = max(1, math.ceil(wanted.count() / BUCKET_RUNS))
    block = F.pmod(F.xxhash64("doc_id", "text_key", "start"), "blocks").cast("int")
    dealt = (
        surroundings.withColumn("block", block)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("bucket", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("gram"), F.lit(buckets))).otherwise(F.col("gram")))
        .groupBy("blocks", "bucket", F.least("block", "other"), F.greatest("block", "other"))
    )
    repeated = copied.unionByName(dealt.applyInArrow(_repeated, RUN))
    by_document = repeated.groupBy(F.col("doc_id").alias("owner")).agg(
        F.collect_set(F.struct("text_key", "start", "strings")).alias("runs")
    )
    return texts.join(by_document, F.col("doc_id").eqNullSafe(F.col("owner")), "left").select("doc_id", "text", "runs").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every stored document: its size, checksum and text, in which a
    character that was cut through is replaced by U+FFFD."""
    left = remove_repeated_passages(read_raw(spark, folder, "documents"))
    return left.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept_text").cast("string")).alias("text"),
    )
