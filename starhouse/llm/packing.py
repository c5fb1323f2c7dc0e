"""Token packing with a controlled mixture: deficit round-robin over source queues.

Texts are tokenized once and dealt to buckets of about ``BUCKET_TOKENS``. Inside a bucket
each source has a queue. A sequence of 2048 tokens credits every source with its target
share; the source with the largest deficit sends the next piece and pays for it. Deficits
carry over from one sequence to the next, and each bucket starts from the deficits that
all earlier buckets leave, which follow from token totals alone, so buckets pack in
parallel. The last tokens of a bucket fill sequences whose lengths are powers of two, so
no padding is needed at all.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from starhouse.llm.arrays import chunks, gather, utf8, words
from starhouse.llm.storage import stored
from starhouse.sources.raw import read_raw

SEQUENCE = 2048
END = 1  # id after each document
LEAST_PIECE = 256  # a source's turn takes as many tokens at least, where it has them
BUCKET_TOKENS = 4_000_000
KNOWN_UNITS = 2_000_000

PLAIN = re.compile("[a-zß-öø-ÿ]+")
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True
MARK = np.zeros(256, dtype=bool)  # not the apostrophe of contractions, nor what special tokens are written with
MARK[[ord(c) for c in '0123456789.,;:!?*#$%&"()[]{}/+=-_@~^`']] = True


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Places between a letter and a mark or digit. The tokenizer always divides a text
    there, so what stands on either side can be encoded alone."""
    accented = np.zeros(len(data), dtype=bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    ends = LETTER[data] | accented
    begins = LETTER[data]
    begins[:-1] |= accented[1:]
    mark = MARK[data]
    return np.flatnonzero((ends[:-1] & mark[1:]) | (mark[:-1] & begins[1:])) + 1


class Encoder:
    """Ids of units of text, each encoded once by this Python worker. Known units are kept
    in sorted arrays, about 25 bytes each, and forgotten together at ``KNOWN_UNITS``."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.as_characters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int32)
        self.sizes = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text. Words of plain letters need no normalizing or splitting, so
        they go straight to the tokenizer's model."""
        out: list[list[int]] = []
        others = []
        for i, text in enumerate(texts):
            word = text.lower()
            if PLAIN.fullmatch(word):
                word = word if word.isascii() else self.as_characters.pre_tokenize_str(word)[0][0]
                out.append([x.id for x in self.tokenizer.model.tokenize(word)])
            else:
                out.append([])
                others.append(i)
        encoded = self.tokenizer.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)
        for i, x in zip(others, encoded, strict=True):
            out[i] = x.ids
        return out

    def look_up(self, keys: np.ndarray, text: Callable[[int], str]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` each of the sorted ``keys`` has its ids, and how many."""
        if len(self.keys) + len(keys) > KNOWN_UNITS:
            self.forget()
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            encoded = self.encode([text(i) for i in new.tolist()])
            sizes = np.array([len(x) for x in encoded], dtype=np.int32)
            starts = (len(self.ids) + np.cumsum(sizes) - sizes).astype(np.int32)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))])
            self.keys = np.insert(self.keys, place[new], keys[new])
            self.starts = np.insert(self.starts, place[new], starts)
            self.sizes = np.insert(self.sizes, place[new], sizes)
            place = np.searchsorted(self.keys, keys)
        return self.starts[place], self.sizes[place]


_encoders: dict[str, Encoder] = {}  # of this Python worker


def _tokenize(path: str, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ids of each text. The tokenizer drops white space, so a text's ids are those of its
    words one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _encoders:
            _encoders[path] = Encoder(path)
        encoder = _encoders[path]
        for batch in chunks(batches, "text"):
            data, _ = utf8(batch.column("text"))
            special = b"<|" in data.tobytes()  # special tokens depend on case, so nothing is shared
            if special:
                encoder.forget()
                found = words(batch.column("text"), lower=False)
            else:
                found = words(batch.column("text"), cuts=safe_cuts)
            distinct, first, unit = np.unique(found.hashes, return_index=True, return_inverse=True)
            a, b = found.starts[first], found.ends[first]
            starts, sizes = encoder.look_up(distinct, lambda i, a=a, b=b: data[a[i]:b[i]].tobytes().decode())
            starts, sizes = np.append(starts, len(encoder.ids)), np.append(sizes, 1)
            order = np.insert(unit, found.first[1:], len(distinct))  # the end id after each text
            at, _ = gather(starts[order], sizes[order])
            edges = np.concatenate([[0], np.cumsum(sizes[order])])[found.first + np.arange(len(found.first))]
            flat = np.append(encoder.ids, np.uint32(END))[at].astype(kind)
            if special:
                encoder.forget()
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "source": batch.column("source"),
                "doc_tokens": pa.array(np.diff(edges).astype(np.int64)),
                "ids": pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                    None, pa.py_buffer((edges * flat.itemsize).astype(np.int32)), pa.py_buffer(flat),
                ]),
            })

    return run


def fill(
    queues: list[list[int]], sizes: np.ndarray, share: np.ndarray, deficit: np.ndarray
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of a bucket. ``queues`` has
    each source's documents as positions in ``sizes``."""
    left = int(sizes.sum())
    deficit = deficit.astype(float).copy()
    rest = [iter(q) for q in queues]
    front = [next(q, None) for q in rest]
    done = [0] * len(queues)
    closed = np.array([x is None for x in front])
    sequence = 0
    while left:
        size = SEQUENCE if left >= SEQUENCE else 1 << (left.bit_length() - 1)
        deficit += share * size
        offset = 0
        while offset < size:
            s = int(np.argmax(np.where(closed, -np.inf, deficit)))
            take = min(size - offset, int(sizes[front[s]]) - done[s], max(int(deficit[s]), LEAST_PIECE))
            yield front[s], done[s], take, sequence, offset
            offset += take
            done[s] += take
            deficit[s] -= take
            if done[s] == sizes[front[s]]:
                front[s], done[s] = next(rest[s], None), 0
                closed[s] = front[s] is None
        left -= size
        sequence += 1


def _pack(kind: str) -> Callable[[tuple[pa.Scalar, ...], pa.Table, pa.Table], pa.Table]:
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table, sources: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("doc_tokens", "ascending")])
        ids = [np.frombuffer(x, dtype=kind) for x in rows["ids"].to_pylist()]
        place = {s: i for i, s in enumerate(sources["queue"].to_pylist())}
        queues: list[list[int]] = [[] for _ in place]
        for i, s in enumerate(rows["source"].to_pylist()):
            queues[place[s]].append(i)
        sizes = np.array([len(x) for x in ids])
        pieces = list(fill(queues, sizes, sources["share"].to_numpy(), sources["deficit"].to_numpy()))
        doc, start, length, sequence, offset = np.array(pieces, dtype=np.int64).T
        return pa.table({
            "doc_id": rows["doc_id"].take(pa.array(doc)),
            "source": rows["source"].take(pa.array(doc)),
            "start": start, "length": length, "doc_tokens": sizes[doc],
            "sequence_id": (key[0].as_py() << 32) + sequence, "offset": offset,
            "ids": pa.array([ids[d][a:a + n].astype("<u4").tobytes() for d, a, n, _, _ in pieces], pa.binary()),
        })

    return run


def packed_pieces(documents: DataFrame, tokenizer: str, weights: dict[str, float] | None = None) -> DataFrame:
    """One row per piece of a document: ``doc_id, source, start, length, doc_tokens,
    sequence_id, offset, ids`` (unsigned 32-bit little-endian).

    ``documents`` has ``doc_id, text, source``; other columns are ignored. ``tokenizer`` is
    the path of a tokenizer file that drops white space, present on every executor.
    Every token is packed, so by default each source's target share is its share of all
    tokens; ``weights`` sets other relative shares, held while a source lasts;
    sources that it leaves out come after the others. A null text
    is the end id alone, a null source is a source of its own, and repeated rows are packed
    as often as they occur.
    """
    kind = "<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"
    tokens = stored(
        documents.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("source"), "text")
        .mapInArrow(_tokenize(tokenizer, kind), "doc_id long, source string, doc_tokens long, ids binary"),
        "packing",
    )
    total = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_TOKENS))
    dealt = tokens.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "doc_tokens", "source"), F.lit(buckets)))
    counts = dealt.groupBy("bucket", "source").agg(F.sum("doc_tokens").alias("n"))
    parts = [F.lit(x) for source, part in (weights or {}).items() for x in (source, part / sum(weights.values()))]
    weight = F.create_map(*parts)[F.col("source")] if weights else None
    shares = counts.groupBy("source").agg(F.sum("n").alias("all_n")).select(
        "source", (F.coalesce(weight, F.lit(0.0)) if weights else F.col("all_n") / total).alias("share")
    )
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.groupBy("bucket").agg(F.sum("n").alias("n")).select(
        "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")
    )
    own = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sources = (
        counts.withColumn("sent", F.coalesce(F.sum("n").over(own), F.lit(0)))
        .join(earlier, "bucket").join(shares, "source")
        .select(F.col("bucket").alias("home"), F.col("source").alias("queue"), "share", (F.col("share") * F.col("earlier") - F.col("sent")).alias("deficit"))
    )
    return dealt.groupBy("bucket").cogroup(sources.groupBy("home")).applyInArrow(
        _pack(kind),
        "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents packed; each piece's ids are given by their checksum."""
    pieces = packed_pieces(
        read_raw(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )
