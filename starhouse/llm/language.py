"""Language of texts by Bayesian fusion of evidence.

* The text: a naive Bayes model of byte trigrams, trained on all rows with a known
  language. Every language that occurs is modelled; one with little text borrows from the
  trigrams of all. The text's weight is bounded, as neighbouring trigrams are not independent.
* The declared language of the page's markup, by how often that declaration goes with each
  language in the data.
* The address: a prior for the host, smoothed towards its domain, then its suffix (such as
  ``org``), then all rows. These counts are grouped sums of the text model's posteriors,
  and a row's own share is taken out of them.

``und`` is the language of text that no model explains better than chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.arrays import chunks, utf8
from starhouse.llm.storage import stored
from starhouse.sources.raw import read_raw

UNDETERMINED = "und"
TEXT_TRIGRAMS = 50  # a longer text weighs as much as one of so many trigrams
SMOOTHING = 20.0  # rows that each level of the address hierarchy borrows from the next
LEAST_POSTERIOR = 0.5
LEVELS = ("host", "domain", "suffix", "tag")  # columns whose values share evidence
LABELS_HELD = 32  # labels whose trigrams a task counts at once

# Byte classes: ASCII letters without case, each high byte by its last five bits, the rest.
CLASS = np.zeros(256, dtype=np.int32)
CLASS[65:91] = CLASS[97:123] = np.arange(1, 27)
CLASS[128:] = 27 + (np.arange(128) & 31)
CLASSES = 64
TRIGRAMS = CLASSES**3


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram of byte classes at each byte (0: none with a letter), and rows' offsets."""
    data, offsets = utf8(column)
    kind = CLASS[data]
    grams = np.zeros(len(data), dtype=np.int32)
    if len(data) > 2:
        grams[:-2] = (kind[:-2] * CLASSES + kind[1:-1]) * CLASSES + kind[2:]
    for back in (1, 2):  # those that reach into the next row
        ends = offsets[1:] - back
        grams[ends[(ends >= offsets[:-1]) & (ends >= 0)]] = 0
    return grams, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        while total:
            label, counts = total.popitem()
            at = np.flatnonzero(counts)
            yield pa.record_batch({
                "label": pa.array([label] * len(at), pa.string()), "trigram": pa.array(at.astype(np.int32)), "n": pa.array(counts[at]),
            })

    for batch in chunks(batches, "text"):
        grams, offsets = trigrams(batch.column("text"))
        labels = batch.column("label").to_pylist()
        for label in set(labels):
            if label not in total and len(total) == LABELS_HELD:
                yield from counted()
            own = np.repeat([x == label for x in labels], np.diff(offsets))
            total[label] = total.get(label, 0) + np.bincount(grams[own], minlength=TRIGRAMS)
    yield from counted()


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities by trigram, from ``text`` and ``label``.

    Each label with text is a language. Its counts are smoothed towards the trigrams of all
    languages, with the weight of its distinct trigrams (Witten-Bell), so a language of a few
    rows is known by what sets it apart. The model has 1 MB for each language."""
    rows = labelled.filter("label IS NOT NULL AND text IS NOT NULL").filter(F.col("label") != UNDETERMINED)
    counted = rows.select("text", "label").mapInArrow(_count, "label string, trigram int, n long").filter("trigram > 0")
    table = counted.groupBy("label", "trigram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(table["label"].unique().to_pylist())
    language = pc.index_in(table["label"], pa.array(languages, pa.string())).to_numpy()
    model = np.zeros((TRIGRAMS, len(languages) + 1), dtype=np.float32)
    model[table["trigram"].to_numpy(), language] = table["n"].to_numpy()
    shared = model.sum(axis=1, dtype=np.float64) + 0.5
    shared /= shared.sum()
    for k in range(len(languages)):
        counts = model[:, k].astype(np.float64)
        kinds = np.count_nonzero(counts)
        model[:, k] = np.log((counts + kinds * shared) / (counts.sum() + kinds))
    model[:, -1] = -np.log(len(np.flatnonzero((CLASS > 0))) ** 3 / 8)  # chance
    model[0] = 0  # trigrams without letters say nothing
    return [*languages, UNDETERMINED], model


def _text_evidence(model: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = model.shape[1]
        for batch in chunks(batches, "text"):
            grams, offsets = trigrams(batch.column("text"))
            sums, found = np.zeros(len(grams) + 1), np.zeros((batch.num_rows, width))
            for k in range(width):
                np.cumsum(model[:, k][grams], out=sums[1:])
                found[:, k] = sums[offsets[1:]] - sums[offsets[:-1]]
            letters = np.concatenate([[0], np.cumsum(grams > 0)])
            n = letters[offsets[1:]] - letters[offsets[:-1]]
            found *= (np.minimum(n, TEXT_TRIGRAMS) / np.maximum(n, 1))[:, None]
            found[n == 0] = [-TEXT_TRIGRAMS] * (width - 1) + [0]
            rest = {c: batch.column(c) for c in batch.schema.names if c != "text"}
            yield pa.record_batch(rest | {"evidence": _lists(found), "own": _lists(posteriors(found))})

    return run


def posteriors(log: np.ndarray) -> np.ndarray:
    """Probabilities of each row from logarithms up to a constant."""
    scaled = np.exp(log - log.max(axis=1, keepdims=True))
    return scaled / scaled.sum(axis=1, keepdims=True)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _smoothed(counts: np.ndarray, own: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Shares of ``counts`` without the row's ``own`` part, borrowing from ``prior``."""
    left = np.maximum(counts - own, 0)
    return (left + SMOOTHING * prior) / (left.sum(axis=1, keepdims=True) + SMOOTHING)


def _fuse(languages: list[str], everywhere: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = {c: batch.column(c).flatten().to_numpy().reshape(-1, len(languages)) for c in ("evidence", *LEVELS)}
            own = posteriors(read["evidence"])
            overall = _smoothed(everywhere[None, :], own, np.full(len(languages), 1 / len(languages)))
            prior = overall
            for level in ("suffix", "domain", "host"):
                prior = _smoothed(read[level], own, prior)
            # P(tag | language) up to a factor: P(language | tag) / P(language).
            told = np.where(batch.column("tagged").to_numpy(zero_copy_only=False)[:, None], _smoothed(read["tag"], own, overall) / overall, 1)
            fused = posteriors(read["evidence"] + np.log(prior) + np.log(told))
            best = fused.argmax(axis=1)
            rest = {c: batch.column(c) for c in batch.schema.names if c.startswith("in_")}
            posterior = fused[np.arange(len(best)), best]
            yield pa.record_batch(rest | {
                "language": pa.array(languages).take(pa.array(best)), "posterior": pa.array(posterior),
                "kept": pa.array((best < len(languages) - 1) & (posterior >= LEAST_POSTERIOR)),
            })

    return run


def identify_languages(rows: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """``rows`` without ``text`` and with ``language``, ``posterior`` and ``kept``.

    ``rows`` has ``text``, ``declared`` (a language tag of its markup) and ``host``; other
    columns pass through. Missing evidence counts for nothing: a row without text, tag and
    host gets ``und``. ``kept`` is false for ``und`` and below a posterior of one half.
    """
    width = len(languages)
    rest = [c for c in rows.columns if c not in ("text", "declared", "host")]
    prepared = rows.select(
        *[F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(rest)],
        F.lower(F.regexp_extract(F.coalesce("declared", F.lit("")), r"^\s*([A-Za-z]{2,3})\b", 1)).alias("tag"),
        F.lower(F.coalesce("host", F.lit(""))).alias("host"), "text",
    )
    fields = [f for f in prepared.schema.fields if f.name != "text"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    judged = stored(
        prepared.mapInArrow(_text_evidence(model), f"{schema}, evidence array<double>, own array<double>")
        .withColumn("domain", F.regexp_extract("host", r"([^.]*\.[^.]*)$", 1))
        .withColumn("suffix", F.regexp_extract("host", r"\.([^.]*)$", 1)),
        "language",
    )
    sums = F.array(*[F.coalesce(F.sum(F.col("own")[i]), F.lit(0.0)) for i in range(width)]).alias("sums")
    everywhere = np.array(judged.agg(sums).first()[0])
    joined = judged.select(*[c for c in judged.columns if c.startswith("in_")], "evidence", *LEVELS)
    for level in LEVELS:
        joined = joined.join(judged.groupBy(level).agg(sums), level).withColumnRenamed("sums", f"{level}_sums")
    passed = [f for f in fields if f.name.startswith("in_")]
    ready = joined.select(
        *[f.name for f in passed], "evidence", (F.col("tag") != "").alias("tagged"),
        *[F.col(f"{level}_sums").alias(level) for level in LEVELS],
    )
    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in passed)
    return ready.mapInArrow(
        _fuse(languages, everywhere), f"{schema}language string, posterior double, kept boolean"
    ).toDF(*rest, "language", "posterior", "kept")


def page_evidence(pages: DataFrame) -> DataFrame:
    """``page_id``, visible ``text``, ``declared`` language and ``host`` of web pages."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
    return pages.select(
        F.col("page_id").cast("long"),
        F.regexp_replace("html", hidden, " ").alias("text"),
        F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([\w-]+)""", 1).alias("declared"),
        F.regexp_extract("url", r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1).alias("host"),
    )


def document_evidence(documents: DataFrame) -> DataFrame:
    """The same of documents: ``lang`` as the declared language, ``source`` as the host."""
    return documents.select(F.col("doc_id").cast("long"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every stored document and web page, with a model of the documents."""
    documents = read_raw(spark, folder, "documents")
    languages, model = train(documents.select("text", F.col("lang").alias("label")))
    rows = document_evidence(documents).unionByName(page_evidence(read_raw(spark, folder, "pages")), allowMissingColumns=True)
    return identify_languages(rows, languages, model)
