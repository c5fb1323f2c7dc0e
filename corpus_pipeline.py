"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the folder of
the stored tables. All but the last return documents again, with the same columns.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.decontamination import leaked_items
from starhouse.llm.language import document_evidence, identify_languages, train
from starhouse.llm.near_duplicates import near_duplicate_groups
from starhouse.llm.packing import packed_pieces
from starhouse.llm.secrets import scan_secrets
from starhouse.llm.storage import stored
from starhouse.sources.raw import read_raw


NEAR_COPY = 80  # per cent of two documents' shingles that both hold, for one of them to go


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not in ``rejected``; rows without one stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the evidence settles on."""
    languages, model = train(docs.select("text", F.col("lang").alias("label")))
    return without(docs, identify_languages(document_evidence(docs), languages, model).filter("NOT kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates. Rows that repeat a ``doc_id`` are one
    document, of which one row stays."""
    rejected = near_duplicate_groups(docs, NEAR_COPY).filter("NOT kept")
    named = without(docs.filter("doc_id IS NOT NULL"), rejected).dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no test item."""
    return without(docs, leaked_items(docs, read_raw(spark, folder, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    # The other columns travel as one, so that none clashes with what the scan adds.
    rest = [c for c in docs.columns if c != "text"]
    masked = scan_secrets(docs.select(F.struct(*rest).alias("rest"), "text"))
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    columns = {c: F.col("rest")[c] for c in rest} | {"text": F.col("text")}
    columns["n_chars"] = F.when(F.size("spans") > 0, size).otherwise(columns["n_chars"])
    return masked.select(*[columns[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: pieces of documents with their token ids."""
    return packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; each stage's result is written and reread."""
    docs = read_raw(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus_{name}")
    return docs
