"""The stages of the corpus pipeline on stored documents with planted cases, and packing by
weights. The planted texts, the item and the secret are made up."""

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starhouse.llm.packing import packed_pieces

LEAK, SECRET, COPY, EMPTY = 900_001, 900_002, 900_003, 900_004
VALUE = "q7zp9lw2xk4t"


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def corpus(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    stored = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    english = [w for r in stored.filter("lang = 'en'").limit(50).collect() for w in (r.text or "").split() if w.isalpha()]
    prose = lambda seed, n: " ".join(random.Random(seed).choices(english, k=n))
    item, secret = prose(1, 40), f"{prose(2, 150)} password={VALUE} {prose(3, 150)}"
    planted = {LEAK: f"{prose(4, 200)} {item} {prose(5, 200)}", SECRET: secret, COPY: secret + " end", EMPTY: None}
    rows = [(i, t, "en", "planted", len(t or "")) for i, t in planted.items()]
    stored.unionByName(spark.createDataFrame(rows, stored.schema)).withColumn("spans", F.lit(5)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize(("stage", "gone"), [("language", {EMPTY}), ("near_duplicates", {COPY}), ("benchmark_leaks", {LEAK}), ("secrets", set())])
def test_stage_rejects_its_planted_case_alone(spark, corpus, stage, gone):
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[stage](spark, documents, corpus)
    assert kept.columns == documents.columns
    planted = {r.doc_id: r.text for r in kept.filter(F.col("doc_id") >= LEAK).collect()}
    assert set(planted) == {LEAK, SECRET, COPY, EMPTY} - gone
    assert (VALUE in planted[SECRET]) == (stage != "secrets")


def test_run_applies_all_stages(spark, corpus):
    ids = collections.defaultdict(list)
    for r in corpus_pipeline.run(spark, corpus).orderBy("doc_id", "start").collect():
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert {i for i in ids if i >= LEAK} == {SECRET} and len(ids) > 100
    text = Tokenizer.from_file(vocabulary()).decode(ids[SECRET]).lower()
    assert "secret" in text and VALUE not in text.replace(" ", "")


def test_weights_set_the_mixture(spark):
    rows = [(i, "one two three four five " * 40, "ab"[i % 2]) for i in range(400)] + [(400, "last", "c")]
    pieces = packed_pieces(spark.createDataFrame(rows, "doc_id long, text string, source string"), vocabulary(), {"a": 6, "b": 2}).collect()
    tokens = collections.Counter()
    for p in pieces:
        tokens[p.sequence_id, p.source] += p.length
    early = sorted({p.sequence_id for p in pieces})[:10]
    assert all(abs(tokens[s, "a"] / 2048 - 0.75) < 0.1 and not tokens[s, "c"] for s in early)
