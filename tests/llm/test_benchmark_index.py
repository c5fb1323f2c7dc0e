"""Benchmark leaks against a plain search of every item in every text. All texts are made up."""

import random
import re

import pytest

from starhouse.llm import decontamination

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, n: int) -> str:
    """Words of which few are common, as in prose."""
    return " ".join(f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(n)) + "."


def grams(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def plain_leaks(texts, items):
    found = set()
    for item, text in items:
        size = min(5, len(WORD.findall(text or "")))
        own = grams(text, size) if size else set()
        found |= {(doc, -1 if item is None else item) for doc, t in texts if own and len(own & grams(t, size)) >= 0.8 * len(own)}
    return found


@pytest.mark.parametrize("shard_words", [decontamination.SHARD_WORDS, 700])
def test_leaks_equal_a_plain_search(spark, monkeypatch, shard_words):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    rng = random.Random(4)
    items = [(i, sentence(rng, rng.randint(20, 60)) + " " + sentence(rng, 4)) for i in range(90)]
    items += [items[5], (200, items[5][1]), (None, sentence(rng, 30)), (201, None), (202, " \n"), (203, "w1 w2"), (204, " ")]
    texts = [(1000, None), (1001, ""), (1002, "w1  W2"), (1003, sentence(rng, 20_000))]
    for doc in range(300):
        words = (items[doc % 97][1] or "").split(" ")
        for at in rng.sample(range(len(words)), min(len(words), rng.randint(0, 3))):
            words[at] = "changed"
        texts.append((doc, " ".join([sentence(rng, rng.randint(0, 200)), *words, sentence(rng, rng.randint(0, 200))])))
    documents = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, item_id int").repartition(3)
    benchmark = spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, shard int")
    got = [(r.doc_id, r.item_id) for r in decontamination.leaked_items(documents, benchmark).collect()]
    want = plain_leaks(texts, items)
    assert len(want) > 150 and len(got) == len(set(got)) and set(got) == want
