"""Periodic runs against a brute-force search. All texts are made up for the tests."""

import random
import re

import pyarrow as pa

from starhouse.llm import periodic_runs
from starhouse.llm.arrays import words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(found: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch that repeats with its smallest period, from each period's matches."""
    runs, n = {}, len(found)
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and found[j] == found[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                runs.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in runs.items())


def collapsed(found: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(found) if i not in gone)


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "a " * 23, "a " * 24, "a  " * 500, "x y " * 300 + "z", "é ü\tÉ\x0b" * 30]
    for _ in range(60):
        letters = "ab" if rng.random() < 0.5 else "abcdefgh"
        block = rng.choices(letters, k=rng.randint(1, 30))
        text = rng.choices(letters, k=rng.randint(0, 60)) + block * rng.randint(1, 9) + block[:rng.randint(0, 20)]
        texts.append(" ".join(text + rng.choices(letters, k=rng.randint(0, 60)) + text[:rng.randint(0, 90)]))
    fib = ["a", "b"]
    while len(fib[-1]) < 600:
        fib.append(fib[-1] + fib[-2])
    return texts + [" ".join(fib[-1]), " ".join(str(i) for i in range(3000))]


def test_runs_and_collapsed_texts(spark):
    texts = made_texts()
    frame = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, "a " * 30, 5), (6, texts[6], 5)], "doc_id long, text string, runs int")
    got = periodic_runs.collapse_runs(frame.repartition(3)).collect()
    assert len(got) == len(texts) + 2 and sum(len(r.runs) for r in got) > 60
    for r in got:
        found = WORD.findall(texts[r.doc_id] or "") if r.doc_id is not None else ["a"] * 30
        want = plain_runs(found)
        assert [tuple(x) for x in r.runs] == want and r.collapsed == collapsed(found, want), r.doc_id
    assert periodic_runs.collapse_runs(frame.limit(0)).count() == 0


def test_runs_do_not_cross_texts():
    found = words(pa.array(["a b " * 10, "a b " * 10, None, "a b " * 12]), lower=False)
    start, length, period = periodic_runs.find_runs(found)
    assert (start.tolist(), length.tolist(), period.tolist()) == ([40], [24], [2])


def test_most_repetitive_run(spark):
    text = " ".join(["x y"] * 12 + ["1 2 3"] * 16 + ["5 6"] * 16 + ["7 8"] * 16)
    row = periodic_runs.run_report(spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (4, 24, 48, 3, 16000) and tuple(row[1])[1:6] == (0, None, None, None, None)
