"""The conversation trie against one built turn by turn. All turns are made up."""

import hashlib
import random

import pytest

from starhouse.llm.conversation_trie import conversation_trie

ROWS = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain_trie(conversations):
    """(conv_id, depth) to the other columns, from the members of every opening."""
    members, ends = {}, {}
    for i, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(i)
        ends.setdefault(path, []).append(i)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves = sum(out[n][3] for n in below) or 1
        out[node] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves, saved + sum(out[n][4] for n in below),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
    return sorted((min(members[n]), len(n), *v) for n, v in out.items())


def made_conversations():
    rng = random.Random(3)
    made = [(i, [("user" if d % 2 else None, rng.choice(["a", "bé", None, "", "ccc" * 9])) for d in range(rng.choice([0, 1, 2, 3, 5, 9]))])
            for i in range(400)]
    long = [("user", f"turn {d}") for d in range(300)]
    made += [(5000, long), (70000, long[:250]), (9, long + [("user", "more")])]
    return made + [(20000 - 7 * i, [("system", "hot"), ("user", "copy")]) for i in range(900)] + [(777777, None), made[5]]


@pytest.mark.parametrize("partitions", [1, 7])
def test_trie(spark, partitions):
    made = made_conversations()
    frame = spark.createDataFrame([(i, t, "x") for i, t in made] + [(None, [("user", "lost")], "x")], ROWS)
    adaptive, shuffles = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = conversation_trie(frame).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    assert sorted(tuple(r) for r in got) == plain_trie(made)


def test_small_tries(spark):
    assert conversation_trie(spark.createDataFrame([], ROWS)).count() == 0
    alone = conversation_trie(spark.createDataFrame([(4, [], None)], ROWS)).collect()
    assert [tuple(r) for r in alone] == [(4, 0, None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())]
