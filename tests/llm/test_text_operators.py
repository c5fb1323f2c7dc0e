"""Operators on training text against brute-force versions. All texts, names and secrets
here are made up for the tests."""

import collections
import hashlib
import itertools
import os
import random
import re


import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starhouse.llm import (
    archives, decontamination, language, near_duplicates, packing, pseudonyms, quality, repeated_passages, secrets,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, cluster string, blocks string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilnorst", k=rng.randint(2, 8))) for _ in range(n))


def changed(text: str, seed: int, n: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), n):
        words[i] = f"Wort{seed}x{i}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base, long = prose(1, 200), prose(2, 3000)
    texts = [base, base.upper(), *[changed(base, s, s % 5) for s in range(2, 30)], long, long + " end", None, "", " \n\t", "one two",
             "One  TWO", "ein Café über alles\x0b!", "x" * 900, prose(3, 90) + "\n" + base[:500], prose(4, 50) * 3]
    made = [(i, t, "en" if i % 2 else None, "hot" if i % 3 else None, "c", "b") for i, t in enumerate(texts)]
    return made + [made[0], (None, base, None, None, None, None)]  # a repeated row and one without id


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("threshold", [85, 80])
def test_near_duplicates(documents, rows, nothing, threshold):
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(documents, threshold).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.kept and r.component_id is None
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_corpus_keeps_one_of_near_copies_just_above_80_per_cent(spark):
    text = prose(1, 200)
    copy = " ".join("other" if i in (40, 80, 120, 160) else w for i, w in enumerate(text.split()))
    a, b = shingles(text), shingles(copy)
    assert 0.8 <= len(a & b) / len(a | b) < 0.85
    frame = spark.createDataFrame([(1, text), (2, copy), (3, prose(2, 200))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, frame, "").collect()) == [1, 3]


def test_repeated_passages(documents, rows, nothing):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = collections.Counter(t[k:k + 400] for _, t in texts for k in range(len(t) - 399))
    want = []
    for i, t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - 399):
            if seen[t[k:k + 400]] > 1:
                gone[k:k + 400] = [True] * 400
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        want.append((i, len(t), sum(gone), sum(k for k, _ in itertools.groupby(gone)), kept))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_text)) for r in repeated_passages.remove_repeated_passages(documents).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_packing_holds_every_token_once(spark, documents, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["it's 12.5%, isn't it? L'été's, don't-stop!", "a<|endoftext|>b <|ENDOFTEXT|>", "é, İx “quoted”—dash… 3rd", "ǅ ß! ÀÉ×÷"]
    made = [r for r in rows if r[0] is not None][:-1] + [(100 + i, t, None, "odd", None, None) for i, t in enumerate(odd)]
    pieces = packing.packed_pieces(spark.createDataFrame(made, DOCS), path).collect()
    by_doc = collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == sum(len(x) // 4 for x in by_doc[p.doc_id]) and p.length == len(p.ids) // 4
        by_doc[p.doc_id].append(bytes(p.ids))
    for r in made:
        ids = tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1]
        assert b"".join(by_doc[r[0]]) == b"".join(i.to_bytes(4, "little") for i in ids), r[1]
    sizes = collections.Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes[p.sequence_id]
        sizes[p.sequence_id] += p.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes.values())
    assert packing.packed_pieces(nothing, path).count() == 0


def test_mixture_follows_shares():
    import numpy as np

    sizes = np.array([700] * 300 + [350] * 200)
    queues = [list(range(300)), list(range(300, 500))]
    share = np.array([0.75, 0.25])
    sent = collections.defaultdict(lambda: [0, 0])
    for doc, _, n, sequence, _ in packing.fill(queues, sizes, share, np.zeros(2)):
        sent[sequence // 10][doc >= 300] += n
    for a, b in list(sent.values())[:-1]:
        assert abs(b / (a + b) - 0.25) < 0.05


def test_archives_round_trip(spark, scratch):
    html = "<p>" + "é" * 200
    pages = [(3, "http://a.example/\n", html), (1, None, html), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", html), (1, None, html)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    index = archives.write_archives(frame, f"file:{scratch}/bundles")
    got = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in archives.read_archives(index, f"file:{scratch}/bundles").collect())
    want = []
    for i, _, h in pages:
        data = (h or "").encode()
        revisit = len(data) >= 100 and i != 1
        want.append((i or 0, "revisit" if revisit else "response", 1 if revisit else None, len(data), hashlib.sha256(data).hexdigest()))
    assert got == sorted(want)
    place = index.filter("page_id = 2").first()
    text = archives.read_record(f"file:{scratch}/bundles", place.bundle, place.frame, place.offset, place.length)
    assert text.startswith(b"WARC/1.1\r\n") and b"<urn:page:2>" in text and text.endswith(b"short\r\n\r\n")
    assert archives.read_archives(archives.write_archives(frame.limit(0), f"file:{scratch}/none"), f"file:{scratch}/none").count() == 0


def test_secrets(spark):
    value = "q7Zp" + "9Lw2Xk4T"  # made up
    text = f'é base = "{value}"\nclient_secret_value = base\ntoken: short\npassword: token: abcdefgh\napi_key="abcdef123" AKIA{"A1" * 8} {"0a" * 12}'
    found = secrets.secret_spans(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("named", value), ("assign", 'api_key="abcdef123'), ("access", "AKIA" + "A1" * 8), ("hex", "0a" * 12),
    ]
    assert secrets.secret_spans("ſecret=abcdefgh and plain prose: nothing = here") == []
    out = secrets.scan_secrets(spark.createDataFrame([(1, text, 5), (2, None, 6), (3, "", 7)], "doc_id long, text string, spans int")).orderBy("doc_id").collect()
    assert value not in out[0].text and out[1].text is None and out[1].spans == out[2].spans == []


def test_secret_of_many_pieces():
    pieces = [f"q{i}Zp" for i in range(40)]  # made up
    text = "base = " + " + ".join(f"'{x}'" for x in pieces) + "\nclient_secret_value = base\n"
    assert [text[a:b] for _, a, b in secrets.secret_spans(text)] == pieces
    doubling = "x = 'q7Zp'\n" + "x = x + x\n" * 60 + "x = x + '9Lw2'\nclient_secret_value = x"
    assert [doubling[a:b] for _, a, b in secrets.secret_spans(doubling)] == ["q7Zp", "9Lw2"]


def test_quality_counts_and_outliers(spark, documents, rows, nothing):
    got = quality.judge_quality(documents).collect()
    want = []
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        grams = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {j for k in range(len(words) - 4) if grams[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        want.append((i, len(words), sum(map(len, words)), len(again), len(words) < 10 or 100 * len(again) > 20 * len(words)))
    assert sorted([(r.doc_id, r.n_words, r.word_chars, r.n_repeat_words, r.base_failed) for r in got], key=repr) == sorted(want, key=repr)
    assert quality.judge_quality(nothing).count() == 0
    clean = [(i, prose(i, 100 + i), "en", "s") for i in range(100)]
    bad = [(100, " ".join(w + "#*$%" for w in prose(7, 150).split()), "en", "s")]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(clean + bad, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept.pop(100) and all(kept.values())


def test_pseudonyms(spark):
    card = "4539 1488 0343 6467"  # made up, with a right check digit
    text = f"card {card}, wrong 4539148803436468, host 10.0.0.1 or 999.1.1.1, on 2021-02-03 (2021-02-31), mail Jo.Doe7@mail.example.com, call +1 (536) 555-0362."
    frame = spark.createDataFrame([(1, text), (2, f"again {card}"), (3, None), (4, "")], "doc_id long, text string")
    out = {r.doc_id: r for r in pseudonyms.pseudonymize(frame, "key").collect()}
    new = out[1].text
    assert re.sub(r"\d", "0", new.partition("mail")[0]).count("0") and len(new.split()) == len(text.split())
    moved = re.search(r"card ((?:\d{4} ){3}\d{4}),", new)[1]
    digits = [int(c) for c in moved if c.isdigit()][::-1]
    assert moved != card and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert out[2].text == f"again {moved}" and out[3].text is None and out[4].text == "" and out[1].n_values == 5
    for kept in ("4539148803436468", "999.1.1.1", "2021-02-31", "@mail.example.com", "+1 ("):
        assert kept in new
    for gone in ("10.0.0.1", "2021-02-03", "Jo.Doe7", "555-0362"):
        assert gone not in new


def test_digit_permutation_is_one_to_one(spark):
    frame = spark.range(1000).select(pseudonyms.permute_digits("key", "x", F.lpad(F.col("id").cast("string"), 3, "0")).alias("d"))
    assert sorted(int(r.d) for r in frame.collect()) == list(range(1000))


def test_benchmark_leaks(spark, documents, nothing):
    items = [(i, prose(50 + i, 40) + ". " + prose(80 + i, 6) + ".") for i in range(40)] + [(90, None), (91, ""), (92, "one lone"), (None, prose(99, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [(1, prose(5, 300) + " " + items[3][1].upper() + " " + prose(6, 300)), (2, items[7][1]), (3, prose(7, 500)), (4, None), (5, " ".join(items[9][1].split()[:20])), (6, "x one LONE y"), (7, items[-1][1])]
    found = decontamination.leaked_items(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 3), (2, 7), (6, 92), (7, -1)]
    assert decontamination.leaked_items(nothing, benchmark).count() == 0
    assert decontamination.leaked_items(documents, benchmark.limit(0)).count() == 0


def test_benchmark_leak_with_symbols_glued_to_its_end(spark):
    item = prose(50, 40) + ". " + prose(80, 3) + "."
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [(1, f"{prose(5, 100)} {item}&&& {prose(6, 100)}"), (2, prose(7, 200))]
    found = decontamination.leaked_items(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 1)] and found[0].overlap > 0.9 > found[0].answer_overlap


def test_language_evidence(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    languages, model = language.train(documents.filter("doc_id % 2 = 0").select("text", F.col("lang").alias("label")))
    unseen = documents.filter("doc_id % 2 = 1").withColumn("lang", F.lit(None).cast("string")).withColumn("source", F.lit(None).cast("string"))
    got = language.identify_languages(language.document_evidence(unseen), languages, model).join(documents.select("doc_id", "lang"), "doc_id")
    assert got.filter("language = lang AND kept").count() >= 0.99 * got.count()
    odd = [(1, None, None, None), (2, "123 456", "", ""), (3, "", "fr-CA", "a.b.org")]
    rows = spark.createDataFrame(odd, "id long, text string, declared string, host string")
    assert all(not r.kept and r.language == "und" for r in language.identify_languages(rows, languages, model).filter("id < 3").collect())
    assert language.identify_languages(rows.limit(0), languages, model).count() == 0


def test_languages_of_a_few_rows_are_known(spark, sf001):
    def text(letters, seed):  # made-up words
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(150))

    few = {"el": "αεηικλμνοπρστυ", "fi": "aäikkjyyvvuö"}
    common = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", F.col("lang").alias("label"))
    rare = spark.createDataFrame([(-i, text(few[x], i), x) for x in few for i in (1, 2, 3)], common.schema)
    labelled = common.crossJoin(spark.range(4)).drop("id").unionByName(rare)
    assert rare.count() / 2 < 0.001 * labelled.count()
    languages, model = language.train(labelled)
    assert languages == ["de", "el", "en", "es", "fi", "fr", "und"]
    unseen = spark.createDataFrame([(-i, text(few[x], i), x) for x in few for i in (11, 12)], common.schema)
    rows = common.unionByName(unseen).selectExpr("doc_id", "label", "text", "null declared", "null host")
    got = language.identify_languages(rows, languages, model)
    assert got.filter("doc_id < 0 AND language = label AND kept").count() == 4
    assert got.filter("language = label AND kept").count() >= 0.99 * got.count()


def plain_smallest_determinant(rows, size):
    """The least determinant of a covariance over all parts of the rows."""
    import numpy as np

    return min(np.linalg.det(np.cov(np.array(part).T, bias=True)) for part in itertools.combinations(rows, size))


def test_smallest_determinants(spark, monkeypatch):
    monkeypatch.setattr(quality, "BORROWED", 0.0)
    monkeypatch.setattr(quality, "LEAST_DEVIATION", 1e-6)
    rng, rows = random.Random(6), []
    for source in range(6):
        far = [rng.choice([-1, 1]) * rng.uniform(6, 30) for _ in quality.FEATURES]
        for i in range(16):  # up to four of sixteen lie apart, together
            rows.append(("en", str(source), *[rng.gauss(0, 1 + k) + (f if i < source % 5 else 0) for k, f in enumerate(far)]))
    frame = spark.createDataFrame(rows, ["lang", "source", *quality.FEATURES])
    got = {r.source: r.determinant**2 for r in quality.smallest_determinants(frame).collect()}
    best = {source: plain_smallest_determinant([r[2:] for r in rows if r[1] == source], 12) for source in got}
    assert all(best[s] * 0.999 <= got[s] <= best[s] * 1.5 for s in got), {s: got[s] / best[s] for s in got}
    assert quality.smallest_determinants(frame.limit(0)).count() == 0


def test_columns_that_clash_stay(spark):
    frame = spark.createDataFrame([(1, "mail jo.doe@example.com", 5, 7, 3)], "doc_id long, text string, spans int, _values int, n_chars long")
    row = pseudonyms.pseudonymize(frame, "key").first()
    assert (row.spans, row._values, row.n_values) == (5, 7, 1)
    assert corpus_pipeline.mask_secrets(spark, frame, "").collect() == frame.collect()
    secret = frame.withColumn("text", F.lit("password=abcdef123"))  # made up
    assert tuple(corpus_pipeline.mask_secrets(spark, secret, "").first()) == (1, "[SECRET]", 5, 7, 8)
