"""Quality rules on text statistics, with robust multivariate outliers per language and source.

Fixed rules drop texts that are very short or mostly repetition. The rest is judged by four
transformed statistics: length, word length, share of symbols and share of distinct words.
Each language and source gets a minimum-covariance-determinant estimate: the mean and
covariance of those three quarters of its documents whose covariance has the smallest
determinant. They are sought from several starts. Each takes the documents nearest to the last
estimate again and again, which never enlarges the determinant, until it stays; the start
with the smallest one wins. Groups borrow from their language, so that small ones are not
judged by a few rows. A document is rejected by its Mahalanobis distance.

Everything is a column expression or a grouped aggregate; no group is gathered anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.storage import stored
from starhouse.sources.raw import read_raw

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words of a repeated sequence
LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words
FEATURES = ("length", "word_length", "symbols", "variety")
NEAREST = 0.75  # share of documents that an estimate rests on
GROUP = ["lang", "source", "start"]
STARTS = 10
FIRST = 0.3  # share of documents that a start takes
STABLE = 0.001  # share by which a determinant must still shrink for another step
BORROWED = 50.0  # documents' worth of the language's estimate in each source's
LEAST_DEVIATION = 0.1  # of a feature; keeps a statistic that hardly varies from deciding alone
REJECTED = 1e-9  # share of a normal population beyond the limit


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words covered by five-word windows that occur twice or more in an array of words."""

    def covered(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def again(p: Column) -> Column:
            found = F.filter(p, lambda x, i: (x["g"] == F.get(p, i - 1)["g"]) | (x["g"] == F.get(p, i + 1)["g"]))
            places = F.sort_array(F.transform(found, lambda x: x["i"]))
            start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
            return F.aggregate(
                places, start,
                lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
                lambda a: a["n"],
            )

        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(bind(placed, again))

    windows = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
    )
    return bind(words, lambda w: F.when(F.size(w) <= WINDOW, 0).otherwise(bind(windows(w), covered)))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and counts over each whole text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(
            F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0),
            lambda x: F.size(x) - F.size(F.array_distinct(x)),
        ).cast("long").alias("n_dup_lines"),
        bind(
            F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda x: x != ""),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct"),
                repeated_words(w).cast("long").alias("n_repeat_words"),
            ),
        ).alias("counts"),
    )
    return split.select("*", "counts.*").drop("counts")


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance for each language, source and start in
    ``rows``, shrunk towards the language, and the determinant's square root. Both levels are
    grouped aggregates."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]

    def moments(level: str) -> list[Column]:
        return [F.count(F.lit(1)).alias(f"{level}_n")] + [
            F.avg(x).alias(f"{level}_m{i}") for i, x in enumerate(FEATURES)
        ] + [F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"{level}_c{i}{j}") for i, j in pairs]

    both = rows.groupBy(*GROUP).agg(*moments("s")).join(rows.groupBy("lang", "start").agg(*moments("l")), ["lang", "start"])
    weight = F.col("s_n") / (F.col("s_n") + BORROWED)
    mean = lambda name: weight * F.col(f"s_{name}") + (1 - weight) * F.col(f"l_{name}")
    floor = LEAST_DEVIATION**2
    both = both.select(
        *GROUP, *[mean(f"m{i}").alias(f"m{i}") for i in range(len(FEATURES))],
        *[(mean(f"c{i}{j}") + (floor if i == j else 0)).alias(f"c{i}{j}") for i, j in pairs],
    )
    for i, j in pairs:  # row by row, each entry from those before it
        rest = F.col(f"c{i}{j}") - sum((F.col(f"f{i}{k}") * F.col(f"f{j}{k}") for k in range(j)), F.lit(0.0))
        both = both.withColumn(f"f{i}{j}", F.sqrt(F.greatest(rest, F.lit(floor / 4))) if i == j else rest / F.col(f"f{j}{j}"))
    root = reduce(Column.__mul__, [F.col(f"f{i}{i}") for i in range(len(FEATURES))])
    return both.drop(*[f"c{i}{j}" for i, j in pairs]).withColumn("determinant", root)


def _distances(rows: DataFrame, estimates: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` with their squared Mahalanobis ``distance`` from their group's estimate."""
    joined = rows.join(estimates, group)
    for i, x in enumerate(FEATURES):
        rest = F.col(x) - F.col(f"m{i}") - sum((F.col(f"f{i}{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"y{i}", rest / F.col(f"f{i}{i}"))
    distance = sum((F.col(f"y{i}") ** 2 for i in range(1, len(FEATURES))), F.col("y0") ** 2)
    return joined.select(*rows.columns, distance.alias("distance"))


def smallest_determinants(rows: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each language and source in ``rows``.

    The starts take the documents nearest to the medians, by summed and by greatest deviation
    of a feature, and random thirds of the group.
    """
    middle = rows.groupBy("lang", "source").agg(*[F.percentile_approx(x, 0.5).alias(f"mid_{x}") for x in FEATURES])
    off = [F.abs(F.col(x) - F.col(f"mid_{x}")) for x in FEATURES]
    drawn = [(F.pmod(F.xxhash64(*FEATURES, F.lit(k)), F.lit(3)) != 0).cast("double") for k in range(STARTS - 2)]
    starts = [reduce(Column.__add__, off), F.greatest(*off), *drawn]
    near = rows.join(middle, ["lang", "source"]).select(
        *rows.columns, F.posexplode(F.array(*starts)).alias("start", "distance")
    )
    every = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(STARTS - 1))))

    def estimate(measured: DataFrame, share: float) -> DataFrame:
        limits = measured.groupBy(*GROUP).agg(F.percentile_approx("distance", share).alias("limit"))
        return stored(_estimate(measured.join(limits, GROUP).filter("distance <= limit")), "quality")

    last, shrinks = estimate(_distances(every, estimate(near, FIRST), GROUP), NEAREST), True
    while shrinks:
        new = estimate(_distances(every, last, GROUP), NEAREST)
        before = last.select(*GROUP, F.col("determinant").alias("before"))
        shrinks = not new.join(before, GROUP).filter(F.col("determinant") < (1 - STABLE) * F.col("before")).isEmpty()
        last = new
    smallest = F.min_by(F.struct(*[c for c in last.columns if c not in GROUP]), "determinant")
    return last.groupBy("lang", "source").agg(smallest.alias("e")).select("lang", "source", "e.*")


def chi_square_limit(tail: float) -> float:
    """The value that a chi-square variable of four degrees exceeds with probability ``tail``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        low, high = (x, high) if math.exp(-x / 2) * (1 + x / 2) > tail else (low, x)
    return low


def judge_quality(documents: DataFrame) -> DataFrame:
    """Statistics, ``base_failed``, ``distance`` and ``kept`` of each document.

    ``documents`` has ``doc_id, text, lang, source``; other columns are ignored. Null
    languages and sources form groups of their own. Texts that fail the fixed rules, empty
    ones among them, take no part in the estimates and have no distance. Repeated rows are
    judged alike.
    """
    counts = text_statistics(documents).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    )
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    measured = stored(
        counts.withColumns({
            "length": F.log(words), "word_length": 4 * F.log(letters / words), "symbols": F.log1p(20 * F.col("n_symbols") / letters),
            "variety": F.log(F.greatest("n_distinct", F.lit(1))) - 0.8 * F.log(words),
        }),
        "quality",
    )
    judged = measured.filter("NOT base_failed").select("lang", "source", *FEATURES)
    estimates = stored(smallest_determinants(judged), "quality")
    near = _distances(judged, estimates, ["lang", "source"])
    # The core's covariance is too small for all rows; medians put the scale right.
    scale = near.groupBy("lang").agg((F.percentile_approx("distance", 0.5) / chi_square_limit(0.5)).alias("scale"))
    final = _distances(measured, estimates, ["lang", "source"]).join(F.broadcast(scale), "lang")  # a row per language
    distance = F.when(~F.col("base_failed"), F.col("distance") / F.greatest("scale", F.lit(1.0)))
    outside = measured.join(estimates, ["lang", "source"], "left_anti").withColumn("distance", F.lit(None).cast("double"))
    return final.withColumn("distance", distance).drop("scale").unionByName(outside).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= chi_square_limit(REJECTED))).alias("kept"), "distance",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every stored document."""
    return judge_quality(read_raw(spark, folder, "documents"))
