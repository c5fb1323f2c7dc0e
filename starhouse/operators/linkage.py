"""Weights of agreement for record linkage (Fellegi and Sunter), estimated without examples."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SETTLED = 1e-7


def estimate(patterns: np.ndarray, counts: np.ndarray, levels: list[int], share: float = 0.1) -> tuple[list, list, float]:
    """Chances of each feature's levels among matches and among others, and the matches' share,
    by expectation maximization over the counts of agreement patterns. It starts from
    matches that agree mostly."""
    match = [np.arange(1, n + 1) ** 3.0 for n in levels]
    match = [m / m.sum() for m in match]
    other = [np.bincount(patterns[:, i], counts, n) + 0.5 for i, n in enumerate(levels)]
    other = [u / u.sum() for u in other]
    while True:
        chance = np.array([np.prod([side[i][patterns[:, i]] for i in range(len(levels))], axis=0) for side in (match, other)])
        belief = share * chance[0] / (share * chance[0] + (1 - share) * chance[1])
        new = (belief * counts).sum() / counts.sum()
        # Half a pair more at each level, so that none is impossible.
        match, other = (
            [(x := np.bincount(patterns[:, i], weight * counts, n) + 0.5) / x.sum() for i, n in enumerate(levels)]
            for weight in (belief, 1 - belief)
        )
        if abs(new - share) < SETTLED:
            return match, other, new
        share = min(max(new, SETTLED), 0.5)


def scored_pairs(pairs: DataFrame, features: Mapping[str, tuple[Column, int]]) -> DataFrame:
    """``pairs`` with ``score``, the summed log2 weights of how their features agree, and
    ``probability`` of a match.

    ``features`` gives for each name a column of levels from 0 (differs) and their number. The
    driver sees counts of patterns only, at most the product of these numbers.
    """
    compared = pairs.select("*", *[level.cast("int").alias(f"_{name}") for name, (level, _) in features.items()])
    names = [f"_{name}" for name in features]
    found = compared.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()
    if not found:
        return pairs.select("*", F.lit(0.0).alias("score"), F.lit(0.0).alias("probability"))
    table = np.array([list(r) for r in found])
    match, other, share = estimate(table[:, :-1], table[:, -1].astype(float), [n for _, n in features.values()])
    weights = [np.log2(m / u) for m, u in zip(match, other, strict=True)]
    score = sum((F.get(F.array(*[F.lit(float(x)) for x in w]), F.col(c)) for w, c in zip(weights, names, strict=True)), F.lit(0.0))
    odds = F.pow(F.lit(2.0), F.col("score")) * (share / (1 - share))
    return compared.withColumn("score", score).withColumn("probability", odds / (1 + odds)).drop(*names)
