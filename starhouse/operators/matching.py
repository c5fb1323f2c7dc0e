"""Closest labels of misspelt or differently written names, by edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ANY = ""  # a gram that every text has


def parts(text: Column) -> Column:
    """All stretches of whole words of a text (a word ends at each space), none of them empty."""
    words = F.split(text, " ")
    ends = F.sequence(F.lit(1), F.size(words))
    stretches = F.flatten(F.transform(ends, lambda a: F.transform(
        F.sequence(a, F.size(words)), lambda b: F.array_join(F.slice(words, a, b - a + 1), " ")
    )))
    return F.array_distinct(F.filter(stretches, lambda p: p != ""))


def pairs_of_letters(text: Column) -> Column:
    """Distinct pairs of neighbouring characters, the text's start and end included. One edit
    changes two of them at most."""
    marked = F.concat(F.lit("\x02"), text, F.lit("\x03"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(marked) - 1), lambda i: F.substring(marked, i, F.lit(2))))


def closest_labels(names: DataFrame, labels: DataFrame, most: int = 3) -> DataFrame:
    """``(name, rank, code, label, distance)``: the ``most`` best labels of each name.

    ``names`` has distinct ``name`` texts; ``labels`` has ``code`` and ``label``, compared in
    lower case. ``distance`` is the fewest characters to insert, delete or replace that turn
    the name into a stretch of whole words of the label. Ties go to the shorter label, then to
    the smaller code as a number. Labels without words are never proposed.

    An index of letter pairs proposes labels: texts with ``g`` pairs of which ``c`` are common
    are at least ``(g - c) / 2`` edits apart. The ``most`` nearest by this bound give a
    distance that the best labels can't exceed, and only labels whose bound allows it are
    measured. A name so unlike all labels that the index may miss one meets every label.
    """
    entries = labels.filter("label IS NOT NULL").select(
        "code", "label", F.explode(parts(F.lower("label"))).alias("part")
    ).withColumn("part_grams", pairs_of_letters(F.col("part")))
    index = entries.withColumn("gram", F.explode(F.array_append("part_grams", F.lit(ANY))))
    grams = pairs_of_letters(F.col("name"))
    bound = F.ceil((F.greatest(F.size("name_grams"), F.size("part_grams")) - F.count_if(F.col("gram") != ANY)) / 2)

    def proposed(wanted: DataFrame) -> DataFrame:
        """Labels that share a gram with the names, and the bound on their distance."""
        return wanted.join(F.broadcast(index), "gram").groupBy("name", "name_grams", "code", "label", "part", "part_grams").agg(
            bound.alias("bound")
        )

    named = names.filter("name IS NOT NULL").select("name", grams.alias("name_grams"))
    near = proposed(named.withColumn("gram", F.explode("name_grams")))
    distance = F.levenshtein("name", "part")
    by_bound = Window.partitionBy("name").orderBy("bound", "code", "part")
    first = (
        near.groupBy("name", "code").agg(F.min_by(F.struct("part"), F.struct("bound", "part")).alias("p"), F.min("bound").alias("bound"))
        .select("name", "code", "p.part", "bound")
        .withColumn("place", F.row_number().over(by_bound)).filter(F.col("place") <= most)
        .groupBy("name").agg(F.when(F.count(F.lit(1)) == most, F.max(distance)).alias("limit"))
    )
    limited = named.join(first, "name", "left")
    # Without a common pair, a label is at least half as many edits away as the name has pairs.
    unlike = F.coalesce(2 * F.col("limit") >= F.size("name_grams"), F.lit(True))
    wanted = limited.withColumn("gram", F.explode(
        F.when(unlike, F.array_append("name_grams", F.lit(ANY))).otherwise(F.col("name_grams"))
    ))
    measured = proposed(wanted).join(first, "name", "left").filter("limit IS NULL OR bound <= limit")
    best = measured.groupBy("name", "code", "label").agg(F.min(distance).alias("distance"))
    order = Window.partitionBy("name").orderBy("distance", F.length("label"), F.col("code").try_cast("long"), "code")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select(
        "name", "rank", "code", "label", "distance"
    )
