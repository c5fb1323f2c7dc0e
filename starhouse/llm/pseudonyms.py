"""Format-preserving pseudonyms for personal numbers, dates and addresses in text.

Found values are validated (card numbers by their check digit, network addresses and dates
by their ranges) and replaced by a keyed permutation of their own format: separators,
length, check digits and valid dates stay, and the same value gets the same pseudonym in
every document. The permutation is a Feistel network of eight rounds whose round function
is SHA-256 of the key, so it can be reversed with the key and not without it.

Everything is a column expression; each text is rebuilt in place, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.quality import bind
from starhouse.sources.raw import read_raw

MAIL = r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
NETWORK = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-]|\.\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w]|-\d)"
ANY = "|".join((MAIL, NETWORK, DATE, PHONE, SOCIAL, CARD))
ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", (340, 215)  # 73,100 days from the first: the years 1900 to 2099, and a few more


def _hash(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def permute(key: str, label: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """A keyed permutation of the pairs ``(left, right)`` below the two sizes."""

    def turn(state: Column, r: Column) -> Column:
        even = r % 2 == 0
        other = F.when(even, state["right"]).otherwise(state["left"])
        step = F.conv(F.substring(_hash(key, F.lit(label), r, other, left_size, right_size), 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(even, (state["left"] + step % left_size) % left_size).otherwise(state["left"]).alias("left"),
            F.when(even, state["right"]).otherwise((state["right"] + step % right_size) % right_size).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(key: str, label: str, digits: Column) -> Column:
    """A keyed permutation of digit strings of the same length (1 to 36 digits)."""

    def run(d: Column) -> Column:
        half = F.floor(F.length(d) / 2).cast("int")
        a, b = F.substr(d, F.lit(1), half), F.substr(d, half + 1, F.length(d))
        size = lambda x: F.rpad(F.lit("1"), F.length(x) + 1, "0").cast("long")
        return bind(
            permute(key, label, F.when(half > 0, a.cast("long")).otherwise(0), b.cast("long"), size(a), size(b)),
            lambda s: F.concat(
                F.when(half > 0, F.lpad(s["left"].cast("string"), half, "0")).otherwise(""),
                F.lpad(s["right"].cast("string"), F.length(d) - half, "0"),
            ),
        )

    return bind(digits, run)


def check_sum(digits: Column) -> Column:
    """Sum by which card numbers are checked: every second digit from the right doubled."""
    def add(total: Column, digit: Column) -> Column:
        value = digit["d"] * F.when(digit["i"] % 2 == 1, 2).otherwise(1)
        return total + F.when(value > 9, value - 9).otherwise(value)

    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.struct(c.cast("int").alias("d"), i.alias("i")))
    return F.aggregate(F.filter(each, lambda x: x["d"].isNotNull()), F.lit(0), add)


def refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, one after the other, by ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def put(state: Column, c: Column) -> Column:
        is_digit = c.rlike("[0-9]")
        new = F.when(is_digit, F.substr(digits, state["next"], F.lit(1))).otherwise(c)
        return F.struct(F.concat(state["out"], new).alias("out"), (state["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(shape, ""), start, put, lambda s: s["out"])


def _card(key: str, value: Column) -> Column:
    def run(d: Column) -> Column:
        body = permute_digits(key, "card", F.substr(d, F.lit(1), F.length(d) - 1))
        full = bind(body, lambda b: F.concat(b, ((10 - check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(check_sum(d) % 10 == 0, refill(value, full)).otherwise(value)

    return bind(F.regexp_replace(value, "[^0-9]", ""), run)


def _plain(key: str, label: str, value: Column) -> Column:
    """All digits but those of a country code."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substr(value, F.length(code) + 1, F.length(value))
    return F.concat(code, refill(rest, permute_digits(key, label, F.regexp_replace(rest, "[^0-9]", ""))))


def _network(key: str, value: Column) -> Column:
    def run(p: Column) -> Column:
        part = [p[i].cast("int") for i in range(4)]
        new = permute(key, "network", part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536))
        text = bind(new, lambda s: F.concat_ws(
            ".", *[x.cast("string") for h in ("left", "right") for x in (F.shiftright(s[h], 8), s[h] % 256)]
        ))
        return F.when(F.greatest(*part) < 256, text).otherwise(value)

    return bind(F.split(value, r"\."), run)


def _date(key: str, value: Column) -> Column:
    form = F.when(value.rlike("^....-"), "yyyy-MM-dd").when(value.contains("/"), "MM/dd/yyyy").otherwise("dd.MM.yyyy")

    def run(day: Column) -> Column:
        new = permute(key, "date", F.floor(day / DAYS[1]), day % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]))
        moved = bind(new, lambda s: F.date_add(F.lit(FIRST_DAY).cast("date"), (s["left"] * DAYS[1] + s["right"]).cast("int")))
        text = F.when(value.rlike("^....-"), F.date_format(moved, "yyyy-MM-dd")).when(
            value.contains("/"), F.date_format(moved, "MM/dd/yyyy")
        ).otherwise(F.date_format(moved, "dd.MM.yyyy"))
        return F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), text).otherwise(value)

    parts = F.split(value, "[-/.]")
    iso = F.when(value.rlike("^....-"), value).when(
        value.contains("/"), F.concat_ws("-", parts[2], parts[0], parts[1])
    ).otherwise(F.concat_ws("-", parts[2], parts[1], parts[0]))
    day = F.datediff(F.expr("CAST(NULL AS DATE)") if form is None else iso.try_cast("date"), F.lit(FIRST_DAY).cast("date"))
    return bind(day, run)


def _mail(key: str, value: Column) -> Column:
    """Letters and digits of the part before the at sign, turned within their alphabets by
    the hash of the other half and of the host."""
    host = F.substring_index(value, "@", -1)

    def turned(part: Column, other: Column, r: Column) -> Column:
        def one(code: Column) -> Callable[[Column, Column], Column]:
            def run(c: Column, i: Column) -> Column:
                step = F.conv(F.substr(code, (i % 31) * 2 + 1, F.lit(4)), 16, 10).cast("int")
                out = c
                for first, size in ((97, 26), (65, 26), (48, 10)):
                    inside = F.ascii(c).between(first, first + size - 1) & (c != "")
                    out = F.when(inside, F.char((F.ascii(c) - first + step) % size + first)).otherwise(out)
                return out
            return run

        return bind(_hash(key, F.lit("mail"), r, other, host), lambda code: F.array_join(F.transform(F.split(part, ""), one(code)), ""))

    def turn(s: Column, r: Column) -> Column:
        return F.struct(s["right"].alias("left"), turned(s["left"], s["right"], r).alias("right"))

    name = F.substring_index(value, "@", 1)
    half = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(F.substr(name, F.lit(1), half).alias("left"), F.substr(name, half + 1, F.length(name)).alias("right"))
    new = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return bind(new, lambda s: F.concat(s["left"], s["right"], F.lit("@"), host))


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one found value; values that fail their validation stay."""
    return (
        F.when(value.contains("@"), _mail(key, value))
        .when(value.rlike(f"^(?:{NETWORK})$"), _network(key, value))
        .when(value.rlike(f"^(?:{DATE})$"), _date(key, value))
        .when(value.rlike(f"^(?:{PHONE})$"), _plain(key, "phone", value))
        .when(value.rlike(f"^(?:{SOCIAL})$"), _plain(key, "social", value))
        .otherwise(_card(key, value))
    )


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal values in ``text`` replaced and their number in
    ``n_values``. Other columns pass through; a null text stays null with 0 values."""
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_values")]
    text, values = F.col("text"), "_values"
    while values in documents.columns:
        values += "_"
    found = bind(F.regexp_extract_all(text, F.lit(ANY), 0), lambda m: F.transform(m, lambda v: F.struct(v.alias("old"), pseudonym(key, v).alias("new"))))
    marked = documents.select(*rest, text, F.when(text.rlike(ANY), found).alias(values))
    pieces = F.zip_with(
        F.split(text, ANY, -1), F.transform(values, lambda v: v["new"]), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))
    )
    changed = F.filter(values, lambda v: v["old"] != v["new"])
    return marked.select(
        *rest, F.when(F.col(values).isNull(), text).otherwise(F.array_join(pieces, "")).alias("text"),
        F.coalesce(F.size(changed), F.lit(0)).cast("long").alias("n_values"),
    )


def pseudonymous_documents(spark: SparkSession, folder: str, key: str = "documents") -> DataFrame:
    """Every stored document with pseudonyms. In production, pass a secret key."""
    return pseudonymize(read_raw(spark, folder, "documents"), key).select("doc_id", "text", "n_values")
