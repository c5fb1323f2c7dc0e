"""Secrets in text: fixed patterns, and literals assigned to names that promise a secret.

Three patterns give the base spans. On top, source and configuration lines are lexed into
``name = expression`` pairs; an expression is a chain of string literals, bare values and
names, joined by ``+``. A name stands for the literals assigned to it earlier in the text,
so a secret kept in a harmless constant is found where a sensitive name takes it over,
whatever the number of pieces that it is put together from.
Literals are scored by the name that receives them and by how random they look.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from starhouse.llm.arrays import chunks
from starhouse.sources.raw import read_raw

KINDS = ("assign", "access", "hex", "named")  # in the order of spans that start together
ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

PAIR = re.compile(r"""(?<![A-Za-z0-9_.-])([A-Za-z_][A-Za-z0-9_.-]*)["'\]]*[ \t]*(?::=|=>|[:=])[ \t]*(?=["'`A-Za-z0-9_$])""")
TERM = re.compile(r""""((?:\\.|[^"\\])*)"|'((?:\\.|[^'\\])*)'|`([^`]*)`|([A-Za-z0-9_+/.=-]+)""")
PLUS = re.compile(r"[ \t]*\+[ \t]*")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
# Name parts that promise a secret, with their weight.
SENSITIVE = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 3, "credential": 3,
    "credentials": 3, "apikey": 3, "bearer": 2, "auth": 2, "private": 1, "access": 1, "api": 1,
    "key": 1, "signing": 1, "encryption": 1,
}
PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|your[_-]|xxx|\*\*\*|dummy|^(?:none|null|true|false)$|[<{$]")
LEAST_SCORE = 5.0
REPEATS = 16  # literals of a value up to which repeated ones count again


def randomness(literal: str) -> float:
    """Bits of entropy per character, plus one for a mixture of letters and digits."""
    n = len(literal)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    return bits + (any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal))


def sensitivity(name: str) -> int:
    """How much a name promises a secret; below 2, it is harmless."""
    return sum(SENSITIVE.get(x.lower(), 0) for x in NAME_PARTS.findall(name))


def score(name: str, literal: str) -> float:
    """How likely ``name = literal`` is a secret; 0 for harmless names and plain literals."""
    weight = sensitivity(name)
    if weight < 2 or len(literal) < 8 or re.search(r"\s", literal) or PLACEHOLDER.search(literal):
        return 0.0
    return weight + randomness(literal)


def assigning_lines(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the lines that hold a colon or an equals sign."""
    end = -1
    for mark in re.finditer("[:=]", text):
        if mark.start() > end:
            end = text.find("\n", mark.end())
            end = len(text) if end < 0 else end
            yield text.rfind("\n", 0, mark.start()) + 1, end


def literals_of(value: list) -> list[tuple[int, int]]:
    """Spans of all literals in ``value``, in order. Its parts are spans and the values of
    names. After ``REPEATS`` literals a name's value counts only once, so that a value which
    keeps doubling itself has no more literals than the text."""
    found: list[tuple[int, int]] = []
    seen: set[int] = set()
    left = [value]
    while left:
        part = left.pop()
        if isinstance(part, tuple):
            found.append(part)
        elif len(found) < REPEATS or id(part) not in seen:
            seen.add(id(part))
            left += reversed(part)
    return found


def named_literals(text: str) -> Iterator[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    constants: dict[str, list] = {}
    for at, end in assigning_lines(text):
        while pair := PAIR.search(text, at, end):
            name, at = pair[1], pair.end()
            value: list = []
            while term := TERM.match(text, at, end):
                at = term.end()
                known = constants.get(term[4]) if term.lastindex == 4 else None
                value.append(known or term.span(term.lastindex))
                if not (plus := PLUS.match(text, at, end)):
                    break
                at = plus.end()
            if not value:
                continue
            constants[name] = value
            if sensitivity(name) >= 2:
                literals = literals_of(value)
                if score(name, "".join(text[a:b] for a, b in literals)) >= LEAST_SCORE:
                    yield from literals


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then by kind. Spans of ``named``
    are only those that no pattern touches."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    for a, b in sorted(set(named_literals(text))):
        if all(b <= x or y <= a for _, x, y in found):
            found.append(("named", a, b))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each run of touching spans replaced by ``[SECRET]``."""
    out, at = [], 0
    for _, a, b in spans:
        if a >= at:
            out += [text[at:a], "[SECRET]"]
        at = max(at, b)
    return "".join(out) + text[at:]


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        texts = batch.column("text").to_pylist()
        found = [secret_spans(x) if x else [] for x in texts]
        rest = {c: batch.column(c) for c in batch.schema.names if c != "text"}
        spans = pa.array([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in own] for own in found], pa.list_(SPAN))
        clean = pa.array([masked(x, own) if own else x for x, own in zip(texts, found, strict=True)], pa.string())
        yield pa.record_batch(rest | {"text": clean, "spans": spans})


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets masked in ``text`` and a new column ``spans``, an array of
    ``(kind, start, end)`` in code points of the original text. Other columns pass through.
    A null text stays null and has no spans."""
    rest = [c for c in documents.columns if c not in ("text", "spans")]
    rows = documents.select(*[F.col(f"`{c}`") for c in rest], "text")
    return rows.mapInArrow(_scan, StructType([*rows.schema.fields, StructField("spans", SPANS)]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every stored document: counts by kind, and where they are."""
    found = scan_secrets(read_raw(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda x: x["kind"] != "named")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        count("named").alias("n_named"),
    )
