"""Delivered text files held in a table, one ``(file_name, content)`` row per file.

The files of one input differ in column order, quoting and line ends, so each file's own
header says where its columns are. Splitting and unquoting use built-in regular-expression
and array functions only; a file is split by one task, its records are then parsed as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starhouse.operators.shape import conform_schema

QUOTED = r'"(?:[^"]++|"")*+"'


def split_records(content: Column, sep: str) -> Column:
    """The non-empty records of a delimited text. Line breaks within quotes do not end one;
    a quote opens a quoted field only where a field starts. A byte-order mark is dropped."""
    record = rf"(?:(?<![^{sep}\n]){QUOTED}|[^{sep}\n]++|{sep})++"
    lines = F.transform(F.regexp_extract_all(F.ltrim(content, F.lit("\ufeff")), F.lit(record), 0), lambda r: F.rtrim(r, F.lit("\r")))
    return F.filter(lines, lambda r: r != "")


def split_fields(record: Column, sep: str) -> Column:
    """The fields of one record, unquoted; an empty field, quoted or not, is NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(rf"{sep}({QUOTED}|[^{sep}]*+)"), 1)
    return F.transform(
        raw,
        lambda f: F.nullif(
            F.when(f.rlike(rf"^{QUOTED}\z"), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
            .otherwise(f),
            F.lit(""),
        ),
    )


def parse_delimited(files: DataFrame, schema: StructType, sep: str = ",") -> DataFrame:
    """The records of all ``files`` as rows of ``schema``.

    Columns are bound by each file's header, in which anything but letters and digits counts
    as an underscore (``State Code`` is ``State_Code``). Columns a file lacks are NULL there,
    unknown ones are ignored. A value that does not convert to its column's type raises.
    """
    records = files.select(split_records(F.col("content"), sep).alias("records"))
    header = F.transform(
        split_fields(F.get("records", F.lit(0)), sep),
        lambda n: F.regexp_replace(F.trim(n), "[^A-Za-z0-9]+", "_"),
    )
    # The header is taken before records become rows, or each row would carry all its file's records.
    rows = (
        records.select(header.alias("header"), "records")
        .select("header", F.posexplode("records").alias("line", "record"))
        .filter("line > 0")
        .hint("rebalance")  # a large file's records spread over tasks before their fields are parsed
        .select("header", split_fields(F.col("record"), sep).alias("fields"))
    )
    # A name that the header lacks has position 0, and no field lies at index -1.
    return conform_schema(
        rows.select(
            *[
                F.get("fields", (F.array_position("header", F.lit(n)) - 1).cast("int")).alias(n)
                for n in schema.fieldNames()
            ]
        ),
        schema,
    )
