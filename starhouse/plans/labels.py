"""Code-label lists from SAS format files.

A label file holds ``/* comments */`` and ``value NAME`` blocks of ``code = 'label'``
entries, each block ended by the first ``;`` outside quotes. One Spark job turns any number
of files into a catalog ``(file_name, format, position, code, label)``: each file is read
whole by one task (its entries need its order), and files spread over tasks. Parsing uses
built-in regular-expression and array functions only, so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.sources.raw import read_raw

# A single-quoted SAS literal; '' inside stands for one quote.
QUOTED = r"'(?:[^']|'')*+'"
# Comments are dropped, but quoted text is matched first so that it protects its content.
COMMENT_OR_QUOTED = rf"(?s)({QUOTED})|/\*.*?\*/"
# At top level, skip quoted text; otherwise capture a block's name and its body up to ';'.
BLOCK = rf"(?i){QUOTED}|\bvalue\s+\$?(\w+)((?:{QUOTED}|[^';])*+);"
# An entry: integer or quoted code, '=', quoted label; spaces or tabs around '='.
ENTRY = rf"({QUOTED}|-?[0-9]+)[ \t\r\n]*=[ \t\r\n]*({QUOTED})"

# Visa categories appear only inside a comment of the label file, so they are stated here.
VISA_LABELS = [("1", "Business"), ("2", "Pleasure"), ("3", "Student")]

COUNTRY_FORMAT = "i94cntyl"
PORT_FORMAT = "i94prtl"
MODE_FORMAT = "i94model"
STATE_FORMAT = "i94addrl"
# Code under which the state list files every state it does not name.
OTHER_STATE_CODE = "99"


def _unquote(c: Column) -> Column:
    """Strip surrounding quotes, turn '' into ', and trim spaces and tabs at both ends."""
    inner = F.when(c.startswith("'"), c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)
    return F.btrim(F.replace(inner, F.lit("''"), F.lit("'")), F.lit(" \t"))


def label_catalog(files: DataFrame) -> DataFrame:
    """Parse label files ``(file_name, content)`` into one row per entry.

    ``position`` is the 1-based order of the entry within its file, counted across blocks.
    ``format`` is the block name without ``$``, lower-case. Codes and labels are unquoted and
    trimmed, case kept. Repeated codes give one row each.
    """
    text = F.regexp_replace("content", COMMENT_OR_QUOTED, "$1")
    blocks = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(BLOCK), 1).alias("name"),
        F.regexp_extract_all(text, F.lit(BLOCK), 2).alias("body"),
    )
    blocks = F.filter(blocks, lambda b: b["name"] != "")
    entries = F.flatten(
        F.transform(
            blocks,
            lambda b: F.transform(
                F.arrays_zip(
                    F.regexp_extract_all(b["body"], F.lit(ENTRY), 1).alias("code"),
                    F.regexp_extract_all(b["body"], F.lit(ENTRY), 2).alias("label"),
                ),
                lambda e: F.struct(
                    F.lower(b["name"]).alias("format"),
                    e["code"].alias("code"),
                    e["label"].alias("label"),
                ),
            ),
        )
    )
    return files.select("file_name", F.posexplode(entries).alias("pos", "entry")).select(
        "file_name",
        F.col("entry.format").alias("format"),
        (F.col("pos") + 1).cast("int").alias("position"),
        _unquote(F.col("entry.code")).alias("code"),
        _unquote(F.col("entry.label")).alias("label"),
    )


def last_per_key(catalog: DataFrame) -> DataFrame:
    """One row per ``(format, code)``: the label and file of its last entry.

    Files are ordered by name and entries by position, so a later correction file replaces
    an earlier label. A grouped ``max_by`` keeps this a partial-plus-final aggregate.
    """
    order = F.struct("file_name", "position")
    return catalog.groupBy("format", "code").agg(
        F.max_by("label", order).alias("label"),
        F.max_by("file_name", order).alias("file_name"),
    )


def code_list(latest: DataFrame, fmt: str, code_name: str, label_name: str) -> DataFrame:
    """One block of the reduced catalog as a two-column lookup."""
    return latest.filter(F.col("format") == fmt).select(
        F.col("code").alias(code_name), F.col("label").alias(label_name)
    )


def country_list(latest: DataFrame) -> DataFrame:
    return code_list(latest, COUNTRY_FORMAT, "country_code", "country_name")


def port_list(latest: DataFrame) -> DataFrame:
    return code_list(latest, PORT_FORMAT, "city_airport_code", "city_name")


def state_list(latest: DataFrame) -> DataFrame:
    return code_list(latest, STATE_FORMAT, "state_code", "state_name")


def mode_list(latest: DataFrame) -> DataFrame:
    return code_list(latest, MODE_FORMAT, "mode_code", "mode_name")


def visa_list(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(VISA_LABELS, "visa_code string, visa_name string")


def latest_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The reduced catalog of the ``label_files`` table in ``folder``."""
    return last_per_key(label_catalog(read_raw(spark, folder, "label_files")))


# Jobs over a folder of raw tables.


def label_catalog_load(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Parse every label file and write the entry catalog as a Parquet table.

    Returns the catalog as read back from storage, so later steps start from the table.
    """
    from starhouse.sources.workspace import work_folder

    root = output_root or work_folder(spark, "label_catalog")
    path = f"{root.rstrip('/')}/label_catalog"
    label_catalog(read_raw(spark, folder, "label_files")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def label_last_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return latest_labels(spark, folder).select("format", "code", "label", "file_name")


def country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return country_list(latest_labels(spark, folder))


def port_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return port_list(latest_labels(spark, folder))


def state_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return state_list(latest_labels(spark, folder))
