"""Readers for the marketplace CSV exports.

The exports are UTF-8 CSV with one header row, double-quote quoting with
quotes doubled inside values, and NULL written as an empty field. Every
column is read as text and bound by its header name, never by position and
never with type inference (inference would turn zip '01001' into 1001 and
money into binary floating point). Casting happens in staging.

Only the reviews file has quoted line breaks. Finding its records takes two
passes (see bazaar.sources.records), so it is done for that file alone. A malformed
line does not stop a load: it is kept, with the fields it lacks as NULL, so
no row is lost and the quarantine and profile jobs can report it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.raw import RAW_COLUMNS, text_schema
from bazaar.sources.records import read_records

# Raw tables whose quoted values may span lines.
MULTILINE_TABLES = ("order_reviews",)

# The translation file starts with a byte-order mark; its columns are bound by position.
POSITIONAL_TABLES = ("category_translation",)


FORMAT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _reader(spark: SparkSession):
    return spark.read.options(**FORMAT).option("header", True).option("inferSchema", False)


def load_csv(spark: SparkSession, path: str, table: str, multiline: bool | None = None) -> DataFrame:
    """One export as all-text columns bound by header name, in the table's column order.

    The files of a folder must all have the same header; reading one that
    differs fails. Many tasks share a large file, also a multi-line one.
    """
    if table in POSITIONAL_TABLES:
        return load_csv_explicit_schema(spark, path, table)
    if multiline is None:
        multiline = table in MULTILINE_TABLES
    df = _reader(spark).csv(path)
    missing = [c for c in RAW_COLUMNS[table] if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    if multiline:
        values = F.from_csv("text", ", ".join(f"`{c}` string" for c in df.columns), {**FORMAT, "multiLine": "true"})
        return read_records(spark, path, df.columns).select(values.alias("r")).select(*[F.col(f"r.{c}") for c in RAW_COLUMNS[table]])
    # Spark binds all files of a folder by the first one's header. With this option it
    # checks every header against those names and stops at a file that differs.
    same = _reader(spark).schema(df.schema).option("enforceSchema", False).csv(path)
    return same.select(*[F.col(c).cast("string") for c in RAW_COLUMNS[table]])


def load_csv_multiline(spark: SparkSession, path: str, table: str = "order_reviews") -> DataFrame:
    """An export whose quoted values contain line breaks, quotes, commas and backslashes."""
    return load_csv(spark, path, table, multiline=True)


def load_csv_explicit_schema(spark: SparkSession, path: str, table: str = "category_translation") -> DataFrame:
    """An export read with a fixed all-text schema bound by position, skipping its header row.

    Used for the translation file, whose header starts with a byte-order mark
    and whose lines end in CRLF; a leading mark or trailing carriage return
    left on a value is removed.
    """
    df = _reader(spark).schema(text_schema(table)).option("enforceSchema", True).csv(path)
    return df.select(
        *[F.regexp_replace(F.col(c), "^\ufeff|\r$", "").alias(c) for c in RAW_COLUMNS[table]]
    )


def export_paths(folder: str) -> dict[str, str]:
    """Default file layout of an export folder: `<folder>/<table>.csv`."""
    root = folder.rstrip("/")
    return {t: f"{root}/{t}.csv" for t in RAW_COLUMNS}
