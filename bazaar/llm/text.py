"""Words, row keys and stored intermediate tables shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.session import fresh_dir

# A word is a run of characters other than ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# A word is a run of ASCII letters or digits and any character beyond ASCII.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, pattern: str = SPACED_WORD) -> Column:
    """All words of a text in order; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def row_key(*columns: Column) -> tuple[Column, Column]:
    """Two hashes (96 bits together) that name a row by its columns; nulls are allowed.

    Rows that agree in all the columns share the key.
    """
    return F.xxhash64(*columns), F.hash(*reversed(columns))


def stored(df: DataFrame, label: str, options: dict | None = None) -> DataFrame:
    """Write df once to the shared folder as Parquet, with writer options, and return a DataFrame reading it.

    Later passes read the table again, also after an executor is lost. The
    files stay until whoever owns the checkpoint folder clears it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(df: DataFrame, label: str, options: dict | None = None) -> DataFrame:
    """Like `stored`, but the shuffle files of the query go as soon as the table is written.

    Otherwise they stay until the application collects its garbage, and a
    job of many steps fills the disks with them.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return stored(df, label, options)
    finally:
        conf.set(setting, before)


class RewrittenTable:
    """A table in the shared folder that each step of a loop writes anew from the one before.

    Only the newest table is needed, so the one before is removed as soon as
    its successor is complete. `frame` reads the newest.
    """

    def __init__(self, frame: DataFrame, label: str):
        self.frame, self.label, self.path = frame, label, None

    def rewrite(self, df: DataFrame) -> None:
        spark, before = df.sparkSession, self.path
        self.path = fresh_dir(spark, self.label)
        df.write.parquet(self.path)
        self.frame = spark.read.schema(df.schema).parquet(self.path)
        if before:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def broadcast_if_small(df: DataFrame, rows: int, most: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only where the counted number of narrow rows is within the bound."""
    return F.broadcast(df) if rows <= most else df


def set_aside(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Rename input columns that would clash with result columns to `<name>_input`."""
    taken = {n.lower() for n in names}
    used = {c.lower() for c in df.columns} | taken
    out = []
    for c in df.columns:
        new = c
        if c.lower() in taken:
            new = f"{c}_input"
            while new.lower() in used:
                new += "_"
            used.add(new.lower())
        out.append(new)
    return df.toDF(*out)


def without_rows(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """docs without the rows whose key (k1, k2) is listed; columns unchanged."""
    gone = stored(keys.select("k1", "k2").distinct(), "dropped-rows")
    k1, k2 = row_key(F.col(id_col), F.col(text_col))
    keyed = docs.select(F.struct("*").alias("document"), k1.alias("k1"), k2.alias("k2"))
    return keyed.join(broadcast_if_small(gone, gone.count()), ["k1", "k2"], "left_anti").select("document.*")
