"""Publishing tables so readers never see a half-written one.

Each write goes to a fresh version folder `<root>/<table>/<version>/`, with
version names that sort by time. All tables of a run share one version. Only
after every one is written are they published together, by creating one empty
marker `<root>/_published/<version>`. Readers take each table's newest marked
version, so they see either the old or the new tables, never a mix. A rerun
after a stop simply writes and marks a new version. Nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from bazaar.session import PARQUET


def new_version(source: str | None = None) -> str:
    """A sortable, unique version name for one run; it can end with a name of the source it comes from."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}" + (f"-{source}" if source else "")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (creation is atomic on every Hadoop file system)."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def _visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in a folder, without hidden ones; none if the folder is missing."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = (str(st.getPath().getName()) for st in fs.listStatus(p))
    return sorted(n for n in names if not n.startswith((".", "_")))


def version_path(root: str, table: str, version: str) -> str:
    return f"{root.rstrip('/')}/{table}/{version}"


def write_version(df: DataFrame, root: str, table: str, version: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write df as one version of a table; nothing is published yet."""
    path = version_path(root, table, version)
    writer = df.write.mode("errorifexists").options(**PARQUET)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make all tables written as this version current, in one step."""
    _mark(spark, f"{root.rstrip('/')}/_published/{version}")


def published_versions(spark: SparkSession, root: str, table: str) -> list[str]:
    """All published versions of a table, oldest first."""
    return _versions_of(spark, root, table, _visible_names(spark, f"{root.rstrip('/')}/_published"))


def _versions_of(spark: SparkSession, root: str, table: str, marked: list[str]) -> list[str]:
    written = set(_visible_names(spark, f"{root.rstrip('/')}/{table}"))
    return [v for v in marked if v in written]


def current_version(spark: SparkSession, root: str, table: str) -> str | None:
    """The newest published version of a table, or None."""
    versions = published_versions(spark, root, table)
    return versions[-1] if versions else None


def read_published_together(spark: SparkSession, root: str, tables: tuple[str, ...]) -> dict[str, DataFrame]:
    """Several tables as published at one moment, also while another run publishes."""
    marked = _visible_names(spark, f"{root.rstrip('/')}/_published")
    found = {}
    for table in tables:
        versions = _versions_of(spark, root, table, marked)
        if not versions:
            raise FileNotFoundError(f"no published version of {table} under {root}")
        found[table] = spark.read.parquet(version_path(root, table, versions[-1]))
    return found


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The published version of a table."""
    return read_published_together(spark, root, (table,))[table]


def is_partitioned(spark: SparkSession, root: str, table: str) -> bool:
    """Whether the published version of a table has one folder per value of a column."""
    version = current_version(spark, root, table)
    return version is not None and any("=" in name for name in _visible_names(spark, version_path(root, table, version)))


def replace_table(spark: SparkSession, df: DataFrame, root: str, table: str) -> DataFrame:
    """Write df as a new version of `table`, publish it, and return the table read back."""
    version = new_version()
    write_version(df, root, table, version)
    publish(spark, root, version)
    return read_published(spark, root, table)
