"""Full jobs over files: load exports, publish staging views, build the star.

These are the only jobs that write. Every table is written as a new version
and published by pointer once complete (see bazaar.plans.publish), so a
rerun after a stop yields the same tables and readers never see a partial
one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.checks import reconciliation_report
from bazaar.plans import publish
from bazaar.plans.staging_sql import STAGING_SQL
from bazaar.plans.star import STAGING_VIEWS, STAR_TABLES, Star, StoredStar
from bazaar.sources import csv
from bazaar.sources.raw import RAW_TABLES, RawTables


def _counts(frames: dict[str, DataFrame], label: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(n).alias(label), "rows") for n, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_raw_files(spark: SparkSession, paths: dict[str, str], target: str, source: str | None = None) -> DataFrame:
    """Load the nine CSV exports as all-text raw tables under `target`, replacing earlier contents.

    `paths` maps each raw table to its CSV file or folder. Returns one row
    per table with the number of data rows read. `source` ends the version's name.
    """
    version = publish.new_version(source)
    for table in RAW_TABLES:
        publish.write_version(csv.load_csv(spark, paths[table], table), target, table, version)
    publish.publish(spark, target, version)
    return _counts({t: publish.read_published(spark, target, t) for t in RAW_TABLES}, "table_name")


def published_raw(spark: SparkSession, target: str) -> RawTables:
    """Raw tables as last published under `target` by load_raw_files."""
    return RawTables(lambda name: publish.read_published(spark, target, name))


def register_raw_views(spark: SparkSession, folder: str) -> None:
    """Name each raw table as a view over its Parquet files, listed afresh at every query."""
    root = folder.rstrip("/")
    for table in RAW_TABLES:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {table} AS SELECT * FROM parquet.`{root}/{table}.parquet`")


def publish_views(frames: dict[str, DataFrame]) -> None:
    """Create or replace a named temporary view for each DataFrame."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def publish_star_views(star: Star) -> None:
    """Name the staging relations, dimensions and facts of a star as views for SQL users."""
    publish_views({name: star.relation(name) for name in (*STAGING_VIEWS, *STAR_TABLES)})


def publish_staging_views(spark: SparkSession) -> DataFrame:
    """Create or replace the six staging views over the raw tables currently named in the session.

    Returns one row per view with its row count.
    """
    for name, sql in STAGING_SQL.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    return _counts({name: spark.table(name) for name in STAGING_SQL}, "view_name")


# Facts can be laid out by purchase day so date-bounded reports prune whole folders.
FACT_PARTITIONS = {"fact_sales": ("date_key",), "fact_reviews": ("date_key",)}


def write_table(df: DataFrame, target: str, table: str, version: str, partitioned: bool) -> None:
    """Write one star table as a new version, facts in one folder per purchase day if partitioned."""
    cols = FACT_PARTITIONS.get(table, ()) if partitioned else ()
    if cols:
        # Rebalance lets adaptive execution split a heavy day into several files.
        df = df.hint("rebalance", *cols)
    publish.write_version(df, target, table, version, partition_by=cols)


def read_table(spark: SparkSession, target: str, table: str, version: str, columns: list[str]) -> DataFrame:
    """A written version with its columns in the given order (a partition column is read last)."""
    return spark.read.parquet(publish.version_path(target, table, version)).select(*columns)


class StarCheckFailed(RuntimeError):
    """Raised by a strict build when a conservation check fails; nothing is published."""


def failed_conservation_checks(report: DataFrame) -> list[str]:
    """Names of the conservation checks a written report shows as failed.

    Fan-out: fact rows must equal expected item rows. Revenue: the fact total
    must equal the staged total. Dedupe: at most one kept review per order.
    """
    m = {(r.check_name, r.metric): r.value for r in report.collect()}
    failed = []
    if m[("check_fanout", "fact_sales_rows")] != m[("check_fanout", "expected_item_rows")]:
        failed.append("check_fanout")
    recon = ("check_revenue_reconciliation", "fact_revenue_all_valid"), ("check_revenue_reconciliation", "raw_revenue_valid")
    if m[recon[0]] != m[recon[1]]:
        failed.append("check_revenue_reconciliation")
    dedupe = m[("check_review_dedupe", "max_reviews_per_order")]
    if dedupe is not None and dedupe > 1:
        failed.append("check_review_dedupe")
    return failed


def build_star_schema(
    spark: SparkSession,
    raw: RawTables,
    target: str,
    partition_facts_by_day: bool = False,
    strict: bool = False,
    source: str | None = None,
) -> DataFrame:
    """Full refresh of the star under `target`, then the eight checks on what was written.

    Orders staging feeds five of the seven tables, so it is written once first
    and the star is built from it (a lineage cut that also survives lost
    executors). The dimensions, facts and the check report are written as new
    versions and published together at the end. With partition_facts_by_day
    the facts are written in one folder per purchase day. A failed check does
    not stop the build unless `strict` is set: then the build raises
    StarCheckFailed before publishing anything. `source` ends the version's
    name. Returns one row per star table with its row count.
    """
    version = publish.new_version(source)
    star = Star(raw)
    publish.write_version(star.stg_orders, target, "_stg_orders", version)
    star.__dict__["stg_orders"] = spark.read.parquet(publish.version_path(target, "_stg_orders", version))
    star = star.with_stored_orders()
    for table in STAR_TABLES:
        write_table(star.relation(table), target, table, version, partition_facts_by_day)
    written = {
        t: read_table(spark, target, t, version, star.relation(t).columns) for t in STAR_TABLES
    }
    stored = StoredStar(raw, written)
    stored.__dict__["stg_orders"] = star.stg_orders
    publish.write_version(reconciliation_report(stored), target, "reconciliation_report", version)
    if strict:
        report = spark.read.parquet(publish.version_path(target, "reconciliation_report", version))
        failed = failed_conservation_checks(report)
        if failed:
            raise StarCheckFailed(f"star version {version} not published: {', '.join(failed)} failed")
    publish.publish(spark, target, version)
    return _counts(written, "table_name")


def read_star(spark: SparkSession, raw: RawTables, target: str) -> StoredStar:
    """The star as last published under `target`."""
    columns = {t: Star(raw).relation(t).columns for t in STAR_TABLES}
    tables = publish.read_published_together(spark, target, tuple(STAR_TABLES))
    return StoredStar(raw, {t: df.select(*columns[t]) for t, df in tables.items()})
