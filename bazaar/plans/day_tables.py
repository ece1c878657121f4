"""Facts stored by purchase day, of which a refresh writes only the days that changed.

A table's data lie in `<root>/<table>/version=<v>/date_key=<day>/`. The
published table `<table>_days` says for each day which version holds it, and
keeps a digest of its rows. A refresh compares digests, writes the changed days
as a new version and publishes a new list; readers follow one list, so they
see the old or the new state. Nothing is overwritten, and a refresh that was
stopped has published nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans import publish
from bazaar.session import PARQUET, stored_table

DAY = "date_key"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def day_digests(fact: DataFrame) -> DataFrame:
    """Rows of each day and two sums of row hashes, which tell any change of its rows or their number."""
    columns = sorted(fact.columns)
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return fact.groupBy(DAY).agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(":", *sums).alias("digest"))


def read_days(spark: SparkSession, root: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """The stored fact as last published, from the folders of all its days."""
    days = publish.read_published(spark, root, f"{table}_days").select("version", F.coalesce(F.col(DAY).cast("string"), F.lit(NO_DAY)).alias("day"))
    # One short row for each calendar day.
    paths = [f"{root}/{table}/version={r['version']}/{DAY}={r['day']}" for r in days.collect()]
    if not paths:
        raise FileNotFoundError(f"{table} under {root} has no rows")
    found = spark.read.option("basePath", f"{root}/{table}").parquet(*paths).withColumn(DAY, F.col(DAY).cast("date")).drop("version")
    return found.select(*columns) if columns else found


def _write_days(rows: DataFrame, folder: str) -> None:
    rows.hint("rebalance", DAY).write.options(**PARQUET).partitionBy(DAY).parquet(folder)


def refresh_days(spark: SparkSession, facts: dict[str, DataFrame], root: str) -> DataFrame:
    """Bring stored facts up to date, writing only days whose rows differ, and publish all facts together.

    Days that a fact no longer has are taken off its list. Returns one row for
    each table and day of either state: table_name, date_key (null included),
    rows (after the refresh) and rewritten (whether the day had changed).
    """
    version, reports = publish.new_version(), []
    for table, computed in facts.items():
        folder, first_load = f"{root}/{table}/version={version}", not publish.current_version(spark, root, f"{table}_days")
        # Read twice, for the digests and for the rows of changed days. A first load writes every day anyway.
        if first_load:
            _write_days(computed, folder)
            fact = spark.read.schema(computed.schema).parquet(folder)
        else:
            fact = stored_table(computed, f"{table}-today")
        fresh = day_digests(fact)
        if not first_load:
            stored = publish.read_published(spark, root, f"{table}_days")
        else:
            stored = fresh.limit(0).withColumn("version", F.lit(""))
        old = stored.select(F.col(DAY).alias("old_day"), F.col("rows").alias("old_rows"), F.col("digest").alias("old_digest"), "version")
        both = fresh.join(old, on=F.col(DAY).eqNullSafe(F.col("old_day")), how="full")
        same = (F.col("rows") == F.col("old_rows")) & (F.col("digest") == F.col("old_digest"))
        report = both.select(
            F.coalesce(DAY, "old_day").alias(DAY), F.coalesce("rows", F.lit(0)).alias("rows"), "digest", "version", (~F.coalesce(same, F.lit(False))).alias("rewritten")
        )
        publish.write_version(report, root, f"{table}_changes", version)
        changes = spark.read.parquet(publish.version_path(root, f"{table}_changes", version))
        if not first_load:
            days = changes.where("rewritten and rows > 0").select(F.col(DAY).alias("changed"))
            _write_days(fact.join(F.broadcast(days), on=F.col(DAY).eqNullSafe(F.col("changed")), how="left_semi"), folder)
        listed = changes.where("rows > 0").withColumn("version", F.when(F.col("rewritten"), F.lit(version)).otherwise(F.col("version")))
        publish.write_version(listed.select(DAY, "rows", "digest", "version"), root, f"{table}_days", version)
        reports.append(changes.select(F.lit(table).alias("table_name"), DAY, "rows", "rewritten"))
    publish.publish(spark, root, version)
    return reduce(DataFrame.unionByName, reports)
