"""From exported CSV files to lasting views and a checked star, in one run."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans import publish
from bazaar.plans.build import build_star_schema, load_raw_files
from bazaar.plans.staging_sql import STAGING_SQL
from bazaar.plans.star import STAR_TABLES
from bazaar.sources.raw import RAW_TABLES, RawTables


def files_mark(spark: SparkSession, paths: dict[str, str]) -> str:
    """A short name for the present contents of files and folders, from their names, sizes and times."""
    found = []
    for table, path in sorted(paths.items()):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
        while files.hasNext():
            f = files.next()
            found.append((table, str(f.getPath()), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:16]


def publish_lasting_views(spark: SparkSession, raw_root: str, schema: str) -> None:
    """Create the raw tables and the six staging relations as catalogue views in `schema`.

    Unlike temporary views, other sessions and, with a lasting catalogue, later
    applications can query them. Each reads the raw tables as published now.
    """
    # A session of its own, because views may not refer to temporary ones of the same names.
    session = spark.newSession()
    session.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    session.sql(f"USE `{schema}`")
    for table in RAW_TABLES:
        path = publish.version_path(raw_root, table, publish.current_version(spark, raw_root, table))
        session.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{path}`")
    for name, sql in STAGING_SQL.items():
        session.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def refresh_from_files(spark: SparkSession, paths: dict[str, str], target: str, schema: str = "marketplace") -> DataFrame:
    """Load nine CSV exports, publish the staging views, build the star and check it.

    `paths` maps each raw table to its file or folder. The raw tables are
    published under `<target>/raw`, the star and its check report under
    `<target>/star`, the views in the catalogue's `schema`. Returns layer,
    relation_name and rows for each of the 23 relations.

    A run that was stopped goes on where it ended: the loaded tables and the
    star carry the mark of the files they come from, and a step whose result
    for the same files is already published isn't repeated. A failed check is
    reported and doesn't stop the run.
    """
    raw_root, star_root = f"{target.rstrip('/')}/raw", f"{target.rstrip('/')}/star"
    mark = files_mark(spark, paths)

    def done(root: str, table: str) -> bool:
        return (publish.current_version(spark, root, table) or "").endswith(mark)

    if not done(raw_root, RAW_TABLES[0]):
        load_raw_files(spark, paths, raw_root, source=mark)
    publish_lasting_views(spark, raw_root, schema)
    raw = publish.read_published_together(spark, raw_root, RAW_TABLES)
    if not done(star_root, STAR_TABLES[0]):
        build_star_schema(spark, RawTables.from_frames(raw), star_root, source=mark)

    core = publish.read_published_together(spark, star_root, (*STAR_TABLES, "reconciliation_report"))
    checks = {"reconciliation_report": core.pop("reconciliation_report")}
    layers = {"raw": raw, "staging": {name: spark.table(f"`{schema}`.{name}") for name in STAGING_SQL}, "core": core, "checks": checks}
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(layer).alias("layer"), F.lit(name).alias("relation_name"), "rows")
        for layer, relations in layers.items() for name, df in relations.items()
    ]
    return reduce(DataFrame.unionByName, counts)
