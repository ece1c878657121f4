"""Spark session settings suited to the marketplace jobs, and the shared scratch folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions;
# streaming state lives in RocksDB so large deduplication state spills to disk.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}

# Ids are random digits, which only an entropy coder makes shorter: Zstandard halves them.
PARQUET = {"compression": "zstd"}

# Settings of this library: where jobs publish, and the published star that analyses read.
OUTPUT_CONF = "spark.bazaar.output"
STAR_CONF = "spark.bazaar.star"


def build_session(
    master: str | None = None, app_name: str = "bazaar", conf: dict | None = None, shared_folder: str | None = None
) -> SparkSession:
    """Create or get a session with the recommended settings plus `conf`.

    shared_folder holds checkpoints and intermediate tables; every executor
    must reach it.
    """
    builder = SparkSession.builder.appName(app_name)
    if shared_folder:
        builder = builder.config("spark.checkpoint.dir", shared_folder)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    Jobs write intermediate tables and lineage cuts there. The folder must be
    set by whoever runs the session (tests set one of their own); it is never
    replaced by a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "No shared folder: start the session with spark.checkpoint.dir (build_session(shared_folder=...)) "
            "set to a folder that every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """The folder of lasting results: `spark.bazaar.output`, else `tables` in the shared folder."""
    return spark.conf.get(OUTPUT_CONF, None) or f"{shared_dir(spark)}/tables"


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a file: scheme so local paths can be used by Python file APIs."""
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_parent(path: str) -> None:
    """Create the parent folder of a local path (no-op for remote schemes)."""
    if "://" in path and not path.startswith("file:"):
        return
    os.makedirs(os.path.dirname(local_path(path)) or ".", exist_ok=True)


def cut_lineage(df):
    """Materialise df in the shared checkpoint folder and return a DataFrame reading it.

    Used where a relation feeds several passes (or a sketch pass and a main
    pass): the upstream plan runs once, and a lost executor costs a re-read
    instead of a recomputation from the raw tables.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df, label: str):
    """Write df once to the shared folder as Parquet and return a DataFrame reading it.

    Smaller than a checkpoint, and later passes read only the columns they use.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.options(**PARQUET).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
