"""From raw documents to training shards, one stage after another.

Each stage takes the session, the documents that the stages before it kept and
the folder of tables. `run` writes every stage's result as Parquet in the
shared folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.llm.decontamination import uncontaminated
from bazaar.llm.mixing import mixed_documents
from bazaar.llm.quality import good_documents
from bazaar.llm.sharding import shuffle_into_shards
from bazaar.llm.simhash import without_near_duplicates
from bazaar.llm.text import stored
from bazaar.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the certified quality rules reject."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item."""
    return uncontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs, weights=(3, 1, 2), total_share=1.5, max_repeats=2)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle the corpus into 16 written shards; adds shard and slot."""
    return shuffle_into_shards(docs, fresh_dir(spark, "training-shards"), shards=16)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the sharded corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
