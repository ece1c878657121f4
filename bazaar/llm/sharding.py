"""Shuffling a corpus into training shards in two passes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.text import broadcast_if_small, set_aside


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose hash with the key is largest.

    Key and shard count alone decide. With one more shard a key either stays
    or moves to the new one.
    """
    draws = F.array(*[F.xxhash64(F.lit(seed), F.lit(s), key) for s in range(shards)])
    return (F.array_position(draws, F.array_max(draws)) - 1).cast("int")


def shuffle_into_shards(
    docs: DataFrame,
    path: str,
    *,
    shards: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 23,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write docs to `path` in random order within shards, and return what was written.

    The first pass scatters rows by seeded hashes of id and text over buckets
    of about bucket_bytes of text. The second shuffles each bucket in memory
    (Fisher-Yates, seeded by the bucket) and writes it. The result has the
    input's columns plus shard (from 0) and slot, the gapless place in the
    shard from 0. Input columns of these names come back as `<name>_input`.

    The id decides the shard, so rows that share an id, also null, share a
    shard; their texts spread them over its buckets. Reruns give the same
    result, except that rows equal in id and text may swap slots.
    """
    size = docs.agg(F.sum(F.octet_length(text_col) + F.lit(1)).alias("size")).first()["size"] or 0
    buckets = max(1, -(-size // (shards * bucket_bytes)))
    both = (F.col("document")[id_col], F.col("document")[text_col])
    if id_col in ("shard", "slot") or text_col in ("shard", "slot"):
        raise ValueError("id and text columns can't be named shard or slot")
    kept = set_aside(docs, ("shard", "slot"))
    rows = kept.select(F.struct("*").alias("document")).select(
        shard_of(both[0], shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), *both), F.lit(buckets)).cast("int").alias("bucket"),
        F.xxhash64(F.lit(seed + 2), *both).alias("place"),
        "document",
    )

    def shuffled(bucket: pa.Table) -> pa.Table:
        # A fixed order first: rows arrive as executors happen to finish.
        order = np.argsort(bucket.column("place").to_numpy(), kind="stable")
        first = [bucket.column(c)[0].as_py() for c in ("shard", "bucket")]
        order = order[np.random.default_rng([seed, *first]).permutation(len(order))]
        return bucket.set_column(2, "place", pa.array(np.arange(len(order)), pa.int64())).set_column(3, "document", bucket.column("document").take(pa.array(order)))

    schema = T.StructType([*rows.schema.fields[:2], T.StructField("place", T.LongType()), rows.schema["document"]])
    rows.groupBy("shard", "bucket").applyInArrow(shuffled, schema).write.parquet(path)

    written = docs.sparkSession.read.schema(schema).parquet(path)
    counts = written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    starts = counts.select("shard", "bucket", before.alias("start"))
    return written.join(broadcast_if_small(starts, shards * buckets), ["shard", "bucket"]).select(
        "document.*", "shard", (F.col("start") + F.col("place")).alias("slot")
    )
