"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.text import row_key, stored

BITS = 64
# Buckets up to this size are compared pair by pair; larger ones by shared midpoints.
PAIRED_BUCKET = 16


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a whole text, as a signed integer.

    Words are runs without ASCII white space, A to Z lower-cased. A bit is set
    if it is set in over half of the shingles' XXH64 hashes. A text with fewer
    words is one shingle; a text without words gives 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    k = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(k))))
    n = len(found) - k + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, k1 and k2 (the row's key) and fingerprint."""
    k1, k2 = row_key(F.col(id_col), F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), k1.alias("k1"), k2.alias("k2"), F.col(text_col).cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            marks = pa.array([fingerprint(t.as_py(), shingle_words) for t in b.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*b.columns[:3], marks], names=["doc_id", "k1", "k2", "fingerprint"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"doc_id {kind}, k1 bigint, k2 int, fingerprint bigint")


def covering_masks(radius: int, seed: int = 5) -> list[int]:
    """Masks of which one hides any given `radius` differing bits.

    Every bit gets a non-zero vector of radius + 1 bits, each vector equally
    often. For each non-zero vector v there is one mask: the bits whose vector
    has an odd product with v. Any `radius` vectors are orthogonal to some v,
    so two fingerprints within the radius agree under that mask.
    """
    size = 1 << (radius + 1)
    vectors = np.random.default_rng(seed).permutation(np.arange(BITS) % (size - 1) + 1)
    return [sum(1 << i for i, m in enumerate(vectors) if (int(m) & v).bit_count() % 2) for v in range(1, size)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >= 1 << (BITS - 1) else x


def fingerprint_links(marks: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within an even radius.

    Small buckets of the covering tables are compared pair by pair. Members of
    larger ones are listed under every fingerprint within half the radius:
    two are within the radius exactly if they meet under one of those, so each
    is linked to the smallest it meets. Such a meeting has at most 65 members
    at radius 2, whatever the size of the group.
    """
    if radius not in (0, 2, 4):
        raise ValueError("the radius must be 0, 2 or 4 bits")
    tables = F.array(*[
        F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(covering_masks(radius))
    ])
    keys = marks.select("fingerprint", F.explode(tables).alias("at")).select("fingerprint", "at.t", "at.key")
    sizes = keys.groupBy("t", "key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(keys.join(sizes, ["t", "key"]), "simhash-buckets")

    few = shared.filter(F.col("n") <= PAIRED_BUCKET)
    left, right = few.withColumnRenamed("fingerprint", "a"), few.select("t", "key", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    pairs = left.join(right, ["t", "key"]).filter((F.col("a") < F.col("b")) & near).select("a", "b")

    flips = [0]
    for _ in range(radius // 2):
        flips = sorted({f ^ (1 << i) for f in flips for i in range(BITS)} | set(flips))
    crowd = shared.filter(F.col("n") > PAIRED_BUCKET).select("fingerprint").distinct()
    around = F.transform(F.array(*[F.lit(_signed(f)) for f in flips]), lambda f: f.bitwiseXOR(F.col("fingerprint")))
    met = crowd.select("fingerprint", F.explode(around).alias("middle"))
    least = F.min("fingerprint").over(Window.partitionBy("middle"))
    meetings = met.select(F.col("fingerprint").alias("a"), least.alias("b")).filter("a <> b")
    return pairs.union(meetings).distinct()


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Groups of documents whose fingerprints are linked: one row per input row.

    Columns: doc_id, k1 and k2 (the row's key), fingerprint, group (the group's
    smallest fingerprint) and component_id, the smallest doc_id reachable over
    links of at most max_bits differing bits. Null and empty texts share fingerprint 0 and so a group. Null ids are
    passed over for component_id, which is null only in a group without ids.
    """
    marks = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash-marks")
    distinct = marks.select("fingerprint").distinct()
    roots = connected_components(fingerprint_links(distinct, max_bits))
    least = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labelled = least.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of = labelled.join(groups, "root").select("fingerprint", F.col("root").alias("group"), "component_id")
    return marks.join(of, "fingerprint").select("doc_id", "k1", "k2", "fingerprint", "group", "component_id")


def without_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group, the one with the smallest id; columns unchanged.

    Among rows with the same id the smallest key decides, and of rows equal in
    id and text one stays.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words, max_bits=max_bits)
    grouped = stored(found, "simhash-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "k1", "k2")
    kept = grouped.groupBy("group").agg(F.min(order).alias("o")).select("o.k1", "o.k2")
    repeats = stored(kept.join(grouped.select("k1", "k2"), ["k1", "k2"]).groupBy("k1", "k2").count(), "simhash-kept")

    k1, k2 = row_key(F.col(id_col), F.col(text_col))
    keyed = docs.select(F.struct("*").alias("document"), k1.alias("k1"), k2.alias("k2"))
    single = keyed.join(repeats.filter("count = 1"), ["k1", "k2"], "left_semi")
    again = repeats.filter("count > 1")
    if again.isEmpty():
        return single.select("document.*")
    return single.union(keyed.join(again, ["k1", "k2"], "left_semi").dropDuplicates(["k1", "k2"])).select("document.*")
