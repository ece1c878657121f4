"""Drawing the documents that look most like a target collection, by importance weights.

Features are runs of consecutive words, hashed into buckets. A bucket's gain
says how much more often the target uses it than the corpus; a document's
weight is the mean gain of its features. Adding Gumbel noise to the weights
and taking the highest scores draws without replacement, in proportion to the
weights' exponentials.
"""

from __future__ import annotations

import hashlib
import math
import string
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.radix_sort import with_places
from bazaar.llm.text import stored

# Weights and scores are whole thousandths.
UNIT = 1000
# Words are runs of letters, digits and non-ASCII bytes; all other bytes separate.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_LOWERED = bytes(b if b in _WORD_BYTES else 32 for b in range(256)).lower()
# Words whose bucket a worker remembers.
REMEMBERED = 500_000


class Buckets(dict):
    """The bucket of each feature, by the CRC-32 of its UTF-8 bytes."""

    def __init__(self, size: int):
        self.size = size

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.size
        return bucket

    def of(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """Number of words, and the buckets of all runs of 1 to `longest` consecutive words of a whole text."""
        words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWERED).split()
        runs = (map(b" ".join, zip(*(words[i:] for i in range(k)))) for k in range(2, longest + 1))
        return len(words), np.fromiter(map(self.__getitem__, chain(words, *runs)), np.int64)


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """Features in each bucket over all texts: one array, as long as there are buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for b in batches:
            for text in b.column(0):
                total += np.bincount(found.of(text.as_py(), longest)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    parts = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier the target is to use each bucket: log ratios with one added to each count."""
    corpus_total, target_total = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = ((t + 1.0) * corpus_total / ((s + 1.0) * target_total) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(UNIT * math.log(r)) for r in ratios], np.int64)


def gumbel(seed: int, key: str) -> int:
    """Gumbel noise in thousandths, fixed by seed and key."""
    draw = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-UNIT * math.log(-math.log((draw + 0.5) / 4294967296)))


def importance_scores(
    docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    longest: int = 1, buckets: int = 10_000, seed: int = 2024,
) -> DataFrame:
    """One row per input row: doc_id, n_words, n_features, weight and score, all but the id bigint.

    Whole texts of both tables are counted. Null and empty texts have no
    features and weight 0. A null id draws noise as the empty text would.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_text_col, longest, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Buckets(buckets)
        for b in batches:
            rows = []
            for key, text in zip(b.column("key"), b.column("text")):
                words, own = found.of(text.as_py(), longest)
                weight = int(gains[own].sum()) // len(own) if len(own) else 0
                rows.append((words, len(own), weight, weight + gumbel(seed, key.as_py())))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *columns], names=["doc_id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"), F.col(text_col).cast("string").alias("text")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint, score bigint")


def lowest_drawn(scores: DataFrame, draws: int) -> int | None:
    """The score of the last of `draws` rows in descending order, from the counts of each score."""
    counts = scores.groupBy("score").agg(F.count("*").alias("n"))
    higher = F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy(F.desc("score"))) - F.col("n")
    return counts.select("score", higher.alias("higher")).filter(F.col("higher") < draws).agg(F.min("score")).first()[0]


def resample(docs: DataFrame, target: DataFrame, *, percent: int = 10, least_words: int = 20, **options) -> DataFrame:
    """Draw `percent` of the documents that have at least `least_words` words, by importance.

    Returns importance_scores (whose options may be given) with `rank`: 1, 2,
    3... by descending score, ties by ascending id, a null id first; null for
    documents that aren't drawn. The id must be an integer column. Rows equal
    in score and id take neighbouring ranks in any order.

    Counting the documents of each score, of which there are some ten
    thousands however large the corpus is, tells which can be drawn. Only
    those are ranked, with the radix sort of bazaar.llm.radix_sort.
    """
    scored = stored(importance_scores(docs, target, **options), "importance-scores")
    fit = F.col("n_words") >= least_words
    draws = scored.filter(fit).count() * percent // 100
    lowest = lowest_drawn(scored.filter(fit), draws)
    if lowest is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    in_reach = fit & (F.col("score") >= lowest)
    falling, rising = F.bitwise_not("score"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    placed = with_places(scored.filter(in_reach).select("*", falling.alias("falling"), rising.alias("rising")), ["falling", "rising"])
    rank = F.when(F.col("place") < draws, F.col("place") + 1)
    rest = scored.filter(~in_reach).withColumn("rank", F.lit(None).cast("long"))
    return placed.select(*scored.columns, rank.alias("rank")).union(rest)
