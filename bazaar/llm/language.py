"""Language of a text by rank-order profiles of its letter n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# A code point takes 21 bits, so up to three letters fit in one 64-bit code.
POINT_BITS = 21
LONGEST_GRAM = 3
# Rows merged at a time while counting, to bound a worker's memory.
MERGED_ENTRIES = 2_000_000


def letter_table() -> np.ndarray:
    """Which code points are letters; built once for each task."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all 1- to 3-grams of a whole text's words, in code order.

    Letters are lower-cased; a word's edges count as a blank, so longer grams
    tell prefixes and endings apart. No gram spans two words.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    line = np.concatenate([[0], np.where(letters[points], points, 0), [0]]).astype(np.uint64)
    line = line[np.concatenate([[True], (line[1:] != 0) | (line[:-1] != 0)])]
    grams = [line[line != 0]]
    shift = np.uint64(POINT_BITS)
    if len(grams[0]):
        pairs = (line[:-1] << shift) | line[1:]
        grams += [pairs, ((pairs[:-1] << shift) | line[2:])[line[1:-1] != 0]]
    return np.unique(np.concatenate(grams), return_counts=True)


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes, most frequent first, ties by code."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", size: int = 400) -> DataFrame:
    """The `size` most frequent n-grams of every language: lang, gram, rank from 0.

    Counts whole texts of all rows with a language. Each batch is summed
    before the shuffle, so a language with most of the rows sends no more than
    its distinct grams per batch.
    """

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        codes, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return codes, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for b in batches:
            parts, entries = defaultdict(list), defaultdict(int)
            for lang, text in zip(b.column("lang"), b.column("text")):
                found = gram_counts(text.as_py(), letters)
                name = lang.as_py()
                parts[name].append(found)
                entries[name] += len(found[0])
                if entries[name] > MERGED_ENTRIES:
                    parts[name] = [merge(parts[name])]
                    entries[name] = 0
            for lang, own in parts.items():
                codes, counts = merge(own)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).filter("lang is not null")
    totals = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return totals.withColumn("rank", rank).filter(F.col("rank") < size).select("lang", "gram", "rank")


def identify_language(docs: DataFrame, profiles: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 400) -> DataFrame:
    """The language whose profile is nearest to each text: one row per input row.

    Columns: doc_id, lang_pred and score. A text's `size` most frequent n-grams
    are compared with each profile: a gram costs the difference of its ranks,
    or `size` if the profile lacks it. score is 1 for equal ranks and 0 if
    nothing is shared. Ties go to the first language by name. Texts without a
    letter, and all texts if there is no profile, are `und` with score 0.

    The profiles are collected and sent to every worker: `size` rows for each
    language, however many documents they come from.
    """
    found = profiles.toPandas()
    langs = sorted(found["lang"].unique())
    known = np.unique(found["gram"].to_numpy(np.int64).view(np.uint64))
    ranks = np.full((len(langs), len(known) + 1), size, np.int64)
    where = np.searchsorted(known, found["gram"].to_numpy(np.int64).view(np.uint64))
    ranks[np.searchsorted(np.array(langs, object), found["lang"].to_numpy(object)) if langs else [], where] = found["rank"]

    def nearest(text: str | None, letters: np.ndarray) -> tuple[str, float]:
        top = ranked(*gram_counts(text, letters), size)
        if not len(top) or not langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, top)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != top)] = len(known)
        own = ranks[:, at]
        cost = np.where(own == size, size, np.abs(own - np.arange(len(top)))).sum(axis=1)
        best = int(np.argmin(cost))
        return langs[best], float(1 - cost[best] / (size * len(top)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for b in batches:
            out = [nearest(t.as_py(), letters) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array([o[0] for o in out], pa.string()), pa.array([o[1] for o in out], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
