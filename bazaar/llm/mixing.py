"""Mixing sources to target weights by nested hash thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.text import SPACED_WORD, stored

# Each document has a fixed place in [0, 2**60), read 12 bits at a time.
PLACE_BITS = 60
LEVEL_BITS = 12


def place(*columns: Column, seed: int) -> Column:
    """A document's pseudo-random place in [0, 2**60), the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - PLACE_BITS)


def source_targets(measured: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    Sources in code-point order (null last) get the weights in turn and share
    total_share of all words. A target stops at max_repeats times its source;
    the excess goes to the others by weight. The table has one row per source,
    and so do its windows.
    """
    per_source = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = per_source.withColumn("weight", weight).select(
        "*",
        (F.col("source_size") * float(max_repeats)).alias("most"),
        (F.sum("source_size").over(everything) * float(total_share)).alias("budget"),
    )
    # Sources reach their limit in the order of limit by weight, so one running sum finds who does.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    full = ranked.withColumn("full", F.col("most") <= F.col("weight") * level)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * left / open_weight)
    return full.select("source", "source_size", target.alias("target"))


def source_cuts(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: whole copies of every document, and the place below which one more is taken.

    Words are summed by source and 12-bit bucket of the place. The running sum
    meets the target inside one bucket per source; only that bucket is looked
    at again with the next 12 bits, until single places are told apart. No
    document is sorted, and a running sum has at most 4096 rows per source.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = targets.withColumn("whole", whole.cast("int")).withColumn("open", F.col("target") - F.col("whole") * F.col("source_size"))
    edge = plan.select(F.col("source").alias("s"), "open", F.lit(0).cast("long").alias("prefix"))
    size = measured.select("source", "size", "place")
    for shift in range(PLACE_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = size.join(edge, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("place", shift + LEVEL_BITS) == F.col("prefix")))
        sums = inside.groupBy("s", "open", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("s").orderBy("bucket"))
        edge = (
            sums.withColumn("upto", running)
            .filter((F.col("upto") > F.col("open")) & (F.col("upto") - F.col("size") <= F.col("open")))
            .select("s", (F.col("open") - F.col("upto") + F.col("size")).alias("open"), F.col("bucket").alias("prefix"), F.col("size").alias("last"))
        )
        edge = edge if shift == 0 else edge.drop("last")
    # The document at the edge is taken if that brings the sum nearer to the target.
    edge = edge.select("s", (F.col("prefix") + (F.col("open") * 2 > F.col("last")).cast("int")).alias("cut"))
    return (
        plan.join(edge, F.col("source").eqNullSafe(F.col("s")), "left")
        # With nothing left to take, not even documents without words enter once more.
        .select("source", "source_size", "target", "whole", F.when(F.col("open") > 0, F.coalesce("cut", F.lit(0))).otherwise(0).alias("cut"))
    )


def _measure(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float], total_share: float, max_repeats: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Every document's size and place, and every source's rule; both stored."""
    measured = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(SPACED_WORD)).cast("long").alias("size"),
            place(F.col(id_col), F.col(text_col), seed=seed).alias("place"),
        ),
        "mix-sizes",
    )
    cuts = stored(source_cuts(measured, source_targets(measured, weights, total_share, max_repeats)), "mix-cuts")
    return measured, cuts.withColumnRenamed("source", "cut_source")


def _copies(at: Column) -> Column:
    return F.col("whole") + (at < F.col("cut")).cast("int")


def mix_sources(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix: one row per input row.

    Columns: doc_id, source, size (words), source_size, target (both of the
    source) and copies. A null text has no words. Null is a source of its own.
    Rows that repeat both id and text are taken or left together. An empty
    table gives an empty result.
    """
    measured, cuts = _measure(docs, id_col, text_col, source_col, weights, total_share, max_repeats, seed)
    return measured.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).select(
        "doc_id", "source", "size", "source_size", "target", _copies(F.col("place")).alias("copies")
    )


def mixed_documents(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """The mixed corpus itself: every input row as often as the mix takes it, columns unchanged."""
    _, cuts = _measure(docs, id_col, text_col, source_col, weights, total_share, max_repeats, seed)
    document = docs.select(F.struct("*").alias("document"), F.col(source_col).alias("its_source"), place(F.col(id_col), F.col(text_col), seed=seed).alias("place"))
    joined = document.join(cuts, F.col("its_source").eqNullSafe(F.col("cut_source")))
    return joined.select("document", F.explode(F.array_repeat(F.lit(1), _copies(F.col("place"))))).select("document.*")
