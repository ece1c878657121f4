"""Ranking rows by integer keys with a distributed least-significant-digit radix sort."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.text import broadcast_if_small, stored

DIGIT_BITS = 11
SIGN = -(1 << 63)
# Rows of one block are placed by one task; more rows make larger blocks, up to the last size.
BLOCK_BITS = (12, 20)
BLOCKS_WANTED = 64


def _unsigned(value: int) -> int:
    """A signed 64-bit value's rank among all of them, from 0."""
    return value + (1 << 63)


def _place_by_digit(block: pa.Table) -> pa.Table:
    """One counting-sort step: each row's place among the block's rows of its digit, in their present order."""
    at = block.column("at").to_numpy()
    digit = block.column("digit").to_numpy()
    present = np.empty(len(at), np.int64)
    present[at - at.min()] = np.arange(len(at))
    ordered = digit[present].astype(np.uint16)
    starts = np.concatenate([[0], np.cumsum(np.bincount(ordered))[:-1]])
    moved = np.argsort(ordered, kind="stable")
    place = np.empty(len(at), np.int64)
    place[present[moved]] = np.arange(len(at)) - starts[ordered[moved]]
    return block.set_column(block.schema.get_field_index("place"), "place", pa.array(place))


def _starts(ranked: DataFrame) -> DataFrame:
    """Where the rows of each (digit, block) begin in the order of digits, then blocks.

    The running sum over blocks is split by digit; only the totals, one row for
    each digit, are summed in one place.
    """
    counts = ranked.groupBy("block", "digit").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
    totals = counts.groupBy("digit").agg(F.sum("n").alias("n"))
    lower = F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("digit")) - F.col("n")
    of_digit = totals.select("digit", lower.alias("lower"))
    return counts.select("block", "digit", before.alias("before")).join(F.broadcast(of_digit), "digit").select(
        "block", "digit", (F.col("lower") + F.col("before")).alias("start")
    )


def with_places(rows: DataFrame, keys: list[str]) -> DataFrame:
    """rows with `place`, from 0, in ascending order of the bigint columns `keys`, first key first.

    Keys may not be null. Rows equal in all keys take neighbouring places in
    any order. No column may be named at, block, digit or place.

    Each pass places all rows by one digit of 11 bits, last digit of the last
    key first, and keeps the order of earlier passes within equal digits. A
    task places one block of consecutive rows, whatever their keys are, so
    frequent keys cause no skew. Digits in which all rows agree take no pass.
    Every pass is written to the shared folder, so a lost executor costs
    only its part of one pass.
    """
    table = stored(rows.withColumn("at", F.monotonically_increasing_id()), "radix-rows")
    spans = table.agg(F.count("*").alias("n"), *[f(k).alias(f"{n}_{i}") for i, k in enumerate(keys) for n, f in (("lo", F.min), ("hi", F.max))]).first()
    if not spans["n"]:
        return rows.withColumn("place", F.lit(0).cast("long"))
    shift = min(max((spans["n"] // BLOCKS_WANTED).bit_length(), BLOCK_BITS[0]), BLOCK_BITS[1])
    widths = [(_unsigned(spans[f"lo_{i}"]) ^ _unsigned(spans[f"hi_{i}"])).bit_length() for i in range(len(keys))]
    passes = [(key, low) for key, width in zip(reversed(keys), reversed(widths)) for low in range(0, width, DIGIT_BITS)]
    for key, low in passes or [(keys[0], 0)]:
        digit = F.shiftrightunsigned(F.col(key).bitwiseXOR(F.lit(SIGN)), low).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        dealt = table.select(
            *rows.columns, "at", F.shiftright("at", shift).alias("block"), digit.cast("int").alias("digit"), F.lit(0).cast("long").alias("place")
        )
        ranked = stored(dealt.groupBy("block").applyInArrow(_place_by_digit, dealt.schema), "radix-pass")
        starts = stored(_starts(ranked), "radix-starts")
        table = ranked.join(broadcast_if_small(starts, starts.count()), ["block", "digit"]).select(
            *rows.columns, (F.col("start") + F.col("place")).alias("at")
        )
    return table.withColumnRenamed("at", "place")
