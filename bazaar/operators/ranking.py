"""Exact rank-based scores over large populations without a global sort in one task.

A score of 1 + floor(k * c / n), where c counts members with a strictly
smaller value, depends on c only through k - 1 thresholds: a member scores
above j exactly when the m_j-th smallest value, m_j = ceil(j * n / k), is
below its own value. The thresholds are exact order statistics, found from
the histogram of distinct values:

1. values are reduced to (value, count) pairs, so a value shared by many
   members is one row;
2. values are cut into equal-depth buckets by a binary search over
   approximate quantiles (a summary of `buckets` numbers per measure);
3. per-bucket totals (one row per bucket) give each bucket's offset, and a
   window partitioned by bucket turns counts into exact running ranks;
4. the k - 1 threshold values are picked with one small aggregate and joined
   back as a single row.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_columns(df: DataFrame, cols: list[str], buckets: int) -> DataFrame:
    """Add `<col>_b`, an equal-depth bucket of each column, by binary search over approximate quantiles.

    The quantiles are a summary of `buckets` numbers per column (bounded by
    the parameter, not the data) computed by one sketch pass.
    """
    probs = [i / buckets for i in range(1, buckets)]
    as_double = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    cuts = as_double.approxQuantile(cols, probs, 1.0 / (10 * buckets))
    # A column without values gets one inner split so the bucket search stays valid.
    splits = [[float("-inf"), *(sorted({x for x in q if x == x}) or [0.0]), float("inf")] for q in cuts]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=[f"{c}_d" for c in cols],
        outputCols=[f"{c}_b" for c in cols],
        handleInvalid="keep",
    )
    with_d = df.select("*", *[F.col(c).cast("double").alias(f"{c}_d") for c in cols])
    return bucketizer.transform(with_d).drop(*[f"{c}_d" for c in cols])


def order_statistic_thresholds(long: DataFrame, scores: int = 5) -> DataFrame:
    """Per measure m: n (non-NULL values) and t1..t{scores-1}, the ceil(j*n/scores)-th smallest values.

    `long` has columns m (measure), v (value) and b (equal-depth bucket of v
    within its measure, monotone in v). Values are first reduced to a
    histogram, running counts are exact per bucket plus the bucket's offset,
    and each threshold is the value where the running count crosses its rank.
    """
    hist = long.where(F.col("v").isNotNull()).groupBy("m", "b", "v").agg(F.count(F.lit(1)).alias("cnt"))
    totals = hist.groupBy("m", "b").agg(F.sum("cnt").alias("bt"))
    offsets = totals.select(
        "m",
        "b",
        F.coalesce(
            F.sum("bt").over(Window.partitionBy("m").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("off"),
        F.sum("bt").over(Window.partitionBy("m")).alias("n"),
    )
    within = Window.partitionBy("m", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.join(F.broadcast(offsets), on=["m", "b"]).select(
        "m", "v", "cnt", "n", (F.col("off") + F.sum("cnt").over(within)).alias("upto")
    )
    picks = []
    for j in range(1, scores):
        target = F.ceil(F.col("n") * j / F.lit(scores))
        hit = (F.col("upto") - F.col("cnt") < target) & (F.col("upto") >= target)
        picks.append(F.max(F.when(hit, F.col("v"))).alias(f"t{j}"))
    return ranked.groupBy("m").agg(F.max("n").alias("n"), *picks)


def rank_scores(df: DataFrame, specs, scores: int = 5, buckets: int = 256) -> DataFrame:
    """Add one score column per (value, out, smaller_is_better) in specs.

    out = 1 + floor(scores * c / n), where c counts rows of df with a strictly
    smaller value (strictly larger when smaller_is_better) and n the rows with
    a value; NULL where the value is NULL, and equal values share a score. All
    measures are stacked into one long relation, so their thresholds come
    from a single pass; the thresholds are attached to df as one row.
    """
    keyed = df.select(
        "*",
        *[
            (-F.col(v) if smaller else F.col(v)).cast("decimal(38,9)").alias(f"_k{i}")
            for i, (v, _, smaller) in enumerate(specs)
        ],
    )
    kcols = [f"_k{i}" for i in range(len(specs))]
    bucketed = _bucket_columns(keyed.select(*kcols), kcols, buckets)
    long = bucketed.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("m"), F.col(k).alias("v"), F.col(f"{k}_b").alias("b"))
                    for i, k in enumerate(kcols)
                ]
            )
        ).alias("x")
    ).select("x.m", "x.v", "x.b")
    th = order_statistic_thresholds(long, scores)
    wide = th.agg(
        *[
            F.max(F.when(F.col("m") == i, F.col(f"t{j}"))).alias(f"_t{i}_{j}")
            for i in range(len(specs))
            for j in range(1, scores)
        ]
    )
    out = keyed.crossJoin(wide)
    for i, (_, name, _) in enumerate(specs):
        key = F.col(f"_k{i}")
        above = sum(
            (F.when(F.col(f"_t{i}_{j}") < key, F.lit(1)).otherwise(F.lit(0)) for j in range(1, scores)),
            F.lit(0),
        )
        out = out.withColumn(name, F.when(key.isNotNull(), (F.lit(1) + above).cast("bigint")))
    return out.drop(*kcols, *[f"_t{i}_{j}" for i in range(len(specs)) for j in range(1, scores)])
