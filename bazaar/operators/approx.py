"""Approximate answers with stated error bounds, for dashboards over very large data.

Distinct people use HyperLogLog++ (approx_count_distinct), a mergeable
sketch: each task summarises its rows and only fixed-size sketches are
shuffled, however skewed the groups are. Where the measured values are
bounded (delivery days, product counts) an exact answer from a partial
aggregation is as cheap as a sketch, and is used instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import year_month
from bazaar.plans.rules import is_realized

# Relative standard deviation of the distinct-count sketch (5 % bound needs ~1 %).
DISTINCT_RSD = 0.01
# Daily summaries have 2**14 registers: 0.8 % standard error, so 5 % is never reached in practice.
SKETCH_BITS = 14


def approx_customers_by_month(fact_sales: DataFrame) -> DataFrame:
    """Approximate number of distinct buying people per purchase month."""
    return (
        fact_sales.where(F.col("date_key").isNotNull())
        .groupBy(year_month("date_key").alias("year_month"))
        .agg(F.approx_count_distinct("customer_key", rsd=DISTINCT_RSD).cast("double").alias("approx_customers"))
    )


def approx_delivery_quantiles(fact_reviews: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of delivery days of delivered orders per customer state.

    Delivery days are whole days within the calendar span, so each state's
    distribution is a histogram of boundedly many values. Rows are first
    counted per (person, days), which absorbs a person with very many orders
    before the state lookup; the histogram then gives the nearest-rank value
    (rank ceil(q * n)) exactly, which is within any rank tolerance a sketch
    would promise and costs no more.
    """
    people = dim_customer.select(F.col("customer_unique_id").alias("customer_key"), "customer_state")
    per_person = (
        fact_reviews.where(is_realized() & F.col("delivery_days").isNotNull())
        .groupBy("customer_key", "delivery_days")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hist = (
        per_person.join(people, on="customer_key", how="left")
        .groupBy("customer_state", "delivery_days")
        .agg(F.sum("n").alias("n"))
    )
    upto = Window.partitionBy("customer_state").orderBy("delivery_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = hist.select(
        "customer_state",
        "delivery_days",
        F.sum("n").over(upto).alias("upto"),
        F.sum("n").over(Window.partitionBy("customer_state")).alias("rows"),
    )

    def nearest_rank(q: float) -> F.Column:
        return F.min(F.when(F.col("upto") >= F.ceil(F.col("rows") * F.lit(q)), F.col("delivery_days")))

    return ranked.groupBy("customer_state").agg(
        F.max("rows").cast("bigint").alias("rows"),
        nearest_rank(0.5).cast("bigint").alias("p50"),
        nearest_rank(0.9).cast("bigint").alias("p90"),
        nearest_rank(0.99).cast("bigint").alias("p99"),
    )


def approx_top_products(fact_sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy-hitter products holding at least `share` of delivered items.

    Per-product counts are a partial aggregation (combined on the map side),
    which at this grain is as cheap as a sketch and exact, so the reported
    counts carry no estimation error.
    """
    rows = fact_sales.where(is_realized())
    per = rows.groupBy("product_key").agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1)).alias("t"))
    return (
        per.crossJoin(total)
        .where(F.col("n") >= F.col("t") * F.lit(share))
        .select("product_key", F.col("n").cast("double").alias("approx_items"))
    )


def daily_buyers(fact_sales: DataFrame) -> DataFrame:
    """One small summary (HyperLogLog sketch) of the people who bought on each day."""
    sales = fact_sales.where(F.col("date_key").isNotNull() & F.col("customer_key").isNotNull())
    return sales.groupBy("date_key").agg(F.hll_sketch_agg("customer_key", F.lit(SKETCH_BITS)).alias("buyers"))


def active_customers(summaries: DataFrame, dim_date: DataFrame, periods: tuple[int, ...] = (7, 28, 365)) -> DataFrame:
    """People who bought in the `periods` days that end with each calendar day, from daily_buyers alone.

    Merging summaries counts people once, also if days are merged twice. So
    two blocks of a power of two days cover any period, and each block is two
    of half its length: a few merges a day, whatever the period. The window
    holds one row for each calendar day, however many people there are.
    """
    by_day = Window.orderBy("date_key")

    def merged(block: str, days: int) -> F.Column:
        """A day's block together with the block that ends so many days earlier."""
        earlier = F.lag(block, days).over(by_day)
        return F.coalesce(F.hll_union(block, earlier), block, earlier)

    days = dim_date.select("date_key").join(summaries, on="date_key", how="left").withColumnRenamed("buyers", "last_1")
    length = 1
    while 2 * length <= max(periods):
        days = days.withColumn(f"last_{2 * length}", merged(f"last_{length}", length))
        length *= 2
    counts = []
    for period in periods:
        block = 1 << (period.bit_length() - 1)
        both = merged(f"last_{block}", period - block) if period > block else F.col(f"last_{block}")
        counts.append(F.coalesce(F.hll_sketch_estimate(both), F.lit(0)).cast("double").alias(f"customers_{period}d"))
    return days.select("date_key", *counts)
