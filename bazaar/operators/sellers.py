"""Sellers: scorecard and activity span.

One seller can hold a large share of items. Per-seller measures are partial
aggregations; order-level review values are attached at order grain before
grouping by seller, so no step gathers a seller's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import month_index, seconds_between
from bazaar.functions.rounding import half_up_mean, half_up_ratio, round_money, zero_money
from bazaar.plans.rules import is_realized
from bazaar.plans.star_sql import money_out, ratio_sql, with_star


def seller_scorecard(fact_sales: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Per seller: orders, items, realized revenue, freight, on-time rate and mean review score.

    The delivery and review measures count each of the seller's delivered
    orders once; an order with two sellers counts for both.
    """
    sales = fact_sales.groupBy("seller_key").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.coalesce(F.sum(F.when(is_realized(), F.col("price"))), zero_money()).alias("rev"),
        F.sum("freight_value").alias("fr"),
    )
    delivered = fact_sales.where(is_realized()).select("seller_key", "order_id").distinct()
    per_order = fact_reviews.select("order_id", "is_on_time", "review_score").distinct()
    on_time = F.col("is_on_time")
    quality = (
        delivered.join(per_order, on="order_id", how="left")
        .groupBy("seller_key")
        .agg(
            F.count(F.when(on_time, F.lit(1))).alias("ot"),
            F.count(on_time).alias("measured"),
            F.sum("review_score").alias("ss"),
            F.count("review_score").alias("sn"),
        )
    )
    return sales.join(quality, on="seller_key", how="left").select(
        "seller_key",
        "orders",
        "items",
        round_money(F.col("rev")).alias("revenue_delivered"),
        round_money(F.col("fr")).alias("freight"),
        half_up_ratio(F.col("ot"), F.col("measured")).alias("on_time_pct"),
        half_up_mean(F.col("ss"), F.col("sn")).alias("avg_review_score"),
    )


def seller_activity_months(fact_sales: DataFrame) -> DataFrame:
    """Per seller: first and last selling month and the number of months with sales."""
    months = (
        fact_sales.where(F.col("date_key").isNotNull())
        .select("seller_key", month_index("date_key").alias("mi"))
        .distinct()
    )
    agg = months.groupBy("seller_key").agg(
        F.min("mi").alias("lo"), F.max("mi").alias("hi"), F.count(F.lit(1)).cast("bigint").alias("active_months")
    )

    def label(c: str) -> F.Column:
        return F.format_string("%04d-%02d", (F.col(c) / 12).cast("int"), (F.col(c) % 12 + 1).cast("int"))

    return agg.select("seller_key", label("lo").alias("first_month"), label("hi").alias("last_month"), "active_months")


# DuckDB statements of the same results, for tests.

SELLER_SCORECARD_SQL = with_star(f"""
SELECT a.seller_key, CAST(a.orders AS BIGINT) AS orders, CAST(a.items AS BIGINT) AS items,
       {money_out('a.rev')} AS revenue_delivered, {money_out('a.fr')} AS freight,
       {ratio_sql('q.ot', 'q.measured')} AS on_time_pct, {ratio_sql('q.ss', 'q.sn', factor=1)} AS avg_review_score
FROM (SELECT seller_key, count(DISTINCT order_id) AS orders, count(*) AS items,
             coalesce(sum(price) FILTER (WHERE order_status = 'delivered'), 0) AS rev, sum(freight_value) AS fr
      FROM fact_sales GROUP BY 1) a
LEFT JOIN (SELECT d.seller_key, count(*) FILTER (WHERE r.is_on_time) AS ot, count(r.is_on_time) AS measured,
                  sum(r.review_score) AS ss, count(r.review_score) AS sn
           FROM (SELECT DISTINCT seller_key, order_id FROM fact_sales WHERE order_status = 'delivered') d
           LEFT JOIN (SELECT DISTINCT order_id, is_on_time, review_score FROM fact_reviews) r ON r.order_id = d.order_id
           GROUP BY 1) q ON q.seller_key = a.seller_key""")

SELLER_ACTIVITY_MONTHS_SQL = with_star("""
SELECT seller_key, strftime(min(date_key), '%Y-%m') AS first_month, strftime(max(date_key), '%Y-%m') AS last_month,
       CAST(count(DISTINCT strftime(date_key, '%Y-%m')) AS BIGINT) AS active_months
FROM fact_sales WHERE date_key IS NOT NULL GROUP BY 1""")


# How many of the largest sellers each concentration share covers.
CONCENTRATION_TOPS = (1, 10, 100)


def seller_concentration(fact_sales: DataFrame) -> DataFrame:
    """Per purchase month: sellers with realized sales, revenue, and the share held by the top 1, 10 and 100.

    Sellers are ranked by the month's realized revenue (ties by seller id).
    The rank filter keeps at most 100 sellers per month and is applied per
    partition before the shuffle, so a month with very many sellers never
    sends them all to one task.
    """
    per = (
        fact_sales.where(is_realized() & F.col("date_key").isNotNull())
        .groupBy(F.date_format("date_key", "yyyy-MM").alias("year_month"), "seller_key")
        .agg(F.coalesce(F.sum("price"), zero_money()).alias("revenue"))
    )
    totals = per.groupBy("year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("sellers"), F.sum("revenue").alias("total")
    )
    w = Window.partitionBy("year_month").orderBy(F.col("revenue").desc(), F.col("seller_key").asc())
    top = (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= max(CONCENTRATION_TOPS))
        .groupBy("year_month")
        .agg(*[F.sum(F.when(F.col("rank") <= k, F.col("revenue"))).alias(f"top{k}") for k in CONCENTRATION_TOPS])
    )
    return totals.join(top, on="year_month").select(
        "year_month",
        "sellers",
        round_money(F.col("total")).alias("revenue"),
        *[half_up_ratio(F.col(f"top{k}"), F.col("total")).alias(f"top{k}_pct") for k in CONCENTRATION_TOPS],
    )


SELLER_CONCENTRATION_SQL = with_star(f"""
SELECT year_month, CAST(count(*) AS BIGINT) AS sellers, {money_out('sum(revenue)')} AS revenue,
       {ratio_sql('sum(revenue) FILTER (WHERE rk <= 1)', 'sum(revenue)')} AS top1_pct,
       {ratio_sql('sum(revenue) FILTER (WHERE rk <= 10)', 'sum(revenue)')} AS top10_pct,
       {ratio_sql('sum(revenue) FILTER (WHERE rk <= 100)', 'sum(revenue)')} AS top100_pct
FROM (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY revenue DESC, seller_key) AS rk
      FROM (SELECT strftime(date_key, '%Y-%m') AS year_month, seller_key, coalesce(sum(price), 0) AS revenue
            FROM fact_sales WHERE order_status = 'delivered' AND date_key IS NOT NULL GROUP BY 1, 2))
GROUP BY 1""")


def seller_handling_time(fact_sales: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: orders handed to the carrier and the mean and median handling hours.

    Handling time is the order's carrier hand-over minus its approval time.
    The carrier date is kept per order, so every seller of an order shares it;
    each (seller, order) counts once. The median is exact (the mean of the two
    middle values for an even count), from whole-second values.
    """
    handled = (
        stg_orders.where(
            F.col("is_valid_order")
            & F.col("order_approved_at").isNotNull()
            & F.col("order_delivered_carrier_date").isNotNull()
        )
        .select(
            "order_id",
            seconds_between(F.col("order_delivered_carrier_date"), F.col("order_approved_at")).alias("secs"),
        )
        .distinct()
    )
    pairs = (
        fact_sales.where(F.col("date_key").isNotNull())
        .select("seller_key", "order_id", F.date_format("date_key", "yyyy-MM").alias("year_month"))
        .distinct()
    )
    joined = pairs.join(handled, on="order_id")
    per_value = joined.groupBy("seller_key", "year_month", "secs").agg(F.count(F.lit(1)).alias("n"))
    agg = per_value.groupBy("seller_key", "year_month").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.sum(F.col("secs").cast("decimal(38,0)") * F.col("n")).alias("total"),
        F.percentile(F.col("secs"), 0.5, F.col("n")).alias("median_secs"),
    )
    return agg.select(
        "seller_key",
        "year_month",
        "orders",
        half_up_ratio(F.col("total"), F.col("orders") * 3600, factor=1).alias("avg_handling_hours"),
        half_up_ratio(F.col("median_secs").cast("decimal(38,1)"), F.lit(3600), factor=1).alias("median_handling_hours"),
    )


SELLER_HANDLING_TIME_SQL = with_star(f"""
SELECT seller_key, year_month, CAST(count(*) AS BIGINT) AS orders,
       {ratio_sql('sum(secs)', 'count(*) * 3600', factor=1)} AS avg_handling_hours,
       {ratio_sql('median(secs)', '3600', factor=1)} AS median_handling_hours
FROM (SELECT DISTINCT p.seller_key, p.year_month, p.order_id, h.secs
      FROM (SELECT DISTINCT seller_key, order_id, strftime(date_key, '%Y-%m') AS year_month
            FROM fact_sales WHERE date_key IS NOT NULL) p
      JOIN (SELECT DISTINCT order_id, epoch(order_delivered_carrier_date) - epoch(order_approved_at) AS secs
            FROM valid_orders WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL) h
        ON h.order_id = p.order_id)
GROUP BY 1, 2""")


def seller_review_trend(fact_sales: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Per seller and purchase month: delivered orders, reviewed orders and their mean latest review score.

    Each (seller, order) counts once with its order's single score, so an
    order with many items of one seller is not weighted up; an order with two
    sellers counts for both. Spots sellers whose satisfaction is slipping.
    """
    pairs = (
        fact_sales.where(is_realized() & F.col("date_key").isNotNull())
        .select("seller_key", "order_id", F.date_format("date_key", "yyyy-MM").alias("year_month"))
        .distinct()
    )
    scores = fact_reviews.select("order_id", "review_score").distinct()
    agg = (
        pairs.join(scores, on="order_id", how="left")
        .groupBy("seller_key", "year_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.count("review_score").cast("bigint").alias("reviewed_orders"),
            F.sum("review_score").alias("s"),
        )
    )
    return agg.select(
        "seller_key",
        "year_month",
        "orders",
        "reviewed_orders",
        half_up_mean(F.col("s"), F.col("reviewed_orders")).alias("avg_review_score"),
    )


SELLER_REVIEW_TREND_SQL = with_star(f"""
SELECT p.seller_key, p.year_month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(r.review_score) AS BIGINT) AS reviewed_orders,
       {ratio_sql('sum(r.review_score)', 'count(r.review_score)', factor=1)} AS avg_review_score
FROM (SELECT DISTINCT seller_key, order_id, strftime(date_key, '%Y-%m') AS year_month
      FROM fact_sales WHERE order_status = 'delivered' AND date_key IS NOT NULL) p
LEFT JOIN (SELECT DISTINCT order_id, review_score FROM fact_reviews) r ON r.order_id = p.order_id
GROUP BY 1, 2""")
