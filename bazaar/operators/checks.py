"""Reconciliation and data-quality checks of the star. Each returns exactly one row.

Checks aggregate each input to one row before combining, so no check ever
joins two facts at row level; the one-row results are then cross joined,
which is safe because both sides hold exactly one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.rounding import half_up_mean, half_up_ratio, round_money
from bazaar.plans.facts import valid_item_totals
from bazaar.plans.rules import UNKNOWN_CATEGORY, is_realized
from bazaar.plans.star_sql import money_out, ratio_sql, with_star


def _count_where(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def check_excluded_orders(stg_orders: DataFrame) -> DataFrame:
    """Count and share of raw orders excluded as canceled or unavailable.

    NULL-status rows count in the total but are not excluded.
    """
    agg = stg_orders.agg(
        _count_where(~F.col("is_valid_order")).alias("excluded_orders"),
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
    )
    return agg.select(
        "excluded_orders", "total_orders", half_up_ratio(F.col("excluded_orders"), F.col("total_orders")).alias("excluded_pct")
    )


def check_fanout(fact_sales: DataFrame, stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Sales fact rows against item rows of valid orders; equal when no join fanned out or lost rows."""
    return _fanout(fact_sales, valid_item_totals(stg_order_items, stg_orders))


def _fanout(fact_sales: DataFrame, item_totals: DataFrame) -> DataFrame:
    left = fact_sales.agg(F.count(F.lit(1)).cast("bigint").alias("fact_sales_rows"))
    return left.crossJoin(item_totals.select(F.col("rows").alias("expected_item_rows")))


def check_revenue_reconciliation(fact_sales: DataFrame, stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Unrounded price total of the sales fact against staged items of valid orders."""
    return _revenue_reconciliation(fact_sales, valid_item_totals(stg_order_items, stg_orders))


def _revenue_reconciliation(fact_sales: DataFrame, item_totals: DataFrame) -> DataFrame:
    left = fact_sales.agg(F.sum("price").alias("a"))
    return left.crossJoin(item_totals.select(F.col("price").alias("b"))).select(
        F.col("a").cast("double").alias("fact_revenue_all_valid"),
        F.col("b").cast("double").alias("raw_revenue_valid"),
    )


def check_revenue_split(fact_sales: DataFrame) -> DataFrame:
    """Realized revenue of delivered orders against revenue of other valid orders.

    0 rather than NULL when nothing qualifies; NULL only for an empty fact.
    """
    price = F.col("price")
    agg = fact_sales.agg(
        F.sum(F.when(is_realized(), price).otherwise(F.lit(0))).alias("d"),
        F.sum(F.when(is_realized(), F.lit(0)).otherwise(price)).alias("p"),
    )
    return agg.select(round_money(F.col("d")).alias("revenue_delivered"), round_money(F.col("p")).alias("revenue_in_progress"))


def check_category_coverage(dim_product: DataFrame) -> DataFrame:
    """Count and share of products in 'unknown', sold or not."""
    agg = dim_product.agg(
        _count_where(F.col("product_category") == F.lit(UNKNOWN_CATEGORY)).alias("unknown_products"),
        F.count(F.lit(1)).cast("bigint").alias("total_products"),
    )
    return agg.select(
        "unknown_products",
        "total_products",
        half_up_ratio(F.col("unknown_products"), F.col("total_products")).alias("unknown_pct"),
    )


def check_review_dedupe(stg_reviews: DataFrame) -> DataFrame:
    """Largest number of kept reviews for one order; 1 when deduplication works."""
    per_order = stg_reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.agg(F.max("n").cast("bigint").alias("max_reviews_per_order"))


def check_delivery_coverage(fact_reviews: DataFrame) -> DataFrame:
    """Share of valid orders in the review fact with a delivery time, whatever their status."""
    agg = fact_reviews.agg(
        F.count("delivery_days").cast("bigint").alias("delivered_with_date"),
        F.count(F.lit(1)).cast("bigint").alias("valid_orders"),
    )
    return agg.select(
        "delivered_with_date",
        "valid_orders",
        half_up_ratio(F.col("delivered_with_date"), F.col("valid_orders")).alias("delivered_pct"),
    )


def headline_kpis(fact_sales: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Realized revenue, orders, unique people and mean review score.

    The measures use different populations on purpose: delivered items for
    revenue, all valid orders with items for the counts, reviewed valid orders
    for the score. Each fact is reduced to one row before they are combined.
    """
    sales = fact_sales.agg(
        F.sum(F.when(is_realized(), F.col("price"))).alias("rev"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct("customer_key").cast("bigint").alias("customers"),
    )
    scores = fact_reviews.agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
    )
    return sales.crossJoin(scores).select(
        round_money(F.col("rev")).alias("revenue_realized_brl"),
        "orders",
        "customers",
        half_up_mean(F.col("score_sum"), F.col("score_n")).alias("avg_review_score"),
    )


CHECKS = (
    "check_excluded_orders",
    "check_fanout",
    "check_revenue_reconciliation",
    "check_revenue_split",
    "check_category_coverage",
    "check_review_dedupe",
    "check_delivery_coverage",
    "headline_kpis",
)


def run_check(name: str, star) -> DataFrame:
    """Evaluate one of the eight checks on a star."""
    if name == "check_excluded_orders":
        return check_excluded_orders(star.stg_orders)
    if name == "check_fanout":
        return _fanout(star.fact_sales, star.valid_item_totals)
    if name == "check_revenue_reconciliation":
        return _revenue_reconciliation(star.fact_sales, star.valid_item_totals)
    if name == "check_revenue_split":
        return check_revenue_split(star.fact_sales)
    if name == "check_category_coverage":
        return check_category_coverage(star.dim_product)
    if name == "check_review_dedupe":
        return check_review_dedupe(star.stg_reviews)
    if name == "check_delivery_coverage":
        return check_delivery_coverage(star.fact_reviews)
    if name == "headline_kpis":
        return headline_kpis(star.fact_sales, star.fact_reviews)
    raise KeyError(name)


def reconciliation_report(star) -> DataFrame:
    """All eight checks as one long table of (check_name, metric, value) rows.

    Each check is one row; its columns are unpivoted and the eight results are
    unioned, 20 rows in all. What several checks read is built once.
    """
    star = star.with_stored_facts(("order_id", "customer_key", "order_status", "price"), ("review_score", "delivery_days"))
    star = star.with_stored_totals()
    parts = []
    for name in CHECKS:
        df = run_check(name, star)
        cols = df.columns
        stacked = df.select(
            F.lit(name).alias("check_name"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])
            ).alias("m"),
        ).select("check_name", "m.metric", "m.value")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of the same checks, for tests.

EXCLUDED_ORDERS_SQL = with_star(f"""
SELECT excluded_orders, total_orders, {ratio_sql('excluded_orders', 'total_orders')} AS excluded_pct FROM (
  SELECT CAST(count(*) FILTER (WHERE NOT is_valid_order) AS BIGINT) AS excluded_orders,
         CAST(count(*) AS BIGINT) AS total_orders FROM stg_orders)""")

FANOUT_SQL = with_star("""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM fact_sales) AS fact_sales_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM stg_order_items i JOIN valid_orders o ON i.order_id = o.order_id)
         AS expected_item_rows""")

REVENUE_RECONCILIATION_SQL = with_star("""
SELECT CAST((SELECT sum(price) FROM fact_sales) AS DOUBLE) AS fact_revenue_all_valid,
       CAST((SELECT sum(i.price) FROM stg_order_items i JOIN valid_orders o ON i.order_id = o.order_id) AS DOUBLE)
         AS raw_revenue_valid""")

REVENUE_SPLIT_SQL = with_star(f"""
SELECT {money_out('d')} AS revenue_delivered, {money_out('p')} AS revenue_in_progress FROM (
  SELECT sum(CASE WHEN order_status = 'delivered' THEN price ELSE 0 END) AS d,
         sum(CASE WHEN order_status = 'delivered' THEN 0 ELSE price END) AS p FROM fact_sales)""")

CATEGORY_COVERAGE_SQL = with_star(f"""
SELECT unknown_products, total_products, {ratio_sql('unknown_products', 'total_products')} AS unknown_pct FROM (
  SELECT CAST(count(*) FILTER (WHERE product_category = 'unknown') AS BIGINT) AS unknown_products,
         CAST(count(*) AS BIGINT) AS total_products FROM dim_product)""")

REVIEW_DEDUPE_SQL = with_star("""
SELECT CAST(max(n) AS BIGINT) AS max_reviews_per_order FROM (SELECT count(*) AS n FROM stg_reviews GROUP BY order_id)""")

DELIVERY_COVERAGE_SQL = with_star(f"""
SELECT delivered_with_date, valid_orders, {ratio_sql('delivered_with_date', 'valid_orders')} AS delivered_pct FROM (
  SELECT CAST(count(delivery_days) AS BIGINT) AS delivered_with_date, CAST(count(*) AS BIGINT) AS valid_orders
  FROM fact_reviews)""")

HEADLINE_KPIS_SQL = with_star(f"""
SELECT {money_out("(SELECT sum(price) FROM fact_sales WHERE order_status = 'delivered')")} AS revenue_realized_brl,
       (SELECT CAST(count(DISTINCT order_id) AS BIGINT) FROM fact_sales) AS orders,
       (SELECT CAST(count(DISTINCT customer_key) AS BIGINT) FROM fact_sales) AS customers,
       (SELECT {ratio_sql('sum(review_score)', 'count(review_score)', factor=1)} FROM fact_reviews) AS avg_review_score""")
