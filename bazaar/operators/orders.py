"""Order composition and timing: basket sizes, multi-seller orders, weekday and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.rounding import half_up_ratio
from bazaar.plans.dimensions import valid_orders
from bazaar.plans.star_sql import ratio_sql, with_star


def basket_size(fact_sales: DataFrame) -> DataFrame:
    """Valid orders by their number of item rows, with each size's share of orders."""
    per_order = fact_sales.groupBy("order_id").agg(F.count(F.lit(1)).cast("bigint").alias("items"))
    per_size = per_order.groupBy("items").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    total = per_size.agg(F.sum("orders").alias("t"))
    return per_size.crossJoin(total).select(
        "items", "orders", half_up_ratio(F.col("orders"), F.col("t")).alias("orders_pct")
    )


def multi_seller_orders(fact_sales: DataFrame) -> DataFrame:
    """How many valid orders involve two or more sellers or two or more products."""
    per_order = fact_sales.groupBy("order_id").agg(
        F.count_distinct("seller_key").alias("s"), F.count_distinct("product_key").alias("p")
    )
    agg = per_order.agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count(F.when(F.col("s") >= 2, F.lit(1))).cast("bigint").alias("multi_seller_orders"),
        F.count(F.when(F.col("p") >= 2, F.lit(1))).cast("bigint").alias("multi_product_orders"),
    )
    return agg.select(
        "orders",
        "multi_seller_orders",
        "multi_product_orders",
        half_up_ratio(F.col("multi_seller_orders"), F.col("orders")).alias("multi_seller_pct"),
    )


def sales_by_weekday_hour(stg_orders: DataFrame) -> DataFrame:
    """Valid orders by weekday (1 = Sunday) and hour of the local purchase time."""
    ts = F.col("order_purchase_timestamp")
    o = valid_orders(stg_orders).where(ts.isNotNull())
    return o.groupBy(
        F.dayofweek(ts).cast("bigint").alias("day_of_week"), F.hour(ts).cast("bigint").alias("hour")
    ).agg(F.count_distinct("order_id").cast("bigint").alias("orders"))


# DuckDB statements of the same results, for tests.

BASKET_SIZE_SQL = with_star(f"""
SELECT items, CAST(orders AS BIGINT) AS orders, {ratio_sql('orders', 'sum(orders) OVER ()')} AS orders_pct
FROM (SELECT items, count(*) AS orders FROM (SELECT order_id, CAST(count(*) AS BIGINT) AS items FROM fact_sales GROUP BY 1)
      GROUP BY 1)""")

MULTI_SELLER_ORDERS_SQL = with_star(f"""
SELECT orders, ms AS multi_seller_orders, mp AS multi_product_orders, {ratio_sql('ms', 'orders')} AS multi_seller_pct
FROM (SELECT CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE s >= 2) AS BIGINT) AS ms,
             CAST(count(*) FILTER (WHERE p >= 2) AS BIGINT) AS mp
      FROM (SELECT order_id, count(DISTINCT seller_key) AS s, count(DISTINCT product_key) AS p FROM fact_sales GROUP BY 1))""")

SALES_BY_WEEKDAY_HOUR_SQL = with_star("""
SELECT CAST(dayofweek(order_purchase_timestamp) + 1 AS BIGINT) AS day_of_week,
       CAST(hour(order_purchase_timestamp) AS BIGINT) AS hour, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM valid_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2""")
