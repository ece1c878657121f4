"""Realized sales mix by category, state, month and price band, and top lists.

Fact rows are first aggregated to the grain of the dimension they are looked
up in (per product, per person, per seller). The partial aggregation absorbs
hot keys (one seller or product can hold a large share of items) before any
shuffle, and the dimension join then runs between two key-unique relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import year_month
from bazaar.functions.rounding import half_up_ratio, round_money, zero_money
from bazaar.plans.rules import is_realized
from bazaar.plans.star_sql import money_out, ratio_sql, with_star


def realized(fact_sales: DataFrame) -> DataFrame:
    """Fact rows of delivered orders only."""
    return fact_sales.where(is_realized())


def _with_total_share(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add `name` = 100 * value / total of value, for results of few rows (a window adds them up in one task)."""
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(name, half_up_ratio(F.col(value), total))


def category_mix(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Delivered items and revenue per English category, keeping 'unknown'.

    Items naming a product missing from dim_product form a NULL category.
    """
    per_product = realized(fact_sales).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue")
    )
    products = dim_product.select(F.col("product_id").alias("product_key"), "product_category")
    per_cat = (
        per_product.join(products, on="product_key", how="left")
        .groupBy("product_category")
        .agg(F.sum("items").cast("bigint").alias("items"), F.sum("revenue").alias("revenue"))
    )
    return _with_total_share(per_cat, "revenue", "revenue_pct").select(
        "product_category", "items", round_money(F.col("revenue")).alias("revenue"), "revenue_pct"
    )


def _person_state(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select(F.col("customer_unique_id").alias("customer_key"), "customer_state")


def state_mix(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivered orders, people and revenue by each person's representative state.

    A person belongs to exactly one state in dim_customer, and an order to one
    person, so per-person order counts add up to per-state distinct counts.
    """
    per_person = realized(fact_sales).groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("price").alias("revenue")
    )
    per_state = (
        per_person.join(_person_state(dim_customer), on="customer_key", how="left")
        .groupBy("customer_state")
        .agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return _with_total_share(per_state, "revenue", "revenue_pct").select(
        "customer_state", "orders", "customers", round_money(F.col("revenue")).alias("revenue"), "revenue_pct"
    )


def category_by_month(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Delivered items and revenue per (purchase month, English category)."""
    per = realized(fact_sales).groupBy(year_month("date_key").alias("year_month"), "product_key").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue")
    )
    products = dim_product.select(F.col("product_id").alias("product_key"), "product_category")
    return (
        per.join(products, on="product_key", how="left")
        .groupBy("year_month", "product_category")
        .agg(F.sum("items").cast("bigint").alias("items"), round_money(F.sum("revenue")).alias("revenue"))
    )


def state_by_month(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivered orders, people and revenue per (purchase month, customer state)."""
    per = realized(fact_sales).groupBy(year_month("date_key").alias("year_month"), "customer_key").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("price").alias("revenue")
    )
    return (
        per.join(_person_state(dim_customer), on="customer_key", how="left")
        .groupBy("year_month", "customer_state")
        .agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            round_money(F.sum("revenue")).alias("revenue"),
        )
    )


# Upper bounds (exclusive) of the item price bands, with their labels.
PRICE_BANDS = ((50, "0-50"), (100, "50-100"), (200, "100-200"), (500, "200-500"), (1000, "500-1000"))
TOP_PRICE_BAND = "1000+"


def price_band(price: F.Column) -> F.Column:
    """Label of the price band of an item price; NULL for a NULL price."""
    expr = None
    for bound, label in PRICE_BANDS:
        cond = price < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(price.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(TOP_PRICE_BAND)))


def price_band_mix(fact_sales: DataFrame) -> DataFrame:
    """Delivered items and revenue by item price band."""
    return (
        realized(fact_sales)
        .groupBy(price_band(F.col("price")).alias("price_band"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("items"), round_money(F.sum("price")).alias("revenue"))
    )


def top_products_by_revenue(fact_sales: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest realized revenue, ties by product id.

    orderBy + limit plans as a per-partition top-n merged once, so only n rows
    per partition ever move; the category lookup then joins n rows.
    """
    per_product = realized(fact_sales).groupBy("product_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.coalesce(F.sum("price"), zero_money()).alias("revenue"),
    )
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_key").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_key").asc())).cast("bigint")
    )
    products = dim_product.select(F.col("product_id").alias("product_key"), "product_category")
    return ranked.join(products, on="product_key", how="left").select(
        "rank", "product_key", "product_category", "items", round_money(F.col("revenue")).alias("revenue")
    )


def top_sellers_by_state(fact_sales: DataFrame, dim_seller: DataFrame, n: int = 3) -> DataFrame:
    """The n sellers with the highest realized revenue within each seller state.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so a state holding most sellers sends only n rows per partition.
    """
    per_seller = realized(fact_sales).groupBy("seller_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.coalesce(F.sum("price"), zero_money()).alias("revenue"),
    )
    sellers = dim_seller.select(F.col("seller_id").alias("seller_key"), "seller_state")
    w = Window.partitionBy("seller_state").orderBy(F.col("revenue").desc(), F.col("seller_key").asc())
    ranked = per_seller.join(sellers, on="seller_key", how="left").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "seller_state",
        F.col("rank").cast("bigint").alias("rank"),
        "seller_key",
        "items",
        round_money(F.col("revenue")).alias("revenue"),
    )


def freight_ratio_by_state(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Freight as a share of item price for valid orders, by customer state.

    Freight is never revenue; this only measures how heavy shipping is.
    """
    priced = fact_sales.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    per_person = priced.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("p"), F.sum("freight_value").alias("f")
    )
    per_state = (
        per_person.join(_person_state(dim_customer), on="customer_key", how="left")
        .groupBy("customer_state")
        .agg(F.sum("items").cast("bigint").alias("items"), F.sum("p").alias("p"), F.sum("f").alias("f"))
    )
    return per_state.select(
        "customer_state",
        "items",
        round_money(F.col("p")).alias("price_total"),
        round_money(F.col("f")).alias("freight_total"),
        half_up_ratio(F.col("f"), F.col("p")).alias("freight_ratio_pct"),
    )


def same_state_share(fact_sales: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Share of delivered items shipped by a seller in the buyer's own state, by customer state.

    Items are counted per (seller, person) for the lookup of the buyer's
    state, and per (seller, buyer state) before that of the seller's.
    """
    per_pair = realized(fact_sales).groupBy("seller_key", "customer_key").agg(F.count(F.lit(1)).alias("n"))
    sellers = dim_seller.select(F.col("seller_id").alias("seller_key"), "seller_state")
    people = _person_state(dim_customer).where(F.col("customer_state").isNotNull())
    per_state = per_pair.join(people, on="customer_key").groupBy("seller_key", "customer_state").agg(F.sum("n").alias("n"))
    joined = per_state.join(sellers, on="seller_key")
    same = F.when(F.col("seller_state") == F.col("customer_state"), F.col("n")).otherwise(F.lit(0))
    agg = joined.groupBy("customer_state").agg(
        F.sum("n").cast("bigint").alias("items"), F.sum(same).cast("bigint").alias("same_state_items")
    )
    return agg.select(
        "customer_state",
        "items",
        "same_state_items",
        half_up_ratio(F.col("same_state_items"), F.col("items")).alias("same_state_pct"),
    )


# DuckDB statements of the same results, for tests.

CATEGORY_MIX_SQL = with_star(f"""
SELECT product_category, CAST(items AS BIGINT) AS items, {money_out('rev')} AS revenue,
       {ratio_sql('rev', 'sum(rev) OVER ()')} AS revenue_pct
FROM (SELECT p.product_category, count(*) AS items, sum(f.price) AS rev
      FROM fact_sales f LEFT JOIN dim_product p ON p.product_id = f.product_key
      WHERE f.order_status = 'delivered' GROUP BY 1)""")

STATE_MIX_SQL = with_star(f"""
SELECT customer_state, CAST(orders AS BIGINT) AS orders, CAST(customers AS BIGINT) AS customers,
       {money_out('rev')} AS revenue, {ratio_sql('rev', 'sum(rev) OVER ()')} AS revenue_pct
FROM (SELECT c.customer_state, count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_key) AS customers,
             sum(f.price) AS rev
      FROM fact_sales f LEFT JOIN dim_customer c ON c.customer_unique_id = f.customer_key
      WHERE f.order_status = 'delivered' GROUP BY 1)""")

CATEGORY_BY_MONTH_SQL = with_star(f"""
SELECT strftime(f.date_key, '%Y-%m') AS year_month, p.product_category, CAST(count(*) AS BIGINT) AS items,
       {money_out('sum(f.price)')} AS revenue
FROM fact_sales f LEFT JOIN dim_product p ON p.product_id = f.product_key
WHERE f.order_status = 'delivered' GROUP BY 1, 2""")

STATE_BY_MONTH_SQL = with_star(f"""
SELECT strftime(f.date_key, '%Y-%m') AS year_month, c.customer_state,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders, CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers,
       {money_out('sum(f.price)')} AS revenue
FROM fact_sales f LEFT JOIN dim_customer c ON c.customer_unique_id = f.customer_key
WHERE f.order_status = 'delivered' GROUP BY 1, 2""")

PRICE_BAND_MIX_SQL = with_star(f"""
SELECT CASE WHEN price IS NULL THEN NULL WHEN price < 50 THEN '0-50' WHEN price < 100 THEN '50-100'
            WHEN price < 200 THEN '100-200' WHEN price < 500 THEN '200-500' WHEN price < 1000 THEN '500-1000'
            ELSE '1000+' END AS price_band,
       CAST(count(*) AS BIGINT) AS items, {money_out('sum(price)')} AS revenue
FROM fact_sales WHERE order_status = 'delivered' GROUP BY 1""")

TOP_PRODUCTS_BY_REVENUE_SQL = with_star(f"""
SELECT CAST(rank AS BIGINT) AS rank, t.product_key, p.product_category, CAST(items AS BIGINT) AS items,
       {money_out('rev')} AS revenue
FROM (SELECT product_key, count(*) AS items, coalesce(sum(price), 0) AS rev,
             row_number() OVER (ORDER BY coalesce(sum(price), 0) DESC, product_key) AS rank
      FROM fact_sales WHERE order_status = 'delivered' GROUP BY product_key) t
LEFT JOIN dim_product p ON p.product_id = t.product_key WHERE rank <= 10""")

TOP_SELLERS_BY_STATE_SQL = with_star(f"""
SELECT seller_state, CAST(rank AS BIGINT) AS rank, seller_key, CAST(items AS BIGINT) AS items,
       {money_out('rev')} AS revenue
FROM (SELECT s.seller_state, t.seller_key, t.items, t.rev,
             row_number() OVER (PARTITION BY s.seller_state ORDER BY t.rev DESC, t.seller_key) AS rank
      FROM (SELECT seller_key, count(*) AS items, coalesce(sum(price), 0) AS rev
            FROM fact_sales WHERE order_status = 'delivered' GROUP BY seller_key) t
      LEFT JOIN dim_seller s ON s.seller_id = t.seller_key)
WHERE rank <= 3""")

FREIGHT_RATIO_BY_STATE_SQL = with_star(f"""
SELECT c.customer_state, CAST(count(*) AS BIGINT) AS items, {money_out('sum(f.price)')} AS price_total,
       {money_out('sum(f.freight_value)')} AS freight_total,
       {ratio_sql('sum(f.freight_value)', 'sum(f.price)')} AS freight_ratio_pct
FROM fact_sales f LEFT JOIN dim_customer c ON c.customer_unique_id = f.customer_key
WHERE f.price IS NOT NULL AND f.freight_value IS NOT NULL GROUP BY 1""")

SAME_STATE_SHARE_SQL = with_star(f"""
SELECT customer_state, CAST(items AS BIGINT) AS items, CAST(same AS BIGINT) AS same_state_items,
       {ratio_sql('same', 'items')} AS same_state_pct
FROM (SELECT c.customer_state, count(*) AS items, count(*) FILTER (WHERE s.seller_state = c.customer_state) AS same
      FROM fact_sales f JOIN dim_seller s ON s.seller_id = f.seller_key
      JOIN dim_customer c ON c.customer_unique_id = f.customer_key
      WHERE f.order_status = 'delivered' AND c.customer_state IS NOT NULL GROUP BY 1)""")
