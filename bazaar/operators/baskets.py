"""Products bought together: pair counts over orders and their lift over chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.plans.star_sql import with_star
from bazaar.session import cut_lineage

# Products of one order that meet in one group; larger orders are split into several.
GROUP = 128


def pairs_within_orders(held: DataFrame) -> DataFrame:
    """All pairs of different products of each order: order_id, product_a, product_b, a before b.

    `held` has each (order_id, product_key) once. An order's products are dealt
    into parts of about GROUP, and every two parts meet in a group of their
    own, so an order with thousands of products is spread over many tasks.
    Orders with one product are left out before anything is joined.
    """
    parts = F.ceil(F.col("products") / F.lit(GROUP))
    baskets = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where("products > 1").select("order_id", parts.alias("parts"))
    dealt = held.join(baskets, on="order_id").select("order_id", "product_key", "parts", F.pmod(F.xxhash64("product_key"), F.col("parts")).alias("own"))
    left = dealt.select("order_id", F.col("product_key").alias("a"), F.col("own").alias("i"), F.explode(F.sequence("own", F.col("parts") - 1)).alias("j"))
    right = dealt.select("order_id", F.col("product_key").alias("b"), F.explode(F.sequence(F.lit(0).cast("bigint"), "own")).alias("i"), F.col("own").alias("j"))
    met = left.join(right, on=["order_id", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("a") < F.col("b")))
    return met.select("order_id", F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))


def products_bought_together(fact_sales: DataFrame) -> DataFrame:
    """Every pair of products that share a valid order, with the number of such orders and the lift.

    lift is how many times more often the two meet than if orders held
    products independently: orders * all orders / (orders with a * orders with b).
    Quantities and repeated rows don't matter.
    """
    # Baskets feed the pairs and three counts; store them so the fact is joined once.
    held = cut_lineage(fact_sales.select("order_id", "product_key").distinct())
    known = held.where(F.col("product_key").isNotNull())
    pairs = pairs_within_orders(known).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    of_product = known.groupBy("product_key").agg(F.count(F.lit(1)).alias("n"))
    with_a = of_product.select(F.col("product_key").alias("product_a"), F.col("n").cast("double").alias("with_a"))
    with_b = of_product.select(F.col("product_key").alias("product_b"), F.col("n").cast("double").alias("with_b"))
    every = held.agg(F.count_distinct("order_id").alias("all_orders"))
    lift = F.col("orders") * F.col("all_orders") / (F.col("with_a") * F.col("with_b"))
    return pairs.join(with_a, on="product_a").join(with_b, on="product_b").crossJoin(every).select("product_a", "product_b", "orders", lift.alias("lift"))


# DuckDB statement of the same result, for tests.

PRODUCTS_BOUGHT_TOGETHER_SQL = with_star(
    """
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_key < b.product_key
JOIN sold x ON x.product_key = a.product_key JOIN sold y ON y.product_key = b.product_key GROUP BY 1, 2""",
    """
held AS (SELECT DISTINCT order_id, product_key FROM fact_sales),
sold AS (SELECT product_key, count(*) AS n FROM held GROUP BY 1)""",
)
