"""Pairs of products within orders, an order with thousands of products included."""

from __future__ import annotations

from pyspark.sql import functions as F

from bazaar.operators.baskets import products_bought_together


def test_an_order_with_thousands_of_products_gives_every_pair(spark):
    n = 3000
    large = spark.range(n).select(F.lit("large").alias("order_id"), F.format_string("p%05d", "id").alias("product_key"))
    small = spark.createDataFrame([("x", "p00001"), ("x", "p00000"), ("x", "p00000"), ("y", "p00001"), ("z", None)], "order_id string, product_key string")
    got = products_bought_together(large.union(large.limit(50)).union(small))
    held = got.groupBy((F.col("orders") == 2).alias("both")).agg(F.count("*").alias("n"), F.count_distinct("product_a", "product_b").alias("pairs"), F.count_if(F.col("product_a") >= F.col("product_b")).alias("wrong"))
    assert {tuple(r) for r in held.collect()} == {(False, n * (n - 1) // 2 - 1, n * (n - 1) // 2 - 1, 0), (True, 1, 1, 0)}
    # Four orders; p00000 stands in two of them, p00001 in three.
    pair = got.where("orders = 2").first()
    assert (pair["product_a"], pair["product_b"], pair["lift"]) == ("p00000", "p00001", 2 * 4 / (2 * 3))
