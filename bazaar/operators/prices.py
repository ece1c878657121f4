"""Price changes of offers and the sales around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.plans.star_sql import with_star


def price_changes(fact_sales: DataFrame, days: int = 28) -> DataFrame:
    """Each price change of an offer with the items sold in the `days` days before it and from it on.

    An offer is a product of one seller; its price on a day is the lowest paid.
    A day is compared with the offer's latest earlier day that has a price.
    Sales are first reduced to one row for each offer and day, so an offer
    with very many sales has no more rows than the calendar has days.
    """
    sales = fact_sales.where(F.col("date_key").isNotNull()).dropDuplicates(["order_id", "order_item_id"])
    daily = sales.groupBy("product_key", "seller_key", "date_key").agg(F.min("price").alias("price"), F.count(F.lit(1)).alias("items"))
    offer = Window.partitionBy("product_key", "seller_key").orderBy(F.unix_date("date_key"))
    seen = daily.select(
        "*",
        F.last("price", ignorenulls=True).over(offer.rowsBetween(Window.unboundedPreceding, -1)).alias("old"),
        F.sum("items").over(offer.rangeBetween(-days, -1)).alias("before"),
        F.sum("items").over(offer.rangeBetween(0, days - 1)).alias("after"),
    )
    return seen.where(F.col("price") != F.col("old")).select(
        "product_key", "seller_key", "date_key", F.col("old").cast("double").alias("old_price"), F.col("price").cast("double").alias("new_price"),
        F.coalesce("before", F.lit(0)).cast("bigint").alias("items_before"), F.col("after").cast("bigint").alias("items_after"),
    )


# DuckDB statement of the same result, for tests.

PRICE_CHANGES_SQL = with_star(
    """
SELECT product_key, seller_key, date_key, CAST(old AS DOUBLE) AS old_price, CAST(price AS DOUBLE) AS new_price,
  (SELECT count(*) FROM sold s WHERE s.product_key = c.product_key AND s.seller_key = c.seller_key AND s.date_key BETWEEN c.date_key - 28 AND c.date_key - 1) AS items_before,
  (SELECT count(*) FROM sold s WHERE s.product_key = c.product_key AND s.seller_key = c.seller_key AND s.date_key BETWEEN c.date_key AND c.date_key + 27) AS items_after
FROM (SELECT *, lag(price) OVER (PARTITION BY product_key, seller_key ORDER BY date_key) AS old
      FROM (SELECT product_key, seller_key, date_key, min(price) AS price FROM sold WHERE price IS NOT NULL GROUP BY 1, 2, 3)) c
WHERE price <> old""",
    """
sold AS (SELECT DISTINCT order_id, order_item_id, product_key, seller_key, date_key, price FROM fact_sales WHERE date_key IS NOT NULL)""",
)
