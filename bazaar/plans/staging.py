"""Staging: typed, cleaned projections of the raw tables.

Staging never drops a row (except stg_reviews, which keeps one review per
order) and never fails on bad text: unparseable values become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.parse import MONEY, parse_money, parse_timestamp
from bazaar.plans.rules import INVALID_STATUSES, UNKNOWN_CATEGORY

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def stg_orders(order_header: DataFrame) -> DataFrame:
    """Lower-case the status, parse the five timestamps and flag valid orders.

    The status is not trimmed, so 'delivered ' keeps its space and stays valid
    but not realized. is_valid_order is NULL for a NULL status.
    """
    status = F.lower(F.col("order_status"))
    return order_header.select(
        F.col("order_id"),
        F.col("customer_id"),
        status.alias("order_status"),
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
        (~status.isin(*INVALID_STATUSES)).alias("is_valid_order"),
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    """Keep the ids, type the item number and parse price and freight exactly."""
    return order_items.select(
        F.col("order_id"),
        F.col("order_item_id").try_cast("bigint").alias("order_item_id"),
        F.col("product_id"),
        F.col("seller_id"),
        parse_money("price").cast(MONEY).alias("price"),
        parse_money("freight_value").cast(MONEY).alias("freight_value"),
    )


def stg_customers(order_customers: DataFrame) -> DataFrame:
    """Per-order buyer id, person id, state and city exactly as exported."""
    return order_customers.select("customer_id", "customer_unique_id", "customer_state", "customer_city")


def stg_products(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Translate each product's category to English; a miss becomes 'unknown'.

    The translation table is a fixed list of categories; the planner
    broadcasts it by its measured size, so the product side is never shuffled
    for this lookup.
    """
    translation = category_translation.select("product_category_name", "product_category_name_english")
    return products.select("product_id", "product_category_name").join(
        translation, on="product_category_name", how="left"
    ).select(
        "product_id",
        F.coalesce(F.col("product_category_name_english"), F.lit(UNKNOWN_CATEGORY)).alias("product_category"),
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Seller id, state and city exactly as exported."""
    return sellers.select("seller_id", "seller_state", "seller_city")


def review_rank_key(created: str = "review_creation_date", review_id: str = "review_id", score: str = "review_score"):
    """Ordering of the reviews of one order: the largest key is the kept review.

    Later creation date first with NULL dates after all dates, then the larger
    review_id, then the larger score with NULL last.
    """
    return F.struct(
        F.col(created).isNotNull().alias("has_date"),
        F.col(created).alias("created"),
        F.col(review_id).alias("rid"),
        F.col(score).isNotNull().alias("has_score"),
        F.col(score).alias("score"),
    )


def typed_reviews(order_reviews: DataFrame) -> DataFrame:
    """Reviews with a typed score and a parsed creation date."""
    return order_reviews.select(
        F.col("review_id"),
        F.col("order_id"),
        F.col("review_score").try_cast("bigint").alias("review_score"),
        parse_timestamp("review_creation_date").alias("review_creation_date"),
    )


def stg_reviews(order_reviews: DataFrame) -> DataFrame:
    """Keep each order's most recent review.

    A max over an ordering struct per order: the aggregation is partial, so an
    order with very many reviews is reduced on the map side before the shuffle
    instead of landing whole in one task.
    """
    typed = typed_reviews(order_reviews)
    best = typed.groupBy("order_id").agg(F.max(review_rank_key()).alias("best"))
    return best.select(
        F.col("best.rid").alias("review_id"),
        F.col("order_id"),
        F.col("best.score").alias("review_score"),
        F.col("best.created").alias("review_creation_date"),
    )
