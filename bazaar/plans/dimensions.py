"""Dimensions of the star: date, customer (person), product, seller and order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_orders(stg_orders: DataFrame) -> DataFrame:
    """Orders whose validity is true (NULL validity is left out)."""
    return stg_orders.where(F.col("is_valid_order"))


def dim_date(stg_orders: DataFrame) -> DataFrame:
    """Gap-free daily calendar from the first to the last valid purchase date.

    The bounds come from one global aggregate (one row); the days are then
    generated by exploding a date sequence, so nothing is collected to the
    driver. No valid purchase gives an empty calendar.
    """
    dates = valid_orders(stg_orders).select(F.to_date("order_purchase_timestamp").alias("d"))
    return calendar(dates, "d")


def calendar(dates: DataFrame, column: str) -> DataFrame:
    """Every day from the smallest to the largest date in `column`, with calendar attributes."""
    bounds = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    days = bounds.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("date_key"))
    d = F.col("date_key")
    dow = F.dayofweek(d)
    return days.select(
        d,
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        dow.cast("bigint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def dim_customer(stg_customers: DataFrame) -> DataFrame:
    """One row per person with a representative (state, city) pair from one row.

    The smallest pair by state then city wins, pairs with a NULL field last,
    so state and city always come from the same row. A min over a struct is a
    partial aggregation: a person with very many rows is reduced map-side.
    """
    state, city = F.col("customer_state"), F.col("customer_city")
    pair = F.struct(
        (state.isNull() | city.isNull()).alias("has_null"),
        state.isNull().alias("state_null"),
        state.alias("state"),
        city.isNull().alias("city_null"),
        city.alias("city"),
    )
    best = stg_customers.groupBy("customer_unique_id").agg(F.min(pair).alias("p"))
    return best.select(
        "customer_unique_id",
        F.col("p.state").alias("customer_state"),
        F.col("p.city").alias("customer_city"),
    )


def dim_product(stg_products: DataFrame) -> DataFrame:
    """Product id and English category; every product, sold or not."""
    return stg_products.select("product_id", "product_category")


def dim_seller(stg_sellers: DataFrame) -> DataFrame:
    """Seller id, state and city; every seller, with sales or not."""
    return stg_sellers.select("seller_id", "seller_state", "seller_city")


def dim_order(stg_orders: DataFrame) -> DataFrame:
    """Valid orders with their cleaned status and purchase date."""
    return valid_orders(stg_orders).select(
        "order_id",
        "order_status",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
    )
