"""Orders that are still under way, are late or were never fulfilled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.parse import parse_timestamp
from bazaar.functions.rounding import half_up_mean, round_money, zero_money
from bazaar.plans.dimensions import valid_orders
from bazaar.plans.rules import is_realized
from bazaar.plans.star_sql import money_out, ratio_sql, ts_sql, with_star

OPEN_COUNTS = ("open_orders", "awaiting_carrier", "overdue")


def _change(day: Column, **by: int) -> Column:
    return F.struct(day.alias("date_key"), *[F.lit(by.get(c, 0)).cast("bigint").alias(c) for c in OPEN_COUNTS])


def open_orders_by_day(stg_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders open at the end of every calendar day: all, awaiting the carrier, in transit and overdue.

    Each order becomes at most five changes of the counts, on the days when it
    is bought, handed over, overdue and delivered. Their running sum over the
    calendar gives the counts, so no order is joined to the days it spans.
    Delivered orders without a delivery time are left out.
    """
    days = {"bought": "purchase_timestamp", "handed": "delivered_carrier_date", "done": "delivered_customer_date", "due": "estimated_delivery_date"}
    orders = valid_orders(stg_orders).where(
        F.col("order_purchase_timestamp").isNotNull() & (~F.coalesce(is_realized(), F.lit(False)) | F.col("order_delivered_customer_date").isNotNull())
    )
    # Rows of one order are copies of each other.
    orders = orders.select("order_id", *[F.to_date(f"order_{c}").alias(n) for n, c in days.items()]).dropDuplicates(["order_id"])
    bought, handed, done, due = (F.col(c) for c in days)
    overdue = F.when(due.isNotNull(), F.greatest(bought, due))
    changes = F.array(
        _change(bought, open_orders=1, awaiting_carrier=1),
        # greatest and least pass over missing days; an order that never leaves has no such change.
        _change(F.when(F.coalesce(handed, done).isNotNull(), F.greatest(bought, F.least(handed, done))), awaiting_carrier=-1),
        _change(F.when(done.isNotNull(), F.greatest(bought, done)), open_orders=-1),
        _change(overdue, overdue=1),
        _change(F.when(done.isNotNull() & due.isNotNull(), F.greatest(overdue, done)), overdue=-1),
    )
    daily = orders.select(F.explode(changes).alias("c")).select("c.*").groupBy("date_key").agg(*[F.sum(c).alias(c) for c in OPEN_COUNTS])
    so_far = Window.orderBy("date_key")
    counts = dim_date.select("date_key").join(daily, on="date_key", how="left").select(
        "date_key", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in OPEN_COUNTS]
    )
    return counts.select("date_key", "open_orders", "awaiting_carrier", (F.col("open_orders") - F.col("awaiting_carrier")).alias("in_transit"), "overdue")


def canceled_by_month(stg_orders: DataFrame, stg_order_items: DataFrame, stg_customers: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Canceled and unavailable orders and the price of their items, by purchase month and buyer's state.

    Only the lost orders, a small part of all, are joined to items and
    buyers. Repeated rows count once. Month and state are null if unknown.
    """
    lost = stg_orders.where(~F.col("is_valid_order")).select(
        "order_id", "customer_id", "order_status", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("year_month")
    ).dropDuplicates(["order_id"])
    items = stg_order_items.join(lost.select("order_id"), on="order_id", how="left_semi").dropDuplicates(["order_id", "order_item_id"])
    value = items.groupBy("order_id").agg(F.sum("price").alias("value"))
    buyers = stg_customers.join(lost.select("customer_id"), on="customer_id", how="left_semi").select("customer_id", "customer_unique_id").distinct()
    states = buyers.join(dim_customer.select("customer_unique_id", "customer_state"), on="customer_unique_id").select("customer_id", "customer_state")
    return lost.join(value, on="order_id", how="left").join(states, on="customer_id", how="left").groupBy("year_month", "customer_state").agg(
        F.count_if(F.col("order_status") == "canceled").cast("bigint").alias("canceled_orders"),
        F.count_if(F.col("order_status") == "unavailable").cast("bigint").alias("unavailable_orders"),
        round_money(F.coalesce(F.sum("value"), zero_money())).alias("lost_value"),
    )


def late_delivery_causes(stg_orders: DataFrame, order_items: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Late deliveries by purchase month and cause, with mean days late and mean review score.

    The seller is the cause if the order reached the carrier after the latest
    shipping limit of its items, else the carrier; unknown if a time is missing.
    """
    done, due = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    late = stg_orders.where(is_realized() & (done > due)).select(
        "order_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("year_month"),
        F.col("order_delivered_carrier_date").alias("handed"), F.datediff(F.to_date(done), F.to_date(due)).alias("days"),
    ).dropDuplicates(["order_id"])
    limits = order_items.select("order_id", parse_timestamp("shipping_limit_date").alias("limit")).join(late.select("order_id"), on="order_id", how="left_semi")
    limits = limits.groupBy("order_id").agg(F.max("limit").alias("limit"))
    cause = F.when(F.col("handed") > F.col("limit"), "seller").when(F.col("handed") <= F.col("limit"), "carrier").otherwise("unknown")
    scored = late.join(limits, on="order_id", how="left").join(stg_reviews.select("order_id", "review_score"), on="order_id", how="left")
    return scored.groupBy("year_month", cause.alias("cause")).agg(
        F.count(F.lit(1)).cast("bigint").alias("late_orders"),
        half_up_mean(F.sum("days"), F.count("days")).alias("avg_days_late"),
        half_up_mean(F.sum("review_score"), F.count("review_score")).alias("avg_review_score"),
    )


# DuckDB statements of the same results, for tests.

OPEN_ORDERS_BY_DAY_SQL = with_star(
    """
SELECT date_key, count(bought) AS open_orders, count(bought) FILTER (WHERE handed IS NULL OR handed > date_key) AS awaiting_carrier,
  count(bought) FILTER (WHERE handed <= date_key) AS in_transit, count(bought) FILTER (WHERE due <= date_key) AS overdue
FROM dim_date LEFT JOIN spans ON bought <= date_key AND (done IS NULL OR done > date_key) GROUP BY 1""",
    """
spans AS (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_delivered_carrier_date AS DATE) AS handed,
    CAST(order_delivered_customer_date AS DATE) AS done, CAST(order_estimated_delivery_date AS DATE) AS due
  FROM valid_orders WHERE order_purchase_timestamp IS NOT NULL AND (order_status <> 'delivered' OR order_delivered_customer_date IS NOT NULL))""",
)

CANCELED_BY_MONTH_SQL = with_star(
    f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, customer_state,
  count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders, count(*) FILTER (WHERE order_status = 'unavailable') AS unavailable_orders,
  {money_out('coalesce(sum(value), 0)')} AS lost_value
FROM (SELECT DISTINCT * FROM stg_orders WHERE NOT is_valid_order)
LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM stg_customers) USING (customer_id)
LEFT JOIN dim_customer USING (customer_unique_id)
LEFT JOIN (SELECT order_id, sum(price) AS value FROM (SELECT DISTINCT order_id, order_item_id, price FROM stg_order_items) GROUP BY 1) USING (order_id)
GROUP BY 1, 2"""
)

LATE_DELIVERY_CAUSES_SQL = with_star(
    f"""
SELECT year_month, cause, count(*) AS late_orders, {ratio_sql('sum(days)', 'count(*)', 1)} AS avg_days_late,
  {ratio_sql('sum(review_score)', 'count(review_score)', 1)} AS avg_review_score
FROM (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
    CASE WHEN order_delivered_carrier_date > last THEN 'seller' WHEN order_delivered_carrier_date <= last THEN 'carrier' ELSE 'unknown' END AS cause,
    date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days, review_score
  FROM (SELECT DISTINCT * FROM stg_orders WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date)
  LEFT JOIN (SELECT order_id, max({ts_sql('shipping_limit_date')}) AS last FROM order_items GROUP BY 1) USING (order_id)
  LEFT JOIN stg_reviews USING (order_id))
GROUP BY 1, 2"""
)
