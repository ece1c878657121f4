"""Delivery: on-time rate and days by state and route, delay distribution,
the effect of delay on review scores, and order lifecycle lags.

On-time means delivered no later than the estimate, measured on delivered
orders. Per-order measures are first reduced to one row per person or per
(seller, person) so the dimension lookups join key-unique relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.dates import seconds_between, year_month
from bazaar.functions.rounding import half_up_mean, half_up_ratio
from bazaar.plans.dimensions import valid_orders
from bazaar.plans.rules import REALIZED_STATUS, is_realized
from bazaar.plans.star_sql import ratio_sql, with_star


def _delivered(fact_reviews: DataFrame) -> DataFrame:
    return fact_reviews.where(is_realized())


def _person_state(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select(F.col("customer_unique_id").alias("customer_key"), "customer_state")


def delivery_performance(fact_reviews: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """On-time rate and mean delivery days of delivered orders by customer state."""
    on_time = F.col("is_on_time")
    per_person = _delivered(fact_reviews).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(on_time).alias("measured"),
        F.count(F.when(on_time, F.lit(1))).alias("on_time"),
        F.sum("delivery_days").alias("days_sum"),
        F.count("delivery_days").alias("days_n"),
    )
    per_state = (
        per_person.join(_person_state(dim_customer), on="customer_key", how="left")
        .groupBy("customer_state")
        .agg(*[F.sum(c).alias(c) for c in ("rows", "measured", "on_time", "days_sum", "days_n")])
    )
    return per_state.select(
        "customer_state",
        F.col("rows").cast("bigint").alias("delivered_orders"),
        F.col("measured").cast("bigint").alias("measured_orders"),
        half_up_ratio(F.col("on_time"), F.col("measured")).alias("on_time_pct"),
        half_up_mean(F.col("days_sum"), F.col("days_n")).alias("avg_delivery_days"),
    )


def delivery_outcome(on_time: F.Column) -> F.Column:
    """'on_time', 'late' or 'unknown' from a nullable on-time flag."""
    return F.when(on_time, F.lit("on_time")).when(~on_time, F.lit("late")).otherwise(F.lit("unknown"))


def delivery_satisfaction(fact_reviews: DataFrame) -> DataFrame:
    """Review score of delivered orders by delivery outcome."""
    return (
        _delivered(fact_reviews)
        .groupBy(delivery_outcome(F.col("is_on_time")).alias("delivery_outcome"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.count("review_score").cast("bigint").alias("reviewed_orders"),
            F.sum("review_score").alias("s"),
        )
        .select(
            "delivery_outcome",
            "orders",
            "reviewed_orders",
            half_up_mean(F.col("s"), F.col("reviewed_orders")).alias("avg_review_score"),
        )
    )


def _delivered_with_delay(stg_orders: DataFrame) -> DataFrame:
    """Delivered orders, one per order_id, with delay = delivery date - estimated date."""
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    return (
        stg_orders.where((F.col("order_status") == F.lit(REALIZED_STATUS)) & delivered.isNotNull() & estimate.isNotNull())
        .select("order_id", F.datediff(F.to_date(delivered), F.to_date(estimate)).cast("bigint").alias("delay_days"))
        .distinct()
    )


def delivery_delay_histogram(stg_orders: DataFrame) -> DataFrame:
    """Delivered orders by calendar days between estimated and actual delivery."""
    return _delivered_with_delay(stg_orders).groupBy("delay_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders")
    )


# Delay buckets in days: (upper bound inclusive, label); larger delays are '15+'.
DELAY_BUCKETS = ((0, "early_or_on_day"), (3, "1-3"), (7, "4-7"), (14, "8-14"))
LATEST_DELAY_BUCKET = "15+"


def delay_bucket(delay: F.Column) -> F.Column:
    expr = None
    for bound, label in DELAY_BUCKETS:
        expr = F.when(delay <= bound, F.lit(label)) if expr is None else expr.when(delay <= bound, F.lit(label))
    return expr.otherwise(F.lit(LATEST_DELAY_BUCKET))


def review_by_delay(stg_orders: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Mean review score of delivered orders by how many days late or early they arrived."""
    scored = stg_reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    joined = _delivered_with_delay(stg_orders).join(scored, on="order_id")
    return (
        joined.groupBy(delay_bucket(F.col("delay_days")).alias("delay_bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("review_score").alias("s"))
        .select("delay_bucket", "orders", half_up_mean(F.col("s"), F.col("orders")).alias("avg_review_score"))
    )


def route_delivery(
    fact_sales: DataFrame, fact_reviews: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Delivery days and on-time rate by seller state to customer state route.

    A shipment is a distinct (order, seller, person) of delivered sales, with
    its order's delivery values. Shipments are summed per (seller, person) for
    the lookup of the buyer's state, and per (seller, buyer state) before that
    of the seller's, so a seller with very many buyers has few rows there.
    """
    shipments = realized_shipments(fact_sales)
    per_order = fact_reviews.select("order_id", "delivery_days", "is_on_time").distinct()
    on_time = F.col("is_on_time")
    per_pair = (
        shipments.join(per_order, on="order_id", how="left")
        .groupBy("seller_key", "customer_key")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.sum("delivery_days").alias("days_sum"),
            F.count("delivery_days").alias("days_n"),
            F.count(on_time).alias("measured"),
            F.count(F.when(on_time, F.lit(1))).alias("on_time"),
        )
    )
    sellers = dim_seller.select(F.col("seller_id").alias("seller_key"), "seller_state")
    sums = [F.sum(c).alias(c) for c in ("shipments", "days_sum", "days_n", "measured", "on_time")]
    routes = (
        per_pair.join(_person_state(dim_customer), on="customer_key", how="left")
        .groupBy("seller_key", "customer_state")
        .agg(*sums)
        .join(sellers, on="seller_key", how="left")
        .groupBy("seller_state", "customer_state")
        .agg(*sums)
    )
    return routes.select(
        "seller_state",
        "customer_state",
        F.col("shipments").cast("bigint").alias("shipments"),
        half_up_mean(F.col("days_sum"), F.col("days_n")).alias("avg_delivery_days"),
        half_up_ratio(F.col("on_time"), F.col("measured")).alias("on_time_pct"),
    )


def realized_shipments(fact_sales: DataFrame) -> DataFrame:
    """Distinct (order_id, seller_key, customer_key) of delivered sales."""
    return fact_sales.where(is_realized()).select("order_id", "seller_key", "customer_key").distinct()


def order_lifecycle_lags(stg_orders: DataFrame) -> DataFrame:
    """Mean approval hours, carrier hand-over days and transit days of valid orders per purchase month."""
    o = valid_orders(stg_orders).select(
        "order_id",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ).distinct()
    approval = seconds_between(F.col("order_approved_at"), F.col("order_purchase_timestamp"))
    carrier = seconds_between(F.col("order_delivered_carrier_date"), F.col("order_approved_at"))
    transit = seconds_between(F.col("order_delivered_customer_date"), F.col("order_delivered_carrier_date"))
    agg = o.groupBy(year_month("order_purchase_timestamp").alias("year_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum(approval).alias("a_s"),
        F.count(approval).alias("a_n"),
        F.sum(carrier).alias("c_s"),
        F.count(carrier).alias("c_n"),
        F.sum(transit).alias("t_s"),
        F.count(transit).alias("t_n"),
    )
    return agg.select(
        "year_month",
        "orders",
        half_up_ratio(F.col("a_s"), F.col("a_n") * 3600, factor=1).alias("avg_approval_hours"),
        half_up_ratio(F.col("c_s"), F.col("c_n") * 86400, factor=1).alias("avg_carrier_days"),
        half_up_ratio(F.col("t_s"), F.col("t_n") * 86400, factor=1).alias("avg_transit_days"),
    )


# DuckDB statements of the same results, for tests.

DELIVERY_PERFORMANCE_SQL = with_star(f"""
SELECT c.customer_state, CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(f.is_on_time) AS BIGINT) AS measured_orders,
       {ratio_sql('count(*) FILTER (WHERE f.is_on_time)', 'count(f.is_on_time)')} AS on_time_pct,
       {ratio_sql('sum(f.delivery_days)', 'count(f.delivery_days)', factor=1)} AS avg_delivery_days
FROM fact_reviews f LEFT JOIN dim_customer c ON c.customer_unique_id = f.customer_key
WHERE f.order_status = 'delivered' GROUP BY 1""")

DELIVERY_SATISFACTION_SQL = with_star(f"""
SELECT CASE WHEN is_on_time THEN 'on_time' WHEN NOT is_on_time THEN 'late' ELSE 'unknown' END AS delivery_outcome,
       CAST(count(*) AS BIGINT) AS orders, CAST(count(review_score) AS BIGINT) AS reviewed_orders,
       {ratio_sql('sum(review_score)', 'count(review_score)', factor=1)} AS avg_review_score
FROM fact_reviews WHERE order_status = 'delivered' GROUP BY 1""")

_DELIVERED_DELAY = """
delayed AS (SELECT DISTINCT order_id,
    CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS BIGINT) AS delay_days
  FROM stg_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL)"""

DELIVERY_DELAY_HISTOGRAM_SQL = with_star(
    extra=_DELIVERED_DELAY, select="SELECT delay_days, CAST(count(*) AS BIGINT) AS orders FROM delayed GROUP BY 1"
)

REVIEW_BY_DELAY_SQL = with_star(extra=_DELIVERED_DELAY, select=f"""
SELECT CASE WHEN delay_days <= 0 THEN 'early_or_on_day' WHEN delay_days <= 3 THEN '1-3' WHEN delay_days <= 7 THEN '4-7'
            WHEN delay_days <= 14 THEN '8-14' ELSE '15+' END AS delay_bucket,
       CAST(count(*) AS BIGINT) AS orders, {ratio_sql('sum(r.review_score)', 'count(*)', factor=1)} AS avg_review_score
FROM delayed d JOIN stg_reviews r ON r.order_id = d.order_id WHERE r.review_score IS NOT NULL GROUP BY 1""")

ROUTE_DELIVERY_SQL = with_star(f"""
SELECT s.seller_state, c.customer_state, CAST(count(*) AS BIGINT) AS shipments,
       {ratio_sql('sum(r.delivery_days)', 'count(r.delivery_days)', factor=1)} AS avg_delivery_days,
       {ratio_sql('count(*) FILTER (WHERE r.is_on_time)', 'count(r.is_on_time)')} AS on_time_pct
FROM (SELECT DISTINCT order_id, seller_key, customer_key FROM fact_sales WHERE order_status = 'delivered') sh
LEFT JOIN dim_seller s ON s.seller_id = sh.seller_key
LEFT JOIN dim_customer c ON c.customer_unique_id = sh.customer_key
LEFT JOIN (SELECT DISTINCT order_id, delivery_days, is_on_time FROM fact_reviews) r ON r.order_id = sh.order_id
GROUP BY 1, 2""")

ORDER_LIFECYCLE_LAGS_SQL = with_star(f"""
SELECT year_month, CAST(count(*) AS BIGINT) AS orders,
       {ratio_sql('sum(a)', 'count(a) * 3600', factor=1)} AS avg_approval_hours,
       {ratio_sql('sum(c)', 'count(c) * 86400', factor=1)} AS avg_carrier_days,
       {ratio_sql('sum(t)', 'count(t) * 86400', factor=1)} AS avg_transit_days
FROM (SELECT DISTINCT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
        epoch(order_approved_at) - epoch(order_purchase_timestamp) AS a,
        epoch(order_delivered_carrier_date) - epoch(order_approved_at) AS c,
        epoch(order_delivered_customer_date) - epoch(order_delivered_carrier_date) AS t
      FROM valid_orders)
GROUP BY 1""")


def review_score_trend(fact_reviews: DataFrame) -> DataFrame:
    """Mean review score of delivered orders per purchase month and delivery outcome.

    Separates the effect of late delivery on satisfaction from drifts over
    time: each month shows on-time, late and unknown deliveries side by side.
    """
    return (
        _delivered(fact_reviews)
        .groupBy(
            year_month("date_key").alias("year_month"),
            delivery_outcome(F.col("is_on_time")).alias("delivery_outcome"),
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.count("review_score").cast("bigint").alias("reviewed_orders"),
            F.sum("review_score").alias("s"),
        )
        .select(
            "year_month",
            "delivery_outcome",
            "orders",
            "reviewed_orders",
            half_up_mean(F.col("s"), F.col("reviewed_orders")).alias("avg_review_score"),
        )
    )


REVIEW_SCORE_TREND_SQL = with_star(f"""
SELECT strftime(date_key, '%Y-%m') AS year_month,
       CASE WHEN is_on_time THEN 'on_time' WHEN NOT is_on_time THEN 'late' ELSE 'unknown' END AS delivery_outcome,
       CAST(count(*) AS BIGINT) AS orders, CAST(count(review_score) AS BIGINT) AS reviewed_orders,
       {ratio_sql('sum(review_score)', 'count(review_score)', factor=1)} AS avg_review_score
FROM fact_reviews WHERE order_status = 'delivered' GROUP BY 1, 2""")


def late_delivery_by_route(
    fact_sales: DataFrame, fact_reviews: DataFrame, stg_orders: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Late share and mean delay of delivered shipments per seller-state to customer-state route and month.

    A shipment is a distinct (order, seller, person) of delivered sales with a
    purchase date; it is late when its order's is_on_time is false, and its
    delay is the order's delivery date minus its estimated date. Shipments
    are counted per (seller, person, month) for the lookup of the buyer's
    state, and per (seller, buyer state, month) before that of the seller's,
    so a seller with very many buyers has few rows there. Shows where delivery
    estimates are too tight.
    """
    shipments = (
        fact_sales.where(is_realized() & F.col("date_key").isNotNull())
        .select("order_id", "seller_key", "customer_key", year_month("date_key").alias("year_month"))
        .distinct()
    )
    on_time = fact_reviews.select("order_id", "is_on_time").distinct()
    delays = _delivered_with_delay(stg_orders)
    flag = F.col("is_on_time")
    per = (
        shipments.join(on_time, on="order_id", how="left")
        .join(delays, on="order_id", how="left")
        .groupBy("seller_key", "customer_key", "year_month")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count(flag).alias("measured"),
            F.count(F.when(~flag, F.lit(1))).alias("late"),
            F.sum("delay_days").alias("delay_sum"),
            F.count("delay_days").alias("delay_n"),
        )
    )
    sellers = dim_seller.select(F.col("seller_id").alias("seller_key"), "seller_state")
    sums = [F.sum(c).alias(c) for c in ("shipments", "measured", "late", "delay_sum", "delay_n")]
    routes = (
        per.join(_person_state(dim_customer), on="customer_key", how="left")
        .groupBy("seller_key", "customer_state", "year_month")
        .agg(*sums)
        .join(sellers, on="seller_key", how="left")
        .groupBy("seller_state", "customer_state", "year_month")
        .agg(*sums)
    )
    return routes.select(
        "seller_state",
        "customer_state",
        "year_month",
        F.col("shipments").cast("bigint").alias("shipments"),
        F.col("late").cast("bigint").alias("late_shipments"),
        half_up_ratio(F.col("late"), F.col("measured")).alias("late_pct"),
        half_up_mean(F.col("delay_sum"), F.col("delay_n")).alias("avg_delay_days"),
    )


LATE_DELIVERY_BY_ROUTE_SQL = with_star(extra=_DELIVERED_DELAY, select=f"""
SELECT s.seller_state, c.customer_state, sh.year_month, CAST(count(*) AS BIGINT) AS shipments,
       CAST(count(*) FILTER (WHERE NOT r.is_on_time) AS BIGINT) AS late_shipments,
       {ratio_sql('count(*) FILTER (WHERE NOT r.is_on_time)', 'count(r.is_on_time)')} AS late_pct,
       {ratio_sql('sum(d.delay_days)', 'count(d.delay_days)', factor=1)} AS avg_delay_days
FROM (SELECT DISTINCT order_id, seller_key, customer_key, strftime(date_key, '%Y-%m') AS year_month
      FROM fact_sales WHERE order_status = 'delivered' AND date_key IS NOT NULL) sh
LEFT JOIN (SELECT DISTINCT order_id, is_on_time FROM fact_reviews) r ON r.order_id = sh.order_id
LEFT JOIN delayed d ON d.order_id = sh.order_id
LEFT JOIN dim_seller s ON s.seller_id = sh.seller_key
LEFT JOIN dim_customer c ON c.customer_unique_id = sh.customer_key
GROUP BY 1, 2, 3""")
