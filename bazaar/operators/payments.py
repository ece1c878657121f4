"""Payments: method mix, installments, vouchers and payment-to-item mismatches.

Payment value is never revenue; payments are never joined to items at row
level. Where items and payments meet (mismatch), both are first reduced to
one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import year_month
from bazaar.functions.parse import parse_money
from bazaar.functions.rounding import half_up_mean, half_up_ratio, round_money, zero_money
from bazaar.plans.star_sql import money_out, money_sql, ratio_sql, with_star


def distinct_payments(order_payments: DataFrame) -> DataFrame:
    """One row per (order_id, payment_sequential) with the parsed value."""
    return order_payments.dropDuplicates(["order_id", "payment_sequential"]).withColumn(
        "value", parse_money("payment_value")
    )


def payment_mix(order_payments: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Payments, orders and value per payment type for valid orders.

    A semi join keeps each payment once even if its order is duplicated; the
    order side is reduced to distinct ids first, so heavily copied orders are
    absorbed by partial aggregation before the join.
    """
    valid = dim_order.select("order_id").distinct()
    pays = order_payments.join(valid, on="order_id", how="left_semi").withColumn(
        "value", parse_money("payment_value")
    )
    per_type = pays.groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("value").alias("v"),
    )
    # A handful of payment types: their total comes from the grouped rows, not from another pass.
    total = F.sum("v").over(Window.partitionBy())
    return per_type.select(
        "payment_type",
        "payments",
        "orders",
        round_money(F.col("v")).alias("payment_value"),
        half_up_ratio(F.col("v"), total).alias("value_pct"),
    )


def installments_profile(order_payments: DataFrame) -> DataFrame:
    """Credit-card payments by number of installments, with count, mean and total value."""
    cards = distinct_payments(order_payments).where(F.col("payment_type") == F.lit("credit_card"))
    agg = cards.groupBy(F.col("payment_installments").cast("bigint").alias("payment_installments")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("value").alias("s"),
        F.count("value").alias("n"),
    )
    return agg.select(
        "payment_installments",
        "payments",
        half_up_mean(F.col("s"), F.col("n")).alias("avg_value"),
        round_money(F.col("s")).alias("total_value"),
    )


def voucher_usage(order_payments: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Per purchase month: valid orders, orders paid partly or fully by voucher, and voucher value."""
    orders = dim_order.select("order_id", "purchase_date").distinct()
    vouchers = (
        distinct_payments(order_payments)
        .where(F.col("payment_type") == F.lit("voucher"))
        .groupBy("order_id")
        .agg(F.sum("value").alias("vv"), F.lit(True).alias("has_voucher"))
    )
    joined = orders.join(vouchers, on="order_id", how="left")
    agg = joined.groupBy(year_month("purchase_date").alias("year_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count(F.when(F.col("has_voucher"), F.lit(1))).cast("bigint").alias("voucher_orders"),
        F.sum("vv").alias("vv"),
    )
    return agg.select(
        "year_month",
        "orders",
        "voucher_orders",
        round_money(F.coalesce(F.col("vv"), zero_money())).alias("voucher_value"),
        half_up_ratio(F.col("voucher_orders"), F.col("orders")).alias("voucher_pct"),
    )


def payment_item_mismatch(order_payments: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose payments do not add up to item price plus freight (both rounded to cents)."""
    pay = distinct_payments(order_payments).groupBy("order_id").agg(
        F.coalesce(F.sum("value"), zero_money()).alias("pay")
    )
    items = (
        order_items.dropDuplicates(["order_id", "order_item_id"])
        .select("order_id", parse_money("price").alias("p"), parse_money("freight_value").alias("f"))
        .groupBy("order_id")
        .agg((F.coalesce(F.sum("p"), zero_money()) + F.coalesce(F.sum("f"), zero_money())).alias("item"))
    )
    joined = pay.join(items, on="order_id").select(
        "order_id", F.round("pay", 2).alias("pay"), F.round("item", 2).alias("item")
    )
    return joined.where(F.col("pay") != F.col("item")).select(
        "order_id",
        F.col("pay").cast("double").alias("payment_total"),
        F.col("item").cast("double").alias("item_total"),
        (F.col("pay") - F.col("item")).cast("double").alias("difference"),
    )


# DuckDB statements of the same results, for tests.

_DISTINCT_PAYMENTS = f"""
pay AS (SELECT *, {money_sql('payment_value')} AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential) AS k FROM order_payments) WHERE k = 1)"""

PAYMENT_MIX_SQL = with_star(f"""
SELECT payment_type, CAST(payments AS BIGINT) AS payments, CAST(orders AS BIGINT) AS orders,
       {money_out('v')} AS payment_value, {ratio_sql('v', 'sum(v) OVER ()')} AS value_pct
FROM (SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
             sum({money_sql('payment_value')}) AS v
      FROM order_payments WHERE order_id IN (SELECT order_id FROM dim_order) GROUP BY 1)""")

INSTALLMENTS_PROFILE_SQL = with_star(extra=_DISTINCT_PAYMENTS, select=f"""
SELECT CAST(payment_installments AS BIGINT) AS payment_installments, CAST(count(*) AS BIGINT) AS payments,
       {ratio_sql('sum(value)', 'count(value)', factor=1)} AS avg_value, {money_out('sum(value)')} AS total_value
FROM pay WHERE payment_type = 'credit_card' GROUP BY 1""")

VOUCHER_USAGE_SQL = with_star(extra=_DISTINCT_PAYMENTS, select=f"""
SELECT strftime(o.purchase_date, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(v.order_id) AS BIGINT) AS voucher_orders, {money_out('coalesce(sum(v.vv), 0)')} AS voucher_value,
       {ratio_sql('count(v.order_id)', 'count(*)')} AS voucher_pct
FROM (SELECT DISTINCT order_id, purchase_date FROM dim_order) o
LEFT JOIN (SELECT order_id, sum(value) AS vv FROM pay WHERE payment_type = 'voucher' GROUP BY 1) v
  ON v.order_id = o.order_id
GROUP BY 1""")

PAYMENT_ITEM_MISMATCH_SQL = with_star(extra=_DISTINCT_PAYMENTS, select=f"""
SELECT p.order_id, CAST(p.t AS DOUBLE) AS payment_total, CAST(i.t AS DOUBLE) AS item_total,
       CAST(p.t - i.t AS DOUBLE) AS difference
FROM (SELECT order_id, round(coalesce(sum(value), 0), 2) AS t FROM pay GROUP BY 1) p
JOIN (SELECT order_id, round(coalesce(sum({money_sql('price')}), 0) + coalesce(sum({money_sql('freight_value')}), 0), 2) AS t
      FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id) AS k FROM order_items) WHERE k = 1
      GROUP BY 1) i ON i.order_id = p.order_id
WHERE p.t <> i.t""")
