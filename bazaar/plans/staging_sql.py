"""The six staging relations as Spark SQL text over raw tables named as the exports.

Views defined from this text are re-analysed each time they are queried, so
they always read the raw tables as they are then. The definitions are the
same as the DataFrame versions in bazaar.plans.staging.
"""

from __future__ import annotations

from bazaar.functions.parse import PLAIN_DECIMAL, TIMESTAMP_TEXT
from bazaar.plans.staging import ORDER_TIMESTAMPS


def _ts(col: str) -> str:
    return f"CASE WHEN {col} RLIKE r'{TIMESTAMP_TEXT}' THEN try_cast({col} AS timestamp_ntz) END"


def _money(col: str) -> str:
    return f"CASE WHEN CAST({col} AS string) RLIKE r'{PLAIN_DECIMAL}' THEN try_cast(CAST({col} AS string) AS decimal(38,9)) END"


_TIMESTAMPS = ",\n  ".join(f"{_ts(c)} AS {c}" for c in ORDER_TIMESTAMPS)

STAGING_SQL: dict[str, str] = {
    "stg_orders": f"""
SELECT order_id, customer_id, lower(order_status) AS order_status,
  {_TIMESTAMPS},
  NOT (lower(order_status) IN ('canceled', 'unavailable')) AS is_valid_order
FROM order_header""",
    "stg_order_items": f"""
SELECT order_id, try_cast(order_item_id AS bigint) AS order_item_id, product_id, seller_id,
  {_money('price')} AS price, {_money('freight_value')} AS freight_value
FROM order_items""",
    "stg_customers": """
SELECT customer_id, customer_unique_id, customer_state, customer_city FROM order_customers""",
    "stg_products": """
SELECT p.product_id, coalesce(t.product_category_name_english, 'unknown') AS product_category
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name""",
    "stg_sellers": """
SELECT seller_id, seller_state, seller_city FROM sellers""",
    "stg_reviews": f"""
SELECT best.review_id AS review_id, order_id, best.review_score AS review_score,
  best.review_creation_date AS review_creation_date
FROM (
  SELECT order_id, max(named_struct(
      'k', named_struct('has_date', c IS NOT NULL, 'created', c, 'rid', review_id,
                        'has_score', s IS NOT NULL, 'score', s),
      'review_id', review_id, 'review_score', s, 'review_creation_date', c)) AS best
  FROM (SELECT order_id, review_id, try_cast(review_score AS bigint) AS s,
               {_ts('review_creation_date')} AS c FROM order_reviews) r
  GROUP BY order_id) b""",
}
