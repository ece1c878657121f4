"""DuckDB SQL stating what jobs return, keyed by job name; used to test the Spark jobs.

Each statement reads the raw tables registered in DuckDB as views under their
own names. Jobs whose result is approximate, learned or written elsewhere
have no entry.
"""

from __future__ import annotations

from bazaar.operators import (
    backlog,
    baskets,
    checks,
    customers,
    delivery,
    geo,
    mix,
    orders,
    payments,
    prices,
    quality,
    revenue,
    reviews,
    sellers,
)

_RELATIONS = (
    "stg_orders",
    "stg_order_items",
    "stg_customers",
    "stg_products",
    "stg_sellers",
    "stg_reviews",
    "dim_date",
    "dim_customer",
    "dim_product",
    "dim_seller",
    "dim_order",
    "fact_sales",
    "fact_reviews",
)
