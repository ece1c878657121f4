"""Every job returns a stable schema: these column names and types, in this order."""

from __future__ import annotations

import pytest

from bazaar import jobs

SCHEMAS = {
    "seller_review_trend": "seller_key string, year_month string, orders bigint, reviewed_orders bigint, avg_review_score double",
    "seller_handling_time": "seller_key string, year_month string, orders bigint, avg_handling_hours double, median_handling_hours double",
    "stg_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, is_valid_order boolean",
    "stg_order_items": "order_id string, order_item_id bigint, product_id string, seller_id string, price decimal(38,9), freight_value decimal(38,9)",
    "stg_customers": "customer_id string, customer_unique_id string, customer_state string, customer_city string",
    "stg_products": "product_id string, product_category string",
    "stg_sellers": "seller_id string, seller_state string, seller_city string",
    "stg_reviews": "review_id string, order_id string, review_score bigint, review_creation_date timestamp_ntz",
    "dim_date": "date_key date, year bigint, quarter bigint, month bigint, month_name string, year_month string, day bigint, day_of_week bigint, day_name string, is_weekend boolean",
    "dim_customer": "customer_unique_id string, customer_state string, customer_city string",
    "dim_product": "product_id string, product_category string",
    "dim_seller": "seller_id string, seller_state string, seller_city string",
    "dim_order": "order_id string, order_status string, purchase_date date",
    "fact_sales": "order_id string, order_item_id bigint, date_key date, customer_key string, product_key string, seller_key string, order_status string, price decimal(38,9), freight_value decimal(38,9)",
    "fact_reviews": "order_id string, date_key date, customer_key string, order_status string, review_score bigint, delivery_days bigint, is_on_time boolean",
    "check_excluded_orders": "excluded_orders bigint, total_orders bigint, excluded_pct double",
    "check_fanout": "fact_sales_rows bigint, expected_item_rows bigint",
    "check_revenue_reconciliation": "fact_revenue_all_valid double, raw_revenue_valid double",
    "check_revenue_split": "revenue_delivered double, revenue_in_progress double",
    "check_category_coverage": "unknown_products bigint, total_products bigint, unknown_pct double",
    "check_review_dedupe": "max_reviews_per_order bigint",
    "check_delivery_coverage": "delivered_with_date bigint, valid_orders bigint, delivered_pct double",
    "headline_kpis": "revenue_realized_brl double, orders bigint, customers bigint, avg_review_score double",
    "revenue_by_day": "date_key date, revenue_delivered double, revenue_in_progress double, orders bigint",
    "revenue_by_month": "year_month string, revenue_delivered double, revenue_in_progress double, freight double",
    "revenue_yoy": "year bigint, from_mmdd bigint, to_mmdd bigint, revenue double, prior_revenue double, yoy_pct double",
    "revenue_mom_growth": "year_month string, revenue double, prior_revenue double, mom_pct double",
    "revenue_ytd_cumulative": "year_month string, revenue_month double, revenue_ytd double",
    "rolling_28d_revenue": "date_key date, revenue_day double, revenue_28d double",
    "category_mix": "product_category string, items bigint, revenue double, revenue_pct double",
    "state_mix": "customer_state string, orders bigint, customers bigint, revenue double, revenue_pct double",
    "category_by_month": "year_month string, product_category string, items bigint, revenue double",
    "state_by_month": "year_month string, customer_state string, orders bigint, customers bigint, revenue double",
    "price_band_mix": "price_band string, items bigint, revenue double",
    "top_products_by_revenue": "rank bigint, product_key string, product_category string, items bigint, revenue double",
    "top_sellers_by_state": "seller_state string, rank bigint, seller_key string, items bigint, revenue double",
    "repeat_rate": "customers bigint, repeat_customers bigint, repeat_pct double",
    "new_vs_returning": "year_month string, new_orders bigint, returning_orders bigint, returning_customers bigint",
    "cohort_retention": "cohort string, month_offset bigint, cohort_size bigint, active_customers bigint, retention_pct double",
    "customer_lifetime": "customer_key string, orders bigint, items bigint, revenue_delivered double, first_purchase date, last_purchase date",
    "customer_rfm": "customer_key string, recency_days bigint, frequency bigint, monetary double, r_score bigint, f_score bigint, m_score bigint",
    "days_between_orders": "repeat_customers bigint, gaps bigint, avg_gap_days double, median_gap_days double",
    "basket_size": "items bigint, orders bigint, orders_pct double",
    "multi_seller_orders": "orders bigint, multi_seller_orders bigint, multi_product_orders bigint, multi_seller_pct double",
    "sales_by_weekday_hour": "day_of_week bigint, hour bigint, orders bigint",
    "seller_scorecard": "seller_key string, orders bigint, items bigint, revenue_delivered double, freight double, on_time_pct double, avg_review_score double",
    "seller_activity_months": "seller_key string, first_month string, last_month string, active_months bigint",
    "seller_concentration": "year_month string, sellers bigint, revenue double, top1_pct double, top10_pct double, top100_pct double",
    "delivery_performance": "customer_state string, delivered_orders bigint, measured_orders bigint, on_time_pct double, avg_delivery_days double",
    "delivery_satisfaction": "delivery_outcome string, orders bigint, reviewed_orders bigint, avg_review_score double",
    "review_score_trend": "year_month string, delivery_outcome string, orders bigint, reviewed_orders bigint, avg_review_score double",
    "delivery_delay_histogram": "delay_days bigint, orders bigint",
    "review_by_delay": "delay_bucket string, orders bigint, avg_review_score double",
    "route_delivery": "seller_state string, customer_state string, shipments bigint, avg_delivery_days double, on_time_pct double",
    "late_delivery_by_route": "seller_state string, customer_state string, year_month string, shipments bigint, late_shipments bigint, late_pct double, avg_delay_days double",
    "order_lifecycle_lags": "year_month string, orders bigint, avg_approval_hours double, avg_carrier_days double, avg_transit_days double",
    "freight_ratio_by_state": "customer_state string, items bigint, price_total double, freight_total double, freight_ratio_pct double",
    "same_state_share": "customer_state string, items bigint, same_state_items bigint, same_state_pct double",
    "seller_distance": "customer_state string, items bigint, avg_distance_km double",
    "review_response_time": "review_score bigint, reviews bigint, avg_response_hours double, max_response_hours double",
    "review_comment_rate": "review_score bigint, reviews bigint, with_comment bigint, comment_pct double, avg_comment_chars double",
    "review_score_by_category": "product_category string, orders bigint, reviewed_orders bigint, avg_review_score double",
    "payment_mix": "payment_type string, payments bigint, orders bigint, payment_value double, value_pct double",
    "installments_profile": "payment_installments bigint, payments bigint, avg_value double, total_value double",
    "voucher_usage": "year_month string, orders bigint, voucher_orders bigint, voucher_value double, voucher_pct double",
    "payment_item_mismatch": "order_id string, payment_total double, item_total double, difference double",
    "zip_centroids": "zip_prefix string, points bigint, lat double, lng double",
    "geolocation_outliers": "zip_prefix string, lat double, lng double, state string",
    "raw_profile": "table_name string, column_name string, rows bigint, nulls bigint, empty bigint, unparseable bigint, distinct_values bigint",
    "duplicate_raw_rows": "table_name string, rows bigint, distinct_rows bigint, duplicate_rows bigint, distinct_keys bigint, repeated_keys bigint",
    "status_profile": "order_status string, normalized_status string, is_valid_order boolean, rows bigint",
    "city_spelling_variants": "customer_state string, city_normalized string, rows bigint, variants bigint",
    "customer_multi_state": "customer_unique_id string, states bigint, rows bigint, orders bigint",
    "orphan_items": "order_id string, order_item_id bigint, product_id string, seller_id string, missing_order boolean, missing_product boolean, missing_seller boolean",
    "category_translation_gaps": "product_category_name string, products bigint, items bigint",
    "fact_key_resolution": "fact_name string, key_column string, rows bigint, null_keys bigint, unresolved bigint",
    "grain_uniqueness": "table_name string, rows bigint, distinct_grain bigint, excess_rows bigint",
    "approx_customers_by_month": "year_month string, approx_customers double",
    "approx_delivery_quantiles": "customer_state string, rows bigint, p50 bigint, p90 bigint, p99 bigint",
    "approx_top_products": "product_key string, approx_items double",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_schema(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
