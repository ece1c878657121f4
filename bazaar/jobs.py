"""Runnable jobs: each takes a SparkSession and the folder of the raw tables.

The folder holds one Parquet dataset per raw table (`<folder>/<table>.parquet`).
Every job returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import (
    approx,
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
from bazaar.plans.build import read_star
from bazaar.plans.publish import replace_table
from bazaar.plans.star import Star
from bazaar.session import STAR_CONF, output_root
from bazaar.sources.raw import RawTables


def _star(spark: SparkSession, folder: str) -> Star:
    """The published star that `spark.bazaar.star` names, else one built from the raw tables."""
    published = spark.conf.get(STAR_CONF, None)
    return read_star(spark, _raw(spark, folder), published) if published else Star.from_parquet(spark, folder)


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables.from_parquet(spark, folder)


# Staging, dimensions and facts.


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with a lower-cased status, parsed timestamps and a validity flag; no row dropped."""
    return _star(spark, folder).stg_orders


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items with typed item number and exactly parsed price and freight."""
    return _star(spark, folder).stg_order_items


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order buyer id, person id, state and city as exported."""
    return _star(spark, folder).stg_customers


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with their English category, unknown when missing or untranslated."""
    return _star(spark, folder).stg_products


def stg_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Seller id, state and city as exported."""
    return _star(spark, folder).stg_sellers


def stg_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's most recent review with a typed score."""
    return _star(spark, folder).stg_reviews


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free daily calendar over valid purchase dates with calendar attributes."""
    return _star(spark, folder).dim_date


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person with a representative state and city from one row."""
    return _star(spark, folder).dim_customer


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: id and English category."""
    return _star(spark, folder).dim_product


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension: id, state and city."""
    return _star(spark, folder).dim_seller


def dim_order(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders with cleaned status and purchase date."""
    return _star(spark, folder).dim_order


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Item-grain sales fact of valid orders with a known buyer."""
    return _star(spark, folder).fact_sales


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Order-grain fact of valid orders with latest review score and delivery measures."""
    return _star(spark, folder).fact_reviews


# Reconciliation checks.


def check_excluded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of raw orders excluded as canceled or unavailable."""
    return checks.run_check("check_excluded_orders", _star(spark, folder))


def check_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact rows against item rows of valid orders; equal when no join fanned out or lost rows."""
    return checks.run_check("check_fanout", _star(spark, folder))


def check_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded price total of the sales fact against staged items of valid orders."""
    return checks.run_check("check_revenue_reconciliation", _star(spark, folder))


def check_revenue_split(spark: SparkSession, folder: str) -> DataFrame:
    """Realized revenue of delivered orders against revenue of other valid orders."""
    return checks.run_check("check_revenue_split", _star(spark, folder))


def check_category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of products in 'unknown', sold or not."""
    return checks.run_check("check_category_coverage", _star(spark, folder))


def check_review_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Largest number of kept reviews for one order; 1 when deduplication works."""
    return checks.run_check("check_review_dedupe", _star(spark, folder))


def check_delivery_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of valid orders in the review fact with a delivery time, whatever their status."""
    return checks.run_check("check_delivery_coverage", _star(spark, folder))


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Realized revenue, orders, unique people and mean review score."""
    return checks.run_check("headline_kpis", _star(spark, folder))


def reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The eight checks as named metrics, written as a table that replaces the last run's."""
    from bazaar.plans.publish import replace_table

    report = checks.reconciliation_report(_star(spark, folder))
    return replace_table(spark, report, f"{output_root(spark)}/reports", "reconciliation_report")


# Revenue over the calendar.


def revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily realized and in-progress revenue and order count for every calendar day."""
    s = _star(spark, folder)
    return revenue.revenue_by_day(s.fact_sales, s.dim_date)


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly realized, in-progress revenue and freight, every calendar month present."""
    s = _star(spark, folder)
    return revenue.revenue_by_month(s.fact_sales, s.dim_date)


def revenue_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Realized revenue of each year against the year before, over the month-day span both cover."""
    s = _star(spark, folder)
    return revenue.revenue_yoy(s.fact_sales, s.dim_date)


def revenue_mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Realized revenue of each calendar month against the previous month."""
    s = _star(spark, folder)
    return revenue.revenue_mom_growth(s.fact_sales, s.dim_date)


def revenue_ytd_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Realized revenue per month and cumulated from January of the same year."""
    s = _star(spark, folder)
    return revenue.revenue_ytd_cumulative(s.fact_sales, s.dim_date)


def rolling_28d_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 28-day realized revenue for every calendar day."""
    s = _star(spark, folder)
    return revenue.rolling_28d_revenue(s.fact_sales, s.dim_date)


# Mix and top lists.


def category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered items and revenue per English category, keeping 'unknown'."""
    s = _star(spark, folder)
    return mix.category_mix(s.fact_sales, s.dim_product)


def state_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, people and revenue by each person's representative state."""
    s = _star(spark, folder)
    return mix.state_mix(s.fact_sales, s.dim_customer)


def category_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered items and revenue per (purchase month, English category)."""
    s = _star(spark, folder)
    return mix.category_by_month(s.fact_sales, s.dim_product)


def state_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, people and revenue per (purchase month, customer state)."""
    s = _star(spark, folder)
    return mix.state_by_month(s.fact_sales, s.dim_customer)


def price_band_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered items and revenue by item price band."""
    return mix.price_band_mix(_star(spark, folder).fact_sales)


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The n products with the highest realized revenue, ties by product id."""
    s = _star(spark, folder)
    return mix.top_products_by_revenue(s.fact_sales, s.dim_product)


def top_sellers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The n sellers with the highest realized revenue within each seller state."""
    s = _star(spark, folder)
    return mix.top_sellers_by_state(s.fact_sales, s.dim_seller)


# People.


def repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of people with two or more distinct valid orders."""
    return customers.repeat_rate(_star(spark, folder).fact_sales)


def new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month, orders from first-time buyers against returning buyers."""
    return customers.new_vs_returning(_star(spark, folder).fact_sales)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly first-purchase cohorts and the share of each cohort active in later months."""
    return customers.cohort_retention(_star(spark, folder).fact_sales)


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: orders, items, realized revenue and first and last purchase dates."""
    return customers.customer_lifetime(_star(spark, folder).fact_sales)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per buying person with scores 1 to 5."""
    return customers.customer_rfm(_star(spark, folder).fact_sales)


def days_between_orders(spark: SparkSession, folder: str) -> DataFrame:
    """How long repeat buyers wait between consecutive orders: count, mean and median gap."""
    return customers.days_between_orders(_star(spark, folder).fact_sales)


# Orders.


def basket_size(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders by their number of item rows, with each size's share of orders."""
    return orders.basket_size(_star(spark, folder).fact_sales)


def multi_seller_orders(spark: SparkSession, folder: str) -> DataFrame:
    """How many valid orders involve two or more sellers or two or more products."""
    return orders.multi_seller_orders(_star(spark, folder).fact_sales)


def sales_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders by weekday (1 = Sunday) and hour of the local purchase time."""
    return orders.sales_by_weekday_hour(_star(spark, folder).stg_orders)


# Sellers.


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: orders, items, realized revenue, freight, on-time rate and mean review score."""
    s = _star(spark, folder)
    return sellers.seller_scorecard(s.fact_sales, s.fact_reviews)


def seller_activity_months(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: first and last selling month and the number of months with sales."""
    return sellers.seller_activity_months(_star(spark, folder).fact_sales)


def seller_handling_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and purchase month: orders handed to the carrier and the mean and median handling hours."""
    s = _star(spark, folder)
    return sellers.seller_handling_time(s.fact_sales, s.stg_orders)


def seller_review_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and purchase month: delivered orders, reviewed orders and their mean latest review score."""
    s = _star(spark, folder)
    return sellers.seller_review_trend(s.fact_sales, s.fact_reviews)


def seller_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month: sellers with realized sales, revenue, and the share held by the top 1, 10 and 100."""
    return sellers.seller_concentration(_star(spark, folder).fact_sales)


# Delivery and reviews.


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate and mean delivery days of delivered orders by customer state."""
    s = _star(spark, folder)
    return delivery.delivery_performance(s.fact_reviews, s.dim_customer)


def delivery_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Review score of delivered orders by delivery outcome."""
    return delivery.delivery_satisfaction(_star(spark, folder).fact_reviews)


def review_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score of delivered orders per purchase month and delivery outcome."""
    return delivery.review_score_trend(_star(spark, folder).fact_reviews)


def delivery_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders by calendar days between estimated and actual delivery."""
    return delivery.delivery_delay_histogram(_star(spark, folder).stg_orders)


def review_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score of delivered orders by how many days late or early they arrived."""
    s = _star(spark, folder)
    return delivery.review_by_delay(s.stg_orders, s.stg_reviews)


def route_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery days and on-time rate by seller state to customer state route."""
    s = _star(spark, folder)
    return delivery.route_delivery(s.fact_sales, s.fact_reviews, s.dim_seller, s.dim_customer)


def late_delivery_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Late share and mean delay of delivered shipments per seller-state to customer-state route and month."""
    s = _star(spark, folder)
    return delivery.late_delivery_by_route(s.fact_sales, s.fact_reviews, s.stg_orders, s.dim_seller, s.dim_customer)


def order_lifecycle_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Mean approval hours, carrier hand-over days and transit days of valid orders per purchase month."""
    return delivery.order_lifecycle_lags(_star(spark, folder).stg_orders)


def freight_ratio_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Freight as a share of item price for valid orders, by customer state."""
    s = _star(spark, folder)
    return mix.freight_ratio_by_state(s.fact_sales, s.dim_customer)


def same_state_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of delivered items shipped by a seller in the buyer's own state, by customer state."""
    s = _star(spark, folder)
    return mix.same_state_share(s.fact_sales, s.dim_seller, s.dim_customer)


def seller_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean great-circle distance between seller and buyer zip centroids of delivered items."""
    s = _star(spark, folder)
    r = s.raw
    return geo.seller_distance(s.stg_order_items, s.stg_orders, r.order_customers, r.sellers, r.geolocation)


def review_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and largest answer time in hours of reviews, by review score."""
    return reviews.review_response_time(_raw(spark, folder).order_reviews)


def review_comment_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of reviews with a written (non-blank) comment and its mean length, by score."""
    return reviews.review_comment_rate(_raw(spark, folder).order_reviews)


def review_score_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean latest review score of valid orders per English category, without fan-out."""
    s = _star(spark, folder)
    return reviews.review_score_by_category(s.fact_sales, s.fact_reviews, s.dim_product)


# Payments.


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, orders and value per payment type for valid orders."""
    s = _star(spark, folder)
    return payments.payment_mix(s.raw.order_payments, s.dim_order)


def installments_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Credit-card payments by number of installments, with count, mean and total value."""
    return payments.installments_profile(_raw(spark, folder).order_payments)


def voucher_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month: valid orders, orders paid partly or fully by voucher, and voucher value."""
    s = _star(spark, folder)
    return payments.voucher_usage(s.raw.order_payments, s.dim_order)


def payment_item_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments do not add up to item price plus freight (both rounded to cents)."""
    r = _raw(spark, folder)
    return payments.payment_item_mismatch(r.order_payments, r.order_items)


# Geography.


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """One mean point per zip prefix, so a map join on zip cannot fan out."""
    return geo.zip_centroids(_raw(spark, folder).geolocation)


def geolocation_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Points outside the country's bounding box or with a missing coordinate."""
    return geo.geolocation_outliers(_raw(spark, folder).geolocation)


# Data quality.


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values failing their cast, written as the quarantine table that replaces the last run's."""
    from bazaar.plans.publish import replace_table

    bad = quality.quarantine_bad_rows(_raw(spark, folder))
    return replace_table(spark, bad, f"{output_root(spark)}/reports", "quarantine_bad_rows")


def raw_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: rows, NULLs, empty strings, values failing their cast and distinct values."""
    return quality.raw_profile(_raw(spark, folder))


def duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table: rows, distinct rows, exact duplicates, distinct and repeated first-column keys."""
    return quality.duplicate_raw_rows(_raw(spark, folder))


def status_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw status text maps to a cleaned status and validity, with row counts."""
    return quality.status_profile(_raw(spark, folder).order_header)


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customer cities grouped by state and folded spelling, with raw variant counts."""
    return quality.city_spelling_variants(_raw(spark, folder).order_customers)


def customer_multi_state(spark: SparkSession, folder: str) -> DataFrame:
    """People whose buyer rows name two or more states."""
    return quality.customer_multi_state(_raw(spark, folder).order_customers)


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose order, product or seller is missing from the raw tables."""
    r = _raw(spark, folder)
    return quality.orphan_items(r.order_items, r.order_header, r.products, r.sellers)


def category_translation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Raw categories that end up 'unknown' (NULL or untranslated), with their products and items."""
    r = _raw(spark, folder)
    return quality.category_translation_gaps(r.products, r.category_translation, r.order_items)


def fact_key_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """For each fact foreign key: rows, NULL keys and keys without a dimension row."""
    return quality.fact_key_resolution(_star(spark, folder))


def grain_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct grain values (NULL equal to NULL) and excess rows of each star table."""
    return quality.grain_uniqueness(_star(spark, folder))


# Baskets and orders under way.


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share an order, with how much more often than by chance."""
    return baskets.products_bought_together(_star(spark, folder).fact_sales)


def open_orders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Orders awaiting the carrier, in transit or overdue at the end of every day."""
    s = _star(spark, folder)
    return backlog.open_orders_by_day(s.stg_orders, s.dim_date)


def canceled_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Canceled and unavailable orders and their item value per purchase month and customer state."""
    s = _star(spark, folder)
    return backlog.canceled_by_month(s.stg_orders, s.stg_order_items, s.stg_customers, s.dim_customer)


def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Late deliveries per purchase month by cause, seller or carrier, with days late and review score."""
    s = _star(spark, folder)
    return backlog.late_delivery_causes(s.stg_orders, s.raw.order_items, s.stg_reviews)


# Return of buyers, prices and nearness.


def time_to_second_order(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated share of buyers who order again within each number of days."""
    return customers.time_to_second_order(_star(spark, folder).fact_sales)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each price change of an offer, with the items sold in the four weeks before and after."""
    return prices.price_changes(_star(spark, folder).fact_sales)


def nearest_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The five sellers nearest to each buyer zip."""
    r = _raw(spark, folder)
    return geo.nearest_sellers(r.order_customers, r.sellers, r.geolocation)


# Approximate answers.


def approx_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct buying people per purchase month."""
    return approx.approx_customers_by_month(_star(spark, folder).fact_sales)


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """People who bought in the last 7, 28 and 365 days, for every day, from stored daily summaries."""
    s = _star(spark, folder)
    summaries = replace_table(spark, approx.daily_buyers(s.fact_sales), f"{output_root(spark)}/summaries", "daily_buyers")
    return approx.active_customers(summaries, s.dim_date)


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of delivery days of delivered orders per customer state."""
    s = _star(spark, folder)
    return approx.approx_delivery_quantiles(s.fact_reviews, s.dim_customer)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter products holding at least `share` of delivered items."""
    return approx.approx_top_products(_star(spark, folder).fact_sales)


# Jobs that write.


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star and publish it as `star` in the output folder, replacing the last one."""
    from bazaar.plans.build import build_star_schema as build

    return build(spark, _raw(spark, folder), f"{output_root(spark)}/star")


def publish_staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """Name the raw tables of `folder` and publish the six staging views over them."""
    from bazaar.plans.build import publish_staging_views as publish_views
    from bazaar.plans.build import register_raw_views

    register_raw_views(spark, folder)
    return publish_views(spark)


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star, store the dashboard's nine pages from it, and compare their realized revenue."""
    from bazaar.plans.build import build_star_schema as build
    from bazaar.plans.dashboard import publish_pages

    raw, root = _raw(spark, folder), output_root(spark)
    build(spark, raw, f"{root}/star")
    return publish_pages(spark, read_star(spark, raw, f"{root}/star"), f"{root}/dashboard")


# Learned models.


def late_delivery_model(spark: SparkSession, folder: str) -> DataFrame:
    """Late-delivery probability of every delivered example order; the model is saved in the output folder."""
    from bazaar.operators import models
    from bazaar.plans.publish import new_version

    s = _star(spark, folder)
    scored = models.late_delivery_model(s.raw, s.stg_orders, s.fact_reviews, f"{output_root(spark)}/late-delivery-model/{new_version()}")
    return scored.select("order_id", "late_probability")


def score_new_orders(spark: SparkSession, folder: str, since: str = "2018-05-01") -> DataFrame:
    """Late-delivery probability of every order placed since a date, by a model that knows only what came before."""
    from bazaar.operators import models

    s, root = _star(spark, folder), output_root(spark)
    models.train_as_of(s.raw, s.stg_orders, since, root)
    return models.score_new_orders(s.raw, s.stg_orders, since, root)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Behavioural segment of each buying person from recency, frequency and monetary value."""
    from bazaar.operators import models

    return models.customer_segments(_star(spark, folder).fact_sales)
