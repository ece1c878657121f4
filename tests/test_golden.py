"""The hand-worked fixture: every job's result worked out by hand from the business rules."""

from __future__ import annotations

import datetime

import pytest

from bazaar.operators import checks, customers, delivery, geo, mix, payments, revenue
from bazaar.plans.star import Star
from tests.fixture import ROWS, raw_tables


@pytest.fixture(scope="module")
def star(spark):
    return Star(raw_tables(spark))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_validity_keeps_null_status_undecided(star):
    got = {r.order_id: r.is_valid_order for r in star.stg_orders.collect()}
    assert got == {"o1": True, "o2": True, "o3": True, "o4": False, "o5": True, "o6": True, "o7": None, "o8": False}


def test_bad_price_is_null(star):
    prices = {(r.order_id, r.order_item_id): r.price for r in star.stg_order_items.collect()}
    assert prices[("o6", 2)] is None
    assert float(prices[("o1", 2)]) == 50.5


def test_untranslated_and_missing_categories_are_unknown(star):
    got = {r.product_id: r.product_category for r in star.stg_products.collect()}
    assert got == {"p1": "furniture", "p2": "unknown", "p3": "unknown"}


def test_latest_review_with_tie_break(star):
    assert sorted(r.review_id for r in star.stg_reviews.collect()) == ["r2", "r4", "r5", "r7"]


def test_calendar_spans_valid_purchases(star):
    rows = star.dim_date.orderBy("date_key").collect()
    assert len(rows) == 371
    assert rows[0].date_key == datetime.date(2017, 1, 1) and rows[0].day_name == "Sunday"
    assert rows[0].day_of_week == 1 and rows[0].is_weekend
    assert rows[-1].date_key == datetime.date(2018, 1, 6) and rows[-1].day_of_week == 7


def test_person_location_comes_from_one_row(star):
    got = {r.customer_unique_id: (r.customer_state, r.customer_city) for r in star.dim_customer.collect()}
    assert len(got) == 6
    assert got["u1"] == ("RJ", "volta redonda")


def test_fact_grains(star):
    assert star.dim_order.count() == 5
    assert star.fact_sales.count() == 6


def test_review_fact_delivery_measures(star):
    got = {r.order_id: (r.review_score, r.delivery_days, r.is_on_time) for r in star.fact_reviews.collect()}
    assert got == {
        "o1": (5, 2, True),
        "o2": (2, 7, False),
        "o3": (None, 3, True),
        "o5": (4, None, None),
        "o6": (None, None, None),
    }


def test_checks(star):
    assert one(checks.check_excluded_orders(star.stg_orders)) == (2, 8, 25.0)
    assert one(checks.check_fanout(star.fact_sales, star.stg_order_items, star.stg_orders)) == (6, 6)
    assert one(checks.check_revenue_reconciliation(star.fact_sales, star.stg_order_items, star.stg_orders)) == (
        400.0,
        400.0,
    )
    assert one(checks.check_revenue_split(star.fact_sales)) == (370.0, 30.0)
    assert one(checks.check_category_coverage(star.dim_product)) == (2, 3, 66.67)
    assert one(checks.check_review_dedupe(star.stg_reviews)) == (1,)
    assert one(checks.check_delivery_coverage(star.fact_reviews)) == (3, 5, 60.0)
    assert one(checks.headline_kpis(star.fact_sales, star.fact_reviews)) == (370.0, 4, 3, 3.67)


def test_revenue_by_month(star):
    rows = {r.year_month: tuple(r)[1:] for r in revenue.revenue_by_month(star.fact_sales, star.dim_date).collect()}
    assert len(rows) == 13
    assert rows["2017-01"] == (150.5, 30.0, 18.0)
    assert rows["2017-06"] == (19.5, 0.0, 3.0)
    assert rows["2018-01"] == (200.0, 0.0, 20.0)
    assert rows["2017-03"] == (0.0, 0.0, 0.0)


def test_revenue_yoy(star):
    assert [tuple(r) for r in revenue.revenue_yoy(star.fact_sales, star.dim_date).collect()] == [
        (2018, 101, 106, 200.0, 150.5, 32.89)
    ]


def test_mixes(star):
    cats = {tuple(r) for r in mix.category_mix(star.fact_sales, star.dim_product).collect()}
    assert cats == {("furniture", 3, 300.0, 81.08), ("unknown", 2, 70.0, 18.92)}
    states = {tuple(r) for r in mix.state_mix(star.fact_sales, star.dim_customer).collect()}
    assert states == {("RJ", 2, 1, 350.5, 94.73), ("MG", 1, 1, 19.5, 5.27)}


def test_people(star):
    assert one(customers.repeat_rate(star.fact_sales)) == (3, 1, 33.33)
    nvr = {tuple(r) for r in customers.new_vs_returning(star.fact_sales).collect()}
    assert nvr == {("2017-01", 2, 0, 0), ("2017-06", 1, 0, 0), ("2018-01", 0, 1, 1)}


def test_delivery(star):
    perf = {tuple(r) for r in delivery.delivery_performance(star.fact_reviews, star.dim_customer).collect()}
    assert perf == {("RJ", 2, 2, 50.0, 4.5), ("MG", 1, 0, None, None)}
    sat = {tuple(r) for r in delivery.delivery_satisfaction(star.fact_reviews).collect()}
    assert sat == {("on_time", 1, 1, 5.0), ("late", 1, 1, 2.0), ("unknown", 1, 0, None)}


def test_payments_and_geography(spark, star):
    pm = {tuple(r) for r in payments.payment_mix(star.raw.order_payments, star.dim_order).collect()}
    assert pm == {("transfer", 1, 1, 220.0, 57.07), ("card", 1, 1, 145.5, 37.74), ("voucher", 1, 1, 20.0, 5.19)}
    zc = {r.zip_prefix: (r.points, round(r.lat, 6), round(r.lng, 6)) for r in geo.zip_centroids(star.raw.geolocation).collect()}
    assert zc == {"01001": (2, -23.55, -46.65), "20010": (1, -22.9, -43.2)}


def _variant(spark, table, change):
    rows = {k: list(v) for k, v in ROWS.items()}
    rows[table] = change(rows[table])
    return Star(raw_tables(spark, rows))


def test_duplicate_customer_shows_in_fanout_and_revenue(spark):
    s = _variant(spark, "order_customers", lambda r: r + [r[0]])
    assert one(checks.check_fanout(s.fact_sales, s.stg_order_items, s.stg_orders)) == (8, 6)
    assert one(checks.check_revenue_reconciliation(s.fact_sales, s.stg_order_items, s.stg_orders)) == (550.5, 400.0)


def test_missing_customer_shows_in_fanout_and_revenue(spark):
    s = _variant(spark, "order_customers", lambda r: [x for x in r if not x.startswith("c2,")])
    assert one(checks.check_fanout(s.fact_sales, s.stg_order_items, s.stg_orders)) == (5, 6)
    assert one(checks.check_revenue_reconciliation(s.fact_sales, s.stg_order_items, s.stg_orders)) == (200.0, 400.0)


def test_duplicate_order_raises_both_sides_alike(spark):
    s = _variant(spark, "order_header", lambda r: r + [r[0]])
    assert one(checks.check_fanout(s.fact_sales, s.stg_order_items, s.stg_orders)) == (8, 8)


def test_empty_tables(spark):
    s = Star(raw_tables(spark, {}))
    assert s.dim_date.count() == 0
    assert one(checks.check_excluded_orders(s.stg_orders)) == (0, 0, None)
    assert one(checks.headline_kpis(s.fact_sales, s.fact_reviews)) == (None, 0, 0, None)
    assert one(checks.check_review_dedupe(s.stg_reviews)) == (None,)
    assert one(checks.check_revenue_split(s.fact_sales)) == (None, None)


def test_every_job_runs_on_empty_tables(spark, scratch_dir):
    import os
    import uuid

    from bazaar import jobs
    from bazaar.sources.raw import RAW_TABLES
    from tests.fixture import frames

    folder = os.path.join(scratch_dir, f"empty-{uuid.uuid4().hex}")
    for table, df in frames(spark, {}).items():
        df.write.parquet(f"{folder}/{table}.parquet")
    assert set(RAW_TABLES) <= {n.split(".")[0] for n in os.listdir(folder)}
    for name in ("customer_rfm", "days_between_orders", "revenue_yoy", "raw_profile", "customer_segments"):
        assert getattr(jobs, name)(spark, folder).count() >= 0
