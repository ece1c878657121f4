"""Laws that tie the jobs together: totals add up, grains hold, keys resolve."""

from __future__ import annotations

import pytest

from bazaar import jobs

DATASETS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=DATASETS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_revenue_breakdowns_add_up_to_the_headline(spark, folder):
    head = _one(jobs.headline_kpis(spark, folder))
    total = head.revenue_realized_brl
    for name, column in (("revenue_by_month", "revenue_delivered"), ("category_mix", "revenue"), ("state_mix", "revenue")):
        rows = getattr(jobs, name)(spark, folder).collect()
        assert sum(getattr(r, column) for r in rows) == pytest.approx(total, abs=0.005 * len(rows) + 1e-6), name
    for name in ("category_mix", "state_mix"):
        pcts = [r.revenue_pct for r in getattr(jobs, name)(spark, folder).collect()]
        assert sum(pcts) == pytest.approx(100.0, abs=0.005 * len(pcts) + 1e-6)


def test_first_orders_count_every_buying_person_once(spark, folder):
    head = _one(jobs.headline_kpis(spark, folder))
    assert sum(r.new_orders for r in jobs.new_vs_returning(spark, folder).collect()) == head.customers
    assert _one(jobs.repeat_rate(spark, folder)).customers == head.customers


def test_revenue_split_adds_up_to_the_fact_total(spark, folder):
    split = _one(jobs.check_revenue_split(spark, folder))
    recon = _one(jobs.check_revenue_reconciliation(spark, folder))
    assert split.revenue_delivered + split.revenue_in_progress == pytest.approx(recon.fact_revenue_all_valid, abs=0.011)
    assert _one(jobs.check_review_dedupe(spark, folder)).max_reviews_per_order == 1


def test_dimensions_hold_their_grain(spark, folder):
    grains = {r.table_name: r.excess_rows for r in jobs.grain_uniqueness(spark, folder).collect()}
    for table in ("dim_date", "dim_customer", "dim_product", "dim_seller", "stg_reviews"):
        assert grains[table] == 0, table


def test_fact_keys_resolve_except_unvalidated_product_and_seller(spark, folder):
    for r in jobs.fact_key_resolution(spark, folder).collect():
        if r.key_column in ("date_key", "customer_key", "order_id"):
            assert r.unresolved == 0, (r.fact_name, r.key_column)
