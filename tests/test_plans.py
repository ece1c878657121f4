"""Plan properties: no Python in the hot path, pruned scans, pre-shuffle top-n, zone independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaar import jobs
from tests.compare import assert_same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["headline_kpis", "fact_sales", "revenue_by_month", "state_mix", "city_spelling_variants", "seller_distance"],
)
def test_jobs_run_without_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_items_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.headline_kpis(spark, f"{data_dir}/sf0.001"))
    items_scans = [line for line in plan.splitlines() if "order_items.parquet" in line]
    assert items_scans and all("shipping_limit_date" not in line for line in items_scans)


@pytest.mark.parametrize("name", ["top_sellers_by_state", "seller_concentration"])
def test_top_n_limit_runs_before_the_shuffle(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["stg_orders", "sales_by_weekday_hour", "order_lifecycle_lags", "fact_reviews"])
def test_results_do_not_depend_on_session_time_zone(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = getattr(jobs, name)(spark, folder).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = getattr(jobs, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(utc, local)


def test_same_answer_after_repartitioning_inputs(spark, data_dir):
    from bazaar.operators import checks
    from bazaar.plans.star import Star
    from bazaar.sources.raw import RAW_TABLES, RawTables

    folder = f"{data_dir}/odd"
    plain = Star.from_parquet(spark, folder)
    shuffled = Star(
        RawTables.from_frames(
            {t: spark.read.parquet(f"{folder}/{t}.parquet").repartition(13, F.rand(3)) for t in RAW_TABLES}
        )
    )
    for name in checks.CHECKS:
        assert_same_rows(checks.run_check(name, plain).collect(), checks.run_check(name, shuffled).collect())


def test_items_are_shuffled_once_when_nothing_is_broadcast(spark, data_dir):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = _plan(jobs.fact_sales(spark, f"{data_dir}/sf0.001"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "order_items.parquet" in line]
    assert len(scans) == 1
    depth = len(lines[scans[0]]) - len(lines[scans[0]].lstrip(" :+-"))
    above = []
    for line in reversed(lines[: scans[0]]):
        d = len(line) - len(line.lstrip(" :+-"))
        if d < depth:
            above.append(line.strip(" :+-"))
            depth = d
    exchanges = [a for a in above if a.startswith("Exchange")]
    assert len(exchanges) == 1 and "order_id" in exchanges[0]


def test_comment_texts_are_measured_before_the_shuffle(spark, data_dir):
    plan = jobs.review_comment_rate(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    dropping_copies = next(line for line in plan.splitlines() if "Aggregate [review_id" in line)
    assert "review_comment#" not in dropping_copies


def test_open_orders_are_not_joined_to_the_days_they_span(spark, data_dir):
    plan = _plan(jobs.open_orders_by_day(spark, f"{data_dir}/sf0.001"))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert plan.count("order_header.parquet") == 2  # one for the calendar's bounds, one for the orders


def test_product_pairs_join_the_fact_once(spark, data_dir):
    plan = _plan(jobs.products_bought_together(spark, f"{data_dir}/sf0.001"))
    assert "order_items.parquet" not in plan  # read once, when the baskets were stored


@pytest.mark.parametrize(("name", "table"), [("category_mix", "order_items"), ("state_mix", "order_items"), ("revenue_yoy", "order_items"), ("payment_mix", "order_payments")])
def test_totals_come_from_the_grouped_rows(spark, data_dir, name, table):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert plan.count(f"{table}.parquet") == 1
