"""Approximate jobs stay within their stated error bounds; accent folding agrees with Unicode."""

from __future__ import annotations

import math
import unicodedata

from pyspark.sql import functions as F

from bazaar import jobs
from bazaar.functions.text import fold_place
from bazaar.operators import approx
from bazaar.plans.rules import is_realized
from bazaar.plans.star import Star


def test_distinct_people_per_month_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.year_month: r.approx_customers for r in jobs.approx_customers_by_month(spark, folder).collect()}
    fs = Star.from_parquet(spark, folder).fact_sales.where(F.col("date_key").isNotNull())
    exact = {
        r.ym: r.n
        for r in fs.groupBy(F.date_format("date_key", "yyyy-MM").alias("ym"))
        .agg(F.count_distinct("customer_key").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for ym, n in exact.items():
        assert abs(got[ym] - n) <= 0.05 * n


def test_active_people_within_five_percent_for_any_period(spark, data_dir):
    star = Star.from_parquet(spark, f"{data_dir}/sf0.01")
    bought = [(r.date_key, r.customer_key) for r in star.fact_sales.where("date_key is not null").select("date_key", "customer_key").distinct().collect()]
    periods = (1, 7, 28, 365, 512)
    got = approx.active_customers(approx.daily_buyers(star.fact_sales), star.dim_date, periods).collect()
    assert len(got) == star.dim_date.count()
    for r in got[:: 1 + len(got) // 90]:
        for period in periods:
            exact = len({c for d, c in bought if 0 <= (r["date_key"] - d).days < period})
            assert abs(r[f"customers_{period}d"] - exact) <= 0.05 * exact


def test_delivery_quantiles_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.customer_state: r for r in jobs.approx_delivery_quantiles(spark, folder).collect()}
    s = Star.from_parquet(spark, folder)
    people = s.dim_customer.select(F.col("customer_unique_id").alias("customer_key"), "customer_state")
    rows = (
        s.fact_reviews.where(is_realized() & F.col("delivery_days").isNotNull())
        .join(people, "customer_key", "left")
        .groupBy("customer_state")
        .agg(F.sort_array(F.collect_list("delivery_days")).alias("v"))
        .collect()
    )
    assert set(got) == {r.customer_state for r in rows}
    for r in rows:
        values, n = r.v, len(r.v)
        assert got[r.customer_state].rows == n
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[r.customer_state], field)
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters_are_complete_and_accurate(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.product_key: r.approx_items for r in jobs.approx_top_products(spark, folder).collect()}
    fs = Star.from_parquet(spark, folder).fact_sales.where(is_realized())
    total = fs.count()
    exact = {r.product_key: r.n for r in fs.groupBy("product_key").agg(F.count(F.lit(1)).alias("n")).collect()}
    for p, n in exact.items():
        if n >= 0.01 * total:
            assert p in got
        if n < 0.009 * total:
            assert p not in got
    for p, v in got.items():
        assert abs(v - exact[p]) <= 0.001 * total


def _python_fold(s):
    if s is None:
        return None
    d = unicodedata.normalize("NFD", s.lower())
    d = "".join(c for c in d if not unicodedata.combining(c))
    return " ".join(d.split())


def test_city_folding_agrees_with_unicode_decomposition(spark, data_dir):
    # Made-up spellings with accents, case, tabs and odd spaces, plus the real city values.
    made_up = ["São Paulo", "  sao   paulo ", "SÃO\tPAULO", "Ribeirão Preto", "Açaí", "Ñandú", "Crème brûlée", None]
    cities = spark.createDataFrame([(c,) for c in made_up], "customer_city string").unionByName(
        spark.read.parquet(f"{data_dir}/odd/order_customers.parquet").select("customer_city").distinct()
    )
    for r in cities.select("customer_city", fold_place("customer_city").alias("f")).collect():
        assert r.f == _python_fold(r.customer_city), r.customer_city
