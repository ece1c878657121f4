"""Learned jobs: late-delivery model quality on held-out orders, and customer segments."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from bazaar.operators import models
from bazaar.plans.star import Star


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return Star.from_parquet(spark, f"{data_dir}/sf0.01")


def test_area_under_roc_matches_pairwise_count(spark):
    # Made-up scores with ties across and within classes.
    rows = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.3, 0.0), (0.3, 0.0), (0.1, 1.0), (0.5, 0.0), (0.5, 1.0)]
    df = spark.createDataFrame(rows, "late_probability double, late double")
    got = models.area_under_roc(df)
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert got == pytest.approx(wins / (len(pos) * len(neg)))


def test_late_delivery_model_beats_chance_on_held_out_orders(spark, star, scratch_dir):
    scored = models.late_delivery_model(star.raw, star.stg_orders, star.fact_reviews, f"{scratch_dir}/late-model").cache()
    examples = models.delivery_examples(star.fact_reviews)
    assert scored.count() == examples.count() == scored.select("order_id").distinct().count()
    bad = scored.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count()
    assert bad == 0
    held = scored.where("held_out")
    share = held.count() / scored.count()
    assert 0.15 < share < 0.25
    auc = models.area_under_roc(held)
    assert auc >= 0.60

    again = models.score_orders(star.raw, star.stg_orders, f"{scratch_dir}/late-model")
    assert again.count() > scored.count()  # orders not delivered yet have a score too
    both = scored.join(again.withColumnRenamed("late_probability", "again"), "order_id")
    assert both.where(F.abs(F.col("late_probability") - F.col("again")) < 1e-9).count() == scored.count()


def test_model_as_of_a_date_knows_nothing_later(spark, star, scratch_dir):
    since = "2018-05-01"
    raw, orders = star.raw, star.stg_orders
    models.train_as_of(raw, orders, since, f"{scratch_dir}/as-of")
    scored = models.score_new_orders(raw, orders, since, f"{scratch_dir}/as-of").cache()
    new = orders.where(F.col("is_valid_order") & (F.col("order_purchase_timestamp") >= since)).select("order_id").distinct()
    assert scored.count() == new.count() == scored.join(new, "order_id").where("late_probability between 0 and 1").count()
    assert models.area_under_roc(scored.join(models.delivery_examples(star.fact_reviews), "order_id")) >= 0.70

    # Everything from that day on turns out differently; the deliveries are made up.
    done = F.col("order_delivered_customer_date")
    later = F.when(done >= since, F.lit("2018-12-24 12:00:00").cast("timestamp_ntz")).otherwise(done)
    models.train_as_of(raw, orders.withColumn("order_delivered_customer_date", later), since, f"{scratch_dir}/as-of")
    again = models.score_new_orders(raw, orders, since, f"{scratch_dir}/as-of").withColumnRenamed("late_probability", "again")
    assert scored.join(again, "order_id").where(F.abs(F.col("late_probability") - F.col("again")) > 1e-9).count() == 0


def test_customer_segments_cover_every_buyer_once(star):
    seg = models.customer_segments(star.fact_sales, k=4)
    people = star.fact_sales.where(F.col("order_status") == "delivered").select("customer_key").distinct()
    assert seg.count() == seg.select("customer_key").distinct().count()
    assert seg.select("customer_key").subtract(people).count() == 0
    assert sorted(r.segment for r in seg.select("segment").distinct().collect()) == [0, 1, 2, 3]
    means = {r.segment: r.m for r in seg.groupBy("segment").agg(F.avg("monetary").alias("m")).collect()}
    assert means[0] == max(means.values())
