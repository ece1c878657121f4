"""Facts stored by day: a refresh equals a rebuild and writes only changed days."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from bazaar.plans import publish
from bazaar.plans.day_tables import read_days, refresh_days
from bazaar.plans.star import Star
from tests.compare import assert_same_rows
from tests.counting import counted


def test_refresh_writes_changed_days_only(spark, data_dir, scratch_dir, monkeypatch):
    fact = Star.from_parquet(spark, f"{data_dir}/odd").fact_sales.cache()
    root = os.path.join(scratch_dir, f"days-{uuid.uuid4().hex}")
    late, gone, twice = (F.to_date(F.lit(d)) for d in ("2018-08-01", "2018-03-05", "2018-02-01"))
    # Yesterday's state lacks late days and has one more copy of a day, one other price and a day that is gone today.
    day = F.col("date_key")
    before = fact.where(day.isNull() | (day < late)).withColumn("price", F.when(day == F.to_date(F.lit("2018-01-10")), (F.col("price") + 1).cast("decimal(38,9)")).otherwise(F.col("price")))
    before = before.union(before.where(day == twice))
    today = fact.where(day.isNull() | (day != gone))

    refresh_days(spark, {"sales": before}, root)
    assert_same_rows(read_days(spark, root, "sales", fact.columns).collect(), before.collect())
    report = {r["date_key"]: (r["rows"], r["rewritten"]) for r in refresh_days(spark, {"sales": today}, root).collect()}
    assert_same_rows(read_days(spark, root, "sales", fact.columns).collect(), today.collect())

    rows = {r["date_key"]: r["count"] for r in today.groupBy("date_key").count().collect()}
    assert {d: n for d, (n, _) in report.items() if n} == rows
    changed = {d for d, (_, rewritten) in report.items() if rewritten}
    assert {str(d) for d in changed if str(d) < "2018-08"} == {"2018-01-10", "2018-02-01", "2018-03-05"}
    assert changed >= {d for d in rows if d and str(d) >= "2018-08-01"} and report[None][1] is False
    written = spark.read.parquet(f"{root}/sales/version={publish.current_version(spark, root, 'sales_days')}")
    assert written.count() == sum(rows.get(d, 0) for d in changed)

    assert refresh_days(spark, {"sales": today}, root).where("rewritten").count() == 0

    # A refresh that stops before it publishes leaves the stored state as it was.
    with monkeypatch.context() as m:
        m.setattr(publish, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            refresh_days(spark, {"sales": before}, root)
    assert_same_rows(read_days(spark, root, "sales", fact.columns).collect(), today.collect())


def test_refresh_computes_a_fact_once(spark, data_dir, scratch_dir):
    fact = Star.from_parquet(spark, f"{data_dir}/sf0.001").fact_sales.cache()
    root = os.path.join(scratch_dir, f"days-{uuid.uuid4().hex}")
    for today in (fact.where("date_key < '2018-05-01'"), fact):
        rows, seen = counted(today)
        refresh_days(spark, {"sales": rows}, root)
        assert seen.value == today.count()
