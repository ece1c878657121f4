"""Values that once gave wrong results: line breaks, time zones, cents, headers, new checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from bazaar import jobs
from bazaar.functions.dates import seconds_between
from bazaar.functions.parse import money_fails, parse_money, parse_timestamp
from bazaar.functions.text import fold_place
from bazaar.operators.customers import customer_rfm
from bazaar.plans import publish
from bazaar.plans.build import build_star_schema
from bazaar.session import STAR_CONF, local_path
from bazaar.sources.csv import load_csv
from bazaar.sources.raw import RawTables


def test_a_trailing_line_break_does_not_parse(spark):
    row = spark.range(1).select(
        parse_timestamp(F.lit("2017-01-01 10:00:00\n")).alias("t"), parse_money(F.lit("12.50\n")).alias("m"),
        money_fails(F.lit("1" * 35)).alias("large"), money_fails(F.lit("12.50\n")).alias("broken"),
    ).first()
    assert (row["t"], row["m"], row["large"], row["broken"]) == (None, None, False, True)


def test_durations_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        def seconds(a, b):
            return spark.range(1).select(seconds_between(parse_timestamp(F.lit(b)), parse_timestamp(F.lit(a))).alias("s")).first()["s"]

        assert seconds("2017-10-15 00:00:00", "2017-10-15 12:00:00") == 12 * 3600
        assert seconds("2017-10-14 23:30:00", "2017-10-15 00:30:00") == 3600
        assert seconds("2017-10-15 00:30:00", "2017-10-14 23:30:05") == -3595
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_equal_cents_share_a_score(spark):
    day = dt.date(2018, 1, 1)
    rows = [(f"p{i}", day, f"o{i}", "delivered", price) for i, price in enumerate(["10.001", "10.002"])]
    sales = spark.createDataFrame(rows, "customer_key string, date_key date, order_id string, order_status string, price string")
    got = customer_rfm(sales.withColumn("price", F.col("price").cast("decimal(38,9)"))).collect()
    assert len({r["monetary"] for r in got}) == len({r["m_score"] for r in got}) == 1


def test_letters_of_all_scripts_fold(spark):
    assert spark.range(1).select(fold_place(F.lit("Ångström")).alias("x")).first()["x"] == "angstrom"


def test_a_folder_of_different_headers_is_refused(spark, scratch_dir):
    folder = f"{local_path(scratch_dir)}/headers-{uuid.uuid4().hex}"
    os.makedirs(folder)
    for i, text in enumerate(["seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01001,sao paulo,SP\n" * 1, "seller_state,seller_id,seller_city,seller_zip_code_prefix\nRJ,s2,rio,20010\n"]):
        with open(f"{folder}/part-{i}.csv", "w") as f:
            f.write(text)
    with pytest.raises(Exception, match="header"):
        load_csv(spark, folder, "sellers").collect()


def test_analyses_read_the_published_star(spark, data_dir, scratch_dir):
    folder, target = f"{data_dir}/sf0.001", f"{scratch_dir}/star-{uuid.uuid4().hex}"
    names = ["headline_kpis", "category_mix", "state_mix", "repeat_rate", "revenue_by_month", "delivery_performance", "seller_scorecard"]
    expected = {n: sorted(map(str, getattr(jobs, n)(spark, folder).collect())) for n in names}
    for _ in range(2):
        build_star_schema(spark, RawTables.from_parquet(spark, folder), target)
    spark.conf.set(STAR_CONF, target)
    try:
        for n in names:
            df = getattr(jobs, n)(spark, folder)
            assert sorted(map(str, df.collect())) == expected[n], n
            assert not any(f.endswith("order_items.parquet") for f in df.inputFiles()), n
    finally:
        spark.conf.unset(STAR_CONF)
