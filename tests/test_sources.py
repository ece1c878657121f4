"""CSV export readers and versioned publishing, on small files written by the tests."""

from __future__ import annotations

import os
import random
import uuid

from pyspark.sql import functions as F

from bazaar.plans import build, publish
from bazaar.plans.star import STAR_TABLES, Star
from bazaar.sources import csv
from bazaar.sources.raw import RAW_COLUMNS
from tests.compare import assert_same_rows
from tests.fixture import raw_tables


def _file(folder: str, name: str, data: bytes) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{uuid.uuid4().hex}-{name}")
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_text_columns_keep_leading_zeros_and_digits(spark, scratch_dir):
    path = _file(scratch_dir, "geo.csv", b"zip_prefix,lat,lng,city,state\n01001,10.10,-46.60,sao paulo,SP\n")
    row = csv.load_csv(spark, path, "geolocation").collect()[0]
    assert row.zip_prefix == "01001" and row.lat == "10.10"


def test_columns_bind_by_header_name(spark, scratch_dir):
    path = _file(scratch_dir, "sellers.csv", b"seller_state,seller_id,seller_city,seller_zip_code_prefix\nSP,s1,campinas,13000\n")
    row = csv.load_csv(spark, path, "sellers").collect()[0]
    assert (row.seller_id, row.seller_zip_code_prefix, row.seller_city, row.seller_state) == ("s1", "13000", "campinas", "SP")


def test_multiline_reviews_keep_quotes_newlines_and_backslashes(spark, scratch_dir):
    # Made-up review comments with the characters that break naive CSV parsing.
    data = (
        b"review_id,order_id,review_score,review_comment_title,review_comment,review_creation_date,review_answer_timestamp\n"
        b'r1,o1,5,,"he said ""hi"", ok\nbye",2017-01-01 00:00:00,2017-01-02 00:00:00\n'
        b'r2,o2,4,,"tail\\",2017-01-01 00:00:00,2017-01-02 00:00:00\n'
        b'r3,o3,3,,"  spaced  \r\nline",2017-01-01 00:00:00,\n'
    )
    rows = {r.review_id: r for r in csv.load_csv_multiline(spark, _file(scratch_dir, "rev.csv", data)).collect()}
    assert len(rows) == 3
    assert rows["r1"].review_comment == 'he said "hi", ok\nbye'
    assert rows["r2"].review_comment == "tail\\"
    assert rows["r3"].review_comment == "  spaced  \r\nline"
    assert rows["r3"].review_answer_timestamp is None
    assert rows["r1"].review_score == "5"


def test_many_tasks_share_one_multiline_file(spark, scratch_dir):
    # Made-up reviews: line breaks, quotes and commas in any order, and rows with a stray quote or too few fields.
    pick = random.Random(4)
    parts = ("a", ",", '"', "\n", "\r\n", "\n\n", "\\", '",', "é", " ", "long " * 40)
    lines = [",".join(RAW_COLUMNS["order_reviews"])]
    for i in range(2000):
        title, comment = ("".join(pick.choices(parts, k=pick.randint(0, 9))).replace('"', '""') for _ in range(2))
        lines.append(f'r{i},o{i},5,"{title}","{comment}",2017-01-01 00:00:00,')
        if i % 50 == 0:
            lines += [f's{i},o{i},1,27" screen,"fine, thanks",2017-01-01 00:00:00,', f"t{i},o{i}", ""]
    plain = None
    for end in ("\n", "\r\n"):
        path = _file(scratch_dir, "rev.csv", (end.join(lines) + end).encode())
        # What one task reads of the first file; line ends between records change no value.
        plain = plain or spark.read.options(header=True, quote='"', escape='"', multiLine=True).csv(path).collect()
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        try:
            spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
            read = csv.load_csv(spark, path, "order_reviews")
            assert read.rdd.getNumPartitions() > 10
            assert_same_rows(read.collect(), plain)
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert len(plain) == 2080


def test_translation_with_byte_order_mark_and_crlf(spark, scratch_dir):
    path = _file(scratch_dir, "tr.csv", b"\xef\xbb\xbfproduct_category_name,product_category_name_english\r\na,b\r\nc_d,e_f\r\n")
    rows = sorted(tuple(r) for r in csv.load_csv_explicit_schema(spark, path).collect())
    assert rows == [("a", "b"), ("c_d", "e_f")]


def test_publish_switches_versions_atomically(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"pub-{uuid.uuid4().hex}")
    first = publish.replace_table(spark, spark.range(3).toDF("x"), root, "t")
    assert first.count() == 3
    v1 = publish.current_version(spark, root, "t")
    publish.write_version(spark.range(5).toDF("x"), root, "t", "vunpublished")
    assert publish.read_published(spark, root, "t").count() == 3
    publish.publish(spark, root, "vunpublished")
    assert publish.read_published(spark, root, "t").count() == 5
    assert v1 != "vunpublished"


def test_tables_of_a_run_appear_together(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"pub-{uuid.uuid4().hex}")

    def sizes():
        return {t: df.count() for t, df in publish.read_published_together(spark, root, ("a", "b")).items()}

    for version, rows in (("v1", 1), ("v2", 2)):
        for table in ("a", "b"):
            publish.write_version(spark.range(rows), root, table, version)
            if version == "v2":
                assert sizes() == {"a": 1, "b": 1}
        publish.publish(spark, root, version)
    assert sizes() == {"a": 2, "b": 2}
    publish.replace_table(spark, spark.range(3), root, "vb")
    assert sizes() == {"a": 2, "b": 2}


def test_build_writes_what_the_star_computes_and_reruns_alike(spark, scratch_dir):
    raw = raw_tables(spark)
    root = os.path.join(scratch_dir, f"star-{uuid.uuid4().hex}")
    counts = {r.table_name: r.rows for r in build.build_star_schema(spark, raw, root).collect()}
    star = Star(raw)
    assert counts == {t: star.relation(t).count() for t in STAR_TABLES}
    stored = build.read_star(spark, raw, root)
    for t in STAR_TABLES:
        assert_same_rows(stored.relation(t).collect(), star.relation(t).collect())
    report = publish.read_published(spark, root, "reconciliation_report")
    assert report.count() == 20
    again = {r.table_name: r.rows for r in build.build_star_schema(spark, raw, root).collect()}
    assert again == counts


def test_staging_views_read_raw_tables_at_query_time(spark, data_dir):
    build.register_raw_views(spark, f"{data_dir}/sf0.001")
    first = {r.view_name: r.rows for r in build.publish_staging_views(spark).collect()}
    star = Star.from_parquet(spark, f"{data_dir}/sf0.001")
    for name in first:
        assert_same_rows(spark.table(name).collect(), star.relation(name).collect())
    build.register_raw_views(spark, f"{data_dir}/sf0.01")
    assert spark.table("stg_orders").count() == Star.from_parquet(spark, f"{data_dir}/sf0.01").stg_orders.count()
    assert spark.table("stg_orders").where(F.col("is_valid_order")).count() > 0


def test_build_with_facts_partitioned_by_day(spark, scratch_dir):
    raw = raw_tables(spark)
    root = os.path.join(scratch_dir, f"star-{uuid.uuid4().hex}")
    build.build_star_schema(spark, raw, root, partition_facts_by_day=True).collect()
    stored = build.read_star(spark, raw, root)
    star = Star(raw)
    for t in ("fact_sales", "fact_reviews"):
        assert stored.relation(t).columns == star.relation(t).columns
        assert_same_rows(stored.relation(t).collect(), star.relation(t).collect())


def test_strict_build_refuses_to_publish_a_fanned_out_star(spark, scratch_dir):
    import pytest

    from tests.fixture import ROWS

    rows = {k: list(v) for k, v in ROWS.items()}
    rows["order_customers"] = rows["order_customers"] + [rows["order_customers"][0]]
    raw = raw_tables(spark, rows)
    root = os.path.join(scratch_dir, f"star-{uuid.uuid4().hex}")
    with pytest.raises(build.StarCheckFailed, match="check_fanout"):
        build.build_star_schema(spark, raw, root, strict=True)
    assert publish.current_version(spark, root, "fact_sales") is None
    relaxed = {r.table_name: r.rows for r in build.build_star_schema(spark, raw, root).collect()}
    assert relaxed["fact_sales"] == 8
    strict_ok = os.path.join(scratch_dir, f"star-{uuid.uuid4().hex}")
    build.build_star_schema(spark, raw_tables(spark), strict_ok, strict=True).collect()
    assert publish.current_version(spark, strict_ok, "fact_sales") is not None


def test_star_views_answer_sql(spark):
    star = Star(raw_tables(spark))
    build.publish_star_views(star)
    got = spark.sql("SELECT count(*) AS n, sum(price) AS p FROM fact_sales WHERE order_status = 'delivered'").collect()[0]
    assert got.n == 5 and float(got.p) == 370.0
