"""From CSV files to views, star and checks; dashboard pages from one stored star."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from bazaar.__main__ import main
from bazaar.operators.checks import headline_kpis
from bazaar.plans import publish, refresh
from bazaar.plans.build import build_star_schema, read_star
from bazaar.plans.dashboard import PAGES, publish_pages
from bazaar.plans.star import Star
from bazaar.sources.raw import RAW_COLUMNS, RAW_TABLES, RawTables


def write_exports(spark, source: str, folder: str, **changed) -> dict[str, str]:
    """The raw tables as CSV files with a header row."""
    for table in RAW_TABLES:
        df = changed.get(table, spark.read.parquet(f"{source}/{table}.parquet"))
        text = df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]])
        text.coalesce(1).write.mode("overwrite").options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{folder}/{table}.csv")
    return {table: f"{folder}/{table}.csv" for table in RAW_TABLES}


@pytest.fixture()
def folder(scratch_dir) -> str:
    return os.path.join(scratch_dir, f"refresh-{uuid.uuid4().hex}")


def counts(df) -> dict:
    return {(r["layer"], r["relation_name"]): r["rows"] for r in df.collect()}


def test_a_stopped_run_goes_on_and_changed_files_replace_everything(spark, data_dir, folder, monkeypatch):
    source = f"{data_dir}/sf0.001"
    paths = write_exports(spark, source, f"{folder}/exports")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(refresh, "build_star_schema", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_from_files(spark, paths, folder)
    loaded = publish.published_versions(spark, f"{folder}/raw", "order_header")

    first = counts(refresh.refresh_from_files(spark, paths, folder))
    assert publish.published_versions(spark, f"{folder}/raw", "order_header") == loaded
    star = Star.from_parquet(spark, source)
    assert len(first) == 23 and first["core", "fact_sales"] == star.fact_sales.count() and first["staging", "stg_reviews"] == star.stg_reviews.count()
    assert counts(refresh.refresh_from_files(spark, paths, folder)) == first

    # Another session sees the views.
    other = spark.newSession()
    assert other.table("marketplace.stg_orders").count() == first["staging", "stg_orders"]

    fewer = spark.read.parquet(f"{source}/order_header.parquet").limit(20)
    write_exports(spark, source, f"{folder}/exports", order_header=fewer)
    after = counts(refresh.refresh_from_files(spark, paths, folder))
    assert after["raw", "order_header"] == after["staging", "stg_orders"] == other.table("marketplace.stg_orders").count() == 20
    assert after["core", "fact_sales"] < first["core", "fact_sales"]


def test_command_line_refresh(spark, data_dir, folder, capsys):
    write_exports(spark, f"{data_dir}/sf0.001", f"{folder}/exports")
    assert main(["refresh", f"{folder}/exports", folder, "--schema", "from_shell"], spark) == 0
    out = capsys.readouterr().out
    assert "fact_sales" in out and "excluded_orders" in out


def test_pages_agree_while_another_build_publishes(spark, data_dir, folder):
    raw = RawTables.from_parquet(spark, f"{data_dir}/odd")
    build_star_schema(spark, raw, folder)
    star = read_star(spark, raw, folder)
    headline = headline_kpis(star.fact_sales, star.fact_reviews).first()
    build_star_schema(spark, RawTables.from_parquet(spark, f"{data_dir}/sf0.001"), folder)

    pages = {r["page"]: r for r in publish_pages(spark, star, f"{folder}/pages").collect()}
    assert list(pages) == list(PAGES)
    assert {page for page, r in pages.items() if r["revenue_stable"]} == {page for page, (_, column) in PAGES.items() if column}
    assert not any(r["revenue_stable"] is False for r in pages.values())
    assert publish.read_published(spark, f"{folder}/pages", "headline_kpis").first() == headline
