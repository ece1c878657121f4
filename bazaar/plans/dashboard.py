"""The dashboard's pages: analyses of one stored star, published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import checks, customers, delivery, mix, revenue
from bazaar.plans import publish
from bazaar.plans.star import StoredStar

# Each page's analysis, and the column that holds its realized revenue if it shows any.
PAGES = {
    "headline_kpis": (lambda s: checks.headline_kpis(s.fact_sales, s.fact_reviews), "revenue_realized_brl"),
    "revenue_by_month": (lambda s: revenue.revenue_by_month(s.fact_sales, s.dim_date), "revenue_delivered"),
    "revenue_yoy": (lambda s: revenue.revenue_yoy(s.fact_sales, s.dim_date), None),
    "category_mix": (lambda s: mix.category_mix(s.fact_sales, s.dim_product), "revenue"),
    "state_mix": (lambda s: mix.state_mix(s.fact_sales, s.dim_customer), "revenue"),
    "repeat_rate": (lambda s: customers.repeat_rate(s.fact_sales), None),
    "new_vs_returning": (lambda s: customers.new_vs_returning(s.fact_sales), None),
    "delivery_performance": (lambda s: delivery.delivery_performance(s.fact_reviews, s.dim_customer), None),
    "delivery_satisfaction": (lambda s: delivery.delivery_satisfaction(s.fact_reviews), None),
}


def publish_pages(spark: SparkSession, star: StoredStar, target: str) -> DataFrame:
    """Store every page as a table under `target`, replacing the last ones in one step.

    `star` is a stored star as read at one moment (bazaar.plans.build.read_star).
    It keeps naming the same version, so all pages agree even if another build
    publishes meanwhile. Returns page, rows, revenue and revenue_stable: whether
    the page's realized revenue equals the headline's, apart from the rounding
    of its rows. The last two are null for pages that show no such revenue.
    """
    version = publish.new_version()
    for page, (analyse, _) in PAGES.items():
        publish.write_version(analyse(star), target, page, version)
    publish.publish(spark, target, version)

    parts = []
    for page, (_, column) in PAGES.items():
        stored = spark.read.parquet(publish.version_path(target, page, version))
        total = F.round(F.coalesce(F.sum(column), F.lit(0.0)), 2) if column else F.lit(None).cast("double")
        parts.append(stored.agg(F.count(F.lit(1)).alias("rows"), total.alias("revenue")).select(F.lit(page).alias("page"), "rows", "revenue"))
    pages = reduce(DataFrame.unionByName, parts)
    headline = parts[0].select(F.col("revenue").alias("headline"))
    stable = F.abs(F.col("revenue") - F.col("headline")) <= 0.005 * (F.col("rows") + 1)
    return pages.crossJoin(headline).select("page", "rows", "revenue", stable.alias("revenue_stable"))
