"""Reviews: answer times, comment rates and scores by category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.dates import seconds_between
from bazaar.functions.parse import parse_timestamp
from bazaar.functions.rounding import half_up_mean, half_up_ratio
from bazaar.plans.star_sql import ratio_sql, ts_sql, with_star

# A character that is not white space (Unicode-aware, plus the ASCII separators).
NON_BLANK = r"(?U)[^\s\x1c-\x1f]"


def distinct_reviews(order_reviews: DataFrame) -> DataFrame:
    """One row per (review_id, order_id); repeated rows of a pair are copies."""
    return order_reviews.dropDuplicates(["review_id", "order_id"])


def review_response_time(order_reviews: DataFrame) -> DataFrame:
    """Mean and largest answer time in hours of reviews, by review score."""
    r = distinct_reviews(order_reviews).select(
        F.col("review_score").try_cast("bigint").alias("review_score"),
        seconds_between(parse_timestamp("review_answer_timestamp"), parse_timestamp("review_creation_date")).alias(
            "secs"
        ),
    ).where(F.col("secs").isNotNull())
    agg = r.groupBy("review_score").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.sum("secs").alias("s"),
        F.max("secs").alias("m"),
    )
    return agg.select(
        "review_score",
        "reviews",
        half_up_ratio(F.col("s"), F.col("reviews") * 3600, factor=1).alias("avg_response_hours"),
        half_up_ratio(F.col("m"), F.lit(3600), factor=1).alias("max_response_hours"),
    )


def review_comment_rate(order_reviews: DataFrame) -> DataFrame:
    """Share of reviews with a written (non-blank) comment and its mean length, by score.

    Comments are measured before repeated rows are dropped, so no text is shuffled.
    """
    comment = F.col("review_comment")
    has = comment.isNotNull() & comment.rlike(NON_BLANK)
    measured = order_reviews.select(
        "review_id",
        "order_id",
        F.col("review_score").try_cast("bigint").alias("review_score"),
        has.alias("has"),
        F.when(has, F.length(comment)).alias("chars"),
    )
    r = distinct_reviews(measured)
    agg = r.groupBy("review_score").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count(F.when(F.col("has"), F.lit(1))).cast("bigint").alias("with_comment"),
        F.sum("chars").alias("cs"),
    )
    return agg.select(
        "review_score",
        "reviews",
        "with_comment",
        half_up_ratio(F.col("with_comment"), F.col("reviews")).alias("comment_pct"),
        half_up_mean(F.col("cs"), F.col("with_comment")).alias("avg_comment_chars"),
    )


def review_score_by_category(fact_sales: DataFrame, fact_reviews: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Mean latest review score of valid orders per English category, without fan-out.

    Each (order, category) pair counts once with its order's single score, so
    an order with many items of one category is not weighted up.
    """
    order_products = fact_sales.select("order_id", "product_key").distinct()
    products = dim_product.select(F.col("product_id").alias("product_key"), "product_category")
    pairs = order_products.join(products, on="product_key", how="left").select("order_id", "product_category").distinct()
    scores = fact_reviews.select("order_id", "review_score").distinct()
    joined = pairs.join(scores, on="order_id", how="left")
    agg = joined.groupBy("product_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count("review_score").cast("bigint").alias("reviewed_orders"),
        F.sum("review_score").alias("s"),
    )
    return agg.select(
        "product_category",
        "orders",
        "reviewed_orders",
        half_up_mean(F.col("s"), F.col("reviewed_orders")).alias("avg_review_score"),
    )


# DuckDB statements of the same results, for tests.

_DISTINCT_REVIEWS = """
rv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id, order_id) AS k FROM order_reviews) WHERE k = 1)"""

REVIEW_RESPONSE_TIME_SQL = with_star(extra=_DISTINCT_REVIEWS, select=f"""
SELECT review_score, CAST(count(*) AS BIGINT) AS reviews,
       {ratio_sql('sum(s)', 'count(*) * 3600', factor=1)} AS avg_response_hours,
       {ratio_sql('max(s)', '3600', factor=1)} AS max_response_hours
FROM (SELECT TRY_CAST(review_score AS BIGINT) AS review_score,
             epoch({ts_sql('review_answer_timestamp')}) - epoch({ts_sql('review_creation_date')}) AS s FROM rv)
WHERE s IS NOT NULL GROUP BY 1""")

REVIEW_SCORE_BY_CATEGORY_SQL = with_star(f"""
SELECT product_category, CAST(count(*) AS BIGINT) AS orders, CAST(count(review_score) AS BIGINT) AS reviewed_orders,
       {ratio_sql('sum(review_score)', 'count(review_score)', factor=1)} AS avg_review_score
FROM (SELECT DISTINCT f.order_id, p.product_category FROM fact_sales f
      LEFT JOIN dim_product p ON p.product_id = f.product_key) oc
LEFT JOIN (SELECT DISTINCT order_id, review_score FROM fact_reviews) r ON r.order_id = oc.order_id
GROUP BY 1""")

# White space as Unicode defines it, spelled out for DuckDB's regular expressions.
_SPACE_CLASS = r"\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

REVIEW_COMMENT_RATE_SQL = with_star(extra=_DISTINCT_REVIEWS, select=f"""
SELECT review_score, CAST(count(*) AS BIGINT) AS reviews, CAST(count(*) FILTER (WHERE has) AS BIGINT) AS with_comment,
       {ratio_sql('count(*) FILTER (WHERE has)', 'count(*)')} AS comment_pct,
       {ratio_sql('sum(length(review_comment)) FILTER (WHERE has)', 'count(*) FILTER (WHERE has)', factor=1)}
         AS avg_comment_chars
FROM (SELECT TRY_CAST(review_score AS BIGINT) AS review_score, review_comment,
             coalesce(regexp_matches(review_comment, '[^{_SPACE_CLASS}]'), false) AS has FROM rv)
GROUP BY 1""")
