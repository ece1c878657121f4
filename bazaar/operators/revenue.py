"""Revenue over the calendar: by day, month, year-over-year, month-over-month,
year to date and trailing 28 days.

All series are driven by dim_date, so every calendar day or month is present
and zero-filled. Fact rows are first reduced to one row per day (a partial
aggregation), so the calendar joins touch a calendar-sized relation only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.rounding import half_up_ratio, round_money, zero_money
from bazaar.plans.rules import is_realized
from bazaar.plans.star_sql import money_out, ratio_sql, with_star


def daily_sales(fact_sales: DataFrame) -> DataFrame:
    """Per purchase day: realized price, other price, freight and distinct orders."""
    price = F.col("price")
    return fact_sales.groupBy("date_key").agg(
        F.sum(F.when(is_realized(), price)).alias("realized"),
        F.sum(F.when(~is_realized(), price)).alias("in_progress"),
        F.sum("freight_value").alias("freight"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )


def _realized_by_day(fact_sales: DataFrame) -> DataFrame:
    return (
        fact_sales.where(is_realized() & F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(F.sum("price").alias("realized"))
    )


def _z(c: str) -> F.Column:
    return F.coalesce(F.col(c), zero_money())


def revenue_by_day(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily realized and in-progress revenue and order count for every calendar day."""
    daily = daily_sales(fact_sales).where(F.col("date_key").isNotNull())
    return dim_date.select("date_key").join(daily, on="date_key", how="left").select(
        "date_key",
        round_money(_z("realized")).alias("revenue_delivered"),
        round_money(_z("in_progress")).alias("revenue_in_progress"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
    )


def revenue_by_month(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly realized, in-progress revenue and freight, every calendar month present.

    Sales with an unparsed purchase time form one extra row with a NULL month.
    """
    price = F.col("price")
    monthly = fact_sales.groupBy(F.date_format("date_key", "yyyy-MM").alias("year_month")).agg(
        F.sum(F.when(is_realized(), price)).alias("realized"),
        F.sum(F.when(~is_realized(), price)).alias("in_progress"),
        F.sum("freight_value").alias("freight"),
    )
    months = dim_date.select("year_month").distinct()
    return months.join(monthly, on="year_month", how="full").select(
        "year_month",
        round_money(_z("realized")).alias("revenue_delivered"),
        round_money(_z("in_progress")).alias("revenue_in_progress"),
        round_money(_z("freight")).alias("freight"),
    )


def _realized_by_month(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Realized revenue for every calendar month, 0 when none (unrounded)."""
    daily = _realized_by_day(fact_sales)
    per_day = dim_date.select("date_key", "year_month", "year", "month").join(daily, on="date_key", how="left")
    return per_day.groupBy("year_month", "year", "month").agg(F.sum(_z("realized")).alias("revenue"))


def revenue_yoy(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Realized revenue of each year against the year before, over the month-day span both cover.

    Each year's span is its first and last calendar day as month*100+day; the
    shared span runs from the larger first day to the smaller last day.
    """
    days = dim_date.select("date_key", "year", (F.col("month") * 100 + F.col("day")).alias("mmdd"))
    spans = days.groupBy("year").agg(F.min("mmdd").alias("lo"), F.max("mmdd").alias("hi"))
    prior = spans.select((F.col("year") + 1).alias("year"), F.col("lo").alias("plo"), F.col("hi").alias("phi"))
    pairs = spans.join(prior, on="year").select(
        "year",
        F.greatest("lo", "plo").alias("from_mmdd"),
        F.least("hi", "phi").alias("to_mmdd"),
    ).where(F.col("from_mmdd") <= F.col("to_mmdd"))

    daily = days.join(_realized_by_day(fact_sales), on="date_key", how="inner").select("year", "mmdd", "realized")

    # Each day counts for its own year and, as the year before, for the next one.
    none = F.lit(None).cast("decimal(38,9)")
    own = F.struct(F.col("year"), F.col("realized").cast("decimal(38,9)").alias("revenue"), none.alias("prior_revenue"))
    next_year = F.struct((F.col("year") + 1).alias("year"), none.alias("revenue"), F.col("realized").cast("decimal(38,9)").alias("prior_revenue"))
    counted = daily.select("mmdd", F.explode(F.array(own, next_year)).alias("c")).select("mmdd", "c.*").alias("d")
    p = pairs.alias("p")
    inside = (F.col("p.year") == F.col("d.year")) & F.col("d.mmdd").between(F.col("p.from_mmdd"), F.col("p.to_mmdd"))
    joined = p.join(counted, on=inside, how="left").groupBy("p.year", "p.from_mmdd", "p.to_mmdd").agg(
        F.sum("revenue").alias("revenue"), F.sum("prior_revenue").alias("prior_revenue")
    )
    rev, prv = _z("revenue"), _z("prior_revenue")
    return joined.select(
        F.col("year").cast("bigint").alias("year"),
        F.col("from_mmdd").cast("bigint").alias("from_mmdd"),
        F.col("to_mmdd").cast("bigint").alias("to_mmdd"),
        round_money(rev).alias("revenue"),
        round_money(prv).alias("prior_revenue"),
        half_up_ratio(rev - prv, prv).alias("yoy_pct"),
    )


def revenue_mom_growth(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Realized revenue of each calendar month against the previous month.

    The previous month is found with an equi-join on a month index, not a
    global window, so no step funnels all months through one task.
    """
    monthly = _realized_by_month(fact_sales, dim_date).select(
        "year_month", "revenue", (F.col("year") * 12 + F.col("month") - 1).alias("mi")
    )
    prev = monthly.select((F.col("mi") + 1).alias("mi"), F.col("revenue").alias("prior_revenue"))
    joined = monthly.join(prev, on="mi", how="left")
    return joined.select(
        "year_month",
        round_money(F.col("revenue")).alias("revenue"),
        round_money(F.col("prior_revenue")).alias("prior_revenue"),
        half_up_ratio(F.col("revenue") - F.col("prior_revenue"), F.col("prior_revenue")).alias("mom_pct"),
    )


def revenue_ytd_cumulative(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Realized revenue per month and cumulated from January of the same year.

    The running sum is a window partitioned by year over at most twelve
    month rows per partition.
    """
    monthly = _realized_by_month(fact_sales, dim_date)
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year_month",
        round_money(F.col("revenue")).alias("revenue_month"),
        round_money(F.sum("revenue").over(ytd)).alias("revenue_ytd"),
    )


def rolling_28d_revenue(fact_sales: DataFrame, dim_date: DataFrame, days: int = 28) -> DataFrame:
    """Trailing 28-day realized revenue for every calendar day.

    Each day's revenue is spread to the 28 days whose window contains it and
    summed per target day: an equi-grouping that parallelises across days,
    instead of one ordered window over the whole calendar.
    """
    daily = _realized_by_day(fact_sales)
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "date_key", "realized"
    ).select(F.date_add("date_key", F.col("k")).alias("date_key"), "realized")
    trailing = spread.groupBy("date_key").agg(F.sum("realized").alias("r28"))
    cal = dim_date.select("date_key")
    return (
        cal.join(daily, on="date_key", how="left")
        .join(trailing, on="date_key", how="left")
        .select(
            "date_key",
            round_money(_z("realized")).alias("revenue_day"),
            round_money(_z("r28")).alias("revenue_28d"),
        )
    )


# DuckDB statements of the same series, for tests.

REVENUE_BY_DAY_SQL = with_star(f"""
SELECT d.date_key, {money_out("coalesce(s.r, 0)")} AS revenue_delivered,
       {money_out("coalesce(s.p, 0)")} AS revenue_in_progress, CAST(coalesce(s.o, 0) AS BIGINT) AS orders
FROM dim_date d LEFT JOIN (
  SELECT date_key, sum(price) FILTER (WHERE order_status = 'delivered') AS r,
         sum(price) FILTER (WHERE order_status <> 'delivered') AS p, count(DISTINCT order_id) AS o
  FROM fact_sales GROUP BY date_key) s ON d.date_key = s.date_key""")

REVENUE_BY_MONTH_SQL = with_star(f"""
SELECT coalesce(m.year_month, s.ym) AS year_month, {money_out("coalesce(s.r, 0)")} AS revenue_delivered,
       {money_out("coalesce(s.p, 0)")} AS revenue_in_progress, {money_out("coalesce(s.f, 0)")} AS freight
FROM (SELECT DISTINCT year_month FROM dim_date) m FULL JOIN (
  SELECT strftime(date_key, '%Y-%m') AS ym, sum(price) FILTER (WHERE order_status = 'delivered') AS r,
         sum(price) FILTER (WHERE order_status <> 'delivered') AS p, sum(freight_value) AS f
  FROM fact_sales GROUP BY 1) s ON m.year_month = s.ym""")

_MONTHLY_REALIZED = """
monthly AS (
  SELECT d.year_month, d.year, d.month, coalesce(sum(s.r), 0) AS revenue
  FROM dim_date d LEFT JOIN (SELECT date_key, sum(price) AS r FROM fact_sales
                             WHERE order_status = 'delivered' GROUP BY date_key) s ON d.date_key = s.date_key
  GROUP BY 1, 2, 3)"""

REVENUE_MOM_GROWTH_SQL = with_star(extra=_MONTHLY_REALIZED, select=f"""
SELECT a.year_month, {money_out('a.revenue')} AS revenue, {money_out('b.revenue')} AS prior_revenue,
       {ratio_sql('a.revenue - b.revenue', 'b.revenue')} AS mom_pct
FROM monthly a LEFT JOIN monthly b ON a.year * 12 + a.month - 1 = b.year * 12 + b.month""")

REVENUE_YTD_CUMULATIVE_SQL = with_star(extra=_MONTHLY_REALIZED, select=f"""
SELECT year_month, {money_out('revenue')} AS revenue_month,
       {money_out('sum(revenue) OVER (PARTITION BY year ORDER BY month)')} AS revenue_ytd
FROM monthly""")

ROLLING_28D_REVENUE_SQL = with_star(extra="""
daily AS (SELECT d.date_key, coalesce(s.r, 0) AS r FROM dim_date d LEFT JOIN (
    SELECT date_key, sum(price) AS r FROM fact_sales WHERE order_status = 'delivered' GROUP BY date_key) s
  ON d.date_key = s.date_key)""", select=f"""
SELECT a.date_key, {money_out('any_value(a.r)')} AS revenue_day, {money_out('sum(b.r)')} AS revenue_28d
FROM daily a JOIN daily b ON b.date_key BETWEEN a.date_key - 27 AND a.date_key
GROUP BY a.date_key""")

REVENUE_YOY_SQL = with_star(extra="""
days AS (SELECT date_key, year, month * 100 + day AS mmdd FROM dim_date),
spans AS (SELECT year, min(mmdd) AS lo, max(mmdd) AS hi FROM days GROUP BY year),
pairs AS (SELECT a.year, greatest(a.lo, b.lo) AS f, least(a.hi, b.hi) AS t
          FROM spans a JOIN spans b ON b.year = a.year - 1 WHERE greatest(a.lo, b.lo) <= least(a.hi, b.hi)),
daily AS (SELECT d.year, d.mmdd, s.r FROM days d JOIN (
    SELECT date_key, sum(price) AS r FROM fact_sales WHERE order_status = 'delivered' GROUP BY date_key) s
  ON d.date_key = s.date_key),
sums AS (SELECT p.year, p.f, p.t,
    coalesce((SELECT sum(r) FROM daily x WHERE x.year = p.year AND x.mmdd BETWEEN p.f AND p.t), 0) AS rev,
    coalesce((SELECT sum(r) FROM daily x WHERE x.year = p.year - 1 AND x.mmdd BETWEEN p.f AND p.t), 0) AS prv
  FROM pairs p)""", select=f"""
SELECT CAST(year AS BIGINT) AS year, CAST(f AS BIGINT) AS from_mmdd, CAST(t AS BIGINT) AS to_mmdd,
       {money_out('rev')} AS revenue, {money_out('prv')} AS prior_revenue, {ratio_sql('rev - prv', 'prv')} AS yoy_pct
FROM sums""")
