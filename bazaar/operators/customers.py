"""People: repeat buying, first against returning orders, cohorts, lifetime,
recency-frequency-monetary scores and the wait between orders.

People are counted by customer_unique_id (customer_key in the facts). One
person can hold a large share of all orders, so nothing here sorts or
collects a person's rows in one task: per-person measures are partial
aggregations, and sequence logic runs on per-person calendar days, whose
number is bounded by the calendar rather than by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import month_index, year_month
from bazaar.functions.rounding import half_up_mean, half_up_ratio, round_money, zero_money
from bazaar.operators.ranking import rank_scores
from bazaar.plans.rules import is_realized
from bazaar.plans.star_sql import money_out, ratio_sql, with_star
from bazaar.session import cut_lineage


def person_orders(fact_sales: DataFrame) -> DataFrame:
    """Distinct (customer_key, order_id, date_key) of the sales fact."""
    return fact_sales.select("customer_key", "order_id", "date_key").distinct()


def repeat_rate(fact_sales: DataFrame) -> DataFrame:
    """Share of people with two or more distinct valid orders."""
    per = fact_sales.groupBy("customer_key").agg(F.count_distinct("order_id").alias("n"))
    agg = per.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count(F.when(F.col("n") >= 2, F.lit(1))).cast("bigint").alias("repeat_customers"),
    )
    return agg.select(
        "customers", "repeat_customers", half_up_ratio(F.col("repeat_customers"), F.col("customers")).alias("repeat_pct")
    )


def first_orders(orders: DataFrame) -> DataFrame:
    """Each person's first order by date (NULL dates last), then order id."""
    first = orders.groupBy("customer_key").agg(
        F.min(F.struct(F.col("date_key").isNull().alias("nd"), F.col("date_key"), F.col("order_id"))).alias("f")
    )
    return first.select("customer_key", F.col("f.date_key").alias("first_date"), F.col("f.order_id").alias("first_order"))


def new_vs_returning(fact_sales: DataFrame) -> DataFrame:
    """Per purchase month, orders from first-time buyers against returning buyers.

    Orders are counted per (person, month) first; the join with each person's
    first order then touches at most one row per person and month.
    """
    orders = person_orders(fact_sales)
    per_month = orders.groupBy("customer_key", year_month("date_key").alias("year_month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    first = first_orders(orders).select("customer_key", year_month("first_date").alias("first_month"))
    joined = per_month.join(first, on="customer_key", how="inner")
    is_first_month = F.col("year_month").eqNullSafe(F.col("first_month"))
    new = F.when(is_first_month, F.lit(1)).otherwise(F.lit(0))
    returning = F.col("n") - new
    return joined.groupBy("year_month").agg(
        F.sum(new).cast("bigint").alias("new_orders"),
        F.sum(returning).cast("bigint").alias("returning_orders"),
        F.count(F.when(returning > 0, F.lit(1))).cast("bigint").alias("returning_customers"),
    )


def cohort_retention(fact_sales: DataFrame) -> DataFrame:
    """Monthly first-purchase cohorts and the share of each cohort active in later months."""
    active = (
        fact_sales.where(F.col("date_key").isNotNull())
        .select("customer_key", month_index("date_key").alias("mi"))
        .distinct()
    )
    cohorts = active.groupBy("customer_key").agg(F.min("mi").alias("ci"))
    sizes = cohorts.groupBy("ci").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    cells = (
        active.join(cohorts, on="customer_key")
        .groupBy("ci", (F.col("mi") - F.col("ci")).alias("month_offset"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"))
    )
    label = F.format_string("%04d-%02d", (F.col("ci") / 12).cast("int"), (F.col("ci") % 12 + 1).cast("int"))
    return cells.join(sizes, on="ci").select(
        label.alias("cohort"),
        F.col("month_offset").cast("bigint").alias("month_offset"),
        "cohort_size",
        "active_customers",
        half_up_ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def customer_lifetime(fact_sales: DataFrame) -> DataFrame:
    """Per person: orders, items, realized revenue and first and last purchase dates."""
    return fact_sales.groupBy("customer_key").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("items"),
        round_money(F.coalesce(F.sum(F.when(is_realized(), F.col("price"))), zero_money())).alias("revenue_delivered"),
        F.min("date_key").alias("first_purchase"),
        F.max("date_key").alias("last_purchase"),
    )


def rfm_measures(fact_sales: DataFrame) -> DataFrame:
    """Per buying person: recency_days, frequency and exact monetary value of delivered sales.

    Recency counts days from the latest purchase date of the whole fact to the
    person's latest delivered purchase.
    """
    ref = fact_sales.agg(F.max("date_key").alias("ref_date"))
    per = (
        fact_sales.where(is_realized())
        .groupBy("customer_key")
        .agg(
            F.max("date_key").alias("last_date"),
            F.count_distinct("order_id").cast("bigint").alias("frequency"),
            F.coalesce(F.sum("price"), zero_money()).alias("monetary_exact"),
        )
    )
    return per.crossJoin(ref).select(
        "customer_key",
        F.datediff("ref_date", "last_date").cast("bigint").alias("recency_days"),
        "frequency",
        "monetary_exact",
    )


def customer_rfm(fact_sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per buying person with scores 1 to 5.

    Scores are exact rank quintiles of the values as shown: equal values, money
    to the cent, share a score and recent buyers score high. See bazaar.operators.ranking for how ranks are found
    without sorting all people in one task. The per-person measures feed a
    quantile sketch pass and the main pass, so they are checkpointed once.
    """
    m = rank_scores(
        cut_lineage(rfm_measures(fact_sales).withColumn("monetary", round_money(F.col("monetary_exact")))),
        [("recency_days", "r_score", True), ("frequency", "f_score", False), ("monetary", "m_score", False)],
    )
    return m.select(
        "customer_key",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
    )


def order_gaps(fact_sales: DataFrame) -> DataFrame:
    """Gap lengths between consecutive orders of each person, as (gap_days, freq).

    Orders on one day give freq-many gaps of 0; between consecutive purchase
    days of a person there is one gap. The window runs over a person's
    distinct purchase days only.
    """
    orders = person_orders(fact_sales).where(F.col("date_key").isNotNull())
    per_day = orders.groupBy("customer_key", "date_key").agg(F.count(F.lit(1)).alias("n"))
    same_day = per_day.where(F.col("n") > 1).select(F.lit(0).alias("gap_days"), (F.col("n") - 1).alias("freq"))
    w = Window.partitionBy("customer_key").orderBy("date_key")
    steps = per_day.select(F.datediff(F.col("date_key"), F.lag("date_key").over(w)).alias("gap_days")).where(
        F.col("gap_days").isNotNull()
    )
    between = steps.groupBy("gap_days").agg(F.count(F.lit(1)).alias("freq"))
    return same_day.groupBy("gap_days").agg(F.sum("freq").alias("freq")).unionByName(between)


def days_between_orders(fact_sales: DataFrame) -> DataFrame:
    """How long repeat buyers wait between consecutive orders: count, mean and median gap."""
    orders = person_orders(fact_sales).where(F.col("date_key").isNotNull())
    people = orders.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.when(F.col("n") >= 2, F.lit(1))).cast("bigint").alias("repeat_customers")
    )
    gaps = order_gaps(fact_sales).groupBy("gap_days").agg(F.sum("freq").cast("bigint").alias("freq"))
    stats = gaps.agg(
        F.sum("freq").cast("bigint").alias("gaps"),
        F.sum(F.col("gap_days").cast("decimal(38,0)") * F.col("freq")).alias("total"),
        F.percentile(F.col("gap_days"), 0.5, F.col("freq")).alias("median_gap_days"),
    )
    return people.crossJoin(stats).select(
        "repeat_customers",
        F.coalesce(F.col("gaps"), F.lit(0)).cast("bigint").alias("gaps"),
        half_up_mean(F.col("total"), F.col("gaps")).alias("avg_gap_days"),
        F.col("median_gap_days").cast("double").alias("median_gap_days"),
    )


def time_to_second_order(fact_sales: DataFrame) -> DataFrame:
    """Share of buyers who order again within a number of days (Kaplan-Meier estimate).

    One row for each number of days after which someone returned. Buyers
    without a second order are undecided: they count as at risk for as long as
    the data has watched them, not as lost. A person's orders are reduced to
    calendar days first, so one account with very many orders stays small.
    """
    daily = person_orders(fact_sales).where(F.col("date_key").isNotNull()).groupBy("customer_key", "date_key").agg(F.count(F.lit(1)).alias("orders"))
    people = daily.groupBy("customer_key").agg(F.sort_array(F.collect_list(F.struct("date_key", "orders"))).alias("days"), F.max("date_key").alias("latest"))
    first, second = F.get("days", F.lit(0)), F.get("days", F.lit(1))
    back = F.when(first["orders"] > 1, 0).otherwise(F.datediff(second["date_key"], first["date_key"]))
    waits = people.groupBy(first["date_key"].alias("since"), back.alias("back")).agg(F.count(F.lit(1)).alias("people"), F.max("latest").alias("latest"))

    # From here on there are no more rows than pairs of calendar days.
    watched = F.datediff(F.max("latest").over(Window.partitionBy()), F.col("since"))
    ended = waits.select(F.coalesce("back", watched).cast("bigint").alias("days"), "people", F.when(F.col("back").isNotNull(), F.col("people")).alias("back"))
    by_days = ended.groupBy("days").agg(F.sum("people").alias("people"), F.coalesce(F.sum("back"), F.lit(0)).alias("returned"))
    risk = by_days.select("days", "returned", F.sum("people").over(Window.orderBy(F.desc("days"))).alias("at_risk"))
    staying = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return risk.select("days", "at_risk", "returned", (1 - staying).alias("returned_share")).where("returned > 0")


# DuckDB statements of the same results, for tests; rank scores by brute force.

REPEAT_RATE_SQL = with_star(f"""
SELECT customers, repeat_customers, {ratio_sql('repeat_customers', 'customers')} AS repeat_pct FROM (
  SELECT CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers
  FROM (SELECT customer_key, count(DISTINCT order_id) AS n FROM fact_sales GROUP BY 1))""")

NEW_VS_RETURNING_SQL = with_star("""
SELECT strftime(date_key, '%Y-%m') AS year_month,
       CAST(count(*) FILTER (WHERE rk = 1) AS BIGINT) AS new_orders,
       CAST(count(*) FILTER (WHERE rk > 1) AS BIGINT) AS returning_orders,
       CAST(count(DISTINCT customer_key) FILTER (WHERE rk > 1) AS BIGINT) AS returning_customers
FROM (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY date_key NULLS LAST, order_id) AS rk
      FROM (SELECT DISTINCT customer_key, order_id, date_key FROM fact_sales))
GROUP BY 1""")

COHORT_RETENTION_SQL = with_star(f"""
SELECT cohort, CAST(month_offset AS BIGINT) AS month_offset, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active AS BIGINT) AS active_customers, {ratio_sql('active', 'cohort_size')} AS retention_pct
FROM (SELECT strftime(c.first_month, '%Y-%m') AS cohort,
             date_diff('month', c.first_month, a.m) AS month_offset,
             count(DISTINCT a.customer_key) AS active, any_value(z.n) AS cohort_size
      FROM (SELECT DISTINCT customer_key, date_trunc('month', date_key) AS m FROM fact_sales WHERE date_key IS NOT NULL) a
      JOIN (SELECT customer_key, min(date_trunc('month', date_key)) AS first_month FROM fact_sales
            WHERE date_key IS NOT NULL GROUP BY 1) c ON a.customer_key = c.customer_key
      JOIN (SELECT first_month, count(*) AS n FROM (SELECT customer_key, min(date_trunc('month', date_key)) AS first_month
            FROM fact_sales WHERE date_key IS NOT NULL GROUP BY 1) GROUP BY 1) z ON z.first_month = c.first_month
      GROUP BY 1, 2)""")

CUSTOMER_LIFETIME_SQL = with_star(f"""
SELECT customer_key, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS items,
       {money_out("coalesce(sum(price) FILTER (WHERE order_status = 'delivered'), 0)")} AS revenue_delivered,
       min(date_key) AS first_purchase, max(date_key) AS last_purchase
FROM fact_sales GROUP BY 1""")

CUSTOMER_RFM_SQL = with_star("""
SELECT customer_key, recency_days, frequency, CAST(round(monetary, 2) AS DOUBLE) AS monetary,
       CASE WHEN recency_days IS NOT NULL THEN CAST(1 + (5 * (r_rank - 1)) // count(recency_days) OVER () AS BIGINT) END AS r_score,
       CAST(1 + (5 * (f_rank - 1)) // count(*) OVER () AS BIGINT) AS f_score,
       CAST(1 + (5 * (m_rank - 1)) // count(*) OVER () AS BIGINT) AS m_score
FROM (SELECT *, CASE WHEN recency_days IS NOT NULL THEN rank() OVER (ORDER BY recency_days DESC NULLS LAST) END AS r_rank,
             rank() OVER (ORDER BY frequency) AS f_rank, rank() OVER (ORDER BY round(monetary, 2)) AS m_rank
      FROM (SELECT customer_key,
                   CAST((SELECT max(date_key) FROM fact_sales) - max(date_key) AS BIGINT) AS recency_days,
                   CAST(count(DISTINCT order_id) AS BIGINT) AS frequency, coalesce(sum(price), 0) AS monetary
            FROM fact_sales WHERE order_status = 'delivered' GROUP BY 1))""")

DAYS_BETWEEN_ORDERS_SQL = with_star(extra="""
seq AS (SELECT customer_key, date_key,
                 date_key - lag(date_key) OVER (PARTITION BY customer_key ORDER BY date_key, order_id) AS gap
          FROM (SELECT DISTINCT customer_key, order_id, date_key FROM fact_sales WHERE date_key IS NOT NULL))""",
select=f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_key FROM seq GROUP BY 1 HAVING count(*) >= 2))
         AS repeat_customers,
       CAST(count(gap) AS BIGINT) AS gaps, {ratio_sql('sum(gap)', 'count(gap)', factor=1)} AS avg_gap_days,
       CAST(median(gap) AS DOUBLE) AS median_gap_days
FROM seq""")

TIME_TO_SECOND_ORDER_SQL = with_star(extra="""
ranked AS (SELECT customer_key, date_key, row_number() OVER (PARTITION BY customer_key ORDER BY date_key, order_id) AS n
           FROM (SELECT DISTINCT customer_key, order_id, date_key FROM fact_sales WHERE date_key IS NOT NULL)),
waits AS (SELECT max(date_key) FILTER (WHERE n = 2) IS NOT NULL AS back,
            coalesce(max(date_key) FILTER (WHERE n = 2), (SELECT max(date_key) FROM ranked)) - min(date_key) AS days
          FROM ranked WHERE n <= 2 GROUP BY customer_key),
risk AS (SELECT days, (SELECT count(*) FROM waits o WHERE o.days >= d.days) AS at_risk, count(*) AS returned FROM waits d WHERE back GROUP BY 1)""",
select="""
SELECT days, at_risk, returned, 1 - (SELECT product(1 - e.returned / e.at_risk) FROM risk e WHERE e.days <= risk.days) AS returned_share FROM risk""")
