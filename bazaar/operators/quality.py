"""Data-quality profiling of the raw tables and the star.

These jobs measure how dirty the exports are (bad casts, duplicates, orphans,
spelling variants, outliers) and whether the star holds its grains and keys.
Each is a set of aggregations; multi-table reports union one small result
per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.plans.star_sql import money_sql, ts_sql, with_star
from pyspark.sql import types as T

from bazaar.functions.parse import money_fails, timestamp_fails
from bazaar.functions.text import fold_place
from bazaar.plans.rules import INVALID_STATUSES
from bazaar.sources.raw import RAW_COLUMNS, RAW_TABLES, RawTables

# Raw text columns that are cast downstream, with the rule that parses them.
CHECKED_COLUMNS: dict[str, dict[str, str]] = {
    "order_header": {
        "order_purchase_timestamp": "timestamp",
        "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
    },
    "order_items": {"shipping_limit_date": "timestamp", "price": "money", "freight_value": "money"},
    "order_payments": {"payment_value": "money"},
    "order_reviews": {"review_creation_date": "timestamp", "review_answer_timestamp": "timestamp"},
}


def _fails(rule: str, c: F.Column) -> F.Column:
    return timestamp_fails(c) if rule == "timestamp" else money_fails(c)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def quarantine_bad_rows(raw: RawTables) -> DataFrame:
    """One row per raw row and column whose text fails its cast, with the raw value.

    NULL never fails; the empty string does. Each table is scanned once: its
    checked columns are unpivoted into (column, value, fails) cells and the
    failing cells kept. Duplicate raw rows give duplicate output rows, so the
    quarantine mirrors the input exactly.
    """
    parts = []
    for table, cols in CHECKED_COLUMNS.items():
        df = raw.table(table)
        key = df.columns[0]
        cells = [
            F.struct(
                F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("raw_value"),
                _fails(rule, F.col(col).cast("string")).alias("fails"),
            )
            for col, rule in cols.items()
        ]
        parts.append(
            df.select(F.col(key).cast("string").alias("row_key"), F.explode(F.array(*cells)).alias("c"))
            .where(F.col("c.fails"))
            .select(F.lit(table).alias("table_name"), "row_key", "c.column_name", "c.raw_value")
        )
    return _union(parts)


def _profile_value(f: T.StructField) -> F.Column:
    """A column's value as text for distinct counting; -0.0 and 0.0 count as one number."""
    c = F.col(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def raw_profile(raw: RawTables) -> DataFrame:
    """Per raw column: rows, NULLs, empty strings, values failing their cast and distinct values.

    All columns of all tables are stacked into one long relation of
    (table, column, value) and reduced to value counts in a single
    aggregation, so exact distinct counts of every column cost one shuffle of
    (partially aggregated) distinct values rather than one pass per column.
    """
    parts = []
    for table in RAW_TABLES:
        df = raw.table(table)
        checked = CHECKED_COLUMNS.get(table, {})
        cells = []
        for f in df.schema.fields:
            c = F.col(f.name)
            text = isinstance(f.dataType, T.StringType)
            fails = _fails(checked[f.name], c.cast("string")) if f.name in checked else F.lit(False)
            cells.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    _profile_value(f).alias("v"),
                    ((c == F.lit("")) if text else F.lit(False)).alias("is_empty"),
                    fails.alias("fails"),
                )
            )
        parts.append(df.select(F.lit(table).alias("table_name"), F.explode(F.array(*cells)).alias("x")))
    long = reduce(lambda a, b: a.unionByName(b), parts).select(
        "table_name", "x.column_name", "x.v", "x.is_empty", "x.fails"
    )
    per_value = long.groupBy("table_name", "column_name", "v", "is_empty", "fails").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("is_empty"), F.col("n"))), F.lit(0)).cast("bigint").alias("empty"),
        F.coalesce(F.sum(F.when(F.col("fails"), F.col("n"))), F.lit(0)).cast("bigint").alias("unparseable"),
        F.count("v").cast("bigint").alias("distinct_values"),
    )


def duplicate_raw_rows(raw: RawTables) -> DataFrame:
    """Per raw table: rows, distinct rows, exact duplicates, distinct and repeated first-column keys.

    Each table is grouped once by all its columns (NULLs equal); partial
    aggregation folds copies map-side. Row and distinct-row counts come from
    that grouping, and the key statistics from a second, smaller grouping of
    its result by the first column.
    """
    parts = []
    for table in RAW_TABLES:
        df = raw.table(table)
        key = df.columns[0]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        rows = groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        )
        keys = (
            groups.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum("n").alias("kn"))
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
                F.count(F.when(F.col("kn") > 1, F.lit(1))).cast("bigint").alias("repeated_keys"),
            )
        )
        parts.append(
            rows.crossJoin(keys).select(
                F.lit(table).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                "distinct_keys",
                "repeated_keys",
            )
        )
    return _union(parts)


def status_profile(order_header: DataFrame) -> DataFrame:
    """How each raw status text maps to a cleaned status and validity, with row counts."""
    status = F.col("order_status")
    return order_header.groupBy("order_status").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "order_status",
        F.lower(status).alias("normalized_status"),
        (~F.lower(status).isin(*INVALID_STATUSES)).alias("is_valid_order"),
        "rows",
    )


def city_spelling_variants(order_customers: DataFrame) -> DataFrame:
    """Customer cities grouped by state and folded spelling, with raw variant counts."""
    return order_customers.groupBy("customer_state", fold_place("customer_city").alias("city_normalized")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("customer_city").cast("bigint").alias("variants"),
    )


def customer_multi_state(order_customers: DataFrame) -> DataFrame:
    """People whose buyer rows name two or more states."""
    per = order_customers.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_state").cast("bigint").alias("states"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("customer_id").cast("bigint").alias("orders"),
    )
    return per.where(F.col("states") >= 2)


def orphan_items(order_items: DataFrame, order_header: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Items whose order, product or seller is missing from the raw tables.

    The items' distinct keys are looked up first. Items then meet only the keys
    that are missing, so a seller or product with very many items and a row of
    its own is never gathered in one place. Repeated rows of the referenced
    tables can't multiply items.
    """
    items = order_items.select("order_id", F.col("order_item_id").try_cast("bigint").alias("order_item_id"), "product_id", "seller_id")
    missing = {}
    for df, key, flag in ((order_header, "order_id", "missing_order"), (products, "product_id", "missing_product"), (sellers, "seller_id", "missing_seller")):
        unknown = order_items.select(key).where(F.col(key).isNotNull()).distinct().join(df.select(key), on=key, how="left_anti")
        items = items.join(unknown.withColumn(flag, F.lit(True)), on=key, how="left")
        missing[flag] = F.col(key).isNull() | F.col(flag).isNotNull()
    flags = list(missing)
    out = items.select("order_id", "order_item_id", "product_id", "seller_id", *[c.alias(n) for n, c in missing.items()])
    return out.where(F.col(flags[0]) | F.col(flags[1]) | F.col(flags[2]))


def category_translation_gaps(products: DataFrame, category_translation: DataFrame, order_items: DataFrame) -> DataFrame:
    """Raw categories that end up 'unknown' (NULL or untranslated), with their products and items."""
    keys = category_translation.select("product_category_name").distinct()
    gaps = products.select("product_id", "product_category_name").join(keys, on="product_category_name", how="left_anti")
    items = order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        gaps.join(items, on="product_id", how="left")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("products"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("items"),
        )
    )


# Fact foreign keys and the dimension key each must resolve to.
FACT_KEYS = (
    ("fact_sales", "date_key", "dim_date", "date_key"),
    ("fact_sales", "customer_key", "dim_customer", "customer_unique_id"),
    ("fact_sales", "product_key", "dim_product", "product_id"),
    ("fact_sales", "seller_key", "dim_seller", "seller_id"),
    ("fact_sales", "order_id", "dim_order", "order_id"),
    ("fact_reviews", "date_key", "dim_date", "date_key"),
    ("fact_reviews", "customer_key", "dim_customer", "customer_unique_id"),
    ("fact_reviews", "order_id", "dim_order", "order_id"),
)


def fact_key_resolution(star) -> DataFrame:
    """For each fact foreign key: rows, NULL keys and keys without a dimension row.

    Fact keys are first counted per distinct value, so the anti join runs on
    key-unique relations however skewed the key is. Each fact is built once.
    """
    star = star.with_stored_facts(*(tuple(c for f, c, *_ in FACT_KEYS if f == fact) for fact in ("fact_sales", "fact_reviews")))
    parts = []
    for fact, col, dim, dim_key in FACT_KEYS:
        f = star.relation(fact)
        per_key = f.groupBy(F.col(col).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        dim_keys = star.relation(dim).select(F.col(dim_key).alias("k")).distinct()
        unresolved = per_key.where(F.col("k").isNotNull()).join(dim_keys, on="k", how="left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("unresolved")
        )
        totals = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        )
        parts.append(
            totals.crossJoin(unresolved).select(
                F.lit(fact).alias("fact_name"), F.lit(col).alias("key_column"), "rows", "null_keys", "unresolved"
            )
        )
    return _union(parts)


# Star tables and the columns that should identify a row.
GRAINS = (
    ("dim_date", ("date_key",)),
    ("dim_customer", ("customer_unique_id",)),
    ("dim_product", ("product_id",)),
    ("dim_seller", ("seller_id",)),
    ("dim_order", ("order_id",)),
    ("fact_sales", ("order_id", "order_item_id")),
    ("fact_reviews", ("order_id",)),
    ("stg_reviews", ("order_id",)),
)


def grain_uniqueness(star) -> DataFrame:
    """Rows, distinct grain values (NULL equal to NULL) and excess rows of each star table."""
    parts = []
    for table, cols in GRAINS:
        per = star.relation(table).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_grain"),
            ).select(
                F.lit(table).alias("table_name"),
                "rows",
                "distinct_grain",
                (F.col("rows") - F.col("distinct_grain")).alias("excess_rows"),
            )
        )
    return _union(parts)


# DuckDB statements of the same results, for tests.

STATUS_PROFILE_SQL = """
SELECT order_status, lower(order_status) AS normalized_status,
       NOT (lower(order_status) IN ('canceled', 'unavailable')) AS is_valid_order, CAST(count(*) AS BIGINT) AS rows
FROM order_header GROUP BY 1"""

CUSTOMER_MULTI_STATE_SQL = """
SELECT customer_unique_id, CAST(count(DISTINCT customer_state) AS BIGINT) AS states, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS orders
FROM order_customers GROUP BY 1 HAVING count(DISTINCT customer_state) >= 2"""

ORPHAN_ITEMS_SQL = """
SELECT * FROM (
  SELECT i.order_id, TRY_CAST(i.order_item_id AS BIGINT) AS order_item_id, i.product_id, i.seller_id,
         NOT EXISTS (SELECT 1 FROM order_header o WHERE o.order_id = i.order_id) AS missing_order,
         NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) AS missing_product,
         NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id) AS missing_seller
  FROM order_items i)
WHERE missing_order OR missing_product OR missing_seller"""

CATEGORY_TRANSLATION_GAPS_SQL = """
SELECT p.product_category_name, CAST(count(*) AS BIGINT) AS products, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS items
FROM products p LEFT JOIN (SELECT product_id, count(*) AS n FROM order_items GROUP BY 1) n ON n.product_id = p.product_id
WHERE p.product_category_name IS NULL
   OR p.product_category_name NOT IN (SELECT product_category_name FROM category_translation)
GROUP BY 1"""

DUPLICATE_RAW_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_rows,
       CAST((SELECT count(DISTINCT {k}) FROM {t}) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
         AS BIGINT) AS repeated_keys"""
    for t, k in (
        ("order_header", "order_id"),
        ("order_customers", "customer_id"),
        ("order_items", "order_id"),
        ("order_payments", "order_id"),
        ("order_reviews", "review_id"),
        ("products", "product_id"),
        ("sellers", "seller_id"),
        ("geolocation", "zip_prefix"),
        ("category_translation", "product_category_name"),
    )
)


def _checked_sql(table: str, col: str, rule: str) -> str:
    parsed = ts_sql(col) if rule == "timestamp" else money_sql(col)
    return f"({col} IS NOT NULL AND {parsed} IS NULL)"


QUARANTINE_BAD_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS row_key, '{c}' AS column_name, "
    f"CAST({c} AS VARCHAR) AS raw_value FROM {t} WHERE {_checked_sql(t, c, rule)}"
    for t, k in (("order_header", "order_id"), ("order_items", "order_id"), ("order_payments", "order_id"),
                 ("order_reviews", "review_id"))
    for c, rule in CHECKED_COLUMNS[t].items()
)

GRAIN_UNIQUENESS_SQL = with_star(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {t})) AS BIGINT) AS distinct_grain, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {t})) AS BIGINT) AS excess_rows "
    f"FROM {t}"
    for t, cols in GRAINS
))

FACT_KEY_RESOLUTION_SQL = with_star(" UNION ALL ".join(
    f"SELECT '{f}' AS fact_name, '{c}' AS key_column, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_keys, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {dk} FROM {d} WHERE {dk} IS NOT NULL)) "
    f"AS BIGINT) AS unresolved FROM {f}"
    for f, c, d, dk in FACT_KEYS
))

# Raw columns stored as numbers in the Parquet exports (all others are text).
NUMERIC_RAW_COLUMNS = {
    "order_items": ("order_item_id",),
    "order_payments": ("payment_sequential", "payment_installments"),
    "order_reviews": ("review_score",),
    "products": (
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "geolocation": ("lat", "lng"),
}


def _profile_sql(table: str, col: str) -> str:
    text = col not in NUMERIC_RAW_COLUMNS.get(table, ())
    empty = f"count(*) FILTER (WHERE {col} = '')" if text else "0"
    rule = CHECKED_COLUMNS.get(table, {}).get(col)
    bad = f"count(*) FILTER (WHERE {_checked_sql(table, col, rule)})" if rule else "0"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS nulls, CAST({empty} AS BIGINT) AS empty, "
        f"CAST({bad} AS BIGINT) AS unparseable, CAST(count(DISTINCT {col}) AS BIGINT) AS distinct_values FROM {table}"
    )


RAW_PROFILE_SQL = " UNION ALL ".join(_profile_sql(t, c) for t in RAW_TABLES for c in RAW_COLUMNS[t])
