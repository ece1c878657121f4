"""Incremental maintenance of the star: merge newly arrived raw rows instead of rebuilding.

New rows of orders, items, buyer rows and reviews only change the star for
the orders and people they touch:

- affected orders: ids in the new order, item and review rows, plus orders
  whose buyer id appears in the new buyer rows;
- affected people: person ids of the new buyer rows;
- affected products: ids of new product rows, plus products whose category
  gets a new translation row;
- affected sellers: ids of new seller rows.

The facts and the order dimension are recomputed for the affected orders
only, from the raw tables restricted to them by semi joins, and replace
those orders' rows; dim_customer, dim_product and dim_seller are recomputed
for their affected keys; the calendar follows the merged order dimension.
The merged star equals a full rebuild over all raw rows. Only the arrivals'
keys are computed anew; publishing still writes every table whole, and the
checks read them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.checks import reconciliation_report
from bazaar.plans import dimensions, publish, staging
from bazaar.plans.build import read_table, write_table
from bazaar.plans.star import STAR_TABLES, Star, StoredStar
from bazaar.session import stored_table
from bazaar.sources.raw import RawTables

# Raw tables whose new rows the merge accepts.
ARRIVING_TABLES = (
    "order_header",
    "order_items",
    "order_customers",
    "order_reviews",
    "products",
    "sellers",
    "category_translation",
)


def affected_orders(raw_all: RawTables, new: dict[str, DataFrame]) -> DataFrame:
    """Distinct order ids whose star rows may change with the new rows."""
    ids = [new[t].select("order_id") for t in ("order_header", "order_items", "order_reviews") if t in new]
    if not ids and "order_customers" not in new:
        return raw_all.order_header.select("order_id").limit(0)
    if "order_customers" in new:
        buyers = new["order_customers"].select("customer_id").distinct()
        ids.append(raw_all.order_header.join(buyers, on="customer_id", how="left_semi").select("order_id"))
    return reduce(lambda a, b: a.unionByName(b), ids).where(F.col("order_id").isNotNull()).distinct()


def affected_products(raw_all: RawTables, new: dict[str, DataFrame]) -> DataFrame | None:
    """Distinct product ids whose dim_product row may change, or None when no product data arrived."""
    ids = []
    if "products" in new:
        ids.append(new["products"].select("product_id"))
    if "category_translation" in new:
        cats = new["category_translation"].select("product_category_name").distinct()
        ids.append(raw_all.products.join(cats, on="product_category_name", how="left_semi").select("product_id"))
    if not ids:
        return None
    return reduce(lambda a, b: a.unionByName(b), ids).where(F.col("product_id").isNotNull()).distinct()


def _calendar(dim_order: DataFrame) -> DataFrame:
    return dimensions.calendar(dim_order.where(F.col("purchase_date").isNotNull()), "purchase_date")


def merge_star(
    spark: SparkSession, current: dict[str, DataFrame], raw_all: RawTables, new: dict[str, DataFrame]
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The merged star tables and, per table, the keys that were recomputed.

    `current` holds the seven published star tables, `raw_all` the raw
    tables including the new rows, `new` the newly arrived rows by table.
    """
    # Every table is merged by these keys, so they are found once.
    orders = stored_table(affected_orders(raw_all, new), "affected-orders")
    header = stored_table(raw_all.order_header.join(orders, on="order_id", how="left_semi"), "affected-headers")
    buyer_ids = header.select("customer_id").distinct()
    touched = RawTables.from_frames(
        {
            "order_header": header,
            "order_items": raw_all.order_items.join(orders, on="order_id", how="left_semi"),
            "order_reviews": raw_all.order_reviews.join(orders, on="order_id", how="left_semi"),
            "order_customers": raw_all.order_customers.join(buyer_ids, on="customer_id", how="left_semi"),
        }
    )
    part = Star(touched).with_stored_orders()

    def replace(table: str, key: str, keys: DataFrame, fresh: DataFrame) -> DataFrame:
        kept = current[table].join(keys.withColumnRenamed(keys.columns[0], key), on=key, how="left_anti")
        return kept.unionByName(fresh)

    merged = {
        "fact_sales": replace("fact_sales", "order_id", orders, part.fact_sales),
        "fact_reviews": replace("fact_reviews", "order_id", orders, part.fact_reviews),
        "dim_order": replace("dim_order", "order_id", orders, part.dim_order),
        "dim_product": current["dim_product"],
        "dim_seller": current["dim_seller"],
    }
    products = affected_products(raw_all, new)
    if products is not None:
        products = stored_table(products, "affected-products")
        their_products = raw_all.products.join(products, on="product_id", how="left_semi")
        merged["dim_product"] = replace(
            "dim_product",
            "product_id",
            products,
            dimensions.dim_product(staging.stg_products(their_products, raw_all.category_translation)),
        )
    if "sellers" in new:
        seller_ids = new["sellers"].select("seller_id").where(F.col("seller_id").isNotNull()).distinct()
        seller_ids = stored_table(seller_ids, "affected-sellers")
        their_sellers = raw_all.sellers.join(seller_ids, on="seller_id", how="left_semi")
        merged["dim_seller"] = replace(
            "dim_seller", "seller_id", seller_ids, dimensions.dim_seller(staging.stg_sellers(their_sellers))
        )
    people = (
        new["order_customers"].select("customer_unique_id").where(F.col("customer_unique_id").isNotNull()).distinct()
        if "order_customers" in new
        else current["dim_customer"].select("customer_unique_id").limit(0)
    )
    people = stored_table(people, "affected-people")
    their_rows = raw_all.order_customers.join(people, on="customer_unique_id", how="left_semi")
    merged["dim_customer"] = replace(
        "dim_customer", "customer_unique_id", people, dimensions.dim_customer(Star(RawTables.from_frames({"order_customers": their_rows})).stg_customers)
    )
    merged["dim_date"] = _calendar(merged["dim_order"])
    keys = {"orders": orders, "people": people}
    if products is not None:
        keys["products"] = products
    if "sellers" in new:
        keys["sellers"] = seller_ids
    return {t: merged[t] for t in STAR_TABLES}, keys


def merge_into_published(spark: SparkSession, raw_all: RawTables, new: dict[str, DataFrame], target: str) -> DataFrame:
    """Merge new raw rows into the star published under `target` and publish the result.

    The eight checks run again on the merged tables, and their report is
    published with them. Facts stored in one folder per day stay so.
    Returns one row per star table: its row count after the merge and the
    number of keys (orders, people, products, sellers or days) recomputed for it.
    """
    current = publish.read_published_together(spark, target, tuple(STAR_TABLES))
    merged, keys = merge_star(spark, current, raw_all, new)
    version = publish.new_version()
    # The calendar comes last: it follows the orders as written.
    for t in sorted(STAR_TABLES, key=lambda t: t == "dim_date"):
        if t == "dim_date":
            merged[t] = _calendar(read_table(spark, target, "dim_order", version, merged["dim_order"].columns))
        write_table(merged[t], target, t, version, publish.is_partitioned(spark, target, t))
    written = StoredStar(raw_all, {t: read_table(spark, target, t, version, merged[t].columns) for t in STAR_TABLES})
    publish.write_version(reconciliation_report(written), target, "reconciliation_report", version)
    publish.publish(spark, target, version)
    key_counts = {name: df.agg(F.count(F.lit(1)).alias("n")) for name, df in keys.items()}
    key_of = {"fact_sales": "orders", "fact_reviews": "orders", "dim_order": "orders", "dim_customer": "people",
              "dim_product": "products", "dim_seller": "sellers"}
    parts = []
    for t in STAR_TABLES:
        rows = publish.read_published(spark, target, t).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        if key_of.get(t) in key_counts:
            merged_keys = key_counts[key_of[t]]
        elif t == "dim_date":
            merged_keys = rows.select(F.col("rows").alias("n"))
        else:
            merged_keys = rows.select(F.lit(0).alias("n"))
        parts.append(
            rows.crossJoin(merged_keys).select(
                F.lit(t).alias("table_name"), "rows", F.col("n").cast("bigint").alias("merged_keys")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
