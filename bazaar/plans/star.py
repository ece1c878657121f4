"""The star schema as a lazily built set of DataFrames over one set of raw tables.

Every relation is built on first use and memoised, so a job that needs both
facts builds the shared staging and order-to-person join once in its plan.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bazaar.plans import dimensions, facts, staging
from bazaar.session import cut_lineage, stored_table
from bazaar.sources.raw import RawTables

STAGING_VIEWS = ("stg_orders", "stg_order_items", "stg_customers", "stg_products", "stg_sellers", "stg_reviews")
DIMENSIONS = ("dim_date", "dim_customer", "dim_product", "dim_seller", "dim_order")
FACTS = ("fact_sales", "fact_reviews")
STAR_TABLES = DIMENSIONS + FACTS


class Star:
    """Staging, dimensions and facts derived from one set of raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(RawTables.from_parquet(spark, folder))

    def relation(self, name: str) -> DataFrame:
        """Any staging view, dimension or fact by name."""
        if name not in STAGING_VIEWS + STAR_TABLES:
            raise KeyError(f"unknown star relation {name!r}")
        return getattr(self, name)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.order_header)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw.order_items)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.order_customers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products, self.raw.category_translation)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw.sellers)

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw.order_reviews)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.stg_orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.stg_customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.stg_products)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return dimensions.dim_seller(self.stg_sellers)

    @cached_property
    def dim_order(self) -> DataFrame:
        return dimensions.dim_order(self.stg_orders)

    @cached_property
    def valid_item_totals(self) -> DataFrame:
        return facts.valid_item_totals(self.stg_order_items, self.stg_orders)

    def with_stored_totals(self) -> "Star":
        """This star with the totals of valid items computed once, for reports with several checks."""
        kept = copy(self)
        kept.__dict__["valid_item_totals"] = cut_lineage(self.valid_item_totals)
        return kept

    @cached_property
    def buying_orders(self) -> DataFrame:
        return facts.buying_orders(self.stg_orders, self.stg_customers)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return facts.fact_sales(self.stg_order_items, self.buying_orders)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return facts.fact_reviews(self.buying_orders, self.stg_reviews)

    def with_stored_orders(self) -> "Star":
        """This star with its buying orders joined and written once, for jobs that write both facts."""
        kept = Star(self.raw)
        kept.__dict__.update(self.__dict__)
        needed = ("order_id", "customer_key", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
        kept.__dict__["buying_orders"] = stored_table(self.buying_orders.select(*needed), "buying-orders")
        return kept

    def with_stored_facts(self, fact_sales: tuple[str, ...], fact_reviews: tuple[str, ...]) -> "Star":
        """This star with the named columns of both facts computed once, for reports of many parts."""
        kept = Star(self.raw)
        kept.__dict__.update(self.__dict__)
        kept.__dict__["fact_sales"] = cut_lineage(self.fact_sales.select(*fact_sales))
        kept.__dict__["fact_reviews"] = cut_lineage(self.fact_reviews.select(*fact_reviews))
        return kept


class StoredStar(Star):
    """A star whose dimensions and facts are read from written tables.

    Staging still comes from the raw tables; the seven star tables come from
    `tables`, a mapping from table name to DataFrame (e.g. Parquet read back
    after a build), so checks run on exactly what was written.
    """

    def __init__(self, raw: RawTables, tables: dict[str, DataFrame]):
        super().__init__(raw)
        for name in STAR_TABLES:
            self.__dict__[name] = tables[name]

    def with_stored_facts(self, fact_sales: tuple[str, ...], fact_reviews: tuple[str, ...]) -> "Star":
        return self
