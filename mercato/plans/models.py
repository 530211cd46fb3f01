"""Build every model from the raw tables: 4 staging views, 5 intermediate views, 4 marts.

The models are lazy DataFrames wired together by function calls, so each mart is
one Catalyst plan from the raw scans to the aggregate: filters and column
pruning reach the Parquet scans and no intermediate result is materialized.
Views are registered by name; marts are written as full-refresh tables.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators import intermediate, marts, staging
from mercato.sources.tables import TableVersion, publish_table, publish_view, read_table, write_version

log = logging.getLogger(__name__)

VIEW_NAMES = (
    "stg_orders", "stg_order_items", "stg_customers", "stg_products",
    "int_orders_clean", "int_products_clean", "int_order_items_sales",
    "int_orders_join_customers", "int_order_items_join_orders",
)
MART_NAMES = (
    "fact_orders", "fact_orders_geography", "fact_seller_performance",
    "fact_product_performance",
)

# What each column of a mart holds; stored with the tables.
MART_COLUMNS: dict[str, dict[str, str]] = {
    "fact_orders": {
        "order_purchase_year": "Year of purchase on the Sao Paulo clock; NULL if the purchase time is unknown",
        "order_status": "Status as stored: shipped, approved or delivered",
        "cnt_distinct_order": "Number of different orders",
        "cnt_distinct_customer": "Number of different customer accounts (a person may have several)",
    },
    "fact_orders_geography": {
        "order_purchase_year": "Year of purchase on the Sao Paulo clock; NULL if the purchase time is unknown",
        "order_status": "Status as stored: shipped, approved or delivered",
        "customer_state": "State of the customer account, as stored",
        "customer_city": "City of the customer account, as stored",
        "cnt_distinct_order": "Number of different orders",
        "cnt_distinct_customer": "Number of different persons, whatever accounts they used",
    },
    "fact_seller_performance": {
        "seller_id": "Seller",
        "total_sales_value": "Sum of the prices of all priced item lines, without freight, whatever the order's status",
        "order_count": "Number of different orders with a priced item line of the seller",
    },
    "fact_product_performance": {
        "category": "Product category as stored, in Portuguese",
        "total_revenue": "Price plus freight of the priced item lines in active orders",
        "cnt_distinct_products_sold": "Number of different products in active orders",
        "cnt_distinct_order": "Number of different active orders with a product of the category",
        "avg_delivery_days": "Mean calendar days from purchase to delivery, each item line counted",
        "avg_product_weight_g": "Mean product weight in grams, each item line counted",
        "avg_product_photos_qty": "Mean number of product photos, each item line counted",
    },
}

BUILD_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def _lower_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


class Models:
    """The models over a set of raw tables, each defined on first use.

    Defining a DataFrame costs a round of analysis on the driver, so a job that
    needs one mart only defines the models on its path.
    """

    def __init__(self, raw: dict[str, DataFrame], source_tz: str):
        self.raw = raw
        self.source_tz = source_tz

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(_lower_columns(self.raw["market_orders"]), self.source_tz)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(_lower_columns(self.raw["market_order_items"]),
                                       self.source_tz)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(_lower_columns(self.raw["market_customers"]))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(_lower_columns(self.raw["market_products"]))

    @cached_property
    def int_orders_clean(self) -> DataFrame:
        return intermediate.int_orders_clean(self.stg_orders)

    @cached_property
    def int_products_clean(self) -> DataFrame:
        return intermediate.int_products_clean(self.stg_products)

    @cached_property
    def int_order_items_sales(self) -> DataFrame:
        return intermediate.int_order_items_sales(self.stg_order_items)

    @cached_property
    def int_orders_join_customers(self) -> DataFrame:
        return intermediate.int_orders_join_customers(self.stg_orders, self.stg_customers)

    @cached_property
    def int_order_items_join_orders(self) -> DataFrame:
        return intermediate.int_order_items_join_orders(self.stg_order_items, self.stg_orders)

    @cached_property
    def items_with_products(self) -> DataFrame:
        return intermediate.items_with_products(self.int_order_items_join_orders,
                                                self.stg_products)

    def view(self, name: str) -> DataFrame:
        if name not in VIEW_NAMES and name != "items_with_products":
            raise KeyError(name)
        return getattr(self, name)

    def mart(self, name: str) -> DataFrame:
        if name == "fact_orders":
            return marts.fact_orders(self.stg_orders)
        if name == "fact_orders_geography":
            return marts.fact_orders_geography(self.int_orders_join_customers)
        if name == "fact_seller_performance":
            return marts.fact_seller_performance(self.int_order_items_sales)
        if name == "fact_product_performance":
            return marts.fact_product_performance(self.items_with_products)
        raise KeyError(name)


def define_models(raw: dict[str, DataFrame], source_tz: str) -> Models:
    """The models over raw tables keyed market_orders, market_order_items, ...

    Raw column names may be in any case (loaded tables are upper-cased).
    """
    return Models(raw, source_tz)


def publish_views(models: Models) -> None:
    for name in VIEW_NAMES:
        publish_view(models.view(name), name)


def publish_marts(models: Models, warehouse: str, names: tuple[str, ...] = MART_NAMES,
                  parallel: int = 4) -> dict[str, TableVersion]:
    """Write each mart as a full-refresh table; returns the committed version of each.

    The marts are independent jobs, so they are submitted from several driver
    threads and Spark schedules their stages side by side.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write_version, models.mart(name), warehouse, name)
                   for name in names}
        return {name: future.result() for name, future in futures.items()}


def name_marts(spark: SparkSession, written: dict[str, TableVersion]) -> None:
    """Point the marts' names in the catalog at the given versions, with a comment on every column.

    Called after all marts are written, so a refresh that fails leaves every name where it was.
    """
    for name, version in written.items():
        publish_table(spark, version, name, MART_COLUMNS[name])


def mart_dictionary(spark: SparkSession) -> DataFrame:
    """Every column of the named marts: its place, type, number of filled rows and description.

    Read from the tables that SQL finds by name, one aggregate for each.
    """
    rows = []
    for name in MART_NAMES:
        columns = spark.catalog.listColumns(name)
        filled = spark.table(name).agg(*[F.count(column.name) for column in columns]).first()
        rows += [(name, column.name, place, column.dataType, filled[place - 1], column.description)
                 for place, column in enumerate(columns, 1)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, filled_rows bigint, description string")


def read_marts(spark: SparkSession, warehouse: str,
               names: tuple[str, ...] = MART_NAMES) -> dict[str, DataFrame]:
    return {name: read_table(spark, warehouse, name) for name in names}


def count_rows(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several DataFrames in one job (a union of one-row counts)."""
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
              for name, df in frames.items()]
    union = reduce(lambda a, b: a.unionByName(b), counts)
    return {row["name"]: row["n"] for row in union.collect()}


def build_models(spark: SparkSession, raw: dict[str, DataFrame], warehouse: str,
                 source_tz: str = "UTC") -> DataFrame:
    """Register the nine views, write and name the four marts; one (model, kind, row_count) row each.

    View row counts are counted from the registered views; mart row counts come
    from the writes themselves.  Rerunning over the same input rewrites the marts
    with the same rows.
    """
    models = define_models(raw, source_tz)
    publish_views(models)
    view_counts = count_rows({name: spark.table(name) for name in VIEW_NAMES})
    rows = [(name, "view", view_counts[name]) for name in VIEW_NAMES]
    written = publish_marts(models, warehouse)
    name_marts(spark, written)
    rows += [(name, "table", written[name].rows) for name in MART_NAMES]
    for name, kind, count in rows:
        log.info("model %s (%s): %d rows", name, kind, count)
    return spark.createDataFrame(rows, BUILD_SCHEMA)
