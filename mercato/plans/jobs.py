"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads the raw tables it needs from ``<root>/<table>.parquet``, runs the
models, publishes its result (a view by name, or a full-refresh table in the
warehouse folder from :func:`mercato.session.warehouse_root`) and returns the
result as a DataFrame.  Views return the registered view; tables return the
stored copy read back, so callers see exactly what was published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import (audits, baskets, complaints, demand, marts, payments, places, predictive, promises,
                               reports, sales_gap)
from mercato.operators.quality import quality_report as evaluate_checks
from mercato.plans import models as model_plans
from mercato.session import warehouse_root
from mercato.sources.ingest import uppercase_columns as upper_names
from mercato.sources.raw import MODEL_SOURCES, RAW_TABLES, read_raw, read_raw_tables
from mercato.sources.tables import publish_view, write_version

# Source time zone of the export's time text.
SOURCE_TZ = "UTC"


def _models(spark: SparkSession, root: str) -> model_plans.Models:
    return model_plans.define_models(read_raw_tables(spark, root, MODEL_SOURCES), SOURCE_TZ)


def _view(spark: SparkSession, root: str, name: str) -> DataFrame:
    publish_view(_models(spark, root).view(name), name)
    return spark.table(name)


def _mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    return write_version(_models(spark, root).mart(name), warehouse_root(spark), name).read(spark)


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders, published as the view stg_orders."""
    return _view(spark, root, "stg_orders")


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Staged item lines, published as the view stg_order_items."""
    return _view(spark, root, "stg_order_items")


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers, published as the view stg_customers."""
    return _view(spark, root, "stg_customers")


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Staged products, published as the view stg_products."""
    return _view(spark, root, "stg_products")


def int_orders_clean(spark: SparkSession, root: str) -> DataFrame:
    """Active staged orders, published as the view int_orders_clean."""
    return _view(spark, root, "int_orders_clean")


def int_products_clean(spark: SparkSession, root: str) -> DataFrame:
    """Categorized staged products, published as the view int_products_clean."""
    return _view(spark, root, "int_products_clean")


def int_order_items_sales(spark: SparkSession, root: str) -> DataFrame:
    """Priced item lines, published as the view int_order_items_sales."""
    return _view(spark, root, "int_order_items_sales")


def int_orders_join_customers(spark: SparkSession, root: str) -> DataFrame:
    """Active orders with customer details, published as a view."""
    return _view(spark, root, "int_orders_join_customers")


def int_order_items_join_orders(spark: SparkSession, root: str) -> DataFrame:
    """Item lines of active orders with dates and delivery days, published as a view."""
    return _view(spark, root, "int_order_items_join_orders")


def items_with_products(spark: SparkSession, root: str) -> DataFrame:
    """Active-order item lines with category, weight and photo count."""
    return _models(spark, root).items_with_products


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders per local purchase year and status, written as the table fact_orders."""
    return _mart(spark, root, "fact_orders")


def fact_orders_geography(spark: SparkSession, root: str) -> DataFrame:
    """Orders per year, status, state and city, written as the table fact_orders_geography."""
    return _mart(spark, root, "fact_orders_geography")


def fact_seller_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sales per seller, written as the table fact_seller_performance."""
    return _mart(spark, root, "fact_seller_performance")


def fact_product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Category performance, written as the table fact_product_performance."""
    return _mart(spark, root, "fact_product_performance")


def approx_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """fact_orders with approximate distinct counts."""
    return marts.approx_fact_orders(_models(spark, root).stg_orders)


def approx_fact_orders_geography(spark: SparkSession, root: str) -> DataFrame:
    """fact_orders_geography with approximate distinct counts."""
    return marts.approx_fact_orders_geography(_models(spark, root).int_orders_join_customers)


def fact_product_performance_english(spark: SparkSession, root: str) -> DataFrame:
    """Category performance with the English category name."""
    performance = _models(spark, root).mart("fact_product_performance")
    return marts.with_english_category(performance, read_raw(spark, root, "category_translation"))


def build_models(spark: SparkSession, root: str) -> DataFrame:
    """Register the nine views and write the four marts; returns (model, kind, row_count)."""
    raw = read_raw_tables(spark, root, MODEL_SOURCES)
    return model_plans.build_models(spark, raw, warehouse_root(spark), SOURCE_TZ)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the four marts, then evaluate the 24 checks on the stored copies."""
    written = model_plans.publish_marts(_models(spark, root), warehouse_root(spark))
    return evaluate_checks({name: version.read(spark) for name, version in written.items()})


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw item lines to one table twice (files of at most 50,000 rows); read it back."""
    items = read_raw(spark, root, "market_order_items")
    warehouse = warehouse_root(spark)
    write_version(items, warehouse, "market_order_items_copy")
    return write_version(items, warehouse, "market_order_items_copy").read(spark)


def uppercase_columns(spark: SparkSession, root: str) -> DataFrame:
    """The raw products with every column name upper-cased."""
    return upper_names(read_raw(spark, root, "market_products"))


def staging_unique_checks(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the implied key of each staged table."""
    m = _models(spark, root)
    return audits.staging_unique_checks(m.stg_orders, m.stg_customers, m.stg_products,
                                        m.stg_order_items)


def referential_checks(spark: SparkSession, root: str) -> DataFrame:
    """Child rows without a parent for the six links between the raw tables."""
    names = ("market_orders", "market_order_items", "market_customers", "market_products",
             "market_sellers", "market_reviews", "market_payments")
    return audits.referential_checks(read_raw_tables(spark, root, names))


def profile_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row, NULL and distinct counts for every column of the nine raw tables."""
    return audits.profile_raw_tables(read_raw_tables(spark, root, RAW_TABLES))


def negative_amount_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged item lines with a negative price or freight."""
    return audits.negative_amount_rows(_models(spark, root).stg_order_items)


def ascii_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per text column of the nine raw tables: values a US-ASCII decode would reject."""
    return audits.ascii_audit(read_raw_tables(spark, root, RAW_TABLES))


def payment_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows, distinct orders and total value per payment type."""
    return reports.payment_type_summary(read_raw(spark, root, "market_payments"))


def seller_state_performance(spark: SparkSession, root: str) -> DataFrame:
    """Seller sales rolled up to the seller's state."""
    return reports.seller_state_performance(
        _models(spark, root).int_order_items_sales, read_raw(spark, root, "market_sellers"))


def repeat_buyer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Persons by number of distinct active orders."""
    m = _models(spark, root)
    return reports.repeat_buyer_counts(m.stg_orders, m.stg_customers)


def delivery_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per category."""
    return reports.delivery_days_quantiles(_models(spark, root).items_with_products)


def review_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each later review will be low, learned from earlier orders."""
    t = read_raw_tables(spark, root, (
        "market_reviews", "market_orders", "market_order_items", "market_products",
        "market_customers", "market_sellers"))
    return predictive.review_score_model(
        t["market_reviews"], t["market_orders"], t["market_order_items"], t["market_products"],
        t["market_customers"], t["market_sellers"])


def late_delivery_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Probability, at purchase time, that each later order arrives after its estimate."""
    t = read_raw_tables(spark, root, (
        "market_orders", "market_order_items", "market_products", "market_customers",
        "market_sellers"))
    return predictive.late_delivery_forecast(
        t["market_orders"], t["market_order_items"], t["market_products"],
        t["market_customers"], t["market_sellers"])


def zip_area_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Delivery areas: zip prefixes clustered by their median coordinates."""
    return predictive.zip_area_clusters(read_raw(spark, root, "market_geolocation"))


def seller_delivery_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: delivered orders, late deliveries and the mean delay against the estimate."""
    m = _models(spark, root)
    return reports.seller_delivery_scorecard(m.stg_order_items, m.stg_orders)


def category_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per product category: reviewed orders, mean score and share of low scores."""
    m = _models(spark, root)
    return reports.category_review_scores(read_raw(spark, root, "market_reviews"),
                                          m.stg_order_items, m.stg_products)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Persons by month of first active purchase and how many buy again in each later month."""
    return reports.customer_cohort_retention(_models(spark, root).int_orders_join_customers)


def payment_installment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payments, orders and value per payment type, purchase month and installments."""
    return reports.payment_installment_profile(read_raw(spark, root, "market_payments"),
                                               _models(spark, root).stg_orders)


def seller_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: reviewed orders, mean score and share of low scores."""
    return reports.seller_review_scores(read_raw(spark, root, "market_reviews"),
                                        _models(spark, root).stg_order_items)


def seller_customer_distance(spark: SparkSession, root: str) -> DataFrame:
    """Shipments and mean seller-to-customer distance per pair of states."""
    m = _models(spark, root)
    return reports.seller_customer_distance(
        m.stg_orders, m.stg_customers, m.stg_order_items,
        read_raw(spark, root, "market_sellers"), read_raw(spark, root, "market_geolocation"))


def state_freight_share(spark: SparkSession, root: str) -> DataFrame:
    """Freight as a share of goods value per customer state and purchase month."""
    m = _models(spark, root)
    return reports.state_freight_share(m.stg_order_items, m.stg_orders, m.stg_customers)


def monthly_order_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders per purchase month reaching approval, carrier, delivery and on-time delivery."""
    return reports.monthly_order_funnel(read_raw(spark, root, "market_orders"), SOURCE_TZ)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, goods value, freight, revenue and average order value per month."""
    return reports.monthly_sales(_models(spark, root).int_order_items_join_orders)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per person: active orders, first and last purchase date, item lines and value."""
    m = _models(spark, root)
    return reports.customer_lifetime_value(m.int_orders_join_customers, m.stg_order_items)


def review_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per creation month, with low and commented ones and the answer times."""
    return reports.review_response_times(read_raw(spark, root, "market_reviews"), SOURCE_TZ)


def mart_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Builds the four marts, names them in the catalog and describes their columns."""
    written = model_plans.publish_marts(_models(spark, root), warehouse_root(spark))
    model_plans.name_marts(spark, written)
    return model_plans.mart_dictionary(spark)


def mart_sales_gap(spark: SparkSession, root: str) -> DataFrame:
    """Why the seller and the product mart differ, by seller and reason."""
    m = _models(spark, root)
    return sales_gap.mart_sales_gap(m.stg_order_items, m.stg_orders, m.stg_products)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products in the same orders, and their lift."""
    return baskets.products_bought_together(read_raw(spark, root, "market_order_items"))


def standardize_city_names(spark: SparkSession, root: str) -> DataFrame:
    """One standard name for every spelling of a city among customers, sellers and places."""
    return places.standardize_city_names(
        *[read_raw(spark, root, table).select(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_city").alias("city"))
          for table, prefix in (("market_customers", "customer"), ("market_sellers", "seller"), ("market_geolocation", "geolocation"))])


def review_complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words of reviews, and how often they go with low scores."""
    return complaints.review_complaint_terms(read_raw(spark, root, "market_reviews"))


def reconcile_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Orders that are not paid to the cent, and why."""
    return payments.reconcile_order_payments(
        read_raw(spark, root, "market_order_items"), read_raw(spark, root, "market_payments"))


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Item lines by category for January to June 2019, learned from earlier purchases."""
    return demand.category_demand_forecast(_models(spark, root).items_with_products, dt.date(2019, 1, 1))


def delivery_promise(spark: SparkSession, root: str) -> DataFrame:
    """The date to promise for each order bought since 2019, learned from earlier deliveries."""
    m = _models(spark, root)
    return promises.delivery_promise(m.stg_orders, m.stg_order_items, m.stg_customers,
                                     read_raw(spark, root, "market_sellers"), dt.date(2019, 1, 1))
