"""A few hand-made rows whose marts and check report are worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from mercato.operators.quality import quality_report
from mercato.plans.models import define_models, publish_marts, read_marts
from mercato.sources.raw import RAW_SCHEMAS

ORDERS = [
    ("o1", "c1", "delivered", "2017-12-31 20:00:00", "2018-01-05 10:00:00"),
    ("o2", "c2", "delivered", "2018-01-01 01:00:00", "2018-01-03 12:00:00"),
    ("o3", "c3", "shipped", "2018-07-01 12:00:00", None),
    ("o4", "c4", "canceled", "2018-07-02 12:00:00", None),
    ("o5", "c9", "approved", "2018-07-03 12:00:00", None),
    ("o6", "c4", None, "2018-07-04 12:00:00", None),
    ("o7", "c5", "delivered", None, "2018-08-01 12:00:00"),
]
CUSTOMERS = [
    ("c1", "u1", "01037", "sao paulo", "SP"),
    ("c2", "u1", "01037", "sao paulo", "SP"),
    ("c3", "u2", "04001", "são paulo", "SP"),
    ("c4", "u3", "20010", "rio de janeiro", "RJ"),
    ("c5", "u4", "30110", None, "MG"),
]
ITEMS = [
    ("o1", "p1", 1, "s1", 10.00, 2.00),
    ("o1", "p1", 2, "s1", 10.00, 2.00),
    ("o2", "p2", 1, "s2", 20.50, None),
    ("o3", "p3", 1, "s2", 30.00, 5.00),
    ("o3", "p3", 2, "s4", None, 4.00),
    ("o4", "p1", 1, "s1", 100.00, 9.00),
    ("o5", "p4", 1, "s3", 7.25, 1.00),
    ("o7", "p9", 1, "s2", 3.00, 1.00),
    ("o8", "p1", 1, "s3", 1.75, 0.50),
]
PRODUCTS = [
    ("p1", "toys", 1.0, 100.0),
    ("p2", "toys", 2.0, 250.5),
    ("p3", "books", None, 500.0),
    ("p4", None, 3.0, 50.0),
    ("p5", "garden", 4.0, 900.0),
]


def _raw(spark, name, rows, columns):
    schema = RAW_SCHEMAS[name]
    full = []
    for row in rows:
        values = dict(zip(columns, row))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def models(spark):
    raw = {
        "market_orders": _raw(spark, "market_orders", ORDERS, (
            "order_id", "customer_id", "order_status", "order_purchase_timestamp",
            "order_delivered_customer_date")),
        "market_customers": _raw(spark, "market_customers", CUSTOMERS, (
            "customer_id", "customer_unique_id", "customer_zip_code_prefix",
            "customer_city", "customer_state")),
        "market_order_items": _raw(spark, "market_order_items", ITEMS, (
            "order_id", "product_id", "order_item_id", "seller_id", "price", "freight_value")),
        "market_products": _raw(spark, "market_products", PRODUCTS, (
            "product_id", "product_category_name", "product_photos_qty", "product_weight_g")),
    }
    return define_models(raw, "UTC")


def test_fact_orders(models):
    rows = {tuple(r) for r in models.mart("fact_orders").collect()}
    assert rows == {(2017, "delivered", 2, 2), (2018, "shipped", 1, 1),
                    (2018, "approved", 1, 1), (None, "delivered", 1, 1)}


def test_fact_orders_geography(models):
    rows = {tuple(r) for r in models.mart("fact_orders_geography").collect()}
    assert rows == {(2017, "delivered", "SP", "sao paulo", 2, 1),
                    (2018, "shipped", "SP", "são paulo", 1, 1),
                    (None, "delivered", "MG", None, 1, 1)}


def test_fact_seller_performance(models):
    rows = {tuple(r) for r in models.mart("fact_seller_performance").collect()}
    assert rows == {("s1", Decimal("120.00"), 2), ("s2", Decimal("53.50"), 3),
                    ("s3", Decimal("9.00"), 2)}


def test_fact_product_performance(models):
    df = models.mart("fact_product_performance")
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "decimal(23,2)", "bigint", "bigint", "decimal(25,6)", "decimal(25,6)",
        "decimal(25,6)"]
    rows = {tuple(r) for r in df.collect()}
    assert rows == {
        ("toys", Decimal("44.50"), 2, 2, Decimal("4.333333"), Decimal("150.333333"),
         Decimal("1.333333")),
        ("books", Decimal("35.00"), 1, 1, None, Decimal("500.000000"), None),
    }


def test_quality_report_on_stored_marts(spark, models, scratch):
    publish_marts(models, scratch)
    report = quality_report(read_marts(spark, scratch))
    rows = report.collect()
    assert len(rows) == 24
    warned = {(r["model"], r["column"]) for r in rows if r["status"] == "warn"}
    assert warned == {
        ("fact_orders", "order_purchase_year"),
        ("fact_orders_geography", "order_purchase_year"),
        ("fact_orders_geography", "customer_city"),
        ("fact_product_performance", "avg_delivery_days"),
        ("fact_product_performance", "avg_product_photos_qty"),
    }
    assert all(r["failures"] == 1 for r in rows if r["status"] == "warn")
    assert all(r["severity"] == "warn" for r in rows)
