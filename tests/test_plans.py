"""Physical plans: no Python in the marts, filters at the scan, hot keys split across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.operators import reports
from mercato.plans import jobs
from mercato.plans.jobs import _models
from mercato.sources.raw import RAW_SCHEMAS

MARTS = ("fact_orders", "fact_orders_geography", "fact_seller_performance",
         "fact_product_performance")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MARTS)
def test_marts_stay_in_the_jvm(spark, data_dir, name):
    plan = _plan(_models(spark, f"{data_dir}/sf0.01").mart(name))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


REPORTS = ("payment_type_summary", "seller_state_performance", "repeat_buyer_counts",
           "delivery_days_quantiles", "seller_delivery_scorecard", "category_review_scores",
           "customer_cohort_retention", "payment_installment_profile", "seller_review_scores",
           "seller_customer_distance", "state_freight_share", "monthly_order_funnel",
           "monthly_sales", "customer_lifetime_value", "review_response_times")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_cohorts_deduplicate_before_the_person_window(spark, data_dir):
    """The per-person window sees (person, month) pairs already made distinct."""
    plan = _plan(jobs.customer_cohort_retention(spark, f"{data_dir}/sf0.01"))
    window_at = plan.index("Window [min(activity_month")
    below = plan[window_at:]
    assert "HashAggregate(keys=[customer_unique_id" in below


def test_status_filter_and_pruning_reach_the_scan(spark, data_dir):
    df = _models(spark, f"{data_dir}/sf0.01").mart("fact_orders")
    plan = _plan(df)
    assert "PushedFilters: [In(order_status, [approved,delivered,shipped])" in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_status:string," \
           "order_purchase_timestamp:string>" in plan


def test_hot_seller_is_split_across_tasks(spark):
    """One seller holds a third of the lines; AQE splits its join partition."""
    n = 120_000
    lines = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("s"), (F.col("id") % 997).cast("string"))).alias("seller_id"),
        (F.col("id") % 20_000).cast("string").alias("order_id"),
        (F.col("id") % 100 + 0.25).cast("decimal(10,2)").alias("price"))
    sellers = spark.range(997).select(
        F.concat(F.lit("s"), F.col("id").cast("string")).alias("seller_id"),
        (F.col("id") % 27).cast("string").alias("seller_state")).union(
        spark.createDataFrame([("hot", "SP")], "seller_id string, seller_state string"))
    # Tiny thresholds stand in for a large table; coalescing is off so that the
    # join input keeps many map outputs, as it has at scale (AQE splits a hot
    # partition along map outputs).
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        result = reports.seller_state_performance(lines, sellers)
        rows = {r["seller_state"]: (r["total_sales_value"], r["cnt_distinct_seller"])
                for r in result.collect()}
        plan = _plan(result)
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "skew=true" in plan
    expected = (lines.join(sellers, "seller_id").groupBy("seller_state")
                .agg(F.sum("price").alias("v"), F.countDistinct("seller_id").alias("s")).collect())
    assert rows == {r["seller_state"]: (r["v"], r["s"]) for r in expected}


def test_hot_product_is_split_across_tasks(spark):
    """One product holds a third of the lines; AQE splits its join partition."""
    from collections import Counter

    from mercato.operators.intermediate import items_with_products
    from mercato.operators.marts import fact_product_performance

    n = 120_000
    lines = spark.range(n).select(
        (F.col("id") % 30_000).cast("string").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("p"), (F.col("id") % 997).cast("string"))).alias("product_id"),
        (F.col("id") % 100 + 0.25).cast("decimal(10,2)").alias("price"),
        F.when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise(F.lit(1.5)).cast("decimal(10,2)").alias("freight_value"),
        F.lit("delivered").alias("order_status"),
        F.lit(None).cast("date").alias("order_purchase_date"),
        F.lit(None).cast("date").alias("order_delivered_customer_date"),
        (F.col("id") % 40).cast("int").alias("order_delivery_days"))
    products = spark.range(997).select(
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("product_id"),
        (F.col("id") % 13).cast("string").alias("product_category_name"),
        (F.col("id") * 10).alias("product_weight_g"),
        (F.col("id") % 5).alias("product_photos_qty")).union(
        spark.createDataFrame([("hot", "toys", 500, 2)],
                              "product_id string, product_category_name string, "
                              "product_weight_g bigint, product_photos_qty bigint"))
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = items_with_products(lines, products)
        rows = Counter(tuple(r) for r in joined.collect())
        plan = _plan(joined)
        marts_rows = Counter(tuple(r) for r in fact_product_performance(joined).collect())
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "skew=true" in plan
    assert rows == Counter(tuple(r) for r in items_with_products(lines, products).collect())
    assert marts_rows == Counter(
        tuple(r) for r in fact_product_performance(items_with_products(lines, products)).collect())
    assert sum(rows.values()) == n


def test_raw_scans_use_declared_schemas(spark, data_dir):
    df = _models(spark, f"{data_dir}/sf0.01").stg_order_items
    assert [f.name for f in df.schema.fields] == [
        "order_id", "product_id", "order_item_id", "seller_id", "price", "freight_value",
        "shipping_limit_date"]
    assert RAW_SCHEMAS["market_order_items"]["price"].dataType.simpleString() == "double"
