"""Each model against SQL stating its expected result, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

import math

from mercato.operators import audits, intermediate, marts, quality, reports, staging
from mercato.plans import jobs
from tests.sql_compare import compare

CASES = {
    "stg_orders": (jobs.stg_orders, staging.STG_ORDERS_SQL),
    "stg_order_items": (jobs.stg_order_items, staging.STG_ORDER_ITEMS_SQL),
    "stg_customers": (jobs.stg_customers, staging.STG_CUSTOMERS_SQL),
    "stg_products": (jobs.stg_products, staging.STG_PRODUCTS_SQL),
    "int_orders_clean": (jobs.int_orders_clean, intermediate.INT_ORDERS_CLEAN_SQL),
    "int_products_clean": (jobs.int_products_clean, intermediate.INT_PRODUCTS_CLEAN_SQL),
    "int_order_items_sales": (jobs.int_order_items_sales, intermediate.INT_ORDER_ITEMS_SALES_SQL),
    "int_orders_join_customers": (jobs.int_orders_join_customers,
                                  intermediate.INT_ORDERS_JOIN_CUSTOMERS_SQL),
    "int_order_items_join_orders": (jobs.int_order_items_join_orders,
                                    intermediate.INT_ORDER_ITEMS_JOIN_ORDERS_SQL),
    "items_with_products": (jobs.items_with_products, intermediate.ITEMS_WITH_PRODUCTS_SQL),
    "fact_orders": (jobs.fact_orders, marts.FACT_ORDERS_SQL),
    "fact_orders_geography": (jobs.fact_orders_geography, marts.FACT_ORDERS_GEOGRAPHY_SQL),
    "fact_seller_performance": (jobs.fact_seller_performance, marts.FACT_SELLER_PERFORMANCE_SQL),
    "fact_product_performance": (jobs.fact_product_performance,
                                 marts.FACT_PRODUCT_PERFORMANCE_SQL),
    "fact_product_performance_english": (jobs.fact_product_performance_english,
                                         marts.FACT_PRODUCT_PERFORMANCE_ENGLISH_SQL),
    "quality_report": (jobs.quality_report, quality.QUALITY_REPORT_SQL),
    "staging_unique_checks": (jobs.staging_unique_checks, audits.STAGING_UNIQUE_CHECKS_SQL),
    "referential_checks": (jobs.referential_checks, audits.REFERENTIAL_CHECKS_SQL),
    "profile_raw_tables": (jobs.profile_raw_tables, audits.PROFILE_RAW_TABLES_SQL),
    "negative_amount_rows": (jobs.negative_amount_rows, audits.NEGATIVE_AMOUNT_ROWS_SQL),
    "ascii_audit": (jobs.ascii_audit, audits.ASCII_AUDIT_SQL),
    "payment_type_summary": (jobs.payment_type_summary, reports.PAYMENT_TYPE_SUMMARY_SQL),
    "seller_state_performance": (jobs.seller_state_performance,
                                 reports.SELLER_STATE_PERFORMANCE_SQL),
    "repeat_buyer_counts": (jobs.repeat_buyer_counts, reports.REPEAT_BUYER_COUNTS_SQL),
    "seller_delivery_scorecard": (jobs.seller_delivery_scorecard,
                                  reports.SELLER_DELIVERY_SCORECARD_SQL),
    "category_review_scores": (jobs.category_review_scores, reports.CATEGORY_REVIEW_SCORES_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention,
                                  reports.CUSTOMER_COHORT_RETENTION_SQL),
    "payment_installment_profile": (jobs.payment_installment_profile,
                                    reports.PAYMENT_INSTALLMENT_PROFILE_SQL),
    "seller_review_scores": (jobs.seller_review_scores, reports.SELLER_REVIEW_SCORES_SQL),
    "seller_customer_distance": (jobs.seller_customer_distance,
                                 reports.SELLER_CUSTOMER_DISTANCE_SQL),
    "state_freight_share": (jobs.state_freight_share, reports.STATE_FREIGHT_SHARE_SQL),
    "monthly_sales": (jobs.monthly_sales, reports.MONTHLY_SALES_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value,
                                reports.CUSTOMER_LIFETIME_VALUE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_model_matches_sql(spark, data_dir, name):
    job, sql = CASES[name]
    root = f"{data_dir}/sf0.01"
    assert compare(job(spark, root), root, sql) is None


def test_approx_counts_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {(r[0], r[1]): (r[2], r[3]) for r in jobs.fact_orders(spark, root).collect()}
    approx = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_fact_orders(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for key, (orders, customers) in exact.items():
        a_orders, a_customers = approx[key]
        assert abs(a_orders - orders) <= max(2, 0.08 * orders)
        assert abs(a_customers - customers) <= max(2, 0.08 * customers)


def test_approx_geography_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {tuple(r[:4]): (r[4], r[5]) for r in jobs.fact_orders_geography(spark, root).collect()}
    approx = {tuple(r[:4]): (r[4], r[5])
              for r in jobs.approx_fact_orders_geography(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for key, (orders, people) in exact.items():
        assert abs(approx[key][0] - orders) <= max(2, 0.08 * orders)
        assert abs(approx[key][1] - people) <= max(2, 0.08 * people)


def test_build_models_counts_and_rerun(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    first = {r["model"]: (r["kind"], r["row_count"]) for r in jobs.build_models(spark, root).collect()}
    assert len(first) == 13
    assert sum(1 for kind, _ in first.values() if kind == "view") == 9
    assert first["stg_orders"][1] == spark.read.parquet(f"{root}/market_orders.parquet").count()
    assert spark.sql("SELECT count(*) FROM int_orders_clean").first()[0] == \
        first["int_orders_clean"][1]
    second = {r["model"]: (r["kind"], r["row_count"]) for r in jobs.build_models(spark, root).collect()}
    assert first == second


def test_delivery_quantiles_within_rank_bound(spark, data_dir):
    """Each quantile must sit within max(1, 1% of n) positions of ceil(q * n)."""
    root = f"{data_dir}/sf0.01"
    days: dict[str, list[int]] = {}
    for row in jobs.items_with_products(spark, root).collect():
        if row["order_delivery_days"] is not None:
            days.setdefault(row["product_category_name"], []).append(row["order_delivery_days"])
    result = jobs.delivery_days_quantiles(spark, root).collect()
    assert len(result) == len({r["product_category_name"] for r in
                               jobs.items_with_products(spark, root).collect()})
    for row in result:
        values = sorted(days.get(row["product_category_name"], []))
        assert row["n_days"] == len(values)
        if not values:
            assert row["p50_days"] is None and row["p90_days"] is None
            continue
        for q, got in ((0.5, row["p50_days"]), (0.9, row["p90_days"])):
            target = math.ceil(q * len(values))
            slack = max(1, 0.01 * len(values))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack
