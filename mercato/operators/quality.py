"""Warn-only column checks on the marts and the report that evaluates them.

Three kinds of check: ``not_null`` (rows where the column is NULL),
``unique`` (distinct non-NULL values held by more than one row) and
``expression_is_true`` (rows where the predicate is false; NULL passes).  A
failing check reports ``warn`` and never stops the run.

The report makes one aggregation pass per mart for all of its not-null and
expression checks (``count_if`` terms), plus one group-by per unique check; the
results are unioned into one small DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.marts import (
    FACT_ORDERS_GEOGRAPHY_SQL,
    FACT_ORDERS_SQL,
    FACT_PRODUCT_PERFORMANCE_SQL,
    FACT_SELLER_PERFORMANCE_SQL,
)

SEVERITY = "warn"


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    check: str  # not_null, unique or expression_is_true
    expression: str | None = None  # predicate text for expression_is_true


def _declared_checks() -> tuple[Check, ...]:
    out: list[Check] = []
    nn, uq, ex = "not_null", "unique", "expression_is_true"
    out += [Check("fact_orders", "order_purchase_year", nn),
            Check("fact_orders", "order_status", nn),
            Check("fact_orders", "cnt_distinct_order", ex, ">= 0"),
            Check("fact_orders", "cnt_distinct_customer", ex, ">= 0")]
    out += [Check("fact_orders_geography", "order_purchase_year", nn),
            Check("fact_orders_geography", "order_status", nn),
            Check("fact_orders_geography", "customer_city", nn),
            Check("fact_orders_geography", "customer_state", nn),
            Check("fact_orders_geography", "cnt_distinct_order", ex, ">= 0"),
            Check("fact_orders_geography", "cnt_distinct_customer", ex, ">= 0")]
    out += [Check("fact_seller_performance", "seller_id", nn),
            Check("fact_seller_performance", "seller_id", uq),
            Check("fact_seller_performance", "total_sales_value", nn),
            Check("fact_seller_performance", "total_sales_value", ex, ">= 0"),
            Check("fact_seller_performance", "order_count", nn),
            Check("fact_seller_performance", "order_count", ex, ">= 0")]
    out += [Check("fact_product_performance", "category", uq),
            Check("fact_product_performance", "category", nn)]
    out += [Check("fact_product_performance", name, nn) for name in (
        "total_revenue", "cnt_distinct_products_sold", "cnt_distinct_order",
        "avg_delivery_days", "avg_product_weight_g", "avg_product_photos_qty")]
    return tuple(out)


# The 24 checks declared on the four marts.
MART_CHECKS: tuple[Check, ...] = _declared_checks()

REPORT_COLUMNS = ("model", "column", "check", "failures", "severity", "status")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Failing rows: those where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Failing values: each non-NULL value held by more than one row, with its row count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def _predicate(column: str, expression: str) -> Column:
    return F.expr(f"`{column}` {expression}")


def check_expression(df: DataFrame, column: str, expression: str) -> DataFrame:
    """Failing rows: those where ``column <expression>`` is false; NULL passes."""
    return df.where(~F.coalesce(_predicate(column, expression), F.lit(True)))


def _failure_count(check: Check) -> Column:
    if check.check == "not_null":
        return F.count_if(F.col(check.column).isNull())
    if check.check == "expression_is_true":
        return F.count_if(~F.coalesce(_predicate(check.column, check.expression), F.lit(True)))
    raise ValueError(check.check)


def _with_status(df: DataFrame) -> DataFrame:
    return df.select(
        "model", "column", "check", F.col("failures").cast("bigint").alias("failures"),
        F.lit(SEVERITY).alias("severity"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit(SEVERITY)).alias("status"))


def quality_report(marts: dict[str, DataFrame],
                   checks: tuple[Check, ...] = MART_CHECKS) -> DataFrame:
    """Evaluate every check on the given (stored) marts; one row per check."""
    parts: list[DataFrame] = []
    models = list(dict.fromkeys(c.model for c in checks))
    for model in models:
        df = marts[model]
        row_checks = [c for c in checks if c.model == model and c.check != "unique"]
        if row_checks:
            counts = df.agg(*[_failure_count(c).alias(f"c{i}") for i, c in enumerate(row_checks)])
            stack = ", ".join(
                f"'{c.model}', '{c.column}', '{c.check}', c{i}" for i, c in enumerate(row_checks))
            parts.append(counts.selectExpr(
                f"stack({len(row_checks)}, {stack}) AS (model, column, check, failures)"))
        for c in checks:
            if c.model == model and c.check == "unique":
                failing = check_unique(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(failing.select(
                    F.lit(c.model).alias("model"), F.lit(c.column).alias("column"),
                    F.lit(c.check).alias("check"), "failures"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return _with_status(report)


# Expected-result SQL (DuckDB) over the raw tables, used by the tests.
QUALITY_REPORT_SQL = f"""
WITH fo AS ({FACT_ORDERS_SQL}), fg AS ({FACT_ORDERS_GEOGRAPHY_SQL}),
fs AS ({FACT_SELLER_PERFORMANCE_SQL}), fp AS ({FACT_PRODUCT_PERFORMANCE_SQL}),
r AS (
  SELECT 'fact_orders' AS model, 'order_purchase_year' AS "column", 'not_null' AS "check", count(*) FILTER (WHERE order_purchase_year IS NULL) AS failures FROM fo
  UNION ALL SELECT 'fact_orders', 'order_status', 'not_null', count(*) FILTER (WHERE order_status IS NULL) FROM fo
  UNION ALL SELECT 'fact_orders', 'cnt_distinct_order', 'expression_is_true', count(*) FILTER (WHERE NOT (cnt_distinct_order >= 0)) FROM fo
  UNION ALL SELECT 'fact_orders', 'cnt_distinct_customer', 'expression_is_true', count(*) FILTER (WHERE NOT (cnt_distinct_customer >= 0)) FROM fo
  UNION ALL SELECT 'fact_orders_geography', 'order_purchase_year', 'not_null', count(*) FILTER (WHERE order_purchase_year IS NULL) FROM fg
  UNION ALL SELECT 'fact_orders_geography', 'order_status', 'not_null', count(*) FILTER (WHERE order_status IS NULL) FROM fg
  UNION ALL SELECT 'fact_orders_geography', 'customer_city', 'not_null', count(*) FILTER (WHERE customer_city IS NULL) FROM fg
  UNION ALL SELECT 'fact_orders_geography', 'customer_state', 'not_null', count(*) FILTER (WHERE customer_state IS NULL) FROM fg
  UNION ALL SELECT 'fact_orders_geography', 'cnt_distinct_order', 'expression_is_true', count(*) FILTER (WHERE NOT (cnt_distinct_order >= 0)) FROM fg
  UNION ALL SELECT 'fact_orders_geography', 'cnt_distinct_customer', 'expression_is_true', count(*) FILTER (WHERE NOT (cnt_distinct_customer >= 0)) FROM fg
  UNION ALL SELECT 'fact_seller_performance', 'seller_id', 'not_null', count(*) FILTER (WHERE seller_id IS NULL) FROM fs
  UNION ALL SELECT 'fact_seller_performance', 'seller_id', 'unique', (SELECT count(*) FROM (SELECT seller_id FROM fs WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_seller_performance', 'total_sales_value', 'not_null', count(*) FILTER (WHERE total_sales_value IS NULL) FROM fs
  UNION ALL SELECT 'fact_seller_performance', 'total_sales_value', 'expression_is_true', count(*) FILTER (WHERE NOT (total_sales_value >= 0)) FROM fs
  UNION ALL SELECT 'fact_seller_performance', 'order_count', 'not_null', count(*) FILTER (WHERE order_count IS NULL) FROM fs
  UNION ALL SELECT 'fact_seller_performance', 'order_count', 'expression_is_true', count(*) FILTER (WHERE NOT (order_count >= 0)) FROM fs
  UNION ALL SELECT 'fact_product_performance', 'category', 'unique', (SELECT count(*) FROM (SELECT category FROM fp WHERE category IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_product_performance', 'category', 'not_null', count(*) FILTER (WHERE category IS NULL) FROM fp
  UNION ALL SELECT 'fact_product_performance', 'total_revenue', 'not_null', count(*) FILTER (WHERE total_revenue IS NULL) FROM fp
  UNION ALL SELECT 'fact_product_performance', 'cnt_distinct_products_sold', 'not_null', count(*) FILTER (WHERE cnt_distinct_products_sold IS NULL) FROM fp
  UNION ALL SELECT 'fact_product_performance', 'cnt_distinct_order', 'not_null', count(*) FILTER (WHERE cnt_distinct_order IS NULL) FROM fp
  UNION ALL SELECT 'fact_product_performance', 'avg_delivery_days', 'not_null', count(*) FILTER (WHERE avg_delivery_days IS NULL) FROM fp
  UNION ALL SELECT 'fact_product_performance', 'avg_product_weight_g', 'not_null', count(*) FILTER (WHERE avg_product_weight_g IS NULL) FROM fp
  UNION ALL SELECT 'fact_product_performance', 'avg_product_photos_qty', 'not_null', count(*) FILTER (WHERE avg_product_photos_qty IS NULL) FROM fp)
SELECT model, "column", "check", CAST(failures AS BIGINT) AS failures, 'warn' AS severity,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status
FROM r
"""
