"""Baskets, city names, complaints, payments, the marts' gap and demand, on made-up rows and against SQL."""

from __future__ import annotations

import datetime as dt
import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F

from mercato.operators import baskets, complaints, places
from mercato.operators.demand import category_demand_forecast
from mercato.plans import jobs
from tests.sql_compare import compare


@pytest.mark.parametrize("job, sql", [
    (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.standardize_city_names, places.STANDARDIZE_CITY_NAMES_SQL),
    (jobs.review_complaint_terms, complaints.REVIEW_COMPLAINT_TERMS_SQL),
    ])
def test_results_equal_sql(spark, data_dir, job, sql):
    root = f"{data_dir}/sf0.01"
    assert compare(job(spark, root), root, sql) is None


def test_an_order_of_many_products_is_dealt_over_parts(spark):
    rows = spark.range(300).select(F.lit("big").alias("order_id"), F.format_string("p%03d", "id").alias("product_id"))
    rows = rows.unionByName(rows.limit(2)).unionByName(spark.createDataFrame([("small", "p000"), ("small", "p000")], rows.schema))
    found = baskets.products_bought_together(rows, part_products=20).toPandas()
    assert len(found) == 300 * 299 // 2 and (found["product_a"] < found["product_b"]).all()
    assert set(found["orders_together"]) == {1}
    assert found[found["product_a"] == "p000"]["lift"].unique().tolist() == [1.0]
    assert found[found["product_a"] != "p000"]["lift"].unique().tolist() == [2.0]


def test_spellings_of_one_city(spark):
    name = "São  José"
    spelled = [("SP", name), ("sp", unicodedata.normalize("NFD", name)), ("SP", " sao jose\t"), ("SP", "SAO JOSE"),
               ("SP", "SAO JOSE"), ("RJ", "sao jose"), (None, "São José"), (None, "sao jose"), ("SP", None)]
    table = spark.createDataFrame(spelled, "state string, city string")
    found = {(r["state"], r["city"]): (r["standard_city"], r["n_rows"]) for r in places.standardize_city_names(table).collect()}
    assert {v[0] for (state, _), v in found.items() if state == "SP"} == {"SAO JOSE"}
    assert found["SP", "SAO JOSE"][1] == 2 and found["RJ", "sao jose"] == ("sao jose", 1)
    assert found[None, "São José"] == found[None, "sao jose"] == ("São José", 1)  # as frequent, but first in code point order
    assert sum(n for _, n in found.values()) == 8


def test_terms_of_reviews(spark):
    text = unicodedata.normalize("NFD", "NÃO chegou!\r\nnão")
    rows = [("r", "o", 1, "Não", text), ("r", "o", 1, "Não", text), ("r", "p", 5, None, "nao 3x ótimo😀ótimo"), ("s", "o", 2, "", None),
            ("t", "o", 2, "fim", "fim")]
    reviews = spark.createDataFrame(
        rows, "review_id string, order_id string, review_score long, review_comment_title string, review_comment_message string")
    found = {r["term"]: (r["reviews"], r["low_reviews"], r["low_share"]) for r in complaints.review_complaint_terms(reviews).collect()}
    assert found == {"não": (1, 1, 1.0), "chegou": (1, 1, 1.0), "nao": (1, 0, 0.0), "x": (1, 0, 0.0), "ótimo": (1, 0, 0.0),
                     "fim": (1, 1, 1.0)}


def test_differences_add_up(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    total = jobs.reconcile_order_payments(spark, root).agg(F.sum("difference")).first()[0]
    read = f"read_parquet('{root}/market_%s.parquet')"
    paid, due = duckdb.sql(f"""SELECT
        (SELECT sum(v) FROM (SELECT DISTINCT order_id, payment_sequential, payment_value::DECIMAL(10,2) v FROM {read % 'payments'})),
        (SELECT sum(p + coalesce(f, 0)) FROM (SELECT DISTINCT order_id, order_item_id, price::DECIMAL(10,2) p,
                                                     freight_value::DECIMAL(10,2) f FROM {read % 'order_items'}))""").fetchall()[0]
    assert total == paid - due


def test_reasons_add_up_to_the_gap_between_the_marts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    gap = (jobs.fact_product_performance(spark, root).agg(F.sum("total_revenue")).first()[0]
           - jobs.fact_seller_performance(spark, root).agg(F.sum("total_sales_value")).first()[0])
    found = jobs.mart_sales_gap(spark, root)
    assert found.agg(F.sum("amount")).first()[0] == gap
    assert {row["reason"] for row in found.select("reason").distinct().collect()} == {
        "no order", "inactive order", "no category", "freight", "repeated order"}


def test_demand_forecast_beats_last_year(spark, data_dir):
    root, start = f"{data_dir}/sf0.1", dt.date(2019, 1, 1)
    lines = jobs._models(spark, root).items_with_products.select("product_category_name", "order_purchase_date").toPandas().dropna()
    month = lines["order_purchase_date"].map(lambda day: day.replace(day=1))
    sold = lines.groupby(["product_category_name", month]).size()
    found = jobs.category_demand_forecast(spark, root).toPandas()
    assert len(found) == 6 * lines[month < start]["product_category_name"].nunique()
    actual = [sold.get((c, m), 0) for c, m in zip(found["product_category_name"], found["month"])]
    before = [sold.get((c, m.replace(year=2018)), 0) for c, m in zip(found["product_category_name"], found["month"])]
    error = (found["forecast_lines"] - actual).abs().sum()
    assert error <= 0.9 * sum(abs(a - b) for a, b in zip(actual, before))
    # What happens later, and the order of rows, changes nothing.
    past = spark.createDataFrame(lines[month < start].sample(frac=1, random_state=1))
    again = category_demand_forecast(past, start).toPandas()
    keys = ["product_category_name", "month"]
    assert again.sort_values(keys)["forecast_lines"].tolist() == found.sort_values(keys)["forecast_lines"].tolist()
