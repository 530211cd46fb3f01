"""Predictive jobs: held-out quality, output shape and determinism."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from mercato.operators import predictive
from mercato.operators.promises import delivery_promise
from mercato.plans import jobs


def test_late_delivery_forecast_beats_chance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    forecast = jobs.late_delivery_forecast(spark, root)
    assert forecast.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    assert forecast.where(F.year("order_purchase_timestamp") < 2019).count() == 0
    known = forecast.where(F.col("late").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="late").evaluate(known)
    assert auc > 0.6


def test_review_model_is_deterministic(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = {(r[0], r[1]): r[2] for r in jobs.review_score_model(spark, root).collect()}
    second = {(r[0], r[1]): r[2] for r in jobs.review_score_model(spark, root).collect()}
    assert first == second and first


def test_a_model_learns_from_a_bounded_number_of_rows(spark, monkeypatch):
    seen = []
    fit = predictive.Pipeline.fit
    monkeypatch.setattr(predictive.Pipeline, "fit", lambda self, rows: (seen.append(rows.count()), fit(self, rows))[1])
    rows = spark.range(4000).selectExpr("id", "id % 7 other", "double(id % 10) x", "double(id % 10 > 4) label")
    for bound in (1000, 4000):
        found = predictive._train_and_score(rows, "label", ["x"], F.col("id") < 3000, F.col("id") >= 3000, ["id", "other"], "p", bound)
        assert found.where("(p > 0.5) = (id % 10 > 4)").count() == 1000
    assert 800 < seen[0] < 1200 and seen[1] == 3000


def test_examples_are_computed_once_for_training_and_scoring(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = spark.range(400).selectExpr("id", "id AS pair", "CAST(id % 2 AS double) AS low", "CAST(id % 3 AS double) AS x")
    scored = predictive._train_and_score(rows.mapInPandas(counted, rows.schema), "low", ["x"], F.col("id") < 200,
                                         F.col("id") >= 200, ["id", "pair"], "p_low")
    assert len(scored.collect()) == 200 and computed.value == 400


def test_zip_clusters_cover_every_prefix_once(spark, data_dir):
    root = f"{data_dir}/odd"
    areas = jobs.zip_area_clusters(spark, root)
    inside = "geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34"
    prefixes = spark.read.parquet(f"{root}/market_geolocation.parquet").where(inside).select(
        "geolocation_zip_code_prefix").distinct().count()
    assert areas.count() == prefixes
    assert areas.select("zip_prefix").distinct().count() == prefixes
    assert areas.select("area").distinct().count() <= 12
    assert areas.where(F.col("distance_km") < 0).count() == 0


def test_zip_clusters_assign_each_prefix_to_its_nearest_center(spark, data_dir):
    """Brute force over all centers: no other center is closer to a prefix's point."""
    rows = jobs.zip_area_clusters(spark, f"{data_dir}/sf0.01").collect()
    centers = {r["area"]: (r["center_lat"], r["center_lng"]) for r in rows}
    for r in rows:
        own = (r["lat"] - r["center_lat"]) ** 2 + (r["lng"] - r["center_lng"]) ** 2
        nearest = min((r["lat"] - lat) ** 2 + (r["lng"] - lng) ** 2 for lat, lng in centers.values())
        assert own <= nearest + 1e-9


def test_promises_are_kept_and_shorter_than_estimates(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = jobs.delivery_promise(spark, root)
    orders = jobs.stg_orders(spark, root).groupBy("order_id").agg(
        *[F.min(f"order_{name}").cast("date").alias(short) for name, short in (
            ("purchase_timestamp", "bought"), ("delivered_customer_date", "delivered"), ("estimated_delivery_date", "estimated"))])
    both = orders.where("bought >= '2019-01-01'").join(found, "order_id", "full")
    assert both.where("promised_date IS NULL OR bought IS NULL OR promised_date < bought").count() == 0
    kept, days, estimated = both.where("delivered IS NOT NULL").selectExpr(
        "avg(int(delivered <= promised_date))", "sum(datediff(promised_date, bought))", "sum(datediff(estimated, bought))").first()
    assert kept >= 0.85 and days <= 0.92 * estimated


def test_promises_follow_routes_and_ignore_what_comes_later(spark):
    """Orders are made up: 9 in 10 within a state take 3 days, from afar 8, and the tenth 20."""
    start, old = dt.date(2019, 1, 1), dt.datetime(2018, 5, 1, 23)

    def order(name, bought, days):
        return name, "buyer", bought, None if days is None else bought + dt.timedelta(days), bought + dt.timedelta(30)

    def promised(orders, lines):
        rows = spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, "
                                     "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
        customers = spark.createDataFrame([("buyer", "SP"), ("buyer", "SP")], "customer_id string, customer_state string")
        sellers = spark.createDataFrame([("near", " sp"), ("far", "AM"), ("rare", "RJ")], "seller_id string, seller_state string")
        items = spark.createDataFrame(lines, "order_id string, seller_id string")
        found = delivery_promise(rows, items, customers, sellers, start, enough=20)
        return {r["order_id"]: (r["promised_date"] - dt.date(2019, 2, 1)).days for r in found.collect()}

    past = [order(f"{seller}{i}", old, 20 if i % 20 == 0 else days) for seller, days in (("near", 3), ("far", 8)) for i in range(60)]
    lines = [(o[0], o[0].rstrip("0123456789")) for o in past]
    new = dt.datetime(2019, 2, 1, 12)
    asked = [order("a", new, None), order("b", new, 90), order("c", new, 1), order("d", new, None), order("e", new, 2)]
    lines += [("a", "near"), ("a", "near"), ("b", "far"), ("c", "near"), ("c", "far"), ("d", "rare")]
    expected = {"a": 3, "b": 8, "c": 8, "d": 8, "e": 8}
    assert promised(past + asked + asked[:1], lines) == expected
    later = [order(f"near-late{i}", dt.datetime(2018, 12, 20), 40) for i in range(200)]
    assert promised(past + asked + later, lines + [(o[0], "near") for o in later]) == expected
    assert promised(asked, lines) == dict.fromkeys("abcde", 30)  # nothing to learn from
