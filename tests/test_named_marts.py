"""Marts that SQL finds by name, and the history of orders."""

from __future__ import annotations

import datetime as dt

import pytest

from mercato.operators import history
from mercato.plans import jobs, models
from mercato.sources.tables import NotOurTableError, write_version


def test_names_keep_the_last_good_rows(spark, data_dir, monkeypatch):
    found = jobs.mart_dictionary(spark, f"{data_dir}/sf0.001").collect()
    assert len(found) == 20 and all(row["description"] for row in found)
    by_place = [row for row in found if row["table_name"] == "fact_seller_performance"]
    assert [(row["column_name"], row["position"], row["data_type"]) for row in by_place] == [
        ("seller_id", 1, "string"), ("total_sales_value", 2, "decimal(20,2)"), ("order_count", 3, "bigint")]
    before = {name: spark.sql(f"SELECT * FROM {name}").count() for name in models.MART_NAMES}

    def fails(*_):
        raise RuntimeError("made up")

    monkeypatch.setattr(models.marts, "fact_product_performance", fails)
    with pytest.raises(RuntimeError):
        jobs.build_models(spark, f"{data_dir}/sf0.01")
    assert before == {name: spark.sql(f"SELECT * FROM {name}").count() for name in models.MART_NAMES}
    monkeypatch.undo()
    jobs.build_models(spark, f"{data_dir}/sf0.01")
    assert spark.table("fact_seller_performance").count() > before["fact_seller_performance"]
    assert spark.catalog.listColumns("fact_orders")[3].description == models.MART_COLUMNS["fact_orders"]["cnt_distinct_customer"]


def test_a_foreign_table_keeps_its_name(spark, scratch, monkeypatch):
    spark.sql(f"CREATE VIEW taken AS SELECT 1 AS id")
    with pytest.raises(NotOurTableError):
        models.publish_table(spark, write_version(spark.range(1), scratch, "taken"), "taken", {"id": "a number"})
    spark.sql("DROP VIEW taken")


def orders(spark, *rows):
    return spark.createDataFrame(list(rows), "order_id string, " + ", ".join(f"{name} string" for name in history.TRACKED))


def test_history_of_orders(spark, scratch):
    store = history.history_store(spark, scratch)
    days = [dt.date(2020, 1, d) for d in (1, 8, 15, 22)]
    a, b = "2019-12-01 00:00:00", "2019-12-02 00:00:00"
    exports = [orders(spark, ("x", None, None, None), ("y", a, None, None)),
               orders(spark, ("x", a, None, None), ("y", a, None, None), ("z", None, None, None), ("z", None, None, None)),
               orders(spark, ("y", a, b, None), ("z", None, None, None)),
               orders(spark, ("x", None, None, None), ("y", a, b, None), ("z", None, None, None))]
    for day, export in zip(days, exports):
        assert history.add_export(store, export, day)
        assert not history.add_export(store, export, day)
    found = sorted((r["order_id"], r["valid_from"], r["valid_to"], r["order_approved_at"], r["order_delivered_carrier_date"])
                   for r in history.order_history(store).collect())
    assert found == [
        ("x", days[0], days[1], None, None), ("x", days[1], days[3], a, None), ("x", days[3], None, None, None),
        ("y", days[0], days[2], a, None), ("y", days[2], None, a, b), ("z", days[1], None, None, None)]
    with pytest.raises(ValueError, match="before"):
        history.add_export(store, exports[0], dt.date(2020, 1, 2))


def test_history_keeps_closed_versions_of_changed_orders_only(spark, scratch, monkeypatch):
    """What is kept between the writes has one version of an order that stays; a row without an id stays as well."""
    frame, kept = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, level: kept.append(df) or persist(df, level))
    store = history.history_store(spark, scratch)
    first, second, a = dt.date(2020, 1, 1), dt.date(2020, 1, 8), "2019-12-01 00:00:00"
    history.add_export(store, orders(spark, ("x", None, None, None), ("y", a, None, None), (None, a, None, None)), first)
    history.add_export(store, orders(spark, ("x", a, None, None), ("x", None, None, None), ("y", a, None, None)), second)
    assert [r["order_id"] for r in kept[-1].where("closed IS NOT NULL").collect()] == ["x"]
    found = [(r["order_id"], r["order_approved_at"], r["valid_from"], r["valid_to"]) for r in history.order_history(store).collect()]
    assert sorted(found, key=str) == sorted([
        ("x", None, first, second), ("x", a, second, None), ("y", a, first, None), (None, None, None, None)], key=str)
