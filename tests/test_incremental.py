"""Batch merges equal a full rebuild, whatever the batching and however often a batch is retried."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.operators import incremental
from mercato.plans.jobs import fact_orders, fact_seller_performance
from mercato.sources.raw import RAW_SCHEMAS, read_raw
from mercato.sources.snapshots import SnapshotStore


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _counted(df, reads):
    """The same rows, each of which adds one to ``reads`` whenever it is read."""
    def count(parts):
        for part in parts:
            reads.add(part.num_rows)
            yield part
    return df.mapInArrow(count, df.schema)


def test_seller_merge_equals_rebuild(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    store = incremental.seller_store(spark, scratch)
    batches = read_raw(spark, root, "market_order_items").randomSplit([1.0] * 4, seed=3)
    for i, batch in enumerate(batches):
        assert incremental.merge_seller_batch(store, batch, f"b{i}")
    assert not incremental.merge_seller_batch(store, batches[1], "b1")
    assert _rows(store.read("mart")) == _rows(fact_seller_performance(spark, root))


def test_seller_merge_reads_each_batch_once(spark, scratch):
    """Lines of one order in several batches, repeated lines, and lines without a seller, order or price."""
    def line(seller, order, price):
        return order, 1, "p1", seller, None, price, None

    batches = [
        [line("s1", "o1", 10.0), line("s1", "o1", 10.0), line("s1", None, 1.5), line(None, "o1", 2.0), line("s2", "o2", None)],
        [line("s1", "o1", 0.25), line("s1", "o3", 5.0), line("s1", None, 1.5), line(None, "o1", 2.0), line("s3", "o2", 7.0)],
        [line("s1", "o1", 0.25), line("s3", "o2", -7.0)],
        [],
    ]
    store = incremental.seller_store(spark, scratch)
    for i, rows in enumerate(batches):
        reads = spark.sparkContext.accumulator(0)
        batch = spark.createDataFrame(rows, RAW_SCHEMAS["market_order_items"])
        assert incremental.merge_seller_batch(store, _counted(batch, reads), f"b{i}")
        assert reads.value == len(rows)
    assert _rows(store.read("mart")) == Counter([
        ("s1", Decimal("28.50"), 3), (None, Decimal("4.00"), 1), ("s3", Decimal("0.00"), 1)])


def test_seller_merge_continues_a_store_of_bare_pairs(spark, scratch):
    name, mart = "fact_seller_performance_merged", incremental.SELLER_SCHEMAS["mart"]
    pairs = spark.createDataFrame([("s1", "o1")], "seller_id string, order_id string")
    SnapshotStore(spark, scratch, name, {"mart": mart, "pairs": pairs.schema}).commit(
        "b0", replace={"mart": spark.createDataFrame([("s1", Decimal("10.00"), 1)], mart)}, append={"pairs": pairs})
    store = incremental.seller_store(spark, scratch)
    lines = [("o1", 2, "p1", "s1", None, 1.0, None), ("o2", 1, "p1", "s1", None, 2.0, None)]
    incremental.merge_seller_batch(store, spark.createDataFrame(lines, RAW_SCHEMAS["market_order_items"]), "b1")
    assert _rows(store.read("mart")) == Counter([("s1", Decimal("13.00"), 2)])


def test_orders_merge_with_null_year_and_interruption(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    store = incremental.orders_store(spark, scratch)
    batches = read_raw(spark, root, "market_orders").randomSplit([1.0] * 3, seed=5)
    broken = batches[1].withColumn(
        "order_id", F.when(F.lit(True), F.raise_error(F.lit("simulated crash"))))
    incremental.merge_orders_batch(store, batches[0], "b0")
    try:
        incremental.merge_orders_batch(store, broken, "b1")
    except Exception:
        pass
    incremental.merge_orders_batch(store, batches[1], "b1")
    incremental.merge_orders_batch(store, batches[2], "b2")
    merged = _rows(store.read("mart"))
    assert merged == _rows(fact_orders(spark, root))
    assert any(key[0] is None for key in merged)


def test_orders_merge_reads_each_batch_once(spark, scratch):
    """Groups whose rows have no id stay in the mart, with counts of zero."""
    def order(order_id, customer_id, status, bought):
        return order_id, customer_id, status, bought, None, None, None, None

    bought = "2018-05-01 10:00:00"
    batches = [
        [order("o1", "c1", "shipped", bought), order("o1", "c1", "shipped", bought), order(None, None, "approved", bought)],
        [order("o1", "c2", "shipped", bought), order(None, "c1", "shipped", bought), order("o2", None, "delivered", None),
         order(None, None, "approved", bought), order(None, None, "delivered", bought), order("o3", "c3", "canceled", bought)],
        [],
    ]
    store = incremental.orders_store(spark, scratch)
    for i, rows in enumerate(batches):
        reads = spark.sparkContext.accumulator(0)
        batch = spark.createDataFrame(rows, RAW_SCHEMAS["market_orders"])
        assert incremental.merge_orders_batch(store, _counted(batch, reads), f"b{i}")
        assert reads.value == len(rows)
    assert _rows(store.read("mart")) == Counter([
        (2018, "shipped", 1, 2), (2018, "approved", 0, 0), (2018, "delivered", 0, 0), (None, "delivered", 1, 0)])


def test_upsert_customers_repeated_batch(spark, scratch):
    schema = RAW_SCHEMAS["market_customers"]
    first = spark.createDataFrame([("c1", "u1", "01037", "Sao Paulo ", "SP"),
                                   ("c2", "u2", None, None, "rj")], schema)
    second = spark.createDataFrame([("c2", "u2", "20010", "rio", "RJ"),
                                    ("c3", "u3", "30110", "bh", "MG")], schema)
    store = incremental.customers_store(spark, scratch)
    incremental.upsert_customers_batch(store, first, "a")
    incremental.upsert_customers_batch(store, second, "b")
    incremental.upsert_customers_batch(store, second, "b")
    got = {r["customer_id"]: tuple(r) for r in incremental.current_customers(store).collect()}
    assert got == {"c1": ("c1", "u1", "01037", "Sao Paulo ", "SP"),
                   "c2": ("c2", "u2", "20010", "rio", "RJ"),
                   "c3": ("c3", "u3", "30110", "bh", "MG")}


def test_upsert_customers_compaction_keeps_the_same_table(spark, scratch):
    """Many small batches, folded every third change set, equal a plain replay by hand."""
    schema = RAW_SCHEMAS["market_customers"]
    batches = [
        [("c1", "u1", "01037", "a", "SP"), ("c2", "u2", None, None, None)],
        [("c1", "u1", "01037", "b", "SP"), ("c1", "u1", "01037", "c", "SP")],  # greatest row wins
        [(None, "u9", "99999", "x", "XX")],                                    # a NULL key
        [("c2", "u2", "20010", "rio", "RJ")],
        [("c3", "u3", "30110", "bh", "MG"), (None, "u8", "88888", "y", "YY")],
        [("c1", "u1", "01037", "a", "SP")],
        [("c4", "u4", "40000", "ssa", "BA")],
    ]
    store = incremental.customers_store(spark, scratch)
    expected: dict = {}
    for i, rows in enumerate(batches):
        incremental.upsert_customers_batch(store, spark.createDataFrame(rows, schema), f"b{i}",
                                           compact_after=3)
        newest: dict = {}
        for row in rows:
            key = row[0]
            newest[key] = max(newest[key], row, key=lambda r: tuple("" if v is None else v
                                                                     for v in r)) \
                if key in newest else row
        expected.update(newest)
        got = {r[0]: tuple(r) for r in incremental.current_customers(store).collect()}
        assert got == expected
    assert len(store.latest()["parts"]["changes"]) <= 3


def test_order_updates_keep_latest_version(spark, scratch):
    schema = RAW_SCHEMAS["market_orders"]
    shipped = ("o1", "c1", "shipped", "2018-01-01 10:00:00", "2018-01-01 11:00:00",
               "2018-01-02 10:00:00", None, "2018-01-20 00:00:00")
    delivered = ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-01 11:00:00",
                 "2018-01-02 10:00:00", "2018-01-09 10:00:00", "2018-01-20 00:00:00")
    other = ("o2", "c2", "created", "2018-02-01 10:00:00", None, None, None,
             "2018-02-20 00:00:00")
    store = incremental.current_orders_store(spark, scratch)
    incremental.merge_order_updates_batch(store, spark.createDataFrame([delivered, other], schema), "a")
    incremental.merge_order_updates_batch(store, spark.createDataFrame([shipped], schema), "b")
    got = {r["order_id"]: tuple(r) for r in incremental.current_order_rows(store).collect()}
    assert got == {"o1": delivered, "o2": other}


def test_order_updates_same_result_with_and_without_folding(spark, data_dir, scratch):
    """Folding change sets after every batch or never gives the same current orders."""
    orders = spark.read.parquet(f"{data_dir}/odd/market_orders.parquet")
    parts = orders.randomSplit([1.0] * 5, seed=7)
    results = []
    for folder, compact_after in (("never", 100), ("always", 1)):
        store = incremental.current_orders_store(spark, f"{scratch}/{folder}")
        for i, part in enumerate(parts):
            incremental.merge_order_updates_batch(store, part, f"b{i}", compact_after)
        results.append(Counter(tuple(r) for r in
                               incremental.current_order_rows(store).collect()))
    assert results[0] == results[1]
    assert sum(results[0].values()) == orders.select("order_id").distinct().count()


def test_upsert_writes_only_the_batch(spark, scratch):
    """Between folds a batch adds one change set holding exactly its own rows."""
    schema = RAW_SCHEMAS["market_customers"]
    store = incremental.customers_store(spark, scratch)
    big = spark.range(500).selectExpr("concat('c', id) AS customer_id", "'u' AS customer_unique_id",
                                      "'01037' AS customer_zip_code_prefix",
                                      "'x' AS customer_city", "'SP' AS customer_state")
    incremental.upsert_customers_batch(store, big, "first")
    small = spark.createDataFrame([("c1", "u1", "20010", "rio", "RJ")], schema)
    incremental.upsert_customers_batch(store, small, "second")
    record = store.latest()
    assert len(record["parts"]["changes"]) == 2
    assert record["rows"]["changes"] == 501
    assert incremental.current_customers(store).count() == 500
