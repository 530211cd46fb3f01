"""Streams over files that arrive in waves, with a stop and restart in between."""

from __future__ import annotations

import glob
import os
import shutil
from collections import Counter

import pytest

from mercato.plans.jobs import fact_orders
from mercato.sources.files import local_path
from mercato.sources.csv import write_csv
from mercato.sources.raw import RAW_SCHEMAS, read_raw
from mercato.streaming import files as file_streams
from mercato.streaming import marts as mart_streams
from mercato.streaming import shipments
from tests.sql_compare import compare


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _split(df, folder: str, parts: int, fmt: str) -> list[str]:
    out = f"{folder}/split"
    if fmt == "parquet":
        df.repartition(parts).write.parquet(out)
    else:
        write_csv(df.repartition(parts), out)
    return sorted(glob.glob(f"{local_path(out)}/part-*.{fmt}"))


def _drop(paths: list[str], inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for path in paths:
        shutil.copy(path, os.path.join(inbox, os.path.basename(path)))


def test_stream_fact_orders_restart(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    files = _split(read_raw(spark, root, "market_orders"), scratch, 6, "parquet")
    inbox = local_path(f"{scratch}/inbox")
    _drop(files[:3], inbox)
    mart_streams.stream_fact_orders(spark, inbox, f"{scratch}/cp", f"{scratch}/store",
                                    files_per_trigger=1)
    _drop(files[3:], inbox)
    final = mart_streams.stream_fact_orders(spark, inbox, f"{scratch}/cp", f"{scratch}/store",
                                            files_per_trigger=1)
    assert _rows(final) == _rows(fact_orders(spark, root))


def test_csv_file_stream_exactly_once_and_failfast(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    schema = RAW_SCHEMAS["market_order_items"]
    source = read_raw(spark, root, "market_order_items")
    files = _split(source, scratch, 5, "csv")
    inbox = local_path(f"{scratch}/inbox")
    _drop(files[:2], inbox)
    file_streams.stream_ingest_csv_files(spark, inbox, f"{scratch}/cp", f"{scratch}/table",
                                         schema, files_per_trigger=1)
    _drop(files[2:], inbox)
    table = file_streams.stream_ingest_csv_files(spark, inbox, f"{scratch}/cp",
                                                 f"{scratch}/table", schema, files_per_trigger=1)
    assert _rows(table) == _rows(source)
    # Made-up malformed file: a record with one field too many.
    with open(os.path.join(inbox, "zz-bad.csv"), "w") as handle:
        handle.write(",".join(schema.names) + "\n" + "a,1,p,s,2018-01-01 00:00:00,1.0,2.0,extra\n")
    with pytest.raises(Exception):
        file_streams.stream_ingest_csv_files(spark, inbox, f"{scratch}/cp", f"{scratch}/table",
                                             schema)


def test_watermark_drops_only_late_rows(spark, scratch):
    schema = RAW_SCHEMAS["market_orders"]

    def order(oid, ts):
        return (oid, "c", "delivered", ts, None, None, None, "2018-02-01 00:00:00")

    waves = [
        [order("a", "2018-01-01 12:10:00"), order("a", "2018-01-01 12:10:00"),
         order("b", "2018-01-01 12:50:00")],
        [order("c", "2018-01-01 18:00:00")],
        [order("late", "2018-01-01 12:20:00"), order("d", "2018-01-01 23:00:00")],
    ]
    inbox = f"{scratch}/inbox"
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{inbox}/wave={i}")
        result = mart_streams.stream_windowed_orders_with_watermark(
            spark, f"{inbox}/wave=*", f"{scratch}/cp", f"{scratch}/store", lateness="2 hours")
    counts = {r["window_start"].hour: r["active_orders"] for r in result.collect()}
    # 12:00 UTC-wall is 10:00 local; the late row for that hour arrives after the
    # watermark passed it and is not counted.
    assert counts.get(10) == 2


def test_hourly_counts_keep_late_rows(spark, scratch):
    schema = RAW_SCHEMAS["market_orders"]
    rows = [("a", "c", "shipped", "2018-01-01 12:10:00", None, None, None, "2018-02-01 00:00:00"),
            ("b", "c", "canceled", "2018-01-01 12:15:00", None, None, None, "2018-02-01 00:00:00"),
            ("c", "c", "approved", "2018-01-02 12:15:00", None, None, None, "2018-02-01 00:00:00"),
            ("d", "c", "approved", "2018-01-01 12:59:59", None, None, None, "2018-02-01 00:00:00")]
    spark.createDataFrame(rows[:3], schema).write.parquet(f"{scratch}/in/w=0")
    spark.createDataFrame(rows[3:], schema).write.parquet(f"{scratch}/in/w=1")
    mart_streams.stream_hourly_active_orders(spark, f"{scratch}/in/w=0", f"{scratch}/cp0",
                                             f"{scratch}/wh")
    result = mart_streams.stream_hourly_active_orders(spark, f"{scratch}/in/w=*", f"{scratch}/cp1",
                                                      f"{scratch}/wh")
    got = {(r["window_start"].day, r["window_start"].hour): r["active_orders"]
           for r in result.collect()}
    assert got == {(1, 10): 2, (2, 10): 1}


def test_overdue_shipments_in_any_order_of_arrival(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    orders = _split(read_raw(spark, root, "market_orders"), f"{scratch}/o", 4, "parquet")
    items = _split(read_raw(spark, root, "market_order_items"), f"{scratch}/i", 4, "parquet")
    inboxes = [local_path(f"{scratch}/{name}") for name in ("orders", "items")]

    def run():
        return shipments.stream_overdue_shipments(spark, *inboxes, f"{scratch}/cp", f"{scratch}/store", files_per_trigger=1,
                                                  compact_after=2)

    _drop(orders[:1], inboxes[0])
    _drop(items, inboxes[1])  # all lines come before most of their orders
    assert run().count() > 0
    _drop(orders[1:], inboxes[0])
    assert compare(run(), root, shipments.OVERDUE_SHIPMENTS_SQL) is None
    assert compare(run(), root, shipments.OVERDUE_SHIPMENTS_SQL) is None  # nothing new


def test_a_handover_that_arrives_later_corrects_the_result(spark):
    def orders(*rows):
        return spark.createDataFrame(rows, shipments.ORDERS)

    lines = spark.createDataFrame([("a", 1, "s", "2019-01-05"), ("a", 1, "s", "2019-01-05"), ("a", 2, "s", "2019-01-09"),
                                   ("b", 1, "s", "2019-01-01"), ("x", 1, "s", "2019-01-01")], shipments.LINES)
    known = [("a", True, "2019-01-01", None), ("b", False, "2019-01-08", None), (None, False, "2019-01-08", None)]
    for more, expected in (([], [None]), ([("a", False, None, "2019-01-06")], ["2019-01-06"]),
                           ([("a", False, None, "2019-01-06"), ("a", True, None, "2019-01-05")], [])):
        found = shipments.overdue_lines(orders(*known, *more), lines).collect()
        assert [(r["order_id"], r["order_item_id"], r["handed_over_at"]) for r in found] == [("a", 1, late) for late in expected]
