"""Exports as they may legally arrive: line breaks anywhere, several files, no declared types, damaged archives."""

from __future__ import annotations

import os
import zipfile

import pytest

from mercato.sources import ingest
from mercato.sources.csv import infer_schema, scan_csv
from mercato.sources.files import file_names, get_file, put_file
from mercato.sources.tables import read_table, replace_table

SELLERS = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


def pack(folder: str, archives: dict[str, dict[str, str]]) -> str:
    os.makedirs(folder)
    for archive, members in archives.items():
        with zipfile.ZipFile(f"{folder}/{archive}.zip", "w", zipfile.ZIP_DEFLATED) as target:
            for name, text in members.items():
                target.writestr(name, text)
    return folder


def test_line_breaks_and_several_files(spark, scratch):
    archives = pack(f"{scratch}/in", {
        "one": {"market_sellers-1.csv": SELLERS + 's1,01001,"sao\npaulo",SP\ns2,,"",sp\n'},
        "two": {"market_sellers-2.csv": SELLERS + 's3,01001,"a ""b"", c",\n', "notes.csv": "x\n1\n"}})
    results = ingest.load_tables(spark, archives, f"{scratch}/out", {"market_sellers": "SELLERS"})
    assert [(r.status, r.row_count) for r in results] == [("loaded", 3)]
    rows = {tuple(row) for row in read_table(spark, f"{scratch}/out", "SELLERS").collect()}
    assert rows == {("s1", "01001", "sao\npaulo", "SP"), ("s2", None, "", "sp"), ("s3", "01001", 'a "b", c', None)}


def test_types_come_from_all_files_together(spark, scratch):
    header = "id,amount,code,ratio,empty,mixed\n"
    archives = pack(f"{scratch}/in", {
        "a": {"sales-1.csv": header + "1,5,007,NaN,,1\n2,,008,1.0E10,,2\n"},
        "b": {"sales-2.csv": header + "9223372036854775807,7.5,9,-Infinity,,x\n", "tags.csv": 'tag\n""\n'}})
    for _ in range(2):  # loading again leaves the same tables
        found = ingest.ingest_undeclared_exports(spark, archives, f"{scratch}/out", {"sales": "SALES", "tags": "TAGS"})
        assert [tuple(row) for row in found.collect()] == [
            ("SALES", "ID", "bigint", 3, 0), ("SALES", "AMOUNT", "double", 3, 1), ("SALES", "CODE", "string", 3, 0),
            ("SALES", "RATIO", "double", 3, 0), ("SALES", "EMPTY", "string", 3, 3), ("SALES", "MIXED", "string", 3, 0),
            ("TAGS", "TAG", "string", 1, 0)]
    amounts = read_table(spark, f"{scratch}/out", "SALES").orderBy("ID").select("AMOUNT", "CODE").collect()
    assert [tuple(row) for row in amounts] == [(5.0, "007"), (None, "008"), (7.5, "9")]


def test_whole_numbers_beyond_64_bits_are_double(spark, scratch):
    os.makedirs(scratch)
    with open(f"{scratch}/x.csv", "w", encoding="utf-8") as file:
        file.write("a,b\n9223372036854775808,-5\n1,0\n")
    assert [f.dataType.simpleString() for f in infer_schema(spark, f"{scratch}/x.csv")] == ["double", "bigint"]
    assert scan_csv(spark, f"{scratch}/x.csv").count() == 2


def test_a_damaged_archive_stops_only_its_own_tables(spark, scratch):
    archives = pack(f"{scratch}/in", {"good": {"tags.csv": "tag\nx\n"}, "bad": {"sales.csv": "id\n1\n"}})
    with open(f"{archives}/bad.zip", "wb") as file:
        file.write(b"PK made up, not an archive")
    results = ingest.load_tables(spark, archives, f"{scratch}/out", {"tags": "TAGS", "sales": "SALES"}, schemas=None)
    assert [r.status for r in results] == ["loaded", "failed"] and "bad.zip" in results[1].error


def test_tables_on_a_file_system_that_only_spark_knows(spark, scratch):
    os.makedirs(scratch)
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.store.link./t", f"file://{scratch.removeprefix('file://')}")
    root = "viewfs://store/t"
    for rows in (3, 5):
        replace_table(spark.range(rows), root, "numbers")
        assert read_table(spark, root, "numbers").count() == rows
    put_file(spark, f"{root}/a.json", b"\x00\xff")
    assert get_file(spark, f"{root}/a.json") == b"\x00\xff" and file_names(spark, root, ".json") == ["a.json"]


def test_a_lagging_clock_still_publishes(spark, scratch, monkeypatch):
    replace_table(spark.range(3), scratch, "t")
    monkeypatch.setattr("mercato.sources.tables.time.time", lambda: 1000.0)
    replace_table(spark.range(4), scratch, "t")
    assert read_table(spark, scratch, "t").count() == 4


@pytest.mark.parametrize("member, name", [
    ("a/Sales.csv", "sales"), ("sales-0001.CSV", "sales"), ("sales_part_2.csv", "sales"), ("sales2.csv", "sales2")])
def test_export_of_a_file(member, name):
    assert ingest.export_name(member) == name
