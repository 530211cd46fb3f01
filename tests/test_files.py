"""File operators on small inputs the tests write themselves."""

from __future__ import annotations

import os
import zipfile
from collections import Counter

import pytest
from pyspark.sql import types as T

from mercato.sources.archives import UnsafeMemberError, safe_member_path, unpack_archives
from mercato.sources.files import local_path
from mercato.sources.csv import (
    EmptyInputError,
    SchemaMismatchError,
    read_csv_checked,
    require_rows,
    scan_csv,
    write_csv,
)
from mercato.sources.ingest import (
    IngestError,
    ingest_tables,
    load_tables,
    uppercase_columns,
)
from mercato.sources.raw import RAW_SCHEMAS
from mercato.sources.tables import read_table
from mercato.sources.text import TranscodeError, recode_chunks, transcode_text

SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("txt", T.StringType()),
    T.StructField("val", T.DoubleType()),
])


def _folder(scratch: str) -> str:
    path = local_path(scratch)
    os.makedirs(path, exist_ok=True)
    return path


def _write(path: str, data: bytes) -> str:
    with open(path, "wb") as handle:
        handle.write(data)
    return path


def test_scan_keeps_quoted_text_and_nulls(spark, scratch):
    folder = _folder(scratch)
    body = ('txt,id,val\n'
            '"a,b ""q""\r\nline\rx\ny",1,1.5\n'
            ',2,\n'
            '"",3,2\n'
            ' pad ,4,3\n')
    path = _write(f"{folder}/a.csv", body.encode("utf-8"))
    rows = scan_csv(spark, path, SCHEMA).collect()
    assert [tuple(r) for r in rows] == [
        ("1", 'a,b "q"\r\nline\rx\ny', 1.5), ("2", None, None), ("3", "", 2.0),
        ("4", " pad ", 3.0)]


def test_scan_bom_and_crlf(spark, scratch):
    folder = _folder(scratch)
    path = _write(f"{folder}/b.csv", "\ufeffid,txt,val\r\n1,x,2\r\n".encode("utf-8"))
    df = scan_csv(spark, path, SCHEMA)
    assert df.columns == ["id", "txt", "val"]
    assert [tuple(r) for r in df.collect()] == [("1", "x", 2.0)]


def test_single_line_scan_splits_a_file_and_matches_multi_line(spark, scratch):
    folder = _folder(scratch)
    lines = ["\ufeffid,txt,val"]
    for i in range(4000):
        text = ['"a,b ""q"""', '""', "", " pad ", "plain"][i % 5]
        lines.append(f"{i},{text},{'' if i % 7 == 0 else i / 4}")
    path = _write(f"{folder}/big.csv", ("\r\n".join(lines) + "\r\n").encode("utf-8"))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        single = scan_csv(spark, path, SCHEMA, multi_line=False)
        assert single.rdd.getNumPartitions() > 1
        single_rows = Counter(tuple(r) for r in single.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    multi_rows = Counter(tuple(r) for r in scan_csv(spark, path, SCHEMA).collect())
    assert single_rows == multi_rows and sum(single_rows.values()) == 4000
    assert single_rows[("1", "", 0.25)] == 1 and single_rows[("2", None, 0.5)] == 1


def test_scan_rejects_extra_field(spark, scratch):
    folder = _folder(scratch)
    path = _write(f"{folder}/c.csv", b"id,txt,val\n1,a,1\n2,b,3,4\n")
    with pytest.raises(Exception):
        scan_csv(spark, path, SCHEMA).collect()


def test_guard_missing_empty_header_only(spark, scratch):
    folder = _folder(scratch)
    with pytest.raises(FileNotFoundError):
        read_csv_checked(spark, f"{folder}/missing.csv", SCHEMA)
    with pytest.raises(EmptyInputError):
        read_csv_checked(spark, _write(f"{folder}/zero.csv", b""), SCHEMA)
    with pytest.raises(EmptyInputError):
        read_csv_checked(spark, _write(f"{folder}/head.csv", b"id,txt,val\n"), SCHEMA)


def test_guard_computes_one_partition(spark, scratch):
    seen = f"{local_path(scratch)}/seen"
    os.makedirs(seen)

    def noted(batches):
        for batch in batches:
            open(f"{seen}/{batch['id'].min()}", "w").close()
            yield batch

    rows = spark.range(0, 80, 1, 8)
    require_rows(rows.mapInPandas(noted, rows.schema), "rows")
    assert os.listdir(seen) == ["0"]
    # The first partitions have no row.
    assert require_rows(rows.where("id >= 70"), "rows").count() == 10


def test_csv_round_trip(spark, scratch):
    rows = [("1", 'quote " and, comma', 1.0), ("2", "", None), ("3", None, 2.5),
            ("4", "multi\nline\r\nfield", -0.5), ("5", "  spaces  ", 3.0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    write_csv(df, f"{scratch}/out")
    back = scan_csv(spark, f"{scratch}/out", SCHEMA)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


def _zip(path: str, members: dict[str, bytes]) -> None:
    with zipfile.ZipFile(path, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)


def test_unpack_archives(spark, scratch):
    folder = _folder(scratch)
    _zip(f"{folder}/one.zip", {"a.csv": b"x\n1\n", "dir/b.csv": b"\x00\x01"})
    _zip(f"{folder}/two.zip", {"c.csv": b"", "d.csv": "ç".encode("utf-8")})
    rows = unpack_archives(spark, folder).collect()
    got = {(r["archive"], r["member"]): (bytes(r["content"]), r["size"]) for r in rows}
    assert got == {
        ("one.zip", "a.csv"): (b"x\n1\n", 4), ("one.zip", "dir/b.csv"): (b"\x00\x01", 2),
        ("two.zip", "c.csv"): (b"", 0), ("two.zip", "d.csv"): ("ç".encode("utf-8"), 2)}


def test_unpack_rejects_escape_and_corrupt(spark, scratch):
    folder = _folder(f"{scratch}/escape")
    _zip(f"{folder}/bad.zip", {"../x.csv": b"1"})
    with pytest.raises(Exception, match="leaves the target folder"):
        unpack_archives(spark, folder).collect()
    folder = _folder(f"{scratch}/corrupt")
    _zip(f"{folder}/ok.zip", {"a.csv": b"abc" * 100})
    data = open(f"{folder}/ok.zip", "rb").read()
    # Made-up damage: truncate the archive so its directory is missing.
    _write(f"{folder}/ok.zip", data[: len(data) // 2])
    with pytest.raises(Exception, match="corrupt"):
        unpack_archives(spark, folder).collect()
    with pytest.raises(UnsafeMemberError):
        safe_member_path("/etc/passwd")


def test_transcode(spark, scratch):
    folder = _folder(scratch)
    _write(f"{folder}/latin.csv", b"s\r\n\x73\xe3\x6f\r\n")
    _write(f"{folder}/plain.csv", b"s\r\nabc\n")
    report = transcode_text(spark, folder, "ISO-8859-1", "UTF-8", strict=False)
    assert sorted(tuple(r) for r in report.collect()) == [("latin.csv", True), ("plain.csv", True)]
    assert open(f"{folder}/latin_utf8.csv", "rb").read() == "s\r\nsão\r\n".encode("utf-8")
    assert open(f"{folder}/plain_utf8.csv", "rb").read() == b"s\r\nabc\n"
    strict_folder = _folder(f"{scratch}/ascii")
    _write(f"{strict_folder}/latin.csv", b"\x73\xe3\x6f\n")
    _write(f"{strict_folder}/plain.csv", b"abc\n")
    with pytest.raises(TranscodeError) as caught:
        transcode_text(spark, strict_folder, "US-ASCII", "UTF-8")
    assert sorted(tuple(r) for r in caught.value.report.collect()) == [
        ("latin.csv", False), ("plain.csv", True)]
    assert not os.path.exists(f"{strict_folder}/latin_utf8.csv")
    assert os.path.exists(f"{strict_folder}/plain_utf8.csv")
    assert sorted(os.listdir(strict_folder)) == ["latin.csv", "plain.csv", "plain_utf8.csv"]


def test_recode_chunks_keeps_split_characters_and_line_endings():
    import io

    text = "a,b\r\nsão,\"x\ny\"\r\n€\n"
    for size in (1, 2, 3, 5, 64):
        out = b"".join(recode_chunks(io.BytesIO(text.encode("utf-8")), "UTF-8", "UTF-8", size))
        assert out == text.encode("utf-8")
        out = b"".join(recode_chunks(io.BytesIO(text.encode("utf-16")), "UTF-16", "UTF-8", size))
        assert out == text.encode("utf-8")
    # A truncated multi-byte character at the very end is an error, not dropped.
    with pytest.raises(UnicodeDecodeError, match="at byte 3"):
        b"".join(recode_chunks(io.BytesIO(b"abc\xe2\x82"), "UTF-8", "UTF-8", 2))


def test_many_tasks_transcode_one_large_file(spark, scratch, monkeypatch):
    from mercato.sources import text

    whole = []
    monkeypatch.setattr(text, "_convert_large", lambda *args, run=text._convert_large: whole.append(args[1]) or run(*args))
    folder = _folder(scratch)
    lines = "".join(f"{i},são €\U0001f600{'ü' * (i % 7)}\r\n" for i in range(2000))
    good = _write(f"{folder}/good.csv", lines.encode("utf-8"))
    # Made-up corruption: a character without its last byte, and one that is only a last byte.
    _write(f"{folder}/cut.csv", lines.encode("utf-8")[:30_000] + b"\xe2\x82" + b"a" * 9_000)
    _write(f"{folder}/stray.csv", b"a" * 8_000 + b"\x82" + b"a" * 8_000)
    _write(f"{folder}/small.csv", b"abc\n")
    report = transcode_text(spark, folder, "UTF-8", "UTF-8", strict=False, split_bytes=1_001)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("cut.csv", False), ("good.csv", True), ("small.csv", True), ("stray.csv", False)]
    assert len(whole[0]) == 3
    assert open(f"{folder}/good_utf8.csv", "rb").read() == open(good, "rb").read()
    assert sorted(os.listdir(folder)) == ["cut.csv", "good.csv", "good_utf8.csv", "small.csv", "small_utf8.csv", "stray.csv"]
    latin = _folder(f"{scratch}/latin")
    _write(f"{latin}/a.csv", ("são\xa0\xbf\n" * 3000).encode("latin-1"))
    transcode_text(spark, latin, "ISO-8859-1", "UTF-8", split_bytes=1_000)
    assert open(f"{latin}/a_utf8.csv", "rb").read() == ("são\xa0\xbf\n" * 3000).encode("utf-8")


def _export(spark, scratch, name, rows) -> bytes:
    # One file, as an export arrives.
    df = spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1)
    write_csv(df, f"{scratch}/{name}")
    folder = local_path(f"{scratch}/{name}")
    part = [f for f in os.listdir(folder) if f.endswith(".csv")][0]
    return open(f"{folder}/{part}", "rb").read()


def test_ingest_replaces_and_keeps_failed_table(spark, scratch):
    sellers = [("s1", "01037", "são paulo", "SP"), ("s2", "20010", None, "RJ"),
               ("s2", "20010", None, "RJ")]
    translation = [("brinquedos", "toys"), ("", "empty")]
    folder = _folder(f"{scratch}/archives")
    _zip(f"{folder}/a.zip", {
        "market_sellers.csv": _export(spark, scratch, "market_sellers", sellers),
        "category_translation.csv": _export(spark, scratch, "category_translation", translation),
    })
    manifest = {"market_sellers": "MARKET_SELLERS", "category_translation": "CATEGORY_TRANSLATION"}
    warehouse = f"{scratch}/warehouse"
    out = ingest_tables(spark, folder, warehouse, manifest)
    assert sorted(tuple(r) for r in out.collect()) == [
        ("CATEGORY_TRANSLATION", 2), ("MARKET_SELLERS", 3)]
    loaded = read_table(spark, warehouse, "MARKET_SELLERS")
    assert loaded.columns == [c.upper() for c in RAW_SCHEMAS["market_sellers"].names]
    assert Counter(tuple(r) for r in loaded.collect()) == Counter(sellers)

    # Made-up corruption: a byte that is never valid UTF-8 in the sellers file.
    bad = _folder(f"{scratch}/bad")
    _zip(f"{bad}/a.zip", {
        "market_sellers.csv": b"seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
                              b"s9,1,\xff,SP\n",
        "category_translation.csv": _export(spark, f"{scratch}/t2", "category_translation",
                                            translation[:1]),
    })
    with pytest.raises(IngestError):
        ingest_tables(spark, bad, warehouse, manifest)
    assert read_table(spark, warehouse, "MARKET_SELLERS").count() == 3
    assert read_table(spark, warehouse, "CATEGORY_TRANSLATION").count() == 1

    missing = load_tables(spark, folder, warehouse, {"market_orders": "MARKET_ORDERS"})
    assert missing[0].status == "failed" and "FileNotFoundError" in missing[0].error


def test_uppercase_columns(spark):
    df = spark.createDataFrame([(1, "a")], "product_id int, product_name_lenght string")
    assert uppercase_columns(df).columns == ["PRODUCT_ID", "PRODUCT_NAME_LENGHT"]


def _split_rows(spark, path, split_bytes=8_000, **options):
    """The rows of a file that many tasks read."""
    df = scan_csv(spark, path, SCHEMA, split_bytes=split_bytes, **options)
    return df.rdd.getNumPartitions(), Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_many_tasks_read_one_file_with_line_breaks_in_fields(spark, scratch, line_end):
    folder = _folder(scratch)
    texts = ['"a,b ""q""\r\nline\rx\n\ny"', '""', "", " pad ", '"""\n"""', '"' + 'long, "",\n' * 40 + '"', "plain é"]
    lines = ["﻿txt,id,val"] + [f"{texts[i % 7]},{i},{'' if i % 5 == 0 else i / 4}" for i in range(3000)] + ["", "last,x,1"]
    path = _write(f"{folder}/big.csv", line_end.join(lines).encode("utf-8"))
    tasks, rows = _split_rows(spark, path)
    assert tasks > 10
    assert rows == Counter(tuple(r) for r in scan_csv(spark, path, SCHEMA).collect())
    assert sum(rows.values()) == 3001 and rows[("0", 'a,b "q"\r\nline\rx\n\ny', None)] == 1


def test_quotes_inside_unquoted_fields_leave_a_file_whole(spark, scratch):
    folder = _folder(scratch)
    lines = ["id,txt,val"] + [f'{i},5" pipe,1' if i == 700 else f'{i},"x\ny",1' for i in range(2000)]
    path = _write(f"{folder}/big.csv", ("\n".join(lines) + "\n").encode("utf-8"))
    tasks, rows = _split_rows(spark, path)
    assert tasks == 1 and rows[("700", '5" pipe', 1.0)] == 1 and sum(rows.values()) == 2000


def test_many_tasks_reject_an_extra_field_and_another_header(spark, scratch):
    folder = _folder(scratch)
    body = b"".join(b"%d,a,1\n" % i for i in range(3000))
    with pytest.raises(Exception, match="(?i)malformed"):
        _split_rows(spark, _write(f"{folder}/extra.csv", b"id,txt,val\n" + body + b"2,b,3,4\n"))
    paths = [_write(f"{folder}/one.csv", b"id,txt,val\n" + body), _write(f"{folder}/two.csv", b"txt,id,val\n" + body)]
    with pytest.raises(SchemaMismatchError):
        _split_rows(spark, paths)


def test_load_unpacks_only_the_exports_it_needs(spark, scratch):
    folder = _folder(f"{scratch}/archives")
    _zip(f"{folder}/a.zip", {"category_translation.csv": b"product_category_name,product_category_name_english\na,b\n",
                             "market_sellers.csv": b"not needed"})
    results = load_tables(spark, folder, f"{scratch}/warehouse", {"category_translation": "T"}, work=f"{scratch}/work")
    assert results[0].row_count == 1
    found = [name for _, _, files in os.walk(f"{local_path(scratch)}/work") for name in files]
    assert len(found) == 1 and found[0].endswith("category_translation.csv")
