"""The versioned table store: bounded files, row counts, failed writes."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercato.sources.tables import (
    TableNotFoundError,
    current_version,
    read_table,
    replace_table,
)


def test_replace_twice_bounded_files(spark, scratch):
    df = spark.range(0, 120_001, numPartitions=1).withColumn("v", F.col("id") % 7)
    assert replace_table(df, scratch, "t", rows_per_file=50_000) == 120_001
    assert replace_table(df, scratch, "t", rows_per_file=50_000) == 120_001
    version = current_version(spark, scratch, "t")
    files = glob.glob(f"{scratch}/t/v-{version}/*.parquet")
    assert len(files) == 3
    assert max(pq.ParquetFile(f).metadata.num_rows for f in files) <= 50_000
    assert read_table(spark, scratch, "t").count() == 120_001


def test_failed_write_keeps_previous_copy(spark, scratch):
    good = spark.range(10).withColumn("v", F.col("id") * 2)
    replace_table(good, scratch, "t")
    bad = spark.range(10).withColumn(
        "v", F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        replace_table(bad, scratch, "t")
    back = read_table(spark, scratch, "t")
    assert sorted(r["v"] for r in back.collect()) == [i * 2 for i in range(10)]


def test_missing_table(spark, scratch):
    with pytest.raises(TableNotFoundError):
        read_table(spark, scratch, "nothing")
