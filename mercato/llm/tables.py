"""Intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mercato.session import work_dir


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read again.

    This cuts their lineage, and Spark knows their size: it broadcasts small tables, so that
    large ones needn't be shuffled to meet them.
    """
    folder = work_dir(rows.sparkSession, "stored")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
