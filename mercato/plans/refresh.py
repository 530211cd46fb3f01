"""The end-to-end refresh: load the exports, build every model, check the marts.

Models start only after every load succeeded: a failed load raises
:class:`~mercato.sources.ingest.IngestError` and leaves every previous table
readable.  Each step is a full refresh, so a run stopped at any point and
started again from the beginning ends with the same tables and report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators.quality import quality_report
from mercato.plans.models import build_models, read_marts
from mercato.sources.ingest import MANIFEST, ingest_tables
from mercato.sources.raw import MODEL_SOURCES
from mercato.sources.tables import read_table


def loaded_raw_tables(spark: SparkSession, warehouse: str,
                      manifest: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The loaded raw tables the models read, keyed by their export name."""
    manifest = manifest or MANIFEST
    return {name: read_table(spark, warehouse, manifest[name]) for name in MODEL_SOURCES}


def refresh_all(spark: SparkSession, archives: str, warehouse: str, source_tz: str = "UTC",
                manifest: dict[str, str] | None = None) -> DataFrame:
    """Ingest, build the 9 views and 4 marts, and return the 24-row check report."""
    ingest_tables(spark, archives, warehouse, manifest)
    build_models(spark, loaded_raw_tables(spark, warehouse, manifest), warehouse, source_tz)
    return quality_report(read_marts(spark, warehouse))
