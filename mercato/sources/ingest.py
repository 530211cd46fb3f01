"""Load the zipped CSV exports into raw tables, one full-refresh table per export.

For every manifest entry (export -> table name) the loader:

1. finds the export's files among all archives, unpacked by executors into a work
   folder under the shared checkpoint dir.  An export is one file of its name or
   several numbered ones (``orders-1.csv``, ``orders-2.csv``), in any archives;
2. rejects it when a file is damaged or its bytes are not strictly valid UTF-8
   (checked by the task that unpacked it), or when no file is there;
3. scans the files with the declared raw schema, bound by header name, or with the
   types found in the data, and rejects an export without a data row before the
   target is touched;
4. upper-cases the column names and replaces the table in full, in files of at
   most 50,000 rows, logging the row count.

Rows of persons who were erased (:mod:`mercato.sources.erasure`) are left out.

A failed table raises and keeps its previous version; the other tables still
load, also when an archive is damaged.  Several tables load at once (Spark runs
jobs from several driver threads concurrently), so small tables do not wait for
the big one.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import work_dir
from mercato.sources.archives import extract_archives
from mercato.sources.csv import read_csv_checked, scan_csv
from mercato.sources.erasure import ERASED, ERASED_BY, extend_list, without_erased
from mercato.sources.files import remove_folder
from mercato.sources.raw import RAW_SCHEMAS
from mercato.sources.tables import ROWS_PER_FILE, read_table, replace_table, table_exists

log = logging.getLogger(__name__)

# File stem of each export -> raw table it loads into.
MANIFEST: dict[str, str] = {name: name.upper() for name in RAW_SCHEMAS}

LOAD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
COLUMN_SCHEMA = "table_name string, column_name string, data_type string, row_count bigint, null_count bigint"
STATUS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


class EncodingError(ValueError):
    """A file holds bytes that are not valid in its declared encoding."""


@dataclass
class LoadResult:
    table_name: str
    status: str  # loaded or failed
    row_count: int | None
    error: str | None = None


class IngestError(RuntimeError):
    """At least one table failed to load; ``results`` holds every table's outcome."""

    def __init__(self, results: list[LoadResult]):
        failed = [r for r in results if r.status != "loaded"]
        super().__init__("failed loads: " + "; ".join(f"{r.table_name}: {r.error}" for r in failed))
        self.results = results


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to upper case; values and types unchanged."""
    return df.toDF(*[c.upper() for c in df.columns])


def validate_utf8(spark: SparkSession, path: str | Sequence[str]) -> None:
    """Raise EncodingError unless every byte sequence of the file(s) is valid UTF-8.

    Lines are read as raw bytes and decoded strictly by Spark, in parallel
    across splits (a UTF-8 sequence never contains a newline byte).
    """
    lines = spark.read.option("lineSep", "\n").text(path if isinstance(path, str) else list(path))
    decoded = F.decode(F.col("value").cast("binary"), "UTF-8")
    try:
        lines.agg(F.max(F.length(decoded))).collect()
    except Exception as exc:
        if "MALFORMED_CHARACTER_CODING" in str(exc):
            raise EncodingError(f"{path}: invalid UTF-8") from exc
        raise


def load_csv_table(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None, warehouse: str,
                   table_name: str, rows_per_file: int = ROWS_PER_FILE, utf8_checked: bool = False,
                   select: Callable[[DataFrame], DataFrame] | None = None) -> int:
    """Load the file(s) of one CSV export into ``table_name``; returns the row count written.

    ``select`` may leave rows out.
    """
    if not utf8_checked:
        validate_utf8(spark, paths)
    df = read_csv_checked(spark, paths, schema)
    rows = replace_table(uppercase_columns(select(df) if select else df), warehouse, table_name, rows_per_file)
    log.info("loaded %s: %d rows", table_name, rows)
    return rows


def export_name(member: str) -> str:
    """The export that a file belongs to: its name in lower case, without folder, ending and part number."""
    name = re.sub(r"(?i)\.csv$", "", member.rsplit("/", 1)[-1]).lower()
    return re.sub(r"[-_.](part[-_.]?)?[0-9]+$", "", name)


def unpack_exports(spark: SparkSession, archives: str, target: str,
                   names: set[str]) -> tuple[dict[str, list[dict]], list[str]]:
    """Unpack the exports called ``names``; the files of each, and what is wrong with damaged archives.

    Only member names, paths, sizes and errors reach the driver.
    """
    extracted = extract_archives(spark, archives, target, lambda member: export_name(member) in names).collect()
    exports: dict[str, list[dict]] = {}
    damaged = []
    for row in sorted(extracted, key=lambda row: (row["archive"], row["member"] or "")):
        if row["member"] is None:
            damaged.append(row["error"])
        else:
            exports.setdefault(export_name(row["member"]), []).append(row.asDict())
    return exports, damaged


def load_tables(spark: SparkSession, archives: str, warehouse: str,
                manifest: Mapping[str, str] | None = None,
                rows_per_file: int = ROWS_PER_FILE, parallel_loads: int = 4,
                work: str | None = None,
                schemas: Mapping[str, T.StructType] | None = RAW_SCHEMAS) -> list[LoadResult]:
    """Load every manifest entry; never raises for a single table, reports it instead.

    Without ``schemas``, each table gets the column types found in its data.
    """
    manifest = manifest or MANIFEST
    members = f"{work}/members" if work else work_dir(spark, "ingest")
    erasing = table_exists(spark, warehouse, ERASED)
    names = {name.lower() for name in manifest} | ({"market_customers", "market_orders"} if erasing else set())
    exports, damaged = unpack_exports(spark, archives, members, names)

    def paths(name: str) -> list[str]:
        files = exports.get(name.lower())
        if not files:
            raise FileNotFoundError("; ".join([f"no file named {name}.csv in {archives}", *damaged]))
        errors = [file["error"] for file in files if file["error"]]
        if errors:
            raise EncodingError("; ".join(errors))
        return [file["path"] for file in files]

    def list_new_orders() -> None:
        """Orders of erased persons may be new in these exports."""
        customers, orders = [scan_csv(spark, paths(name), RAW_SCHEMAS[name]) if name in exports else None
                             for name in ("market_customers", "market_orders")]
        extend_list(spark, warehouse, customers, orders)

    def load(name: str, table: str) -> LoadResult:
        try:
            found = paths(name)
            select = None
            if erasing and table in ERASED_BY:
                listed.result()  # without the list nothing may be stored
                select = partial(without_erased, spark, warehouse, table)
            schema = schemas[name.lower()] if schemas is not None else None
            rows = load_csv_table(spark, found, schema, warehouse, table, rows_per_file, utf8_checked=True, select=select)
            return LoadResult(table, "loaded", rows)
        except Exception as exc:
            log.error("load of %s failed: %s", table, exc)
            return LoadResult(table, "failed", None, f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, parallel_loads)) as pool:
        listed = pool.submit(list_new_orders) if erasing else None
        futures = [pool.submit(load, name, table) for name, table in manifest.items()]
        results = [f.result() for f in futures]
    if work is None:  # the unpacked files lie in a folder of this call
        remove_folder(spark, members)
    return results


def ingest_undeclared_exports(spark: SparkSession, archives: str, warehouse: str, manifest: Mapping[str, str]) -> DataFrame:
    """Load exports that no schema is declared for; describes every column of the new tables.

    Types come from the data (see :func:`mercato.sources.csv.infer_schema`), so one decimal in
    the last file of an export makes its column ``double``.  Raises IngestError if a table failed.
    """
    results = load_tables(spark, archives, warehouse, manifest, schemas=None)
    if any(r.status != "loaded" for r in results):
        raise IngestError(results)
    described = []
    for table in manifest.values():
        loaded = read_table(spark, warehouse, table)
        counts = loaded.agg(F.count(F.lit(1)), *[F.count(F.col(f"`{name}`")) for name in loaded.columns]).first()
        described += [(table, name, kind, counts[0], counts[0] - filled)
                      for (name, kind), filled in zip(loaded.dtypes, counts[1:])]
    return spark.createDataFrame(described, COLUMN_SCHEMA)


def ingest_tables(spark: SparkSession, archives: str, warehouse: str,
                  manifest: dict[str, str] | None = None,
                  rows_per_file: int = ROWS_PER_FILE, parallel_loads: int = 4) -> DataFrame:
    """Load all exports; returns (table_name, row_count) or raises IngestError."""
    results = load_tables(spark, archives, warehouse, manifest, rows_per_file, parallel_loads)
    if any(r.status != "loaded" for r in results):
        raise IngestError(results)
    return spark.createDataFrame([(r.table_name, r.row_count) for r in results], LOAD_SCHEMA)


def table_status(spark: SparkSession, warehouse: str, results: list[LoadResult]) -> DataFrame:
    """(table_name, status, row_count) with the row count of each table as it now stands."""
    rows = []
    for r in results:
        try:
            count = read_table(spark, warehouse, r.table_name).count()
        except FileNotFoundError:
            count = None
        rows.append((r.table_name, r.status, count))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def load_row_audit(spark: SparkSession, sources: dict[str, str], warehouse: str) -> DataFrame:
    """Per table: CSV records in its export, rows in the loaded table, and whether they match.

    Records are counted by the CSV parser (a quoted field spanning lines is one
    record), never by physical lines.
    """
    rows = []
    for table_name, path in sources.items():
        schema = RAW_SCHEMAS[table_name.lower()]
        records = scan_csv(spark, path, schema).count()
        loaded = read_table(spark, warehouse, table_name).count()
        rows.append((table_name, records, loaded, records == loaded))
    return spark.createDataFrame(
        rows, "table_name string, source_records bigint, loaded_rows bigint, matches boolean")


# Expected-result SQL (DuckDB) over the raw tables, used by the tests: a loaded table
# equals its source table with upper-cased column names.
LOADED_TABLE_SQL: dict[str, str] = {
    stem: "SELECT " + ", ".join(f'{f.name} AS "{f.name.upper()}"' for f in schema.fields)
    + f" FROM {stem}"
    for stem, schema in RAW_SCHEMAS.items()
}

INGEST_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{stem.upper()}' AS table_name, count(*) AS row_count FROM {stem}"
    for stem in RAW_SCHEMAS)

LOAD_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{stem.upper()}' AS table_name, count(*) AS source_records, "
    f"count(*) AS loaded_rows, true AS matches FROM {stem}"
    for stem in RAW_SCHEMAS)

INGEST_WITH_FAILED_MEMBER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{stem.upper()}' AS table_name, "
    f"'{'failed' if stem == 'market_reviews' else 'loaded'}' AS status, count(*) AS row_count "
    f"FROM {stem}"
    for stem in RAW_SCHEMAS)
