"""Full-refresh tables that survive a failed write, and views published by name.

A Parquet overwrite deletes the old files before the new ones exist, so a job
that dies midway leaves nothing readable.  ``replace_table`` therefore writes
every refresh into a new version folder and, only after Spark has committed that
folder, appends one line to the table's commit log.  Readers take the newest
committed version, so a failed or interrupted write is never visible and the
previous copy stays readable.  Spark writes the data; the driver writes the
small commit record under a temporary name and renames it into place, on the
same file system:

    <root>/<name>/v-<version>/part-*.parquet    data, written by Spark
    <root>/<name>/commits/<version>.json        one small record per committed write

Commit names start with the time, or with the last commit's successor where a
machine's clock lags behind it.  So the newest commit is found from the folder
listing alone; the record holds the row count and the schema, so reading a
table needs no footer scan to infer it.

Older versions are kept; removing them is left to the operator's retention job, but for
those that :func:`remove_older_versions` may take away.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.files import file_names, folder_names, full_path, get_file, put_file, remove_folder

log = logging.getLogger(__name__)

# Largest number of rows written to a single data file.
ROWS_PER_FILE = 50_000

# Version folders that this run has begun to write.
_WRITTEN: set[str] = set()


class TableNotFoundError(FileNotFoundError):
    """Raised when a table has no committed version."""


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def new_version() -> str:
    # Milliseconds first so versions sort by write time; the suffix keeps
    # concurrent writers apart.
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class TableVersion:
    """One committed version of a table: where its files are, its schema and row count."""

    path: str
    schema: T.StructType
    rows: int

    def read(self, spark: SparkSession) -> DataFrame:
        # The schema is known, so no footer has to be read to infer it.
        return spark.read.schema(self.schema).parquet(self.path)


def write_version(df: DataFrame, root: str, name: str,
                  rows_per_file: int = ROWS_PER_FILE) -> TableVersion:
    """Write ``df`` as the new current version of table ``name`` under ``root``.

    The row count is gathered by an ``Observation`` during the write itself, so
    the data is read once.  Any error propagates and leaves the previous version
    current.
    """
    version = new_version()
    base = table_dir(root, name)
    path = f"{base}/v-{version}"
    _WRITTEN.add(path)
    observation = Observation(f"rows_{name}_{version}".replace("-", "_"))
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    (counted.write.mode("errorifexists")
     .option("maxRecordsPerFile", rows_per_file)
     .parquet(path))
    rows = int(observation.get["rows"])
    record = {"version": version, "row_count": rows, "schema": df.schema.jsonValue(),
              "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    spark = df.sparkSession
    last = file_names(spark, f"{base}/commits", ".json")[-1:]
    stamp = max([int(version.split("-")[0]), *(int(name.split("-")[0]) + 1 for name in last)])
    put_file(spark, f"{base}/commits/{stamp:015d}-{version.split('-')[1]}.json", json.dumps(record).encode("utf-8"))
    log.info("table %s replaced: %d rows (version %s)", name, rows, version)
    return TableVersion(path, df.schema, rows)


def replace_table(df: DataFrame, root: str, name: str,
                  rows_per_file: int = ROWS_PER_FILE) -> int:
    """Replace table ``name`` under ``root`` with ``df``; return the rows written."""
    return write_version(df, root, name, rows_per_file).rows


def current(spark: SparkSession, root: str, name: str) -> TableVersion:
    """Newest committed version of a table."""
    commits = f"{table_dir(root, name)}/commits"
    names = file_names(spark, commits, ".json")
    if not names:
        raise TableNotFoundError(f"table {name} has no committed version")
    record = json.loads(get_file(spark, f"{commits}/{names[-1]}"))
    schema = T.StructType.fromJson(record["schema"])
    return TableVersion(f"{table_dir(root, name)}/v-{record['version']}", schema,
                        record["row_count"])


def remove_older_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Removes what this run has written of a table's older and unfinished versions.

    Returns the folders of other runs, which stay.
    """
    base, newest = table_dir(root, name), current(spark, root, name).path
    older = [f"{base}/{folder}" for folder in folder_names(spark, base) if folder.startswith("v-") and f"{base}/{folder}" != newest]
    for path in _WRITTEN.intersection(older):
        remove_folder(spark, path)
        _WRITTEN.discard(path)
        older.remove(path)
    return older


def current_version(spark: SparkSession, root: str, name: str) -> str:
    """Version id of the newest committed version of a table."""
    return current(spark, root, name).path.rsplit("/v-", 1)[1]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the newest committed version of a table."""
    return current(spark, root, name).read(spark)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    try:
        current_version(spark, root, name)
        return True
    except TableNotFoundError:
        return False


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class NotOurTableError(ValueError):
    """The catalog has a table of that name whose files this package doesn't keep."""


def publish_table(spark: SparkSession, version: TableVersion, name: str, comments: dict[str, str]) -> None:
    """Make a committed version queryable by ``name``, with a comment on each of its columns.

    The name is an external table.  It moves from one version's folder to the next by one
    change in the catalog, so readers see either all old rows or all new ones.  Only changed
    columns or comments make it a new entry; the files stay in either case.
    """
    name = f"{spark.catalog.currentDatabase()}.{name}"
    columns = [(f.name, f.dataType.simpleString(), comments[f.name]) for f in version.schema.fields]
    place = _quoted(full_path(spark, version.path))
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise NotOurTableError(name)
        if [(c.name, c.dataType, c.description) for c in spark.catalog.listColumns(name)] == columns:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {place}")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    listed = ", ".join(f"`{column}` {kind} COMMENT {_quoted(text)}" for column, kind, text in columns)
    spark.sql(f"CREATE TABLE {name} ({listed}) USING parquet LOCATION {place}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a model queryable by name with ``spark.sql``; stores no rows."""
    df.createOrReplaceTempView(name)
    return df
