"""Tables maintained by merging batches, committed atomically with the batch id.

A merge usually rewrites a mart and adds to the state that keeps it exact (for
example the (seller, order) pairs already counted).  Both must change together,
and a batch that is applied again - after an interrupted run or a streaming
restart - must not count twice.  A :class:`SnapshotStore` therefore writes the
new data into fresh folders and then appends one commit record naming the
batch, the folders of every part and their row counts.  Readers follow the
newest commit only, so a merge interrupted before its commit leaves no trace,
and a batch id already in the log is skipped.

Layout::

    <root>/<name>/<part>/v-<version>/part-*.parquet
    <root>/<name>/commits/<seq>.<batch id>.json

The commit file names carry the sequence number and the batch id, so the
newest commit and the applied batches are known from the folder listing.

Parts are either *replaced* (the new folder supersedes the old one) or
*appended* (the new folder is added to the part's list).  Appending keeps the
per-batch write proportional to the batch, not to the accumulated state.
Commits assume one writer per store at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.files import file_names, get_file, put_file
from mercato.sources.tables import ROWS_PER_FILE, new_version

log = logging.getLogger(__name__)


class Written(NamedTuple):
    """Rows of a part that are on disk, but invisible until a commit names them."""

    folder: str
    count: int
    rows: DataFrame


class SnapshotStore:
    """A named group of parts under ``root`` with a batch-aware commit log."""

    def __init__(self, spark: SparkSession, root: str, name: str,
                 schemas: dict[str, T.StructType]):
        self.spark = spark
        self.base = f"{root.rstrip('/')}/{name}"
        self.schemas = schemas
        self._latest: dict | None = None
        self._loaded = False

    def _commit_names(self) -> list[str]:
        return file_names(self.spark, f"{self.base}/commits", ".json")

    def latest(self) -> dict | None:
        """The newest commit record, or None for an empty store."""
        if not self._loaded:
            names = self._commit_names()
            self._latest = (json.loads(get_file(self.spark, f"{self.base}/commits/{names[-1]}"))
                            if names else None)
            self._loaded = True
        return self._latest

    def applied(self, batch_id: str) -> bool:
        """Whether a commit for ``batch_id`` exists."""
        wanted = quote(batch_id, safe="")
        return any(name.split(".", 1)[1][:-len(".json")] == wanted
                   for name in self._commit_names())

    def read(self, part: str) -> DataFrame:
        """Current content of a part (empty with its schema when never written)."""
        latest = self.latest()
        folders = [] if latest is None else (latest["parts"] or {}).get(part) or []
        if not folders:
            return self.spark.createDataFrame([], self.schemas[part])
        paths = [f"{self.base}/{part}/{folder}" for folder in folders]
        return self.spark.read.schema(self.schemas[part]).parquet(*paths)

    def write(self, part: str, df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> Written:
        """Write rows of a part ahead of their commit, so that other parts can be computed from them."""
        folder = f"v-{new_version()}"
        path = f"{self.base}/{part}/{folder}"
        observation = Observation(f"rows_{part}_{folder}".replace("-", "_"))
        (df.select(*self.schemas[part].names).observe(observation, F.count(F.lit(1)).alias("n"))
         .write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(path))
        return Written(folder, int(observation.get["n"]), self.spark.read.schema(self.schemas[part]).parquet(path))

    def commit(self, batch_id: str, replace: dict[str, DataFrame | Written] | None = None,
               append: dict[str, DataFrame | Written] | None = None,
               rows_per_file: int = ROWS_PER_FILE) -> dict[str, int]:
        """Write the new parts, then record them with ``batch_id`` in one commit line.

        Returns the row count of every part after the commit.
        """
        latest = self.latest()
        parts = {k: list(v) for k, v in ((latest or {}).get("parts") or {}).items()}
        rows = dict((latest or {}).get("rows") or {})
        for mode, frames in (("replace", replace or {}), ("append", append or {})):
            for part, given in frames.items():
                written = given if isinstance(given, Written) else self.write(part, given, rows_per_file)
                if mode == "replace":
                    parts[part], rows[part] = [written.folder], written.count
                else:
                    parts[part] = parts.get(part, []) + [written.folder]
                    rows[part] = rows.get(part, 0) + written.count
        seq = 0 if latest is None else latest["seq"] + 1
        record = {"seq": seq, "batch_id": batch_id, "parts": parts, "rows": rows,
                  "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        put_file(self.spark, f"{self.base}/commits/{seq:012d}.{quote(batch_id, safe='')}.json",
                 json.dumps(record).encode("utf-8"))
        self._loaded = False
        log.info("store %s: batch %s committed as #%d", self.base, batch_id, seq)
        return rows
