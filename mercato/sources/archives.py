"""ZIP archives of CSV exports, unpacked by executors.

``spark.read.format("binaryFile")`` lists the archives (path only: the
``content`` column is never selected, so Spark does not load the bytes).  Tasks
open each archive by path as a seekable stream with :mod:`zipfile`: first to list
its members, then to copy them out in chunks, one member per task.  A compressed
member can only be read from its beginning, so one member is the smallest piece of
work; archives of any size and number spread over all executors.  The driver only
ever sees member names and sizes, never contents.

Two forms:

* :func:`unpack_archives` - one row per member with its bytes;
* :func:`extract_archives` - executors write each member to a shared folder and
  report where, so the CSV reader can scan the members as files.

For the first, a corrupt archive, or a member whose path is absolute or climbs
out with ``..``, is an error and yields no rows.  The second reports what it
could not extract, so that one damaged archive doesn't hold up the others.
"""

from __future__ import annotations

import codecs
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import ship_package, work_dir
from mercato.sources.files import full_path, open_input, write_chunks

MEMBER_SCHEMA = "archive_path string, member string, number int, error string"
EXTRACTED_SCHEMA = "archive string, member string, path string, size bigint, utf8_valid boolean, error string"


class UnsafeMemberError(ValueError):
    """A member path is absolute or leaves the target folder."""


def safe_member_path(name: str) -> str:
    """Normalized relative member path; raises for absolute or escaping paths."""
    unified = name.replace("\\", "/")
    if unified.startswith("/") or (len(unified) > 1 and unified[1] == ":"):
        raise UnsafeMemberError(f"absolute member path: {name!r}")
    parts = [p for p in unified.split("/") if p not in ("", ".")]
    if not parts or any(p == ".." for p in parts):
        raise UnsafeMemberError(f"member path leaves the target folder: {name!r}")
    return "/".join(parts)


def _archive_name(path: str) -> str:
    return posixpath.basename(path.rstrip("/"))


def _members(path: str) -> list[tuple[str, str | None, int, str | None]]:
    """Safe path and place in the directory of each member; one row with the error of a bad archive."""
    try:
        with open_input(path) as source, zipfile.ZipFile(source) as archive:
            return [(path, safe_member_path(info.filename), number, None)
                    for number, info in enumerate(archive.infolist()) if not info.is_dir()]
    except zipfile.BadZipFile as exc:
        return [(path, None, 0, f"corrupt archive {path}: {exc}")]
    except UnsafeMemberError as exc:
        return [(path, None, 0, str(exc))]


def _read_archives(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.zip")
            .load(path)
            .select("path"))


def list_members(spark: SparkSession, path: str) -> list[tuple[str, str | None, int, str | None]]:
    """Members of every ZIP archive under ``path``, with the error of each archive that has none to offer."""
    ship_package(spark)

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([row for archive in batch["path"] for row in _members(archive)],
                               columns=["archive_path", "member", "number", "error"])

    return sorted(map(tuple, _read_archives(spark, path).mapInPandas(names, MEMBER_SCHEMA).collect()),
                  key=lambda row: (row[0], row[2]))


def unpack_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per member of every ZIP archive under ``path``: (archive, member, content, size).

    The members are first copied to a work folder, and Spark reads each file into its row
    only when ``content`` is asked for.  So no second copy passes through Python, and
    counting or listing members loads no bytes.  A row holds a member of up to 2 GB.
    """
    target = work_dir(spark, "unpacked")
    found = extract_archives(spark, path, target).collect()
    errors = [row["error"] for row in found if row["path"] is None]
    if errors:
        raise zipfile.BadZipFile("; ".join(errors))
    names = spark.createDataFrame(
        [(posixpath.basename(row["path"]), row["archive"], row["member"], row["size"]) for row in found],
        "file string, archive string, member string, size bigint")
    # Spark leaves out files without bytes.
    empty = names.where("size = 0").select("archive", "member", F.lit(b"").alias("content"), "size")
    if not any(row["size"] for row in found):
        return empty
    files = spark.read.format("binaryFile").load(target).select(F.substring_index("path", "/", -1).alias("file"), "content")
    # A task for each archive, so that few of these large rows are in memory at once.
    files = files.coalesce(len({row["archive"] for row in found}))
    return files.join(F.broadcast(names), "file").select(*empty.columns).unionByName(empty)


# Bytes copied at a time when a member is written out.
CHUNK_BYTES = 8 * 1024 * 1024


class _Utf8Check:
    """Counts and strictly decodes a member's bytes while they are copied."""

    def __init__(self, member: str):
        self.member = member
        self.size = 0
        self.valid = True
        self.error: str | None = None
        self._decoder = codecs.getincrementaldecoder("utf-8")(errors="strict")

    def _feed(self, chunk: bytes, final: bool = False) -> None:
        if not self.valid:
            return
        try:
            self._decoder.decode(chunk, final=final)
        except UnicodeDecodeError as exc:
            self.valid = False
            self.error = f"{self.member}: invalid UTF-8 near byte {self.size}: {exc.reason}"

    def watch(self, archive: zipfile.ZipFile, info: zipfile.ZipInfo):
        with archive.open(info) as source:
            while True:
                chunk = source.read(CHUNK_BYTES)
                if not chunk:
                    break
                self._feed(chunk)
                self.size += len(chunk)
                yield chunk
        self._feed(b"", final=True)


def extract_archives(spark: SparkSession, path: str, target: str,
                     wanted: Callable[[str], bool] | None = None) -> DataFrame:
    """Executors write every member, or those whose path is ``wanted``, into the folder ``target``.

    Returns one row per member with the written path, its size, and whether
    its bytes decode strictly as UTF-8 (checked in the same task while the
    member is copied in chunks, so a task holds one chunk of a member at a time).
    A damaged member has no path and an ``error``; an archive that can't be opened,
    or has unsafe member paths, is one such row without a member.
    """
    target = full_path(spark, target.rstrip("/"))
    members = [row for row in list_members(spark, path) if row[1] is None or wanted is None or wanted(row[1])]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for place in batch["id"]:
                archive_path, member, number, error = members[place]
                archive_name = _archive_name(archive_path)
                if member is None:
                    rows.append((archive_name, None, None, 0, False, error))
                    continue
                # Begins with a digit, as Spark leaves out files that begin with a dot or underscore.
                destination = f"{target}/{place}-{re.sub(r'[^A-Za-z0-9_.-]', '_', posixpath.basename(member))}"
                check = _Utf8Check(member)
                try:
                    with open_input(archive_path) as source, zipfile.ZipFile(source) as archive:
                        write_chunks(destination, check.watch(archive, archive.infolist()[number]))
                except (zipfile.BadZipFile, zlib.error, EOFError) as exc:
                    rows.append((archive_name, member, None, 0, False, f"{member}: damaged in its corrupt archive: {exc}"))
                    continue
                rows.append((archive_name, member, destination, check.size, check.valid, check.error))
            yield pd.DataFrame(rows, columns=[
                "archive", "member", "path", "size", "utf8_valid", "error"])

    return spark.range(0, len(members), 1, max(1, len(members))).mapInPandas(extract, EXTRACTED_SCHEMA)
