"""Cuts large CSV files into ranges of whole records, so that many tasks can read one file.

A line feed ends a record unless it stands in a quoted field, that is, behind an odd number of
quotes.  Tasks look at pieces of equal size without knowing what stands before them: each finds
its first record end for both cases, and whether its number of quotes is odd.  From these few
figures the driver tells which case holds for each piece.

This needs quotes to stand only where RFC 4180 has them: around whole fields, and doubled inside.
The same tasks check that, and files with other quotes are left to Spark's reader, one task each.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mercato.session import ship_package
from mercato.sources.files import open_input, opens_on_executors

log = logging.getLogger(__name__)

# Bytes of a large file for each task.
SPLIT_BYTES = 32 * 1024 * 1024
# Bytes that a task holds at a time.
CHUNK_BYTES = 8 * 1024 * 1024

QUOTE, LINE_FEED, RETURN = 34, 10, 13
_OPENS_AFTER = np.isin(np.arange(256), list(b',\n"'))
_CLOSES_BEFORE = np.isin(np.arange(256), list(b',\r\n"'))

PIECE_SCHEMA = ("piece int, header binary, odd boolean, end_outside bigint, end_inside bigint, "
                "wrong_outside boolean, wrong_inside boolean")
Range = tuple[str, int, int]


def _record_ends(data: bytes, quotes_before: int = 0) -> np.ndarray:
    """Positions behind the line feeds that end a record."""
    signs = np.frombuffer(data, np.uint8)
    feeds = np.flatnonzero(signs == LINE_FEED)
    quotes = np.searchsorted(np.flatnonzero(signs == QUOTE), feeds) + quotes_before
    return feeds[quotes % 2 == 0] + 1


def survey(source, start: int, stop: int, chunk_bytes: int = CHUNK_BYTES) -> tuple:
    """What a piece of a file looks like if it begins outside, or inside, a quoted field.

    Returns the header line if the piece begins the file, whether it has an odd number of quotes,
    the first record end in either case, and whether quotes stand in wrong places in either case.
    """
    header = None
    if start == 0:
        header = source.readline()
        start = len(header)
    count, ends, wrong = 0, [None, None], [False, False]
    for at in range(start, stop, chunk_bytes):
        # With the byte before and the byte behind the chunk.
        source.seek(max(at - 1, 0))
        data = source.read(min(chunk_bytes, stop - at) + 2)
        size = min(chunk_bytes, stop - at)
        signs = np.frombuffer(data if len(data) == size + 2 else data + b"\n", np.uint8)
        quotes = np.flatnonzero(signs[1:size + 1] == QUOTE) + 1
        opens, closes = _OPENS_AFTER[signs[quotes - 1]], _CLOSES_BEFORE[signs[quotes + 1]]
        for inside in (0, 1):
            opening = (np.arange(len(quotes)) + count + inside) % 2 == 0
            wrong[inside] |= not np.where(opening, opens, closes).all()
            if ends[inside] is None:
                found = _record_ends(data[1:size + 1], count + inside)
                ends[inside] = at + int(found[0]) if len(found) else None
        count += len(quotes)
    return header, count % 2 == 1, *ends, *wrong


def record_ranges(spark: SparkSession, path: str | Sequence[str],
                  split_bytes: int = SPLIT_BYTES) -> tuple[list[str], list[Range]] | None:
    """Header lines of the files, and ranges (file, start, stop) of whole records behind them.

    None if no file is larger than ``split_bytes``, or if they can't be cut.
    """
    files = (spark.read.format("binaryFile").load(path if isinstance(path, str) else list(path))
             .select("path", "length").collect())
    if not any(file["length"] > split_bytes for file in files) or not all(opens_on_executors(file["path"]) for file in files):
        return None
    pieces = [(file["path"], start, min(start + split_bytes, file["length"]))
              for file in files for start in range(0, file["length"], split_bytes)]
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch["id"].to_pylist():
                name, start, stop = pieces[piece]
                with open_input(name) as source:
                    values = (piece, *survey(source, start, stop))
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values, (
                    pa.int32(), pa.binary(), pa.bool_(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()))],
                    [column.split()[0] for column in PIECE_SCHEMA.split(", ")])

    surveyed = spark.range(0, len(pieces), 1, len(pieces)).mapInArrow(run, PIECE_SCHEMA).collect()
    headers, ranges, inside = [], [], False
    for row in sorted(surveyed, key=lambda row: row["piece"]):
        name, start, stop = pieces[row["piece"]]
        if start == 0:
            inside = False
            headers.append(bytes(row["header"]).decode("utf-8", "replace").removesuffix("\n"))
            begin = len(row["header"])
        else:
            begin = row["end_inside" if inside else "end_outside"]
        if row["wrong_inside" if inside else "wrong_outside"]:
            log.warning("%s has quotes inside unquoted fields: one task reads it whole", name)
            return None
        if begin is not None:  # else a record goes on through the whole piece
            if start:
                ranges[-1] = (*ranges[-1][:2], begin)
            ranges.append((name, begin, stop))
        else:
            ranges[-1] = (*ranges[-1][:2], stop)
        inside ^= row["odd"]
    return headers, [found for found in ranges if found[1] < found[2]]


def _without_line_ends(data: bytes, ends: np.ndarray, line_end: bytes) -> pa.Array:
    """The records that end at ``ends``, as text."""
    signs = np.frombuffer(data, np.uint8)[:ends[-1]]
    drop = np.zeros(len(signs), bool)
    drop[ends - 1] = signs[ends - 1] == LINE_FEED
    if line_end == b"\r\n":
        before = ends[ends > 1] - 2
        drop[before] = drop[before + 1] & (signs[before] == RETURN)
    offsets = np.concatenate([[0], ends - np.cumsum(drop)[ends - 1]]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(signs[~drop])])


def _chunks_of_records(source, start: int, stop: int, line_end: bytes, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """The records of a range."""
    source.seek(start)
    rest = b""
    while start < stop:
        more = source.read(min(chunk_bytes, stop - start))
        if not more:
            raise EOFError("the file has become shorter")
        start += len(more)
        data = rest + more
        ends = _record_ends(data)
        if start == stop and (not len(ends) or ends[-1] < len(data)):
            ends = np.append(ends, len(data))  # the last record of a file may have no line end
        rest = data[ends[-1]:] if len(ends) else data
        if len(ends):
            yield _without_line_ends(data, ends, line_end)


def read_records(spark: SparkSession, ranges: list[Range], line_end: str = "\n") -> DataFrame:
    """One row ``record`` per CSV record of the ranges, as text without its line end."""
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start, stop in map(ranges.__getitem__, batch["id"].to_pylist()):
                with open_input(name) as source:
                    for records in _chunks_of_records(source, start, stop, line_end.encode()):
                        yield pa.RecordBatch.from_arrays([records], ["record"])

    return spark.range(0, len(ranges), 1, max(1, len(ranges))).mapInArrow(run, "record string")
