"""Re-encode text files from a declared input encoding, failing on invalid bytes.

Each file is decoded strictly (an invalid byte is an error, never a
replacement character) and written next to the input with a suffix
(``orders.csv`` -> ``orders_utf8.csv``).  Line endings are kept byte for byte
because the text is re-encoded as a stream: an incremental decoder carries a
character split between two chunks over to the next one, so the result equals
decoding line by line, and a very long line never has to fit in memory.

``binaryFile`` lists the files (path only; the bytes are not loaded into rows)
and ``mapInPandas`` tasks convert them, one file per row, so many files convert
in parallel and a task holds one chunk at a time.  A file that fails gets no
sibling (its partial copy is removed) while the other files still convert.

Many tasks convert one large file, each a piece of whole characters.  They first check
the pieces and measure what becomes of them, so that each then writes to its own place in
the new file.  That takes encodings without a memory of earlier characters and a mounted
folder; other large files are converted by one task each.
The per-file report is checkpointed so the conversion runs exactly once.
"""

from __future__ import annotations

import codecs
import os
import posixpath
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import ship_package
from mercato.sources.files import full_path, local_path, open_input, write_chunks, write_part

REPORT_SCHEMA = "file_name string, ok boolean, error string, output string"

# Bytes read at a time from an input file.
CHUNK_BYTES = 8 * 1024 * 1024
# Bytes of a large file for each task.
SPLIT_BYTES = 32 * 1024 * 1024

# Encodings whose text can be converted in pieces and joined again.
_SPLITTABLE = re.compile(r"ascii|utf-8|iso8859-\d+|cp125\d")
_CONTINUATION = bytes(range(0x80, 0xC0))


class TranscodeError(ValueError):
    """Some files hold bytes that are invalid in the declared input encoding."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def sibling_path(path: str, suffix: str) -> str:
    stem = path[:-4] if path.lower().endswith(".csv") else path
    return stem + suffix


def recode_chunks(source, input_encoding: str, output_encoding: str,
                  chunk_bytes: int = CHUNK_BYTES, start: int = 0, stop: int | None = None) -> Iterator[bytes]:
    """Re-encode a binary stream chunk by chunk; raises UnicodeDecodeError on an invalid byte.

    The stream stands at ``start`` and is read to its end, or to ``stop``.  The error's
    ``start`` is made absolute (a byte offset in the whole stream).
    """
    decoder = codecs.getincrementaldecoder(input_encoding)(errors="strict")
    encoder = codecs.getincrementalencoder(output_encoding)(errors="strict")
    offset = start
    while True:
        chunk = source.read(chunk_bytes if stop is None else min(chunk_bytes, stop - offset))
        final = not chunk
        # Bytes of a character begun in the previous chunk are decoded again with this one.
        carried = len(decoder.getstate()[0])
        try:
            text = decoder.decode(chunk, final=final)
        except UnicodeDecodeError as exc:
            at = offset - carried + exc.start
            raise UnicodeDecodeError(exc.encoding, exc.object, exc.start, exc.end,
                                     f"{exc.reason} at byte {at}") from None
        offset += len(chunk)
        data = encoder.encode(text, final=final)
        if data:
            yield data
        if final:
            return


def _character_start(source, position: int) -> int:
    """The place at or just behind ``position`` where a piece begins: never inside a character of UTF-8."""
    if position == 0:
        return 0
    source.seek(position)
    following = source.read(3)
    return position + len(following) - len(following.lstrip(_CONTINUATION))


def _recode_pieces(spark: SparkSession, pieces: list[tuple[str, int, int]], input_encoding: str, output_encoding: str,
                   places: list[tuple[str, int]] | None = None) -> list[tuple[int, str | None]]:
    """Size after conversion, and error, of each piece (file, start, stop).

    With ``places`` (file, start), the converted pieces are written there.
    """
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for piece in batch["id"]:
                file_path, start, stop = pieces[piece]
                size, error = 0, None
                try:
                    with open_input(file_path) as source:
                        stop, start = _character_start(source, stop), _character_start(source, start)
                        source.seek(start)
                        chunks = recode_chunks(source, input_encoding, output_encoding, start=start, stop=stop)
                        size = sum(map(len, chunks)) if places is None else write_part(*places[piece], chunks)
                except UnicodeDecodeError as exc:
                    error = f"{posixpath.basename(file_path)}: {exc}"
                rows.append((piece, size, error))
            yield pd.DataFrame(rows, columns=["piece", "size", "error"])

    done = spark.range(0, len(pieces), 1, len(pieces)).mapInPandas(convert, "piece int, size bigint, error string").collect()
    return [(row["size"], row["error"]) for row in sorted(done, key=lambda row: row["piece"])]


def _convert_large(spark: SparkSession, files: list[tuple[str, int]], input_encoding: str, output_encoding: str,
                   suffix: str, split_bytes: int) -> list[tuple[str, bool, str | None, str | None]]:
    """Convert large files (path, size) in pieces; one report row for each file."""
    pieces = [(path, start, min(start + split_bytes, size)) for path, size in files for start in range(0, size, split_bytes)]
    measured = _recode_pieces(spark, pieces, input_encoding, output_encoding)
    errors: dict[str, str] = {}
    for (path, _, _), (_, error) in zip(pieces, measured):
        if error:
            errors.setdefault(path, error)
    unfinished = {path: f"{sibling_path(path, suffix)}.tmp-{uuid.uuid4().hex}" for path, _ in files if path not in errors}
    valid, places, ends = [], [], dict.fromkeys(unfinished, 0)
    for piece, (size, _) in zip(pieces, measured):
        if piece[0] in unfinished:
            valid.append(piece)
            places.append((unfinished[piece[0]], ends[piece[0]]))
            ends[piece[0]] += size
    try:
        if valid:
            _recode_pieces(spark, valid, input_encoding, output_encoding, places)
        for path, written in unfinished.items():
            os.replace(local_path(written), local_path(sibling_path(path, suffix)))
    except BaseException:
        # The unfinished files were made by this call; a failed conversion leaves nothing.
        for written in unfinished.values():
            if os.path.exists(local_path(written)):
                os.remove(local_path(written))
        raise
    return [(posixpath.basename(path), path not in errors, errors.get(path),
             None if path in errors else sibling_path(path, suffix)) for path, _ in files]


def transcode_text(spark: SparkSession, path: str, input_encoding: str = "US-ASCII",
                   output_encoding: str = "UTF-8", suffix: str = "_utf8.csv",
                   strict: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Convert every ``*.csv`` file under ``path``; returns (file_name, ok).

    Of files larger than ``split_bytes``, each task converts about so much.

    With ``strict`` (the default) a :class:`TranscodeError` is raised after all
    files were processed if any of them failed; its ``report`` holds the rows.
    """
    ship_package(spark)

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file_path in batch["path"]:
                name = posixpath.basename(file_path)
                output = sibling_path(file_path, suffix)
                try:
                    with open_input(file_path) as source:
                        write_chunks(output, recode_chunks(source, input_encoding,
                                                           output_encoding))
                except UnicodeDecodeError as exc:
                    rows.append((name, False, f"{name}: {exc}", None))
                    continue
                rows.append((name, True, None, output))
            yield pd.DataFrame(rows, columns=["file_name", "ok", "error", "output"])

    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.csv")
             .load(path)
             .where(~F.col("path").endswith(suffix))
             .select("path", "length"))
    large = []
    if (local_path(full_path(spark, path)) is not None
            and all(_SPLITTABLE.fullmatch(codecs.lookup(name).name) for name in (input_encoding, output_encoding))):
        large = [tuple(row) for row in files.where(F.col("length") > split_bytes).collect()]
        files = files.where(F.col("length") <= split_bytes)
    report = files.select("path").mapInPandas(convert, REPORT_SCHEMA)
    if large:
        converted = _convert_large(spark, large, input_encoding, output_encoding, suffix, split_bytes)
        report = report.unionByName(spark.createDataFrame(converted, REPORT_SCHEMA))
    report = report.checkpoint(eager=True)
    if strict:
        failed = report.where(~F.col("ok")).select("error").limit(20).collect()
        if failed:
            raise TranscodeError(
                "invalid bytes for " + input_encoding + ": "
                + "; ".join(r["error"] for r in failed), report.select("file_name", "ok"))
    return report.select("file_name", "ok")
