"""CSV exports: a lossless reader bound by header name, a writer, and the empty-input guard.

Spark's CSV defaults lose information the exports carry, so the reader sets:

* ``multiLine`` and ``escape='"'`` - quoted fields may hold commas, doubled
  quotes, CR, LF and CRLF;
* an explicit ``lineSep`` taken from the header line - with a declared record
  separator the parser keeps line breaks inside quoted fields byte for byte
  (auto-detection rewrites CRLF inside a field to LF);
* ``nullValue`` set to a control character that never occurs in the exports and
  an empty ``emptyValue`` - an unquoted empty field is NULL, a quoted empty
  field ``""`` is empty text;
* no whitespace trimming, and ``FAILFAST`` so a record with an extra field or a
  value of the wrong type raises instead of becoming NULL.

Columns are bound by header name: the declared schema is reordered to the
file's header before the scan and the result is selected back in declared
order.

Spark reads a multi-line file in one task, as a record may continue on any later
line.  So a large one is first cut into ranges of whole records
(:mod:`mercato.sources.records`), which many tasks read with the same parser.
Files whose text is known to hold no line break can be read with
``multi_line=False``; Spark then splits a large one by itself.

Without a declared schema, :func:`infer_schema` finds the narrowest type that
holds every value of a column in all files together.
"""

from __future__ import annotations

import csv as pycsv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.records import SPLIT_BYTES, read_records, record_ranges

# Marks NULL in the parser; an unquoted empty field is read as this value.
NULL_MARKER = "\u0001"

BOM = "\ufeff"

Paths = str | Sequence[str]

# A leading zero or a plus sign would be lost in a number, so such values are text.
WHOLE_NUMBER = "^(0|-?[1-9][0-9]*)$"
NUMBER = r"^-?((0|[1-9][0-9]*)(\.[0-9]*)?([eE][+-]?[0-9]+)?|Inf|Infinity)$|^NaN$"


class EmptyInputError(ValueError):
    """A CSV input holds no data row (zero bytes or a header only)."""


class SchemaMismatchError(ValueError):
    """The header names do not match the declared schema."""


def read_header(spark: SparkSession, path: Paths) -> tuple[list[str], str]:
    """Column names of the first line and the record separator it ends with."""
    first = spark.read.option("lineSep", "\n").text(path if isinstance(path, str) else list(path)).first()
    if first is None:
        raise EmptyInputError(f"{path}: zero-byte file")
    return parse_header(first["value"])


def parse_header(line: str) -> tuple[list[str], str]:
    """Column names of a header line without its last line feed, and the record separator."""
    separator = "\n"
    if line.endswith("\r"):
        line, separator = line[:-1], "\r\n"
    if line.startswith(BOM):
        line = line[len(BOM):]
    names = next(pycsv.reader([line]))
    return names, separator


def bind_schema(header: list[str], schema: T.StructType) -> T.StructType:
    """Reorder ``schema`` to the header's column order (names compare case-insensitively)."""
    declared = {f.name.lower(): f for f in schema.fields}
    seen = [h.lower() for h in header]
    unknown = [h for h in header if h.lower() not in declared]
    missing = [f.name for f in schema.fields if f.name.lower() not in seen]
    if unknown or missing or len(set(seen)) != len(seen):
        raise SchemaMismatchError(
            f"header {header} does not match schema: unknown {unknown}, missing {missing}")
    return T.StructType([
        T.StructField(h, declared[h.lower()].dataType, True) for h in header])


def infer_schema(spark: SparkSession, path: Paths, multi_line: bool = True) -> T.StructType:
    """Column types found in the values of all files, by one aggregate over their text.

    ``bigint`` if every value is a whole number of 64 bits, else ``double`` if every value is a
    number, else ``string``; also ``string`` for a column without values.
    """
    header, _ = read_header(spark, path)
    text = scan_csv(spark, path, T.StructType([T.StructField(name, T.StringType()) for name in header]),
                    multi_line=multi_line).toDF(*map(str, range(len(header))))
    fits = []
    for i in range(len(header)):
        value = F.col(f"`{i}`")
        whole = value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull()
        fits += [F.every(whole).alias(f"whole_{i}"), F.every(value.rlike(NUMBER)).alias(f"number_{i}")]
    found = text.agg(*fits).first()
    return T.StructType([
        T.StructField(name, T.LongType() if found[f"whole_{i}"] else T.DoubleType() if found[f"number_{i}"] else T.StringType())
        for i, name in enumerate(header)])


def _large_file_records(spark: SparkSession, path: Paths, header: list[str], line_end: str,
                        split_bytes: int) -> DataFrame | None:
    """The records of the file(s) as text, for many tasks; None if Spark should read the files whole."""
    found = record_ranges(spark, path, split_bytes)
    if found is None:
        return None
    headers, ranges = found
    for line in headers:
        names, _ = parse_header(line)
        if [name.lower() for name in names] != [name.lower() for name in header]:
            raise SchemaMismatchError(f"{path}: headers {header} and {names} differ between files")
    return read_records(spark, ranges, line_end)


def scan_csv(spark: SparkSession, path: Paths, schema: T.StructType | None = None,
             line_sep: str | None = None, multi_line: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read CSV export(s) at ``path``, bound by header name to ``schema``, or to the types found in them.

    Of files larger than ``split_bytes``, each task reads about so much.
    """
    header, detected = read_header(spark, path)
    schema = schema or infer_schema(spark, path, multi_line)
    ordered = bind_schema(header, schema)
    options = {
        "multiLine": str(multi_line).lower(),
        "quote": '"',
        "escape": '"',
        "lineSep": line_sep or detected,
        "nullValue": NULL_MARKER,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }
    records = _large_file_records(spark, path, header, options["lineSep"], split_bytes) if multi_line else None
    if records is None:
        df = (spark.read.schema(ordered).options(**options)
              .option("header", True)
              .option("enforceSchema", False)
              .option("encoding", "UTF-8")
              .csv(path if isinstance(path, str) else list(path)))
    else:
        ddl = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in ordered.fields)
        # Blank lines are no records.
        df = (records.where("record != ''")
              .select(F.from_csv("record", ddl, options).alias("parsed")).select("parsed.*"))
    by_lower = {h.lower(): h for h in header}
    return df.select(*[df[f"`{by_lower[f.name.lower()]}`"].alias(f.name) for f in schema.fields])


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Pass ``df`` through when it has a row; raise EmptyInputError otherwise.

    ``take`` begins with one partition, while ``isEmpty`` would compute a row of each.
    """
    if not df.select(F.lit(1)).take(1):
        raise EmptyInputError(f"{name}: no data rows")
    return df


def read_csv_checked(spark: SparkSession, path: Paths, schema: T.StructType | None = None,
                     multi_line: bool = True) -> DataFrame:
    """scan_csv plus the guards: a missing path raises, an empty file raises."""
    try:
        header_df = scan_csv(spark, path, schema, multi_line=multi_line)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(str(path)) from exc
        raise
    return require_rows(header_df, str(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write an export-style CSV folder: header, RFC 4180 quoting, NULL empty, empty text as "".

    Leading and trailing spaces are kept; a field holding a comma, quote, CR or
    LF is quoted with doubled quotes.  Every task writes its own part file (each
    with a header), which :func:`scan_csv` reads back as one table.
    """
    (df.write.mode("errorifexists")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n")
     .option("encoding", "UTF-8")
     .csv(path))
