"""Continuous loading of CSV files dropped into a folder.

The folder is read as a file stream with the declared raw schema (no
inference) and the same lossless CSV options as the batch reader; the header of
every file is checked against the schema.  The Parquet file sink records each
committed micro-batch in its metadata log and the checkpoint records which
files were read, so after a stop and restart every file is loaded exactly once.
A malformed file fails the stream (``FAILFAST``) instead of being skipped.
Files whose text holds no line breaks (item lines) can be read with
``multi_line=False`` so that a large file is split across tasks, as in
:func:`mercato.sources.csv.scan_csv`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercato.sources.csv import NULL_MARKER
from mercato.streaming.marts import run_until_caught_up


def csv_file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                    files_per_trigger: int | None = None, multi_line: bool = True) -> DataFrame:
    reader = (spark.readStream.schema(schema)
              .option("header", True)
              .option("enforceSchema", False)
              .option("multiLine", multi_line)
              .option("quote", '"')
              .option("escape", '"')
              .option("lineSep", "\n")
              .option("nullValue", NULL_MARKER)
              .option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST")
              .option("pathGlobFilter", "*.csv"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.csv(source_dir)


def stream_ingest_csv_files(spark: SparkSession, source_dir: str, checkpoint: str, target: str,
                            schema: T.StructType, files_per_trigger: int | None = None,
                            multi_line: bool = True) -> DataFrame:
    """Append every CSV file that has arrived in ``source_dir`` to the Parquet table ``target``.

    Runs until the files present now are loaded; call again (same checkpoint)
    to pick up later files.  Returns the table as committed so far.
    """
    stream = csv_file_stream(spark, source_dir, schema, files_per_trigger, multi_line)
    writer = (stream.writeStream.format("parquet")
              .option("path", target)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    run_until_caught_up(writer)
    return spark.read.schema(schema).parquet(target)
