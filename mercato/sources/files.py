"""Small whole-file reads and writes beside the tables that Spark reads and writes itself.

The driver keeps commit records through the session's own Hadoop file systems
(:func:`put_file`, :func:`get_file`, :func:`file_names`), so they lie wherever Spark can put
the table: ``s3a://``, ``abfss://``, ``hdfs://``, or a path without a scheme on the cluster's
default file system.  Executors have no such access from Python; they open archives and write
their members on a mounted folder or through pyarrow.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    """The session's file system for a path, and the path in its terms."""
    inner = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return inner.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), inner


def full_path(spark: SparkSession, path: str) -> str:
    """The path with the scheme that Spark would read it by."""
    filesystem, inner = _hadoop(spark, path)
    return filesystem.makeQualified(inner).toString()


def put_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a whole file, first under another name, so that nobody reads half of it."""
    filesystem, inner = _hadoop(spark, path)
    unfinished = _hadoop(spark, f"{path}.tmp-{uuid.uuid4().hex}")[1]
    stream = filesystem.create(unfinished, False)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()
    if not filesystem.rename(unfinished, inner):
        raise FileExistsError(path)


def get_file(spark: SparkSession, path: str) -> bytes:
    filesystem, inner = _hadoop(spark, path)
    stream = filesystem.open(inner)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


def file_names(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the complete files in ``folder`` ending with ``suffix``; [] when it is missing."""
    filesystem, inner = _hadoop(spark, folder)
    if not filesystem.exists(inner):
        return []
    names = [status.getPath().getName() for status in filesystem.listStatus(inner)]
    return sorted(n for n in names if n.endswith(suffix) and ".tmp-" not in n)


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder``."""
    filesystem, inner = _hadoop(spark, folder)
    return sorted(status.getPath().getName() for status in filesystem.listStatus(inner) if status.isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with its files; only for folders that the caller has made itself."""
    filesystem, inner = _hadoop(spark, path)
    if not filesystem.delete(inner, True) and filesystem.exists(inner):
        raise OSError(f"{path} could not be removed")


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` or plain path, else None."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" not in path:
        return path
    return None


# Hadoop's names of file systems that pyarrow calls otherwise.
_PYARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


# Schemes that pyarrow opens.
_OPENED = {"s3", "gs", "gcs", "abfs", "abfss", "hdfs"}


def opens_on_executors(path: str) -> bool:
    """Whether :func:`open_input` knows the path's file system; Spark may know others."""
    scheme = path.split("://", 1)[0]
    return local_path(path) is not None or _PYARROW_SCHEMES.get(scheme, scheme) in _OPENED


def _remote(path: str):
    from pyarrow import fs as pafs

    scheme, rest = path.split("://", 1)
    return pafs.FileSystem.from_uri(f"{_PYARROW_SCHEMES.get(scheme, scheme)}://{rest}")


def write_chunks(path: str, chunks) -> None:
    """Write a file from an iterable of byte chunks, to a temporary name first, then rename.

    A retried task or an interrupted writer never leaves a half-written file
    behind a complete name.
    """
    local = local_path(path)
    if local is not None:
        os.makedirs(os.path.dirname(local) or ".", exist_ok=True)
        tmp = f"{local}.tmp-{uuid.uuid4().hex}"
        try:
            with open(tmp, "wb") as handle:
                for chunk in chunks:
                    handle.write(chunk)
        except BaseException:
            # The temporary file was made by this call; a failed copy leaves nothing.
            if os.path.exists(tmp):
                os.remove(tmp)
            raise
        os.replace(tmp, local)
        return
    filesystem, inner = _remote(path)
    filesystem.create_dir(posixpath.dirname(inner), recursive=True)
    tmp = f"{inner}.tmp-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(tmp) as handle:
            for chunk in chunks:
                handle.write(chunk)
    except BaseException:
        filesystem.delete_file(tmp)
        raise
    filesystem.move(tmp, inner)


def write_part(path: str, start: int, chunks) -> int:
    """Write byte chunks into a file on a mounted folder, from ``start`` on; returns their size.

    Other tasks may write the other parts at the same time.
    """
    size = 0
    with open(os.open(local_path(path), os.O_CREAT | os.O_WRONLY, 0o666), "wb") as handle:
        handle.seek(start)
        for chunk in chunks:
            size += handle.write(chunk)
    return size


def open_input(path: str):
    """A seekable binary reader of a whole file, local or remote; read in chunks, never whole."""
    local = local_path(path)
    if local is not None:
        return open(local, "rb")
    filesystem, inner = _remote(path)
    return filesystem.open_input_file(inner)
