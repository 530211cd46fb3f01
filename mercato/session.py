"""Spark session settings and shared work folders.

The settings here are the ones every job in the package relies on:

* ANSI mode, so bad casts, money overflow and invalid timestamps raise instead of
  turning into NULL;
* adaptive query execution with partition coalescing, skew-join splitting and
  runtime broadcast of small join sides (a size check done on real shuffle
  statistics, with a sort-merge join beyond it);
* the RocksDB state store for the streaming marts, whose exact distinct state grows
  with the data and must be able to live on disk.

Work folders (versioned tables, streaming checkpoints, unpacked archives) live
under the shared folder the cluster names in ``spark.checkpoint.dir``.  It is
read from the session, never assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings applied by build_session; each can be overridden by the caller.
DEFAULT_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

WAREHOUSE_SETTING = "spark.mercato.warehouse"


def build_session(master: str | None = None, app_name: str = "mercato",
                  settings: dict[str, str] | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    ``shuffle_partitions`` sets the number of partitions a shuffle starts with;
    adaptive execution then coalesces them to about 256 MB each.  Size it from
    the largest shuffle (for example shuffle bytes / 128 MB: 100 TB of item lines
    needs tens of thousands), because AQE can merge small partitions but cannot
    split a large one that is not skewed.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    merged = dict(DEFAULT_SETTINGS)
    if shuffle_partitions:
        merged["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    merged.update(settings or {})
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for work files")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
        current = fallback
    return current.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder for published tables: ``spark.mercato.warehouse`` or a folder in the checkpoint dir."""
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/mercato-warehouse"


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint dir for one run of one job."""
    return f"{checkpoint_root(spark)}/mercato-{purpose}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Jobs that run Python on executors (``mapInPandas`` and pandas UDFs) refer to
    helpers of this package.  The package is zipped in memory, written to the
    shared checkpoint folder and added with ``addPyFile``, once per context.
    """
    import io
    import os
    import zipfile

    from mercato.sources.files import put_file

    context_id = spark.sparkContext.applicationId
    if context_id in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    archive.write(full, rel)
    target = f"{checkpoint_root(spark)}/mercato-package-{uuid.uuid4().hex}.zip"
    put_file(spark, target, buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(context_id)
