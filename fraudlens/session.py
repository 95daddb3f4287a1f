"""Session helpers: where jobs put the tables they write, and how they cut long lineages."""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_REMOVE_SHUFFLE_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables that ``stored`` wrote and that are still in use.
_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints, as named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. When it is unset and the
    session runs in local mode (tests, notebooks), a fresh local folder is created and recorded in the
    session so that later calls agree.
    """
    path = spark.conf.get(_CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="fraudlens-")
        spark.conf.set(_CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "jobs", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame) -> DataFrame:
    """``df``, written to a new folder below the shared folder. Unlike the tables of ``cut_lineage``, these are compressed
    column by column, which takes a fraction of the disk, but rows may come back in other partitions. ``release`` removes
    them."""
    spark = df.sparkSession
    path = job_dir(spark, "table")
    before = spark.conf.get(_REMOVE_SHUFFLE_CONF, "false")
    spark.conf.set(_REMOVE_SHUFFLE_CONF, "true")
    try:
        df.select("*").write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLE_CONF, before)
    table = spark.read.schema(df.schema).parquet(path)
    _stored[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Removes tables that ``stored`` wrote, as soon as nothing reads them any more."""
    for table in tables:
        spark, path = table.sparkSession, _stored.pop(table)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, so iterative jobs keep short plans and
    survive the loss of executors (a reliable checkpoint, never an executor-local one).

    The shuffle files of the finished query are removed at once. Spark would keep them until its driver collects
    garbage, which may come after the disks are full. Versions without this setting ignore it."""
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(_REMOVE_SHUFFLE_CONF, "false")
    spark.conf.set(_REMOVE_SHUFFLE_CONF, "true")
    try:
        # The setting counts for DataFrames made after it.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(_REMOVE_SHUFFLE_CONF, before)
