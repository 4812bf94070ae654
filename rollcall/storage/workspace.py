"""Intermediate and final results kept in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rollcall.storage import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_step_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or _temporary_folder(
            sc.master
        )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="rollcall-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, compression: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory until ``release`` or exit.

    Unlike a checkpoint, a Parquet table is compact, supports column pruning, and gives the
    optimizer accurate size statistics. A checkpoint inherits its plan's size estimate, which grows
    with iterative joins until query planning stalls.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "step")
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=partition_by, compression=compression)
    filesystem.delete_on_exit(spark, path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _step_folders[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``, which must no longer be in use.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if path := _step_folders.pop(df, None):
            filesystem.delete(df.sparkSession, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint, preserving its partitioning and ordering.

    Spark can clean up a checkpoint once it is unreferenced, so this also suits micro-batches.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
