"""Batch replay of a growing table, for backfills and subsequent incremental loads."""

from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from rollcall.functions.arithmetic import coalesce_zero
from rollcall.sources.tables import SCHEMAS, read_table
from rollcall.storage import filesystem
from rollcall.storage.batches import BatchStore, Table

DEFAULT_BATCHES = 3

_FILE_KEY = ["path", "length", "modificationTime"]
_DELIVERIES = Table(
    "path string, length long, modificationTime timestamp, delivery int"
)


def split_into_batches(
    df: DataFrame, split_col: Column, count: int = DEFAULT_BATCHES
) -> dict[str, DataFrame]:
    """Split rows into consecutive, equal-width ranges of the non-null integer ``split_col``.

    Each batch is named after its range, so the same input always produces the same batches.
    """
    low, high = df.agg(
        coalesce_zero(F.min(split_col)), coalesce_zero(F.max(split_col))
    ).first()
    boundaries = [low + (high + 1 - low) * index // count for index in range(count + 1)]
    return {
        f"{index}_from_{start}_to_{end}": df.filter(split_col.between(start, end - 1))
        for index, (start, end) in enumerate(pairwise(boundaries))
    }


def pending_batches(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job_dir: str,
    count: int = DEFAULT_BATCHES,
) -> Iterator[tuple[DataFrame, str]]:
    """Yield ``(df, batch_id)`` for each batch the job in ``job_dir`` may not have processed.

    New files are first recorded as a *delivery*, then split into ``count`` batches by fetch time.
    The previous delivery is replayed with its original batch IDs in case its run was interrupted.
    A rewritten file is treated as new, so the job must tolerate duplicate rows.
    """
    file_log = BatchStore(spark, f"{job_dir}/_inputs", {"files": _DELIVERIES})
    source_df = read_table(spark, data_dir, name)
    current_df = _list_input_files(source_df)
    delivery = file_log.count_batches()
    seen_df = file_log.read("files")

    def iter_batches(
        files_df: DataFrame, delivery_id: int
    ) -> Iterator[tuple[DataFrame, str]]:
        # Collecting is safe: Spark already holds a scan's file paths on the driver.
        if paths := [filesystem.literally(file.path) for file in files_df.collect()]:
            df = spark.read.schema(SCHEMAS[name]).parquet(*paths)
            for label, batch in split_into_batches(
                df, unix_micros("fetched_at"), count
            ).items():
                yield batch, f"delivery_{delivery_id}_part_{label}"

    if delivery:
        previous_df = seen_df.filter(col("delivery") == delivery - 1)
        yield from iter_batches(
            current_df.join(previous_df, _FILE_KEY, "left_semi"), delivery - 1
        )
    new_files_df = current_df.join(seen_df, _FILE_KEY, "left_anti")
    if not new_files_df.isEmpty():
        with file_log.batch(delivery) as write:
            recorded_df = write(
                "files", new_files_df.withColumn("delivery", lit(delivery))
            )
        yield from iter_batches(recorded_df, delivery)


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return metadata for a DataFrame's input files without opening them."""
    paths = [filesystem.literally(unquote(uri)) for uri in df.inputFiles()]
    return df.sparkSession.read.format("binaryFile").load(paths).select(*_FILE_KEY)
