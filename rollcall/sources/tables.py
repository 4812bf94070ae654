"""Input tables, each stored at ``<data_dir>/<name>.parquet`` as a single file or a directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.storage import filesystem
from rollcall.storage.published import published_table

_MIN_BYTES_PER_TASK = 32 << 20

SCHEMAS = {
    "manifests": "manifest_id long, path string, content string",
    "feed_responses": "fetch_id long, url string, fetched_at timestamp, body string, error string",
    "dictionary_files": "folder string, file_name string, content string",
    "posts": (
        "post_id long, feed_id long, author_id long, title string, selftext string, "
        "created_at timestamp, fetched_at timestamp"
    ),
    "gazetteer": "entry_id long, entity_type string, entity string",
    "labeled_posts": (
        "sample_id long, title string, selftext string, "
        "marks array<struct<entity_type string, entity string>>, holdout boolean"
    ),
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, falling back to a published table."""
    path = f"{data_dir}/{name}.parquet"
    if not filesystem.path_or_glob_exists(spark, path):
        published_df = published_table(spark, data_dir, name)
        if published_df is not None:
            return published_df.select(StructType.fromDDL(SCHEMAS[name]).names)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def repartition_small_input(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` across all cores if it (or ``scan``, if given) reads a few small files."""
    spark = df.sparkSession
    files = (df if scan is None else scan).inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < parallelism:
        return df
    total_bytes = sum(filesystem.size(spark, unquote(file)) for file in files)
    return (
        df.repartition(parallelism)
        if total_bytes < parallelism * _MIN_BYTES_PER_TASK
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 256 << 30
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
