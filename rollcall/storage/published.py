"""Result tables replaced atomically on each run. A failed run leaves the last version intact."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.storage.batches import BatchStore, Table
from rollcall.storage.workspace import new_folder

_VERSIONS = "versions"


def write_table(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Publish ``df`` as table ``name`` in the output directory and return the published table."""
    spark = df.sparkSession
    schema = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
    root = f"{out_dir or new_folder(spark, 'tables')}/{name}"
    store = BatchStore(spark, root, {_VERSIONS: Table(schema)})
    with store.batch(store.count_batches(), replace=True) as write:
        return write(_VERSIONS, df)


def published_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """Return the latest published version of a table, or None if it was never published."""
    return BatchStore(spark, f"{out_dir}/{name}").read_all().get(_VERSIONS)
