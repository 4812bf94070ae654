"""Readers that load subscription files and dictionary directories as input tables.

A missing or unreadable file produces a row with null content, so it can be reported without
failing the job.
"""

from collections.abc import Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    substring_index,
    try_validate_utf8,
    when,
)

from rollcall.operators.dictionary import FILE_TYPES
from rollcall.storage import filesystem


def read_manifests(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read subscription files from file paths, directories or glob patterns.

    Returns ``manifest_id, path, content``, using the file path as the ID. An existing path is never
    interpreted as a glob, and a path that matches no files produces a row with null content. Names
    starting with ``_`` or ``.`` are skipped when expanding directories and globs.
    """
    patterns, unlisted_files = set(), {}
    for path in {paths} if isinstance(paths, str) else set(paths):
        if filesystem.is_file(spark, path):
            if path.rpartition("/")[2].startswith(("_", ".")):
                unlisted_files[path] = _read_hidden_file(spark, path)
            else:
                patterns.add(filesystem.literally(path))
        else:
            pattern = (
                filesystem.literally(path)
                if filesystem.is_folder(spark, path)
                else path
            )
            if _has_matching_files(spark, pattern):
                patterns.add(pattern)
            else:
                unlisted_files[path] = None
    files_df = _read_texts(spark, patterns).union(
        _texts_to_dataframe(spark, unlisted_files)
    )
    return files_df.select(col("path").alias("manifest_id"), "path", "content")


def read_dictionary_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the five dictionary files in a directory as ``folder, file_name, content``.

    Returns an empty DataFrame if the directory does not exist.
    """
    file_names = FILE_TYPES if filesystem.is_folder(spark, folder) else ()
    expected_paths = {f"{folder}/{name}" for name in file_names}
    existing_paths = {
        path for path in expected_paths if filesystem.is_file(spark, path)
    }
    missing_df = _texts_to_dataframe(
        spark, dict.fromkeys(expected_paths - existing_paths)
    )
    files_df = _read_texts(spark, set(map(filesystem.literally, existing_paths))).union(
        missing_df
    )
    file_name = substring_index("path", "/", -1).alias("file_name")
    return files_df.select(lit(folder).alias("folder"), file_name, "content")


def _read_texts(spark: SparkSession, paths: set[str]) -> DataFrame:
    """Return one ``path, content`` row per file.

    A content scan skips both empty and unreadable files. The file listing includes both, and only
    unreadable files have a positive length.
    """
    if not paths:
        return _texts_to_dataframe(spark, {})
    df = (
        spark.read.format("binaryFile")
        .option("ignoreCorruptFiles", "true")
        .load(sorted(paths))
    )
    path = col("_metadata.file_path").alias("path")
    content = try_validate_utf8(col("content").cast("string")).alias("content")
    file_info_df = (
        df.select(path, content)
        .union(_texts_to_dataframe(spark, dict.fromkeys(df.inputFiles())))
        .unionByName(df.select(path, "length"), allowMissingColumns=True)
    )
    # Normalize URIs: the listing returns file:///a, while the scan returns file:/a.
    normalized_path = regexp_replace("path", r"\A(\w+):///", "$1:/").alias("path")
    text = when(F.max("length") > 0, F.max("content")).otherwise("")
    return file_info_df.groupBy(normalized_path).agg(text.alias("content"))


def _has_matching_files(spark: SparkSession, pattern: str) -> bool:
    if not filesystem.path_or_glob_exists(spark, pattern):
        return False
    return bool(spark.read.format("binaryFile").load(pattern).inputFiles())


def _read_hidden_file(spark: SparkSession, path: str) -> str | None:
    """Read a hidden file directly, since Spark's readers skip it even given its explicit path."""
    try:
        return filesystem.read_bytes(spark, path).decode()
    except (Py4JJavaError, UnicodeDecodeError):
        return None


def _texts_to_dataframe(spark: SparkSession, texts: dict[str, str | None]) -> DataFrame:
    columns = [
        pa.array(list(texts), pa.string()),
        pa.array(list(texts.values()), pa.string()),
    ]
    return spark.createDataFrame(pa.table(columns, names=["path", "content"]))
