"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def literally(location: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def path_or_glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern matches an existing path."""
    fs, path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(path))


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether a path exists and is a directory."""
    fs, path = _resolve_path(spark, location)
    return fs.isDirectory(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a path exists and is a file."""
    fs, path = _resolve_path(spark, location)
    return fs.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve_path(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    return sorted(status.getPath().getName() for status in statuses)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _resolve_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file."""
    fs, path = _resolve_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file."""
    fs, path = _resolve_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. Unlike a rename, this is also atomic on object stores."""
    fs, path = _resolve_path(spark, location)
    fs.create(path, False).close()


def delete(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory created by this application."""
    fs, path = _resolve_path(spark, location)
    fs.cancelDeleteOnExit(path)
    fs.delete(path, True)


def delete_on_exit(spark: SparkSession, location: str) -> None:
    """Mark a directory this application just created for deletion when the application exits."""
    fs, path = _resolve_path(spark, location)
    fs.deleteOnExit(path)
