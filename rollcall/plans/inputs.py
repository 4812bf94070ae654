"""Loaders for the inputs shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.dictionary import load_folder
from rollcall.operators.matching import Matcher
from rollcall.operators.posts import filter_nonempty_posts
from rollcall.sources.tables import read_table

# Folders in the ``dictionary_files`` table: the current release, the next release, and the
# default folders for health checks.
CURRENT_FOLDER = "current"
NEXT_FOLDER = "next"
CHECKED_FOLDERS = (CURRENT_FOLDER, "damaged", "absent")


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived posts that have a title and a non-blank body."""
    return filter_nonempty_posts(read_table(spark, data_dir, "posts"))


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gazetteer, the large entity dictionary."""
    return read_table(spark, data_dir, "gazetteer")


def load_archive_and_matcher(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Matcher]:
    """Load the non-empty posts and build a ``Matcher`` from the gazetteer."""
    return load_archive(spark, data_dir), Matcher(gazetteer(spark, data_dir))


def dictionary(
    spark: SparkSession, data_dir: str, folder: str = CURRENT_FOLDER
) -> DataFrame:
    """Load the entries from the dictionary files in ``folder``."""
    return load_folder(read_table(spark, data_dir, "dictionary_files"), folder)
