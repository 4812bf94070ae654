"""Entity dictionaries: ``entity_type, entity`` tables where duplicate entries count separately."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    create_map,
    isnotnull,
    lit,
    posexplode,
    split,
    when,
)

from rollcall.entity_types import normalize_entity_type, parent_type
from rollcall.functions import text

# Maps each file in a dictionary folder to the entity type of its entries.
FILE_TYPES = {
    "people.txt": "Person",
    "universities.txt": "University",
    "languages.txt": "ProgrammingLanguage",
    "organizations.txt": "Organization",
    "places.txt": "Place",
}

COMMENT_PREFIX = "#"


def scan_lines(files: DataFrame) -> DataFrame:
    """Split text files into trimmed lines, dropping blank lines and comments.

    Returns ``folder, file_name, line_no, entity``; dropped lines count towards ``line_no``.
    """
    lines = files.select(
        "folder",
        "file_name",
        posexplode(split("content", r"\r\n|\r|\n")).alias("pos", "line"),
    ).select(
        "folder",
        "file_name",
        (col("pos") + 1).cast("long").alias("line_no"),
        text.trim("line").alias("entity"),
    )
    return lines.filter(
        (col("entity") != "") & ~col("entity").startswith(COMMENT_PREFIX)
    )


def load_entries(files: DataFrame) -> DataFrame:
    """Load each folder's five dictionary files, deriving the entity type from the file name."""
    type_map = create_map(*(lit(name) for pair in FILE_TYPES.items() for name in pair))
    lines = scan_lines(files.filter(col("file_name").isin(*FILE_TYPES)))
    entity_type = type_map[col("file_name")].alias("entity_type")
    return lines.select("folder", "file_name", "line_no", entity_type, "entity")


def load_folder(files: DataFrame, folder: str) -> DataFrame:
    """Load the dictionary from one folder. A missing folder yields an empty dictionary."""
    return load_entries(files.filter(col("folder") == folder)).select(
        "entity_type", "entity"
    )


def check_folders(files: DataFrame, folders: Sequence[str] | None = None) -> DataFrame:
    """Report whether each folder ``exists`` and which of its files were ``loaded``.

    Checks ``folders`` if given, otherwise every folder in ``files``.
    """
    if folders is not None:
        requested_folders = files.sparkSession.sql(
            "SELECT explode(?) AS folder", [list(folders)]
        )
        matching_files = files.filter(col("folder").isin(*folders))
        files = matching_files.unionByName(requested_folders, allowMissingColumns=True)
    is_loaded = col("file_name").isin(*FILE_TYPES) & isnotnull("content")
    return files.groupBy("folder").agg(
        (count("file_name") > 0).alias("exists"),
        collect_set(when(is_loaded, col("file_name"))).alias("loaded"),
    )


def classify_entries(gazetteer: DataFrame) -> DataFrame:
    """Normalize each entry to one of the six types, and add its parent type and lowercase term."""
    raw_type = col("entity_type")
    return gazetteer.select(
        "entry_id",
        normalize_entity_type(raw_type).alias("entity_type"),
        parent_type(raw_type).alias("parent_type"),
        "entity",
        text.lower("entity").alias("term"),
        (normalize_entity_type(raw_type) != raw_type).alias("is_fallback"),
    )
