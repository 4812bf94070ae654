"""The six entity types and their two-level hierarchy."""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at, when

# Entity types in report display order.
ENTITY_TYPES = (
    "Person",
    "Organization",
    "University",
    "Place",
    "Technology",
    "ProgrammingLanguage",
)

# Maps each subtype to its parent type.
PARENT_TYPES = {"University": "Organization", "ProgrammingLanguage": "Technology"}

FALLBACK_TYPE = "Person"

# Label for the total row across all types.
TOTAL = "total"


def normalize_entity_type(entity_type: Column) -> Column:
    """Return the type if it has an exact match in ``ENTITY_TYPES``, otherwise ``FALLBACK_TYPE``."""
    return when(entity_type.isin(*ENTITY_TYPES), entity_type).otherwise(FALLBACK_TYPE)


def parent_type(entity_type: Column) -> Column:
    """Return the parent of a subtype, or null for any other type."""
    parent_map = create_map(
        *(lit(name) for pair in PARENT_TYPES.items() for name in pair)
    )
    return try_element_at(parent_map, entity_type)
