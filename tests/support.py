"""Test helpers for building input data and comparing results."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_ANNOTATIONS_TYPE = pa.list_(pa.struct({"entity_type": _TEXT, "entity": _TEXT}))

SCHEMAS = {
    "manifests": pa.schema({"manifest_id": _ID, "path": _TEXT, "content": _TEXT}),
    "feed_responses": pa.schema(
        {
            "fetch_id": _ID,
            "url": _TEXT,
            "fetched_at": _TIME,
            "body": _TEXT,
            "error": _TEXT,
        }
    ),
    "dictionary_files": pa.schema(
        {"folder": _TEXT, "file_name": _TEXT, "content": _TEXT}
    ),
    "posts": pa.schema(
        {
            "post_id": _ID,
            "feed_id": _ID,
            "author_id": _ID,
            "title": _TEXT,
            "selftext": _TEXT,
            "created_at": _TIME,
            "fetched_at": _TIME,
        }
    ),
    "gazetteer": pa.schema({"entry_id": _ID, "entity_type": _TEXT, "entity": _TEXT}),
    "labeled_posts": pa.schema(
        {
            "sample_id": _ID,
            "title": _TEXT,
            "selftext": _TEXT,
            "marks": _ANNOTATIONS_TYPE,
            "holdout": pa.bool_(),
        }
    ),
}


def make_timestamp(hours: float) -> datetime:
    """Return the timestamp ``hours`` after midnight UTC on Monday, 2025-03-24."""
    return datetime(2025, 3, 24, tzinfo=UTC) + timedelta(hours=hours)


def post(
    post_id: int, selftext: str | None, title: str | None = "-", **overrides
) -> dict:
    defaults = {
        "feed_id": 1,
        "author_id": 1,
        "created_at": make_timestamp(0),
        "fetched_at": make_timestamp(0),
    }
    return {
        "post_id": post_id,
        "title": title,
        "selftext": selftext,
        **defaults,
        **overrides,
    }


def make_response(
    fetch_id: int, body: str | None, url: str = "u", hours: float = 0
) -> dict:
    return {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": make_timestamp(hours),
        "body": body,
    }


def make_feed_body(*posts: tuple[str, str]) -> str:
    children = [
        {"data": {"title": title, "selftext": selftext}} for title, selftext in posts
    ]
    return json.dumps({"data": {"children": children}})


def entries(*names: str | tuple[str, str]) -> list[dict]:
    """Build gazetteer records from ``(type, name)`` pairs; plain names default to ``Person``."""
    pairs = [("Person", name) if isinstance(name, str) else name for name in names]
    return [
        {"entry_id": entry_id, "entity_type": entity_type, "entity": entity}
        for entry_id, (entity_type, entity) in enumerate(pairs, 1)
    ]


def create_input_df(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMAS[table_name]))


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each input table in ``folder``; omitted tables get an empty file."""
    for table_name, schema in SCHEMAS.items():
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(tables.get(table_name, []), schema)
        pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
    return str(folder)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(
    data_dir: str, sql: str, table_names: tuple[str, ...] = tuple(SCHEMAS)
) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in table_names:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def is_kept(record: dict) -> bool:
    return bool(record["title"]) and any(
        char > " " for char in record["selftext"] or ""
    )


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").lower())


def get_token_set(record: dict) -> set[str]:
    return set(tokens(record["title"]) + tokens(record["selftext"]))


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7)
    return type(got) is type(wanted) and got == wanted
