"""Tests for the shared checkpoint directory, published tables and incremental batch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rollcall.storage import filesystem
from rollcall.storage.batches import BatchStore, Table
from rollcall.storage.published import published_table, write_table
from rollcall.storage.workspace import materialize, release, shared_folder
from tests.support import create_df, collect_sorted_rows

SCHEMA = "key string, n long"
TABLES = {
    "sums": Table(SCHEMA, lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))),
    "log": Table(SCHEMA),
}


def add(store, batch_id, n, **kwargs):
    batch_df = create_df(store.spark, SCHEMA, [("a", n)])
    store.add(batch_id, sums=batch_df, log=batch_df, **kwargs)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_release_deletes_only_intermediate_tables(spark, tmp_path):
    intermediate_df = materialize(spark.range(3))
    published_df = write_table(spark.range(3), "kept", str(tmp_path))
    release(intermediate_df, published_df)

    assert not any(
        filesystem.is_file(spark, path) for path in intermediate_df.inputFiles()
    )
    assert published_df.count() == 3


def test_republishing_replaces_table_without_overwriting_previous_version(
    spark, tmp_path
):
    assert published_table(spark, str(tmp_path), "numbers") is None
    previous_df = write_table(spark.range(2), "numbers", str(tmp_path))
    write_table(spark.range(5, 6), "numbers", str(tmp_path))

    assert collect_sorted_rows(previous_df) == [(0,), (1,)]
    assert collect_sorted_rows(published_table(spark, str(tmp_path), "numbers")) == [
        (5,)
    ]


def test_batch_writes_are_idempotent(spark, tmp_path):
    for batch_id, n in [(0, 1), (1, 10), (0, 1)]:
        add(BatchStore(spark, str(tmp_path), TABLES), batch_id, n)
    assert collect_sorted_rows(
        BatchStore(spark, str(tmp_path), TABLES).read("sums")
    ) == [("a", 11)]


def test_uncommitted_batch_is_not_visible(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), TABLES)
    with pytest.raises(ValueError, match="did not write"), store.batch(0) as write:
        write("sums", create_df(spark, SCHEMA, [("a", 1)]))
    assert collect_sorted_rows(store.read("sums")) == [] and not store.has_batch(0)

    add(store, 0, 2)
    assert collect_sorted_rows(store.read("sums")) == [("a", 2)]


def test_compaction_preserves_results(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), TABLES, compact_after=2)
    for batch_id in [0, 1, 2, 3, 0]:
        add(store, batch_id, 10**batch_id)

    assert collect_sorted_rows(store.read_unmerged("sums")) == [("a", 111), ("a", 1000)]
    assert collect_sorted_rows(store.read("sums")) == [("a", 1111)]
    assert collect_sorted_rows(store.read("log")) == [
        ("a", 1),
        ("a", 10),
        ("a", 100),
        ("a", 1000),
    ]


def test_replacement_batch_supersedes_earlier_batches(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), TABLES)
    add(store, 0, 1)
    first_batch_dirs = {
        str(folder) for name in TABLES for folder in (tmp_path / name).iterdir()
    }
    add(store, 1, 2, replace=True)

    assert set(store.unused_folders()) == first_batch_dirs
    assert [collect_sorted_rows(df) for df in store.read_all().values()] == [
        [("a", 2)],
        [("a", 2)],
    ]


def test_reopening_store_with_many_batches_lists_and_scans_few_directories(
    spark, tmp_path, monkeypatch
):
    tables = {"log": Table("id long")}
    store = BatchStore(spark, str(tmp_path), tables, compact_after=4)
    for batch_id in range(50):
        store.add(batch_id, log=spark.range(batch_id, batch_id + 1, numPartitions=1))
    list_names, list_calls = filesystem.list_names, []
    monkeypatch.setattr(
        filesystem,
        "list_names",
        lambda *args: list_calls.append(args) or list_names(*args),
    )
    reopened = BatchStore(spark, str(tmp_path), tables)
    log_df = reopened.read("log")

    assert len(list_calls) <= 16
    assert len({path.rpartition("/")[0] for path in log_df.inputFiles()}) <= 8
    assert collect_sorted_rows(log_df) == [(batch_id,) for batch_id in range(50)]
    assert (
        reopened.has_batch(0)
        and reopened.has_batch("49")
        and not reopened.has_batch(50)
    )


def test_reading_compacted_table_avoids_shuffle(spark, tmp_path, capsys):
    keyed_tables = {"sums": Table(SCHEMA, TABLES["sums"].merge, key="key")}
    store = BatchStore(spark, str(tmp_path), keyed_tables)
    store.add(0, sums=create_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 4)]))
    store.compact()
    store.read("sums").explain()
    assert "Exchange" not in capsys.readouterr().out

    store.add(1, sums=create_df(spark, SCHEMA, [("a", 8), ("c", 16)]))
    store.read("sums").explain()
    assert "LeftAnti" in capsys.readouterr().out
    assert collect_sorted_rows(store.read("sums")) == [("a", 11), ("b", 4), ("c", 16)]


def test_small_batch_lookup_pushes_down_key_range_filters(spark, tmp_path, capsys):
    store = BatchStore(spark, str(tmp_path), {"ids": Table("id long", key="id")})
    store.add(0, ids=spark.range(10_000))
    filtered_df = store.read_unmerged(
        "ids", near=create_df(spark, "id long", [(3,), (5,), (9_000,)])
    )
    filtered_df.explain()

    assert "PushedFilters: [Or(And(GreaterThanOrEqual(id" in capsys.readouterr().out
    assert collect_sorted_rows(filtered_df) == [(3,), (4,), (5,), (9_000,)]
