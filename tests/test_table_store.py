"""Tests for atomic transactions on Parquet tables."""

import shutil

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tallyhouse.storage.table_store import ConcurrentWriteError, TableStore
from tests.support.compare import collect_sorted_rows

SCHEMAS = {"a": "id bigint", "b": "id bigint"}


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    store = TableStore(spark, str(tmp_path / "my store"))
    store.create_tables(SCHEMAS)
    with store.transaction() as txn:
        txn.append("a", spark.range(2))
    return store


def test_create_tables_is_idempotent(spark, store):
    reopened = TableStore(spark, store.root.uri)
    reopened.create_tables(SCHEMAS)
    assert reopened.snapshot().version == 2
    assert (
        collect_sorted_rows(reopened.read("a")),
        collect_sorted_rows(reopened.read("b")),
    ) == ([(0,), (1,)], [])


def test_create_tables_rejects_schema_change(store):
    with pytest.raises(ValueError, match="exists as"):
        store.create_tables({"a": "id string"})


def test_changes_are_visible_only_after_commit(spark, store):
    previous_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.replace("a", txn.read("a").select((col("id") + 10).alias("id")))
        txn.append("b", txn.read("a"))
        assert (
            collect_sorted_rows(store.read("a")),
            collect_sorted_rows(store.read("b")),
        ) == ([(0,), (1,)], [])
    assert (
        collect_sorted_rows(store.read("a"))
        == collect_sorted_rows(store.read("b"))
        == [(10,), (11,)]
    )
    assert collect_sorted_rows(store.snapshot(previous_snapshot.version).read("a")) == [
        (0,),
        (1,),
    ]


def test_task_failure_rolls_back_transaction(spark, store):
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(Exception, match="is not true"), store.transaction() as txn:
        txn.replace("a", spark.range(5))
        txn.append("b", failing_df)
    assert (store.read("a").count(), store.read("b").count()) == (2, 0)
    assert store.unused_folders() == []


def test_interrupted_write_is_invisible_and_listed_as_unused(spark, store):
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        txn.append("a", spark.range(5))
        raise KeyboardInterrupt
    assert store.read("a").count() == 2
    assert len(store.unused_folders()) == 1


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_txn:
        with TableStore(spark, store.root.uri).transaction() as concurrent_txn:
            concurrent_txn.append("a", spark.range(1))
        stale_txn.replace("a", spark.range(9))
    assert store.read("a").count() == 3


def test_writes_to_copied_table_preserve_source_files(spark, store, tmp_path):
    source_dir = tmp_path / "original"
    spark.range(3).write.parquet(str(source_dir))
    files = sorted(source_dir.iterdir())
    store.create_tables({"copy": "id bigint"}, copy_of={"copy": str(source_dir)})
    with store.transaction() as txn:
        txn.append("copy", spark.range(1))
        txn.replace("copy", txn.read("copy"))
    assert store.read("copy").count() == 4
    assert sorted(source_dir.iterdir()) == files


def test_replace_partitions_preserves_other_partitions(spark, store):
    with store.transaction() as txn:
        txn.replace_partitions("b", spark.range(3), "id")
    unchanged_files = store.snapshot().read("b", [0, 1]).inputFiles()
    with store.transaction() as txn:
        txn.replace_partitions("b", spark.range(2, 4), "id")
    assert collect_sorted_rows(store.read("b")) == [(0,), (1,), (2,), (3,)]
    assert collect_sorted_rows(store.snapshot().read("b", [1, 2])) == [(1,), (2,)]
    assert set(unchanged_files) < set(store.read("b").inputFiles())


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    shutil.copytree(tmp_path / "my store", tmp_path / "copy")
    files = TableStore(spark, str(tmp_path / "copy")).read("a").inputFiles()
    assert files and all("/copy/" in file for file in files)


def test_compaction_merges_small_folders_and_preserves_rows(spark, store):
    for start in (10, 20):
        with store.transaction() as txn:
            txn.append("a", spark.range(start, start + 5))
    previous_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.compact("a", small_bytes=1)
    assert store.snapshot().version == previous_snapshot.version

    with store.transaction() as txn:
        txn.compact("a")
    assert len(store.read("a").inputFiles()) == 1 and len(store.unused_folders()) == 3
    assert collect_sorted_rows(store.read("a")) == collect_sorted_rows(
        previous_snapshot.read("a")
    )


def test_new_reader_finds_latest_commit(spark, store):
    for batch_id in range(12):
        with store.transaction() as txn:
            txn.mark_batch("stream", batch_id)
        assert (
            TableStore(spark, store.root.uri).snapshot().last_batch("stream")
            == batch_id
        )


def test_written_since_returns_rows_added_after_snapshot(spark, store):
    previous_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.append("a", spark.range(7, 8))
    assert collect_sorted_rows(
        store.snapshot().written_since(previous_snapshot, "a")
    ) == [(7,)]


def test_patches_upsert_without_rewrite_and_are_compacted_when_large(
    spark, store, tmp_path
):
    def make_df(start: int, end: int, value: int):
        return spark.range(start, end, 1, 1).withColumn("value", lit(value))

    def count_by_value(df) -> list[tuple]:
        return collect_sorted_rows(df.groupBy("value").count())

    store.create_tables({"keyed": "id bigint, value int"})
    with store.transaction() as txn:
        txn.append("keyed", make_df(0, 10_000, 0))
        txn.patch("keyed", make_df(9_998, 10_002, 1), "id")
        txn.patch("keyed", make_df(9_999, 10_001, 2), "id")
    expected = [(0, 9_998), (1, 2), (2, 2)]
    patched_snapshot = store.snapshot()
    assert (
        count_by_value(patched_snapshot.read("keyed")) == expected
        and store.unused_folders() == []
    )
    assert collect_sorted_rows(
        patched_snapshot.read_part("keyed", lambda df: df.filter("id = 9999"))
    ) == [(9999, 2)]
    with TableStore(spark, str(tmp_path / "copy")).transaction() as txn:
        txn.copy("keyed", patched_snapshot)
        txn.compact("keyed")
        assert (
            count_by_value(txn.read("keyed")) == expected
            and len(txn.patches("keyed")) == 1
        )
        txn.patch("keyed", make_df(0, 9_998, 3), "id")
        txn.compact("keyed")
        assert count_by_value(txn.read("keyed")) == [*expected[1:], (3, 9_998)]
        assert txn.patches("keyed") == []
