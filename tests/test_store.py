from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5, raise_error

from roadledger.sources import store as store_module
from roadledger.sources.store import (
    Append,
    ConcurrentWriteError,
    Drop,
    Replace,
    Store,
    Upsert,
)
from tests.compare import assert_rows_equal
from tests.datasets import frame


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, values, "id long, name string")


def reopen_store(store):
    return Store(store.spark, store.root)


def test_append_matches_columns_by_name(store, rows):
    store.commit({"t": Append(rows((1, "a")))})
    store.commit({"t": Append(rows((2, None)).select("name", "id"))})
    assert_rows_equal(reopen_store(store).read("t"), [(1, "a"), (2, None)])


def test_appends_are_compacted_without_rewriting_base_folder(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "APPENDS_PER_MERGE", 2)
    listings = []
    for row_id in range(5):
        store.commit({"t": Append(rows((row_id, "a")))})
        listings.append(store.folders("t"))
        assert store.last_id("t") == row_id
    assert [len(folders) for folders in listings] == [1, 2, 2, 3, 3]
    assert listings[-1][:2] == listings[2]
    assert_rows_equal(
        reopen_store(store).read("t"), [(row_id, "a") for row_id in range(5)]
    )


def test_append_rejects_schema_mismatch(store, rows):
    store.commit({"t": Append(rows((1, "a")))})
    for invalid_df in (
        rows((2, "b")).drop("name"),
        rows((2, "b")).withColumn("id", lit("2")),
    ):
        with pytest.raises(ValueError, match="has the columns"):
            store.commit({"t": Append(invalid_df)})


def test_replacing_table_from_itself_preserves_reader_snapshot(store, rows):
    store.commit({"t": Replace(rows((1, "a"), (2, "b")))})
    snapshot_df = store.read("t")
    store.commit({"t": Replace(snapshot_df.where("id > 5"))})
    assert store.read("t").schema == snapshot_df.schema
    assert (store.read("t").count(), snapshot_df.count()) == (0, 2)


def test_upserts_update_insert_delete_and_are_compacted(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    store.commit({"t": Upsert(rows((1, "a"), (2, "b"), (3, "c")), ["id"])})
    store.commit(
        {"t": Upsert(rows((1, None), (4, "d")), ["id"], remove=rows((2, "b")))}
    )
    store.commit({"t": Upsert(rows((2, "back")), ["id"], remove=rows((4, "d")))})
    assert_rows_equal(reopen_store(store).read("t"), [(1, None), (2, "back"), (3, "c")])
    assert len(store.folders("t")) == 3

    store.commit({"t": Upsert(rows((3, "new")), ["id"])})
    assert_rows_equal(
        reopen_store(store).read("t"), [(1, None), (2, "back"), (3, "new")]
    )
    assert len(store.folders("t")) == 1


def test_small_upserts_do_not_rewrite_large_table(spark, store, rows):
    large_df = spark.range(50_000).withColumn("name", md5(col("id").cast("string")))
    store.commit({"t": Replace(large_df)})
    base_folder = store.folders("t")[0]
    for row_id in range(10):
        store.commit(
            {"t": Upsert(rows((row_id + 1, "new")), ["id"], remove=rows((row_id, "")))}
        )
    assert store.folders("t")[0] == base_folder and len(store.folders("t")) == 3
    assert_rows_equal(reopen_store(store).read("t").where("id <= 10"), [(10, "new")])


def test_read_with_matching_returns_only_current_rows(store, rows):
    store.commit({"t": Replace(rows((1, "a"), (2, "b"), (3, "a")))})
    store.commit({"t": Upsert(rows((1, "b"), (2, "a")), ["id"])})
    assert_rows_equal(
        store.read("t", matching=rows((0, "a")).select("name")), [(2, "a"), (3, "a")]
    )


def test_appends_and_upserts_apply_in_order(store, rows):
    store.commit({"t": Append(rows((1, "a"), (2, "b")))})
    store.commit({"t": Upsert(rows((1, "changed")), ["id"], remove=rows((2, "b")))})
    store.commit({"t": Append(rows((2, "again")))})
    assert_rows_equal(store.read("t"), [(1, "changed"), (2, "again")])


def test_multi_table_commit_is_atomic(store, rows):
    store.commit({"t": Replace(rows((1, "old")))}, {"job": 0})
    failing_df = rows((2, "b")).withColumn(
        "name", raise_error("disk full").cast("string")
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            {"t": Replace(rows((1, "new"))), "u": Append(failing_df)}, {"job": 1}
        )
    for reader in (store, reopen_store(store)):
        assert_rows_equal(reader.read("t"), [(1, "old")])
        assert "u" not in reader
        assert reader.progress("job") == 0


def test_commit_once_is_idempotent(store, rows):
    def prepare_changes():
        return {"t": Append(rows((1, "a")))}

    assert store.commit_once("job", 0, prepare_changes)
    assert not reopen_store(store).commit_once("job", 0, prepare_changes)
    assert reopen_store(store).read("t").count() == 1


def test_concurrent_write_is_rejected(store):
    concurrent_writer = reopen_store(store)
    store.commit({})
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.commit({})


def test_latest_commit_is_found_for_any_log_length(store):
    for step in range(1, 20):
        store.commit({}, {"job": step})
        assert reopen_store(store).progress("job") == step


def test_drop_and_compact(store, rows):
    store.commit({"t": Append(rows((1, "a"))), "u": Append(rows())})
    store.commit({"t": Append(rows((2, "b"))), "u": Drop(), "never": Drop()})
    store.compact("t")
    assert_rows_equal(store.read("t"), [(1, "a"), (2, "b")])
    assert [Path(folder).is_dir() for folder in store.folders("t")] == [True]
    assert store.read_or_empty("u", "id long").count() == 0
    with pytest.raises(KeyError, match="no table u"):
        store.read("u")


def test_last_id_tracks_appends_and_replacements(store, rows):
    changes = [
        Replace(rows()),
        Append(rows((7, "a"))),
        Append(rows()),
        Replace(rows((-2, "b"))),
    ]
    for change, expected in zip(changes, [0, 7, 7, -2]):
        store.commit({"t": change})
        assert store.last_id("t") == expected
