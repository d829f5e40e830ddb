import re
import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, when, xxhash64

from roadledger.plans import maintenance, storage
from roadledger.registry.imports import append_batches, import_delimited, reset_table
from roadledger.runtime.scratch import (
    Accumulation,
    materialize,
    materialize_result,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from roadledger.schema import PERSON, PERSON_FEED, THEFT_FEED
from roadledger.sources.bucketed import BucketedTable, BucketLayout
from roadledger.sources.delimited import (
    read_delimited_by_name,
    read_delimited,
    write_delimited,
)
from roadledger.sources.keyed import KeyedLookupTable
from roadledger.sources.store import Append, Store
from tests.compare import assert_rows_equal, get_query_plan, rows_of, fetch_sql_rows
from tests.datasets import EDGE_CASE_TEXTS, to_feed_rows, frame, person, theft


def session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_under_scratch_root(spark):
    assert all(
        get_scratch_root(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session_without_checkpoint_dir(master))


def test_local_session_gets_default_checkpoint_dir():
    session = session_without_checkpoint_dir("local[2]")
    get_scratch_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
        assert scoped_dir.is_dir()
    assert unscoped_dir.is_dir()
    assert not scoped_dir.exists()


def test_materialized_result_is_readable_after_scratch_cleanup(spark):
    assert materialize_result(spark, lambda: materialize(spark.range(3))).count() == 3


def test_delimited_files_round_trip_edge_case_text(spark, tmp_path):
    # Synthetic corrupted text for this test.
    extra_texts = [
        '"',
        '""',
        '\\"',
        "end\\",
        "\r",
        "a\n\nb",
        "#hash",
        " pad ",
        "\x00",
        "\ufeffx",
    ]
    texts = [*EDGE_CASE_TEXTS, *extra_texts, "x" * 10**5]
    feed_rows = to_feed_rows(
        [theft(0, vin=text, place=text, status=text) for text in texts]
    )
    write_delimited(
        frame(spark, feed_rows, "theft_feed"), str(tmp_path / "csv"), rows_per_file=2
    )
    expected_rows = [
        {name: value or None for name, value in row.items()} for row in feed_rows
    ]
    actual_df = read_delimited(spark, THEFT_FEED, str(tmp_path / "csv"))
    assert_rows_equal(actual_df, frame(spark, expected_rows, "theft_feed"))


def test_import_flags_and_quarantines_cast_failures(spark, store, tmp_path):
    values = [
        ("2024-02-29", "-2.5"),
        (None, ""),
        ("2023-02-29", "7"),
        ("2024-01-01", "1" * 11),
    ]
    feed_rows = to_feed_rows(
        [theft(0, theft_date=day, damage=damage) for day, damage in values]
    )
    write_delimited(
        frame(spark, feed_rows + feed_rows[:1], "theft_feed"), str(tmp_path / "csv")
    )
    imported_df = import_delimited(store, THEFT_FEED, str(tmp_path / "csv"))
    assert_rows_equal(
        imported_df.select("seq", "theft_date", "damage", "malformed"),
        [(1, date(2024, 2, 29), -3, False)] * 2
        + [
            (2, None, None, False),
            (3, None, 7, True),
            (4, date(2024, 1, 1), None, True),
        ],
    )
    assert_rows_equal(
        store.read("theft_feed_import_quarantine").select(
            "theft_date", "damage", "failed_columns"
        ),
        [(*values[2], "theft_date"), (*values[3], "damage")],
    )


def test_import_reads_external_csv_but_rejects_mismatched_header(store, tmp_path):
    header = ",".join(THEFT_FEED.schema.names)
    line = ',2025-01-01T08:00:00,V,O,2025-01-01,"two\r\nlines",5,nájdené'
    (tmp_path / "ours.csv").write_bytes(f"{header}\r\n1{line}\r\nx{line}\r\n".encode())
    imported_df = import_delimited(
        store, THEFT_FEED, f"{tmp_path}/ours.csv", line_end="\r\n"
    )
    assert_rows_equal(
        imported_df.select("seq", "place", "status", "malformed"),
        [
            (1, "two\r\nlines", "nájdené", False),
            (None, "two\r\nlines", "nájdené", True),
        ],
    )

    (tmp_path / "other.csv").write_bytes(
        f"{header.replace('vin', 'plate')}\n1{line}\n".encode()
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        import_delimited(store, THEFT_FEED, f"{tmp_path}/other.csv")


def test_append_defaults_missing_columns_and_preserves_explicit_nulls(spark, store):
    df = frame(spark, [person(1, score=None)], "person")
    reset_table(store, PERSON)
    append_batches(store, PERSON, [df.select(df.columns[::-1]), df.select("person_id")])
    assert store.read("person").schema == PERSON.schema
    assert_rows_equal(
        store.read("person").select("score", "licence_classes"),
        [(None, "B"), (0, None)],
    )
    with pytest.raises(ValueError, match="no column"):
        append_batches(store, PERSON, [df.withColumnRenamed("score", "points")])


@pytest.mark.usefixtures("tiny_slices")
def test_bucketed_table(spark, store):
    key = when(col("id") < 1000, "busy").otherwise((col("id") % 200).cast("string"))
    df = spark.range(3000).withColumn("key", key)
    store.commit(
        {"t": Append(df.where("id > 0"))}, layouts={"t": BucketLayout("key", buckets=8)}
    )
    BucketedTable(spark, store.root, "t", store.layouts["t"]).follow(
        {"uncommitted": lambda: df}
    )
    store.commit({"t": Append(df.where("id = 0"))})
    table = BucketedTable(spark, store.root, "t", Store(spark, store.root).layouts["t"])
    totals_df = table.aggregate(F.sum("id"))

    assert (
        len(re.findall(r"Exchange hashpartitioning\(key", get_query_plan(totals_df)))
        == 1
    )
    assert len(list(Path(store.root).glob("t_by_key/*/busy=1/*.parquet"))) > 2
    assert_rows_equal(table.read(), df)
    assert_rows_equal(totals_df, df.groupBy("key").sum("id"))
    for value in ("7", "busy"):
        assert_rows_equal(table.rows_of(value), df.where(col("key") == value))
    assert "SelectedBucketsCount: 1 out of 8" in get_query_plan(
        table.rows_of("7").groupBy("key").count()
    )

    # Verify bucket pruning: a key lookup must succeed even if the other buckets are corrupted.
    bucket_file = table.rows_of("7").select(input_file_name()).first()[0]
    for file in Path(store.root).glob("t_by_key/*/busy=0/*.parquet"):
        if file.name not in bucket_file:
            file.write_bytes(b"not parquet")
    assert table.rows_of("7").count() == 10


def test_new_session_reuses_layout_without_source_table_or_writes(
    spark, small_dir, tmp_path
):
    data_dir = Path(shutil.copytree(small_dir, tmp_path / "data"))
    layout_dir = tmp_path / "the layout"
    officer_id = fetch_sql_rows(small_dir, "SELECT mode(officer_id) FROM theft")[0][0]
    expected_rows = rows_of(
        storage.current_officer_thefts(
            spark, str(data_dir), officer_id, str(layout_dir)
        )
    )
    files_before = sorted(layout_dir.rglob("*"))
    data_dir.chmod(0o700)
    (data_dir / "theft.parquet").unlink()
    for table in spark.catalog.listTables(pattern="theft_by_officer*"):
        spark.sql(f"DROP TABLE {table.name}")

    new_session = spark.newSession()
    assert_rows_equal(
        maintenance.officer_thefts(new_session, str(layout_dir), officer_id),
        expected_rows,
    )
    assert_rows_equal(
        storage.current_officer_thefts(
            new_session, str(data_dir), officer_id, str(layout_dir)
        ),
        expected_rows,
    )
    report_df = storage.officer_stats_from_layout(
        new_session, str(data_dir), str(layout_dir)
    )
    assert report_df.where(col("person_id") == officer_id).first().theft_count == len(
        expected_rows
    )
    assert sorted(layout_dir.rglob("*")) == files_before


def test_lazy_lookup_table_is_built_on_first_small_batch(spark):
    df = materialize(
        spark.range(300_000).select("id", xxhash64("id", "id").alias("value"))
    )
    lookup_table = KeyedLookupTable(df, "id", lazy=True)
    assert sorted(lookup_table.near(df).inputFiles()) == sorted(df.inputFiles())
    for size in (300, 1, 0):
        with scratch_scope():
            assert_rows_equal(
                lookup_table.near(spark.range(size)), df.where(col("id") < size)
            )


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "a b.csv").write_text('score,seq,email\n,1,"seq,\nemail"\n')
    (tmp_path / "b.csv").write_text("email,seq\nNULL,2\n")
    (tmp_path / "c.csv").write_text("seq\n")
    df = read_delimited_by_name(spark, PERSON_FEED, str(tmp_path)).select(
        "seq", "email", "score"
    )
    assert_rows_equal(df, [(1, "seq,\nemail", None), (2, "NULL", "DEFAULT")])
    (tmp_path / "d.csv").write_text("seq,points\n3,4\n")
    with pytest.raises(ValueError, match="only columns of person_feed"):
        read_delimited_by_name(spark, PERSON_FEED, str(tmp_path))


def test_files_are_parsed_once_with_only_first_line_as_header(spark, tmp_path):
    (tmp_path / "a b.csv").write_text('seq,email\n1,seq\n2,"two\nlines"\n')
    (tmp_path / "c.csv").write_text("email,,seq\nemail,unnamed,3\n")
    (tmp_path / "d.csv").write_text("seq,email\n")
    df = read_delimited_by_name(spark, PERSON_FEED, str(tmp_path))
    for file in tmp_path.glob("*.csv"):
        file.write_text("seq\n9\n")
    assert_rows_equal(
        df.select("seq", "email"), [(1, "seq"), (2, "two\nlines"), (3, "email")]
    )


@pytest.mark.parametrize("content", ["email\nseq\n", "seq,email,email\n1,a,b\n"])
def test_header_requires_seq_and_unique_columns(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(ValueError, match="bad.csv"):
        read_delimited_by_name(spark, PERSON_FEED, str(tmp_path))


def test_accumulation_does_not_rewrite_earlier_batches(spark):
    accumulation = Accumulation(spark.range(2))
    assert_rows_equal(accumulation.rows, [(0,), (1,)])
    with scratch_scope():
        second_batch_df = accumulation.add(spark.range(2, 4))
    assert_rows_equal(accumulation.add(spark.range(0)), [])
    assert_rows_equal(accumulation.add(spark.range(3, 5)), [(3,), (4,)])
    assert_rows_equal(accumulation.rows, zip([0, 1, 2, 3, 3, 4]))
    assert set(second_batch_df.inputFiles()) < set(accumulation.rows.inputFiles())
