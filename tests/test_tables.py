"""Test that table writes are atomic, apply exactly once and never lose data files."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from orderflow.jobs.archiving import purge_flagged
from orderflow.jobs.compaction import compact_archive
from orderflow.schemas import LONG, TEXT, struct_type
from orderflow.sources import table as tables
from orderflow.sources.folder import Folder
from orderflow.sources.reclaiming import RECLAIM_SETTING
from orderflow.sources.store import load_table
from orderflow.sources.table import KeyedTable, Table
from tests.support import (
    crash_after,
    make_df,
    make_order,
    settings,
    values,
    write_tables,
)

NOTE_SCHEMA = struct_type(id=LONG, text=TEXT)
MARCH_1 = date(2025, 3, 1)
MARCH_2 = date(2025, 3, 2)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "notes"), NOTE_SCHEMA)


@pytest.fixture
def notes(spark):
    return lambda *ids, text=None: make_df(
        spark, [{"id": n, "text": text} for n in ids], NOTE_SCHEMA
    )


def test_unwritten_table_is_empty(table):
    assert table.read().collect() == []
    assert table.read().schema == NOTE_SCHEMA


def test_replace_accepts_query_on_same_table(table, notes):
    table.append(notes(1, 2, 3))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 1"))
    assert values(table.read(), "id") == [2, 3]
    assert values(snapshot_df, "id") == [1, 2, 3]


def test_uncommitted_write_is_invisible_and_listed_as_obsolete(
    table, notes, monkeypatch
):
    table.append(notes(1))
    with crash_after(monkeypatch, Table, "stage"):
        table.replace(notes(2))
    assert values(table.read(), "id") == [1]
    (uncommitted_path,) = table.obsolete()
    assert values(table.spark.read.parquet(uncommitted_path), "id") == [2]


def test_rewrite_preserves_concurrent_appends(spark, table, notes):
    table.append(notes(1, 2))
    version = table.version()
    Table(spark, table.path, NOTE_SCHEMA).append(notes(3))
    table.replace(table.read(version).filter("id = 1"), of=version)
    assert values(table.read(), "id") == [1, 3]


def test_compaction_merges_small_writes_and_skips_large_ones(
    spark, table, notes, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SMALL_WRITES", 4)
    table.append(spark.range(10, 20_000))
    (large_write_path,) = table.data_paths()
    for n in range(3):
        table.append(notes(n))
    table.combine_small_writes()
    assert table.data_paths()[0] == large_write_path and len(table.data_paths()) == 2
    assert values(table.read(), "id") == [0, 1, 2, *range(10, 20_000)]


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path, notes, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SMALL_WRITES", 3)
    keyed_table = KeyedTable(spark, str(tmp_path), NOTE_SCHEMA, ["id"])
    keyed_table.upsert(spark.range(1, 5_000).withColumn("text", lit("first")))
    keyed_table.upsert(notes(2, 3, 4, text="second"), remove_where=col("id") > 2)
    keyed_table.upsert(notes(4, text="back"))
    keyed_table.upsert(notes(2))
    expected = [(1, "first"), (2, None), (4, "back")]
    assert values(keyed_table.read().filter("id < 5")) == expected
    assert values(keyed_table.read(notes(1, 2, 3, 4).select("id"))) == expected


def test_date_range_read_prunes_partitions(spark, store):
    order_dates = {"a": MARCH_1, "b": MARCH_2, "undated": None}
    store.archive.append(
        make_df(
            spark,
            [make_order(doc_id, order_date=day) for doc_id, day in order_dates.items()],
        )
    )
    range_df = store.archive.read_range(MARCH_2, date(2025, 3, 9))
    assert values(range_df, "doc_id", "order_date") == [("b", MARCH_2)]
    assert {Path(path).parent.name for path in range_df.inputFiles()} == {
        "order_date=2025-03-02"
    }
    assert values(store.archive.read([None]), "doc_id") == ["undated"]


def test_append_splits_only_skewed_partitions_across_tasks(spark, store):
    order_date = (
        when(col("id") % 1000 == 0, MARCH_2).otherwise(MARCH_1).alias("order_date")
    )
    orders_df = spark.range(40_000, numPartitions=8).select(
        md5(F.hex("id")).alias("doc_id"), order_date
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        store.archive.append(orders_df)
    assert len(store.archive.read([MARCH_1]).inputFiles()) == 8
    assert len(store.archive.read([MARCH_2]).inputFiles()) == 1


def test_archive_never_commits_files_from_aborted_append(spark, store):
    orders_df = make_df(spark, [make_order("a", order_date=MARCH_1)])
    task_output_path = f"{store.archive.path}/_temporary/0/task_1_m_000000"
    orders_df.write.partitionBy("order_date").parquet(task_output_path)
    store.archive.append(orders_df)
    assert values(store.archive.read(), "doc_id") == ["a"]


def test_archive_supports_appends_between_rewrites(spark, store):
    def append_order(doc_id, day):
        store.archive.append(make_df(spark, [make_order(doc_id, order_date=day)]))

    def delete_order(doc_id, day):
        store.archive.rewrite([day], lambda df: df.filter(df.doc_id != doc_id), verify)

    def verify(df):
        assert df.count() <= 1

    append_order("a", MARCH_1)
    append_order("b", MARCH_2)
    delete_order("a", MARCH_1)
    append_order("c", MARCH_1)
    append_order("d", MARCH_2)
    delete_order("b", MARCH_2)
    assert values(store.archive.read(), "doc_id", "order_date") == [
        ("c", MARCH_1),
        ("d", MARCH_2),
    ]
    active_files = store.archive.read().inputFiles()
    assert store.obsolete() and not [
        p for p in store.obsolete() if any(p in f for f in active_files)
    ]


def test_unmanaged_paths_are_not_listed_as_obsolete(spark, store):
    store.live.append(make_df(spark, [make_order("a")]))
    for folder in (
        f"{store.live.path}/backup",
        f"{store.archive.path}/order_date=2025-03-01/part",
    ):
        Path(folder).mkdir(parents=True)
    assert store.obsolete() == []


def test_job_reclaims_only_files_it_wrote(spark, table, notes):
    Table(spark, table.path, NOTE_SCHEMA).append(notes(1))
    (preexisting_path,) = table.data_paths()
    with settings(spark, {RECLAIM_SETTING: "3600"}):
        table.replace(notes(2))
        (owned_path,) = table.data_paths()
        table.replace(notes(3))
    assert Path(owned_path).exists()
    with settings(spark, {RECLAIM_SETTING: "0"}):
        table.replace(notes(4))
    assert Path(preexisting_path).exists() and not Path(owned_path).exists()
    assert values(table.read(), "id") == [4]


def test_purge_reduces_table_size_when_reclamation_is_enabled(spark, store):
    with settings(spark, {RECLAIM_SETTING: "0"}):
        store.live.append(
            make_df(spark, [make_order(str(n**5), archived=n > 0) for n in range(2000)])
        )
        size_before = Folder(spark, store.root).size()
        purge_flagged(store.live)
    assert Folder(spark, store.root).size() < size_before


def test_archive_is_plain_parquet_after_compaction_and_cleanup(spark, store):
    store.archive.append(
        make_df(spark, [make_order("a", order_date=MARCH_1)] * 2 + [make_order("b")])
    )
    compact_archive(store.archive)
    assert values(spark.read.parquet(*store.archive.data_paths()), "doc_id") == [
        "a",
        "b",
    ]
    assert store.obsolete(timedelta(hours=1)) == []
    for path in store.obsolete():
        shutil.rmtree(path)
    assert values(spark.read.parquet(store.archive.path), "doc_id") == ["a", "b"]


def test_files_within_retention_period_are_not_obsolete(table, notes):
    for note_id in range(2):
        table.replace(notes(note_id))
    table.stage(notes(2))
    assert table.obsolete(timedelta(hours=1)) == [] and len(table.obsolete()) == 3


def test_modifying_copied_table_leaves_source_unchanged(spark, store, tmp_path):
    data_dir = write_tables(tmp_path, live_orders=[make_order("a"), make_order("b")])
    store.copy_table(data_dir, "live_orders")
    store.live.replace(store.live.read().filter("doc_id = 'a'"))
    assert values(load_table(spark, store.root, "live_orders"), "doc_id") == ["a"]
    assert values(load_table(spark, data_dir, "live_orders"), "doc_id") == ["a", "b"]
    assert all(path.startswith(store.root) for path in store.obsolete())
    with pytest.raises(FileExistsError):
        store.copy_table(data_dir, "live_orders")


def test_load_table_raises_for_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_table(spark, str(tmp_path / "nowhere"), "live_orders")
