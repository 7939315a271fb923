"""Test that cleanup, archive compaction and user erasure cause no unintended data loss."""

from datetime import date, timedelta
from pathlib import Path

import duckdb
import pytest

from orderflow.jobs.archiving import purge_flagged
from orderflow.jobs.compaction import compact_archive
from orderflow.jobs.erasure import ErasureReport, erase_dormant_users
from orderflow.plans.retention import reclaim_purged_space
from orderflow.schemas import DIMENSIONS
from orderflow.sources.archive import Archive
from orderflow.sources.folder import Folder
from orderflow.sources.store import Store
from orderflow.sources.table import Table
from orderflow.streaming.ingest import start_ingest
from orderflow.streaming.runner import (
    AVAILABLE_NOW,
    run_until_done,
    stopped_when_caught_up,
)
from tests.support import (
    publish_messages,
    crash_after,
    make_df,
    make_message,
    make_order,
    values,
    write_tables,
)

ZERO_RETENTION = timedelta(0)
CUTOFF = date(2025, 3, 1)
FEBRUARY_1 = date(2025, 2, 1)


def read_ids_from_raw_files(path):
    """Read document IDs from all Parquet files under ``path``, bypassing table metadata."""
    rows = duckdb.sql(
        f"SELECT doc_id FROM '{path}/**/*.parquet' ORDER BY doc_id"
    ).fetchall()
    return [doc_id for (doc_id,) in rows]


def test_final_cleanup_physically_deletes_purged_orders(spark, tmp_path):
    live_rows = [make_order("purged", archived=True), make_order("kept", amount=2.0)]
    data_dir = write_tables(
        tmp_path, live_orders=live_rows, order_messages=[make_message(0, None)]
    )
    first, second = (
        reclaim_purged_space(spark, data_dir).orderBy("cleanup_no").collect()
    )
    assert first[:4] == (1, 2, 2.0, 4) and first.bytes_after == first.bytes_before
    assert second[:4] == (2, 2, 2.0, 2) and second.bytes_after < second.bytes_before


def test_cleanup_reports_freed_bytes(spark, store):
    store.live.append(make_df(spark, [make_order("a", archived=True), make_order("b")]))
    purge_flagged(store.live)
    folder = Folder(spark, store.live.path)
    size_before = folder.size()
    assert store.live.reclaim(timedelta(hours=1)).freed_bytes == 0
    assert (
        store.live.reclaim(ZERO_RETENTION).freed_bytes
        == size_before - folder.size()
        > 0
    )
    assert read_ids_from_raw_files(store.live.path) == ["b"] and store.obsolete() == []


def test_cleanup_preserves_attached_files_and_files_from_other_runs(
    spark, store, tmp_path
):
    data_dir = write_tables(tmp_path, live_orders=[make_order("attached")])
    previous_store = Store(spark, store.root)
    previous_store.copy_table(data_dir, "live_orders")
    previous_store.live.append(make_df(spark, [make_order("earlier")]))
    existing_files = {path for path in tmp_path.rglob("*") if path.is_file()}
    for doc_id in ("own", "current"):
        store.live.replace(make_df(spark, [make_order(doc_id)]))
    assert store.live.reclaim(ZERO_RETENTION).left == store.obsolete() != []
    assert all(path.exists() for path in existing_files)
    assert read_ids_from_raw_files(store.live.path) == ["current", "earlier"]
    assert values(previous_store.live.read(), "doc_id") == ["current"]


@pytest.mark.parametrize("removals", [1, 3])
def test_interrupted_cleanup_preserves_table_contents(
    spark, store, monkeypatch, removals
):
    for doc_id in "abc":
        store.live.replace(make_df(spark, [make_order(doc_id)]))
    with crash_after(monkeypatch, Folder, "remove", removals):
        store.live.reclaim(ZERO_RETENTION)
    assert values(Store(spark, store.root).live.read(), "doc_id") == ["c"]
    assert store.live.reclaim(ZERO_RETENTION).left == []


def test_cleanup_during_ingest_does_not_drop_or_duplicate_batches(store, topic):
    checkpoint = store.checkpoint("ingest")
    with stopped_when_caught_up(start_ingest(topic, store.live, checkpoint)) as query:
        for offset in range(3):
            publish_messages(topic, make_message(offset, make_order("")))
            while query.isActive and store.live.version().number <= offset:
                store.live.reclaim(ZERO_RETENTION)
    run_until_done(start_ingest(topic, store.live, checkpoint, AVAILABLE_NOW))
    assert values(store.live.read(), "msg_offset") == [0, 1, 2]


@pytest.mark.parametrize("moves", [1, 2, 3, 4])
def test_compaction_interrupted_between_moves_loses_no_documents(
    spark, store, monkeypatch, moves
):
    store.archive.append(
        make_df(spark, [make_order("a", order_date=FEBRUARY_1), make_order("b")] * 2)
    )
    with crash_after(monkeypatch, Folder, "move", moves):
        compact_archive(store.archive)
    assert set(read_ids_from_raw_files(store.archive.path)) == {"a", "b"}
    assert values(store.archive.read(), "doc_id") == list(
        "aabb" if moves == 1 else "ab"
    )
    assert store.obsolete() == []

    store.archive.append(make_df(spark, [make_order("c", order_date=FEBRUARY_1)]))
    assert read_ids_from_raw_files(store.archive.path) == ["a", "b", "c"]
    (obsolete_path,) = store.obsolete()
    assert read_ids_from_raw_files(obsolete_path) == list("aabb")


def test_archive_read_rejects_unexpected_partition_layout(store):
    Path(store.archive.path, "generation=first", "order_date=2025-02-01").mkdir(
        parents=True
    )
    with pytest.raises(ValueError, match="order_date alone"):
        store.archive.read()


@pytest.fixture
def shop(spark, store):
    """Populate a store in which only users 1 and 5 are dormant.

    User 2 ordered at the cutoff, user 3 signed up at the cutoff and user 4 has no signup date.
    """
    signups = {1: FEBRUARY_1, 2: FEBRUARY_1, 3: CUTOFF, 4: None, 5: FEBRUARY_1}
    users = [
        {"user_id": user_id, "signup_date": day} for user_id, day in signups.items()
    ]
    store.table("users").append(make_df(spark, users, DIMENSIONS["users"]))
    store.live.append(
        make_df(
            spark, [make_order("undated", "soon", archived=True), {"doc_id": "blank"}]
        )
    )
    store.live.append(
        make_df(spark, [make_order("unlisted", "2025-01-01T00:00:00", user_id=9)])
    )
    duplicate_order = make_order(
        "repeated", "2025-02-28T23:59:59.999999", order_date=FEBRUARY_1
    )
    null_partition_order = make_order("misfiled", "2025-03-01T00:00:00", user_id=2)
    store.archive.append(
        make_df(spark, [duplicate_order, duplicate_order, null_partition_order])
    )
    return store


def assert_erased(store):
    assert values(store.read("users"), "user_id") == [2, 3, 4]
    fields = "doc_id", "order_info.user_id", "order_info.total_amount"
    expected_live = [
        ("blank", None, None),
        ("undated", None, 10.0),
        ("unlisted", 9, 10.0),
    ]
    assert values(store.live.read(), *fields) == expected_live
    assert values(store.live.read().filter("order_info IS NULL"), "doc_id") == ["blank"]
    expected_archive = [("misfiled", 2, 10.0), *[("repeated", None, 10.0)] * 2]
    assert values(store.archive.read(), *fields) == expected_archive


def test_erasure_rewrites_only_folders_containing_dormant_users(shop, cluster_like):
    live_folder = shop.live.data_paths()[1]
    archive_files = shop.archive.read([None]).inputFiles()
    assert erase_dormant_users(shop, CUTOFF) == ErasureReport(2, 1, 2)
    assert_erased(shop)
    assert live_folder in shop.live.data_paths()
    assert shop.archive.read([None]).inputFiles() == archive_files
    assert erase_dormant_users(shop, CUTOFF) == ErasureReport()


@pytest.mark.parametrize(
    "write", [(Table, "replace"), (Folder, "move"), (Archive, "rewrite")]
)
def test_interrupted_erasure_completes_on_retry(spark, shop, monkeypatch, write):
    with crash_after(monkeypatch, *write):
        erase_dormant_users(shop, CUTOFF)
    assert erase_dormant_users(Store(spark, shop.root), CUTOFF).accounts == 2
    assert_erased(shop)
