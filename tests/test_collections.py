"""Test document database jobs using file-backed collections."""

import sys
from datetime import date
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from orderflow.cli import main
from orderflow.jobs.archiving import ArchivePolicy
from orderflow.jobs.collection_archiving import archive_collection
from orderflow.jobs.dashboard import refresh_dashboard
from orderflow.sources.archive import Archive
from orderflow.sources.collection import DocumentCollection, FileCollection
from orderflow.streaming.ingest import start_ingest
from orderflow.streaming.runner import AVAILABLE_NOW, run_until_done
from tests.support import (
    SimulatedCrash,
    publish_messages,
    crash_after,
    make_df,
    make_message,
    make_order,
    values,
)

TODAY = date(2025, 4, 30)


@pytest.fixture
def database(spark, tmp_path):
    return FileCollection(spark, {"path": str(tmp_path / "{collection}")})


def test_collection_ingest_uses_wire_format_field_names(
    spark, topic, store, tmp_path, monkeypatch
):
    path = str(tmp_path / "orders")
    collection = DocumentCollection(
        spark, {"path": str(tmp_path / "{collection}")}, "json"
    )
    with pytest.raises(ValueError, match="can't replace"):
        start_ingest(topic, collection, store.checkpoint("ingest"), AVAILABLE_NOW)

    monkeypatch.setattr(collection, "require_upserts", lambda: None)
    publish_messages(topic, make_message(4, make_order("", amount=4.0)))
    run_until_done(
        start_ingest(topic, collection, store.checkpoint("ingest"), AVAILABLE_NOW)
    )
    assert values(spark.read.json(path), "_id", "order.total_amount") == [
        ("orders-0-4", 4.0)
    ]
    assert values(collection.read(), "doc_id", "order_info.total_amount") == [
        ("orders-0-4", 4.0)
    ]


@pytest.mark.parametrize("broken_write", ["counted_in", "total_orders", "archived"])
def test_archive_retry_recovers_from_partial_write(
    spark, database, store, monkeypatch, broken_write
):
    orders = [
        make_order("a", amount=1.0),
        make_order("b", amount=2.0),
        make_order("new", "2025-04-30T09:00:00"),
    ]
    database.append(make_df(spark, orders))

    def upsert_with_partial_failure(name, df):
        should_fail = broken_write in df.columns
        first_row_df = df.orderBy(df.columns[0]).limit(1)
        FileCollection.upsert(database, name, first_row_df if should_fail else df)
        if should_fail:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(database, "upsert", upsert_with_partial_failure)
        archive_collection(database, store.archive, TODAY)
    assert archive_collection(database, store.archive, TODAY).reason == "age"
    assert archive_collection(database, store.archive, TODAY).reason == "none"
    assert values(store.archive.read(), "doc_id") == ["a", "b"]
    flags = dict(values(database.read(), "doc_id", "archived"))
    assert flags == {"a": True, "b": True, "new": False}
    totals_df = database.read("archive_summaries").agg(
        F.sum("total_orders"), F.sum("total_value")
    )
    assert values(totals_df) == [(2, 3.0)]


def test_archive_collection_rejects_purge_policy(database, store):
    with pytest.raises(ValueError, match="purge"):
        archive_collection(database, store.archive, TODAY, ArchivePolicy(purge=True))


def test_dashboard_reads_from_database(spark, database, store):
    database.append(
        make_df(spark, [make_order("a", amount=1.0), make_order("b", amount=2.0)])
    )
    refresh_dashboard(database.read, store.panels)
    assert values(store.panels.read().filter("label = 'total_revenue'"), "amount") == [
        3.0
    ]


def test_summaries_and_flags_are_not_written_before_archive(
    spark, database, store, monkeypatch
):
    database.append(make_df(spark, [make_order("a")]))
    with crash_after(monkeypatch, Archive, "read"):
        archive_collection(database, store.archive, TODAY)
    assert database.read("archive_summaries").isEmpty()
    assert values(database.read(), "archived") == [None]


def test_orders_ingested_into_collection_are_archived_and_purged(
    database, store, topic, tmp_path, capsys
):
    target_args = f"--store {store.root} --connector files --collection path={tmp_path}/{{collection}}"
    publish_messages(
        topic,
        make_message(0, make_order("", amount=1.0)),
        make_message(1, make_order("", "2025-04-29T00:00:00")),
    )
    main(f"ingest --topic-folder {topic.path} --drain {target_args}".split())
    main(f"maintain-database --run-date {TODAY} {target_args}".split())
    assert "deleted=1" in capsys.readouterr().out
    remaining = values(database.read(), "doc_id", "order_date", "archived")
    assert remaining == [("orders-0-1", date(2025, 4, 29), False)]
    assert values(store.archive.read(), "doc_id") == ["orders-0-0"]
    assert values(store.panels.read().filter("label = 'total_revenue'"), "amount") == [
        11.0
    ]


def test_delete_flagged_filters_on_archived_true(spark, monkeypatch):
    mock_pymongo = MagicMock()
    monkeypatch.setitem(sys.modules, "pymongo", mock_pymongo)
    mock_orders = MagicMock(**{"delete_many.return_value.deleted_count": 2})
    mock_pymongo.MongoClient.return_value.__enter__.return_value = {
        "shop": {"orders": mock_orders}
    }
    # Dummy connection URI for this test.
    options = {"connection.uri": "mongodb://db.invalid", "database": "shop"}
    assert (
        DocumentCollection(
            spark, options | {"collection": "{collection}"}
        ).delete_flagged()
        == 2
    )
    mock_orders.delete_many.assert_called_once_with({"archived": True})
