"""Test shop onboarding, view bootstrapping and schema evolution."""

import json
from datetime import date

import pytest

from orderflow.cli import main
from orderflow.jobs import onboarding
from orderflow.jobs.archiving import ArchivePolicy, ArchiveRun, run_archive
from orderflow.jobs.compaction import compact_archive
from orderflow.jobs.maintenance import run_maintenance_cycle
from orderflow.schemas import DOCUMENT
from orderflow.sources.document_schema import extend_schema
from orderflow.sources.store import LIVE, Store
from orderflow.streaming.panels import ShopTotals
from orderflow.streaming.runner import AVAILABLE_NOW, run_until_done
from tests.support import (
    publish_messages,
    crash_after,
    make_df,
    line,
    make_message,
    make_order,
    values,
)

TODAY = date(2025, 5, 1)
THIS_MORNING = "2025-05-01T08:00:00"
PURGE_POLICY = ArchivePolicy(purge=True)
# Synthetic input files, with one intentionally malformed line in the orders CSV.
INPUT_CSV = {
    "orders": [
        "order,order_items,delivery",
        *['"{""order_time"": ""2025-04-01T12:00:00"", ""total_amount"": 3}",,'] * 2,
        '"{""total_amount"": 4}",,"{""status"": ""Pending""}"',
        "broken",
    ],
    "users": ["1,Test User,user@example.invalid,Testtown,30,2025-01-01"],
    "products": ["1,Lamp,Home,10,4,1", "1,Desk lamp,Home,12,4,1"],
    "inventory": ["1,1,5,"],
    "couriers": ["1,Quick,North,4.5"],
    "warehouses": ["1,Testtown,100,7"],
}


@pytest.mark.parametrize(
    "step",
    [(ArchiveRun, "copy_to_archive"), (onboarding, "run_archive")],
    ids=lambda step: step[1],
)
def test_initial_load_retry_does_not_double_count(store, tmp_path, monkeypatch, step):
    for table_name, lines in INPUT_CSV.items():
        (tmp_path / f"{table_name}.csv").write_text("\n".join(lines))
    command = [
        "load-shop",
        str(tmp_path),
        "--store",
        store.root,
        "--run-date",
        str(TODAY),
    ]
    with crash_after(monkeypatch, *step):
        main(command)
    main(command)
    assert (store.live.read().count(), store.archive.read().count()) == (1, 2)
    assert values(store.summaries.read(), "total_orders", "total_value") == [(2, 6.0)]
    kpis = dict(values(store.panels.read().filter("panel = 'kpi'"), "label", "amount"))
    assert (kpis["total_orders"], kpis["total_revenue"], kpis["pending"]) == (3, 10, 1)
    assert values(store.read("products"), "name") == ["Desk lamp"]
    assert values(store.rejected_lines(LIVE).read(), "line_text") == ["broken"]


def test_bootstrapped_view_counts_each_order_once_across_restarts_and_archive_runs(
    store, topic
):
    def refresh_totals(start=None):
        view = ShopTotals(store)
        run_until_done(view.start(topic, AVAILABLE_NOW, start))
        return {
            row.basis: (row.total_orders, row.total_revenue)
            for row in view.read().collect()
        }

    publish_messages(
        topic,
        make_message(0, make_order("", amount=1.0)),
        make_message(1, make_order("", THIS_MORNING, 2.0)),
    )
    run_maintenance_cycle(topic, store, TODAY, restart=None)
    baseline = {"archived": (1, 1.0), "stored": (1, 2.0)}
    assert refresh_totals() == baseline | {"streamed": (0, 0.0), "combined": (2, 3.0)}

    publish_messages(
        topic, make_message(2, make_order("", amount=4.0)), make_message(3, None)
    )
    run_maintenance_cycle(topic, store, date(2025, 6, 1), PURGE_POLICY, restart=None)
    for start in ("latest", "earliest"):
        assert refresh_totals(start) == baseline | {
            "streamed": (2, 4.0),
            "combined": (4, 7.0),
        }


def test_bootstrapped_view_shows_baseline_totals_before_first_message(
    spark, store, topic
):
    store.live.append(make_df(spark, [make_order("a")]))
    view = ShopTotals(store)
    run_until_done(view.start(topic, AVAILABLE_NOW))
    counts = dict(values(view.read(), "basis", "total_orders"))
    assert counts == {"archived": 0, "stored": 1, "streamed": 0, "combined": 1}


def test_added_fields_are_archived_and_preserved_by_later_jobs(spark, store, topic):
    def publish_and_run_cycle(offset, coupon, tracking):
        order_info = {
            "order_time": "2025-04-01T12:00:00",
            "total_amount": 1,
            "coupon": coupon,
        }
        payload = json.dumps({"order": order_info, "delivery": {"tracking": tracking}})
        publish_messages(topic, make_message(offset, payload.encode()))
        run_maintenance_cycle(
            topic, Store(spark, store.root), TODAY, PURGE_POLICY, restart=None
        )

    publish_and_run_cycle(0, "EARLY", {"code": "T0"})
    original_files = set(store.archive.read().inputFiles())
    fields = ["order.coupon=string", "delivery.tracking.code=string"]
    for _ in range(2):
        main(["add-fields", *fields, "--store", store.root])
    publish_and_run_cycle(1, "10", {"code": " T1 "})
    publish_and_run_cycle(2, 10, "no object")

    reopened_store = Store(spark, store.root)
    assert original_files < set(reopened_store.archive.read().inputFiles())
    compact_archive(reopened_store.archive)
    columns = (
        "doc_id",
        "order_info.total_amount",
        "order_info.coupon",
        "delivery.tracking.code",
    )
    assert values(reopened_store.archive.read(), *columns) == [
        ("orders-0-0", 1.0, None, None),
        ("orders-0-1", 1.0, "10", " T1 "),
        ("orders-0-2", 1.0, None, None),
    ]
    assert values(reopened_store.summaries.read(), "total_orders") == [1, 1, 1]


def test_extended_table_accepts_documents_with_old_schema(spark, store):
    store.add_document_fields(
        {"order_items.weight": "double", "order.coupon": "string"}
    )
    store.live.append(
        make_df(spark, [make_order("a", lines=[line(7), None]), {"doc_id": "blank"}])
    )
    run_archive(store, TODAY, PURGE_POLICY)
    line_items = values(
        store.archive.read(), "order_items.product_id", "order_items.weight"
    )
    assert line_items == [([7, None], [None, None])]
    assert values(store.live.read(), "doc_id", "order_info") == [("blank", None)]


@pytest.mark.parametrize(
    "fields",
    [
        {"coupon": "string"},
        {"order.coupon": "map<string,int>"},
        {"order.user_id": "string"},
        {"order.USER_ID": "bigint"},
        {"order.user_id.region": "string"},
    ],
)
def test_extend_schema_rejects_incompatible_fields(fields):
    with pytest.raises(ValueError):
        extend_schema(DOCUMENT, fields)
