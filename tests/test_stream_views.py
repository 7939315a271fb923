"""Test that streaming view results are independent of batch boundaries, restarts and replays."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from orderflow import schemas
from orderflow.jobs.archiving import purge_flagged
from orderflow.jobs.dashboard import StoreDashboard
from orderflow.jobs.maintenance import run_maintenance_cycle
from orderflow.sources.store import Store
from orderflow.sources.table import Table
from orderflow.sources.topics import FolderTopic
from orderflow.streaming.catalogue import VIEWS
from orderflow.streaming.panels import AllPanels, KpiTotals, ShopTotals, TopProducts
from orderflow.streaming.products import HotProducts
from orderflow.streaming.refresh import start_dashboard_refresh
from orderflow.streaming.runner import (
    AVAILABLE_NOW,
    run_until_done,
    stopped_when_caught_up,
)
from orderflow.streaming.sessions import UserSessions
from orderflow.streaming.windows import ClosedHours
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    publish_messages,
    assert_matches_sql,
    crash_after,
    make_df,
    line,
    make_message,
    make_order,
    settings,
    started_together,
    values,
)

# HotProducts is approximate and ShopTotals depends on stored tables, so both are tested separately.
EXACT_VIEWS = {
    name: name for name in VIEWS if name not in (HotProducts.name, ShopTotals.name)
}
EXACT_VIEWS[ClosedHours.name] = "stream_close_hourly_totals"
MAY_1 = datetime(2025, 5, 1)


@pytest.fixture(scope="module", autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def drain(view, topic):
    run_until_done(view.start(topic, AVAILABLE_NOW))


def at(minutes):
    return MAY_1 + timedelta(minutes=minutes)


def make_timed_message(offset, event_minutes, arrival_minutes=0):
    return make_message(
        offset, make_order("", at(event_minutes).isoformat(), 1.0), at(arrival_minutes)
    )


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("views")
    messages = sorted(
        generate_edge_case_tables()["order_messages"], key=lambda row: row["msg_time"]
    )

    def check_recovery(name):
        def create_view():
            return VIEWS[name](Store(spark, str(root / name)), awkward_dir)

        topic = FolderTopic(spark, str(root / f"{name}-topic"))
        incoming_messages = list(messages)
        if name != ClosedHours.name:
            random.Random(3).shuffle(incoming_messages)
        publish_messages(topic, *incoming_messages[:70])
        drain(create_view(), topic)
        publish_messages(topic, *incoming_messages[70:170])
        failing_view = create_view()
        with crash_after(pytest.MonkeyPatch(), failing_view, "write"):
            drain(failing_view, topic)
        drain(create_view(), topic)
        publish_messages(topic, *incoming_messages[170:])
        drain(create_view(), topic)
        assert_matches_sql(create_view().read(), EXACT_VIEWS[name], awkward_dir)

    with started_together(request, "name", check_recovery) as outcomes:
        yield outcomes


def test_running_view_picks_up_new_messages_and_dimension_updates(spark, store, topic):
    def set_product_name(name):
        products_df = make_df(
            spark, [{"product_id": 1, "name": name}], schemas.DIMENSIONS["products"]
        )
        store.table("products").replace(products_df)

    view = TopProducts(store)
    with stopped_when_caught_up(
        view.start(topic, {"processingTime": "0.1 seconds"})
    ) as query:
        for offset, name in enumerate(["Lamp", "Desk lamp"]):
            set_product_name(name)
            publish_messages(
                topic, make_message(offset, make_order("", lines=[line(1, 2)]))
            )
            query.processAllAvailable()
            assert values(view.read()) == [(name, 2 * (offset + 1), 1)]


def test_archiving_does_not_double_count_streamed_orders(store, topic):
    view = KpiTotals(store)
    for offset in range(2):
        publish_messages(topic, make_timed_message(offset, 0))
        drain(view, topic)
        run_maintenance_cycle(topic, store, date(2025, 5, 9), restart=None)
    assert values(view.read(), "total_orders") == [2]


def test_stored_dashboard_refreshes_only_when_data_changes(spark, store):
    versions = []
    for orders in ([], [make_order("a")], [], [make_order("b")]):
        if orders:
            store.live.append(make_df(spark, orders))
        run_until_done(start_dashboard_refresh(store, AVAILABLE_NOW))
        versions.append(store.panels.version().number)
    assert versions == [1, 2, 2, 3]
    assert values(store.panels.read().filter("label = 'total_orders'"), "amount") == [2]


def test_refresh_reads_incrementally_and_reflects_purges(spark, store):
    def refresh_total_orders():
        StoreDashboard(store).refresh()
        return values(store.panels.read().filter("label = 'total_orders'"), "amount")

    store.live.append(make_df(spark, [make_order("a"), make_order("b", archived=True)]))
    assert refresh_total_orders() == [2]
    purge_flagged(store.live)
    assert refresh_total_orders() == [1]
    # Corrupt the already aggregated files so that any attempt to reread them fails.
    for file in Path(store.live.path).glob("*/*.parquet"):
        file.write_bytes(b"spoilt")
    store.live.append(make_df(spark, [make_order("c")]))
    assert refresh_total_orders() == [2]


@pytest.mark.parametrize(("kind", "own_keys"), [(TopProducts, 1), (AllPanels, 4)])
def test_single_message_batch_emits_only_updated_keys(
    store, topic, monkeypatch, kind, own_keys
):
    view, batch_sizes = kind(store), []
    monkeypatch.setattr(
        view, "write", lambda batch_df, _marker: batch_sizes.append(batch_df.count())
    )
    for offset, product_ids in enumerate([range(50), [7]]):
        publish_messages(
            topic, make_message(offset, make_order("", lines=map(line, product_ids)))
        )
        drain(view, topic)
    assert batch_sizes == [49 + own_keys, own_keys]


def test_view_started_at_latest_does_not_double_count_archived_backlog(store, topic):
    publish_messages(topic, make_timed_message(0, 0))
    run_maintenance_cycle(topic, store, date(2025, 5, 9), restart=None)
    view = KpiTotals(store)
    run_until_done(view.start(topic, AVAILABLE_NOW, "latest"))
    publish_messages(topic, make_timed_message(1, 0))
    drain(view, topic)
    assert values(view.read(), "total_orders") == [2]


def test_late_order_does_not_widen_session_lookup_for_other_users(spark, store):
    view = UserSessions(store)
    sessions = [
        {"user_id": user_id, "first_time": at(0), "last_time": at(0)}
        for user_id in (1, 2)
    ]
    view.table.upsert(make_df(spark, sessions, view.schema))
    batch_df = spark.createDataFrame(
        [(1, at(5)), (2, at(900))], "user_id long, order_time timestamp_ntz"
    )
    assert values(view.sessions_in_reach(batch_df, at(5)), "user_id") == [1]


def test_closed_hours_are_independent_of_batch_boundaries(spark, tmp_path):
    def run_closed_hours(name, options):
        topic = FolderTopic(spark, str(tmp_path / f"{name}-topic"), options=options)
        for partition in range(3):
            minutes = range(partition, 600, 20)
            publish_messages(
                topic,
                *(make_timed_message(m, m - 200 * (m % 7 == 0), m) for m in minutes),
            )
        view = ClosedHours(Store(spark, str(tmp_path / name)))
        with crash_after(pytest.MonkeyPatch(), view, "write"):
            drain(view, topic)
        view = ClosedHours(view.store)
        drain(view, topic)
        return values(view.read()), values(view.late_messages.read())

    hourly_totals, late_messages = run_closed_hours("whole", None)
    assert len(hourly_totals) == 7 and len(late_messages) == 5 + 5 + 4
    assert run_closed_hours("file-by-file", {"maxFilesPerTrigger": "1"}) == (
        hourly_totals,
        late_messages,
    )


def test_skipped_backlog_does_not_keep_windows_open(store, topic):
    view = ClosedHours(store)
    publish_messages(topic, make_timed_message(0, 1, 2))
    run_until_done(view.start(topic, AVAILABLE_NOW, "latest"))
    publish_messages(
        topic, make_timed_message(1, 10, 11), make_timed_message(2, 200, 200)
    )
    drain(view, topic)
    assert values(view.read()) == [(at(0), 1, 1.0)]


def test_late_order_merges_two_sessions(store, topic):
    view = UserSessions(store)
    publish_messages(
        topic,
        make_timed_message(0, 0),
        make_timed_message(1, 60),
        make_timed_message(2, 90.001),
    )
    drain(view, topic)
    assert values(view.read(), "order_count") == [1, 1, 1]
    publish_messages(topic, make_timed_message(3, 30))
    drain(view, topic)
    expected_sessions = [(at(0), at(60), 3), (at(90.001), at(90.001), 1)]
    assert (
        values(view.read(), "first_time", "last_time", "order_count")
        == expected_sessions
    )


@pytest.mark.parametrize("writes_done", [1, 2])
def test_closed_window_is_emitted_exactly_once_and_never_updated(
    store, topic, monkeypatch, writes_done
):
    view, next_week = ClosedHours(store), 7 * 24 * 60
    publish_messages(
        topic,
        make_timed_message(0, 10, 11),
        make_timed_message(1, next_week, 12),
        make_timed_message(2, 20, 179.999),
    )
    drain(view, topic)
    assert values(view.read()) == []

    publish_messages(
        topic, make_timed_message(3, 30, 180), make_timed_message(4, 70, 180)
    )
    with crash_after(monkeypatch, Table, "append", writes_done):
        drain(view, topic)
    drain(view, topic)
    publish_messages(topic, make_timed_message(5, 40, 41))
    drain(view, topic)
    assert values(view.read()) == [(at(0), 2, 2.0)]
    assert values(view.late_messages.read(), "msg_offset") == [3, 5]


def test_malformed_messages_advance_watermark_but_only_on_time_orders_count(
    store, topic
):
    view = ClosedHours(store)
    null_amount_order = make_order("", at(70).isoformat(), None)
    null_time_message = make_message(2, make_order("", at(15).isoformat()), None)
    publish_messages(
        topic,
        make_timed_message(0, 10, 11),
        make_timed_message(0, 10, 11),
        make_message(1, null_amount_order, at(71)),
        null_time_message,
    )
    publish_messages(topic)
    drain(view, topic)
    assert values(view.read()) == []

    # The malformed payload is synthetic test data.
    publish_messages(
        topic, make_message(3, None, at(100)), make_message(4, b"{broken", at(180))
    )
    drain(view, topic)
    assert values(view.read()) == [(at(0), 2, 2.0)]

    publish_messages(
        topic, make_timed_message(5, 20, 240), make_timed_message(5, 20, 240)
    )
    drain(view, topic)
    assert values(view.read()) == [(at(0), 2, 2.0), (at(60), 1, 0.0)]
    assert values(view.late_messages.read(), "msg_offset") == [5, 5]
    assert values(view.open_hours.read()) == [(None, None, None, at(240), at(240))]
    assert view.sources.read().count() == 3


def test_hot_products_are_detected_when_cardinality_exceeds_sketch_capacity(
    store, topic
):
    frequent_counts = {1: 20_000, 2: 600, 3: 290}
    rare_ids = range(100, 100 + 60_000 - sum(frequent_counts.values()))
    product_ids = [*Counter(frequent_counts).elements(), *rare_ids]
    assert len(rare_ids) > 4 * HotProducts.tracked_products
    random.Random(5).shuffle(product_ids)
    baskets = [
        product_ids[n : n + 100] + [None] for n in range(0, len(product_ids), 100)
    ]
    messages = [
        make_message(n, make_order("", lines=map(line, ids)))
        for n, ids in enumerate(baskets)
    ]

    view = HotProducts(store)
    for batch in (messages[:200], messages[200:400], messages[400:]):
        publish_messages(topic, *batch)
        drain(view, topic)
    actual = values(view.read())
    assert [(product_id, total_lines) for product_id, _, total_lines in actual] == [
        (1, 60_000),
        (2, 60_000),
    ]
    assert all(
        abs(estimate - frequent_counts[product_id]) <= 60
        for product_id, estimate, _ in actual
    )
