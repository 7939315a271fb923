"""End-to-end CLI tests that run commands in the order an operator would."""

import logging
from datetime import date

import pytest

from orderflow.cli import main
from orderflow.jobs.daily_totals import DailyTotals
from orderflow.plans.catalogue import all_plans
from orderflow.sources.store import Store
from orderflow.sources.topics import FolderTopic
from orderflow.streaming.panels import TopProducts
from tests.support import (
    publish_messages,
    line,
    make_message,
    make_order,
    values,
    write_tables,
)


@pytest.fixture
def run(store, capsys):
    """Return a helper that runs a CLI command against a store and returns its stdout."""

    def run_command(command, target=store):
        main([*command.split(), *(["--store", target.root] if target else [])])
        return capsys.readouterr().out.strip()

    return run_command


def test_order_lifecycle_end_to_end(spark, run, store, topic, tmp_path):
    source_args = f"--topic-folder {topic.path}"
    (tmp_path / "products.csv").write_text("1,Lamp,Home,10,4,1\n")
    assert "valid=1" in run(f"load-dimension products {tmp_path}/products.csv")
    publish_messages(topic, make_message(0, make_order("", lines=[line(1, 3)])))
    publish_messages(topic, make_message(1, b'{"order": {"user_id": "2"}}'))
    run(f"ingest {source_args} --drain --keep sound")
    assert run("replay-quarantine") == "1"

    publish_messages(
        topic,
        make_message(2, make_order("", "2025-05-01T08:00:00", 5.0, lines=[line(1, 4)])),
    )
    run(f"cycle {source_args} --run-date 2025-05-01 --run-id first")
    assert run("archive --run-date 2025-05-01 --run-id first") == "Already finished"
    run("daily-totals")
    assert run("purge --rescue") == "1"
    run("compact")
    run("rebuild-summaries")
    run("dashboard")
    run(f"view stream_top_products {source_args} --drain")

    panels = {
        (panel, label): amount for panel, label, amount in store.panels.read().collect()
    }
    assert (panels["kpi", "total_orders"], panels["kpi", "total_revenue"]) == (3, 15)
    assert panels["product", "Lamp"] == 4
    assert values(TopProducts(store).read()) == [("Lamp", 7, 1)]
    totals = values(DailyTotals(store).read(), "order_date", "total_value")
    assert totals == [(date(2025, 4, 1), 10.0), (date(2025, 5, 1), 5.0)]

    run(f"publish 2025-04-01 2025-04-01 --topic-folder {tmp_path}/replay")
    assert FolderTopic(spark, f"{tmp_path}/replay").read().count() == 1
    run("restore 2025-04-01 2025-04-01")
    run(f"query order_history {store.root} --output {tmp_path}/history", target=None)
    assert values(spark.read.parquet(f"{tmp_path}/history"), "held_in") == [
        "both",
        "live",
        "live",
    ]
    run(f"backfill 2025-06-01 {source_args}")
    run(f"export-sales {tmp_path}/sales")
    assert values(spark.read.parquet(f"{tmp_path}/sales"), "revenue") == [30.0, 40.0]
    assert store.path("live_orders") in run("obsolete")


def test_migrates_tables_to_another_store(spark, run, store, tmp_path):
    couriers = [{"courier_id": 1, "name": "Quick, Ltd"}]
    data_dir = write_tables(
        tmp_path, live_orders=[make_order("a", archived=False)], couriers=couriers
    )
    target_store = Store(spark, str(tmp_path / "other"))
    run(f"adopt {data_dir} live_orders couriers")
    run(f"export-orders {tmp_path}/json --format json")
    run(f"export-dimension couriers {tmp_path}/csv")
    run(f"import-orders {tmp_path}/json --format json", target=target_store)
    collection_args = f"--connector json --collection path={tmp_path}/json"
    run(f"import-collection live_orders {collection_args}", target=target_store)
    run(f"load-dimension couriers {tmp_path}/csv", target=target_store)
    for name in ("live_orders", "couriers"):
        assert values(target_store.read(name)) == values(store.read(name))


def test_queries_are_listed_and_accept_parameters(run, awkward_dir):
    assert len(run("queries", target=None).splitlines()) == len(all_plans())
    output = run(f"query top_products {awkward_dir} --set top=2", target=None)
    assert sum(row.startswith("|") for row in output.splitlines()) == 1 + 2
    with pytest.raises(SystemExit, match="no parameter"):
        run(f"query top_products {awkward_dir} --set bottom=2", target=None)


def test_dashboard_warns_on_empty_input(run, store, empty_dir, caplog):
    run(f"adopt {empty_dir} live_orders")
    with caplog.at_level(logging.WARNING):
        run("dashboard")
    assert "neither live orders nor archive summaries" in caplog.text
    assert values(store.panels.read(), "panel", "amount") == [("kpi", 0.0)] * 5
