"""Tests for archiving, purge, restore, compaction and daily totals, including crash recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from orderflow.jobs import archiving, compaction, repairs
from orderflow.jobs.archiving import (
    SIZE_LIMIT_MB,
    ArchivePolicy,
    ArchiveRun,
    run_archive,
)
from orderflow.jobs.daily_totals import DailyTotals, Ledger
from orderflow.plans import archive as archive_plans
from orderflow.plans.dashboard import kpi_totals_without_flagged
from orderflow.sources.archive import Archive
from orderflow.sources.store import load_table
from orderflow.sources.table import Table
from tests.support import (
    SimulatedCrash,
    crash_after,
    make_df,
    make_order,
    make_orders_df,
    values,
)

TODAY = date(2025, 4, 30)
APRIL_1 = date(2025, 4, 1)
APRIL_2 = date(2025, 4, 2)
ORDERS = [
    make_order("old", "2025-04-01T12:00:00", 10.0),
    make_order("just-old", "2025-04-28T23:59:59.999999", -4.0, archived=False),
    make_order("old-without-amount", "2025-04-01T00:00:00", None),
    make_order("yesterday", "2025-04-29T00:00:00", 100.0),
    make_order("undated", "2025-02-30T10:00:00", 1000.0),
    {"doc_id": "blank"},
]
OLD_DOC_IDS = ["just-old", "old", "old-without-amount"]
ALL_DOC_IDS = sorted(row["doc_id"] for row in ORDERS)


@pytest.fixture
def shop(spark, store):
    store.live.append(make_df(spark, ORDERS).coalesce(1))
    return store


def get_ids_marked_archived(store):
    return values(store.live.read().filter("archived"), "doc_id")


def get_kpi_totals(store):
    totals_df = kpi_totals_without_flagged(store.spark, store.root).filter(
        "basis = 'combined'"
    )
    return values(totals_df, "total_orders", "total_revenue")[0]


def test_old_orders_are_copied_summarised_and_flagged_once(shop):
    report = run_archive(shop, TODAY)
    assert (report.live_rows, report.archived_rows, report.reason) == (6, 3, "age")
    assert run_archive(shop, TODAY).reason == "none"
    assert (
        values(shop.archive.read(), "doc_id")
        == get_ids_marked_archived(shop)
        == OLD_DOC_IDS
    )
    assert values(shop.live.read(), "doc_id") == ALL_DOC_IDS
    assert values(shop.summaries.read().drop("summary_id")) == [
        (3, 6.0, 3.0, -4.0, 10.0, TODAY)
    ]
    assert get_kpi_totals(shop) == (6, 1106.0)
    assert [archiving.purge_flagged(shop.live) for _ in range(2)] == [3, 0]
    assert get_kpi_totals(shop) == (6, 1106.0)


def test_size_limit_archives_all_orders_only_when_none_are_old(shop):
    assert (
        ArchiveRun(shop, TODAY, ArchivePolicy(size_limit_mb=1e-6)).report.reason
        == "age"
    )
    assert run_archive(shop, TODAY, ArchivePolicy(365, SIZE_LIMIT_MB)).reason == "none"
    assert shop.live.version().number == 1 and shop.summaries.version().number == 0
    assert (
        run_archive(shop, TODAY, ArchivePolicy(365, size_limit_mb=1e-6)).reason
        == "size"
    )
    assert (
        values(shop.archive.read(), "doc_id")
        == get_ids_marked_archived(shop)
        == ALL_DOC_IDS
    )


def test_reported_size_matches_compact_json_size(spark, sample_dir):
    live_df = load_table(spark, sample_dir, "live_orders")
    json_rows = live_df.toJSON().collect()
    size_mb = sum(map(len, json_rows)) / 2**20
    size_only_params = {"run_date": date(1900, 1, 1), "size_limit_mb": size_mb * 0.99}
    report = archive_plans.archive_on_size_limit(
        spark, sample_dir, **size_only_params
    ).first()
    assert report == (len(json_rows), 0, pytest.approx(size_mb), "size", len(json_rows))


def test_live_size_by_cutoff_predicts_rows_remaining_after_purge(spark, shop):
    sizes_df = archive_plans.live_size_by_cutoff(spark, shop.root)
    expected_counts = [
        (None, 2),
        (APRIL_1, 6),
        (date(2025, 4, 28), 4),
        (date(2025, 4, 29), 3),
    ]
    assert values(sizes_df, "order_date", "kept_count") == expected_counts
    report = run_archive(
        shop, TODAY, ArchivePolicy(size_limit_mb=SIZE_LIMIT_MB, purge=True)
    )
    assert report.size_mb == pytest.approx(max(values(sizes_df, "kept_mb")))
    assert shop.live.read().count() == 3


def test_failed_archive_write_publishes_no_summary(shop, monkeypatch):
    def failing_append(_archive, _documents):
        raise SimulatedCrash

    monkeypatch.setattr(Archive, "append", failing_append)
    with pytest.raises(SimulatedCrash):
        run_archive(shop, TODAY)
    assert values(shop.summaries.read()) == [] and get_ids_marked_archived(shop) == []
    assert get_kpi_totals(shop) == (6, 1106.0)


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (ArchiveRun, "copy_to_archive"),
        (ArchiveRun, "stage_summary"),
        (ArchiveRun, "stage_live_table"),
        (Table, "switch_to"),
    ],
)
def test_next_day_run_recovers_from_interrupted_run(shop, monkeypatch, owner, step):
    policy = ArchivePolicy(purge=True)
    with crash_after(monkeypatch, owner, step):
        run_archive(shop, TODAY, policy)
    assert values(shop.live.read(), "doc_id") == ALL_DOC_IDS
    run_archive(shop, date(2025, 5, 1), policy)
    assert values(shop.archive.read(), "doc_id") == [*OLD_DOC_IDS, "yesterday"]
    assert values(shop.summaries.read(), "total_orders", "total_value") == [(4, 106.0)]
    assert get_kpi_totals(shop) == (6, 1106.0)


def test_reprocessing_flagged_rows_duplicates_summary_except_on_retry(shop):
    policy = ArchivePolicy(skip_flagged=False)
    assert run_archive(shop, TODAY, policy, "9h").archived_rows == 3
    assert run_archive(shop, TODAY, policy, "9h") is None
    assert run_archive(shop, TODAY, policy, "10h").archived_rows == 3
    assert values(shop.summaries.read(), "total_orders") == [3, 3]
    assert values(shop.archive.read(), "doc_id") == OLD_DOC_IDS
    repairs.rebuild_summaries(shop, TODAY)
    assert get_kpi_totals(shop) == (6, 1106.0)


def test_summary_rebuild_counts_each_document_once_and_passes_audit(spark, store):
    live_rows = [
        make_order("lost", amount=1.0, archived=True),
        make_order("unflagged", amount=2.0),
    ]
    store.live.append(make_df(spark, [*live_rows, make_order("new", amount=4.0)]))
    archived_rows = [
        make_order("unflagged", amount=2.0),
        *[make_order("twice", amount=8.0)] * 2,
    ]
    store.archive.append(
        make_df(spark, [row | {"order_date": APRIL_1} for row in archived_rows])
    )
    repairs.rebuild_summaries(store, TODAY)
    assert get_kpi_totals(store) == (4, 15.0)
    audit_df = archive_plans.audit_archive_summaries(spark, store.root)
    assert values(audit_df.filter("basis = 'summaries'"), "excess_orders") == [0]


def test_restore_rewrites_only_affected_directories(spark, store):
    for doc_id in ("untouched", "restored"):
        store.live.append(make_df(spark, [make_order(doc_id)]))
    untouched_path, rewritten_path = store.live.data_paths()
    archive_df = make_df(spark, [make_order("restored", order_date=APRIL_1)])
    archiving.restore_orders(store.live, archive_df, APRIL_1, APRIL_1)
    assert (
        untouched_path in store.live.data_paths()
        and rewritten_path not in store.live.data_paths()
    )
    assert (
        get_ids_marked_archived(store) == ["restored"]
        and store.live.read().count() == 2
    )


def test_late_order_is_archived_and_purged_without_rewriting_older_rows(spark, shop):
    run_archive(shop, TODAY, ArchivePolicy(purge=True))
    (existing_path,) = shop.live.data_paths()
    for row in (make_order("late"), make_order("fresh", "2025-04-30T09:00:00")):
        shop.live.append(make_df(spark, [row]))
    assert (
        run_archive(shop, TODAY).archived_rows
        == archiving.purge_flagged(shop.live)
        == 1
    )
    assert existing_path in shop.live.data_paths()
    expected = [
        (doc_id, False) for doc_id in ("blank", "fresh", "undated", "yesterday")
    ]
    assert values(shop.live.read(), "doc_id", "archived") == expected


def test_interrupted_purge_loses_no_rows(shop, monkeypatch):
    run_archive(shop, TODAY)
    with crash_after(monkeypatch, Table, "stage"):
        archiving.purge_flagged(shop.live)
    assert values(shop.live.read(), "doc_id") == ALL_DOC_IDS


def test_restored_orders_are_intact_and_not_rearchived(shop):
    document_columns = ("doc_id", "order_info", "order_items", "delivery")
    before = values(shop.live.read(), *document_columns)
    run_archive(shop, TODAY, ArchivePolicy(purge=True))
    for action in ("inserted", "updated"):
        actions_df = archiving.restore_orders(
            shop.live, shop.archive.read(), APRIL_1, TODAY
        )
        assert values(actions_df) == [(doc_id, action) for doc_id in OLD_DOC_IDS]
    assert values(shop.live.read(), *document_columns) == before
    assert run_archive(shop, TODAY).reason == "none"


def test_repair_archives_only_rows_missing_from_all_partitions(spark, store):
    store.live.append(
        make_df(
            spark,
            [make_order(doc_id, archived=True) for doc_id in ("lost", "misfiled")],
        )
    )
    store.archive.append(make_df(spark, [make_order("misfiled", order_date=APRIL_2)]))
    assert [repairs.archive_missing_flagged_rows(store) for _ in range(2)] == [1, 0]
    assert values(store.archive.read(), "doc_id") == ["lost", "misfiled"]


@pytest.fixture
def untidy(spark, store):
    """Return an archive that needs compaction.

    The April 1 and null-date partitions contain duplicates, April 2 has two files, and a
    third date is already compact.
    """
    first_batch = [make_order("a", order_date=APRIL_1)] * 3 + [make_order("u")] * 2
    first_batch += [
        make_order("b", order_date=APRIL_2),
        make_order("tidy", order_date=TODAY),
    ]
    for rows in (first_batch, [make_order("c", order_date=APRIL_2)]):
        store.archive.append(make_df(spark, rows))
    return store.archive


def test_compaction_leaves_one_row_per_document_and_one_file_per_date(untidy):
    already_compact_files = untidy.read([TODAY]).inputFiles()
    compaction.compact_archive(untidy)
    files = sorted(untidy.read().inputFiles())
    assert values(untidy.read(), "doc_id") == ["a", "b", "c", "tidy", "u"]
    assert (
        len(files) == 4 and untidy.read([TODAY]).inputFiles() == already_compact_files
    )
    compaction.compact_archive(untidy)
    assert sorted(untidy.read().inputFiles()) == files


def test_compaction_aborts_without_changes_on_data_loss(untidy, monkeypatch):
    before = values(untidy.read(), "doc_id")
    original_write = Archive._write

    def lossy_write(archive, df, path):
        original_write(archive, df.filter(col("doc_id") != "c"), path)

    monkeypatch.setattr(Archive, "_write", lossy_write)
    with pytest.raises(compaction.CompactionError, match="2025-04-02"):
        compaction.compact_archive(untidy)
    assert values(untidy.read(), "doc_id") == before


def test_daily_totals_merge_reads_only_affected_ledger_partitions(spark, store):
    totals = DailyTotals(store)
    totals.merge(make_orders_df(spark, [make_order("a", order_date=APRIL_1)]))
    # Corrupt the earlier date's partition so that any attempt to read it fails.
    (earlier_file,) = Path(store.path("daily_totals_ledger")).rglob("*.parquet")
    earlier_file.write_bytes(b"spoilt")
    totals.merge(make_orders_df(spark, [make_order("b", order_date=APRIL_2)]))
    assert values(totals.read(), "order_date", "added_orders") == [
        (APRIL_1, 0),
        (APRIL_2, 1),
    ]


@pytest.mark.parametrize("last_written", [Ledger, Table])
def test_daily_totals_merge_retry_does_not_double_count(
    store, monkeypatch, last_written
):
    def make_batch(**amounts):
        rows = [
            make_order(doc_id, amount=amount, order_date=APRIL_1)
            for doc_id, amount in amounts.items()
        ]
        return make_orders_df(store.spark, rows)

    totals = DailyTotals(store)
    totals.merge(make_batch(a=1.0, b=None))
    with crash_after(monkeypatch, last_written, "append"):
        totals.merge(make_batch(b=None, late=5.0))
    totals.merge(make_batch(b=None, late=5.0, later=6.0))
    assert values(totals.read().drop("added_orders")) == [
        (APRIL_1, 4, 12.0, 4.0, 1.0, 6.0)
    ]
