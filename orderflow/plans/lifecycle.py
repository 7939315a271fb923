"""End-to-end dry runs of ingestion and archiving."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from orderflow.functions.amounts import total
from orderflow.jobs.archiving import ArchivePolicy
from orderflow.jobs.collection_archiving import SUMMARIES, maintain_collections
from orderflow.jobs.maintenance import run_maintenance_cycle
from orderflow.jobs.onboarding import ORDERS, load_shop
from orderflow.operators.audits import closing_balance
from orderflow.operators.dashboard import headline, live_totals
from orderflow.operators.documents import is_flagged, order_date, order_facts
from orderflow.operators.messages import with_position
from orderflow.operators.panels import PANEL_TABLES
from orderflow.plans.inputs import (
    RUN_DATE,
    STOP_TIME,
    ReplayedTopic,
    create_scratch_store,
)
from orderflow.schemas import DATE, DIMENSIONS, DOUBLE, LONG, struct_type
from orderflow.session import map_concurrently
from orderflow.sources.collection import FileCollection
from orderflow.sources.store import LIVE, load_table, load_tables
from orderflow.sources.table import empty_frame
from orderflow.streaming.panels import ShopTotals
from orderflow.streaming.runner import (
    AVAILABLE_NOW,
    run_until_done,
    stopped_when_caught_up,
)

DAY_BALANCE = struct_type(
    run_date=DATE,
    archived_count=LONG,
    archived_value=DOUBLE,
    live_count=LONG,
    total_orders=LONG,
    total_revenue=DOUBLE,
)
# Fields sent by the producer but missing from the declared schema.
UNDECLARED_FIELDS = {
    "order.coupon": "string",
    "delivery.tracking.code": "string",
    "order_items.event_time": "string",
}


def hourly_maintenance_cycle(
    spark: SparkSession, data_dir: str, *, cycle_time: datetime = STOP_TIME
) -> DataFrame:
    """Ingest, stop, archive and resume, then aggregate live rows by date and ``archived`` flag.

    This is the cycle that runs on a schedule. The stream resumes from its checkpoint and appends
    to the rewritten table, where new rows stay unflagged until the next cycle.
    """
    store = create_scratch_store(spark, data_dir, "live_orders")
    topic = ReplayedTopic(spark, data_dir)
    policy = ArchivePolicy(skip_flagged=False)
    topic.advance_to(cycle_time)
    with stopped_when_caught_up(
        run_maintenance_cycle(topic, store, cycle_time.date(), policy)
    ):
        topic.advance_to_end()
    return (
        store.live.read()
        .groupBy(order_date().alias("order_date"), "archived")
        .agg(
            count("*").alias("doc_count"),
            total("order_info.total_amount").alias("total_value"),
        )
    )


def daily_ingest_archive_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, archive and purge daily, starting from empty tables; return each day's totals.

    Reconciles the full order lifecycle: live rows plus archive summaries must equal the messages
    ingested so far, regardless of how many have been archived.
    """
    store = create_scratch_store(spark, data_dir)
    topic = ReplayedTopic(spark, data_dir)
    policy = ArchivePolicy(purge=True)
    balances = []
    for run_date in topic.advance_by_days():
        run_maintenance_cycle(topic, store, run_date, policy, restart=None)
        balances.append(
            closing_balance(store.live.read(), store.summaries.read(), run_date)
        )
    return reduce(DataFrame.unionByName, balances, empty_frame(spark, DAY_BALANCE))


def load_shop_from_csv(
    spark: SparkSession, data_dir: str, *, run_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Onboard a new shop from its CSV files and return its row counts and KPIs.

    A single job loads dimensions and orders, archives and purges old orders, and populates the
    dashboard. ``total_orders`` is read from the stored panel and equals the imported record count.
    """
    store = create_scratch_store(spark, data_dir)
    orders, dimensions = load_tables(
        spark, data_dir, "order_csv_lines", "dimension_csv_lines"
    )
    dimension_lines = {
        name: dimensions.filter(col("dim_name") == name) for name in DIMENSIONS
    }
    load_shop(store, {ORDERS: orders, **dimension_lines}, run_date)

    def get_kpi(label: str) -> Column:
        return total(
            when((col("panel") == "kpi") & (col("label") == label), col("amount"))
        )

    return _combine_single_row_results(
        store.live.read().agg(count("*").alias("live_count")),
        store.archive.read().agg(count("*").alias("archive_rows")),
        store.panels.read().agg(
            get_kpi("total_orders").cast(LONG).alias("total_orders"),
            get_kpi("total_revenue").alias("total_revenue"),
            get_kpi("avg_order_value").alias("avg_order_value"),
            get_kpi("delivered").cast(LONG).alias("delivered_count"),
            get_kpi("pending").cast(LONG).alias("pending_count"),
        ),
    )


def maintain_document_collection(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    retention_days: int = 1,
) -> DataFrame:
    """Archive and purge orders in a document collection and return the totals at each stage.

    Intended for shops that keep orders in a document database, simulated here with files. Old
    orders are archived regardless of their flag. They are double-counted at the ``archived`` stage
    and counted once at the ``purged`` stage.
    """
    store = create_scratch_store(spark, data_dir)
    database = FileCollection(spark, {"path": store.path("collections/{collection}")})
    stage_metrics = []

    def seed_collection(name: str) -> None:
        database.upsert(name, load_table(spark, data_dir, name))

    def record_metrics(stage: str) -> None:
        orders = order_facts(database.read(LIVE))
        summaries = database.read(SUMMARIES)
        flagged_count = count_if(is_flagged()).alias("flagged_count")
        metrics = _combine_single_row_results(
            orders.agg(count("*").alias("live_count"), flagged_count),
            store.archive.read().agg(count("*").alias("archive_rows")),
            summaries.agg(count("*").alias("summary_rows")),
            headline(live_totals(orders), summaries).drop("avg_order_value"),
        )
        stage_metrics.append(metrics.select(lit(stage).alias("stage"), "*"))

    map_concurrently(spark, seed_collection, (LIVE, *PANEL_TABLES))
    record_metrics("start")
    policy = ArchivePolicy(retention_days, skip_flagged=False)
    maintain_collections(
        database, store.archive, store.panels, run_date, policy, record_metrics
    )
    return reduce(DataFrame.unionByName, stage_metrics)


def start_view_after_archive(
    spark: SparkSession, data_dir: str, *, first_start: datetime = STOP_TIME
) -> DataFrame:
    """Start the streaming KPI view after an archive run and return its totals by basis.

    The topic still holds messages for orders that are already summarised. The view is therefore
    bootstrapped from the ``archived`` and ``stored`` totals and adds only messages ``streamed``
    after startup, so ``combined`` counts each message exactly once.
    """
    store = create_scratch_store(spark, data_dir)
    topic = ReplayedTopic(spark, data_dir)
    topic.advance_to(first_start)
    run_maintenance_cycle(
        topic, store, first_start.date(), ArchivePolicy(purge=True), restart=None
    )
    view = ShopTotals(store)
    run_until_done(view.start(topic, AVAILABLE_NOW, "latest"))
    topic.advance_to_end()
    run_until_done(view.start(topic, AVAILABLE_NOW, "latest"))
    return view.read()


def adopt_new_message_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    change_time: datetime = STOP_TIME,
    second_run: date = date(2025, 5, 8),
) -> DataFrame:
    """Evolve the document schema between two cycles and return each message with the new fields.

    Coupon, tracking code and line item event times are stored from ``change_time`` onwards.
    Ingestion resumes from its checkpoint and no archive files are rewritten, so the new fields are
    null in earlier documents.
    """
    store = create_scratch_store(spark, data_dir)
    topic = ReplayedTopic(spark, data_dir)
    policy = ArchivePolicy(purge=True)
    topic.advance_to(change_time)
    run_maintenance_cycle(topic, store, change_time.date(), policy, restart=None)
    store.add_document_fields(UNDECLARED_FIELDS)
    topic.advance_to_end()
    run_maintenance_cycle(topic, store, second_run, policy, restart=None)

    def select_output(source: str, documents: DataFrame) -> DataFrame:
        event_time_count = array_size(array_compact("order_items.event_time"))
        return with_position(documents, topic.name).select(
            "msg_partition",
            "msg_offset",
            lit(source).alias("held_in"),
            "order_info.total_amount",
            "order_info.coupon",
            col("delivery.tracking.code").alias("tracking_code"),
            coalesce(event_time_count, lit(0)).alias("timed_lines"),
        )

    return select_output("live", store.live.read()).union(
        select_output("archive", store.archive.read())
    )


def _combine_single_row_results(*results: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])
