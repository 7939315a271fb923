"""Dry runs of the streaming views, each consuming the entire recorded topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderflow.plans.inputs import (
    STOP_TIME,
    ReplayedTopic,
    open_recorded_topic,
    create_scratch_store,
)
from orderflow.streaming import panels
from orderflow.streaming.products import HotProducts, StockLevels
from orderflow.streaming.runner import AVAILABLE_NOW, run_until_done
from orderflow.streaming.sessions import UserSessions
from orderflow.streaming.view import StreamView
from orderflow.streaming.windows import ClosedHours, SlidingRevenue


def _drain_and_read_view(
    kind: type[StreamView], spark: SparkSession, data_dir: str
) -> DataFrame:
    view = kind(create_scratch_store(spark, data_dir), data_dir)
    run_until_done(view.start(open_recorded_topic(spark, data_dir), AVAILABLE_NOW))
    return view.read()


def stream_dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six panels from the order stream, using the ``dashboard_refresh`` schema.

    A single streaming query feeds every panel, so the topic is read once and the panels always
    reflect the same point in time.
    """
    return _drain_and_read_view(panels.AllPanels, spark, data_dir)


def stream_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs from the streamed orders plus the archive summaries.

    As in the live table, every message counts as an order, including malformed and duplicate ones.
    """
    return _drain_and_read_view(panels.KpiTotals, spark, data_dir)


def stream_payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of streamed orders per payment type.

    The streaming state holds one count per type; shares are recomputed for each micro-batch.
    """
    return _drain_and_read_view(panels.PaymentBreakdown, spark, data_dir)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by units sold in the stream.

    Units are aggregated by product ID and names are looked up for each micro-batch, so catalogue
    changes take effect immediately.
    """
    return _drain_and_read_view(panels.TopProducts, spark, data_dir)


def stream_delivery_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed orders per hour and delivery status, with no limit on late arrivals.

    Hours are based on order time. Each micro-batch writes only the hours it updates.
    """
    return _drain_and_read_view(panels.DeliveryTimeline, spark, data_dir)


def stream_orders_by_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed orders per known courier.

    Unknown couriers are counted but omitted from the output, so their full counts appear once they
    are added to the dimension table.
    """
    return _drain_and_read_view(panels.OrdersByCourier, spark, data_dir)


def stream_orders_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed line items and orders per warehouse location.

    Each line item is attributed to its product's catalogue warehouse as of the order's arrival.
    """
    return _drain_and_read_view(panels.OrdersByWarehouse, spark, data_dir)


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and revenue over one-hour windows that slide every 15 minutes.

    Smoother than hourly totals, which helps detect a drop in sales. Each order is assigned to four
    windows by order time, even if it arrives days late.
    """
    return _drain_and_read_view(SlidingRevenue, spark, data_dir)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's streamed orders into sessions with a 30-minute inactivity gap.

    Open sessions are included. A late order can extend a stored session or merge two sessions.
    """
    return _drain_and_read_view(UserSessions, spark, data_dir)


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining stock per product after applying the streamed orders.

    Only positive quantities reduce stock, and resent messages are deduplicated. Negative stock
    indicates an oversold product.
    """
    return _drain_and_read_view(StockLevels, spark, data_dir)


def approx_stream_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products in at least one percent of streamed line items, using a fixed-size sketch.

    Gives early warning of demand spikes. The error in ``line_estimate`` is at most 0.1 percent of
    ``total_lines``.
    """
    return _drain_and_read_view(HotProducts, spark, data_dir)


def stream_close_hourly_totals(
    spark: SparkSession, data_dir: str, *, stop_time: datetime = STOP_TIME
) -> DataFrame:
    """Return final totals per closed hourly window, restarting while some windows are still open.

    Intended for consumers that can't handle updates. A window closes three hours after it starts;
    orders that arrive after that go to a side table and are never counted.
    """
    view = ClosedHours(create_scratch_store(spark, data_dir))
    topic = ReplayedTopic(spark, data_dir)
    topic.advance_to(stop_time)
    run_until_done(view.start(topic, AVAILABLE_NOW))
    topic.advance_to_end()
    run_until_done(view.start(topic, AVAILABLE_NOW))
    return view.read()
