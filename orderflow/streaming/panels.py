"""Dashboard panels computed directly from the order stream. Every message counts as an order."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orderflow.operators import dashboard
from orderflow.operators.documents import order_facts
from orderflow.operators.panels import (
    PANEL_DIMENSIONS,
    PANEL_AGGREGATE,
    PANEL_AGGREGATE_KEY,
    build_panels,
    aggregate_panel_metrics,
)
from orderflow.schemas import (
    DOUBLE,
    INT,
    LONG,
    PANEL_ROW,
    SUMMARY,
    TEXT,
    TIME,
    struct_type,
)
from orderflow.sources.table import KeyedTable, Table
from orderflow.sources.versions import Mark
from orderflow.streaming.view import FIRST_START_MARK, StreamView


class HeadlineView(StreamView):
    """Base class for views that add a snapshot of the archive totals taken at the first start.

    Later archive runs summarise orders that the stream has already counted. If part of the topic's
    backlog was archived before the first start, start at ``latest`` to avoid double counting.
    """

    @cached_property
    def opening_summaries(self) -> Table:
        """Snapshot of the archive summaries taken at the first start."""
        return Table(self.spark, self.store.path(f"{self.name}_opening"), SUMMARY)

    def prepare(self) -> None:
        self.opening_summaries.append(self.load("archive_summaries"), FIRST_START_MARK)


class AllPanels(HeadlineView):
    """All six dashboard panels from a single stream, so each message is decoded only once."""

    name = "stream_dashboard_panels"
    facts = (
        "order_time",
        "total_amount",
        "payment_type",
        "status",
        "courier_id",
        "line_count",
        "line_product_id",
        "line_quantity",
    )
    schema = PANEL_ROW
    output_mode = "update"

    @cached_property
    def totals(self) -> KeyedTable:
        """Running aggregates. Each batch upserts only the rows that changed."""
        path = self.store.path(f"{self.name}_totals")
        return KeyedTable(self.spark, path, PANEL_AGGREGATE, PANEL_AGGREGATE_KEY.names)

    def transform(self, orders: DataFrame) -> DataFrame:
        return aggregate_panel_metrics(orders)

    def write(self, batch: DataFrame, mark: Mark) -> None:
        self.totals.upsert(batch, mark)
        tables = (self.opening_summaries.read(), *map(self.load, PANEL_DIMENSIONS))
        self.table.replace(build_panels(self.totals.read(), *tables), mark)


class KpiTotals(HeadlineView):
    """KPI totals over the streamed orders and the archive summaries."""

    name = "stream_kpi_totals"
    facts = ("total_amount", "status")
    schema = struct_type(
        total_orders=LONG,
        total_revenue=DOUBLE,
        avg_order_value=DOUBLE,
        delivered_count=LONG,
        pending_count=LONG,
    )
    output_mode = "complete"

    def transform(self, orders: DataFrame) -> DataFrame:
        return dashboard.live_totals(orders)

    def write(self, batch: DataFrame, mark: Mark) -> None:
        self.table.replace(
            dashboard.headline(batch, self.opening_summaries.read()), mark
        )


class ShopTotals(StreamView):
    """KPI totals for a shop with existing data: its stored tables plus subsequent messages.

    The first start snapshots the ``archived`` and ``stored`` totals and reads the topic from
    ``latest``, so the ingest should be caught up and no archive run in progress at that point.
    This baseline stays fixed, so later archive runs cause no double counting.
    """

    name = "stream_shop_totals"
    facts = ("total_amount", "status")
    schema = struct_type(
        basis=TEXT,
        total_orders=LONG,
        total_revenue=DOUBLE,
        delivered_count=LONG,
        pending_count=LONG,
    )
    output_mode = "complete"
    default_start = "latest"

    @cached_property
    def opening(self) -> Table:
        """Baseline totals captured at the first start."""
        return Table(self.spark, self.store.path(f"{self.name}_opening"), self.schema)

    def prepare(self) -> None:
        live = order_facts(self.load("live_orders"))
        summaries = self.load("archive_summaries")
        self.opening.append(dashboard.opening_totals(live, summaries), FIRST_START_MARK)
        self.write(self.transform(live.limit(0)), FIRST_START_MARK)

    def transform(self, orders: DataFrame) -> DataFrame:
        return dashboard.live_totals(orders).withColumn("basis", lit("streamed"))

    def write(self, batch: DataFrame, mark: Mark) -> None:
        self.table.replace(
            dashboard.with_combined_totals(self.opening.read().unionByName(batch)), mark
        )


class PaymentBreakdown(StreamView):
    """Order count and share per payment type."""

    name = "stream_payment_breakdown"
    facts = ("payment_type",)
    schema = struct_type(payment_type=TEXT, order_count=LONG, share=DOUBLE)
    output_mode = "complete"

    def transform(self, orders: DataFrame) -> DataFrame:
        return dashboard.count_orders_by(orders, "payment_type")

    def write(self, batch: DataFrame, mark: Mark) -> None:
        self.table.replace(dashboard.payment_shares(batch), mark)


class TopProducts(StreamView):
    """Best-selling product names. State is keyed by product ID, so renames apply immediately."""

    name = "stream_top_products"
    facts = ("line_product_id", "line_quantity")
    schema = struct_type(name=TEXT, units=LONG, rank_no=INT)
    output_mode = "update"

    @cached_property
    def totals(self) -> KeyedTable:
        """Running unit totals per product. Each batch upserts only the rows that changed."""
        path = self.store.path(f"{self.name}_totals")
        return KeyedTable(
            self.spark, path, struct_type(product_id=LONG, units=LONG), ["product_id"]
        )

    def transform(self, orders: DataFrame) -> DataFrame:
        return dashboard.units_by_product(orders)

    def write(self, batch: DataFrame, mark: Mark) -> None:
        self.totals.upsert(batch, mark)
        top_products = dashboard.rank_product_names(
            self.totals.read(), self.load("products")
        )
        self.table.replace(top_products, mark)


class DeliveryTimeline(StreamView):
    """Order count per hour and status. There is no watermark, so late orders update past hours."""

    name = "stream_delivery_timeline"
    facts = ("order_time", "status")
    schema = struct_type(hour_start=TIME, status=TEXT, order_count=LONG)
    key = ("hour_start", "status")
    output_mode = "update"

    def transform(self, orders: DataFrame) -> DataFrame:
        return dashboard.delivery_timeline(orders)

    def write(self, batch: DataFrame, mark: Mark) -> None:
        self.table.upsert(batch, mark)


class OrdersByCourier(StreamView):
    """Order count per courier in the couriers table."""

    name = "stream_orders_by_courier"
    facts = ("courier_id",)
    schema = struct_type(courier_id=LONG, name=TEXT, order_count=LONG)
    output_mode = "complete"

    def transform(self, orders: DataFrame) -> DataFrame:
        return dashboard.count_orders_by(orders, "courier_id")

    def write(self, batch: DataFrame, mark: Mark) -> None:
        self.table.replace(
            dashboard.join_courier_details(batch, self.load("couriers")), mark
        )


class OrdersByWarehouse(StreamView):
    """Line and order counts per warehouse location.

    No order spans two batches, so each batch's distinct counts can be added to the stored totals.
    """

    name = "stream_orders_by_warehouse"
    facts = ("line_product_id",)
    schema = struct_type(location=TEXT, line_count=LONG, order_count=LONG)

    def transform(self, orders: DataFrame) -> DataFrame:
        return orders.select("doc_id", "line_product_id")

    def write(self, batch: DataFrame, mark: Mark) -> None:
        deltas = dashboard.orders_by_warehouse(
            batch, self.load("products"), self.load("warehouses")
        )
        sums = [F.sum(name).alias(name) for name in ("line_count", "order_count")]
        self.table.replace(
            deltas.unionByName(self.read()).groupBy("location").agg(*sums), mark
        )
