"""Stock levels and best sellers from the order stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit

from orderflow.functions.nulls import not_null
from orderflow.operators.documents import order_lines
from orderflow.operators.inventory import demand_lines
from orderflow.operators.messages import message_facts
from orderflow.schemas import LONG, struct_type
from orderflow.sources.versions import Mark
from orderflow.streaming.ingest import filter_first_occurrences, with_send_counts
from orderflow.streaming.runner import with_computed_batch
from orderflow.streaming.view import FIRST_START_MARK, StreamView


class StockLevels(StreamView):
    """Inventory at the first start minus the streamed orders. Messages are deduplicated."""

    name = "stream_stock_levels"
    facts = ("line_product_id", "line_quantity")
    schema = struct_type(product_id=LONG, units_ordered=LONG, stock_left=LONG)
    key = ("product_id",)
    output_mode = "update"

    def prepare(self) -> None:
        initial_stock = self.load("inventory").withColumns(
            {"units_ordered": lit(0), "stock_left": col("stock_quantity")}
        )
        self.table.upsert(initial_stock, FIRST_START_MARK)

    def follow(self, messages: DataFrame) -> DataFrame:
        return with_send_counts(messages)

    def transform(self, orders: DataFrame) -> DataFrame:
        return (
            demand_lines(orders)
            .groupBy("product_id")
            .agg(F.sum("quantity").alias("units"))
        )

    def write(self, batch: DataFrame, mark: Mark) -> None:
        demand = self.transform(
            message_facts(filter_first_occurrences(batch), self.facts)
        )
        with_computed_batch(self._take_from_stock)(demand, mark)

    def _take_from_stock(self, demand: DataFrame, mark: Mark) -> None:
        affected_stock = self.table.read(demand.select("product_id")).join(
            demand, "product_id"
        )
        updated_levels = {
            "units_ordered": col("units_ordered") + col("units"),
            "stock_left": col("stock_left") - col("units"),
        }
        self.table.upsert(affected_stock.withColumns(updated_levels), mark)


class HotProducts(StreamView):
    """Products that account for roughly 1 percent or more of all order lines.

    The state is a single frequent-items sketch, regardless of catalogue size. Its error is within
    0.1 percent of all lines, so the ``min_share`` threshold keeps every product with at least
    1 percent and none with less than 0.5 percent.
    """

    name = "stream_hot_products"
    facts = ("line_product_id",)
    schema = struct_type(product_id=LONG, line_estimate=LONG, total_lines=LONG)
    output_mode = "complete"
    min_share = 0.0075
    tracked_products = 4096

    def transform(self, orders: DataFrame) -> DataFrame:
        sketch_size = self.tracked_products
        lines = order_lines(orders, "product_id").filter(not_null("product_id"))
        return lines.agg(
            expr(f"approx_top_k(product_id, {sketch_size}, {sketch_size})").alias(
                "frequent"
            ),
            count("*").alias("total_lines"),
        )

    def write(self, batch: DataFrame, mark: Mark) -> None:
        frequent_items = inline("frequent").alias("product_id", "line_estimate")
        is_hot = col("line_estimate") >= col("total_lines") * self.min_share
        self.table.replace(
            batch.select(frequent_items, "total_lines").filter(is_hot), mark
        )
