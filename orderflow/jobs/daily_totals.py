"""An incrementally maintained table of totals per order date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from orderflow.functions.nulls import not_null
from orderflow.operators.joins import anti_join
from orderflow.schemas import DATE, DOUBLE, LONG, TEXT, struct_type
from orderflow.session import materialize
from orderflow.sources.archive import NULL_DATE_PARTITION
from orderflow.sources.folder import Folder, create_append_writer
from orderflow.sources.store import Store
from orderflow.sources.table import KeyedTable, empty_frame
from orderflow.sources.versions import Mark

MERGE_WRITER = "merge"
LEDGER_SCHEMA = struct_type(
    doc_id=TEXT, order_date=DATE, total_amount=DOUBLE, merge_no=LONG
)
DAILY_TOTALS_SCHEMA = struct_type(
    order_date=DATE,
    order_count=LONG,
    amount_count=LONG,
    total_value=DOUBLE,
    min_value=DOUBLE,
    max_value=DOUBLE,
    added_orders=LONG,
    merge_no=LONG,
)


class Ledger:
    """Tracks counted documents in a Parquet folder partitioned by order date and merge number."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def append(self, orders: DataFrame, merge_no: int) -> None:
        """Record ``orders`` as counted by merge ``merge_no``."""
        entries = orders.withColumn("merge_no", lit(merge_no)).hint(
            "rebalance", "order_date"
        )
        create_append_writer(entries).partitionBy("order_date", "merge_no").parquet(
            self._folder.path
        )

    def of_dates(self, dates: Collection[date | None]) -> DataFrame:
        """Read the entries for ``dates`` without listing files in other partitions."""
        partitions = {
            f"order_date={day or NULL_DATE_PARTITION}" for day in dates
        }.intersection(self._folder.names())
        return self._read(
            [f"{self._folder.path}/{partition}" for partition in sorted(partitions)]
        )

    def of_merge(self, merge_no: int) -> DataFrame:
        """Read the entries for one merge, including those from interrupted attempts."""
        return self._read(self._folder.matching(f"order_date=*/merge_no={merge_no}"))

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self._spark, LEDGER_SCHEMA)
        reader = self._spark.read.schema(LEDGER_SCHEMA).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths)


class DailyTotals:
    """Daily order totals, backed by a ledger of counted documents to prevent double counting."""

    def __init__(self, store: Store):
        self._days = KeyedTable(
            store.spark, store.path("daily_totals"), DAILY_TOTALS_SCHEMA, ["order_date"]
        )
        self._ledger = Ledger(store.spark, store.path("daily_totals_ledger"))

    def merge(self, orders: DataFrame) -> None:
        """Add new orders to the totals, upserting only the affected dates.

        ``orders`` must already be deduplicated. A merge interrupted between its two writes is
        completed by the next one, which reuses its merge number. Each document is looked up only
        in its own date partition, so the cost doesn't grow with the history. Orders without a date
        are recorded in the ledger but excluded from the totals.
        """
        merge_no = self._last_merge_no() + 1
        orders = materialize(orders.select("doc_id", "order_date", "total_amount"))
        dates = [day for (day,) in orders.select("order_date").distinct().collect()]
        self._ledger.append(
            anti_join(orders, self._ledger.of_dates(dates), "doc_id"), merge_no
        )

        merge_entries = self._ledger.of_merge(merge_no)
        amount = col("total_amount")
        increments = merge_entries.filter(not_null("order_date")).select(
            "order_date",
            lit(1).alias("order_count"),
            amount.isNotNull().cast(LONG).alias("amount_count"),
            *[amount.alias(name) for name in ("total_value", "min_value", "max_value")],
            lit(1).alias("added_orders"),
        )
        existing_totals = self._days.read().drop("added_orders", "merge_no")
        sum_columns = ("order_count", "amount_count", "total_value", "added_orders")
        updated_totals = (
            increments.unionByName(existing_totals, allowMissingColumns=True)
            .groupBy("order_date")
            .agg(
                *[F.sum(name).alias(name) for name in sum_columns],
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
                lit(merge_no).alias("merge_no"),
            )
            .filter(col("added_orders") > 0)
        )
        self._days.upsert(updated_totals, Mark(MERGE_WRITER, merge_no))

    def read(self) -> DataFrame:
        """Return the totals per date. ``added_orders`` counts orders added by the latest merge."""
        is_latest_merge = col("merge_no") == self._last_merge_no()
        return self._days.read().select(
            "order_date",
            "order_count",
            "total_value",
            try_divide("total_value", "amount_count").alias("avg_value"),
            "min_value",
            "max_value",
            when(is_latest_merge, col("added_orders"))
            .otherwise(0)
            .alias("added_orders"),
        )

    def _last_merge_no(self) -> int:
        return self._days.version().steps.get(MERGE_WRITER, 0)
