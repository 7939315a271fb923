"""Streaming aggregations over order-time windows."""

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, window

from orderflow.functions.amounts import total
from orderflow.functions.nulls import not_null
from orderflow.functions.times import hour_start, time_literal
from orderflow.schemas import DOUBLE, LONG, MESSAGE, TEXT, TIME, struct_type
from orderflow.session import materialize
from orderflow.sources.table import Table
from orderflow.sources.versions import Mark
from orderflow.streaming.view import StreamView


class SlidingRevenue(StreamView):
    """Order count and revenue per 1-hour window, sliding every 15 minutes. Includes late orders."""

    name = "stream_sliding_revenue"
    facts = ("order_time", "total_amount")
    schema = struct_type(
        window_start=TIME, order_count=LONG, revenue=DOUBLE, max_amount=DOUBLE
    )
    key = ("window_start",)
    output_mode = "update"

    def transform(self, orders: DataFrame) -> DataFrame:
        return orders.groupBy(window("order_time", "60 minutes", "15 minutes")).agg(
            count("*").alias("order_count"),
            total("total_amount").alias("revenue"),
            F.max("total_amount").alias("max_amount"),
        )

    def write(self, batch: DataFrame, mark: Mark) -> None:
        self.table.upsert(batch.withColumn("window_start", col("window.start")), mark)


class ClosedHours(StreamView):
    """Append-only hourly totals, written once when each window closes.

    Windows close based on a clock that tracks the latest arrival time seen. The clock never
    advances past an unconsumed message in the topic, so results are independent of micro-batch
    boundaries. An event-time watermark would not work: a single order dated next week would
    close every open window.
    """

    name = "stream_closed_hours"
    facts = ("order_time", "total_amount")
    schema = struct_type(hour_start=TIME, order_count=LONG, revenue=DOUBLE)
    closes_after = timedelta(hours=3)

    @cached_property
    def late_messages(self) -> Table:
        """Messages that arrived after their hourly window closed."""
        path = self.store.path(f"{self.name}_late")
        return Table(self.spark, path, struct_type(MESSAGE, hour_start=TIME))

    @cached_property
    def open_hours(self) -> Table:
        """State table of running totals for open windows, plus a clock row with null hour_start."""
        path = self.store.path(f"{self.name}_open")
        return Table(
            self.spark, path, struct_type(self.schema, clock=TIME, last_arrival=TIME)
        )

    @cached_property
    def sources(self) -> Table:
        """Topic files or partitions that messages have been read from."""
        return Table(
            self.spark,
            self.store.path(f"{self.name}_sources"),
            struct_type(msg_source=TEXT),
        )

    @cached_property
    def _sources_read(self) -> set[str]:
        return {name for (name,) in self.sources.read().collect()}

    def transform(self, orders: DataFrame) -> DataFrame:
        hour = hour_start(col("order_time"))
        return orders.select(
            *MESSAGE.names, "msg_source", "total_amount", hour.alias("hour_start")
        )

    def write(self, batch: DataFrame, mark: Mark) -> None:
        state = self.open_hours.read()
        clock_rows = (
            state.filter(not_null("clock")).select("clock", "last_arrival").collect()
        )
        prev_clock, prev_arrival = clock_rows[0] if clock_rows else (None, None)
        close_time = col("hour_start") + self.closes_after
        is_late = col("msg_time") >= close_time
        if prev_clock:
            # This only affects messages published with a backdated arrival time.
            is_late |= time_literal(prev_clock) >= close_time

        sources, hourly_totals = self._tally(
            batch, is_late, state.filter(not_null("hour_start"))
        )
        arrivals = dict(sources.collect())
        last_arrival = max(
            filter(None, [prev_clock, prev_arrival, *arrivals.values()]), default=None
        )
        if last_arrival is None:
            return
        self._note_sources(sources, set(arrivals))
        horizon = self.topic.horizon(
            self.store.checkpoint(self.name), batch, self._sources_read
        )
        capped_arrival = min(last_arrival, horizon or datetime.max)
        clock = time_literal(max(capped_arrival, prev_clock or datetime.min))

        clock_df = self.spark.range(1, numPartitions=1).select(
            clock.alias("clock"), time_literal(last_arrival).alias("last_arrival")
        )
        new_state = hourly_totals.filter(close_time > clock).unionByName(
            clock_df, allowMissingColumns=True
        )

        # Write state last so a replayed batch starts from the same state and gives the same result.
        self.late_messages.append(batch.filter(is_late), mark)
        self.table.append(hourly_totals.filter(close_time <= clock), mark)
        self.open_hours.replace(new_state, mark)
        for table in (self.late_messages, self.table, self.sources):
            table.combine_small_writes()

    def _tally(
        self, batch: DataFrame, is_late: Column, open_hours: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Compute the latest arrival time per source and updated hourly totals in a single pass."""
        messages = batch.select(
            "msg_source",
            "msg_time",
            when(~is_late, col("hour_start")).alias("hour_start"),
            lit(1).alias("order_count"),
            col("total_amount").alias("revenue"),
        )
        aggregated = materialize(
            open_hours.select(self.schema.names)
            .unionByName(messages, allowMissingColumns=True)
            .groupingSets([["msg_source"], ["hour_start"]], "msg_source", "hour_start")
            .agg(
                F.max("msg_time").alias("msg_time"),
                F.sum("order_count").alias("order_count"),
                total("revenue").alias("revenue"),
            )
        )
        sources = aggregated.filter(not_null("msg_source")).select(
            "msg_source", "msg_time"
        )
        return sources, aggregated.filter(not_null("hour_start")).select(
            self.schema.names
        )

    def _note_sources(self, sources: DataFrame, source_names: set[str]) -> None:
        if not source_names <= self._sources_read:
            self.sources.append(sources)
            self._sources_read.update(source_names)
