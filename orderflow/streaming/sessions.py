"""Shopping sessions from the order stream."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window

from orderflow.functions.amounts import total
from orderflow.functions.nulls import not_null
from orderflow.functions.times import time_literal
from orderflow.schemas import DOUBLE, LONG, TIME, struct_type
from orderflow.sources.versions import Mark
from orderflow.streaming.view import StreamView


class UserSessions(StreamView):
    """Each user's orders grouped into sessions, split by inactivity longer than ``max_gap``.

    Spark's session windows must either drop late orders or emit all sessions with every batch.
    This view instead merges each batch with only the stored sessions it can affect, so a late
    order can still merge two of them.
    """

    name = "stream_user_sessions"
    facts = ("user_id", "order_time", "total_amount")
    schema = struct_type(
        user_id=LONG, first_time=TIME, last_time=TIME, order_count=LONG, revenue=DOUBLE
    )
    # Keying on the end time lets the filter for recent sessions be pushed down to the Parquet scan.
    key = ("user_id", "last_time")
    max_gap = timedelta(minutes=30)

    def transform(self, orders: DataFrame) -> DataFrame:
        return orders.filter(not_null("user_id", "order_time")).select(*self.facts)

    def write(self, batch: DataFrame, mark: Mark) -> None:
        min_order_time = batch.agg(F.min("order_time")).first()[0]
        if min_order_time is None:
            return
        existing = self.sessions_in_reach(batch, min_order_time)
        intervals = self._spans(batch).withColumn("is_new", lit(True))
        merged = self._merge(
            intervals.unionByName(existing.withColumn("is_new", lit(False)))
        )
        self.table.upsert(merged, mark, remove_where=col("absorbed"))

    def sessions_in_reach(
        self, batch: DataFrame, min_order_time: datetime
    ) -> DataFrame:
        """Return the stored sessions that end late enough for their user's orders to extend them.

        The batch's ``min_order_time`` is used only for file skipping.
        """
        cutoff = (F.min("order_time") - self.max_gap).alias("since")
        user_cutoffs = batch.groupBy(col("user_id").alias("buyer")).agg(cutoff)
        join_condition = (col("user_id") == col("buyer")) & (
            col("last_time") >= col("since")
        )
        existing = self.table.read(user_cutoffs, join_condition)
        return existing.filter(
            col("last_time") >= time_literal(min_order_time) - self.max_gap
        )

    def _spans(self, orders: DataFrame) -> DataFrame:
        """Pre-aggregate each user's orders into tumbling windows of length ``max_gap``.

        Orders in one window always share a session. This bounds the rows per user by the time
        range covered, regardless of order volume.
        """
        time_window = window(
            "order_time", f"{self.max_gap.total_seconds():.0f} seconds"
        )
        intervals = orders.groupBy("user_id", time_window).agg(
            F.min("order_time").alias("first_time"),
            F.max("order_time").alias("last_time"),
            count("*").alias("order_count"),
            total("total_amount").alias("revenue"),
        )
        return intervals.select(self.schema.names)

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Return sessions containing a new interval, plus superseded ones flagged ``absorbed``."""
        by_time = Window.partitionBy("user_id").orderBy("first_time", "is_new")
        prev_end = F.max("last_time").over(
            by_time.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized = intervals.withColumn(
            "after_pause", col("first_time") > prev_end + self.max_gap
        )
        sessionized = sessionized.withColumn(
            "session", count_if("after_pause").over(by_time)
        )

        def over_session(agg_expr: Column) -> Column:
            return agg_expr.over(Window.partitionBy("user_id", "session"))

        merged = sessionized.select(
            "user_id",
            "last_time",
            "is_new",
            over_session(F.min("first_time")).alias("first_time"),
            over_session(F.sum("order_count")).alias("order_count"),
            over_session(F.sum("revenue")).alias("revenue"),
            over_session(F.max("is_new")).alias("changed"),
            (col("last_time") < over_session(F.max("last_time"))).alias("absorbed"),
        )
        is_noop_delete = col("is_new") & col("absorbed")
        return merged.filter(col("changed") & ~is_noop_delete).dropDuplicates(
            list(self.key)
        )
