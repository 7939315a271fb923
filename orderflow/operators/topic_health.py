"""Topic and producer health metrics derived from message arrival times and offsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from orderflow.functions.amounts import total
from orderflow.functions.times import HOUR, hour_start, seconds_between
from orderflow.operators.messages import message_facts
from orderflow.operators.ordering import median_of, value_distribution


def lag_by_hour(messages: DataFrame, late_after_seconds: int = HOUR) -> DataFrame:
    """Summarize the lag in seconds from order time to message arrival, per arrival hour."""
    lags = message_facts(messages, ["order_time"]).select(
        hour_start(col("msg_time")).alias("hour_start"),
        seconds_between(col("order_time"), col("msg_time")).alias("lag"),
    )

    def count_messages_if(condition: Column) -> Column:
        return total(when(condition, col("copies")))

    return (
        value_distribution(lags, ["hour_start"], "lag")
        .groupBy("hour_start")
        .agg(
            F.sum("copies").alias("message_count"),
            count_messages_if(col("lag").isNull()).alias("undated_count"),
            count_messages_if(col("lag") < 0).alias("early_count"),
            count_messages_if(col("lag") > late_after_seconds).alias("late_count"),
            median_of("lag").alias("median_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def partition_coverage(messages: DataFrame) -> DataFrame:
    """Return each partition's offset and arrival time ranges, volume and missing offset count.

    Offsets are unique within a partition, so gaps can be derived from counts without a sort.
    """
    expected_count = F.max("msg_offset") - F.min("msg_offset") + 1
    return messages.groupBy("msg_partition").agg(
        count("*").alias("message_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        (expected_count - count("*")).alias("missing_offsets"),
        F.min("msg_time").alias("first_time"),
        F.max("msg_time").alias("last_time"),
        total(length("value")).alias("total_bytes"),
    )
