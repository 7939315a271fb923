"""Flatten nested order documents into rows."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    inline_outer,
    lit,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import DataType, StructType

from orderflow.functions.arrays import sum_of_counts
from orderflow.functions.times import parse_time
from orderflow.schemas import DATE, DOCUMENT

# Maps each ``order_facts`` column to its source field in the document.
FACT_FIELDS = {
    "order_id": "order_info.order_id",
    "user_id": "order_info.user_id",
    "order_time_text": "order_info.order_time",
    "order_time": "order_info.order_time",
    "total_amount": "order_info.total_amount",
    "discount": "order_info.discount",
    "payment_type": "order_info.payment_type",
    "status": "delivery.status",
    "courier_id": "delivery.courier_id",
    "expected_time": "delivery.expected_time",
    "actual_time": "delivery.actual_time",
    "line_count": "order_items.quantity",
    "line_product_id": "order_items.product_id",
    "line_quantity": "order_items.quantity",
    "line_price": "order_items.price",
}


def is_flagged() -> Column:
    """Return whether a live row is archived and awaiting purge. A null flag counts as false."""
    return col("archived").eqNullSafe(True)


def order_date() -> Column:
    """Return a document's order date, or null if its order time can't be parsed."""
    return parse_time(col("order_info.order_time")).cast(DATE)


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into columns like ``delivery_status``, leaving arrays intact."""

    def flatten_column(column: Column, name: str, data_type: DataType) -> list[Column]:
        if not isinstance(data_type, StructType):
            return [column.alias(name)]
        nested = (
            flatten_column(column[f.name], name + separator + f.name, f.dataType)
            for f in data_type
        )
        return [leaf for group in nested for leaf in group]

    columns = (
        flatten_column(col(f"`{c.name}`"), c.name, c.dataType) for c in df.schema
    )
    return df.select([leaf for group in columns for leaf in group])


def flatten_orders(documents: DataFrame) -> DataFrame:
    """Flatten documents into ``order_*`` and ``delivery_*`` columns and parse ``order_time``."""
    flattened = flatten(documents.withColumnRenamed("order_info", "order"))
    return flattened.withColumn("order_time", parse_time(col("order_order_time")))


def explode_numbered_lines(documents: DataFrame, *fields: str) -> DataFrame:
    """Explode documents into one row per line, adding a 1-based ``line_no`` and ``fields``.

    Only the requested line fields are read. An order without lines yields one row numbered 0.
    """
    lines = arrays_zip(*[col(f"order_items.{name}").alias(name) for name in fields])
    exploded = documents.select("*", posexplode_outer(lines).alias("place", "line"))
    line_no = coalesce(col("place") + 1, lit(0))
    return exploded.select(*documents.columns, line_no.alias("line_no"), "line.*")


def list_lines(documents: DataFrame) -> DataFrame:
    """Return the lines from ``explode_numbered_lines`` with the main fields of their order."""
    fields = ["order_item_id", "product_id", "quantity", "price"]
    return explode_numbered_lines(documents, *fields).select(
        "doc_id",
        "line_no",
        "order_info.user_id",
        "order_info.order_time",
        col("order_info.quantity").alias("order_quantity"),
        *fields,
    )


def select_main_fields(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` followed by each document's main fields, unparsed."""
    return documents.select(
        *passthrough_cols,
        "order_info.order_id",
        "order_info.user_id",
        "order_info.order_time",
        "order_info.total_amount",
        "order_info.payment_type",
        array_size("order_items.quantity").alias("line_count"),
        sum_of_counts("order_items.quantity").alias("units"),
        "delivery.status",
        "delivery.courier_id",
    )


def order_facts(
    documents: DataFrame, fact_cols: Iterable[str] = FACT_FIELDS
) -> DataFrame:
    """Return the flat, typed view of documents that reports take as ``orders``.

    Timestamps are parsed, and each line field becomes a separate array. Spark's nested column
    pruning reaches the Parquet leaf fields, so a report reads and shuffles only what it references.
    """
    passthrough_cols = [
        name for name in documents.columns if name not in DOCUMENT.names
    ]
    return documents.select(*passthrough_cols, *map(_fact_column, fact_cols))


@cache
def _fact_column(name: str) -> Column:
    field = col(FACT_FIELDS[name])
    if name == "line_count":
        return coalesce(array_size(field), lit(0)).alias(name)
    return (parse_time(field) if name.endswith("_time") else field).alias(name)


def order_lines(orders: DataFrame, *fields: str, keep_empty: bool = False) -> DataFrame:
    """Explode orders into one row per line, adding the requested ``fields``.

    Valid fields are ``product_id``, ``quantity`` and ``price``. With ``keep_empty``, an order
    without lines yields one row in which they are null.
    """
    array_cols = [f"line_{name}" for name in fields]
    inline = inline_outer if keep_empty else F.inline
    return orders.select("*", inline(arrays_zip(*array_cols)).alias(*fields)).drop(
        *array_cols
    )


def count_elements(
    df: DataFrame, array_col: str, name: str, weight: str | None = None
) -> DataFrame:
    """Count each array element's ``occurrences`` and the rows that contain it (``holders``).

    Elements are deduplicated within each row, so no row id has to be shuffled. Each row is
    weighted by the ``weight`` column, or by 1 if none is given.
    """
    with_distinct = df.withColumn("distinct", array_distinct(array_col))
    elements = with_distinct.select(
        (col(weight) if weight else lit(1)).alias("weight"),
        array_size(array_col).alias("size"),
        posexplode(concat(array_col, "distinct")).alias("place", name),
    )
    is_original = col("place") < col("size")
    return elements.groupBy(name).agg(
        F.sum(when(is_original, col("weight"))).alias("occurrences"),
        F.sum(when(~is_original, col("weight"))).alias("holders"),
    )
