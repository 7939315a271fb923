"""Dry runs of imports and exports. Exports are read back to show the round trip is lossless."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit

from orderflow.functions.amounts import total
from orderflow.jobs import imports
from orderflow.jobs.dashboard import export_sales_table
from orderflow.operators.csv_records import get_latest_records, parse_dimension_lines
from orderflow.operators.documents import select_main_fields
from orderflow.operators.history import deduplicate_documents
from orderflow.operators.merge import summarize_upsert_effects, with_merge_action
from orderflow.operators.messages import decode_messages, encode_documents
from orderflow.plans.inputs import create_scratch_store
from orderflow.schemas import DIMENSIONS, DOUBLE, INT, LONG, TEXT, TIME
from orderflow.session import map_concurrently, create_scratch_folder
from orderflow.sources import files
from orderflow.sources.store import load_table
from orderflow.sources.topics import FolderTopic

# One string, numeric and timestamp column per dimension, so all five share one output schema.
SAMPLE_COLUMNS = {
    "users": ("name", "age", "signup_date"),
    "products": ("name", "price", "NULL"),
    "inventory": ("NULL", "stock_quantity", "last_restock_time"),
    "couriers": ("name", "rating", "NULL"),
    "warehouses": ("location", "capacity", "NULL"),
}


def _count_null_cells(df: DataFrame) -> Column:
    return sum(isnull(name).cast(INT) for name in df.columns)


def _load_dimension_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, "dimension_csv_lines").filter(
        col("dim_name") == name
    )


def import_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the staged CSV lines with JSON fields into a new live table, and return its rows.

    A record must have three fields: the order (object), the lines (array or empty) and the
    delivery (object or empty). Invalid lines are quarantined with a rejection reason.
    """
    store = create_scratch_store(spark, data_dir)
    imports.import_order_lines(store, load_table(spark, data_dir, "order_csv_lines"))
    return select_main_fields(store.live.read())


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the live orders as CSV with three JSON fields, and read them back.

    This is the format the import expects. It doesn't include document ids or flags.
    """
    path = f"{create_scratch_folder(spark)}/orders"
    files.write_orders_csv(load_table(spark, data_dir, "live_orders"), path)
    return select_main_fields(files.read_orders_csv(spark, path))


def export_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the live orders as JSON Lines, and read them back.

    The backup can also be loaded into a document database: the id is written as ``_id``, and the
    order date and archived flag are preserved.
    """
    path = f"{create_scratch_folder(spark)}/orders"
    files.write_orders_json(load_table(spark, data_dir, "live_orders"), path)
    return select_main_fields(
        files.read_orders_json(spark, path), "doc_id", "order_date", "archived"
    )


def export_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full order line history as a date-partitioned wide table, and return its rows.

    Intended for BI tools, which can't handle nested or duplicate documents. Each line includes its
    discounted revenue, its cost, and any available product, warehouse, buyer and courier details.
    """
    return export_sales_table(spark, data_dir, f"{create_scratch_folder(spark)}/sales")


def publish_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deduplicated archived orders to a new topic, and return the decoded messages.

    Replays history to a new consumer through the same path as live traffic, in the producer's
    format.
    """
    topic = FolderTopic(spark, create_scratch_folder(spark))
    archive = load_table(spark, data_dir, "archived_orders")
    topic.publish(encode_documents(deduplicate_documents(archive)))
    decoded = decode_messages(topic.read()).withColumn(
        "message_text", col("value").cast(TEXT)
    )
    return select_main_fields(decoded, "message_text")


def load_dimension_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged CSV lines into five new dimension tables, and return load statistics.

    Each record is loaded, superseded by a later record with the same id, or rejected for a wrong
    field count, an empty id or a value that doesn't match its column type.
    """
    store = create_scratch_store(spark, data_dir)

    def load_dimension(name: str) -> DataFrame:
        result = imports.load_dimension_lines(
            store, name, _load_dimension_lines(spark, data_dir, name)
        )
        df = store.read(name)
        return df.agg(
            lit(name).alias("dim_name"),
            count("*").alias("loaded_rows"),
            (result.records.valid - count("*")).alias("replaced_rows"),
            lit(result.records.rejected).cast(LONG).alias("rejected_rows"),
            total(_count_null_cells(df)).alias("null_cells"),
            F.max(df.columns[0]).alias("max_id"),
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, load_dimension, DIMENSIONS)
    )


def preview_dimension_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how upserting the staged CSV lines would affect each column of each dimension.

    A record overwrites the entire row, so one bad batch can null out a column. ``effect`` is
    ``inserted``, ``unchanged``, ``changed``, ``filled`` (was null) or ``cleared`` (becomes null).
    """

    def preview_dimension(name: str) -> DataFrame:
        schema = DIMENSIONS[name]
        records = parse_dimension_lines(
            _load_dimension_lines(spark, data_dir, name), schema
        )
        updates = get_latest_records(records.filter(col("fault").isNull()), schema)
        effects = summarize_upsert_effects(
            load_table(spark, data_dir, name), updates, schema[0].name
        )
        return effects.select(lit(name).alias("dim_name"), "*")

    return reduce(DataFrame.unionByName, map(preview_dimension, DIMENSIONS))


def merge_product_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged product CSV lines, and return the products with their merge actions.

    The latest valid record for each id overwrites the entire row or inserts a new one. Nothing is
    deleted, and reloading the same batch is idempotent.
    """
    store = create_scratch_store(spark, data_dir, "products")
    lines = _load_dimension_lines(spark, data_dir, "products")
    result = imports.load_dimension_lines(store, "products", lines)
    return with_merge_action(store.read("products"), result.actions, "product_id")


def export_dimension_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five dimensions as CSV, and read every record back.

    Each output row has a string, a numeric and a timestamp column from its table, plus its null
    count. CSV can't distinguish empty strings from null; all other values round-trip exactly.
    """
    folder = create_scratch_folder(spark)

    def export_dimension(name: str) -> DataFrame:
        files.write_dimension_csv(load_table(spark, data_dir, name), f"{folder}/{name}")
        df = files.read_dimension_csv(spark, f"{folder}/{name}", DIMENSIONS[name])
        label, measure, timestamp = map(expr, SAMPLE_COLUMNS[name])
        return df.select(
            lit(name).alias("dim_name"),
            col(df.columns[0]).alias("row_id"),
            label.cast(TEXT).alias("label"),
            measure.cast(DOUBLE).alias("measure"),
            timestamp.cast(TIME).alias("moment"),
            _count_null_cells(df).alias("null_cells"),
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, export_dimension, DIMENSIONS)
    )
