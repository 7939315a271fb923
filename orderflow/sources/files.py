"""CSV and JSON import and export. Writers require an output directory that does not exist yet."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    monotonically_increasing_id,
    to_json,
)
from pyspark.sql.types import StructType

from orderflow import schemas
from orderflow.operators.joins import lookup_join
from orderflow.session import materialize

# Embedded quotes are escaped by doubling, whitespace is preserved, and an empty field means null.
CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Multiline CSV files are not splittable (one task reads each file), so cap their size.
MAX_MULTILINE_RECORDS = 1_000_000


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``file_name``, ``line_no`` (1-based) and ``line_text`` columns.

    Large files are read in parallel splits; only the per-split line counts are sorted.
    """
    # Split boundaries depend on the available executors and may differ on a rescan, so checkpoint.
    lines_df = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    split_stats_df = lines_df.groupBy("file_name", "block").agg(
        count("*").alias("size"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    line_offset = (last_line_no - col("last_place")).alias("shift")
    offsets_df = materialize(split_stats_df.select("file_name", "block", line_offset))
    return lookup_join(lines_df, offsets_df, ["file_name", "block"]).select(
        "file_name", (col("place") + col("shift")).alias("line_no"), "line_text"
    )


def write_orders_csv(documents: DataFrame, path: str) -> None:
    """Write one CSV record per document, with JSON columns for order, line items and delivery."""
    wire_df = documents.withColumnsRenamed(schemas.WIRE_NAMES)
    json_df = wire_df.select(
        [to_json(name).alias(name) for name in schemas.WIRE_DOCUMENT.names]
    )
    json_df.write.options(**CSV_FORMAT).csv(path)


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read documents written by ``write_orders_csv``. Use the import job for external files."""
    schema = schemas.struct_type(
        **dict.fromkeys(schemas.WIRE_DOCUMENT.names, schemas.TEXT)
    )
    raw_df = spark.read.schema(schema).options(**CSV_FORMAT).csv(path, mode="FAILFAST")
    parsed_columns = [
        from_json(field.name, field.dataType, {"mode": "FAILFAST"}).alias(field.name)
        for field in schemas.WIRE_DOCUMENT
    ]
    return raw_df.select(parsed_columns).withColumnsRenamed(schemas.STORED_NAMES)


def write_orders_json(documents: DataFrame, path: str) -> None:
    """Write stored orders as JSON Lines, including document ID, order date and archived flag."""
    orders_df = documents.select(schemas.STORED_ORDER.names)
    orders_df.withColumnsRenamed(schemas.WIRE_NAMES).write.json(path)


def read_orders_json(
    spark: SparkSession, path: str, wire_schema: StructType = schemas.WIRE_DOCUMENT
) -> DataFrame:
    """Read orders written by ``write_orders_json``, with the document fields in ``wire_schema``."""
    schema = schemas.with_field_types(schemas.WIRE_ORDER, wire_schema)
    wire_df = spark.read.schema(schema).json(path, mode="FAILFAST")
    return wire_df.withColumnsRenamed(schemas.STORED_NAMES)


def write_dimension_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header. All values round-trip except empty strings, which become null."""
    writer = df.write.options(**CSV_FORMAT).option(
        "maxRecordsPerFile", MAX_MULTILINE_RECORDS
    )
    writer.csv(path, lineSep="\n")


def read_dimension_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_dimension_csv``. Use the load job for external files."""
    reader = spark.read.schema(schema).options(**CSV_FORMAT)
    return reader.csv(path, multiLine=True, lineSep="\n", mode="FAILFAST")


def write_parquet_by_date(df: DataFrame, path: str) -> None:
    """Write plain Parquet partitioned by ``order_date``, rebalanced for even file sizes."""
    df.hint("rebalance", "order_date").write.partitionBy("order_date").parquet(path)
