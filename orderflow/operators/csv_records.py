"""Parse CSV lines into typed records. ``fault`` is null for valid records."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, max_by, sha2, struct, substring, when
from pyspark.sql.types import StructType

from orderflow import schemas
from orderflow.functions import json_values
from orderflow.functions.arrays import evaluate_once
from orderflow.functions.csv_cells import split_cells, try_cast_cell


def _split_csv_lines(lines: DataFrame, column_names: list[str]) -> DataFrame:
    """Drop empty and header lines, and split the rest into ``cells``."""
    records = lines.filter(~col("line_text").isin("", ",".join(column_names)))
    cells = evaluate_once(split_cells(col("line_text"), column_names))
    return records.select(*schemas.TEXT_LINE.names, cells.alias("cells"))


@cache
def _parse_order_cells() -> Column:
    parsed_cells = [
        json_values.read_json(col(f"cells.{field.name}"), field.dataType).alias(
            field.name
        )
        for field in schemas.WIRE_DOCUMENT
    ]
    return evaluate_once(struct(*parsed_cells))


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines of three JSON cells into documents. Only the ``order`` cell is required.

    ``doc_id`` is a hash of the line and its source position, so it is stable when a file is reread.
    """
    json_values.allow_duplicate_keys(lines.sparkSession)
    cells = col("cells")
    fault = when(cells.isNull(), "cell_count").when(
        cells["order"].isNull(), "empty_order"
    )
    for name in schemas.WIRE_DOCUMENT.names:
        is_malformed = col(f"read.{name}.fault") == json_values.MALFORMED
        fault = fault.when(cells[name].isNotNull() & is_malformed, f"bad_{name}")
    doc_id = substring(sha2(concat_ws("\n", *schemas.TEXT_LINE.names), 256), 1, 32)
    return (
        _split_csv_lines(lines, schemas.WIRE_DOCUMENT.names)
        .withColumn("read", _parse_order_cells())
        .select(
            *schemas.TEXT_LINE.names,
            fault.alias("fault"),
            doc_id.alias("doc_id"),
            *[
                col(f"read.{name}.content").alias(name)
                for name in schemas.WIRE_DOCUMENT.names
            ],
        )
        .withColumnsRenamed(schemas.STORED_NAMES)
    )


def parse_dimension_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines into records matching ``schema``. The first column, the id, is required."""
    cells = col("cells")
    values = {
        field.name: try_cast_cell(cells[field.name], field.dataType) for field in schema
    }
    fault = when(cells.isNull(), "cell_count").when(
        cells[schema[0].name].isNull(), "empty_id"
    )
    for name, value in values.items():
        fault = fault.when(cells[name].isNotNull() & value.isNull(), f"bad_{name}")
    return (
        _split_csv_lines(lines, schema.names)
        .withColumns({"fault": fault, **values})
        .drop("cells")
    )


def get_latest_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Deduplicate by id, keeping the latest record by file name and then line number."""
    key_col, *value_cols = schema.names
    latest = max_by(struct(*value_cols), struct("file_name", "line_no"))
    return records.groupBy(key_col).agg(latest.alias("last")).select(key_col, "last.*")
