"""Strict parsing of single-line CSV records."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_csv, when
from pyspark.sql.types import DataType

from orderflow.functions.times import TIME_OF_DAY_PATTERN, DATE_PATTERN
from orderflow.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

# Stricter than Spark's casts, which also accept values such as ' 7', '1d', 'NaN' or '2025-3'.
_TYPE_PATTERNS = {
    INT: r"[+-]?\d+",
    LONG: r"[+-]?\d+",
    DOUBLE: r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?",
    DATE: DATE_PATTERN,
    TIME: f"{DATE_PATTERN} {TIME_OF_DAY_PATTERN}",
}


def split_cells(line: Column, columns: list[str]) -> Column:
    """Parse a CSV line into a struct of strings, with empty cells as null.

    Returns null unless the line has exactly one well-formed cell per column.
    """
    is_well_formed = line.rlike(
        r"\A" + ",".join([_CELL_PATTERN] * len(columns)) + r"\z"
    )
    schema = ", ".join(f"`{name}` string" for name in columns)
    return from_csv(when(is_well_formed, line), schema, {"escape": '"'})


def try_cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a string cell to ``data_type``, returning null if it is not valid for that type."""
    if data_type == TEXT:
        return cell
    value = cell.try_cast(data_type)
    is_valid = cell.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    if data_type == DOUBLE:
        is_valid &= F.abs(value) < math.inf
    return when(is_valid, value)
