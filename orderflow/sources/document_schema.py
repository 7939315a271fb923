"""Additive schema evolution for a store's order documents, as the producer adds fields."""

import json
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from orderflow.schemas import (
    DOCUMENT,
    DOUBLE,
    INT,
    LONG,
    STORED_NAMES,
    TEXT,
    struct_type,
)
from orderflow.sources.folder import Folder
from orderflow.sources.versions import ConcurrentRewriteError

FIELD_TYPES = {dtype.simpleString(): dtype for dtype in (TEXT, LONG, INT, DOUBLE)}
_FIELD_PATH = re.compile(r"(order|order_items|delivery)(\.[A-Za-z]\w*)+", re.ASCII)


class DocumentSchema:
    """A schema versioned in numbered JSON files. Defaults to ``DOCUMENT`` until fields are added."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def current(self) -> StructType:
        """Return the latest schema of ``order_info``, ``order_items`` and ``delivery``."""
        return self._last_of(self._folder.names())

    def widen(self, fields: Mapping[str, str]) -> None:
        """Add all ``fields`` atomically, or none if any is invalid. Re-adding one is a no-op."""
        versions = self._folder.names()
        current = self._last_of(versions)
        updated = extend_schema(current, fields)
        if updated != current and not self._folder.create_text(
            f"{len(versions):06d}.json", updated.json()
        ):
            raise ConcurrentRewriteError(f"{self._folder.path} changed during this job")

    def _last_of(self, versions: list[str]) -> StructType:
        if not versions:
            return DOCUMENT
        return StructType.fromJson(json.loads(self._folder.read_text(versions[-1])))


def extend_schema(schema: StructType, fields: Mapping[str, str]) -> StructType:
    """``document`` with more fields, given like ``{"delivery.tracking.code": "string"}``.

    Paths use the names in the messages; ``order_items.note`` is a field of each line.
    """
    for path, type_name in fields.items():
        if not _FIELD_PATH.fullmatch(path):
            raise ValueError(
                f"{path} is no field within order, order_items or delivery"
            )
        if type_name not in FIELD_TYPES:
            raise ValueError(
                f"The type of {path} must be one of {', '.join(FIELD_TYPES)}"
            )
        root_field, *nested_fields = path.split(".")
        segments = [STORED_NAMES.get(root_field, root_field), *nested_fields]
        schema = _with_field(schema, segments, FIELD_TYPES[type_name], path)
    return schema


def _with_field(
    dtype: DataType, segments: list[str], leaf_type: DataType, path: str
) -> DataType:
    if not segments and dtype == leaf_type:
        return dtype
    if segments and isinstance(dtype, ArrayType):
        return ArrayType(_with_field(dtype.elementType, segments, leaf_type, path))
    if not segments or not isinstance(dtype, StructType):
        raise ValueError(f"{path} clashes with a field of type {dtype.simpleString()}")
    name, *rest = segments
    field_types = {field.name: field.dataType for field in dtype}
    if name not in field_types and name.lower() in map(str.lower, field_types):
        raise ValueError(f"{path} clashes with a field that differs only in case")
    child_type = field_types.get(name, struct_type() if rest else leaf_type)
    return struct_type(
        **field_types | {name: _with_field(child_type, rest, leaf_type, path)}
    )
