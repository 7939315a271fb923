"""Convert between order messages and documents. All functions also support streaming."""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, NumericType, StructType

from orderflow import schemas
from orderflow.functions import json_values
from orderflow.functions.arrays import evaluate_once
from orderflow.operators.documents import FACT_FIELDS, order_facts

ACCEPTED = "accepted"
WRONG_TYPE = "wrong_type"


def decode_messages(
    messages: DataFrame, declared: StructType = schemas.WIRE_DOCUMENT
) -> DataFrame:
    """Parse each message's JSON ``value`` and add the ``declared`` fields as columns.

    No message is dropped: fields with the wrong type become null, and anything other than a JSON
    object yields an all-null document.
    """
    return _decode(messages, declared).drop("fault")


def message_facts(messages: DataFrame, fact_cols: Collection[str]) -> DataFrame:
    """Add the requested ``order_facts`` columns, decoding only their source fields."""
    declared = _prune_message_schema({FACT_FIELDS[name] for name in fact_cols})
    return order_facts(decode_messages(messages, declared), fact_cols)


def validate_messages(
    messages: DataFrame, declared: StructType = schemas.WIRE_DOCUMENT
) -> DataFrame:
    """Decode each message and add an ``outcome`` indicating whether it is valid for storage.

    The outcome is the first match among ``empty``, ``not_json_object``, ``wrong_type`` (a declared
    number, object or array has another type), ``no_order`` and ``accepted``.
    """
    outcome = (
        when(coalesce(length("value"), lit(0)) == 0, "empty")
        .when(col("fault") == json_values.MALFORMED, "not_json_object")
        .when(col("fault") == json_values.WRONG_TYPE, WRONG_TYPE)
        .when(col("order_info").isNull(), "no_order")
        .otherwise(ACCEPTED)
    )
    decoded = _decode(messages, declared, report_types=True)
    return decoded.withColumn("outcome", outcome).drop("fault")


def with_doc_id(messages: DataFrame, topic_name: str) -> DataFrame:
    """Add a ``doc_id`` from topic, partition and offset, unique and stable across replays."""
    doc_id = concat_ws("-", lit(topic_name), "msg_partition", "msg_offset")
    return messages.withColumn("doc_id", doc_id)


def with_position(documents: DataFrame, topic_name: str) -> DataFrame:
    """Parse partition and offset from ``doc_id``; both are null for documents from other sources."""
    pattern = rf"\A\Q{topic_name}\E-(-?\d+)-(-?\d+)\z"
    position_cols = {
        field.name: regexp_extract("doc_id", pattern, group_index).try_cast(
            field.dataType
        )
        for group_index, field in enumerate(schemas.POSITION, 1)
    }
    return documents.withColumns(position_cols)


def encode_documents(documents: DataFrame) -> DataFrame:
    """Serialize each document to a UTF-8 JSON ``value`` in the producer's wire format."""
    wire_documents = documents.withColumnsRenamed(schemas.WIRE_NAMES)
    json_text = to_json(
        struct(*schemas.WIRE_DOCUMENT.names), {"ignoreNullFields": "false"}
    )
    return wire_documents.select(json_text.cast("binary").alias("value"))


def unquote_numbers(value: Column) -> Column:
    """Unquote fields declared as numeric in a binary payload, so ``"17"`` becomes ``17``."""
    fields = schemas.struct_type(schemas.ORDER, schemas.LINE, schemas.DELIVERY)
    numeric_names = "|".join(
        sorted({f.name for f in fields if isinstance(f.dataType, NumericType)})
    )
    pattern = rf'("(?:{numeric_names})"\s*:\s*)" *(-?(?:0|[1-9]\d*)(?:\.\d+)?) *"'
    return regexp_replace(value.cast(schemas.TEXT), pattern, "$1$2").cast("binary")


def _decode(
    messages: DataFrame, declared: StructType, report_types: bool = False
) -> DataFrame:
    json_values.allow_duplicate_keys(messages.sparkSession)
    parsed = messages.withColumn("reading", _parse_message_json(declared, report_types))
    decoded = parsed.select("*", "reading.content.*", "reading.fault").drop("reading")
    return decoded.withColumnsRenamed(schemas.STORED_NAMES)


@cache
def _parse_message_json(declared: StructType, report_types: bool) -> Column:
    json_text = col("value").cast(schemas.TEXT)
    return evaluate_once(json_values.read_json(json_text, declared, report_types))


def _prune_message_schema(field_paths: Collection[str]) -> StructType:
    """The schema of a message, cut down to fields named like ``order_info.user_id``."""
    pruned_types = {}
    for parent in schemas.DOCUMENT:
        is_array = isinstance(parent.dataType, ArrayType)
        full_struct = parent.dataType.elementType if is_array else parent.dataType
        pruned = StructType(
            [
                field
                for field in full_struct
                if f"{parent.name}.{field.name}" in field_paths
            ]
        )
        if pruned.fields:
            wire_name = schemas.WIRE_NAMES.get(parent.name, parent.name)
            pruned_types[wire_name] = ArrayType(pruned) if is_array else pruned
    return schemas.struct_type(**pruned_types)
