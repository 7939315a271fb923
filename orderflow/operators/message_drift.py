"""Schema drift analysis: profile message payloads without applying the declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    is_valid_utf8,
    lit,
    map_entries,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, VariantType

from orderflow.functions import json_values as jv
from orderflow.functions.arrays import evaluate_once, let
from orderflow.functions.nulls import not_null
from orderflow.operators.documents import count_elements
from orderflow.operators.messages import decode_messages
from orderflow.schemas import LONG, TEXT, struct_type

# Patterns for JSON string and number literals.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![\w.+-])"
# Matches from the end of the previous value, past punctuation and keys, through the next value.
_NEXT_VALUE = rf'\G(?<before>(?:[^"\d-]++|{_STRING}\s*+:)*+)(?:(?=(?<quote>")){_STRING}|{_NUMBER})'
_UNTYPED_PRODUCT_IDS = struct_type(
    order_items=ArrayType(struct_type(product_id=VariantType()))
)


def _count_json_shapes(messages: DataFrame) -> DataFrame:
    """Count messages per shape: the JSON object with numbers set to ``0`` and strings to ``"0"``.

    Each shape is returned as ``text`` and as the variant ``root``. Only well-formed values are
    replaced, so a shape is valid JSON if and only if its messages are.
    """
    jv.allow_duplicate_keys(messages.sparkSession)
    json_text = col("value").cast(TEXT)
    shape = regexp_replace(json_text, _NEXT_VALUE, "${before}${quote}0${quote}")
    return (
        messages.filter(is_valid_utf8(json_text))
        .groupBy(shape.alias("text"))
        .agg(count("*").alias("messages"))
        .withColumn("root", evaluate_once(jv.parse_json(col("text"))))
        .filter(jv.is_object(col("root")))
    )


def observed_schema(messages: DataFrame) -> DataFrame:
    """Count every field and array element, at any depth, by path and JSON type.

    Millions of messages share a few shapes, and only those are parsed. Each is traversed
    breadth-first within its own row, so one scan covers any depth.
    """

    def visit_next_level(acc: Column, _level: Column) -> Column:
        def record_nodes(nodes: Column) -> Column:
            labels = transform(nodes, lambda n: concat(n["type"], n["path"]))
            return struct(
                nodes.alias("nodes"), concat(acc["seen"], labels).alias("seen")
            )

        return let(flatten(transform(acc["nodes"], _child_nodes)), record_nodes)

    root = _json_node(lit(""), col("root"), lit("object"))
    initial_state = struct(
        array(root).alias("nodes"), array().cast("array<string>").alias("seen")
    )
    levels = sequence(lit(1), _depth_bound(col("text")))
    observed_fields = _count_json_shapes(messages).select(
        "messages",
        evaluate_once(aggregate(levels, initial_state, visit_next_level)["seen"]).alias(
            "seen"
        ),
    )
    type_and_path = split("label", r"\.", 2)
    return count_elements(observed_fields, "seen", "label", weight="messages").select(
        type_and_path[1].alias("field_path"),
        type_and_path[0].alias("json_type"),
        col("occurrences").alias("value_count"),
        col("holders").alias("message_count"),
    )


def _json_node(path: Column, value: Column, json_type: Column | None = None) -> Column:
    json_type = jv.json_type(value) if json_type is None else json_type
    return struct(path.alias("path"), value.alias("value"), json_type.alias("type"))


def _child_nodes(node: Column) -> Column:
    path, value = node["path"], node["value"]
    fields = transform(
        map_entries(jv.variant_to_map(value)),
        lambda entry: _json_node(concat(path, lit("."), entry["key"]), entry["value"]),
    )
    items = transform(
        jv.elements(value), lambda item: _json_node(concat(path, lit("[]")), item)
    )
    children = when(node["type"] == "object", fields).when(
        node["type"] == "array", items
    )
    return children.otherwise(array())


def _depth_bound(json_text: Column) -> Column:
    """Return an upper bound on nesting depth: opening brackets not directly after a sibling."""
    return regexp_count(json_text, lit(r"[\[{]")) - regexp_count(
        json_text, lit(r"[\]}], ?[\[{]")
    )


def lines_by_lenient_product_id(messages: DataFrame) -> DataFrame:
    """Count lines per product, coercing ids like ``"12"``, ``" 12 "`` and ``12.7`` to 12.

    ``recovered_lines`` counts the lines whose id strict ingestion stores as null.
    """
    decoded = decode_messages(messages, _UNTYPED_PRODUCT_IDS)
    raw_ids = decoded.select(explode("order_items.product_id").alias("id"))
    raw_id_counts = raw_ids.groupBy(
        to_json("id").alias("json"), jv.is_integer(col("id")).alias("strict")
    ).count()

    quoted_id = regexp_extract("json", r'\A" *([+-]?\d+)(?:\.\d+)? *"\z', 1)
    unquoted_id = regexp_extract("json", r"\A(-?\d+)(?:\.\d+)?\z", 1)
    scientific_id = col("json").try_cast("decimal(38,18)")
    product_id = coalesce(
        *[
            candidate.try_cast(LONG)
            for candidate in (quoted_id, unquoted_id, scientific_id)
        ]
    )
    return (
        raw_id_counts.select(
            evaluate_once(product_id).alias("product_id"), "strict", "count"
        )
        .filter(not_null("product_id"))
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(when(col("strict"), 0).otherwise(col("count"))).alias(
                "recovered_lines"
            ),
        )
    )
