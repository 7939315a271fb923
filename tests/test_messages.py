"""Test message decoding against Python's JSON parser, using synthetic corrupted payloads."""

import json
import random
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructType

from orderflow import schemas
from orderflow.operators import message_drift, messages
from orderflow.operators.documents import FACT_FIELDS, order_facts
from tests.awkward_data import MALFORMED_PAYLOADS, generate_edge_case_tables
from tests.support import make_df, make_message, values

EDGE_CASE_JSON_VALUES = [
    *("null", "true", "17", "-0", "17.0", "17.5", "-3.9", "1e2", "1E-2", "0.10"),
    *(
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "1" + "0" * 40,
        "1e30",
    ),
    *(
        '""',
        '"17"',
        '" 12.7 "',
        '"SKU-17"',
        '"NaN"',
        '"true"',
        '"[x"',
        r'"a\"\\é"',
        '"灯"',
    ),
    *(
        "[]",
        "[1]",
        "[null]",
        "[[]]",
        "[{}]",
        "{}",
        '{"a": {"b": [1]}}',
        '{"product_id": 4}',
    ),
]
TEMPLATE = (
    '{"order": <{"order_id": <1>, "user_id": <2>, "order_time": <"2025-05-01T08:00:00">, '
    '"total_amount": <9.5>, "discount": <0>, "quantity": <2>, "payment_type": <"Cash">}>, '
    '"order_items": <[<{"product_id": <3>, "quantity": <1>, "price": <2.5>, "extra": <0>}>, '
    '<{"product_id": <4>}>]>, "delivery": <{"status": <"Pending">, "courier_id": <5>}>}'
)
HANDWRITTEN_PAYLOADS = [
    b' \n{"order": {"order_id": 1}}\t',
    b'{"order": {"order_id": 1}}{"order": {"order_id": 2}}',
    b'{"order": {"order_id": 1}}, {"order": {"order_id": 2}}',
    b'{"order": {"order_id": 1}}\n',
    b'{"order": {"order_id": 1}}]',
    b'{"order": {"order_id": 1}}], "_end": true}',
    b'{"order": {"order_id": 1}}], "other": [',
    b'{"order": {"order_id": 1}}, "other": null',
    b'{"order": {"order_id": 1}}, "other": null}}',
    b'{"order": {"order_id": 1}}}, "_box": {"other": {}',
    b'{"order": {"order_id": 1}, "_seal": 0, "_error": "x"}',
    b'{"order": {"order_id": 1}, "_seal": 0}}',
    b'{"order": {"order_id": 1}, "note": "open}',
    b'{"order": {"order_id": 1}',
    b'{"order": {"order_id": 1},}',
    b"{'order': {'order_id': 1}}",
    b'{"order": {"order_id": 01}}',
    b'{"order": {"total_amount": NaN}}',
    b'{"order": {"payment_type": "line\nbreak"}}',
    b'{"order": {"order_id": 1, "order_id": 2}}',
    b'{"order": {"order_id": "1", "order_id": 2}}',
    b'{"order": {"order_id": 1, "order_id": "2"}}',
    b'{"order": {"order_id": 1}, "order": null}',
    b'{"order": {"order_id": 1}, "a.b": {"": [[], [1, "x"]]}}',
    b'\xef\xbb\xbf{"order": {"order_id": 1}}',
    b" ",
]


def generate_corrupted_payloads():
    """Generate payloads by substituting edge cases for marked template values and by truncation."""
    open_positions, spans = [], []
    for marker in re.finditer("[<>]", TEMPLATE):
        if marker[0] == "<":
            open_positions.append(marker.start())
        else:
            spans.append((open_positions.pop(), marker.end()))
    texts = [
        TEMPLATE[:start] + edge_case + TEMPLATE[end:]
        for start, end in spans
        for edge_case in EDGE_CASE_JSON_VALUES
    ]
    texts += [
        TEMPLATE[:end] for end in random.Random(1).sample(range(len(TEMPLATE)), 40)
    ]
    payloads = [
        re.sub("[<>]", "", text).encode() for text in texts + EDGE_CASE_JSON_VALUES
    ]
    return payloads + MALFORMED_PAYLOADS + HANDWRITTEN_PAYLOADS


PAYLOADS = generate_corrupted_payloads()


def parsed(value, **options):
    """Parse ``value`` as a JSON object, returning ``None`` if it is invalid or not an object."""
    try:
        content = json.loads((value or b"").decode(), parse_constant=int, **options)
    except ValueError:
        return None
    return content if isinstance(content, dict) else None


def coerce_to_type(content, data_type, mismatches):
    """Coerce ``content`` to ``data_type``, recording ``mismatches`` for non-string fields."""
    if isinstance(data_type, StructType) and isinstance(content, dict):
        return {
            f.name: coerce_to_type(content.get(f.name), f.dataType, mismatches)
            for f in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(content, list):
        return [
            coerce_to_type(item, data_type.elementType, mismatches) for item in content
        ]
    if data_type == schemas.TEXT:
        return content if isinstance(content, str) else None
    if data_type == schemas.DOUBLE and type(content) in (int, float):
        return float(content)
    limit = {schemas.INT: 2**31, schemas.LONG: 2**63}.get(data_type, 0)
    if type(content) is int and -limit <= content < limit:
        return content
    if content is not None:
        mismatches.append(content)
    return None


def get_expected_outcome(value):
    content, mismatches = parsed(value), []
    if content is None:
        return "not_json_object" if value else "empty"
    document = coerce_to_type(content, schemas.WIRE_DOCUMENT, mismatches)
    if mismatches:
        return "wrong_type"
    return "no_order" if document["order"] is None else "accepted"


@pytest.fixture(scope="module")
def damaged(spark):
    return make_df(
        spark,
        [make_message(n, value) for n, value in enumerate(PAYLOADS)],
        schemas.MESSAGE,
    )


def test_type_mismatch_nulls_only_the_affected_field(damaged):
    decoded_df = messages.decode_messages(damaged).withColumnsRenamed(
        schemas.WIRE_NAMES
    )
    rows = decoded_df.toArrow().to_pylist()
    assert len(rows) == len(PAYLOADS)
    for row in rows:
        expected = coerce_to_type(parsed(row["value"]) or {}, schemas.WIRE_DOCUMENT, [])
        assert {name: row[name] for name in expected} == expected, row["value"]


def test_validation_assigns_first_matching_outcome(damaged):
    for row in messages.validate_messages(damaged).toArrow().to_pylist():
        assert row["outcome"] == get_expected_outcome(row["value"]), row["value"]


@pytest.mark.parametrize(
    "facts", [["payment_type"], ["courier_id", "line_product_id"], list(FACT_FIELDS)]
)
def test_pruned_decoding_matches_full_decoding(damaged, facts):
    full_df = order_facts(messages.decode_messages(damaged))
    pruned_df = messages.message_facts(damaged, facts)
    assert values(pruned_df, "msg_offset", *facts) == values(
        full_df, "msg_offset", *facts
    )


def test_observed_schema_counts_every_value(damaged):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def visit(content, path):
        yield path, type_names.get(type(content), "number")
        if isinstance(content, dict):
            for name, member in content.items():
                yield from visit(member, f"{path}.{name}")
        elif isinstance(content, list):
            for element in content:
                yield from visit(element, f"{path}[]")

    occurrences, message_counts = Counter(), Counter()
    for content in filter(None, map(parsed, PAYLOADS)):
        path_types = [
            pair for name, member in content.items() for pair in visit(member, name)
        ]
        occurrences.update(path_types)
        message_counts.update(set(path_types))
    expected = sorted(
        (*key, count, message_counts[key]) for key, count in occurrences.items()
    )
    assert values(message_drift.observed_schema(damaged)) == expected


def test_lenient_parsing_recovers_product_ids(damaged):
    line_counts = Counter()
    recovered_counts = Counter()
    for value in PAYLOADS:
        items = (parsed(value, parse_float=Decimal) or {}).get("order_items")
        for item in items if isinstance(items, list) else []:
            raw_id = item.get("product_id") if isinstance(item, dict) else None
            is_numeric_string = isinstance(raw_id, str) and re.fullmatch(
                r" *[+-]?\d+(\.\d+)? *", raw_id
            )
            if (is_numeric_string or type(raw_id) in (int, Decimal)) and -(
                2**63
            ) <= Decimal(raw_id) < 2**63:
                line_counts[int(Decimal(raw_id))] += 1
                recovered_counts[int(Decimal(raw_id))] += type(raw_id) is not int
    expected = sorted(
        (product, count, recovered_counts[product])
        for product, count in line_counts.items()
    )
    assert values(message_drift.lines_by_lenient_product_id(damaged)) == expected


def test_encode_decode_round_trip(spark):
    documents_df = make_df(spark, generate_edge_case_tables()["live_orders"]).select(
        schemas.DOCUMENT.names
    )
    decoded_df = messages.decode_messages(messages.encode_documents(documents_df))
    assert values(decoded_df, *documents_df.columns) == values(documents_df)


def test_unquotes_only_valid_numbers_in_numeric_fields(spark):
    payload = b'{"order": {"order_id": "7", "user_id": "007", "discount": " .5", "payment_type": "5"}}'
    messages_df = make_df(spark, [make_message(0, payload)], schemas.MESSAGE)
    repaired = messages_df.select(messages.unquote_numbers(col("value"))).first()[0]
    assert repaired == payload.replace(b'"7"', b"7")
