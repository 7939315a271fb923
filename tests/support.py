"""Helpers for building small test tables and comparing results."""

import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderflow import schemas
from orderflow.operators.documents import order_facts
from orderflow.operators.joins import BROADCAST_SETTING
from orderflow.plans.catalogue import build_plan_sql

# Disable broadcast joins and partition coalescing, and use a time zone with a DST change in March.
CLUSTER_LIKE_SETTINGS = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def started_together(request, parameter, check):
    """Run ``check`` concurrently for each value of ``parameter`` and yield futures keyed by value.

    Values come from the selected tests that use the requesting fixture. Small Spark jobs
    spend most of their time in query planning, so running several at once saves minutes.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    param_values = dict.fromkeys(test.callspec.params[parameter] for test in tests)
    pool = ThreadPoolExecutor(6)
    try:
        yield {value: pool.submit(check, value) for value in param_values}
    finally:
        pool.shutdown(cancel_futures=True)


def line(product_id, quantity=1, price=10.0):
    return {"product_id": product_id, "quantity": quantity, "price": price}


def make_order(
    doc_id, time="2025-04-01T12:00:00", amount=10.0, user_id=1, lines=(), **columns
):
    """Build a stored order record. ``columns`` sets top-level columns such as ``archived``."""
    info = {
        "order_id": 1,
        "user_id": user_id,
        "order_time": time,
        "total_amount": amount,
    }
    return {"doc_id": doc_id, "order_info": info, "order_items": list(lines), **columns}


def make_message(offset, payload, arrival=datetime(2025, 5, 1), partition=0):
    """Build a message from raw bytes, or from a stored order by serializing it to JSON."""
    if isinstance(payload, dict):
        fields = zip(
            schemas.WIRE_DOCUMENT.names, map(payload.get, schemas.DOCUMENT.names)
        )
        payload = json.dumps(dict(fields)).encode()
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": arrival,
        "value": payload,
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.STORED_ORDER):
    """Create a DataFrame from dictionaries, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_orders_df(spark, rows):
    return order_facts(make_df(spark, rows))


def publish_messages(topic, *messages):
    """Atomically add a Parquet file of messages to the topic's directory."""
    topic_dir = Path(topic.path)
    filename = f"{uuid.uuid4().hex}.parquet"
    topic_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(messages, schemas.MESSAGE), topic_dir / f"_{filename}"
    )
    (topic_dir / f"_{filename}").rename(topic_dir / filename)


def write_tables(folder, **tables):
    """Write a snapshot of every table in ``schemas.TABLES``; omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, sql):
    """Run a DuckDB query against a snapshot and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or as sorted values if one column is given."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()),
        key=_null_safe_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _null_safe_sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, [_null_safe_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_matches_sql(result_df, plan_name, data_dir):
    """Assert that a plan's result has the same columns, types and rows as its reference SQL."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, build_plan_sql(plan_name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sorted_tables = (
        sorted(table.to_pylist(), key=_null_safe_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables, strict=True):
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def count_rows_per_shuffle(spark, build_df):
    """Run ``build_df`` and return the row count of each shuffle, including those in checkpoints."""
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as spy:
        result_df = build_df()
    result_df.collect()
    executed_dfs = [*(call.args[0] for call in spy.call_args_list), result_df]
    return [
        n
        for df in executed_dfs
        for n in _iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan())
    ]


def _iter_shuffle_row_counts(plan):
    node_type = plan.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _iter_shuffle_row_counts(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_shuffle_row_counts(plan.plan())
    for index in range(plan.children().size()):
        yield from _iter_shuffle_row_counts(plan.children().apply(index))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_after(monkeypatch, owner, method, calls=1):
    """Patch ``owner.method`` to crash after completing ``calls`` calls, and expect that crash."""
    original = getattr(owner, method)
    completed_calls = []

    def call_then_crash(*args, **kwargs):
        result = original(*args, **kwargs)
        completed_calls.append(method)
        if len(completed_calls) == calls:
            raise SimulatedCrash(method)
        return result

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, call_then_crash)
        try:
            yield
        except Exception as error:
            if not isinstance(error, SimulatedCrash) and "SimulatedCrash" not in str(
                error
            ):
                raise
        else:
            raise AssertionError(
                f"{method} was called only {len(completed_calls)} times"
            )
