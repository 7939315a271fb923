"""Test column functions for timestamps, amounts and CSV parsing."""

import csv
import io
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, TimestampType

from orderflow.functions import amounts, times
from orderflow.functions.arrays import sum_of_counts
from orderflow.functions.csv_cells import split_cells, try_cast_cell
from orderflow.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME, struct_type
from tests.support import make_df

pytestmark = pytest.mark.usefixtures("cluster_like")


def apply(spark, column_fn, data_type, inputs):
    df = make_df(
        spark, [{"value": value} for value in inputs], struct_type(value=data_type)
    )
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, data_type, expected):
    assert (
        dict(zip(expected, apply(spark, column_fn, data_type, expected), strict=True))
        == expected
    )


def test_parse_time_accepts_only_producer_format(spark):
    valid = {
        "2025-04-03T08:15:02": datetime(2025, 4, 3, 8, 15, 2),
        "2025-04-03T08:15:02.5": datetime(2025, 4, 3, 8, 15, 2, 500000),
        "2024-02-29T23:59:59.999999999": datetime(2024, 2, 29, 23, 59, 59, 999999),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        None,
        "",
        "2025-04-03",
        "2025-04-03 08:15:02",
        "2025-04-03T08:15:02Z",
        "2025-04-03T08:15:02+02:00",
        "2025-04-03T08:15:02.",
        "2025-04-03T08:15:02\n",
        " 2025-04-03T08:15:02",
        "2025-4-3T8:15:2",
        "2025-02-29T00:00:00",
        "2025-04-03T24:00:00",
        "2025-04-03T23:59:60",
        "0000-01-01T00:00:00",
    ]
    assert_maps(spark, times.parse_time, TEXT, valid | dict.fromkeys(invalid))


def test_hour_start_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 4, 1),
        datetime(1969, 12, 31, 23, 59),
    ]
    assert_maps(
        spark, times.hour_start, TIME, {ts: ts.replace(minute=0) for ts in timestamps}
    )


def test_aware_timestamps_convert_to_naive_utc(spark):
    utc_ts = datetime(2025, 11, 2, 4, 15, 0, 7, tzinfo=UTC)
    assert_maps(
        spark, times.as_utc, TimestampType(), {utc_ts: utc_ts.replace(tzinfo=None)}
    )
    non_utc_ts = utc_ts.astimezone(timezone(timedelta(hours=9)))
    literal = spark.range(1).select(times.time_literal(non_utc_ts)).first()[0]
    assert literal == utc_ts.replace(tzinfo=None)


def test_whole_units_between_truncates_toward_zero(spark):
    noon = datetime(2025, 4, 3, 12)
    seconds_to_minutes = {59.999999: 0, 60: 1, -59.999999: 0, -60: -1, -119.5: -1}
    expected = {
        noon + timedelta(seconds=seconds): minutes
        for seconds, minutes in seconds_to_minutes.items()
    }
    start = times.time_literal(noon)
    assert_maps(
        spark, lambda end: times.whole_units_between(start, end, 60), TIME, expected
    )


def test_money_text_formats_currency(spark):
    expected = {
        1234.5: "$1,234.50",
        -7.0: "$-7.00",
        0.0: "$0.00",
        999999.999: "$1,000,000.00",
    }
    assert_maps(spark, amounts.money_text, DOUBLE, expected)


def test_converts_amounts_to_cents(spark):
    expected = {
        19.99: 1999,
        -0.29: -29,
        0.004: 0,
        None: None,
        float("inf"): None,
        1e300: None,
    }
    assert_maps(spark, amounts.cents, DOUBLE, expected)


def test_sum_of_counts_skips_nulls_and_avoids_int32_overflow(spark):
    inputs = [None, [], [None], [1, None, -3], [2**31 - 1] * 2]
    assert apply(spark, sum_of_counts, ArrayType(INT), inputs) == [
        None,
        None,
        None,
        -2,
        2**32 - 2,
    ]


def test_split_cells_parses_csv_writer_output(spark):
    texts = [
        "plain",
        " spaced ",
        "a,b",
        '12" hose',
        '"',
        "back\\",
        '\\"',
        "#first",
        "灯",
        "",
    ]
    pairs = [(first, second) for first in texts for second in texts]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(pairs)
    lines = buffer.getvalue().splitlines()
    cells = apply(spark, lambda line: split_cells(line, ["a", "b"]), TEXT, lines)
    assert cells == [(first or None, second or None) for first, second in pairs]


def test_split_cells_returns_null_for_malformed_lines(spark):
    lines = ["one", "a,b,c", "a,b,", '"open,b', '"a"x,b', None]
    assert (
        apply(spark, lambda line: split_cells(line, ["a", "b"]), TEXT, lines)
        == [None] * 6
    )


@pytest.mark.parametrize(
    ("declared", "valid", "invalid"),
    [
        (INT, {"-7": -7, "+007": 7}, [" 7", "7.0", "2147483648", "seven"]),
        (LONG, {"2147483648": 2**31}, ["9223372036854775808", "1e3"]),
        (
            DOUBLE,
            {"1": 1.0, "-.5": -0.5, "1e3": 1000.0},
            ["NaN", "Infinity", "1d", "1,5", "1e999"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-3-1", "2025-03-01 0:0"],
        ),
        (
            TIME,
            {"2025-03-09 02:30:00.25": datetime(2025, 3, 9, 2, 30, 0, 250000)},
            ["2025-03-09"],
        ),
    ],
)
def test_try_cast_cell_returns_typed_value_or_null(spark, declared, valid, invalid):
    expected = valid | dict.fromkeys(invalid)
    assert_maps(spark, lambda cell: try_cast_cell(cell, declared), TEXT, expected)
