"""Test report edge cases on inputs small enough to verify by hand."""

from datetime import date, datetime

from orderflow import schemas
from orderflow.operators import (
    accounts,
    customers,
    dashboard,
    delivery,
    inventory,
    sales,
)
from orderflow.operators.documents import flatten
from tests.support import make_df, line, make_order, make_orders_df, values


def table(spark, name, *rows):
    """Build a DataFrame with the named table's schema from tuples of its leading columns."""
    schema = schemas.TABLES[name]
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def test_flatten_expands_nested_structs_and_preserves_arrays(spark):
    nested_df = spark.sql(
        "SELECT struct(struct(1 AS `b.c`) AS a, array(struct(2 AS d)) AS e) `x.y`"
    )
    assert flatten(nested_df).first().asDict(True) == {
        "x.y_a_b.c": 1,
        "x.y_e": [{"d": 2}],
    }


def test_kpi_average_is_weighted_by_archived_order_count_without_live_orders(spark):
    summaries_df = table(
        spark, "archive_summaries", ("a", 1, 1000.0, 1000.0), ("b", 9, 900.0, 100.0)
    )
    totals_df = dashboard.kpi_totals(make_orders_df(spark, []), summaries_df)
    assert values(totals_df) == [(10, 1900.0, 190.0, 0, 0, "$1,900.00", "$190.00")]


def test_top_products_groups_by_name_and_breaks_ties_at_limit(spark):
    products_df = table(
        spark, "products", (1, "Lamp"), (2, "Lamp"), (3, "b"), (4, "Z"), (5, None)
    )
    lines = [
        line(1, 2),
        line(2, 3),
        line(2, -1),
        line(3, 3),
        line(4, 3),
        line(5, 9),
        line(6, 9),
    ]
    top_df = dashboard.top_products(
        make_orders_df(spark, [make_order("a", lines=lines)]), products_df, top=2
    )
    assert values(top_df) == [("Lamp", 4, 1), ("Z", 3, 2)]


def test_rolling_revenue_window_spans_calendar_days_not_rows(spark):
    rows = [
        make_order(str(day), f"2025-04-{day:02d}T00:00:00", float(day))
        for day in (1, 7, 8)
    ]
    trend_df = sales.revenue_trend(make_orders_df(spark, rows))
    assert values(trend_df, "order_date", "revenue_7d", "running_revenue") == [
        (date(2025, 4, 1), 1.0, 1.0),
        (date(2025, 4, 7), 8.0, 8.0),
        (date(2025, 4, 8), 15.0, 16.0),
    ]


def test_back_to_back_deliveries_do_not_overlap(spark):
    def make_trip(start, end):
        details = {
            "status": "Delivered",
            "courier_id": 1,
            "actual_time": f"2025-04-01T{end}:00:00",
        }
        return make_order(
            f"{start}-{end}", f"2025-04-01T{start}:00:00", delivery=details
        )

    trips = [
        make_trip(10, 12),
        make_trip(12, 15),
        make_trip(13, 14),
        make_trip(14, 16),
        make_trip(17, 17),
    ]
    assert values(delivery.peak_load(make_orders_df(spark, trips))) == [
        (1, 4, 2, datetime(2025, 4, 1, 13))
    ]


def test_stockout_starts_at_first_order_exceeding_inventory(spark):
    inventory_df = table(spark, "inventory", (1, 1, 5, datetime(2025, 4, 1, 12)))
    rows = [
        make_order("before-restock", "2025-04-01T11:59:59", lines=[line(1, 99)]),
        make_order("a-empties", lines=[line(1, 2), line(1, 3), line(1, -4)]),
        make_order("b-exceeds", lines=[line(1, 1)]),
        make_order("c-too", lines=[line(1, 2)]),
    ]
    stockouts_df = inventory.find_stockout_orders(
        make_orders_df(spark, rows), inventory_df
    )
    assert values(stockouts_df) == [(1, "b-exceeds", datetime(2025, 4, 1, 12), 2, 3)]


def test_equal_spend_gets_same_rfm_spend_score(spark):
    amounts = [0.1 + 0.2, 0.3, 0.3, 7.0, 9.0]
    rows = [
        make_order(str(n), amount=amount, user_id=n) for n, amount in enumerate(amounts)
    ]
    scores_df = customers.compute_rfm_scores(make_orders_df(spark, rows))
    assert values(scores_df, "spend_score") == [1, 1, 1, 4, 5]


def test_accounts_are_linked_transitively_across_match_keys(spark):
    # All names and addresses are synthetic.
    users_df = table(
        spark,
        "users",
        (4, "Ann", "ann@x.test", "Aston", 30),
        (3, "A. N.", " ANN@x.test ", "Brill", 31),
        (2, "A. N.", "none", "Brill", 31),
        (1, "", "none", "Brill", 31),
    )
    linked_df = accounts.link_accounts(
        users_df, make_orders_df(spark, [make_order("a", user_id=4)])
    )
    assert values(linked_df) == [(1, 1, 1, 0), (2, 2, 3, 1), (3, 2, 3, 1), (4, 2, 3, 1)]
