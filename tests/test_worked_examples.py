"""Test reports on small synthetic inputs with hand-computed results for nulls, ties and limits."""

from datetime import date, datetime

import pytest

from orderflow.plans.catalogue import all_plans
from orderflow.schemas import DELIVERY, DIMENSIONS, ORDER, SUMMARY
from tests.support import line, make_message, make_order, values, write_tables


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a plan on the given orders and dimension row tuples."""

    def run_report(name, live=(), archive=(), **tables):
        for table in tables.keys() & DIMENSIONS.keys():
            tables[table] = [
                dict(zip(DIMENSIONS[table].names, row)) for row in tables[table]
            ]
        data_dir = write_tables(
            tmp_path, live_orders=live, archived_orders=archive, **tables
        )
        return values(all_plans()[name](spark, data_dir))

    return run_report


def make_order_doc(doc_id, *lines, **fields):
    """Build an order document, assigning each flat field to the struct it belongs to."""
    row = make_order(doc_id, lines=lines, delivery={})
    struct_by_field = dict.fromkeys(DELIVERY.names, row["delivery"])
    struct_by_field |= dict.fromkeys(ORDER.names, row["order_info"])
    for name, value in fields.items():
        struct_by_field.get(name, row)[name] = value
    return row


def make_product(product_id, warehouse_id=None, category=None, price=None, cost=None):
    return product_id, f"p{product_id}", category, price, cost, warehouse_id


def make_user(user_id, location=None, age=None, signup_date=None):
    return user_id, None, None, location, age, signup_date


def make_valid_order(doc_id, *lines, **fields):
    """Build an order that passes all validation rules, then apply the given overrides."""
    defaults = {"discount": 0.0, "payment_type": "Cash", "status": "Pending"}
    return make_order_doc(doc_id, *lines or [line(1)], **defaults | fields)


def test_payment_types_match_exactly_and_break_ties_by_code_point(report):
    payment_types = ["cash", "Cash", "", "Wallet", "Wallet", None]
    live = [
        make_order_doc(str(n), payment_type=payment_type)
        for n, payment_type in enumerate(payment_types)
    ]
    assert report("payment_breakdown", live) == [
        ("", 1, 0.2, 2),
        ("Cash", 1, 0.2, 3),
        ("Wallet", 2, 0.4, 1),
        ("cash", 1, 0.2, 4),
    ]


def test_hourly_window_start_is_inclusive(report):
    times = [
        "2025-04-01T08:59:59.999999",
        "2025-04-01T09:00:00",
        "2025-04-01T09:30:00",
        "09:00",
    ]
    live = [
        make_order_doc(time, order_time=time, status="Pending") for time in times
    ] + [make_order_doc("no status")]
    assert report("delivery_timeline", live) == [
        (datetime(2025, 4, 1, 8), "Pending", 1),
        (datetime(2025, 4, 1, 9), "Pending", 2),
    ]


def test_courier_report_includes_only_known_couriers_with_orders(report):
    live = [
        make_order_doc(str(n), courier_id=courier_id)
        for n, courier_id in enumerate([1, 1, 2, 9, None])
    ]
    couriers = [
        (1, "Ash", "North", 4.5),
        (2, "Ash", None, None),
        (3, "Idle", "South", 1.0),
    ]
    assert report("orders_by_courier", live, couriers=couriers) == [
        (1, "Ash", "North", 4.5, 2),
        (2, "Ash", None, None, 1),
    ]


def test_warehouses_are_grouped_by_location(report):
    live = [
        make_order_doc("a", line(1), line(1), line(2), line(3), line(9), None),
        make_order_doc("b", line(2), line(4)),
    ]
    products = [make_product(n, n) for n in (1, 2, 3, 4)]
    warehouses = [(1, "Leeds"), (2, "Leeds"), (3, None), (4, "leeds")]
    assert report(
        "orders_by_warehouse", live, products=products, warehouses=warehouses
    ) == [
        ("Leeds", 4, 2),
        ("leeds", 1, 1),
    ]


def test_null_lines_and_orders_without_lines_are_listed(report):
    live = [
        make_order_doc("a", None, line(7, 3, 2.5), quantity=2, order_time="noon"),
        {"doc_id": "blank"},
    ]
    assert report("list_order_lines", live) == [
        ("a", 1, 1, "noon", 2, None, None, None, None),
        ("a", 2, 1, "noon", 2, None, 7, 3, 2.5),
        ("blank", 0, None, None, None, None, None, None, None),
    ]


def test_enrichment_preserves_unmatched_lines(report):
    live = [make_order_doc("a", line(None), line(1, 2, 3.0), line(2), line(9))]
    products = [make_product(1, 5, "Home", 4.0), make_product(2, 6)]
    assert report(
        "enrich_order_lines", live, products=products, warehouses=[(5, "Leeds")]
    ) == [
        ("a", 2, 1, 2, 3.0, "p1", "Home", 4.0, 5, "Leeds"),
        ("a", 3, 2, 1, 10.0, "p2", None, None, 6, None),
        ("a", 4, 9, 1, 10.0, None, None, None, None, None),
    ]


def test_reconciliation_tolerates_differences_below_one_cent(report):
    lines = line(1, 3, 4.0), line(2, -1, 4.0)
    live = [
        make_order_doc("close", *lines, discount=0.25, total_amount=6 + 1 / 128),
        make_order_doc("off", *lines, discount=0.25, total_amount=6 + 1 / 64),
        make_order_doc("odd discount", *lines, discount=2.0, total_amount=-8.0),
        make_order_doc("no lines", discount=0.0),
        make_order_doc("no price", line(1, price=None), discount=0.0),
        make_order_doc("no discount", *lines),
    ]
    assert report("reconcile_order_totals", live) == [
        ("no discount", "uncheckable", 10.0, None, None),
        ("no lines", "uncheckable", 10.0, None, None),
        ("no price", "uncheckable", 10.0, None, None),
        ("off", "mismatch", 6.015625, 6.0, 0.015625),
    ]


def test_order_quantity_is_checked_against_line_count_not_units(report):
    live = [
        make_order_doc("right", line(1, 5), None, quantity=2),
        make_order_doc("units", line(1, 5), quantity=5),
        make_order_doc("no array", quantity=1, order_items=None, order_id=None),
        make_order_doc("unstated", line(1)),
    ]
    assert report("check_line_counts", live) == [
        ("no array", None, 1, 0),
        ("units", 1, 5, 1),
    ]


def test_validation_rules_are_evaluated_independently(report):
    live = [
        make_valid_order("at the limits", total_amount=0.0, discount=1.0),
        make_valid_order(
            "a", user_id=None, order_time="2025-02-30T00:00:00", total_amount=-0.01
        ),
        make_valid_order("b", discount=1.01, payment_type="cash", status=None),
        make_valid_order("c", line(1, 0), line(2) | {"order_id": 2}),
        make_valid_order("d", order_items=[]),
    ]
    assert report("validate_order_documents", live) == [
        *[("a", rule) for rule in ("bad_amount", "bad_time", "missing_id")],
        *[("b", rule) for rule in ("bad_discount", "bad_payment", "bad_status")],
        *[("c", rule) for rule in ("bad_line", "id_mismatch")],
        ("d", "no_lines"),
    ]


def test_fault_rates_use_weeks_starting_on_monday(report):
    live = [
        make_valid_order("sunday", order_time="2025-04-06T23:59:59", status="lost"),
        make_valid_order("tuesday"),
    ]
    archive = [
        make_valid_order("monday", order_time="2025-04-07T00:00:00"),
        make_valid_order("tuesday", status="lost"),
    ]
    rates = report("weekly_fault_rates", live, archive)
    assert len(rates) == 2 * 9
    assert [row for row in rates if row[3]] == [
        (date(2025, 3, 31), 2, "bad_status", 1, 0.5)
    ]


def test_lag_of_exactly_one_hour_is_not_late(report):
    noon = datetime(2025, 5, 1, 12)
    times = ["12:00:01", "11:59:50", "11:00:00", "10:59:59.5"]
    messages = [
        make_message(n, make_order("", f"2025-05-01T{time}"), noon)
        for n, time in enumerate(times)
    ]
    messages.append(make_message(9, b"broken", datetime(2025, 5, 1, 13)))
    assert report("message_lag_by_hour", order_messages=messages) == [
        (noon, 4, 0, 1, 1, 1805.0, 3600.5),
        (datetime(2025, 5, 1, 13), 1, 1, 0, 0, None, None),
    ]


def test_offset_gaps_count_as_missing_messages(report):
    first_time = datetime(2025, 5, 1)
    last_time = datetime(2025, 5, 2)
    messages = [
        make_message(3, b"ab", last_time),
        make_message(7, b"c", first_time),
        make_message(0, None, first_time, 1),
    ]
    assert report("audit_topic_offsets", order_messages=messages) == [
        (0, 2, 3, 7, 3, first_time, last_time, 3),
        (1, 1, 0, 0, 0, first_time, first_time, 0),
    ]


def test_csv_preview_uses_last_valid_record_per_id(report):
    csv_lines = [
        "courier_id,name,region,rating",
        "1,Old,X,1",
        "1,Ash,North,",
        "2,Bo,,2",
        "x,Bad,,",
    ]
    rows = [
        {"file_name": "f", "line_no": n, "line_text": text, "dim_name": "couriers"}
        for n, text in enumerate([*csv_lines, "3,Cy,,3.5"], 1)
    ]
    couriers = [(1, "Ash", None, 4.0), (3, "Cy", None, 3.0)]
    assert report(
        "preview_dimension_csv", dimension_csv_lines=rows, couriers=couriers
    ) == [
        ("couriers", "name", "inserted", 1),
        ("couriers", "name", "unchanged", 2),
        *[
            ("couriers", "rating", change_type, 1)
            for change_type in ("changed", "cleared", "inserted")
        ],
        *[
            ("couriers", "region", change_type, 1)
            for change_type in ("filled", "inserted", "unchanged")
        ],
    ]


def test_null_foreign_keys_are_not_orphans(report):
    live = [
        make_order_doc(
            "a", line(9), line(9), line(1), line(None), user_id=7, courier_id=8
        ),
        make_order_doc("b", line(9), line(2), user_id=None),
    ]
    assert report(
        "find_orphan_references", live, products=[make_product(1, 6), make_product(2)]
    ) == [
        ("courier", 8, 1, 1),
        ("product", 9, 3, 2),
        ("user", 7, 1, 1),
        ("warehouse", 6, 1, 1),
    ]


def test_resent_orders_match_on_order_id_user_and_raw_timestamp(report):
    live = [
        make_order_doc("b", total_amount=None),
        make_order_doc("B"),
        make_order_doc("other user", user_id=2),
    ]
    live += [make_order_doc("same instant", order_time="2025-04-01T12:00:00.0")]
    archive = [
        make_order_doc("b"),
        make_order_doc("c"),
        make_order_doc("x", user_id=None),
        make_order_doc("y", user_id=None),
    ]
    assert report("find_resent_orders", live, archive) == [
        ("b", "B", 3, None),
        ("c", "B", 3, 10.0),
    ]


def test_order_id_counts_as_reused_when_user_or_timestamp_differs(report):
    live = [
        make_order_doc("a"),
        make_order_doc("copy", order_time="2025-04-01T12:00:00.0"),
        make_order_doc("no user", user_id=None),
    ]
    live += [make_order_doc("c", order_id=2), make_order_doc("d", order_id=2)]
    archive = [make_order_doc("later", order_time="2025-04-02T00:00:00")]
    assert report("find_reused_order_ids", live, archive) == [
        (1, 2, 3, datetime(2025, 4, 1, 12), datetime(2025, 4, 2))
    ]


def test_price_drift_ignores_differences_below_half_a_cent(report):
    lines = [line(1, price=p) for p in (8.0, 8.0, 11.0, None)] + [
        line(2, price=8.004),
        line(3),
    ]
    products = [make_product(1, price=8.0), make_product(2, price=8.0), make_product(3)]
    assert report(
        "find_price_drift", [make_order_doc("a", *lines)], products=products
    ) == [(1, 8.0, 3, 1, 8.0, 9.0, 11.0)]


def test_archived_flags_are_reconciled_with_archive(report):
    live = [
        make_order_doc(doc_id, archived=True) for doc_id in ("fine", "lost", "twice")
    ]
    live += [make_order_doc("null"), make_order_doc("new")]
    archive = [
        make_order_doc(doc_id)
        for doc_id in ("fine", "twice", "twice", "null", "purged")
    ]
    assert report("audit_archived_flags", live, archive) == [
        ("lost", "flagged_not_archived", 0, 10.0),
        ("null", "archived_not_flagged", 1, 10.0),
        ("twice", "archived_repeatedly", 2, 10.0),
    ]


def test_archive_audit_reports_overcounts_from_summaries_and_duplicates(report):
    archive = [
        make_order_doc("a"),
        make_order_doc("a"),
        make_order_doc("b", total_amount=None),
    ]
    runs = [("s1", 4, 9.0, None, 1.0, 5.0), ("s2", 1)]
    summaries = [dict(zip(SUMMARY.names, run)) for run in runs]
    assert report(
        "audit_archive_summaries", [], archive, archive_summaries=summaries
    ) == [
        ("archive_documents", 2, 10.0, 10.0, 10.0, 0),
        ("archive_rows", 3, 20.0, 10.0, 10.0, 1),
        ("summaries", 5, 9.0, 1.0, 5.0, 3),
    ]


def test_delivery_delays_are_truncated_toward_zero(report):
    def make_delivery_order(actual_time, status="Delivered"):
        times = {
            "expected_time": "2025-04-01T12:00:00",
            "actual_time": f"2025-04-01T{actual_time}",
        }
        return make_order_doc(actual_time, status=status, courier_id=9, **times)

    live = [
        *map(make_delivery_order, ["11:58:30", "12:00:59", "12:10:00"]),
        make_delivery_order("23:00:00", "Shipped"),
    ]
    assert report("delivery_delay_by_courier", live) == [
        (9, None, None, 3, 1, 3.0, 10, 10)
    ]


def test_order_due_at_cutoff_is_not_overdue(report):
    def make_due_order(doc_id, due_time, status="Pending", **fields):
        return make_order_doc(
            doc_id, status=status, expected_time=f"2025-04-30T{due_time}", **fields
        )

    live = [make_due_order("b", "16:00:01"), make_due_order("a", "16:00:01", "Shipped")]
    live += [make_due_order("c", "17:59:59", courier_id=1)]
    live += [
        make_due_order("now", "18:00:00"),
        make_due_order("done", "01:00:00", "Delivered"),
    ]
    assert report("overdue_deliveries", live, couriers=[(1, "Ash")]) == [
        ("a", "Shipped", None, None, 1, 1),
        ("b", "Pending", None, None, 1, 2),
        ("c", "Pending", 1, "Ash", 0, 1),
    ]


def test_order_counts_as_split_across_warehouses_in_same_location(report):
    live = [
        make_order_doc("split", line(1, 3), line(2, -1)),
        make_order_doc("whole", line(1, None), line(9)),
    ]
    live += [make_order_doc("homeless", line(1), user_id=2)]
    tables = {
        "products": [make_product(1, 1), make_product(2, 2)],
        "warehouses": [(1, "Leeds"), (2, "Leeds")],
        "users": [make_user(1, "York"), make_user(2)],
    }
    assert report("shipping_lanes", live, **tables) == [("Leeds", "York", 2, 3, 2, 1)]


def test_inventory_is_grouped_by_product_dimension_warehouse(report):
    tables = {
        "inventory": [(1, 2, 10), (2, 1, -2), (3, 1, None), (9, 1, 50)],
        "products": [
            make_product(1, 1, cost=1.5),
            make_product(2, 1),
            make_product(3, 1, cost=9.0),
        ],
        "warehouses": [(1, "Leeds", 16), (2, "York", 0)],
    }
    assert report("inventory_by_warehouse", **tables) == [
        (1, "Leeds", 3, 8, 15.0, 0.5),
        (2, "York", 0, 0, 0.0, None),
    ]


def test_warehouse_comparison_is_null_safe(report):
    products = [make_product(1), make_product(2, 5), make_product(3, 5)]
    inventory = [(1, None, 1), (2, None, 2), (4, 6, 4)]
    assert report(
        "check_inventory_placement", products=products, inventory=inventory
    ) == [
        (2, "other_warehouse", 5, None, 2),
        (3, "no_inventory", 5, None, None),
        (4, "no_product", None, 6, 4),
    ]


def test_stock_cover_uses_positive_quantities_from_four_full_weeks(report):
    times = ["01T23:59:59", "02T00:00:00", "29T23:59:59", "30T00:00:00"]
    live = [
        make_order_doc(t, line(1, 7), line(1, -5), order_time=f"2025-04-{t}")
        for t in times
    ]
    assert report("stock_cover_days", live, inventory=[(1, 1, -3), (2, 1, 5)]) == [
        (1, -3, 14, 0.5, -6.0),
        (2, 5, 0, 0.0, None),
    ]


def test_restock_adds_safety_stock_for_variable_demand(report):
    days = [f"2025-04-{day:02d}T12:00:00" for day in range(2, 30)]
    live = [make_order_doc(day, line(1), line(2), order_time=day) for day in days]
    live.append(make_order_doc("spike", line(3, 28), order_time=days[0]))
    # Product 3's daily demand has mean 1 and variance 27: 7 + 1.645 * sqrt(27 * 7) is about 29.6.
    assert report(
        "suggest_restock", live, inventory=[(1, 5, 7), (2, 5, 6), (3, 5, 7)]
    ) == [
        (2, 5, 6, 1.0, 7, 1),
        (3, 5, 7, 1.0, 30, 23),
    ]


def test_margins_include_subtotals_and_ignore_invalid_discounts(report):
    live = [make_order_doc("april", line(1, 2, 10.0), line(2), discount=0.5)]
    archive = [
        make_order_doc(
            "march", line(1, 1, 10.0), discount=1.5, order_time="2025-03-31T23:59:59"
        )
    ]
    products = [
        make_product(1, category="Home", cost=3.0),
        make_product(2, category="Home"),
    ]
    assert report("category_margin_by_month", live, archive, products=products) == [
        (None, None, 3, 20.0, 9.0, 11.0),
        (None, "Home", 3, 20.0, 9.0, 11.0),
        ("2025-03", None, 1, 10.0, 3.0, 7.0),
        ("2025-03", "Home", 1, 10.0, 3.0, 7.0),
        ("2025-04", None, 2, 10.0, 6.0, 4.0),
        ("2025-04", "Home", 2, 10.0, 6.0, 4.0),
    ]


def test_top_three_products_break_ties_by_product_id(report):
    monday = date(2025, 3, 31)
    lines = [line(4, 2), line(3), line(2), line(1, 5), line(1, -4)]
    archive = [make_order_doc("a", *lines, order_date=date(2025, 4, 6))] * 2 + [
        make_order_doc("undated", line(3, 9))
    ]
    products = [make_product(n, category="Home") for n in (1, 2, 3, 4)]
    assert report("top_products_per_category", [], archive, products=products) == [
        (monday, "Home", 1, 4, "p4", 2),
        (monday, "Home", 2, 1, "p1", 1),
        (monday, "Home", 3, 2, "p2", 1),
    ]


def test_revenue_concentration_rounds_prices_before_multiplying(report):
    lines = (
        line(3, 2, 1.004),
        line(2, 1, 1.0),
        line(1, 1, 1.0),
        line(4, -1),
        line(5, None),
    )
    assert report(
        "product_revenue_concentration", [], [make_order_doc("a", *lines)] * 2
    ) == [
        (1, 100, 2, 0.75),
        (2, 100, 3, 1.0),
        (3, 200, 1, 0.5),
    ]


def test_order_gaps_round_down_and_break_ties_by_doc_id(report):
    live = [
        make_order_doc("b"),
        make_order_doc("a"),
        make_order_doc("c", order_time="2025-04-01T12:00:01.9"),
    ]
    live += [
        make_order_doc("undated", order_time=""),
        make_order_doc("nobody", user_id=None),
    ]
    assert report("repeat_order_gaps", live, [make_order_doc("c", user_id=2)]) == [
        ("a", 1, 1, None, None),
        ("b", 1, 2, "a", 0),
        ("c", 1, 3, "b", 1),
    ]


def test_cohort_retention_uses_calendar_months(report):
    users = [
        make_user(1, signup_date=date(2025, 3, 31)),
        make_user(2, signup_date=date(2025, 3, 1)),
        make_user(3),
    ]
    days = ["02-28", "03-01", "04-01", "04-30"]
    live = [make_order_doc(day, order_time=f"2025-{day}T00:00:00") for day in days] + [
        make_order_doc("x", user_id=3)
    ]
    assert report("signup_cohort_retention", live, users=users) == [
        ("2025-03", 0, 2, 1, 1, 0.5),
        ("2025-03", 1, 2, 1, 2, 0.5),
    ]


def test_each_order_is_assigned_to_one_location_and_age_band(report):
    users = [
        make_user(1, "York", 39),
        make_user(2, "York", 30),
        make_user(3, "York", -1),
    ]
    live = [
        make_order_doc(str(user_id), user_id=user_id) for user_id in (1, 2, 3, 9, None)
    ]
    live += [
        make_order_doc("a", total_amount=None),
        make_order_doc("b", total_amount=None),
    ]
    assert report("revenue_by_location_and_age", live, users=users) == [
        (None, None, 2, 1, 20.0, 10.0),
        ("York", None, 1, 1, 10.0, 10.0),
        ("York", 30, 4, 2, 20.0, 5.0),
    ]
