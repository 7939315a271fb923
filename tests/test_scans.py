"""Test that reports read only the required Parquet leaf columns and avoid extra shuffles."""

import re

import pytest

from orderflow.plans.catalogue import all_plans
from tests.support import CLUSTER_LIKE_SETTINGS, settings

# Report name -> (leaf columns read from the order tables, number of hash-partitioned shuffles).
EXPECTED_SCANS = {
    "kpi_totals": ({"total_amount", "status"}, 0),
    "payment_breakdown": ({"payment_type"}, 1),
    "delivery_timeline": ({"order_time", "status"}, 1),
    "orders_by_courier": ({"courier_id"}, 2),
    "top_products": ({"product_id", "quantity"}, 3),
    "check_line_counts": ({"doc_id", "order_id", "quantity"}, 0),
    "enrich_order_lines": ({"doc_id", "product_id", "quantity", "price"}, 4),
    "stock_cover_days": ({"order_time", "product_id", "quantity"}, 2),
    "daily_revenue_trend": ({"doc_id", "order_time", "total_amount"}, 2),
    "approx_active_buyers": ({"user_id", "order_date"}, 1),
    "top_products_per_category": (
        {"doc_id", "order_date", "product_id", "quantity"},
        5,
    ),
}


@pytest.fixture
def explained(spark, awkward_dir, capsys):
    """Return a function that captures a report's physical plan without auto-broadcast joins."""

    def explain(name):
        with settings(
            spark,
            CLUSTER_LIKE_SETTINGS | {"spark.sql.maxMetadataStringLength": "10000"},
        ):
            all_plans()[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_report_prunes_columns_and_avoids_extra_shuffles(explained, name):
    plan = explained(name)
    read_schemas = re.findall(
        r"(?:live|archived)_orders\.parquet.*ReadSchema: (.*)", plan
    )
    leaf_columns = {
        leaf
        for schema in read_schemas
        for leaf in re.findall(r"(\w+):(?!struct|array)", schema)
    }
    assert (leaf_columns, plan.count("Exchange hashpartitioning")) == EXPECTED_SCANS[
        name
    ]


def test_null_filters_are_pushed_down(explained):
    assert "PushedFilters: [IsNotNull(order_info.payment_type)]" in explained(
        "payment_breakdown"
    )


def test_documents_are_partially_deduplicated_before_shuffle(explained):
    partial_dedup_pattern = (
        r"Exchange hashpartitioning\(doc_id.*\n.*WindowGroupLimit .*Partial"
    )
    assert re.search(partial_dedup_pattern, explained("daily_revenue_trend"))
