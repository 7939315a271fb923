"""Test that models beat naive baselines on holdout orders without data leakage."""

from collections import Counter
from datetime import datetime, time, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, transform, when

from orderflow import schemas
from orderflow.models import anomalies, delivery, demand, recommendations, segments
from orderflow.operators.documents import order_lines
from orderflow.plans import predictions
from orderflow.plans.inputs import archived_orders
from orderflow.plans.predictions import HELD_OUT_FROM
from orderflow.sources.store import load_table, load_tables
from tests.support import make_df, line, make_order, make_orders_df, run_sql, values

DAILY_UNITS_SQL = """
    WITH documents AS (SELECT DISTINCT * FROM archived_orders)
    SELECT category, order_date, sum(line.quantity)::BIGINT AS units
    FROM (SELECT order_date, unnest(order_items) AS line FROM documents)
    JOIN products ON products.product_id = line.product_id
    WHERE line.quantity > 0
    GROUP BY ALL
"""


def with_modified_holdout(orders, **overrides):
    """Return ``orders`` with column overrides applied to the holdout rows only."""
    is_holdout = col("order_date") >= HELD_OUT_FROM
    return orders.withColumns(
        {
            name: when(is_holdout, expr).otherwise(col(name))
            for name, expr in overrides.items()
        }
    )


def test_late_delivery_model_meets_auc_threshold(spark, sample_dir):
    scored = predictions.predict_late_delivery(spark, sample_dir).toPandas()
    assert scored.late_probability.between(0, 1).all()
    n_late = scored.is_late.sum()
    n_on_time = (~scored.is_late).sum()
    late_rank_sum = scored.late_probability.rank()[scored.is_late].sum()
    assert (late_rank_sum - n_late * (n_late + 1) / 2) / (n_late * n_on_time) >= 0.72


def test_delivery_hours_model_beats_mean_baseline(spark, sample_dir):
    scored = predictions.predict_delivery_hours(spark, sample_dir).toPandas()
    dimensions = load_tables(spark, sample_dir, "couriers", "users")
    examples_df = delivery.hours_examples(
        archived_orders(spark, sample_dir), *dimensions
    )
    train_df = examples_df.filter(col("order_date") < HELD_OUT_FROM)
    train_mean = train_df.agg(avg("actual_hours")).first()[0]
    mae = (scored.actual_hours - scored.predicted_hours).abs().mean(skipna=False)
    assert mae <= 0.85 * (scored.actual_hours - train_mean).abs().mean()


@pytest.mark.parametrize(
    ("backtest", "prediction", "hidden"),
    [
        (delivery.backtest_lateness, "late_probability", ["actual_time"]),
        (delivery.backtest_hours, "predicted_hours", ["actual_time", "expected_time"]),
    ],
)
def test_holdout_timestamps_do_not_leak_into_predictions(
    spark, awkward_dir, backtest, prediction, hidden
):
    orders_df = archived_orders(spark, awkward_dir)
    shifted_df = with_modified_holdout(
        orders_df, **{name: col(name) + timedelta(3) for name in hidden}
    )
    dimensions = load_tables(spark, awkward_dir, "couriers", "users")
    expected, actual = (
        dict(values(backtest(df, *dimensions, HELD_OUT_FROM), "doc_id", prediction))
        for df in (orders_df, shifted_df)
    )
    assert expected and np.isfinite(list(expected.values())).all()
    assert actual == pytest.approx(expected)


def test_unseen_courier_scores_between_fast_and_slow_couriers(spark):
    def make_shipment(doc_id, day_offset, courier_id, hours, status="Delivered"):
        placed_at = datetime.combine(HELD_OUT_FROM + timedelta(day_offset), time.min)
        expected_time, actual_time = (
            (placed_at + timedelta(hours=n)).isoformat() for n in (36, hours)
        )
        details = {"expected_time": expected_time, "actual_time": actual_time}
        details |= {"status": status, "courier_id": courier_id}
        return make_order(
            doc_id, placed_at.isoformat(), order_date=placed_at.date(), delivery=details
        )

    rows = [
        make_shipment(f"past{n}", -1 - n, n % 2, 10 + 50 * (n % 2)) for n in range(200)
    ]
    rows.append(make_shipment("misdated", -1, 0, -90_000))
    for name, courier_id in (("a-quick", 0), ("b-unknown", 7), ("c-slow", 1)):
        rows.append(make_shipment(name, 0, courier_id, 0))
        rows.append(make_shipment(f"{name}-open", 0, courier_id, 0, "Shipped"))
    orders_df = make_orders_df(spark, rows)
    dimensions = [
        make_df(spark, [], schemas.DIMENSIONS[name]) for name in ("couriers", "users")
    ]

    estimates = values(delivery.backtest_hours(orders_df, *dimensions, HELD_OUT_FROM))
    assert [hours for _, _, hours in estimates] == pytest.approx([10, 35, 60], abs=1)
    risks_df = delivery.open_delivery_risks(orders_df, orders_df, *dimensions)
    fast, unseen, slow = (
        risk for _, risk in values(risks_df, "doc_id", "late_probability")
    )
    assert fast < 0.1 < unseen < 0.9 < slow


def test_forecast_captures_weekly_seasonality_despite_outliers(spark):
    def get_typical_units(day):
        return 200 if day.weekday() == 5 else 100

    days = [HELD_OUT_FROM + timedelta(n) for n in range(-70, 14)]
    rows = [
        make_order(str(day), lines=[line(1, get_typical_units(day))], order_date=day)
        for day in days
    ]
    rows.append(
        make_order(
            "sale", lines=[line(1, 50_000), line(1, -9), None], order_date=days[40]
        )
    )
    rows.append(make_order("undated", lines=[line(1, 50_000)]))
    products_df = make_df(
        spark, [{"product_id": 1, "category": "Home"}], schemas.DIMENSIONS["products"]
    )
    forecast = values(
        demand.forecast_units(make_orders_df(spark, rows), products_df, HELD_OUT_FROM)
    )
    expected = [pytest.approx(get_typical_units(day), rel=0.2) for day in days[-14:]]
    assert [units for *_, units in forecast] == expected


def test_old_sales_contribute_to_forecast(spark):
    rows = [
        make_order(
            "old", lines=[line(1, 100)], order_date=HELD_OUT_FROM - timedelta(80)
        )
    ]
    products_df = make_df(
        spark, [{"product_id": 1, "category": "Home"}], schemas.DIMENSIONS["products"]
    )
    forecast_df = demand.forecast_units(
        make_orders_df(spark, rows), products_df, HELD_OUT_FROM
    )
    assert sum(values(forecast_df, "forecast_units")) > 0


def test_single_co_purchase_creates_rule_when_thresholds_are_disabled(spark):
    baskets = {1: [1], 2: [1, 3], 3: [2]}
    rows = [
        make_order(str(user), user_id=user, lines=map(line, baskets[user]))
        for user in baskets
    ]

    def recommend_for_first_user(**thresholds):
        top_df = recommendations.recommend(
            make_orders_df(spark, rows), top=1, **thresholds
        )
        return values(top_df.filter("user_id = 1"), "product_id")

    assert recommend_for_first_user() == [2]
    assert recommend_for_first_user(min_baskets=1, min_confidence=0) == [3]


def test_forecast_matches_or_beats_seasonal_naive_baseline(spark, sample_dir):
    daily_sales = run_sql(sample_dir, DAILY_UNITS_SQL).to_pylist()
    units = Counter(
        {(row["category"], row["order_date"]): row["units"] for row in daily_sales}
    )
    rows = values(predictions.forecast_category_units(spark, sample_dir))
    assert set(Counter(category for category, *_ in rows).values()) == {14}
    error = baseline_error = 0
    for category, day, actual, forecast in rows:
        assert actual == units[category, day] and forecast >= 0
        baseline_day = HELD_OUT_FROM + timedelta((day - HELD_OUT_FROM).days % 7 - 7)
        error += abs(actual - forecast)
        baseline_error += abs(actual - units[category, baseline_day])
    assert error <= baseline_error


def test_holdout_demand_does_not_leak_into_forecast(spark, awkward_dir):
    orders_df = archived_orders(spark, awkward_dir)
    products_df = load_table(spark, awkward_dir, "products")
    inflated_df = with_modified_holdout(
        orders_df, line_quantity=transform("line_quantity", lambda n: n * 50)
    )
    expected, actual = (
        values(demand.forecast_units(df, products_df, HELD_OUT_FROM), "forecast_units")
        for df in (orders_df, inflated_df)
    )
    assert any(expected) and actual == pytest.approx(expected)


def test_recommendation_hit_rate_matches_or_beats_popularity_baseline(
    spark, sample_dir
):
    lines_df = order_lines(archived_orders(spark, sample_dir), "product_id")
    train, holdout = {}, {}
    for user, product, day in values(
        lines_df.select("user_id", "product_id", "order_date").dropna()
    ):
        (train if day < HELD_OUT_FROM else holdout).setdefault(user, set()).add(product)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_user = {}
    for user, *rec in values(predictions.recommend_products(spark, sample_dir)):
        recs_by_user.setdefault(user, []).append(rec)

    hits = baseline_hits = 0
    for user, purchased in train.items():
        baseline = list(
            islice(
                (product for product in best_sellers if product not in purchased), 10
            )
        )
        ranks, products, scores = zip(*recs_by_user[user], strict=True)
        assert ranks == tuple(range(1, len(baseline) + 1))
        assert scores == tuple(sorted(scores, reverse=True))
        assert len((set(products) - purchased) & buyer_counts.keys()) == len(baseline)
        hits += not holdout.get(user, set()).isdisjoint(products)
        baseline_hits += not holdout.get(user, set()).isdisjoint(baseline)
    assert hits >= baseline_hits


def test_co_purchased_product_outranks_more_popular_product(spark):
    baskets = {1: [1], 2: [1, 2], 3: [1, 2], 4: [1, 2], 5: [1, 2, 3]}
    baskets |= {user: [3] for user in range(6, 10)}
    orders = [
        make_order(str(n), user_id=n, lines=map(line, ids))
        for n, ids in baskets.items()
    ]
    recs_df = recommendations.recommend(make_orders_df(spark, orders)).filter(
        "user_id IN (1, 5, 6)"
    )
    assert values(recs_df.drop("score")) == [(1, 1, 2), (1, 2, 3), (6, 1, 1), (6, 2, 2)]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_segments_explain_at_least_half_of_variance(request, spark, data):
    buyers = predictions.segment_users(spark, request.getfixturevalue(data)).toPandas()
    features = np.log1p(buyers[["order_count", "avg_lines"]]).assign(
        discount=buyers.avg_discount
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(buyers.segment).transform("mean")
    assert set(buyers.segment) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= (scaled**2).to_numpy().sum() / 2


def test_identical_buyers_share_a_segment(spark):
    identical_orders = [make_order(str(user), user_id=user) for user in range(6)]
    assert values(segments.segment_buyers(make_orders_df(spark, identical_orders))) == [
        (user, 1, 0.0, 0.0, 0) for user in range(6)
    ]
    two_profiles_df = make_orders_df(
        spark, [*identical_orders, make_order("again", user_id=5)]
    )
    sizes_df = segments.segment_buyers(two_profiles_df).groupBy("segment").count()
    assert values(sizes_df, "count") == [1, 5]


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    def make_sale(doc_id, units=(1, 2), amount=None, discount=0.0):
        expected_amount = 10.0 * sum(units) * (1 - discount)
        row = make_order(
            doc_id,
            amount=amount or expected_amount,
            lines=[line(1, count) for count in units],
        )
        row["order_info"]["discount"] = discount
        return row

    normal = [
        make_sale(f"n{n}", [1 + n % 3] * (1 + n % 4), discount=n % 2 / 10)
        for n in range(60)
    ]
    injected = [
        make_sale("infinite", amount=float("inf")),
        make_sale("gift", discount=0.9),
    ]
    injected += [make_sale("cheap", amount=1.0), {"doc_id": "blank"}]
    products_df = make_df(
        spark, [{"product_id": 1, "price": 10.0}], schemas.DIMENSIONS["products"]
    )
    orders_df = make_orders_df(spark, normal + injected)
    ranked_df = anomalies.rank_anomalies(orders_df, orders_df, products_df)
    rows = values(ranked_df, "rank_no", "doc_id", "main_reason", "unusual_score")
    assert [row[0] for row in rows] == list(range(1, 65))
    assert [row[1:3] for row in rows[:3]] == [
        ("infinite", "pricing"),
        ("gift", "discount"),
        ("cheap", "pricing"),
    ]
    assert np.isfinite([row[3] for row in rows]).all()
