"""Tests for the ML models: accuracy on held-out data and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from stallhouse import tables
from stallhouse.models import (
    categories,
    demand,
    feed_anomalies,
    lapse,
    recommendations,
    segments,
)
from stallhouse.queries import models
from stallhouse.queries.calendar import YEAR_START
from tests.building import START, day, make_df, product, seller
from tests.comparing import assert_rows, run_reference_query


def recommendations_beat_the_best_sellers(spark, folder):
    recommended = defaultdict(set)
    for row in models.product_recommendations(spark, folder).collect():
        recommended[row.customer_id].add(row.product_id)
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    for line in run_reference_query(folder, "gold_order_lines"):
        if line["seller_id"] is not None:
            purchases = (
                train_purchases
                if line["order_timestamp"] < YEAR_START
                else test_purchases
            )
            purchases[line["customer_id"]].add(line["product_id"])
    buyer_counts = Counter(
        product_id for purchased in train_purchases.values() for product_id in purchased
    )
    ranking = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )

    assert recommended.keys() == train_purchases.keys()
    hits = baseline_hits = 0
    for customer_id, purchased in train_purchases.items():
        assert len((recommended[customer_id] & buyer_counts.keys()) - purchased) == 10
        best_sellers = [
            item for item in ranking[: len(purchased) + 10] if item not in purchased
        ]
        hits += not test_purchases[customer_id].isdisjoint(recommended[customer_id])
        baseline_hits += not test_purchases[customer_id].isdisjoint(best_sellers[:10])
    assert hits >= 1.05 * baseline_hits > 0


def lapses_are_ranked_and_calibrated(spark, folder):
    held_out = (
        models.customer_lapse_model(spark, folder)
        .filter("row_role = 'test'")
        .toPandas()
    )
    churned_scores = held_out.lapse_probability[held_out.lapsed].to_numpy()
    retained_scores = held_out.lapse_probability[~held_out.lapsed].to_numpy()
    assert np.greater.outer(churned_scores, retained_scores).mean() >= 0.78
    assert held_out.lapse_probability.mean() == pytest.approx(
        held_out.lapsed.mean(), abs=0.07
    )


def categories_are_mostly_right(spark, folder):
    held_out = (
        models.product_category_model(spark, folder)
        .filter("row_role = 'test'")
        .toPandas()
    )
    assert (held_out.predicted_category == held_out.known_category).mean() >= 0.8


def segments_are_compact(spark, folder):
    customers = models.customer_segments(spark, folder).toPandas()
    features = np.log1p(
        customers[["recency_days", "total_orders", "total_spent"]].to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == customers.segment).mean() >= 0.95
    assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.38 * (
        features**2
    ).sum()


def the_forecast_beats_the_previous_quarter(spark, folder):
    sellers = models.seller_demand_forecast(spark, folder).toPandas()
    assert sellers.forecast_orders.between(0, np.inf, inclusive="left").all()
    errors = sellers[["forecast_orders", "previous_orders"]].sub(
        sellers.actual_orders, axis=0
    )
    assert errors.forecast_orders.abs().sum() < errors.previous_orders.abs().sum()


@pytest.mark.parametrize(
    "claim",
    [
        recommendations_beat_the_best_sellers,
        lapses_are_ranked_and_calibrated,
        categories_are_mostly_right,
        segments_are_compact,
        the_forecast_beats_the_previous_quarter,
    ],
)
def test_model_quality_on_largest_sample(spark, data_dir, side_by_side, claim):
    side_by_side(lambda claim: claim(spark, str(data_dir / "sf0.1")))


def test_category_model_fits_only_training_split_and_is_saved(spark, tmp_path):
    labelled = [("a", "kettle", "Home"), ("b", "novel", "books "), ("c", "?", "Home")]
    labelled += [(f"{n}0", "KETTLE", "Beauty") for n in range(5)]
    products = make_df(
        spark, "product_id string, name string, category string", labelled
    )
    uncategorised = [
        product(" x ", name="kettle", category="Toys"),
        product("x", name="A Novel", category=None, load_datetime=day(1)),
        product("nameless", name=" ", category=None),
    ]
    bronze = make_df(spark, tables.BRONZE_PRODUCT, uncategorised)
    path = str(tmp_path / "model")

    predictions = categories.suggest_categories(products, bronze, path).filter(
        "row_role != 'train'"
    )
    expected = [("suggest", "books"), *[("test", "home")] * 5]
    assert_rows(predictions, "row_role predicted_category", expected)
    saved_model_predictions = categories.suggest_with_saved_model(bronze, path)
    assert_rows(
        saved_model_predictions, "product_id predicted_category", [("x", "books")]
    )


def test_churn_scores_ignore_future_events_and_held_out_labels(spark, tmp_path):
    orders = [(f"{n}a", day(-300 - n)) for n in range(6)] + [("held out 0", day(-100))]
    orders += [
        (f"{n}b", day(day_offset)) for n in range(6) for day_offset in (-n - 1, 5)
    ]

    def make_events(extra_orders=(), clicks=()):
        all_orders = [*orders, *extra_orders]
        return (
            make_df(
                spark, "customer_id string, order_timestamp timestamp_ntz", all_orders
            ),
            make_df(spark, "user_id string, event_timestamp timestamp_ntz", clicks),
        )

    def collect_scores(df):
        return {row.customer_id: row.lapse_probability for row in df.collect()}

    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    baseline = collect_scores(lapse.predict_churn(*make_events(), START, first_path))
    assert baseline["0a"] > 0.5 > baseline["0b"]
    with_future = make_events(
        [("held out 0", START), ("new", day(1))], [("0a", START), (None, day(-1))]
    )
    assert collect_scores(
        lapse.predict_churn(*with_future, START, second_path)
    ) == pytest.approx(baseline)
    assert collect_scores(
        lapse.score_with_saved_model(*make_events(), START, first_path)
    ) == pytest.approx(baseline)


def test_churn_model_handles_no_churned_customers(spark, tmp_path):
    rows = [
        (customer_id, day(day_offset)) for customer_id in "ab" for day_offset in (-1, 1)
    ]
    orders = make_df(spark, "customer_id string, order_timestamp timestamp_ntz", rows)
    clicks = make_df(spark, "user_id string, event_timestamp timestamp_ntz", [])
    predictions = lapse.predict_churn(orders, clicks, START, str(tmp_path / "model"))
    assert_rows(predictions, "lapse_probability", [0.0, 0.0])


def test_customers_with_identical_features_share_one_segment(spark):
    schema = "customer_id string, recency_days int, total_orders bigint, total_spent decimal(38,2)"
    totals = make_df(
        spark, schema, [(customer_id, 0, 1, Decimal(0)) for customer_id in "abc"]
    )
    assert (
        len({row.segment for row in segments.segment_customers(totals).collect()}) == 1
    )


def test_forecast_does_not_leak_target_quarter(spark):
    order_counts = {
        datetime(2024, 10, 1): 4,
        datetime(2025, 3, 31, 23): 4,
        datetime(2025, 4, 1): 50,
    }
    rows = [
        ("s1", f"{time}-{n}", time)
        for time, count in order_counts.items()
        for n in range(count)
    ]
    rows += [("new", "x", datetime(2025, 5, 1)), (None, "y", datetime(2025, 1, 1))]
    schema = "seller_id string, order_id string, order_timestamp timestamp_ntz"
    forecast = demand.forecast_seller_demand(
        make_df(spark, schema, rows * 2), date(2025, 4, 1)
    )
    columns = "seller_id previous_orders actual_orders forecast_orders"
    assert_rows(forecast, columns, [("s1", 4, 50, 4.0)])


def test_recommend_returns_fewer_items_only_when_candidates_are_exhausted(spark):
    purchases = {"nearly all": range(12), "all": range(14), "one": [13]}
    rows = [
        (f"{customer_id}-{n}", customer_id, f"p{n:02}")
        for customer_id, items in purchases.items()
        for n in items
    ]
    lines = make_df(
        spark, "order_id string, customer_id string, product_id string", rows
    )
    expected = [("nearly all", 1, "p13"), ("nearly all", 2, "p12")]
    expected += [("one", n + 1, f"p{n:02}") for n in range(10)]
    assert_rows(
        recommendations.recommend(lines), "customer_id list_rank product_id", expected
    )


def test_detects_each_feed_anomaly_type_without_false_positives(spark):
    anomaly_overrides = {
        3: {"unit_price": "1000"},
        5: {"stock": 0},
        7: {"category": "Toys"},
    }
    size_overrides = {9: 8, 11: 0}
    products = [
        product(
            f"p{n}", stock=100 + (n + day_offset) % 7, load_datetime=day(day_offset)
        )
        | anomaly_overrides.get(day_offset, {})
        for day_offset in range(14)
        for n in range(size_overrides.get(day_offset, 40 + day_offset % 2))
    ]
    products += [product(seller_id="newcomer"), product(seller_id=None)]
    sellers = [seller(load_datetime=day(day_offset)) for day_offset in range(14)]
    profiles = feed_anomalies.build_feed_profiles(
        make_df(spark, tables.BRONZE_PRODUCT, products),
        make_df(spark, tables.BRONZE_SELLER, sellers),
    )
    anomalies = feed_anomalies.detect_feed_anomalies(profiles).filter("is_anomaly")
    reasons = {3: "price", 5: "stock", 7: "defects", 9: "size", 11: "size"}
    assert_rows(
        anomalies,
        "load_date reasons",
        [(day(n).date(), reason) for n, reason in reasons.items()],
    )
