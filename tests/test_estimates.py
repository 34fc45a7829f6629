"""Tests for sketches, charts and ML models against brute-force results and held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from starmill.analytics import repeat_purchase
from starmill.analytics.customers import compute_rfm_measures
from starmill.analytics.dashboard import BREAKDOWNS
from starmill.analytics.recommend import recommend
from starmill.analytics.segments import (
    FEATURES,
    SegmentationModel,
    fit_segmentation_model,
)
from starmill.model.star import DerivedStar
from starmill.queries import predictions, reports
from starmill.queries.inputs import derived_star, staged_tables
from starmill.queries.statements import statement
from starmill.schemas import SALES
from tests.support import (
    LARGE_DATA_CONF,
    create_df,
    query_tables,
    collect_sorted_rows,
    override_spark_conf,
)

PURCHASES_SCHEMA = {
    "customer_id": "bigint",
    "product_id": "bigint",
    "category_id": "bigint",
}
RFM_SCHEMA = {
    "customer_id": "bigint",
    "recency_days": "int",
    "frequency": "bigint",
    "monetary": "decimal(18,2)",
}


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_star_rows(folder, *columns):
    return collect_sorted_rows(
        query_tables(folder, statement("sales_star_view")), *columns
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.approx_distinct_customers,
        reports.approx_line_total_quantiles,
        reports.dashboard_chart_extracts,
        predictions.segment_customers,
        predictions.forecast_category_demand,
        predictions.predict_repeat_purchase,
        predictions.recommend_products,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_approx_distinct_customers_is_within_five_percent(spark, folder):
    customers_by_group = defaultdict(list)
    for day, category, customer in query_star_rows(
        folder, "sale_date", "category_id", "customer_id"
    ):
        if day and customer is not None:
            month = day.replace(day=1)
            customers_by_group["month_category", month, category].append(customer)
            customers_by_group["month", month, None].append(customer)
            customers_by_group["category", None, category].append(customer)
            customers_by_group["all", None, None].append(customer)
    estimates = collect_sorted_rows(reports.approx_distinct_customers(spark, folder))
    assert len(estimates) == len(customers_by_group)
    for *group_key, n_sales, estimate in estimates:
        customer_ids = customers_by_group[tuple(group_key)]
        assert n_sales == len(customer_ids)
        assert estimate == pytest.approx(len(set(customer_ids)), rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    totals_by_category = defaultdict(list)
    for category, total in query_star_rows(folder, "category_id", "total_price"):
        if total is not None:
            totals_by_category[category].append(total)
    quantile_rows = collect_sorted_rows(
        reports.approx_line_total_quantiles(spark, folder)
    )
    assert len(quantile_rows) == len(totals_by_category)
    for category, n_sales, min_total, *estimates, max_total in quantile_rows:
        sorted_totals = totals_by_category[category]
        assert (n_sales, min_total, max_total) == (
            len(sorted_totals),
            sorted_totals[0],
            sorted_totals[-1],
        )
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            min_rank = bisect_left(sorted_totals, estimate) + 1
            max_rank = bisect_right(sorted_totals, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.002 * n_sales - 1
                <= quantile * n_sales
                <= max_rank + 0.002 * n_sales + 1
            )


def test_charts_reconcile_with_facts_and_rank_top_products(spark, folder):
    facts = query_star_rows(folder, "product_id", "product_name", "total_price")
    revenue_by_product = Counter()
    for product, name, total in facts:
        revenue_by_product[product, name] += total or 0
    charts = defaultdict(list)
    for point in sorted(
        reports.dashboard_chart_extracts(spark, folder, top=3).collect()
    ):
        charts[point.chart].append(point)

    for points in charts.values():
        assert [point.position for point in points] == list(range(1, len(points) + 1))
    for breakdown in BREAKDOWNS:
        assert sum(point.n_sales for point in charts[breakdown]) == len(facts)
        assert (
            sum(point.revenue for point in charts[breakdown])
            == revenue_by_product.total()
        )
    months = [point.label for point in charts["revenue_by_month"] if point.label]
    assert months == sorted(months)
    ranked_products = sorted(
        (-total, *product)
        for product, total in revenue_by_product.items()
        if product[0] is not None
    )
    assert [
        (-p.revenue, p.natural_id, p.label) for p in charts["top_products"]
    ] == ranked_products[:3]


def test_forecast_matches_least_squares_fit(spark, folder):
    facts = query_star_rows(
        folder, "insert_date", "category_id", "sale_date", "quantity"
    )
    as_of_date = max(fact[0] for fact in facts)
    daily_units = defaultdict(lambda: np.zeros(182))
    for _, category, day, quantity in facts:
        if category is not None and day and 0 <= (as_of_date - day).days < 182:
            daily_units[category][181 - (as_of_date - day).days] += float(quantity or 0)
    days = np.arange(182 + 28)
    design_matrix = np.column_stack([days, np.eye(7)[days % 7]])

    forecast = collect_sorted_rows(predictions.forecast_category_demand(spark, folder))
    forecast_dates = [as_of_date + timedelta(days=n) for n in range(1, 29)]
    assert [row[:2] for row in forecast] == [
        (c, day) for c in sorted(daily_units) for day in forecast_dates
    ]
    for category, day, predicted_units, rmse in forecast:
        fitted = (
            design_matrix
            @ np.linalg.lstsq(design_matrix[:182], daily_units[category])[0]
        )
        assert predicted_units == pytest.approx(
            fitted[181 + (day - as_of_date).days], abs=1e-6
        )
        assert rmse == pytest.approx(
            np.sqrt(np.mean((fitted[:182] - daily_units[category]) ** 2))
        )


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, tmp_path, folder
):
    model_path = str(tmp_path / "segments.json")
    assignments_df = predictions.segment_customers(spark, folder, model_path=model_path)
    rows = np.array([row[1:] for row in collect_sorted_rows(assignments_df)])
    points = rows[:, :3]
    segments = rows[:, 3].astype(int)
    distances = rows[:, 4]

    rfm_rows = collect_sorted_rows(
        query_tables(folder, statement("customer_rfm")), *RFM_SCHEMA
    )
    features = np.log1p(
        np.maximum(np.array([row[1:] for row in rfm_rows], dtype=float), 0)
    )
    stddevs = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    assert points == pytest.approx((features - features.mean(axis=0)) / stddevs)

    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), segments]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.95
    assert np.sum(distances**2) <= 0.6 * np.sum(points**2)

    reassigned_df = SegmentationModel.load(spark, model_path).assign(
        compute_rfm_measures(derived_star(spark, folder))
    )
    assert collect_sorted_rows(reassigned_df) == collect_sorted_rows(assignments_df)


@pytest.mark.parametrize("n_points", [1, 3, 5, 6])
def test_segment_count_is_min_of_k_and_distinct_points(spark, n_points):
    frequencies = [*[1] * 500, *range(1, n_points + 1)]
    rows = [(n, 3, frequency, Decimal(-1)) for n, frequency in enumerate(frequencies)]
    rfm_df = create_df(spark, RFM_SCHEMA, rows)
    assignments = set(
        collect_sorted_rows(
            fit_segmentation_model(rfm_df, 5).assign(rfm_df), "segment", *FEATURES
        )
    )
    assert len(assignments) == n_points
    assert {row[0] for row in assignments} == set(range(min(5, n_points)))
    assert {(row[1], row[3]) for row in assignments} == {(0.0, 0.0)}


def area_under_roc(scores, labels):
    positive_scores = scores[labels][:, None]
    negative_scores = scores[~labels]
    return np.mean(
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    )


def test_repeat_purchase_features_and_labels(spark, folder):
    facts = query_star_rows(folder, "insert_date", "customer_id", "sale_date")
    cutoff = max(fact[0] for fact in facts) - timedelta(days=60)
    purchase_ages_by_customer = defaultdict(set)
    for _, customer, day in facts:
        if customer is not None and day:
            purchase_ages_by_customer[customer].add((cutoff - day).days)
    expected = [
        (
            customer,
            min(past_ages),
            max(past_ages),
            len(past_ages),
            any(-60 <= age < 0 for age in ages),
        )
        for customer, ages in sorted(purchase_ages_by_customer.items())
        if (past_ages := [age for age in ages if age >= 0])
    ]
    scored_rows = collect_sorted_rows(
        predictions.predict_repeat_purchase(spark, folder)
    )
    assert [row[:-1] for row in scored_rows] == expected
    assert all(0 <= row[-1] <= 1 for row in scored_rows)


def test_repeat_purchase_model_generalizes_to_held_out_period(
    spark, tmp_path, medium_dir
):
    staged = staged_tables(spark, medium_dir)
    examples = repeat_purchase.build_examples(DerivedStar(staged), 60)
    repeat_purchase.train(examples).save(spark, str(tmp_path / "model.json"))
    scored_df = repeat_purchase.RepeatPurchaseModel.load(
        spark, str(tmp_path / "model.json")
    ).score(examples.held_out)

    columns = zip(
        *collect_sorted_rows(scored_df, "recency_days", "bought_again", "probability")
    )
    recency, labels, probabilities = map(np.array, columns)
    metrics = repeat_purchase.evaluate(scored_df)
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(probabilities, labels), 1e-12
    )
    assert metrics.area_under_roc > area_under_roc(-recency, labels)
    assert metrics.mean_squared_error == pytest.approx(
        np.mean((probabilities - labels) ** 2)
    )
    assert metrics.mean_squared_error < 0.25


@pytest.mark.parametrize("n_days", [61, 70, 110, 130])
def test_repeat_purchase_model_handles_short_history(spark, large_dir, n_days):
    staged = staged_tables(spark, large_dir)
    (last_batch,) = staged[SALES].selectExpr("max(batchid)").first()
    recent_sales_df = staged[SALES].where(f"salesdate > date'{last_batch}' - {n_days}")
    examples = repeat_purchase.build_examples(
        DerivedStar(staged.with_table(SALES, recent_sales_df)), 60
    )
    model = repeat_purchase.train(examples)
    scored_rows = collect_sorted_rows(
        model.score(examples.held_out), "recency_days", "bought_again", "probability"
    )
    recency, labels, probabilities = map(np.array, zip(*scored_rows))
    assert (
        area_under_roc(probabilities, labels) >= area_under_roc(-recency, labels) - 0.03
    )
    if n_days == 61:
        assert model.window_days is None and model.weights[0] < 0
    else:
        assert np.mean((probabilities - labels) ** 2) < 0.25


def test_sales_after_cutoff_do_not_leak_into_training_data(spark, small_dir):
    staged = staged_tables(spark, small_dir)
    sales = query_tables(small_dir, statement("loaded_sales")).to_pylist()
    cutoff = max(sale["batchid"] for sale in sales) - timedelta(days=60)
    masked_sales = [
        (
            sale | {"customerid": None}
            if sale["salesdate"] and sale["salesdate"] > cutoff
            else sale
        )
        for sale in sales
    ]

    def build_training_rows(rows):
        sales_df = create_df(spark, SALES.schema, [tuple(row.values()) for row in rows])
        star = DerivedStar(staged.with_table(SALES, sales_df))
        return collect_sorted_rows(repeat_purchase.build_examples(star, 60).training)

    assert build_training_rows(masked_sales) == build_training_rows(sales) != []


def test_recommendations_match_brute_force_top_n(spark):
    rng = Random(5)
    category_by_product = {
        product: rng.choice([None, 1, 1, 2, 3]) for product in range(40)
    }
    basket_sizes = [0, 1, 1, 2, 5, 5, 12, 30, 38, 40] * 3
    purchases = {
        customer: rng.sample(range(40), size)
        for customer, size in enumerate(basket_sizes)
    }
    product_counts = Counter(
        product for products in purchases.values() for product in products
    )
    category_counts = Counter(
        category_by_product[product] for product in product_counts.elements()
    )

    def compute_top_scores(products):
        customer_category_counts = Counter(
            category_by_product[product] for product in products
        )
        scores = [
            (
                customer_category_counts[c]
                + 2 * Fraction(category_counts[c], product_counts.total())
            )
            / (len(products) + 2)
            * Fraction(product_counts[product], category_counts[c])
            for product, c in category_by_product.items()
            if product not in products
        ]
        return [float(score) for score in sorted(scores, reverse=True)[:4]]

    rows = [
        (customer, p, category_by_product[p])
        for customer, products in purchases.items()
        for p in products
    ]
    customers_df = create_df(
        spark, {"customer_id": "bigint"}, [(customer,) for customer in purchases]
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        recommendations = collect_sorted_rows(
            recommend(
                create_df(spark, PURCHASES_SCHEMA, rows), customers_df, n=4, prior=2.0
            )
        )
    for customer, products in purchases.items():
        customer_rows = [row for row in recommendations if row[0] == customer]
        assert [row[3] for row in customer_rows] == pytest.approx(
            compute_top_scores(products)
        )
        assert len({row[2] for row in customer_rows} - set(products)) == len(
            customer_rows
        )


def test_recommendations_outperform_popularity_baseline_on_held_out_purchases(
    spark, medium_dir
):
    facts = query_star_rows(medium_dir, "insert_date", *PURCHASES_SCHEMA)
    split_date = facts[len(facts) * 3 // 4][0]
    valid_facts = [fact for fact in facts if None not in fact[:3]]
    train_rows = {fact[1:] for fact in valid_facts if fact[0] < split_date}
    train_pairs = {row[:2] for row in train_rows}
    held_out_pairs = {fact[1:3] for fact in valid_facts if fact[0] >= split_date}
    popular_products = [
        product
        for product, _ in Counter(row[1] for row in sorted(train_pairs)).most_common()
    ]
    baseline = {
        (customer, product)
        for customer in {row[0] for row in train_rows}
        for product in [
            p for p in popular_products if (customer, p) not in train_pairs
        ][:10]
    }
    train_df = create_df(spark, PURCHASES_SCHEMA, list(train_rows))
    recommendations = set(
        collect_sorted_rows(
            recommend(train_df, train_df, n=10), "customer_id", "product_id"
        )
    )
    assert len(recommendations) == len(baseline)
    assert len(recommendations & held_out_pairs) > 1.3 * len(baseline & held_out_pairs)
