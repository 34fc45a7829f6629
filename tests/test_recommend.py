"""Tests that candidate pruning does not change recommendation results."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from starmill.analytics import recommend as model
from tests.support import (
    LARGE_DATA_CONF,
    create_df,
    collect_sorted_rows,
    override_spark_conf,
)

PURCHASES_SCHEMA = {
    "customer_id": "bigint",
    "product_id": "bigint",
    "category_id": "bigint",
}


def test_pruning_reduces_candidates_and_preserves_top_recommendations(
    spark, monkeypatch
):
    rng, products = Random(3), range(400)
    popularity = [1 / (1 + product) for product in products]
    purchases = {c: set(rng.choices(products, popularity, k=20)) for c in range(300)}
    purchases |= {300: set(range(150)), 301: set(range(398)), 302: set()}
    rows = [
        (c, product, product % 10)
        for c, purchased in purchases.items()
        for product in purchased
    ]
    buyer_counts = Counter(row[1] for row in rows)
    category_counts = Counter(row[2] for row in rows)

    candidate_counts = []
    top_per_key = model.top_per_key

    def top_per_key_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return top_per_key(candidates, *args)

    monkeypatch.setattr(model, "top_per_key", top_per_key_spy)
    customers = create_df(
        spark, {"customer_id": "bigint"}, [(customer,) for customer in purchases]
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        actual = collect_sorted_rows(
            model.recommend(create_df(spark, PURCHASES_SCHEMA, rows), customers, n=5)
        )

    for customer, purchased in purchases.items():
        customer_category_counts = Counter(product % 10 for product in purchased)
        weights = {
            p: buyer_counts[p]
            * (
                customer_category_counts[p % 10] / category_counts[p % 10]
                + 2 / len(rows)
            )
            for p in buyer_counts.keys() - purchased
        }
        expected_products = sorted(
            weights, key=lambda product: (-weights[product], product)
        )[:5]
        recommendations = [row for row in actual if row[0] == customer]
        assert [row[2] for row in recommendations] == expected_products
        expected_scores = [
            weights[product] / (len(purchased) + 2) for product in expected_products
        ]
        assert [row[3] for row in recommendations] == pytest.approx(expected_scores)
    n_customer_categories = len(
        {(customer, category) for customer, _, category in rows}
    )
    # Without pruning, each customer-category pair would generate at least five candidates.
    assert candidate_counts[0] < 3 * n_customer_categories
