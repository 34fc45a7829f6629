"""Market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.model.star import Star
from starmill.operators.pairs import frequent_pairs


def mine_association_rules(star: Star, min_baskets: int) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence and lift.

    A basket is the set of products purchased under one transaction number, excluding returns.
    Baskets of all sizes are counted. A ``lift`` above 1 means that the pair co-occurs more often
    than expected by chance.
    """
    basket_items = (
        star.sales("transaction_no", "product_id", "quantity")
        .where("product_id is not null and quantity > 0 and transaction_no != ''")
        .selectExpr("transaction_no as basket", "product_id as item")
    )
    return frequent_pairs(basket_items, min_baskets).selectExpr(
        "a as product_a",
        "b as product_b",
        "n_both",
        "n_a",
        "n_b",
        "n_both / n_a as confidence_ab",
        "n_both / n_b as confidence_ba",
        "double(n_baskets) * n_both / (double(n_a) * n_b) as lift",
    )
