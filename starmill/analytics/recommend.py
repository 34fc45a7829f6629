"""Recommend products that a customer hasn't purchased.

The model assumes that a customer chooses a category by personal affinity, then a product by its
popularity within that category::

    score = (purchases in category + prior * category's share) / (total purchases + prior)
            * product's buyers / category's buyers

The prior smooths customers with few purchases towards the global category distribution. Product
order within a category is the same for all customers, so a customer with ``m`` purchases in it has
their top ``n`` new products within its first ``m + n`` ranks. The global ranking similarly covers
categories that they have never purchased from. The top-N result is therefore exact, while the cost
is linear in the number of purchases instead of customers times products.

The weight at rank ``m + n`` of any ranking is also a lower bound that ``n`` new products must reach.
Candidates below it in the customer's other rankings are pruned before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.model.star import Star
from starmill.operators.dedupe import top_per_key
from starmill.operators.joins import SaltingSpec, lookup
from starmill.operators.ranking import running_totals
from starmill.scratch import materialize
from starmill.session import run_concurrently, shuffle_partitions

# The "shelf" column holds the scope of a popularity ranking: a single category or all products.
_GLOBAL_SCOPE = "everything"
_EXPLODE_SCOPES_EXPR = f"explode(array(category, '{_GLOBAL_SCOPE}')) as shelf"
_RANKS_PER_ROW = 1000

# Nearly all lookups hit the top ranks of a scope, which are few enough to broadcast.
_TOP_RANKS = 100


def get_distinct_purchases(star: Star) -> DataFrame:
    """Return distinct ``customer_id``, ``product_id``, ``category_id`` rows, excluding returns."""
    return (
        star.sales("customer_id", "product_id", "category_id", "quantity")
        .where("customer_id is not null and product_id is not null and quantity > 0")
        .drop("quantity")
        .distinct()
    )


def recommend(
    purchases: DataFrame, customers: DataFrame, n: int, prior: float = 2.0
) -> DataFrame:
    """Return up to ``n`` top-scoring products that each customer hasn't purchased.

    ``purchases`` is the output of ``get_distinct_purchases``. A ``customer_id`` in ``customers``
    with no purchase history gets the overall best sellers.

    Returns:
        ``customer_id``, 1-based ``position``, ``product_id`` and ``score``.
    """
    category_expr = "coalesce(string(category_id), 'none') as category"
    purchases = materialize(
        purchases.selectExpr("customer_id", "product_id", category_expr)
    )
    product_ranks, purchase_counts, n_purchases = run_concurrently(
        purchases.sparkSession,
        lambda: _rank_products_by_popularity(purchases),
        lambda: _count_customer_purchases(purchases, customers),
        purchases.count,
    )
    # The global scope scores a product as if the customer had no purchases in its category. If they
    # do, the category scope supplies either its higher, correct score or n better candidates.
    affinity_expr = f"if(shelf = '{_GLOBAL_SCOPE}', 0, n_bought / shelf_buyers)"
    weight_expr = f"buyers * ({affinity_expr} + {prior}D / {max(n_purchases, 1)})"
    candidates = (
        _generate_candidates(purchase_counts, product_ranks, weight_expr, n)
        .withColumn("owned", F.lit(False))
        .union(purchases.selectExpr("customer_id", "product_id", "0D", "true"))
        .groupBy("customer_id", "product_id")
        .agg(F.max("weight").alias("weight"), F.bool_or("owned").alias("owned"))
        .where("not owned")
    )
    top_rows = top_per_key(
        candidates, ["customer_id"], [F.desc("weight"), "product_id"], n, "position"
    )
    return top_rows.join(
        purchase_counts.where(f"shelf = '{_GLOBAL_SCOPE}'"), "customer_id"
    ).selectExpr(
        "customer_id",
        "position",
        "product_id",
        f"weight / (n_bought + {prior}D) as score",
    )


def _generate_candidates(
    purchase_counts: DataFrame, product_ranks: DataFrame, weight_expr: str, n: int
) -> DataFrame:
    """Return the ``customer_id``, ``product_id`` and ``weight`` of candidates for the top ``n``."""
    rank_limit = _TOP_RANKS + n
    join_keys = ["shelf", "place"]
    top_ranked = materialize(product_ranks.where(f"place <= {rank_limit}"))
    cutoff_rows = purchase_counts.withColumn("place", F.col("n_bought") + n).join(
        top_ranked, join_keys, "left"
    )
    lower_bound = F.max(F.expr(weight_expr)).over(Window.partitionBy("customer_id"))
    with_lower_bound = cutoff_rows.select(
        *purchase_counts.columns, lower_bound.alias("floor")
    )
    light_buyer_ranks = with_lower_bound.where(f"n_bought <= {_TOP_RANKS}").selectExpr(
        "*", f"explode(sequence(1L, n_bought + {n})) as place"
    )
    heavy_buyer_ranks = _generate_candidate_ranks(
        purchase_counts.where(f"n_bought > {_TOP_RANKS}"), n
    )
    light_buyer_candidates = light_buyer_ranks.join(top_ranked, join_keys).where(
        f"floor is null or {weight_expr} >= floor"
    )
    heavy_buyer_candidates = lookup(
        heavy_buyer_ranks,
        product_ranks,
        join_keys,
        "inner",
        SaltingSpec(heavy_buyer_ranks, "customer_id"),
    )
    columns = ("customer_id", "product_id", f"{weight_expr} as weight")
    return light_buyer_candidates.selectExpr(*columns).union(
        heavy_buyer_candidates.selectExpr(*columns)
    )


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products per category and globally (``place``), with product and scope buyer counts."""
    buyer_counts = purchases.groupBy("product_id", "category").agg(
        F.count("*").alias("buyers")
    )
    scoped_counts = materialize(
        buyer_counts.selectExpr("product_id", "buyers", _EXPLODE_SCOPES_EXPR)
    )
    totals = scoped_counts.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    sort_order = [F.desc("buyers"), "product_id"]
    ranks = running_totals(scoped_counts, sort_order, {"place": F.lit(1)}, by=["shelf"])
    return materialize(
        lookup(
            ranks, totals, ["shelf"], spread=SaltingSpec(scoped_counts, "product_id")
        )
    )


def _count_customer_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Count products purchased per customer and scope; every customer gets a global-scope row."""
    zero_counts = customers.selectExpr(
        "customer_id", f"'{_GLOBAL_SCOPE}' as shelf", "0 as n_bought"
    )
    return materialize(
        purchases.selectExpr("customer_id", _EXPLODE_SCOPES_EXPR, "1 as n_bought")
        .union(zero_counts)
        .groupBy("customer_id", "shelf")
        .agg(F.sum("n_bought").alias("n_bought"))
    )


def _generate_candidate_ranks(purchase_counts: DataFrame, n: int) -> DataFrame:
    """Generate ranks 1 to ``n_bought + n`` per scope, chunked to avoid catch-all account skew."""
    max_rank = f"n_bought + {n}"
    chunk_end = f"least(first + {_RANKS_PER_ROW - 1}, {max_rank})"
    return (
        purchase_counts.selectExpr(
            "*", f"explode(sequence(1L, {max_rank}, {_RANKS_PER_ROW}L)) as first"
        )
        .repartition(
            shuffle_partitions(purchase_counts.sparkSession),
            "customer_id",
            "shelf",
            "first",
        )
        .selectExpr("*", f"explode(sequence(first, {chunk_end})) as place")
    )
