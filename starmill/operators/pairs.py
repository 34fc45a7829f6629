"""Exact co-occurrence counts for item pairs that meet a minimum support threshold.

Pair generation is quadratic in basket size, and one basket may contain most of the items. Only
frequent items are therefore paired, in blocks of bounded size, and large baskets are skipped where
the threshold allows. A pair with ``s`` common baskets still has one after each item defers its
``s - 1`` largest (prefix filtering; Chaudhuri et al., 2006). Deferred baskets generate no pairs and
are only probed for candidates found elsewhere. The result is complete and exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.dedupe import top_per_key
from starmill.operators.joins import SaltingSpec, lookup
from starmill.scratch import materialize
from starmill.session import run_concurrently, shuffle_partitions

BLOCK_SIZE = 256


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find the item pairs that occur together in at least ``min_baskets`` baskets.

    ``basket_items`` must have non-null ``basket`` and ``item`` columns. Duplicate rows count once.

    Returns:
        One row per pair, with the items ``a`` < ``b``; ``n_both``, ``n_a`` and ``n_b``, the number
        of baskets containing both items and each item; and ``n_baskets``, the total basket count.
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    item_counts = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("n"))
        .where(f"n >= {min_baskets}")
    )
    support, (n_baskets, max_basket_size) = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(item_counts),
        lambda: basket_sizes.selectExpr("count(*)", "coalesce(max(size), 0)").first(),
    )
    frequent_items = lookup(
        basket_items,
        support.drop("n"),
        ["item"],
        "inner",
        SaltingSpec(basket_items, "basket"),
    )
    if max_basket_size <= block_size:
        pairs = _count_pairs(_pairs_in_small_baskets(frequent_items))
    else:
        large_baskets = materialize(basket_sizes.where(f"size > {block_size}"))
        with_sizes = lookup(
            frequent_items,
            large_baskets,
            ["basket"],
            spread=SaltingSpec(basket_items, "item"),
        )
        pairs = _count_pairs_with_large_baskets(with_sizes, min_baskets, block_size)
    pairs = _lookup_both_items(pairs.where(f"n_both >= {min_baskets}"), support, "n")
    return pairs.selectExpr(
        "a", "b", "n_both", "n_a", "n_b", f"bigint({n_baskets}) as n_baskets"
    )


def _lookup_both_items(
    pairs: DataFrame, table: DataFrame, value_col: str, *extra_keys: str
) -> DataFrame:
    """Look up ``value_col`` for both items of a pair, as ``<value_col>_a`` and ``<value_col>_b``.

    Popular items pair with almost everything and skew the join, so pairs are materialized and salted.
    """
    pairs = materialize(pairs)
    salting = SaltingSpec(pairs, "a, b")
    for side in "ab":
        side_values = table.select(*extra_keys, "item", value_col).toDF(
            *extra_keys, side, f"{value_col}_{side}"
        )
        pairs = lookup(pairs, side_values, [*extra_keys, side], spread=salting)
    return pairs


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n_both"))


def _pairs_in_small_baskets(basket_items: DataFrame) -> DataFrame:
    """Generate item pairs for baskets that are known to fit in one block."""
    return (
        basket_items.selectExpr(
            "item as a", "collect_list(item) over (partition by basket) as items"
        )
        .selectExpr("a", "explode(items) as b")
        .where("a < b")
    )


def _pairs_by_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs for baskets of any ``size``, processing each block pair independently."""
    blocks = (
        basket_items.selectExpr(
            "basket", "item", f"ceil(size / {block_size}) as n_blocks"
        )
        .groupBy("basket", "n_blocks", F.expr("pmod(hash(item), n_blocks) as block"))
        .agg(F.collect_list("item").alias("items"))
    )
    left_blocks = blocks.selectExpr(
        "basket",
        "items as firsts",
        "block as i",
        "explode(sequence(block, n_blocks - 1)) as j",
    )
    right_blocks = blocks.selectExpr("basket", "items as seconds", "block as j")
    # Block pairs are small until exploded, so fix the partition count instead of relying on size.
    n_partitions = shuffle_partitions(basket_items.sparkSession)
    return (
        lookup(left_blocks, right_blocks, ["basket", "j"], "inner")
        .repartition(n_partitions, "basket", "i", "j")
        .selectExpr("i = j as same_block", "seconds", "explode(firsts) as x")
        .selectExpr("same_block", "x", "explode(seconds) as y")
        .where("x < y or not same_block")
        .selectExpr("least(x, y) as a", "greatest(x, y) as b")
    )


def _count_pairs_with_large_baskets(
    basket_items: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Count pairs with prefix filtering. ``size`` must be set for large baskets and null otherwise."""
    large_basket_items = materialize(basket_items.where("size is not null"))
    deferred_items = materialize(
        top_per_key(
            large_basket_items,
            ["item"],
            [F.desc("size"), "basket"],
            min_baskets - 1,
            "_place",
        )
    )
    prefix_items = large_basket_items.join(
        deferred_items, ["basket", "item"], "left_anti"
    )
    small_basket_pairs = _pairs_in_small_baskets(basket_items.where("size is null"))
    candidates = _count_pairs(
        small_basket_pairs.unionByName(_pairs_by_blocks(prefix_items, block_size))
    )
    deferred_by_item = deferred_items.groupBy("item").agg(
        F.collect_list("basket").alias("aside")
    )
    candidates = _lookup_both_items(candidates, deferred_by_item, "aside")
    deferred_baskets = (
        "array_union(coalesce(aside_a, array()), coalesce(aside_b, array()))"
    )
    probes = candidates.where(
        f"n_both + size({deferred_baskets}) >= {min_baskets}"
    ).selectExpr("a", "b", "n_both", f"explode_outer({deferred_baskets}) as basket")
    probes = _lookup_both_items(
        probes, large_basket_items.withColumn("has", F.lit(True)), "has", "basket"
    )
    return probes.groupBy("a", "b").agg(
        F.expr("max(n_both) + count_if(has_a and has_b) as n_both")
    )
