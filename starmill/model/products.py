"""The product dimension, an SCD Type 1 table in which each batch overwrites its products.

A *state* is a product's record as of one batch: a ``dim_product`` row without its surrogate key.
The dimension holds each product's latest state. Earlier states are used to price sales from
earlier batches and to restore the dimension on rollback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.joins import SaltingSpec, lookup_as_of, with_neighbouring_days
from starmill.operators.ranking import assign_keys
from starmill.schemas import DIM_PRODUCT_SCHEMA, Schema

PRODUCT_STATE_SCHEMA: Schema = {
    name: dtype for name, dtype in DIM_PRODUCT_SCHEMA.items() if name != "sk_product"
}


def product_states(
    products: DataFrame, categories: DataFrame | None = None
) -> DataFrame:
    """Build one state per product and batch from the staged ``products``.

    ``categories`` is the output of ``deduplicate_categories``. ``category_name`` comes from the
    latest category snapshot at or before the batch, and is omitted if ``categories`` is None.
    """
    raw_states = products.selectExpr(
        "productid as product_id",
        "productname as product_name",
        "price as product_price",
        "categoryid as category_id",
        "modifydate as modify_datetime",
        "batchid as insert_date",
    )
    states = deduplicate_product_states(raw_states)
    if categories is None:
        return states
    return lookup_as_of(
        states,
        _category_periods(categories),
        row_key="category_id",
        period_key="categoryid",
        day="insert_date",
        spread=SaltingSpec(raw_states, "product_id"),
    ).selectExpr(*PRODUCT_STATE_SCHEMA)


def deduplicate_product_states(states: DataFrame) -> DataFrame:
    """Keep the most recently modified row per product and batch.

    A null ``modify_datetime`` ranks first. Ties are broken by the remaining columns, ascending.
    """
    return deduplicate_by_key(
        states, ["product_id", "insert_date"], [F.desc_nulls_first("modify_datetime")]
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return each product's state from its latest batch.

    The latest batch takes precedence even if it has nulls or an older ``modify_datetime``. The
    result doesn't depend on the order or grouping in which rows arrive, so the same rule works
    for batch and streaming loads.
    """
    newest_first = [F.desc("insert_date"), F.desc_nulls_first("modify_datetime")]
    return deduplicate_by_key(states, ["product_id"], newest_first)


def deduplicate_categories(categories: DataFrame) -> DataFrame:
    """Deduplicate staged categories, keeping the minimum name per id and batch."""
    min_names = categories.groupBy("categoryid", "batchid").agg(
        F.expr("min(categoryname) as name")
    )
    return min_names.selectExpr("categoryid", "name as categoryname", "batchid")


def _category_periods(categories: DataFrame) -> DataFrame:
    # Each batch of categories is a full snapshot that replaces the previous one.
    return with_neighbouring_days(categories, "batchid").selectExpr(
        "categoryid",
        "categoryname as category_name",
        "batchid as valid_from",
        "next_day as valid_to",
    )


def assign_new_product_keys(
    products: DataFrame, existing: DataFrame | None = None, last_key: int = 0
) -> DataFrame:
    """Assign ``sk_product`` to products not in ``existing``, ordered by ``first_batch`` and id."""
    by_product = products.groupBy(F.expr("productid as product_id"))
    new_products = by_product.agg(F.expr("min(batchid) as first_batch"))
    if existing is not None:
        new_products = new_products.join(
            existing.select("product_id"), "product_id", "left_anti"
        )
    return assign_keys(
        new_products, ["first_batch", "product_id"], "sk_product", last_key
    )


def upsert_products(
    existing: DataFrame | None, states: DataFrame, new_keys: DataFrame
) -> DataFrame:
    """Upsert ``states`` into the dimension, preserving existing keys and unmatched products.

    ``states`` has one row per product and batch, and ``new_keys`` has one row per new product.
    """
    if existing is None:
        return with_product_keys(get_latest_states(states), new_keys)
    # Only the products in the batch are shuffled; the rest of the dimension is just copied.
    incoming_ids = states.select("product_id")
    matched = existing.join(incoming_ids, "product_id", "left_semi")
    # Each product has one row with a key, existing or new. Propagate that key to its other rows.
    candidates = matched.unionByName(states, allowMissingColumns=True).unionByName(
        new_keys.select("product_id", "sk_product"), allowMissingColumns=True
    )
    surrogate_key = F.expr("max(sk_product) over (partition by product_id)")
    keyed = candidates.where("product_id is not null").withColumn(
        "sk_product", surrogate_key
    )
    upserted = get_latest_states(keyed).selectExpr(*DIM_PRODUCT_SCHEMA)
    return upserted.unionByName(existing.join(incoming_ids, "product_id", "left_anti"))


def with_product_keys(states: DataFrame, keys: DataFrame) -> DataFrame:
    """Convert states to dimension rows by joining ``sk_product`` from ``keys``."""
    keyed = states.join(keys.select("product_id", "sk_product"), "product_id")
    return keyed.selectExpr(*DIM_PRODUCT_SCHEMA)


def current_price_periods(products: DataFrame) -> DataFrame:
    """Return the dimension's current prices as open-ended periods.

    The output has the columns of ``build_price_periods``, plus ``sk_product``.
    """
    validity_exprs = ["insert_date as valid_from", "date(null) as valid_to"]
    return products.selectExpr(
        "product_id", *validity_exprs, "product_price", "sk_product"
    )


def build_price_periods(states: DataFrame, *extra_columns: str) -> DataFrame:
    """Collapse a product's consecutive batches at one price into a period for ``lookup_as_of``.

    ``states`` has one row per product and batch. ``extra_columns`` are passed through.
    """
    batch_window = "over (partition by product_id order by insert_date)"
    return (
        states.selectExpr("*", f"lag(struct(product_price)) {batch_window} as _before")
        .where("not (_before <=> struct(product_price))")
        .selectExpr(
            "product_id",
            "insert_date as valid_from",
            f"lead(insert_date) {batch_window} as valid_to",
            "product_price",
            *extra_columns,
        )
    )
