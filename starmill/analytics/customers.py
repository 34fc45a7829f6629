"""Customer analytics: RFM scoring, cohort retention and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.analytics.measures import revenue, compute_totals_and_as_of_date
from starmill.functions.money import MONEY_SUM
from starmill.model.star import Star
from starmill.operators.components import connected_components
from starmill.operators.joins import SaltingSpec, lookup
from starmill.operators.ranking import running_totals
from starmill.scratch import materialize

N_SCORES = 5


def compute_rfm_measures(star: Star) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` (days with a sale) and ``monetary`` per customer.

    Measures are as of the date of the latest batch with facts; later sales are excluded.
    """
    sales = star.sales("customer_id", "sale_date", "insert_date", "total_price")
    visits, as_of_date = compute_totals_and_as_of_date(
        sales, ["customer_id", "sale_date"], revenue()
    )
    return materialize(
        visits.where(
            F.col("customer_id").isNotNull() & (F.col("sale_date") <= as_of_date)
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(as_of_date, F.max("sale_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            F.sum("revenue").alias("monetary"),
        )
    )


def add_rfm_scores(measures: DataFrame) -> DataFrame:
    """Add a score from 1 to 5 per measure, based on the share of customers ranked strictly lower.

    Ties get the same score. Each measure has at most four score thresholds, so collecting the exact
    thresholds first lets customers be scored without a join or sort.
    """
    rank_exprs = {
        "r_score": "-recency_days",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    cast_exprs = [
        f"cast({measure} as {MONEY_SUM}) as {name}"
        for name, measure in rank_exprs.items()
    ]
    values = measures.selectExpr(*cast_exprs).unpivot(
        [], list(rank_exprs), "score", "value"
    )
    value_counts = values.groupBy("score", "value").count()
    ranked = running_totals(
        value_counts, ["value"], {"through": F.col("count")}, by=["score"]
    )
    n = max(measures.count(), 1)
    increment_expr = (
        f"{N_SCORES} * through div {n} - {N_SCORES} * (through - count) div {n}"
    )
    thresholds = ranked.selectExpr("score", "value", f"{increment_expr} as rise").where(
        "rise > 0"
    )
    scores = dict.fromkeys(rank_exprs, F.lit(1))
    for row in thresholds.collect():
        scores[row.score] += F.when(
            F.expr(rank_exprs[row.score]) > row.value, row.rise
        ).otherwise(0)
    return measures.withColumns(scores)


def retention_by_cohort(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    first_month = "min(month) over (partition by customer_id)"
    months_since = (
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    # Every customer is active in their first month, so the peak active count is the cohort size.
    cohort_size = "max(n_active) over (partition by cohort_month)"
    return (
        star.sales("customer_id", "sale_date", "total_price")
        .where("customer_id is not null and sale_date is not null")
        .groupBy("customer_id", F.trunc("sale_date", "month").alias("month"))
        .agg(revenue())
        .selectExpr("*", f"{first_month} as cohort_month")
        .groupBy("cohort_month", F.expr(f"{months_since} as months_since"))
        .agg(F.count("*").alias("n_active"), F.sum("revenue").alias("revenue"))
        .selectExpr(
            "cohort_month",
            "months_since",
            f"{cohort_size} as cohort_size",
            "n_active",
            f"n_active / {cohort_size} as retention",
            "revenue",
        )
    )


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Cluster ids that refer to the same person, using source customer rows from all batches.

    Two ids match if they ever had the same first name, last name and address, ignoring case and
    leading or trailing spaces. Each connected component uses its lowest id as the ``master_id``.
    """
    match_cols = ["firstname", "lastname", "address"]
    valid_customers = customers.where("customerid is not null")
    normalized = valid_customers.selectExpr(
        "customerid", *[f"lower(trim({name})) as {name}" for name in match_cols]
    ).where(" and ".join(f"{name} != ''" for name in match_cols))
    # Linking each id to the lowest id per match key gives the same components as linking all pairs.
    duplicate_keys = (
        normalized.groupBy(*match_cols)
        .agg(
            F.min("customerid").alias("least_id"),
            F.max("customerid").alias("greatest_id"),
        )
        .where("least_id < greatest_id")
    )
    edges = lookup(
        normalized, duplicate_keys, match_cols, "inner", SaltingSpec(normalized)
    )
    components = connected_components(edges, "customerid", "least_id").toDF(
        "customer_id", "master_id"
    )
    merged_counts = components.groupBy("master_id").agg(F.count("*").alias("n_merged"))
    id_mapping = (
        valid_customers.selectExpr("customerid as customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(master_id, customer_id) as master_id")
    )
    return lookup(
        id_mapping,
        merged_counts,
        ["master_id"],
        spread=SaltingSpec(components, "customer_id"),
    ).selectExpr("customer_id", "master_id", "coalesce(n_merged, 0) + 1 as group_size")
