"""Machine learning jobs on the star schema derived from the raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starmill.analytics import repeat_purchase
from starmill.analytics.customers import compute_rfm_measures
from starmill.analytics.forecast import forecast_units
from starmill.analytics.recommend import get_distinct_purchases, recommend
from starmill.analytics.segments import fit_segmentation_model
from starmill.model.star import DerivedStar
from starmill.queries.inputs import derived_star, staged_tables
from starmill.schemas import CUSTOMERS
from starmill.scratch import scratch_folder

log = logging.getLogger(__name__)


def segment_customers(
    spark: SparkSession, data_dir: str, k: int = 5, model_path: str | None = None
) -> DataFrame:
    """Fit and save a model with ``k`` segments, then assign each customer to a segment."""
    measures = compute_rfm_measures(derived_star(spark, data_dir))
    model = fit_segmentation_model(measures, k)
    model.save(spark, model_path or f"{scratch_folder(spark, 'model')}/segments.json")
    return model.assign(measures)


def forecast_category_demand(
    spark: SparkSession, data_dir: str, history_days: int = 182, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily units per category from trend and day-of-week seasonality."""
    return forecast_units(derived_star(spark, data_dir), history_days, horizon_days)


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    horizon_days: int = 60,
    model_folder: str | None = None,
) -> DataFrame:
    """Train a model of repeat purchases within the horizon and score the latest period's customers.

    The model and its evaluation metrics on that held-out period are saved to ``model_folder``.
    """
    examples = repeat_purchase.build_examples(
        derived_star(spark, data_dir), horizon_days
    )
    model = repeat_purchase.train(examples)
    scored = model.score(examples.held_out)
    metrics = repeat_purchase.evaluate(scored)
    log.info("on the held-out period: %s", metrics)
    folder = model_folder or scratch_folder(spark, "model")
    model.save(spark, f"{folder}/model.json")
    metrics.save(spark, f"{folder}/quality.json")
    return scored.drop("recent_visits")


def recommend_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Recommend the top ``n`` products for each customer, excluding those already purchased."""
    staged = staged_tables(spark, data_dir)
    customer_ids = staged[CUSTOMERS].selectExpr("customerid as customer_id")
    return recommend(get_distinct_purchases(DerivedStar(staged)), customer_ids, n)
