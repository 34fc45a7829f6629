"""Predict which customers will make a repeat purchase.

A logistic regression is trained on customer features as of one horizon before the cutoff, labelled
by whether the customer purchased again by the cutoff. It scores features as of the cutoff and is
evaluated on the following, held-out horizon. If the history is too short, it is split at the median
instead, and predictions for the shorter window are scaled up to the full horizon.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.analytics.measures import compute_totals_and_as_of_date
from starmill.analytics.saved import PersistenceMixin
from starmill.model.star import Star
from starmill.operators.ranking import running_totals
from starmill.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = (
    "sqrt(recency_days)",
    "ln(frequency)",
    "ln(1 + tenure_days)",
    "ln(1 + recent_visits)",
)

_OUTCOME_COUNTS = ("count_if(bought_again)", "count_if(not bought_again)")

# Feature coefficients used with a zero intercept (even odds) when the model cannot be trained.
_FALLBACK_WEIGHTS = [-0.1, 0.0, 0.0, 0.0]


@dataclass(frozen=True)
class ExampleSets:
    """Point-in-time customer purchase features, labelled with ``bought_again``.

    Attributes:
        training: As of ``window_days`` before the cutoff; excludes sales dated after the cutoff.
        held_out: As of the cutoff, which is ``horizon_days`` before the latest batch with facts.
    """

    training: DataFrame
    held_out: DataFrame
    window_days: int
    horizon_days: int


def build_examples(star: Star, horizon_days: int) -> ExampleSets:
    """Build the training and held-out sets in one pass over the fact table."""
    sales = star.sales("customer_id", "sale_date", "insert_date")
    visits, as_of_date = compute_totals_and_as_of_date(
        sales, ["customer_id", "sale_date"]
    )
    visits = visits.where("customer_id is not null and sale_date is not null")
    visits = visits.withColumn("age", F.datediff(as_of_date, "sale_date"))
    # Ages are whole days, so the exact median only needs one counter per day.
    median_age = visits.where(f"age >= {horizon_days}").agg(F.median("age")).first()[0]
    window_days = min(max(round((median_age or 0) - horizon_days), 1), horizon_days)

    def build_example_struct(days_ago: int, days_ahead: int) -> Column:
        visit_age = f"if(age >= {days_ago}, age - {days_ago}, null)"
        return F.expr(
            f"""struct(min({visit_age}) as recency_days, max({visit_age}) as tenure_days,
            count({visit_age}) as frequency, count_if({visit_age} < {window_days}) as recent_visits,
            bool_or(age between {days_ago - days_ahead} and {days_ago - 1}) as bought_again)"""
        )

    examples = materialize(
        visits.groupBy("customer_id").agg(
            build_example_struct(horizon_days + window_days, window_days).alias(
                "training"
            ),
            build_example_struct(horizon_days, horizon_days).alias("held_out"),
        )
    )
    return ExampleSets(
        training=examples.select("customer_id", "training.*").where("frequency > 0"),
        held_out=examples.select("customer_id", "held_out.*").where("frequency > 0"),
        window_days=window_days,
        horizon_days=horizon_days,
    )


@dataclass(frozen=True)
class RepeatPurchaseModel(PersistenceMixin):
    """A logistic regression on ``FEATURES``.

    ``window_days`` is the length of the training label window. It is ``None`` for the untrained
    fallback model, whose score simply decreases with days since the last purchase.
    """

    intercept: float
    weights: list[float]
    window_days: int | None

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of a repeat purchase."""
        terms = "".join(
            f" + {w!r}D * {feature}" for w, feature in zip(self.weights, FEATURES)
        )
        log_odds = f"{self.intercept!r}D{terms}"
        return examples.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) as probability")


def train(examples: ExampleSets) -> RepeatPurchaseModel:
    """Fit the model to the training set, falling back to recency if either class is missing."""
    if not all(examples.training.selectExpr(*_OUTCOME_COUNTS).first()):
        log.warning("too little history to learn from; scoring by recency alone")
        return RepeatPurchaseModel(0.0, _FALLBACK_WEIGHTS, window_days=None)
    labelled = examples.training.select(
        array_to_vector(F.expr(f"array({', '.join(FEATURES)})")).alias("features"),
        F.expr("double(bought_again) as label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(labelled)
    # When purchase rates vary widely across customers, the odds of a visit scale linearly with time.
    intercept = model.intercept + math.log(examples.horizon_days / examples.window_days)
    return RepeatPurchaseModel(
        intercept, model.coefficients.toArray().tolist(), examples.window_days
    )


@dataclass(frozen=True)
class EvaluationMetrics(PersistenceMixin):
    """Evaluation metrics for predicted probabilities; undefined metrics are ``None``."""

    n_examples: int
    area_under_roc: float | None
    mean_squared_error: float | None


def evaluate(predictions: DataFrame) -> EvaluationMetrics:
    """Evaluate ``probability`` against ``bought_again``. ROC AUC is exact; ties count as 0.5."""
    label_counts = predictions.groupBy("probability").agg(*map(F.expr, _OUTCOME_COUNTS))
    ranked = running_totals(
        label_counts.toDF("p", "yes", "no"), ["p"], {"no_so_far": F.col("no")}
    )
    metrics = ranked.selectExpr(
        "coalesce(sum(yes + no), 0)",
        "try_divide(sum(yes * (no_so_far - no / 2)), double(sum(yes)) * sum(no))",
        "sum(yes * pow(1 - p, 2) + no * pow(p, 2)) / sum(yes + no)",
    )
    return EvaluationMetrics(*metrics.first())
