"""Forecast daily demand per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.analytics.measures import compute_totals_and_as_of_date, net_units
from starmill.model.star import Star


def forecast_units(star: Star, history_days: int, horizon_days: int) -> DataFrame:
    """Forecast daily units per category for the days after the latest batch with facts.

    The model is a linear trend with one intercept per weekday, fitted by least squares to the last
    ``history_days``. Days without sales are zero-filled. The fit has a closed form: the slope is
    the regression of units on time after subtracting each weekday's mean from both.

    Returns:
        ``category_id``, ``forecast_date``, ``forecast_units`` and the in-sample error ``fit_rmse``.
    """
    if history_days <= 7:
        raise ValueError(
            "a trend beside seven weekday levels needs more than seven days"
        )
    sales = star.sales("category_id", "sale_date", "insert_date", "quantity")
    daily, as_of_date = compute_totals_and_as_of_date(
        sales, ["category_id", "sale_date"], net_units()
    )
    # t is the offset in days from the as-of date: history ends at 0 and the forecast starts at 1.
    start_offset = 1 - history_days
    observed = (
        daily.withColumn("t", F.datediff("sale_date", as_of_date))
        .where(f"category_id is not null and t between {start_offset} and 0")
        .select("category_id", "t", "units")
    )
    series = (
        observed.select("category_id")
        .distinct()
        .selectExpr(
            "category_id", f"explode(sequence({start_offset}, 0)) as t", "0L as units"
        )
        .union(observed)
        .groupBy("category_id", "t")
        .agg(F.expr("double(sum(units)) as y"))
    )

    category_window = "over (partition by category_id)"
    weekday_window = "over (partition by category_id, weekday)"
    residual = "y - mean_y - slope * (t - mean_t)"
    weekday_params = (
        series.selectExpr("*", "pmod(t, 7) as weekday")
        .selectExpr(
            "*",
            f"avg(t) {weekday_window} as mean_t",
            f"avg(y) {weekday_window} as mean_y",
        )
        .selectExpr(
            "*", f"regr_slope(y - mean_y, t - mean_t) {category_window} as slope"
        )
        .selectExpr("*", f"sqrt(avg(pow({residual}, 2)) {category_window}) as fit_rmse")
        .where("t > -7")
    )
    return (
        weekday_params.selectExpr("*", f"explode(sequence(1, {horizon_days})) as ahead")
        .where("pmod(ahead, 7) = weekday")
        .select(
            "category_id",
            F.date_add(as_of_date, F.col("ahead")).alias("forecast_date"),
            F.expr("mean_y + slope * (ahead - mean_t) as forecast_units"),
            "fit_rmse",
        )
    )
