"""Build the chart data for the sales dashboard as one small table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.analytics.measures import n_sales, revenue, net_units
from starmill.functions.money import share
from starmill.model.star import Star
from starmill.operators.dedupe import top_per_key
from starmill.operators.frames import union_all
from starmill.scratch import materialize

# Charts showing every value of a low-cardinality attribute, mapped to their label expressions.
BREAKDOWNS = {
    "total": "'all sales'",
    "revenue_by_month": "date_format(month, 'yyyy-MM')",
    "revenue_by_discount": "string(discount)",
    "revenue_by_category": "category_name",
    "revenue_by_country": "customer_country_name",
    "revenue_by_city": "customer_city_name || coalesce(', ' || customer_country_name, '')",
}
_ATTRIBUTES = [
    "discount",
    "category_name",
    "customer_country_name",
    "customer_city_name",
]

# Breakdowns with an ordinal axis, sorted by label instead of revenue.
_ORDINAL_CHARTS = ["revenue_by_month", "revenue_by_discount"]

# Top-N charts, mapped to the id column that they rank.
TOP_LISTS = {
    "top_products": "product_id",
    "top_customers": "customer_id",
    "top_salespeople": "employee_id",
}

_MEASURES = ["n_sales", "units", "revenue"]


def build_chart_data(star: Star, top_n: int) -> DataFrame:
    """Build the data points for all charts from a single aggregation of the fact table.

    Each breakdown sums to the total, with a null ``label`` for facts missing its attribute.
    Each top-N list contains the ``top_n`` entries by revenue, labelled with their current names.

    Returns:
        ``chart``, 1-based ``position``, ``label``, ``natural_id`` (top-N lists only), ``n_sales``,
        ``units``, ``revenue`` and ``revenue_share`` of the total.
    """
    id_cols = list(TOP_LISTS.values())
    attributes = ["month", *_ATTRIBUTES]
    totals = materialize(
        star.sales("sale_date", *_ATTRIBUTES, *id_cols, "quantity", "total_price")
        .withColumn("month", F.trunc("sale_date", "month"))
        .groupingSets(
            [attributes, *[[column] for column in id_cols]], *attributes, *id_cols
        )
        .agg(
            n_sales(),
            net_units(),
            revenue(),
            (F.grouping("month") == 0).alias("by_attributes"),
        )
    )
    attribute_totals = totals.where("by_attributes")
    total_revenue = attribute_totals.selectExpr("sum(revenue)").scalar()
    return (
        _aggregate_breakdowns(attribute_totals)
        .unionByName(_build_top_lists(star, totals, top_n), allowMissingColumns=True)
        .select("chart", "position", "label", "natural_id", *_MEASURES)
        .withColumn("revenue_share", share(F.col("revenue"), total_revenue))
    )


def _unpivot_by_chart(
    df: DataFrame, chart_exprs: dict[str, str], value_col: str
) -> DataFrame:
    stack_args = ", ".join(f"'{chart}', {expr}" for chart, expr in chart_exprs.items())
    return df.selectExpr(
        f"stack({len(chart_exprs)}, {stack_args}) as (chart, {value_col})", *_MEASURES
    )


def _aggregate_breakdowns(attribute_totals: DataFrame) -> DataFrame:
    sort_key = F.when(~F.col("chart").isin(_ORDINAL_CHARTS), F.col("revenue"))
    chart_window = Window.partitionBy("chart").orderBy(
        sort_key.desc(), F.asc_nulls_last("label")
    )
    return (
        _unpivot_by_chart(attribute_totals, BREAKDOWNS, "label")
        .groupBy("chart", "label")
        .agg(*[F.sum(measure).alias(measure) for measure in _MEASURES])
        .withColumn("position", F.row_number().over(chart_window))
    )


def _build_top_lists(star: Star, totals: DataFrame, top_n: int) -> DataFrame:
    candidates = _unpivot_by_chart(totals, TOP_LISTS, "natural_id").where(
        "natural_id is not null"
    )
    top_rows = top_per_key(
        candidates, ["chart"], [F.desc("revenue"), "natural_id"], top_n, "position"
    )
    dimensions = {
        "top_products": (star.products, "product_name"),
        "top_customers": (
            star.customers.where("is_current"),
            _full_name_expr("customer"),
        ),
        "top_salespeople": (
            star.employees.where("is_current"),
            _full_name_expr("employee"),
        ),
    }
    labels = union_all(
        df.selectExpr(f"'{chart}'", TOP_LISTS[chart], label_expr).toDF(
            "chart", "natural_id", "label"
        )
        for chart, (df, label_expr) in dimensions.items()
    )
    return labels.join(F.broadcast(top_rows), ["chart", "natural_id"])


def _full_name_expr(role: str) -> str:
    return f"concat_ws(' ', {role}_first_name, {role}_last_name)"
