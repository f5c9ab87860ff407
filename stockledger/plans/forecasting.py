"""Weekly demand forecast per product, learnt from the whole order history.

For every product the ordered units are totalled per ship week; weeks without
orders count as 0, cancelled lines do not count, and spellings that differ only
in case or white space are one product. The expected weekly demand is a mean
over all weeks in which recent ones weigh more, drawn towards the mean of all
products while a product has little history and few orders. Both are closed-form sums, so the
fit runs as grouped aggregates with no group held in one place. The planned
production forecast of the same product, spread over its weeks, is set beside the prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.expressions import as_date_literal, ci_equals, exact_sum, normalized_name, ship_date, week_start
from stockledger.plans.inputs import Inputs
from stockledger.schemas import D18_1
from stockledger.session import resolve_as_of

# A week this long ago weighs half as much as the latest one.
HALF_LIFE_WEEKS = 104
# Weeks of history that the mean of all products counts for, next to a product that sells little.
COMMON_WEEKS = 2
HORIZON_WEEKS = 4
# Weeks that one production forecast covers.
PLAN_WEEKS = 4


def weekly_units(shipments: DataFrame) -> DataFrame:
    """Ordered units per product and ship week, over every dated order line that was not cancelled."""
    dated = shipments.withColumn("_date", ship_date("po_shipdate")).where(
        F.col("_date").isNotNull() & F.col("product_name").isNotNull() & ~F.coalesce(ci_equals("status", "cancelled"), F.lit(False))
    )
    return dated.groupBy(normalized_name("product_name").alias("product_name"), week_start("_date").alias("week")).agg(
        exact_sum("quantity_unit", 1).alias("units")
    )


def fit_weekly_level(weekly: DataFrame, last_week: dt.date) -> DataFrame:
    """Expected weekly units per product after ``last_week``: (product_name, history_weeks, level).

    A product's history starts with its first order; weeks without orders need
    no rows, as they add nothing to the weighted sum.
    """
    end = as_date_literal(last_week)
    age = F.datediff(end, F.col("week")) / 7
    past = weekly.where(F.col("week") <= end)
    fade = 0.5 ** (1 / HALF_LIFE_WEEKS)
    sums = past.groupBy("product_name").agg(
        (F.max(age) + 1).cast("int").alias("history_weeks"),
        F.sum(F.coalesce(F.col("units").cast("double"), F.lit(0.0)) * F.pow(F.lit(fade), age)).alias("_units"),
    )
    # The weights of all weeks since the first one, as the sum of a geometric series.
    sums = sums.withColumn("_weeks", (1 - F.pow(F.lit(fade), "history_weeks")) / (1 - fade))
    common = sums.select(F.sum("_units") / F.sum("_weeks")).scalar()
    # The more a product sells, the less the others say about it.
    weight = COMMON_WEEKS * common / (F.col("_units") / F.col("_weeks") + common)
    level = F.when(common > 0, (F.col("_units") + common * weight) / (F.col("_weeks") + weight)).otherwise(F.lit(0.0))
    return sums.select("product_name", "history_weeks", level.alias("level"))


def forecast_weeks(fit: DataFrame, last_week: dt.date, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """The expected units for each of the ``horizon`` weeks after ``last_week``."""
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    return ahead.select(
        "product_name",
        F.date_add(as_date_literal(last_week), F.col("k") * 7).alias("week"),
        F.round("level", 1).cast(D18_1).alias("predicted_units"),
        "history_weeks",
    )


def demand_forecast(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Predicted weekly ordered units per product for the weeks after the run date.

    Learns from all order lines that ship before the run date's week. Beside each
    predicted week stands that week's share of the production forecast for the same
    product, which plans four weeks.
    """
    as_of = resolve_as_of(spark, as_of)
    last_week = as_of - dt.timedelta(days=as_of.weekday() + 7)
    inputs = Inputs(spark, root)
    predicted = forecast_weeks(fit_weekly_level(weekly_units(inputs.planned_shipments), last_week), last_week, horizon)
    planned = (
        inputs.production_forecast.where(F.col("product_name").isNotNull())
        .groupBy(normalized_name("product_name").alias("product_name"))
        .agg((exact_sum("qty", 1) / PLAN_WEEKS).cast(D18_1).alias("planned_units"))
    )
    return predicted.join(planned, "product_name", "left")
