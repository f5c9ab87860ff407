"""Open-order reports for planning: overdue lines, weekly and regional demand,
channels, receivers, and products with forecast but no orders (or the reverse)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.expressions import as_date_literal, month_start, week_start
from stockledger.operators import demand
from stockledger.plans.demand import demand_of
from stockledger.plans.inputs import Inputs
from stockledger.schemas import D18_1
from stockledger.session import resolve_as_of


def _open_lines(spark: SparkSession, root: str) -> DataFrame:
    return demand.open_order_lines(Inputs(spark, root).planned_shipments)


def overdue_open_orders(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Open lines whose ship date is before the run date."""
    day = as_date_literal(resolve_as_of(spark, as_of))
    lines = _open_lines(spark, root).where(F.col("po_shipdate") < day)
    return lines.select(
        "po_number",
        "customer_sku",
        "product_name",
        "po_shipdate",
        "quantity_unit",
        "receiver",
        F.datediff(day, F.col("po_shipdate")).cast("int").alias("days_overdue"),
    )


def weekly_open_demand(spark: SparkSession, root: str) -> DataFrame:
    """Open units per ship week (starting Monday) and product name."""
    return _open_lines(spark, root).groupBy(week_start("po_shipdate").alias("week"), "product_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity_unit").cast(D18_1).alias("quantity_unit")
    )


def open_demand_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Open units and cases per excise region and ship month, for excise stamp planning."""
    return _open_lines(spark, root).groupBy("cra", month_start("po_shipdate").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity_unit").cast(D18_1).alias("quantity_unit"),
        F.sum("cases").cast(D18_1).alias("cases"),
    )


def open_demand_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Open orders, lines and units per sales and distribution channel."""
    return _open_lines(spark, root).groupBy("sales_stream", "distributor_stream").agg(
        F.countDistinct("po_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity_unit").cast(D18_1).alias("quantity_unit"),
    )


def receiver_open_demand(spark: SparkSession, root: str) -> DataFrame:
    """Open orders per receiving store: orders, lines, units and ship-date range."""
    return _open_lines(spark, root).groupBy("receiver").agg(
        F.countDistinct("po_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity_unit").cast(D18_1).alias("quantity_unit"),
        F.min("po_shipdate").alias("first_shipdate"),
        F.max("po_shipdate").alias("last_shipdate"),
    )


def forecast_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Products forecast without open orders under the same name, and the reverse."""
    merged = demand_of(Inputs(spark, root))
    po, fc = F.col("po_qty_unit"), F.col("threshold_qty_unit")
    side = F.when(po.isNull(), F.lit("forecast_only")).when(fc.isNull(), F.lit("orders_only"))
    quantity = F.when(po.isNull(), fc).otherwise(po)
    return merged.where(side.isNotNull()).select(
        side.alias("side"), "product_gtin", "product_name", quantity.cast(D18_1).alias("quantity")
    )
