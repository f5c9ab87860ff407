"""Demand jobs: typed order lines, open orders, their summary, pick list and plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import demand, reports
from stockledger.plans import product
from stockledger.plans.inputs import Inputs
from stockledger.session import resolve_as_of


def shipments_typed(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with ship dates typed as dates."""
    return demand.typed_shipments(Inputs(spark, root).planned_shipments)


def open_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines not yet started, with region and receiver renamed."""
    return demand.open_order_lines(Inputs(spark, root).planned_shipments)


def open_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Open quantities and ship-date range per product name and case GTIN."""
    inputs = Inputs(spark, root)
    return demand.open_order_summary(demand.open_order_lines(inputs.planned_shipments), inputs.customer_skus)


def open_order_pick_list(spark: SparkSession, root: str) -> DataFrame:
    """Open lines as a pick list, descending by product name and region."""
    return demand.open_order_pick_list(demand.open_order_lines(Inputs(spark, root).planned_shipments))


def demand_of(inputs: Inputs) -> DataFrame:
    lines = demand.open_order_lines(inputs.planned_shipments)
    summary = demand.open_order_summary(lines, inputs.customer_skus)
    return demand.demand_by_product(summary, inputs.production_forecast)


def demand_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Ordered and forecast quantity per product, merged on product name."""
    return demand_of(Inputs(spark, root))


def tier_summaries_of(inventory: DataFrame, sku_map: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    bulk_details = reports.tier_details(inventory, sku_map, "bulk", as_of)
    return {
        "labelled": reports.in_vault_tier_summary(inventory, sku_map, "labelled"),
        "packaged": reports.in_vault_tier_summary(inventory, sku_map, "packaged"),
        "bulk": reports.bulk_summary(bulk_details),
    }


def demand_versus_stock(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Demand per product against labelled, packaged and bulk stock of the same run date."""
    inputs = Inputs(spark, root)
    as_of = resolve_as_of(spark, as_of)
    stock = product.stock_of(inputs.product_log, inputs.product_changes, as_of)
    tiers = tier_summaries_of(product.inventory_of(stock, as_of), inputs.gtin_skus, as_of)
    return demand.demand_plan(demand_of(inputs), inputs.gtin_skus, tiers["labelled"], tiers["packaged"], tiers["bulk"])


def stock_by_gtin(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Labelled, packaged and bulk stock per GTIN of the map, as the demand plan looks it up.

    Each tier takes the lowest tier SKU of the GTIN that has a summary row;
    a tier without one is NULL, not 0.
    """
    inputs = Inputs(spark, root)
    as_of = resolve_as_of(spark, as_of)
    stock = product.stock_of(inputs.product_log, inputs.product_changes, as_of)
    tiers = tier_summaries_of(product.inventory_of(stock, as_of), inputs.gtin_skus, as_of)
    out = inputs.gtin_skus.where(F.col("gtin").isNotNull()).select("gtin").distinct()
    for tier in ("labelled", "packaged", "bulk"):
        found = demand.tier_stock_by_gtin(inputs.gtin_skus, tiers[tier], tier)
        found = found.select(
            "gtin",
            F.col("_stock._units").alias(f"{tier}_units"),
            *([F.col("_stock._net").alias("bulk_net_weight")] if tier == "bulk" else []),
        )
        out = out.join(found, "gtin", "left")
    return out
