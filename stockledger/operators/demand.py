"""Open orders, forecast and the demand-versus-stock table.

Demand is merged on product name (with a NULL GTIN kept apart), the way the
planning sheet is read; stock is looked up per GTIN and tier through the GTIN
map, taking the lowest SKU that has stock so a demand row is never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.expressions import ci_equals, exact_sum, ship_date, tier_sku_column
from stockledger.operators.skew import join_per_key
from stockledger.schemas import (
    D18_1,
    DEMAND_BY_PRODUCT,
    DEMAND_PLAN,
    OPEN_ORDER_LINES,
    OPEN_ORDER_PICK_LIST,
    OPEN_ORDER_SUMMARY,
    PLANNED_SHIPMENTS,
)
from stockledger.sources.tables import conform

NOT_STARTED = "not started"


def typed_shipments(shipments: DataFrame) -> DataFrame:
    """Order lines with po_shipdate as a date; malformed or impossible dates become NULL."""
    return shipments.withColumn("po_shipdate", ship_date("po_shipdate")).select(*PLANNED_SHIPMENTS.names)


def open_order_lines(shipments: DataFrame) -> DataFrame:
    """Lines whose status is 'not started' (any case; white space counts)."""
    typed = typed_shipments(shipments).where(ci_equals("status", NOT_STARTED))
    renamed = typed.withColumnRenamed("excised_for", "cra").withColumnRenamed("ship_to", "receiver")
    return conform(renamed, OPEN_ORDER_LINES)


def open_order_summary(lines: DataFrame, customer_skus: DataFrame) -> DataFrame:
    """Open quantities and ship-date range per product name joined with case GTIN.

    Lines resolve their product and case GTIN through the customer SKU map;
    unmapped lines drop and a SKU mapped k times counts k times. The group is
    the text name||case_gtin, so a NULL in either part joins one NULL group.
    """
    skus = customer_skus.where(F.col("customer_sku").isNotNull())
    pairs = join_per_key(lines, skus, "customer_sku", bound=customer_skus)
    grouped = pairs.groupBy(F.concat("product_name", "case_gtin").alias("_group")).agg(
        F.min("po_shipdate").alias("earliest_shipdate"),
        F.max("po_shipdate").alias("latest_shipdate"),
        F.max("product_gtin").alias("product_gtin"),
        F.concat(F.lit("'"), F.max("case_gtin")).alias("case_gtin"),
        F.max("product_name").alias("product_name"),
        exact_sum("quantity_unit", 1).cast(D18_1).alias("quantity_unit"),
        F.max("case_size").alias("case_size"),
        exact_sum("cases", 1).cast(D18_1).alias("cases"),
    )
    return conform(grouped, OPEN_ORDER_SUMMARY).distinct()


def open_order_pick_list(lines: DataFrame) -> DataFrame:
    """Open lines in descending order of product name followed by region; NULL texts last."""
    # Lines of one busy product are told apart by further columns, so the sort can split them.
    ordered = lines.orderBy(F.concat("product_name", "cra").desc_nulls_last(), "po_number", "customer_sku", "receiver")
    return conform(ordered, OPEN_ORDER_PICK_LIST)


def demand_by_product(order_summary: DataFrame, forecast: DataFrame) -> DataFrame:
    """Ordered and forecast quantity per product name (a NULL GTIN kept apart).

    Two GTINs under one name merge under the greater GTIN, one GTIN spelled two
    ways splits, and every NULL name lands in one row.
    """
    orders = order_summary.select(
        F.col("product_gtin"),
        F.col("product_name"),
        F.round(F.col("quantity_unit"), 1).cast(D18_1).alias("_ordered"),
        F.lit(None).cast(D18_1).alias("_forecast"),
    )
    planned = forecast.select(
        F.col("product_gtin"),
        F.col("product_name"),
        F.lit(None).cast(D18_1).alias("_ordered"),
        F.round(F.col("qty"), 1).cast(D18_1).alias("_forecast"),
    )
    stacked = orders.unionByName(planned)
    key = F.concat(F.col("product_gtin").isNull().cast("int").cast("string"), F.col("product_name"))
    grouped = stacked.groupBy(key.alias("_group")).agg(
        F.max("product_gtin").alias("product_gtin"),
        F.max("product_name").alias("product_name"),
        exact_sum("_ordered", 1).cast(D18_1).alias("po_qty_unit"),
        exact_sum("_forecast", 1).cast(D18_1).alias("threshold_qty_unit"),
    )
    return conform(grouped, DEMAND_BY_PRODUCT)


def tier_stock_by_gtin(sku_map: DataFrame, summary: DataFrame, tier: str) -> DataFrame:
    """One row per GTIN: the stock of its lowest tier SKU that has a summary row."""
    sku = tier_sku_column(tier)
    links = sku_map.select("gtin", F.col(sku).alias("_sku")).where(
        F.col("gtin").isNotNull() & F.col("_sku").isNotNull()
    )
    stock = summary.select(
        F.col(sku).cast("bigint").alias("_sku"),
        F.col("quantity_unit").alias("_units"),
        F.round(F.col("net_weight"), 1).cast(D18_1).alias("_net"),
    )
    matched = links.join(stock, "_sku", "inner")
    return matched.groupBy("gtin").agg(
        F.min_by(F.struct("_units", "_net"), F.col("_sku")).alias("_stock")
    )


def demand_plan(
    demand: DataFrame,
    sku_map: DataFrame,
    labelled_summary: DataFrame,
    packaged_summary: DataFrame,
    bulk_summary: DataFrame,
) -> DataFrame:
    """Demand rows with labelled, packaged and bulk stock; no match leaves NULL, never 0."""
    out = demand
    fills = {
        "labelled": (labelled_summary, {"inventory_labelled_unit": "_units"}),
        "packaged": (packaged_summary, {"inventory_packaged_unit": "_units"}),
        "bulk": (bulk_summary, {"inventory_bulk_unit": "_units", "inventory_bulk_netweight": "_net"}),
    }
    for tier, (summary, targets) in fills.items():
        lookup = tier_stock_by_gtin(sku_map, summary, tier).withColumnRenamed("gtin", "_gtin")
        out = out.join(lookup, F.col("product_gtin") == F.col("_gtin"), "left")
        for target, field in targets.items():
            out = out.withColumn(target, F.col(f"_stock.{field}"))
        out = out.drop("_gtin", "_stock")
    return conform(out, DEMAND_PLAN)
