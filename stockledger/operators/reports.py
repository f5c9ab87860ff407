"""Item reports, tier details and tier summaries built on one stock snapshot.

The tier of an item is decided by which SKU column of the GTIN map carries
its internal SKU. An item whose SKU sits on m map rows appears m times in that
tier's details, and its quantities count m times in the summary; an unmapped
item appears in no tier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.expressions import as_date_literal, exact_mean, exact_sum, pack_date, tier_sku_column
from stockledger.operators.skew import join_per_key
from stockledger.operators.status import IN_VAULT
from stockledger.schemas import (
    BULK_DETAILS,
    BULK_SUMMARY,
    D18_1,
    D18_2,
    LABELLED_DETAILS,
    LABELLED_SUMMARY,
    MATERIAL_INVENTORY,
    MATERIAL_SUMMARY,
    PACKAGED_DETAILS,
    PACKAGED_SUMMARY,
    PRODUCT_ERRORS,
    PRODUCT_INVENTORY,
)
from stockledger.sources.tables import conform


def product_inventory(stock: DataFrame) -> DataFrame:
    """Item-level product report from the stock snapshot (status and balances attached)."""
    renamed = stock.select(
        "inventory_id",
        F.col("status_rt").alias("product_status"),
        "location",
        "stage",
        "internal_sku",
        "product_description",
        "lot_number",
        "pack_on_date",
        F.col("unit_rt").alias("quantity_unit"),
        F.col("unit").alias("unit_name"),
        F.col("gross_weight_rt").alias("gross_weight"),
        F.col("net_weight_rt").alias("net_weight"),
        F.col("real_time").alias("check_time"),
        "note",
    )
    return conform(renamed, PRODUCT_INVENTORY)


def error_report(inventory: DataFrame) -> DataFrame:
    """Report rows whose status starts with 'error_' ('outside-LP error' does not)."""
    return conform(inventory.where(F.col("product_status").startswith("error_")), PRODUCT_ERRORS)


def tier_pairs(inventory: DataFrame, sku_map: DataFrame, tier: str) -> DataFrame:
    """Every pair of a report row and a map row whose tier SKU equals its internal SKU."""
    links = sku_map.select(
        F.col(tier_sku_column(tier)).alias("internal_sku"), F.col("gtin").alias("product_gtin")
    ).where(F.col("internal_sku").isNotNull())
    return join_per_key(inventory, links, "internal_sku", bound=sku_map).withColumn("_tier_sku", F.col("internal_sku"))


def tier_details(inventory: DataFrame, sku_map: DataFrame, tier: str, as_of: dt.date | str) -> DataFrame:
    """Tier detail report, ordered by SKU. Only the labelled tier carries the shelf age."""
    pairs = tier_pairs(inventory, sku_map, tier)
    if tier == "labelled":
        age = F.datediff(as_date_literal(as_of), pack_date("pack_on_date"))
    else:
        age = F.lit(None)
    pairs = pairs.withColumn("days_since_produced", age.cast("int"))
    schema = {"labelled": LABELLED_DETAILS, "packaged": PACKAGED_DETAILS, "bulk": BULK_DETAILS}[tier]
    if tier == "bulk":
        pairs = pairs.withColumn("sku_bulk", F.col("_tier_sku").cast("string"))
    return conform(pairs.orderBy("_tier_sku", "inventory_id"), schema)


def in_vault_tier_summary(inventory: DataFrame, sku_map: DataFrame, tier: str) -> DataFrame:
    """Per tier SKU over in-vault items: summed units and net weight, greatest description and unit."""
    sku = tier_sku_column(tier)
    pairs = tier_pairs(inventory.where(F.col("product_status") == IN_VAULT), sku_map, tier)
    out = pairs.groupBy(F.col("_tier_sku").alias(sku)).agg(
        F.max("product_description").alias("product_description"),
        exact_sum("quantity_unit", 1).cast(D18_1).alias("quantity_unit"),
        F.max("unit_name").alias("unit_name"),
        exact_sum("net_weight", 2).cast(D18_2).alias("net_weight"),
    )
    schema = LABELLED_SUMMARY if tier == "labelled" else PACKAGED_SUMMARY
    return conform(out.orderBy(sku), schema)


def bulk_summary(bulk_details: DataFrame) -> DataFrame:
    """Per bulk SKU over detail rows of every status (off-site and error items count)."""
    out = bulk_details.groupBy("sku_bulk").agg(
        F.max("product_description").alias("product_description"),
        F.max("stage").alias("stage"),
        exact_sum("quantity_unit", 1).cast(D18_1).alias("quantity_unit"),
        F.max("unit_name").alias("unit_name"),
        exact_sum("net_weight", 2).cast(D18_2).alias("net_weight"),
    )
    return conform(out, BULK_SUMMARY)


def material_inventory(stock: DataFrame) -> DataFrame:
    renamed = stock.select(
        "nc_inventory_id",
        F.col("status_rt").alias("product_status"),
        "location",
        "stage",
        "product_description",
        "lot_number",
        "pack_on_date",
        F.col("unit_rt").alias("quantity_unit"),
        F.col("unit").alias("unit_name"),
        F.col("gross_weight_rt").alias("gross_weight"),
        F.col("net_weight_rt").alias("net_weight"),
        F.col("real_time").alias("check_time"),
        "note",
    )
    return conform(renamed, MATERIAL_INVENTORY)


def material_summary(stock: DataFrame) -> DataFrame:
    """Per material SKU: current units, mean quantity per unit, opening quantity.

    The quantity is the opening quantity_gram_or_unit, not the balance, as in
    the stock sheets this report replaces.
    """
    out = stock.groupBy("nc_sku").agg(
        F.max("location").alias("location"),
        F.max("stage").alias("stage"),
        F.max("category").alias("category"),
        F.max("product_description").alias("product_description"),
        exact_sum("unit_rt", 1).cast(D18_1).alias("number_of_unit"),
        F.max("unit").alias("unit"),
        exact_mean("net_qty_per_unit", 2).alias("avg_netqty_per_unit"),
        exact_sum("quantity_gram_or_unit", 2).cast(D18_2).alias("quantity_gram_or_unit"),
    )
    return conform(out.orderBy("category"), MATERIAL_SUMMARY)
