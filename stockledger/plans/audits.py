"""Data-quality audits of the raw sheets: what the ledger rules silently skip,
multiply or reject, listed so stock staff can correct the sheets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.expressions import (
    as_date_literal,
    ci_equals,
    is_open_status,
    normalized_name,
    pack_date,
    ship_date,
)
from stockledger.operators import demand, ledger
from stockledger.operators.skew import join_per_key
from stockledger.plans import product
from stockledger.plans.inputs import Inputs
from stockledger.schemas import RAW_TABLES
from stockledger.session import resolve_as_of

MOVEMENT_COLUMNS = [
    "inventory_id",
    "time",
    "quantity_change_unit",
    "quantity_change_net_weight",
    "quantity_change_gross_weight",
    "stage_change",
]


def _known_ids(log: DataFrame) -> DataFrame:
    return log.select("inventory_id").where(F.col("inventory_id").isNotNull()).distinct()


def orphan_movements(spark: SparkSession, root: str) -> DataFrame:
    """Movements naming an item with no opening record; they change no balance."""
    inputs = Inputs(spark, root)
    moves = inputs.product_changes.where(F.col("inventory_id").isNotNull())
    return join_per_key(moves, _known_ids(inputs.product_log), "inventory_id", "left_anti").select(*MOVEMENT_COLUMNS)


def ignored_early_movements(spark: SparkSession, root: str) -> DataFrame:
    """Movements of known items that count for none of their records.

    A movement counts for some record exactly when it is dated after the
    earliest dated record of its id, so one row per id is enough to decide.
    """
    inputs = Inputs(spark, root)
    earliest = inputs.product_log.where(F.col("inventory_id").isNotNull()).groupBy("inventory_id").agg(
        F.min("time").alias("earliest_record_time")
    )
    moves = join_per_key(inputs.product_changes, earliest, "inventory_id")
    ignored = F.col("time").isNull() | F.col("earliest_record_time").isNull() | (
        F.col("time") <= F.col("earliest_record_time")
    )
    return moves.where(ignored).select(
        "inventory_id",
        "time",
        "quantity_change_unit",
        "quantity_change_net_weight",
        "quantity_change_gross_weight",
        "earliest_record_time",
    )


def duplicate_movement_entries(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical movement rows (NULL equal to NULL) occurring at least twice."""
    moves = Inputs(spark, root).product_changes
    return (
        moves.groupBy(*MOVEMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def repeated_opening_records(spark: SparkSession, root: str) -> DataFrame:
    """Items with more than one opening record, which multiply their movements."""
    log = Inputs(spark, root).product_log.where(F.col("inventory_id").isNotNull())
    return (
        log.groupBy("inventory_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(is_open_status("status"), F.lit(1))).alias("open_records"),
            F.countDistinct("time").alias("distinct_times"),
        )
        .where(F.col("records") > 1)
    )


def pack_date_issues(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Records whose pack date is missing, unreadable or later than the run date."""
    as_of = resolve_as_of(spark, as_of)
    log = Inputs(spark, root).product_log
    raw, parsed = F.col("pack_on_date"), pack_date("pack_on_date")
    issue = (
        F.when(raw.isNull() | (raw == "") | (raw == "NA"), F.lit("missing"))
        .when(parsed.isNull(), F.lit("unparsable"))
        .when(parsed > as_date_literal(as_of), F.lit("future"))
    )
    return log.select("inventory_id", "pack_on_date", issue.alias("issue")).where(F.col("issue").isNotNull())


def _all_tier_skus(sku_map: DataFrame) -> DataFrame:
    tiers = [sku_map.select(F.col(c).alias("internal_sku")) for c in ("sku_labelled", "sku_packaged", "sku_bulk")]
    stacked = tiers[0].unionByName(tiers[1]).unionByName(tiers[2])
    return stacked.where(F.col("internal_sku").isNotNull()).distinct()


def unmapped_stock_items(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Stock items whose SKU is on no tier of the GTIN map; they appear in no tier report."""
    inputs = Inputs(spark, root)
    report = product.product_inventory_report(spark, root, as_of)
    # Three SKU columns per map row: three times the map's rows bound the lookup.
    map_rows = inputs.gtin_skus.unionByName(inputs.gtin_skus).unionByName(inputs.gtin_skus)
    unmapped = join_per_key(report, _all_tier_skus(inputs.gtin_skus), "internal_sku", "left_anti", bound=map_rows)
    return unmapped.select("inventory_id", "internal_sku", "product_status", "quantity_unit", "net_weight")


def sku_map_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Tier SKUs on more than one map row, which multiply tier details and summaries."""
    sku_map = Inputs(spark, root).gtin_skus
    stacked = None
    for tier in ("labelled", "packaged", "bulk"):
        part = sku_map.select(F.lit(tier).alias("tier"), F.col(f"sku_{tier}").alias("sku"), "gtin")
        stacked = part if stacked is None else stacked.unionByName(part)
    return (
        stacked.where(F.col("sku").isNotNull())
        .groupBy("tier", "sku")
        .agg(F.count(F.lit(1)).alias("map_rows"), F.sort_array(F.collect_set("gtin")).alias("gtins"))
        .where(F.col("map_rows") > 1)
    )


def customer_sku_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customer SKUs mapped more than once, which multiply open order quantities."""
    inputs = Inputs(spark, root)
    conflicts = (
        inputs.customer_skus.where(F.col("customer_sku").isNotNull())
        .groupBy("customer_sku")
        .agg(F.count(F.lit(1)).alias("map_rows"), F.sort_array(F.collect_set("product_gtin")).alias("gtins"))
        .where(F.col("map_rows") > 1)
    )
    lines = (
        demand.open_order_lines(inputs.planned_shipments)
        .groupBy("customer_sku")
        .agg(F.count(F.lit(1)).alias("open_lines"))
    )
    return conflicts.join(lines, "customer_sku", "left").select(
        "customer_sku", "map_rows", "gtins", F.coalesce("open_lines", F.lit(0)).alias("open_lines")
    )


def unmapped_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Open lines whose customer SKU has no mapping; they drop out of the summary and plan."""
    inputs = Inputs(spark, root)
    lines = demand.open_order_lines(inputs.planned_shipments)
    mapped = inputs.customer_skus.select("customer_sku").where(F.col("customer_sku").isNotNull()).distinct()
    return join_per_key(lines, mapped, "customer_sku", "left_anti", bound=inputs.customer_skus).select(
        "po_number", "customer_sku", "product_name", "po_shipdate", "quantity_unit"
    )


def ship_date_issues(spark: SparkSession, root: str) -> DataFrame:
    """Raw ship-date values that read as no date, with all lines and open lines carrying each."""
    shipments = Inputs(spark, root).planned_shipments
    bad = shipments.where(ship_date("po_shipdate").isNull())
    return bad.groupBy("po_shipdate").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ci_equals("status", demand.NOT_STARTED), F.lit(1))).alias("open_lines"),
    )


def weight_entry_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Opening records whose gross weight is not net weight plus tare."""
    log = Inputs(spark, root).product_log
    diff = F.col("gross_weight") - F.col("quantity_gram") - F.col("tare_weight")
    return log.where(diff.isNotNull() & (diff != 0)).select(
        "inventory_id", "gross_weight", "quantity_gram", "tare_weight", diff.cast("decimal(12,2)").alias("difference")
    )


def future_dated_movements(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Movements dated after the run date; they still count toward balances."""
    day = as_date_literal(resolve_as_of(spark, as_of))
    moves = Inputs(spark, root).product_changes
    ahead = F.datediff(F.to_date("time"), day)
    # A comparison of the column itself reaches the scan as a filter.
    later = F.col("time") >= F.date_add(day, 1).cast("timestamp_ntz")
    return moves.where(later).select(*MOVEMENT_COLUMNS, ahead.cast("int").alias("days_ahead"))


def closed_with_stock(spark: SparkSession, root: str) -> DataFrame:
    """Closed records whose balance, computed as if open, is not zero."""
    inputs = Inputs(spark, root)
    sums = product.change_sums_of(inputs.product_log, inputs.product_changes)
    closed = inputs.product_log.where(ci_equals("status", "closed"))
    balances = ledger.product_balances(closed, sums)
    nonzero = F.coalesce(F.col("unit_rt") != 0, F.lit(False)) | F.coalesce(F.col("net_weight_rt") != 0, F.lit(False))
    return balances.where(nonzero).select("inventory_id", "time", "unit_rt", "net_weight_rt")


def name_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Product names that differ only by case or white space across orders and forecast."""
    inputs = Inputs(spark, root)
    orders = inputs.planned_shipments.select(
        "product_name", F.lit(1).alias("_line"), F.lit(0).alias("_forecast")
    )
    planned = inputs.production_forecast.select(
        "product_name", F.lit(0).alias("_line"), F.lit(1).alias("_forecast")
    )
    names = orders.unionByName(planned).where(F.col("product_name").isNotNull())
    grouped = names.groupBy(normalized_name("product_name").alias("norm_name")).agg(
        F.sort_array(F.collect_set("product_name")).alias("spellings"),
        F.sum("_line").cast("bigint").alias("lines"),
        F.sum("_forecast").cast("bigint").alias("forecast_rows"),
    )
    return grouped.where(F.size("spellings") > 1)


TIMED_TABLES = ("product_log", "product_changes", "material_log", "material_changes")


def input_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Missing keys, missing times and repeated rows per raw table (twenty counts)."""
    inputs = Inputs(spark, root)
    parts = []
    for name, schema in RAW_TABLES.items():
        df = inputs.read(name)
        first = schema.names[0]
        # One grouped pass per table: rows per distinct full row, NULLs equal.
        groups = df.groupBy(*schema.names).agg(
            F.count(F.lit(1)).alias("_n"),
            F.max(F.col(first).isNull().cast("int")).alias("_null_key"),
            F.max(F.col("time").isNull().cast("int") if name in TIMED_TABLES else F.lit(0)).alias("_null_time"),
        )
        totals = groups.agg(
            F.coalesce(F.sum(F.col("_n") * F.col("_null_key")), F.lit(0)).cast("bigint").alias("null_key"),
            F.coalesce(F.sum(F.col("_n") * F.col("_null_time")), F.lit(0)).cast("bigint").alias("null_time"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
        )
        checks = ["null_key", "null_time", "repeated_rows"] if name in TIMED_TABLES else ["null_key", "repeated_rows"]
        stack = ", ".join(f"'{c}', {c}" for c in checks)
        parts.append(
            totals.selectExpr(f"stack({len(checks)}, {stack}) AS (check_name, failing)").select(
                F.lit(name).alias("table_name"), "check_name", "failing"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


__all__ = [
    "closed_with_stock",
    "customer_sku_conflicts",
    "duplicate_movement_entries",
    "future_dated_movements",
    "ignored_early_movements",
    "input_quality_summary",
    "name_variant_groups",
    "orphan_movements",
    "pack_date_issues",
    "repeated_opening_records",
    "ship_date_issues",
    "sku_map_fanout",
    "unmapped_order_lines",
    "unmapped_stock_items",
    "weight_entry_mismatch",
]

