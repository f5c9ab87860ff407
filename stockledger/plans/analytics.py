"""Stock and movement analytics: sketches, quantiles, flows, ageing and traceability."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.functions.expressions import as_date_literal, exact_sum, month_start
from stockledger.operators import ledger, reports, status
from stockledger.operators.demand import open_order_lines
from stockledger.operators.graph import bipartite_components
from stockledger.operators.skew import join_per_key
from stockledger.plans import product
from stockledger.plans.inputs import Inputs
from stockledger.schemas import D10_2, D18_1, D18_2
from stockledger.session import resolve_as_of

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_items_per_sku(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct items per internal SKU (HyperLogLog++ sketch)."""
    log = Inputs(spark, root).product_log.where(F.col("internal_sku").isNotNull())
    return log.groupBy("internal_sku").agg(
        F.approx_count_distinct("inventory_id", DISTINCT_RSD).cast("bigint").alias("items_approx")
    )


def movement_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of absolute gross change per month."""
    moves = Inputs(spark, root).product_changes.where(
        F.col("time").isNotNull() & F.col("quantity_change_gross_weight").isNotNull()
    )
    size = F.abs(F.col("quantity_change_gross_weight"))
    quantiles = F.percentile_approx(size, [0.5, 0.95], QUANTILE_ACCURACY)
    out = moves.groupBy(month_start("time").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), quantiles.alias("_q")
    )
    return out.select(
        "month", "rows", F.col("_q")[0].cast(D10_2).alias("p50"), F.col("_q")[1].cast(D10_2).alias("p95")
    )


def heavy_hitter_items(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Items carrying at least ``min_share`` of all movement rows, with their exact share."""
    moves = Inputs(spark, root).product_changes.where(F.col("inventory_id").isNotNull())
    total = moves.select(F.count(F.lit(1))).scalar()
    counts = moves.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n").cast("double") / total
    return counts.where(share >= min_share).select("inventory_id", share.alias("share"))


def approx_receivers_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct receivers per excise region among open lines."""
    lines = open_order_lines(Inputs(spark, root).planned_shipments)
    return lines.groupBy("cra").agg(
        F.approx_count_distinct("receiver", DISTINCT_RSD).cast("bigint").alias("receivers_approx")
    )


def cycle_count_sample(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    fraction: float = 0.01,
    seed: int = 20250101,
) -> DataFrame:
    """Bernoulli sample of in-vault stock rows for a physical count.

    Whether a row is counted follows from a hash of its values and the seed,
    so the sample is the same however the report was computed. Repeated rows
    are numbered first and drawn one by one.
    """
    report = product.product_inventory_report(spark, root, as_of).where(F.col("product_status") == status.IN_VAULT)
    numbered = (
        report.groupBy(*report.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *report.columns), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return numbered.where(draw < fraction).select(*report.columns)


def top_moving_items(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The ``top`` items with the most gross weight moved (a top-k report)."""
    moves = Inputs(spark, root).product_changes.where(F.col("inventory_id").isNotNull())
    per_item = moves.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("movements"),
        F.coalesce(F.sum(F.abs("quantity_change_gross_weight")), F.lit(0)).cast(D18_2).alias("gross_moved"),
    )
    ranked = per_item.orderBy(F.col("gross_moved").desc(), F.col("inventory_id").asc()).limit(top)
    # The window only ranks the ``top`` rows left by the bounded top-k above.
    rank = F.row_number().over(Window.orderBy(F.col("gross_moved").desc(), F.col("inventory_id").asc()))
    order = ranked.select(
        rank.alias("rank"),
        "inventory_id",
        "movements",
        "gross_moved",
    )
    return order.withColumn("rank", F.col("rank").cast("int"))


def daily_movement_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows, items touched, and gross weight drawn and received per day."""
    moves = Inputs(spark, root).product_changes.where(F.col("time").isNotNull())
    g = F.col("quantity_change_gross_weight")
    return moves.groupBy(F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.countDistinct("inventory_id").alias("items"),
        F.coalesce(F.sum(F.when(g < 0, g)), F.lit(0)).cast(D18_2).alias("gross_out"),
        F.coalesce(F.sum(F.when(g > 0, g)), F.lit(0)).cast(D18_2).alias("gross_in"),
    )


def _product_pairs(inputs: Inputs, record_cols: tuple[str, ...] = ()) -> DataFrame:
    return ledger.counting_pairs(inputs.product_log, inputs.product_changes, ledger.PRODUCT, record_cols=record_cols)


def monthly_sku_flow(spark: SparkSession, root: str) -> DataFrame:
    """Units received and drawn per month and internal SKU, over counting movements."""
    pairs = _product_pairs(Inputs(spark, root), ("internal_sku",))
    u = F.col("quantity_change_unit")
    return pairs.groupBy(month_start("time").alias("month"), "internal_sku").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.coalesce(F.sum(F.when(u > 0, u)), F.lit(0)).cast(D18_1).alias("units_in"),
        F.coalesce(F.sum(F.when(u < 0, u)), F.lit(0)).cast(D18_1).alias("units_out"),
        F.coalesce(F.sum("quantity_change_gross_weight"), F.lit(0)).cast(D18_2).alias("gross_change"),
    )


def location_stock_summary(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Item rows, units and net weight per location and status."""
    report = product.product_inventory_report(spark, root, as_of)
    return report.groupBy("location", "product_status").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity_unit").cast(D18_1).alias("quantity_unit"),
        F.sum("net_weight").cast(D18_2).alias("net_weight"),
    )


AGE_BUCKETS = ("unknown", "future", "0-30", "31-90", "91-180", "181-365", "over_365")


def shelf_age_buckets(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """In-vault labelled stock by days since packing, in seven fixed buckets (all present)."""
    details = product.labelled_stock_details(spark, root, as_of).where(F.col("product_status") == status.IN_VAULT)
    age = F.col("days_since_produced")
    bucket = (
        F.when(age.isNull(), "unknown")
        .when(age < 0, "future")
        .when(age <= 30, "0-30")
        .when(age <= 90, "31-90")
        .when(age <= 180, "91-180")
        .when(age <= 365, "181-365")
        .otherwise("over_365")
    )
    counted = details.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity_unit").alias("quantity_unit"),
        F.sum("net_weight").alias("net_weight"),
    )
    # Seven literal bucket names, so every bucket appears even when empty.
    names = spark.createDataFrame([(b,) for b in AGE_BUCKETS], "bucket string")
    return F.broadcast(names).join(counted, "bucket", "left").select(
        "bucket",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("quantity_unit", F.lit(0)).cast(D18_1).alias("quantity_unit"),
        F.coalesce("net_weight", F.lit(0)).cast(D18_2).alias("net_weight"),
    )


def lot_trace(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per lot: its records and items, first opening, current quantities and locations."""
    inputs = Inputs(spark, root)
    lots = inputs.product_log.where(F.col("lot_number").isNotNull()).groupBy("lot_number").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("inventory_id").alias("items"),
        F.min("time").alias("first_opened"),
    )
    report = product.product_inventory_report(spark, root, as_of).where(F.col("lot_number").isNotNull())
    current = report.groupBy("lot_number").agg(
        F.sum("quantity_unit").cast(D18_1).alias("current_units"),
        F.sum("net_weight").cast(D18_2).alias("current_net"),
        F.sort_array(F.collect_set("location")).alias("locations"),
    )
    return lots.join(current, "lot_number", "left").select(
        "lot_number",
        "records",
        "items",
        "first_opened",
        "current_units",
        "current_net",
        F.coalesce("locations", F.array().cast("array<string>")).alias("locations"),
    )


def retired_depleted_items(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Empty records retired from the reports after more than 31 idle days."""
    as_of = resolve_as_of(spark, as_of)
    inputs = Inputs(spark, root)
    stock = product.stock_of(inputs.product_log, inputs.product_changes, as_of)
    idle = F.datediff(as_date_literal(as_of), F.to_date("real_time"))
    return stock.where(status.is_retired(as_of)).select(
        "inventory_id", "time", "real_time", idle.cast("int").alias("days_idle")
    )


def sku_turnover(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Units drawn in the year before the run date against in-vault units on hand, per SKU."""
    as_of = resolve_as_of(spark, as_of)
    inputs = Inputs(spark, root)
    stock = product.stock_of(inputs.product_log, inputs.product_changes, as_of)
    report = reports.product_inventory(status.retire_depleted(stock, as_of)).where(F.col("internal_sku").isNotNull())
    on_hand = report.groupBy("internal_sku").agg(
        F.sum(F.when(F.col("product_status") == status.IN_VAULT, F.col("quantity_unit"))).cast(D18_1).alias("on_hand")
    )
    day = F.to_date("time")
    start = F.date_sub(as_date_literal(as_of), 365)
    pairs = _product_pairs(inputs, ("internal_sku",)).where(
        F.col("internal_sku").isNotNull() & (day >= start) & (day < as_date_literal(as_of))
    )
    u = F.col("quantity_change_unit")
    drawn = pairs.groupBy("internal_sku").agg((-F.sum(F.when(u < 0, u))).alias("_drawn"))
    out = on_hand.join(drawn, "internal_sku", "left").withColumn(
        "drawn_365", F.coalesce("_drawn", F.lit(0)).cast(D18_1)
    )
    turnover = F.when(F.col("on_hand") > 0, F.col("drawn_365").cast("double") / F.col("on_hand").cast("double"))
    return out.select("internal_sku", "on_hand", "drawn_365", turnover.alias("turnover"))


def material_usage_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly material consumption per category, with category spellings unified."""
    inputs = Inputs(spark, root)
    pairs = ledger.counting_pairs(
        inputs.material_log, inputs.material_changes, ledger.MATERIAL, record_cols=("category",)
    )
    category = F.lower(F.regexp_replace("category", r"(?U)^\s+|\s+$", ""))
    u = F.col("quantity_change_unit")
    return pairs.groupBy(category.alias("category"), month_start("time").alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.coalesce(-F.sum(F.when(u < 0, u)), F.lit(0)).cast(D18_1).alias("units_used"),
    )


def gtin_sku_groups(spark: SparkSession, root: str) -> DataFrame:
    """GTINs connected through shared tier SKUs, whose stock figures can leak into each other.

    Nodes are GTINs and (tier, SKU) pairs; each map row links its GTIN to each
    of its non-NULL tier SKUs. Every GTIN is labelled with the smallest GTIN of
    its connected component.
    """
    sku_map = Inputs(spark, root).gtin_skus.where(F.col("gtin").isNotNull())
    edges = None
    for tier in ("labelled", "packaged", "bulk"):
        sku = F.col(f"sku_{tier}")
        node = F.when(sku.isNotNull(), F.concat(F.lit(f"{tier}:"), sku.cast("string")))
        part = sku_map.select("gtin", node.alias("node"))
        edges = part if edges is None else edges.unionByName(part)
    labels = bipartite_components(edges, "gtin", "node")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select("gtin", F.col("component").alias("group_gtin"), "group_size")


def lot_recall_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per product lot: the GTINs it reaches and their open order lines and units, 0 without orders.

    A lot reaches a GTIN when one of its items' SKU is any tier SKU of that
    GTIN in the map; an order line reaches a GTIN through its customer SKU.
    Open demand is totalled per GTIN first and joined to the distinct
    (lot, GTIN) links, so no lot is paired with every line of a busy GTIN.
    """
    inputs = Inputs(spark, root)
    sku_map = inputs.gtin_skus.where(F.col("gtin").isNotNull())
    tier_links = None
    for tier in ("labelled", "packaged", "bulk"):
        part = sku_map.select(F.col(f"sku_{tier}").alias("internal_sku"), "gtin").where(F.col("internal_sku").isNotNull())
        tier_links = part if tier_links is None else tier_links.unionByName(part)
    items = inputs.product_log.where(F.col("lot_number").isNotNull() & F.col("internal_sku").isNotNull()).select(
        "lot_number", "internal_sku"
    ).distinct()
    lot_gtins = items.join(tier_links.distinct(), "internal_sku").select("lot_number", "gtin").distinct()
    lines = open_order_lines(inputs.planned_shipments)
    skus = inputs.customer_skus.where(F.col("customer_sku").isNotNull()).select(
        "customer_sku", F.col("product_gtin").alias("gtin")
    ).where(F.col("gtin").isNotNull()).distinct()
    per_gtin = (
        join_per_key(lines, skus, "customer_sku", bound=inputs.customer_skus)
        .groupBy("gtin")
        .agg(F.count(F.lit(1)).alias("_lines"), exact_sum("quantity_unit", 1).alias("_units"))
    )
    exposed = lot_gtins.join(per_gtin, "gtin", "left")
    return exposed.groupBy("lot_number").agg(
        F.count(F.lit(1)).alias("gtins"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("open_lines"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast(D18_1).alias("open_units"),
    )
