"""Checks of stock and plans against what was counted, ordered and will be needed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.functions.expressions import as_date_literal, exact_sum, normalized_name
from stockledger.operators import ledger
from stockledger.operators.demand import open_order_lines, typed_shipments
from stockledger.operators.skew import join_per_key
from stockledger.operators.status import IN_VAULT
from stockledger.plans import material, product
from stockledger.plans.inputs import Inputs
from stockledger.schemas import D18_1, D18_2
from stockledger.session import resolve_as_of

PLAN_DAYS = 28


def recount_variance(spark: SparkSession, root: str) -> DataFrame:
    """Per re-count of a product item: the stock its ledger expected against the stock counted.

    The ledger expects the previous count plus the movements since. Records of
    one item and time are one count.
    """
    inputs = Inputs(spark, root)
    log = inputs.product_log.where(F.col("inventory_id").isNotNull() & F.col("time").isNotNull())
    counts = log.groupBy("inventory_id", "time").agg(
        F.max("number_of_unit").alias("counted_units"), F.max("gross_weight").alias("counted_gross")
    )
    before = Window.partitionBy("inventory_id").orderBy("time")
    recounts = counts.select(
        "*",
        *[F.lag(c).over(before).alias(f"previous_{c}") for c in ("time", "counted_units", "counted_gross")],
    ).where(F.col("previous_time").isNotNull())
    spans = recounts.select("inventory_id", F.col("previous_time").alias("time"), F.col("time").alias("count_time"))
    moved = (
        ledger.counting_pairs(spans, inputs.product_changes, ledger.PRODUCT, ("count_time",), (ledger.UNIT, ledger.GROSS))
        .where(F.col("time") <= F.col("count_time"))
        .groupBy("inventory_id", F.col("count_time").alias("time"))
        .agg(exact_sum(ledger.UNIT, 1).alias("_units"), exact_sum(ledger.GROSS, 2).alias("_gross"))
    )
    joined = recounts.join(moved, ["inventory_id", "time"], "left")
    units = (F.col("previous_counted_units") + F.coalesce("_units", F.lit(0))).cast(D18_1)
    gross = (F.col("previous_counted_gross") + F.coalesce("_gross", F.lit(0))).cast(D18_2)
    return joined.select(
        "inventory_id",
        "time",
        "previous_time",
        units.alias("expected_units"),
        "counted_units",
        (F.col("counted_units") - units).cast(D18_1).alias("unit_variance"),
        gross.alias("expected_gross"),
        "counted_gross",
        (F.col("counted_gross") - gross).cast(D18_2).alias("gross_variance"),
    )


def forecast_accuracy(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per finished 28-day plan and product: planned units against units ordered for those days.

    Orders have no date of their own, so their ship date decides. Cancelled
    lines do not count.
    """
    day = as_date_literal(resolve_as_of(spark, as_of))
    plans = spark.read.parquet(f"{root}/forecast_history.parquet").where(F.date_add("planned_on", PLAN_DAYS) <= day)
    planned = plans.where(F.col("product_name").isNotNull()).select(
        "planned_on", normalized_name("product_name").alias("product"), F.col("qty").alias("_planned"), F.lit(None).cast(D18_1).alias("_ordered")
    )
    cancelled = F.coalesce(normalized_name("status") == "cancelled", F.lit(False))
    lines = typed_shipments(Inputs(spark, root).planned_shipments).where(~cancelled & F.col("product_name").isNotNull())
    starts = plans.select("planned_on").distinct()
    within = (F.col("po_shipdate") >= F.col("planned_on")) & (F.col("po_shipdate") < F.date_add("planned_on", PLAN_DAYS))
    # Lines are totalled per day first; plans are one row for each four weeks.
    daily = lines.groupBy(normalized_name("product_name").alias("product"), "po_shipdate").agg(
        exact_sum("quantity_unit", 1).alias("_units"), F.count(F.lit(1)).alias("_lines")
    )
    ordered = daily.join(F.broadcast(starts), within).select(
        "planned_on", "product", F.lit(None).cast("decimal(8,1)").alias("_planned"), F.col("_units").cast(D18_1).alias("_ordered")
    )
    sums = planned.unionByName(ordered).groupBy("planned_on", "product").agg(
        *[F.coalesce(exact_sum(c, 1), F.lit(0)).cast(D18_1).alias(name) for c, name in (("_planned", "planned_units"), ("_ordered", "ordered_units"))]
    )
    return sums.withColumn("difference", (F.col("ordered_units") - F.col("planned_units")).cast(D18_1))


def ordered_gtins(inputs: Inputs) -> DataFrame:
    """Open order lines with the one GTIN their customer SKU stands for: the greatest of several."""
    known = inputs.customer_skus.where(F.col("customer_sku").isNotNull() & F.col("product_gtin").isNotNull())
    gtins = known.groupBy("customer_sku").agg(F.max("product_gtin").alias("gtin"))
    return join_per_key(open_order_lines(inputs.planned_shipments), gtins, "customer_sku", bound=inputs.customer_skus)


def _labelled_skus(inputs: Inputs) -> DataFrame:
    """The lowest labelled SKU of each GTIN."""
    links = inputs.gtin_skus.where(F.col("gtin").isNotNull() & F.col("sku_labelled").isNotNull())
    return links.groupBy("gtin").agg(F.min("sku_labelled").alias("sku_labelled"))


def stock_on_hand(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    report = product.product_inventory_report(spark, root, as_of).where(F.col("product_status") == IN_VAULT)
    return report.groupBy(F.col("internal_sku").alias("sku_labelled")).agg(exact_sum("quantity_unit", 1).alias("_stock"))


def labelled_stockout_dates(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per labelled SKU on order: the ship date from which stock on hand no longer covers the open orders."""
    as_of = resolve_as_of(spark, as_of)
    inputs = Inputs(spark, root)
    lines = join_per_key(ordered_gtins(inputs), _labelled_skus(inputs), "gtin", bound=inputs.gtin_skus)
    daily = lines.groupBy("sku_labelled", "po_shipdate").agg(F.coalesce(exact_sum("quantity_unit", 1), F.lit(0)).alias("_units"))
    so_far = F.sum("_units").over(Window.partitionBy("sku_labelled").orderBy(F.col("po_shipdate").asc_nulls_last()))
    stocked = daily.withColumn("_so_far", so_far).join(stock_on_hand(spark, root, as_of), "sku_labelled", "left")
    on_hand = F.coalesce("_stock", F.lit(0)).cast(D18_1)
    undated = F.when(F.col("po_shipdate").isNull(), F.col("_units"))
    out = stocked.withColumn("on_hand", on_hand).groupBy("sku_labelled", "on_hand").agg(
        F.sum("_units").cast(D18_1).alias("open_units"),
        F.coalesce(F.sum(undated), F.lit(0)).cast(D18_1).alias("undated_units"),
        F.min(F.when(F.col("_so_far") > F.col("on_hand"), F.col("po_shipdate"))).alias("short_from"),
    )
    short = F.greatest(F.col("open_units") - F.col("on_hand"), F.lit(0)).cast(D18_1)
    return out.select("sku_labelled", "on_hand", "open_units", "undated_units", "short_from", short.alias("short_units"))


def material_requirements_plan(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Materials needed to make what open orders ask beyond labelled stock, against material stock on hand.

    GTINs that share a labelled SKU share its stock in proportion to their open units.
    """
    as_of = resolve_as_of(spark, as_of)
    inputs = Inputs(spark, root)
    opened = ordered_gtins(inputs).groupBy("gtin").agg(F.coalesce(exact_sum("quantity_unit", 1), F.lit(0)).cast("double").alias("_open"))
    skus = opened.join(_labelled_skus(inputs), "gtin", "left")
    totals = skus.where("sku_labelled is not null").groupBy("sku_labelled").agg(F.sum("_open").alias("_all"))
    stocked = skus.join(totals, "sku_labelled", "left").join(stock_on_hand(spark, root, as_of), "sku_labelled", "left")
    uncovered = 1 - F.coalesce(F.col("_stock").cast("double"), F.lit(0.0)) / F.nullif("_all", F.lit(0.0))
    make = stocked.select("gtin", (F.col("_open") * F.greatest(F.coalesce(uncovered, F.lit(1.0)), F.lit(0.0))).alias("_make"))
    parts = spark.read.parquet(f"{root}/product_materials.parquet").where(F.col("nc_sku").isNotNull()).distinct()
    needed = parts.join(make, "gtin", "left").groupBy("nc_sku").agg(
        F.coalesce(F.sum(F.col("_make") * F.col("qty_per_unit").cast("double")), F.lit(0.0)).alias("needed")
    )
    held = material.stock_of(inputs.material_log, inputs.material_changes).where(F.col("status_rt") == IN_VAULT)
    stock = held.groupBy("nc_sku").agg(exact_sum("unit_rt", 1).alias("_held"))
    out = needed.join(stock, "nc_sku", "left").withColumn("on_hand", F.coalesce("_held", F.lit(0)).cast(D18_1))
    short = F.greatest(F.col("needed") - F.col("on_hand").cast("double"), F.lit(0.0))
    return out.select("nc_sku", "needed", "on_hand", short.alias("short"))
