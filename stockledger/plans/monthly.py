"""Month-end figures: stock rolled forward, months that late entries changed, and stage conversions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.functions.expressions import as_date_literal, exact_sum, month_start, normalized_name
from stockledger.operators import ledger
from stockledger.plans.inputs import Inputs
from stockledger.schemas import D18_1, D18_2
from stockledger.session import resolve_as_of

UNIT, GROSS = ledger.UNIT, ledger.GROSS
# Quantities that are rolled forward: change column, opening column, digits, type.
MEASURES = {"units": (UNIT, "number_of_unit", 1, D18_1), "gross": (GROSS, "gross_weight", 2, D18_2)}
# Entries are recorded with their time from the month after this one on.
FIRST_RESTATED = dt.date(2024, 9, 1)
CONVERSION_TARGETS = ("packaged", "labelled")


def _counts(log: DataFrame) -> DataFrame:
    """One row per item and time of an opening record, with when the item's next one follows and its SKU."""
    dated = log.where(F.col("inventory_id").isNotNull() & F.col("time").isNotNull())
    counts = dated.groupBy("inventory_id", "time").agg(
        *[F.coalesce(F.max(opening), F.lit(0)).alias(f"opening_{name}") for name, (_, opening, _, _) in MEASURES.items()],
        F.max("internal_sku").alias("internal_sku"),
    )
    item = Window.partitionBy("inventory_id")
    return counts.withColumns(
        {"until": F.lead("time").over(item.orderBy("time")), "internal_sku": F.max("internal_sku").over(item)}
    )


def _item_months(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Per item and month with a record or a movement: how its stock changed, and what was received and drawn."""
    # A movement belongs to the last record before it. One at the very time of the
    # next record is received or drawn, but that record has counted it already.
    moves = ledger.counting_pairs(counts, changes, ledger.PRODUCT, ("until",), (UNIT, GROSS))
    moves = moves.where(F.col("until").isNull() | (F.col("time") <= F.col("until")))
    open_still = F.col("until").isNull() | (F.col("time") < F.col("until"))
    sums = []
    for name, (change, _, digits, _) in MEASURES.items():
        sums += [
            exact_sum(F.when(open_still, F.col(change)), digits).alias(f"net_{name}"),
            exact_sum(F.when(F.col(change) > 0, F.col(change)), digits).alias(f"received_{name}"),
            exact_sum(F.when(F.col(change) < 0, F.col(change)), digits).alias(f"drawn_{name}"),
        ]
    monthly = moves.groupBy("inventory_id", "record_time", month_start("time").alias("month")).agg(*sums)
    records = counts.select(
        "inventory_id", "internal_sku", F.col("time").alias("record_time"), month_start("time").alias("month"), *[f"opening_{name}" for name in MEASURES]
    )
    # The running sum starts from the record's own quantities; every window here is as long as the calendar at most.
    held = monthly.unionByName(records, allowMissingColumns=True)
    so_far = Window.partitionBy("inventory_id", "record_time").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    flow = [f"{kind}_{name}" for kind in ("received", "drawn") for name in MEASURES]
    stock = {
        f"closing_{name}": F.sum(F.coalesce(f"opening_{name}", f"net_{name}", F.lit(0)).cast(kind)).over(so_far).cast(kind)
        for name, (_, _, _, kind) in MEASURES.items()
    }
    latest = held.withColumns(stock).groupBy("inventory_id", "month").agg(
        F.max(F.struct("record_time", *stock)).alias("last"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in flow]
    )
    before = Window.partitionBy("inventory_id").orderBy("month")
    changed = [(F.col(f"last.{c}") - F.coalesce(F.lag(f"last.{c}").over(before), F.lit(0))).alias(c.replace("closing", "changed")) for c in stock]
    return latest.select("inventory_id", "month", *changed, *flow)


def monthly_stock_rollforward(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per SKU and month: opening stock, receipts, draws, count adjustments and closing stock.

    An item's stock is what its latest opening record counted and the movements
    since. Where a new count differs from what the movements lead to, the month
    shows an adjustment. Months run to the last one that ended by ``as_of``,
    quiet ones included.
    """
    end = as_date_literal(resolve_as_of(spark, as_of).replace(day=1))
    inputs = Inputs(spark, root)
    all_counts = _counts(inputs.product_log)
    counts = all_counts.where(F.col("time") < end)
    months = _item_months(counts, inputs.product_changes.where(F.col("time") < end))
    skus = counts.groupBy("inventory_id").agg(F.max("internal_sku").alias("internal_sku"))
    active = months.join(skus, "inventory_id").drop("inventory_id")
    firsts = counts.groupBy("internal_sku").agg(month_start(F.min("time")).alias("first"))
    every = firsts.select("internal_sku", F.explode(F.sequence("first", F.add_months(end, -1), F.expr("interval 1 month"))).alias("month"))
    flows = [c for c in active.columns if c not in ("internal_sku", "month")]
    filled = active.unionByName(every, allowMissingColumns=True).groupBy("internal_sku", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in flows]
    )
    so_far = Window.partitionBy("internal_sku").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = []
    for name, (_, _, _, kind) in MEASURES.items():
        changed, received, drawn = (F.col(f"{c}_{name}") for c in ("changed", "received", "drawn"))
        closing = F.sum(changed).over(so_far)
        values = {"opening": closing - changed, "received": received, "drawn": drawn, "adjusted": changed - received - drawn, "closing": closing}
        columns += [value.cast(kind).alias(f"{label}_{name}") for label, value in values.items()]
    return filled.select("internal_sku", "month", *columns)


def closed_month_restatement(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, since: dt.date = FIRST_RESTATED
) -> DataFrame:
    """Per closed month and item: movements of the month or earlier that were typed in after it had closed.

    Each is missing from every month-end between its time and its entry, so it
    restates all of them. ``since`` is the first month to report.
    """
    as_of = resolve_as_of(spark, as_of)
    entries = spark.read.parquet(f"{root}/movement_entries.parquet")
    known = entries.where(F.col("inventory_id").isNotNull() & (F.col("entered_at") < F.date_add(as_date_literal(as_of), 1)))
    spans = known.select(
        "*",
        F.greatest(month_start("time"), F.lit(since)).alias("first"),
        F.add_months(month_start("entered_at"), -1).alias("last"),
    ).where(F.col("time").isNotNull() & (F.col("first") <= F.col("last")))
    # Entries with the same span are summed before they are copied to its months.
    sums = spans.groupBy("inventory_id", "first", "last").agg(
        F.count("*").alias("n"), exact_sum(UNIT, 1).alias("units"), exact_sum(GROSS, 2).alias("gross"), F.max("entered_at").alias("entered")
    )
    months = sums.withColumn("month", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))))
    return months.groupBy("month", "inventory_id").agg(
        F.sum("n").alias("late_entries"),
        F.coalesce(F.sum("units"), F.lit(0)).cast(D18_1).alias("unit_restatement"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast(D18_2).alias("gross_restatement"),
        F.max("entered").alias("last_entered"),
    )


def _conversions(records: DataFrame, changes: DataFrame, kind: ledger.Ledger) -> DataFrame:
    """Converting movements, each once for every GTIN and source that its item stood for by then."""
    target: Column = normalized_name("stage_change")
    moves = changes.withColumn("target", target).where(F.col("target").isin(*CONVERSION_TARGETS))
    # The earliest record decides, so repeated records and map rows never repeat a movement.
    carried = records.where(F.col("gtin").isNotNull()).groupBy(kind.record_id, "gtin", "source").agg(F.min("time").alias("time"))
    return ledger.counting_pairs(carried, moves, kind, ("gtin", "source"), (UNIT, GROSS, "target")).drop(kind.movement_id)


def tier_conversion_history(spark: SparkSession, root: str) -> DataFrame:
    """Per GTIN and month: what was moved from bulk or packaged stock to the next stage, and the materials with it."""
    inputs = Inputs(spark, root)
    tiers = F.array(*[F.struct(F.lit(tier).alias("source"), F.col(f"sku_{tier}").alias("internal_sku")) for tier in ("bulk", "packaged")])
    skus = inputs.gtin_skus.select("gtin", F.explode(tiers).alias("t")).select("gtin", "t.*").distinct()
    products = inputs.product_log.select("inventory_id", "time", "internal_sku").join(skus, "internal_sku")
    parts = spark.read.parquet(f"{root}/product_materials.parquet").select("gtin", "nc_sku", F.lit("material").alias("source")).distinct()
    materials = inputs.material_log.select("nc_inventory_id", "time", "nc_sku").join(parts, "nc_sku")
    moves = _conversions(products, inputs.product_changes, ledger.PRODUCT).where("source != target")
    moves = moves.unionByName(_conversions(materials, inputs.material_changes, ledger.MATERIAL))
    return moves.groupBy("gtin", month_start("time").alias("month"), "source", "target").agg(
        F.count("*").alias("movements"),
        (-F.coalesce(exact_sum(UNIT, 1), F.lit(0))).cast(D18_1).alias("units"),
        (-F.coalesce(exact_sum(GROSS, 2), F.lit(0))).cast(D18_2).alias("gross"),
    )
