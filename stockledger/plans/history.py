"""Movement history: statements, daily balances, negative-balance episodes and
balances as they stood at a past moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.functions.expressions import exact_sum, exact_window_sum
from stockledger.operators import ledger
from stockledger.operators.running import DAY, running_sums
from stockledger.operators.skew import SALT, HotKeys, find_hot_keys, is_small
from stockledger.plans import product
from stockledger.plans.inputs import Inputs
from stockledger.schemas import D18_1, D18_2
from stockledger.session import materialize, resolve_as_of

ID = "inventory_id"
UNIT, GROSS = ledger.UNIT, ledger.GROSS


def stock_as_of(spark: SparkSession, root: str, at: dt.datetime | str | None = None) -> DataFrame:
    """Open product records' balances as they stood at ``at``.

    Only records dated at or before ``at`` take part, and only movements dated
    at or before it count. Without ``at``, the start of the run date is used.
    """
    if at is None:
        at = dt.datetime.combine(resolve_as_of(spark, None), dt.time())
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    inputs = Inputs(spark, root)
    moment = F.lit(at).cast("timestamp_ntz")
    log = inputs.product_log.where(F.col("time") <= moment)
    changes = inputs.product_changes.where(F.col("time") <= moment)
    balances = product.balances_of(log, changes)
    return balances.select(ID, "time", "unit_rt", "gross_weight_rt", "net_weight_rt")


def _pairs(inputs: Inputs) -> DataFrame:
    return ledger.counting_pairs(inputs.product_log, inputs.product_changes, ledger.PRODUCT, movement_cols=(UNIT, GROSS))


def item_movement_statement(spark: SparkSession, root: str) -> DataFrame:
    """Every counting pair with the item's running change totals at its time."""
    pairs = _pairs(Inputs(spark, root))
    running = running_sums(pairs, ID, "time", {UNIT: 1, GROSS: 2})
    return running.select(
        ID,
        "record_time",
        "time",
        UNIT,
        GROSS,
        F.col(f"running_{UNIT}").cast(D18_1).alias("running_unit_change"),
        F.col(f"running_{GROSS}").cast(D18_2).alias("running_gross_change"),
    )


def daily_item_balances(spark: SparkSession, root: str) -> DataFrame:
    """Per item and active day: the day's counting movement totals and the totals at day end."""
    pairs = _pairs(Inputs(spark, root))
    daily = pairs.groupBy(ID, F.to_date("time").alias("day")).agg(
        F.coalesce(exact_sum(UNIT, 1), F.lit(0)).alias("units_moved"),
        F.coalesce(exact_sum(GROSS, 2), F.lit(0)).alias("gross_moved"),
    )
    # One row per active day of an item: the window is bounded by the calendar.
    w = Window.partitionBy(ID).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        ID,
        "day",
        F.col("units_moved").cast(D18_1).alias("units_moved"),
        F.col("gross_moved").cast(D18_2).alias("gross_moved"),
        exact_window_sum("units_moved", 1, w).cast(D18_1).alias("end_unit_change"),
        exact_window_sum("gross_moved", 2, w).cast(D18_2).alias("end_gross_change"),
    )


def _unit_lows(inputs: Inputs) -> DataFrame:
    """(inventory_id, time, running_unit_change) wherever an id's running unit change may be lower than ever before.

    Movements are shuffled once, by id, and all windows run where they then lie.
    Only an id with more than a fair share of all movements is cut into days;
    what its earlier days add up to is joined to the lows of each day.
    """
    hot = find_hot_keys(inputs.product_changes, ID)
    pairs = ledger.counting_pairs(
        inputs.product_log, inputs.product_changes, ledger.PRODUCT, movement_cols=(UNIT,), hot=hot, whole_days=True
    )
    cut = F.when(F.col(ID).isin(*hot.pieces), F.col(DAY)) if hot else F.lit(None).cast("date")
    part = Window.partitionBy(ID, SALT, "_part")
    upto = part.orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = part.orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    points = pairs.select(ID, "time", SALT, cut.alias("_part"), F.coalesce(UNIT, F.lit(0)).alias(UNIT))
    points = points.withColumns({"_change": exact_window_sum(UNIT, 1, upto), "_total": exact_window_sum(UNIT, 1, part)})
    points = points.withColumn("_least", F.min("_change").over(before))
    lows = materialize(
        points.where(F.col("_least").isNull() | (F.col("_change") < F.col("_least"))).select(
            ID, "time", "_part", F.col("_change").cast(D18_1).alias("_change"), F.col("_total").cast(D18_1).alias("_total")
        )
    )
    if not hot:
        return lows.select(ID, "time", F.col("_change").alias("running_unit_change"))
    days = lows.where(F.col("_part").isNotNull()).groupBy(ID, "_part").agg(F.first("_total").alias("_total"))
    earlier = Window.partitionBy(ID).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(ID, "_part", exact_window_sum("_total", 1, earlier).alias("_carry"))
    change = F.col("_change") + F.coalesce("_carry", F.lit(0))
    return lows.join(carried, [ID, "_part"], "left").select(ID, "time", change.cast(D18_1).alias("running_unit_change"))


def negative_balance_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Open records whose running unit balance ever fell below zero.

    The running balance of a record at a statement time of its id is its
    opening units plus the id's running unit change. The first time it goes
    negative is always a point where the running change reaches a new low, so
    records are matched only against those lows.
    """
    inputs = Inputs(spark, root)
    lows = _unit_lows(inputs)
    records = (
        ledger.open_records(inputs.product_log)
        .where(F.col("number_of_unit").isNotNull() & F.col(ID).isNotNull())
        .groupBy(ID, F.col("time").alias("record_time"), "number_of_unit")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    if is_small(records):
        hot, records = HotKeys(), F.broadcast(records)
    else:
        hot = find_hot_keys(lows, ID)
    salted_lows = hot.salt_large(lows, ID, [ID, "time"]).alias("l")
    salted_records = hot.copy_small(records, ID).alias("r")
    hits = salted_records.join(
        salted_lows,
        (F.col(f"r.{ID}") == F.col(f"l.{ID}"))
        & (F.col(f"r.{SALT}") == F.col(f"l.{SALT}"))
        & ((F.col("r.number_of_unit") + F.col("l.running_unit_change")) < 0),
        "inner",
    )
    # The lowest running change of an id is its last low, and it is among the
    # hits of every record that goes negative at all.
    out = hits.groupBy(
        F.col(f"r.{ID}").alias(ID),
        F.col("r.record_time").alias("record_time"),
        F.col("r.number_of_unit").alias("_units"),
        F.col("r._copies").alias("_copies"),
    ).agg(
        F.min("l.time").alias("first_negative_time"),
        F.min("l.running_unit_change").alias("_lowest_change"),
    )
    out = out.withColumn("lowest_unit_balance", (F.col("_units") + F.col("_lowest_change")).cast(D18_1))
    out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return out.select(ID, "record_time", "first_negative_time", "lowest_unit_balance")
