"""The ledger core: which movements count, their sums, and current balances.

Rule: a movement counts for an opening record of the same id when it is
dated strictly after that record. Every record takes part, closed ones too, so
a movement counts once per earlier record of its id; repeated movement rows
each count; undated rows and rows without a record count for nothing. The
balance of an open record is its opening quantities plus the sums of its id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.expressions import ci_equals, exact_sum, is_open_status, later_of
from stockledger.operators.running import DAY
from stockledger.operators.skew import SALT, HotKeys, find_hot_keys, is_small
from stockledger.schemas import D10_1, D10_2

UNIT, GROSS, NET = "quantity_change_unit", "quantity_change_gross_weight", "quantity_change_net_weight"
CHANGE_COLUMNS = (UNIT, GROSS, NET)


@dataclass(frozen=True)
class Ledger:
    """Column names of one ledger's opening records and movements."""

    name: str
    record_id: str
    movement_id: str
    opening_qty: str


PRODUCT = Ledger("product", "inventory_id", "inventory_id", "quantity_gram")
MATERIAL = Ledger("material", "nc_inventory_id", "ncinventory_id", "quantity_gram_or_unit")


def open_records(records: DataFrame) -> DataFrame:
    """Records whose status is not 'closed' (any case); a NULL status stays."""
    return records.where(is_open_status("status"))


def counting_pairs(
    records: DataFrame,
    movements: DataFrame,
    ledger: Ledger,
    record_cols: tuple[str, ...] = (),
    movement_cols: tuple[str, ...] = CHANGE_COLUMNS,
    hot: HotKeys | None = None,
    hot_from: DataFrame | None = None,
    whole_days: bool = False,
) -> DataFrame:
    """One row per (opening record, movement) pair in which the movement counts.

    Columns: the movement id (named as in the movements), ``record_time``, the
    requested record columns, the movement ``time`` and movement columns.

    The join is an equi-join on the id with ``movement.time > record.time``
    as a residual, so no nested loop is planned. When the opening records are
    counted small enough they are broadcast and the movements are never
    shuffled; otherwise both sides are shuffled by id and hot ids are split
    across several tasks (see stockledger.operators.skew). For a stream of
    movements, ``hot_from`` is a static read of the same table in which the
    hot ids are found. With ``whole_days`` the movements of an id and day stay
    in one piece, and the columns ``_salt`` and ``_day`` tell which.
    """
    mid = ledger.movement_id
    mov = movements.select(mid, "time", *movement_cols).where(
        F.col(mid).isNotNull() & F.col("time").isNotNull()
    )
    rec = records.select(
        F.col(ledger.record_id).alias(mid), F.col("time").alias("record_time"), *record_cols
    ).where(F.col(mid).isNotNull() & F.col("record_time").isNotNull())
    if hot is None:
        if is_small(rec):
            # The opening records fit in every task: no shuffle of the
            # movements at all, so a hot item costs nothing extra.
            hot, rec = HotKeys(), F.broadcast(rec)
        else:
            hot = find_hot_keys(mov if hot_from is None else hot_from, mid)
    if whole_days:
        mov = mov.withColumn(DAY, F.to_date("time"))
    mov = hot.salt_large(mov, mid, [DAY] if whole_days else [mid, "time", *movement_cols])
    rec = hot.copy_small(rec, mid)
    m, r = mov.alias("m"), rec.alias("r")
    pairs = m.join(
        r,
        (F.col(f"m.{mid}") == F.col(f"r.{mid}"))
        & (F.col(f"m.{SALT}") == F.col(f"r.{SALT}"))
        & (F.col("m.time") > F.col("r.record_time")),
        "inner",
    )
    return pairs.select(
        F.col(f"m.{mid}").alias(mid),
        F.col("r.record_time"),
        *[F.col(f"r.{c}").alias(c) for c in record_cols],
        F.col("m.time").alias("time"),
        *[F.col(f"m.{c}").alias(c) for c in (*movement_cols, *((SALT, DAY) if whole_days else ()))],
    )


def change_sums(pairs: DataFrame, ledger: Ledger, with_stage: bool = False) -> DataFrame:
    """Per id: summed changes over its counting pairs, first record time, last activity.

    Sums skip NULLs and are NULL when every value is NULL. ``real_time`` is the
    later of the earliest record time and the latest movement time.
    """
    mid = ledger.movement_id
    aggs = [
        exact_sum(UNIT, 1).cast(D10_2).alias("unit_change"),
        exact_sum(GROSS, 2).cast(D10_2).alias("gross_weight_change"),
        exact_sum(NET, 2).cast(D10_2).alias("net_weight_sum"),
        F.min("record_time").alias("start_time"),
        F.max("time").alias("_last_movement"),
    ]
    if with_stage:
        aggs.append(F.max("stage_change").alias("stage_change"))
    out = pairs.groupBy(mid).agg(*aggs).withColumn(
        "real_time", F.greatest("start_time", "_last_movement")
    )
    cols = [mid, "unit_change", "gross_weight_change", "net_weight_sum", "start_time", "real_time"]
    return out.select(*cols, *(["stage_change"] if with_stage else []))


def _apply_sums(records: DataFrame, sums: DataFrame, ledger: Ledger, net_weight) -> DataFrame:
    """Every record with unit_rt, gross_weight_rt, net_weight_rt and real_time.

    Δunit, Δgross and Δnet are the sums of the record's id, 0 when absent or
    NULL; ``net_weight(q, Δgross, Δnet)`` is the ledger's net-weight rule.
    """
    s = sums.select(
        F.col(ledger.movement_id).alias("_sid"),
        F.coalesce("unit_change", F.lit(0)).alias("_du"),
        F.coalesce("gross_weight_change", F.lit(0)).alias("_dg"),
        F.coalesce("net_weight_sum", F.lit(0)).alias("_dn"),
        F.col("real_time").alias("_sums_time"),
    )
    joined = records.join(s, F.col(ledger.record_id) == F.col("_sid"), "left")
    zero = F.lit(0)
    du, dg, dn = (F.coalesce(F.col(c), zero) for c in ("_du", "_dg", "_dn"))
    return joined.select(
        *records.columns,
        (F.col("number_of_unit") + du).cast(D10_1).alias("unit_rt"),
        (F.col("gross_weight") + dg).cast(D10_2).alias("gross_weight_rt"),
        net_weight(F.col(ledger.opening_qty), dg, dn).alias("net_weight_rt"),
        F.when(F.col("_sid").isNull(), F.col("time")).otherwise(later_of("time", "_sums_time")).alias("real_time"),
    )


def product_net_weight(q: Column, dg: Column, dn: Column, tare: Column, method: Column) -> Column:
    """Current net weight of a product record.

    Counted items ('net') follow the net changes. Weighed items ('gross')
    follow the gross changes: exactly empty including the container gives 0,
    otherwise a non-negative remainder, and an overdrawn item gives NULL. Any
    other method gives NULL.
    """
    weighed = q + dg
    return (
        F.when(ci_equals(method, "net"), q + dn)
        .when(ci_equals(method, "gross") & ((weighed + tare) == 0), F.lit(0))
        .when(ci_equals(method, "gross") & (weighed >= 0), weighed)
        .cast(D10_2)
    )


def material_net_weight(q: Column, dg: Column, dn: Column, method: Column) -> Column:
    """Current net quantity of a material record: net changes for 'net', else gross changes."""
    return F.when(ci_equals(method, "net"), q + dn).otherwise(q + dg).cast(D10_2)


def product_balances(records: DataFrame, sums: DataFrame) -> DataFrame:
    """Every given product record with unit_rt, gross_weight_rt, net_weight_rt, real_time."""
    method, tare = F.col("calculation_method"), F.col("tare_weight")
    return _apply_sums(records, sums, PRODUCT, lambda q, dg, dn: product_net_weight(q, dg, dn, tare, method))


def material_balances(records: DataFrame, sums: DataFrame) -> DataFrame:
    """Every given material record with unit_rt, gross_weight_rt, net_weight_rt, real_time."""
    method = F.col("calculation_method")
    return _apply_sums(records, sums, MATERIAL, lambda q, dg, dn: material_net_weight(q, dg, dn, method))
