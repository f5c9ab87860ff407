"""Material ledger jobs: the product ledger's rules with a simpler net-weight rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import ledger, reports, status
from stockledger.plans.inputs import Inputs
from stockledger.schemas import MATERIAL_CHANGE_SUMS
from stockledger.sources.tables import conform

BALANCE_COLUMNS = [
    "nc_inventory_id",
    "time",
    "status",
    "calculation_method",
    "unit_rt",
    "gross_weight_rt",
    "net_weight_rt",
    "real_time",
    "status_rt",
]


def change_sums_of(log: DataFrame, changes: DataFrame) -> DataFrame:
    pairs = ledger.counting_pairs(
        log, changes, ledger.MATERIAL, movement_cols=(*ledger.CHANGE_COLUMNS, "stage_change")
    )
    return conform(ledger.change_sums(pairs, ledger.MATERIAL, with_stage=True), MATERIAL_CHANGE_SUMS)


def stock_of(log: DataFrame, changes: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Open material records with balances and status (every record column kept)."""
    if sums is None:
        sums = change_sums_of(log, changes)
    return status.material_status(ledger.material_balances(ledger.open_records(log), sums))


def material_change_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per material id, summed counting movements, times and the greatest stage change."""
    inputs = Inputs(spark, root)
    return change_sums_of(inputs.material_log, inputs.material_changes)


def material_balances(spark: SparkSession, root: str) -> DataFrame:
    """Current units, weights, last activity and status of every open material record."""
    inputs = Inputs(spark, root)
    return stock_of(inputs.material_log, inputs.material_changes).select(*BALANCE_COLUMNS)


def material_inventory_report(spark: SparkSession, root: str) -> DataFrame:
    """Item-level material stock report."""
    inputs = Inputs(spark, root)
    return reports.material_inventory(stock_of(inputs.material_log, inputs.material_changes))


def material_stock_summary(spark: SparkSession, root: str) -> DataFrame:
    """Material stock per material SKU."""
    inputs = Inputs(spark, root)
    return reports.material_summary(stock_of(inputs.material_log, inputs.material_changes))


def material_error_items(spark: SparkSession, root: str) -> DataFrame:
    """Open material records whose balances give the status 'error'."""
    report = material_inventory_report(spark, root)
    return report.where(F.col("product_status") == "error").select(
        "nc_inventory_id", "location", "product_description", "quantity_unit", "gross_weight", "net_weight", "check_time"
    )


def material_stage_drift(spark: SparkSession, root: str) -> DataFrame:
    """Open material records whose counting movements name a stage other than the record's.

    Movements record stage changes, but balances keep the opening stage; this
    lists the records where the two disagree so the sheet can be corrected.
    Each record is compared with the movements after its own time. Of several
    other stages the greatest is shown, with the latest movement that names one.
    """
    inputs = Inputs(spark, root)
    records = ledger.open_records(inputs.material_log)
    pairs = ledger.counting_pairs(
        records, inputs.material_changes, ledger.MATERIAL, record_cols=("stage",), movement_cols=("stage_change",)
    )
    moved = (
        pairs.where(F.col("stage_change").isNotNull() & ~F.col("stage").eqNullSafe(F.col("stage_change")))
        .groupBy("ncinventory_id", "record_time", F.col("stage").alias("recorded_stage"))
        .agg(F.max("stage_change").alias("moved_stage"), F.max("time").alias("last_activity"))
    )
    same = (
        (F.col("nc_inventory_id") == F.col("ncinventory_id"))
        & (F.col("time") == F.col("record_time"))
        & F.col("stage").eqNullSafe(F.col("recorded_stage"))
    )
    listed = records.select("nc_inventory_id", "time", "location", "stage").join(moved, same)
    return listed.select("nc_inventory_id", "time", "location", "recorded_stage", "moved_stage", "last_activity")
