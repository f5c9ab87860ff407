"""Product ledger jobs: change sums, balances, statuses, item report, tiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import ledger, reports, status
from stockledger.plans.inputs import Inputs
from stockledger.schemas import PRODUCT_CHANGE_SUMS
from stockledger.session import resolve_as_of
from stockledger.sources.tables import conform

BALANCE_COLUMNS = [
    "inventory_id",
    "time",
    "status",
    "calculation_method",
    "unit_rt",
    "gross_weight_rt",
    "net_weight_rt",
    "real_time",
]
STATUS_COLUMNS = ["inventory_id", "time", "status", "unit_rt", "net_weight_rt", "status_rt"]


def change_sums_of(log: DataFrame, changes: DataFrame) -> DataFrame:
    pairs = ledger.counting_pairs(log, changes, ledger.PRODUCT)
    return conform(ledger.change_sums(pairs, ledger.PRODUCT), PRODUCT_CHANGE_SUMS)


def balances_of(log: DataFrame, changes: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Open product records with their balances (all record columns kept)."""
    if sums is None:
        sums = change_sums_of(log, changes)
    return ledger.product_balances(ledger.open_records(log), sums)


def stock_of(log: DataFrame, changes: DataFrame, as_of: dt.date, sums: DataFrame | None = None) -> DataFrame:
    """Open records with balances and status, before idle empty items are retired."""
    return status.product_status(balances_of(log, changes, sums), as_of)


def inventory_of(stock: DataFrame, as_of: dt.date) -> DataFrame:
    return reports.product_inventory(status.retire_depleted(stock, as_of))


def _inventory(spark: SparkSession, root: str, as_of) -> DataFrame:
    inputs = Inputs(spark, root)
    as_of = resolve_as_of(spark, as_of)
    return inventory_of(stock_of(inputs.product_log, inputs.product_changes, as_of), as_of)


def product_change_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per item id, the summed movements that count after its opening records."""
    inputs = Inputs(spark, root)
    return change_sums_of(inputs.product_log, inputs.product_changes)


def product_balances(spark: SparkSession, root: str) -> DataFrame:
    """Current units, gross and net weight and last activity of every open record."""
    inputs = Inputs(spark, root)
    return balances_of(inputs.product_log, inputs.product_changes).select(*BALANCE_COLUMNS)


def product_item_status(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Status of every open record, with future pack dates flagged."""
    inputs = Inputs(spark, root)
    stock = stock_of(inputs.product_log, inputs.product_changes, resolve_as_of(spark, as_of))
    return stock.select(*STATUS_COLUMNS)


def product_inventory_report(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Item-level stock report after retiring long-empty items."""
    return _inventory(spark, root, as_of)


def product_error_report(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Report rows with an error status, for correction by stock staff."""
    return reports.error_report(_inventory(spark, root, as_of))


def _details(spark: SparkSession, root: str, as_of, tier: str) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    inputs = Inputs(spark, root)
    return reports.tier_details(_inventory(spark, root, as_of), inputs.gtin_skus, tier, as_of)


def labelled_stock_details(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Labelled (ready-to-ship) stock per GTIN, with days since packing."""
    return _details(spark, root, as_of, "labelled")


def packaged_stock_details(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Packaged (in-process) stock per GTIN."""
    return _details(spark, root, as_of, "packaged")


def bulk_stock_details(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Bulk (raw) stock per GTIN sharing the bulk SKU, with the SKU as text."""
    return _details(spark, root, as_of, "bulk")


def labelled_stock_summary(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """In-vault labelled stock per labelled SKU."""
    inputs = Inputs(spark, root)
    return reports.in_vault_tier_summary(_inventory(spark, root, as_of), inputs.gtin_skus, "labelled")


def packaged_stock_summary(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """In-vault packaged stock per packaged SKU."""
    inputs = Inputs(spark, root)
    return reports.in_vault_tier_summary(_inventory(spark, root, as_of), inputs.gtin_skus, "packaged")


def bulk_stock_summary(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Bulk stock per bulk SKU over items of every status."""
    return reports.bulk_summary(bulk_stock_details(spark, root, as_of))
