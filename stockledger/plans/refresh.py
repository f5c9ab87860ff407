"""Whole-ledger runs that publish their reports together, and the ledger store jobs.

A run reads the raw sheets under their declared schemas, computes each
ledger's stock snapshot once, cuts its lineage with a reliable checkpoint (in
spark.checkpoint.dir, so an executor loss recomputes nothing upstream), derives
every report from that one snapshot, and publishes all reports with one
manifest (stockledger.sources.publish). Readers see the previous set or the new
set, never a mix, and a rerun after a stop publishes an identical set.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import demand, reports, status
from stockledger.plans import material, product
from stockledger.plans.inputs import Inputs
from stockledger.schemas import PRODUCT_INVENTORY, RAW_TABLES
from stockledger.session import resolve_as_of, store_dir
from stockledger.sources.publish import Store, new_run_id

PRODUCT_TABLES = (
    "product_change_sums",
    "product_inventory_report",
    "product_error_report",
    "labelled_stock_details",
    "packaged_stock_details",
    "bulk_stock_details",
    "labelled_stock_summary",
    "packaged_stock_summary",
    "bulk_stock_summary",
)
MATERIAL_TABLES = ("material_change_sums", "material_inventory_report", "material_stock_summary")
DEMAND_TABLES = ("open_order_lines", "open_order_summary", "open_order_pick_list", "demand_plan_refresh")


# Layout version of stored tables and stream state; a change of what they hold
# gets a new version, so a job never resumes state written under other rules.
STORE_VERSION = "v2"


def default_store(spark: SparkSession, root: str, name: str) -> str:
    """A store folder under the shared checkpoint folder, one per job, layout version and input folder."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{store_dir(spark)}/{name}/{STORE_VERSION}/{tag}"


def product_ledger_tables(inputs: Inputs, as_of: dt.date, store: Store, run_id: str) -> dict[str, DataFrame]:
    """The nine product reports, all derived from one stored stock snapshot."""
    sums = store.stage("product_change_sums", product.change_sums_of(inputs.product_log, inputs.product_changes), run_id)
    stock = product.stock_of(inputs.product_log, inputs.product_changes, as_of, sums)
    inventory = store.stage("product_inventory_report", reports.product_inventory(status.retire_depleted(stock, as_of)), run_id)
    sku_map = inputs.gtin_skus
    bulk = reports.tier_details(inventory, sku_map, "bulk", as_of)
    return {
        "product_change_sums": sums,
        "product_inventory_report": inventory,
        "product_error_report": reports.error_report(inventory),
        "labelled_stock_details": reports.tier_details(inventory, sku_map, "labelled", as_of),
        "packaged_stock_details": reports.tier_details(inventory, sku_map, "packaged", as_of),
        "bulk_stock_details": bulk,
        "labelled_stock_summary": reports.in_vault_tier_summary(inventory, sku_map, "labelled"),
        "packaged_stock_summary": reports.in_vault_tier_summary(inventory, sku_map, "packaged"),
        "bulk_stock_summary": reports.bulk_summary(bulk),
    }


def material_ledger_tables(inputs: Inputs, store: Store, run_id: str) -> dict[str, DataFrame]:
    """The three material reports, derived from one stored stock snapshot."""
    sums = store.stage("material_change_sums", material.change_sums_of(inputs.material_log, inputs.material_changes), run_id)
    stock = store.stage("material_stock", material.stock_of(inputs.material_log, inputs.material_changes, sums), run_id)
    return {
        "material_change_sums": sums,
        "material_inventory_report": reports.material_inventory(stock),
        "material_stock_summary": reports.material_summary(stock),
    }


def _stage_summaries(tables: dict[str, DataFrame], store: Store, run_id: str) -> dict[str, DataFrame]:
    """The tables with the tier summaries written, so that the demand plan reads them instead of computing them again."""
    names = [name for name in PRODUCT_TABLES if name.endswith("_summary")]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return tables | dict(zip(names, pool.map(lambda name: store.stage(name, tables[name], run_id), names)))


def demand_tables(
    inputs: Inputs, product_tables: dict[str, DataFrame], store: Store, run_id: str
) -> dict[str, DataFrame]:
    """Open orders, their summary and pick list, and the plan against this run's stock."""
    lines = store.stage("open_order_lines", demand.open_order_lines(inputs.planned_shipments), run_id)
    summary = demand.open_order_summary(lines, inputs.customer_skus)
    merged = demand.demand_by_product(summary, inputs.production_forecast)
    plan = demand.demand_plan(
        merged,
        inputs.gtin_skus,
        product_tables["labelled_stock_summary"],
        product_tables["packaged_stock_summary"],
        product_tables["bulk_stock_summary"],
    )
    return {
        "open_order_lines": lines,
        "open_order_summary": summary,
        "open_order_pick_list": demand.open_order_pick_list(lines),
        "demand_plan_refresh": plan,
    }


def product_ledger_refresh(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, store: str | None = None
) -> DataFrame:
    """Run the product ledger, publish its nine reports together, return the item report."""
    as_of = resolve_as_of(spark, as_of)
    target = Store(spark, store or default_store(spark, root, "product_ledger"))
    run = new_run_id()
    tables = product_ledger_tables(Inputs(spark, root), as_of, target, run)
    target.publish(tables, run, label="product", as_of=as_of)
    return target.read("product_inventory_report", run)


def material_ledger_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the material ledger, publish its three reports together, return the summary."""
    target = Store(spark, store or default_store(spark, root, "material_ledger"))
    run = new_run_id()
    target.publish(material_ledger_tables(Inputs(spark, root), target, run), run, label="material")
    return target.read("material_stock_summary", run).orderBy("category")


def demand_plan_refresh(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, store: str | None = None
) -> DataFrame:
    """Run the demand plan on product summaries of the same run, publish it with its order reports."""
    as_of = resolve_as_of(spark, as_of)
    inputs = Inputs(spark, root)
    target = Store(spark, store or default_store(spark, root, "demand_plan"))
    run = new_run_id()
    stock_tables = _stage_summaries(product_ledger_tables(inputs, as_of, target, run), target, run)
    target.publish(demand_tables(inputs, stock_tables, target, run), run, label="demand", as_of=as_of)
    return target.read("demand_plan_refresh", run)


def nightly_inventory_close(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, store: str | None = None
) -> DataFrame:
    """Run product, material and demand jobs for one date and publish all sixteen tables at once.

    Returns (table_name, row_count) for the published set, counted from the
    stored tables in one job.
    """
    as_of = resolve_as_of(spark, as_of)
    inputs = Inputs(spark, root)
    target = Store(spark, store or default_store(spark, root, "nightly_close"))
    run = new_run_id()
    # The product and material ledgers are independent: stage both at once.
    with ThreadPoolExecutor(max_workers=2) as pool:
        product_job = pool.submit(product_ledger_tables, inputs, as_of, target, run)
        material_job = pool.submit(material_ledger_tables, inputs, target, run)
        tables = _stage_summaries(product_job.result(), target, run)
        tables.update(material_job.result())
    tables.update(demand_tables(inputs, tables, target, run))
    target.publish(tables, run, label="nightly", parallel=8, as_of=as_of)
    return _row_counts(target, run, list(tables), "row_count")


def _row_counts(store: Store, run: str, tables: list[str], name: str) -> DataFrame:
    counts = [store.read(t, run).agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias("table_name"), name) for t in tables]
    return reduce(DataFrame.unionByName, counts)


def demand_plan_from_published(
    spark: SparkSession, root: str, published: str | None = None, store: str | None = None
) -> DataFrame:
    """The demand plan from the stock summaries of the last complete product run.

    The product run may belong to an earlier session; ``published`` is the
    folder of its store. Neither opening records nor movements are read. Each
    row says for which date the stock was computed.
    """
    source = Store(spark, published or default_store(spark, root, "product_ledger"))
    held = [run for run in source.runs() if "bulk_stock_summary" in run["tables"]]
    if not held:
        raise FileNotFoundError(f"no complete product run in {source.root}")
    summaries = {t: source.read(t, held[-1]["run_id"]) for t in PRODUCT_TABLES if t.endswith("_summary")}
    target, run = Store(spark, store or default_store(spark, root, "demand_from_published")), new_run_id()
    tables = demand_tables(Inputs(spark, root), summaries, target, run)
    target.publish(tables, run, label="demand", as_of=held[-1]["as_of"])
    plan = target.read("demand_plan_refresh", run)
    return plan.select(F.lit(held[-1]["as_of"]).alias("stock_date"), *plan.columns)


def published_run_retention(
    spark: SparkSession,
    root: str,
    dates: tuple[str, ...] = ("2024-12-30", "2024-12-31", "2025-01-01"),
    keep: int = 2,
    store: str | None = None,
) -> DataFrame:
    """Close several nights in a row and keep only the newest runs: (as_of, table_name, row_count) of what is left."""
    path = store or default_store(spark, root, f"retained_close/{new_run_id()}")
    target = Store(spark, path)
    for date in dates:
        nightly_inventory_close(spark, root, date, store=path)
        target.keep_newest(keep)
    left = [
        _row_counts(target, run["run_id"], run["tables"], "row_count").select(F.lit(run["as_of"]).alias("as_of"), "*")
        for run in target.runs()
    ]
    return reduce(DataFrame.unionByName, left)


def _load_sheets(spark: SparkSession, root: str, store: str | None, fmt: str | None) -> tuple[Store, str]:
    """Load the eight raw sheets into a store; nothing becomes visible if any of them fails."""
    inputs = Inputs(spark, root, fmt)
    # All columns are compared before the first row is written.
    sheets = {name: inputs.read(name) for name in RAW_TABLES}
    target = Store(spark, store or default_store(spark, root, "sheets"))
    return target, target.publish(sheets, label="sheets")


def inventory_sheet_load(spark: SparkSession, root: str, store: str | None = None, fmt: str | None = None) -> DataFrame:
    """Load the eight raw sheets into the ledger store under their declared schemas.

    A sheet with a file whose columns or types differ raises SchemaMismatch
    before anything is written; rows are stored exactly as read, repeats included.
    """
    target, run = _load_sheets(spark, root, store, fmt)
    return _row_counts(target, run, list(RAW_TABLES), "rows")


def ledger_from_sheets(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, store: str | None = None, fmt: str | None = None
) -> DataFrame:
    """Load exported sheets into the ledger store and report product stock from the loaded tables."""
    target, run = _load_sheets(spark, root, store, fmt)
    as_of = resolve_as_of(spark, as_of)
    stock = product.stock_of(target.read("product_log", run), target.read("product_changes", run), as_of)
    return product.inventory_of(stock, as_of)


def stock_snapshot_history_upsert(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, history: str | None = None
) -> DataFrame:
    """Store the item report for ``as_of`` in a history table partitioned by snapshot date.

    The folder of ``as_of`` is replaced as a whole, also by an empty report, so
    other dates are untouched and a rerun of a date leaves nothing of the old one.
    """
    as_of = resolve_as_of(spark, as_of)
    path = history or default_store(spark, root, "inventory_history")
    folder = f"{path}/snapshot_date={as_of}"
    product.product_inventory_report(spark, root, as_of).write.mode("overwrite").parquet(folder)
    stored = spark.read.parquet(folder)
    return stored.select(F.lit(as_of).alias("snapshot_date"), *PRODUCT_INVENTORY.names)
