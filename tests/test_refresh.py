"""Whole-ledger runs, publication as one set, and the ledger store jobs."""

import datetime as dt
import glob
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockledger.plans import demand, material, product, refresh
from stockledger.schemas import RAW_TABLES
from stockledger.sources.publish import Store, new_run_id
from stockledger.sources.tables import SchemaMismatch, read_table
from tests.conftest import data_dir, rows_of, same_rows

ROOT = "sf0.001"


def test_product_refresh_publishes_every_report(spark, scratch):
    root = data_dir(ROOT)
    out = refresh.product_ledger_refresh(spark, root, store=scratch)
    assert same_rows(rows_of(out), rows_of(product.product_inventory_report(spark, root)))
    store = Store(spark, scratch)
    run = store.current_run()
    jobs = {
        "product_change_sums": product.product_change_sums,
        "product_error_report": product.product_error_report,
        "bulk_stock_details": product.bulk_stock_details,
        "labelled_stock_summary": product.labelled_stock_summary,
        "bulk_stock_summary": product.bulk_stock_summary,
    }
    for name, job in jobs.items():
        assert same_rows(rows_of(store.read(name, run)), rows_of(job(spark, root))), name


def test_rerun_publishes_an_identical_set(spark, scratch):
    root = data_dir(ROOT)
    first = rows_of(refresh.material_ledger_refresh(spark, root, store=scratch))
    store = Store(spark, scratch)
    run_one = store.current_run()
    second = rows_of(refresh.material_ledger_refresh(spark, root, store=scratch))
    run_two = store.current_run()
    assert run_two > run_one
    assert same_rows(first, second)
    assert same_rows(first, rows_of(material.material_stock_summary(spark, root)))
    assert same_rows(rows_of(store.read("material_inventory_report", run_one)), rows_of(store.read("material_inventory_report", run_two)))


def test_unfinished_run_stays_invisible(spark, scratch):
    root = data_dir(ROOT)
    refresh.demand_plan_refresh(spark, root, store=scratch)
    store = Store(spark, scratch)
    committed = store.current_run()
    # A run that stopped after writing a table but before its manifest.
    product.product_change_sums(spark, root).limit(3).write.parquet(store.table_dir("open_order_lines", "99999999"))
    assert store.current_run() == committed
    assert same_rows(rows_of(store.read("open_order_lines")), rows_of(demand.open_order_lines(spark, root)))


def test_nightly_close_counts_every_table(spark, scratch):
    root = data_dir(ROOT)
    counts = {r["table_name"]: r["row_count"] for r in refresh.nightly_inventory_close(spark, root, store=scratch).collect()}
    assert len(counts) == 16
    assert set(counts) == set(refresh.PRODUCT_TABLES + refresh.MATERIAL_TABLES + refresh.DEMAND_TABLES)
    assert counts["product_inventory_report"] == product.product_inventory_report(spark, root).count()
    assert counts["material_stock_summary"] == material.material_stock_summary(spark, root).count()
    assert counts["open_order_pick_list"] == demand.open_order_lines(spark, root).count()
    assert counts["demand_plan_refresh"] == demand.demand_by_product(spark, root).count()


def test_sheet_load_keeps_every_row(spark, scratch):
    root = data_dir(ROOT)
    counts = {r["table_name"]: r["rows"] for r in refresh.inventory_sheet_load(spark, root, store=scratch).collect()}
    assert counts["product_changes"] == spark.read.parquet(f"{root}/product_changes.parquet").count()
    assert len(counts) == 8


def test_sheet_with_other_types_is_rejected(spark, scratch):
    root = data_dir(ROOT)
    # A re-export where the unit count came out as text.
    bad = spark.read.parquet(f"{root}/product_log.parquet").withColumn("number_of_unit", F.col("number_of_unit").cast("string"))
    bad.write.parquet(f"{scratch}/product_log.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "product_log")


def test_history_upsert_replaces_only_its_date(spark, scratch):
    root = data_dir(ROOT)
    history = f"{scratch}/history"
    day_one, day_two = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    first = refresh.stock_snapshot_history_upsert(spark, root, day_one, history=history).count()
    refresh.stock_snapshot_history_upsert(spark, root, day_two, history=history)
    again = refresh.stock_snapshot_history_upsert(spark, root, day_one, history=history).count()
    stored = spark.read.parquet(history)
    assert first == again == product.product_inventory_report(spark, root, day_one).count()
    assert stored.where(stored.snapshot_date == day_one).count() == first
    assert stored.where(stored.snapshot_date == day_two).count() > 0


def test_one_bad_file_among_good_ones_fails_before_anything_is_written(spark, scratch):
    root, narrower, missing = data_dir(ROOT), f"{scratch}/narrower", f"{scratch}/missing"
    log = spark.read.parquet(f"{root}/product_log.parquet")
    for folder, other in (
        (narrower, log.withColumn("internal_sku", F.col("internal_sku").cast("int"))),
        (missing, log.drop("tare_weight")),
    ):
        for name in RAW_TABLES:
            spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
        other.write.mode("append").parquet(f"{folder}/product_log.parquet")
        with pytest.raises(SchemaMismatch):
            refresh.inventory_sheet_load(spark, folder, store=f"{folder}/store")
        assert not os.path.exists(f"{folder}/store")


def test_reports_from_csv_equal_those_from_parquet(spark, scratch):
    root = data_dir(ROOT)
    for name in RAW_TABLES:
        table = spark.read.parquet(f"{root}/{name}.parquet")
        table.write.csv(
            f"{scratch}/{name}.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
    expected = rows_of(product.product_inventory_report(spark, root))
    assert same_rows(rows_of(refresh.ledger_from_sheets(spark, scratch, store=f"{scratch}/store", fmt="csv")), expected)
    # The setting makes any job read CSV.
    spark.conf.set("stockledger.inputFormat", "csv")
    try:
        assert same_rows(rows_of(product.product_inventory_report(spark, scratch)), expected)
    finally:
        spark.conf.unset("stockledger.inputFormat")


def test_demand_is_planned_from_the_last_complete_product_run(spark, scratch):
    root, published = data_dir(ROOT), f"{scratch}/product"
    with pytest.raises(FileNotFoundError):
        refresh.demand_plan_from_published(spark, root, published, f"{scratch}/plan")
    refresh.product_ledger_refresh(spark, root, "2024-12-01", store=published)
    refresh.product_ledger_refresh(spark, root, "2025-01-01", store=published)
    plan = refresh.demand_plan_from_published(spark, root, published, f"{scratch}/plan")
    assert {r["stock_date"] for r in plan.select("stock_date").collect()} == {dt.date(2025, 1, 1)}
    assert same_rows(rows_of(plan.drop("stock_date")), rows_of(refresh.demand_plan_refresh(spark, root, "2025-01-01", f"{scratch}/own")))


def test_old_runs_go_and_the_newest_stay(spark, scratch):
    root = data_dir(ROOT)
    left = refresh.published_run_retention(spark, root, ("2024-12-31", "2024-12-30", "2024-12-31"), keep=1, store=scratch).collect()
    assert len(left) == 16 and {r["as_of"] for r in left} == {dt.date(2024, 12, 31)}
    expected = {r["table_name"]: r["row_count"] for r in refresh.nightly_inventory_close(spark, root, "2024-12-31", store=f"{scratch}/x").collect()}
    assert {r["table_name"]: r["row_count"] for r in left} == expected
    assert len(glob.glob(f"{scratch}/product_change_sums/run=*")) == 1 and not glob.glob(f"{scratch}/material_stock/run=*")


def test_a_replaced_sheet_is_checked_again(spark, scratch):
    for name in RAW_TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    refresh.inventory_sheet_load(spark, f"{scratch}/in", store=f"{scratch}/store")
    [sheet] = Path(f"{scratch}/in/product_log.parquet").glob("part-*")
    exported = spark.read.parquet(f"{data_dir('sf0.001')}/product_log.parquet").drop("tare_weight")
    exported.coalesce(1).write.parquet(f"{scratch}/again")
    [again] = Path(f"{scratch}/again").glob("part-*")
    sheet.write_bytes(again.read_bytes())
    sheet.with_name(f".{sheet.name}.crc").write_bytes(again.with_name(f".{again.name}.crc").read_bytes())
    with pytest.raises(SchemaMismatch):
        refresh.inventory_sheet_load(spark, f"{scratch}/in", store=f"{scratch}/store")


def test_of_two_runs_at_once_the_one_completed_last_counts(spark, scratch):
    store = Store(spark, scratch)
    first, second = new_run_id(), new_run_id()
    store.publish({"t": spark.range(2)}, second)
    store.publish({"t": spark.range(1)}, first)
    assert store.current_run("t") == first
    assert store.read("t").count() == 1
