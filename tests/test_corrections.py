"""Hand-worked cases for reports whose rules are easy to get slightly wrong."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from stockledger.functions.expressions import exact_mean
from stockledger.operators.graph import connected_components
from stockledger.operators.skew import join_per_key
from stockledger.plans import analytics, audits, material, refresh
from stockledger.schemas import RAW_TABLES
from tests.conftest import data_dir


def write(spark, folder, **tables):
    """Raw tables with the given values; columns that are not named are NULL."""
    for name, rows in tables.items():
        schema = RAW_TABLES[name]
        full = [tuple(row.get(column) for column in schema.names) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")


def at(month, day=1):
    return dt.datetime(2024, month, day)


def test_a_mean_is_rounded_once(spark):
    values = [("a", D("0.01"))] * 124 + [("a", D("0.00"))] * 126 + [("b", D("-0.01")), ("b", D("0.00")), ("c", None)]
    means = spark.createDataFrame(values, "k string, v decimal(10,2)").groupBy("k").agg(exact_mean("v", 2).alias("m"))
    assert {r["k"]: r["m"] for r in means.collect()} == {"a": D("0.00"), "b": D("-0.01"), "c": None}
    # The first rounding of a wide average would lift this one to half a cent.
    long = spark.range(1_000_000).select(F.when(F.col("id") < 499_999, D("0.01")).otherwise(D("0.00")).cast("decimal(10,2)").alias("v"))
    assert long.agg(exact_mean("v", 2)).first()[0] == D("0.00")


def test_a_sample_does_not_depend_on_partitions(spark):
    root = data_dir("sf0.01")

    def sample():
        return Counter(tuple(r) for r in analytics.cycle_count_sample(spark, root, fraction=0.3).collect())

    first = sample()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("stockledger.broadcast.maxRows", "10")
    try:
        assert first and sample() == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("stockledger.broadcast.maxRows")


def test_a_rerun_with_an_empty_report_empties_its_date(spark, scratch):
    record = {"inventory_id": "1-1", "time": at(1), "status": "Active", "calculation_method": "net", "number_of_unit": D("5.0")}
    full = {**record, "quantity_gram": D("9.00"), "gross_weight": D("9.00"), "internal_sku": 1}
    write(spark, f"{scratch}/full", product_log=[full], product_changes=[])
    write(spark, f"{scratch}/none", product_log=[], product_changes=[])
    history = f"{scratch}/history"
    days = ("2024-02-01", "2024-02-02")
    for day in days:
        assert refresh.stock_snapshot_history_upsert(spark, f"{scratch}/full", day, history=history).count() == 1
    assert refresh.stock_snapshot_history_upsert(spark, f"{scratch}/none", days[0], history=history).count() == 0
    assert [str(r["snapshot_date"]) for r in spark.read.parquet(history).collect()] == [days[1]]


def test_stage_drift_looks_at_each_record_alone(spark, scratch):
    records = [
        {"nc_inventory_id": "M1-1", "time": at(1), "status": "Closed", "stage": "raw"},
        {"nc_inventory_id": "M1-1", "time": at(6), "status": "Active", "stage": "cut"},
        {"nc_inventory_id": "M2-1", "time": at(1), "status": "Active", "stage": "zip"},
    ]
    moves = [
        # Before the re-count, so it says nothing about the open record.
        {"ncinventory_id": "M1-1", "time": at(3), "stage_change": "wet"},
        {"ncinventory_id": "M1-1", "time": at(7), "stage_change": "cut"},
        # The greatest stage is the record's own, but another one was named too.
        {"ncinventory_id": "M2-1", "time": at(2), "stage_change": "dry"},
        {"ncinventory_id": "M2-1", "time": at(3), "stage_change": "zip"},
    ]
    write(spark, scratch, material_log=records, material_changes=moves)
    found = material.material_stage_drift(spark, scratch).collect()
    assert [tuple(r) for r in found] == [("M2-1", at(1), None, "zip", "dry", at(2))]


def test_recall_exposure_lists_lots_without_orders(spark, scratch):
    line = {"status": "not started", "customer_sku": "C1", "quantity_unit": D("4.0")}
    write(
        spark,
        scratch,
        product_log=[{"lot_number": "L1", "internal_sku": 1}, {"lot_number": "L2", "internal_sku": 2}],
        gtin_skus=[{"gtin": "G1", "sku_labelled": 1}, {"gtin": "G2", "sku_labelled": 1}, {"gtin": "G3", "sku_bulk": 2}],
        # The same mapping twice must not double the order.
        customer_skus=[{"customer_sku": "C1", "product_gtin": "G1"}] * 2,
        planned_shipments=[line],
    )
    found = {tuple(r) for r in analytics.lot_recall_exposure(spark, scratch).collect()}
    assert found == {("L1", 2, 1, D("4.0")), ("L2", 1, 0, D("0.0"))}


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(3000).selectExpr("id AS a", "id + 1 AS b").orderBy(F.xxhash64("id"))
    found = connected_components(chain, "a", "b").groupBy("component").count().collect()
    assert [tuple(r) for r in found] == [(0, 3001)]


def test_the_date_of_future_movements_is_filtered_in_the_scan(spark):
    found = audits.future_dated_movements(spark, data_dir("sf0.001"), "2025-01-01")
    assert "GreaterThanOrEqual(time,2025-01-02" in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("days_ahead < 1 or time < '2025-01-02'").count() == 0 < found.count()


def test_rows_without_a_key_are_spread_and_kept(spark):
    orders = spark.createDataFrame([(None, n) for n in range(400)] + [("a", 1), ("b", 2)], "k string, n int")
    known = spark.createDataFrame([("a",), (None,)], "k string")
    spark.conf.set("stockledger.broadcast.maxRows", "0")
    try:
        missing = join_per_key(orders, known, "k", "left_anti")
        assert "_salt" in missing._jdf.queryExecution().optimizedPlan().toString()
        assert Counter(r["k"] for r in missing.collect()) == {None: 400, "b": 1}
        assert join_per_key(orders, known, "k", "left").count() == 402
    finally:
        spark.conf.unset("stockledger.broadcast.maxRows")
