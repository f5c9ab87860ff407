"""Hand-worked ledger cases: small made-up sheets with values worked out by hand.

The run date is 2025-03-01, every opening record is dated 2025-01-10 and every
time is midnight unless stated. A movement is (date, Δunit, Δgross, Δnet).
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from stockledger.operators import demand, reports
from stockledger.plans import material, product
from stockledger.schemas import (
    CUSTOMER_SKUS,
    GTIN_SKUS,
    MATERIAL_CHANGES,
    MATERIAL_LOG,
    PLANNED_SHIPMENTS,
    PRODUCT_CHANGES,
    PRODUCT_LOG,
    PRODUCTION_FORECAST,
)

AS_OF = dt.date(2025, 3, 1)
OPENED = dt.datetime(2025, 1, 10)


def at(month_day: str) -> dt.datetime:
    month, day = (int(x) for x in month_day.split("-"))
    return dt.datetime(2025, month, day)


def dec(x, scale):
    return None if x is None else D(str(x)).quantize(D(1).scaleb(-scale))


# (id, sku, status, method, (units, quantity_gram, gross, tare), pack date, movements)
PRODUCT_ITEMS = [
    ("1-1", 1001, "Active", "net", (10, 35, 50, 15), "2025/1/5",
     [("01-09", -1, -3.5, -3.5), ("01-10", -1, -3.5, -3.5), ("02-01", -2, -7, -7)]),
    ("2-1", 3001, "Active", "gross", (1, 100, 110, 10), "NA", [("02-01", 0, -40, None)]),
    ("3-1", 9999, "Active", "gross", (1, 100, 110, 10), "NA", [("01-29", -1, -110, None)]),
    ("3-2", 9999, "Active", "gross", (1, 100, 110, 10), "NA", [("01-28", -1, -110, None)]),
    ("4-1", 3001, "Active", "gross", (1, 100, 110, 10), "NA", [("02-01", 0, -105, None)]),
    ("5-1", 9999, "Active", "net", (2, 7, 10, 3), "NA", [("02-20", -2, -7, -7)]),
    ("5-2", 1001, "Active", "net", (2, 7, 10, 3), "NA", [("02-20", -2, None, None)]),
    ("6-1", 9999, "OutsideLP", "net", (2, 7, 10, 3), "2025-03-02", []),
    ("6-2", 9999, "OutsideLP", "net", (2, 7, 10, 3), "NA", [("01-11", -2, -7, -7)]),
    ("6-3", 9999, "OutsideLP", "net", (2, 7, 10, 3), "NA", [("02-01", -3, -10.5, -10.5)]),
    ("6-4", 3001, "OutsideLP", "gross", (1, 100, 110, 10), "NA", []),
    ("7-1", 1001, "Active", "net", (2, 7, 10, 3), "2025-03-02", []),
    ("8-1", 9999, "Closed", "net", (2, 7, 10, 3), "NA", []),
    ("8-2", 9999, None, "net", (2, 7, 10, 3), "NA", []),
    ("9-1", 2001, "Active", "net", (10, 35, 50, 15), "2025-01-05", [("02-01", -1, -3.5, -3.5)]),
]

# (units, gross, net, status) after the run; None where the record is not reported.
EXPECTED = {
    "1-1": (8, 43, 28, "in-vault"),
    "2-1": (1, 70, 60, "in-vault"),
    "3-1": (0, 0, 0, "outside-vault"),
    "4-1": (1, 5, None, "error_unit/weight"),
    "5-1": (0, 3, 0, "outside-vault"),
    "5-2": (0, 10, 7, "in-vault"),
    "6-1": (2, 10, 7, "outside-LP available"),
    "6-2": (0, 3, 0, "outside-LP depleted"),
    "6-3": (-1, -0.5, -3.5, "outside-LP error"),
    "6-4": (1, 110, 100, "error_unit/weight"),
    "7-1": (2, 10, 7, "error_POD"),
    "8-2": (2, 10, 7, "error_unit/weight"),
    "9-1": (8, 43, 28, "in-vault"),
}


def product_log_rows(items=PRODUCT_ITEMS, opened=OPENED):
    rows = []
    for item_id, sku, status, method, (units, q, gross, tare), pack, _ in items:
        rows.append(
            (item_id, opened, dec(units, 1), dec(q, 2), dec(gross, 2), dec(tare, 2), method, status, sku, pack,
             "bulk", "Vault A", f"item {item_id}", "L1", "g", None, "b", "t")
        )
    return rows


def product_change_rows(items=PRODUCT_ITEMS):
    rows = []
    for item_id, *_, moves in items:
        for day, du, dg, dn in moves:
            rows.append((item_id, at(day), dec(du, 1), dec(dn, 2), dec(dg, 2), None))
    return rows


@pytest.fixture(scope="module")
def product_tables(spark):
    log_rows = product_log_rows()
    # A second, older and closed record of 9-1 makes its movement count twice.
    closed = list(log_rows[-1])
    closed[1], closed[7] = dt.datetime(2025, 1, 1), "Closed"
    log_rows.append(tuple(closed))
    change_rows = product_change_rows()
    # A movement of an id nobody opened changes nothing.
    change_rows.append(("99-9", at("02-01"), D("-1.0"), D("-1.00"), D("-1.00"), None))
    log = spark.createDataFrame(log_rows, PRODUCT_LOG)
    changes = spark.createDataFrame(change_rows, PRODUCT_CHANGES)
    sku_map = spark.createDataFrame([("G1", 1001, 2001, 3001), ("G2", 1002, 2002, 3001)], GTIN_SKUS)
    stock = product.stock_of(log, changes, AS_OF)
    inventory = product.inventory_of(stock, AS_OF)
    return {"log": log, "changes": changes, "sku_map": sku_map, "stock": stock, "inventory": inventory}


def test_balances_and_statuses(product_tables):
    rows = product_tables["inventory"].collect()
    got = {
        r["inventory_id"]: (r["quantity_unit"], r["gross_weight"], r["net_weight"], r["product_status"]) for r in rows
    }
    expected = {
        k: (dec(u, 1), dec(g, 2), dec(n, 2), s) for k, (u, g, n, s) in EXPECTED.items()
    }
    assert len(rows) == 13
    assert got == expected


def test_closed_and_retired_records_are_not_reported(product_tables):
    ids = [r["inventory_id"] for r in product_tables["inventory"].collect()]
    assert "8-1" not in ids  # closed
    assert "3-2" not in ids  # empty for 32 days
    assert "3-1" in ids  # empty for exactly 31 days
    assert ids.count("9-1") == 1  # the closed older record is dropped


def test_error_report_leaves_out_outside_lp_error(product_tables):
    errors = reports.error_report(product_tables["inventory"])
    assert sorted(r["inventory_id"] for r in errors.collect()) == ["4-1", "6-4", "7-1", "8-2"]


def test_labelled_details_age(product_tables):
    details = reports.tier_details(product_tables["inventory"], product_tables["sku_map"], "labelled", AS_OF)
    got = {r["inventory_id"]: (r["product_gtin"], r["days_since_produced"]) for r in details.collect()}
    assert got == {"1-1": ("G1", 55), "5-2": ("G1", None), "7-1": ("G1", -1)}


def test_packaged_details_have_no_age(product_tables):
    details = reports.tier_details(product_tables["inventory"], product_tables["sku_map"], "packaged", AS_OF)
    assert [(r["inventory_id"], r["days_since_produced"]) for r in details.collect()] == [("9-1", None)]


def test_bulk_details_repeat_per_map_row(product_tables):
    details = reports.tier_details(product_tables["inventory"], product_tables["sku_map"], "bulk", AS_OF)
    got = sorted((r["inventory_id"], r["product_gtin"], r["sku_bulk"]) for r in details.collect())
    assert got == sorted((i, g, "3001") for i in ("2-1", "4-1", "6-4") for g in ("G1", "G2"))


def test_tier_summaries(product_tables):
    inv, sku_map = product_tables["inventory"], product_tables["sku_map"]
    labelled = reports.in_vault_tier_summary(inv, sku_map, "labelled").collect()
    packaged = reports.in_vault_tier_summary(inv, sku_map, "packaged").collect()
    bulk = reports.bulk_summary(reports.tier_details(inv, sku_map, "bulk", AS_OF)).collect()
    assert [(r["sku_labelled"], r["quantity_unit"], r["net_weight"]) for r in labelled] == [(1001, D("8.0"), D("35.00"))]
    assert [(r["sku_packaged"], r["quantity_unit"], r["net_weight"]) for r in packaged] == [(2001, D("8.0"), D("28.00"))]
    assert [(r["sku_bulk"], r["quantity_unit"], r["net_weight"]) for r in bulk] == [("3001", D("6.0"), D("320.00"))]


def test_change_sums_count_once_per_earlier_record(product_tables):
    sums = product.change_sums_of(product_tables["log"], product_tables["changes"])
    got = {r["inventory_id"]: r for r in sums.collect()}
    assert "99-9" not in got
    assert got["9-1"]["unit_change"] == D("-2.00")
    assert got["9-1"]["start_time"] == dt.datetime(2025, 1, 1)
    # 1-1's movements on or before its opening time do not count.
    assert got["1-1"]["unit_change"] == D("-2.00")
    assert got["1-1"]["real_time"] == at("02-01")


def test_null_tare_skips_the_empty_container_test(spark):
    item = [("3-1", 9999, "Active", "gross", (1, 100, 110, None), "NA", [("01-29", -1, -110, None)])]
    log = spark.createDataFrame(product_log_rows(item), PRODUCT_LOG)
    changes = spark.createDataFrame(product_change_rows(item), PRODUCT_CHANGES)
    row = product.stock_of(log, changes, AS_OF).collect()[0]
    assert row["net_weight_rt"] is None
    assert row["status_rt"] == "outside-vault"


def test_undated_record_is_never_retired(spark):
    item = [("5-1", 9999, "Active", "net", (0, 0, 3, 3), "NA", [])]
    log = spark.createDataFrame(product_log_rows(item, opened=None), PRODUCT_LOG)
    changes = spark.createDataFrame([], PRODUCT_CHANGES)
    inventory = product.inventory_of(product.stock_of(log, changes, AS_OF), AS_OF).collect()
    assert [(r["product_status"], r["check_time"]) for r in inventory] == [("outside-vault", None)]


def test_undated_second_record_has_no_check_time(spark):
    item = ("1-1", 1001, "Active", "net", (10, 35, 50, 15), "NA", [("02-01", -1, -3.5, -3.5)])
    rows = product_log_rows([item]) + product_log_rows([item], opened=None)
    log = spark.createDataFrame(rows, PRODUCT_LOG)
    changes = spark.createDataFrame(product_change_rows([item]), PRODUCT_CHANGES)
    got = sorted((r["time"] is None, r["real_time"]) for r in product.stock_of(log, changes, AS_OF).collect())
    assert got == [(False, at("02-01")), (True, None)]


def test_future_movements_count(spark):
    item = [("1-1", 1001, "Active", "net", (10, 35, 50, 15), "NA", [("06-01", -1, -3.5, -3.5)])]
    log = spark.createDataFrame(product_log_rows(item), PRODUCT_LOG)
    changes = spark.createDataFrame(product_change_rows(item), PRODUCT_CHANGES)
    row = product.stock_of(log, changes, AS_OF).collect()[0]
    assert row["unit_rt"] == D("9.0")


def test_unreadable_pack_dates_give_no_age(spark):
    items = [
        ("1-1", 1001, "Active", "net", (10, 35, 50, 15), "25/1/5", []),
        ("1-2", 1001, "Active", "net", (10, 35, 50, 15), "2025-02-30", []),
        ("1-3", 1001, "Active", "net", (10, 35, 50, 15), " 2025-03-05", []),
    ]
    log = spark.createDataFrame(product_log_rows(items), PRODUCT_LOG)
    sku_map = spark.createDataFrame([("G1", 1001, None, None)], GTIN_SKUS)
    inventory = product.inventory_of(product.stock_of(log, spark.createDataFrame([], PRODUCT_CHANGES), AS_OF), AS_OF)
    rows = reports.tier_details(inventory, sku_map, "labelled", AS_OF).collect()
    assert {(r["days_since_produced"], r["product_status"]) for r in rows} == {(None, "in-vault")}


def test_text_maxima_are_taken_separately(spark):
    items = [
        ("1-1", 1001, "Active", "net", (1, 1, 1, 0), "NA", []),
        ("1-2", 1001, "Active", "net", (1, 1, 1, 0), "NA", []),
    ]
    rows = product_log_rows(items)
    rows[0] = rows[0][:12] + ("a",) + rows[0][13:14] + ("z",) + rows[0][15:]
    rows[1] = rows[1][:12] + ("b",) + rows[1][13:14] + ("y",) + rows[1][15:]
    log = spark.createDataFrame(rows, PRODUCT_LOG)
    inventory = product.inventory_of(product.stock_of(log, spark.createDataFrame([], PRODUCT_CHANGES), AS_OF), AS_OF)
    sku_map = spark.createDataFrame([("G1", 1001, None, None)], GTIN_SKUS)
    row = reports.in_vault_tier_summary(inventory, sku_map, "labelled").collect()[0]
    assert (row["product_description"], row["unit_name"]) == ("b", "z")


# Material ledger, all movements dated 02-01: (id, sku, status, method, (units, q, gross), per unit, move).
MATERIAL_ITEMS = [
    ("M1", "A", "Active", "net", (10, 100, 120), 10.00, (-2, -20, -20)),
    ("M2", "A", "Active", "gross", (1, 50, 55), 10.01, (-1, -55, None)),
    ("M3", "B", "OutsideLP", None, (1, 50, 55), 50.00, (0, -10, -99)),
    ("M4", "B", "OutsideLP", "net", (1, 50, 55), None, (-1, -50, -50)),
]


@pytest.fixture(scope="module")
def material_stock(spark):
    log_rows, change_rows = [], []
    for item_id, sku, status, method, (units, q, gross), per_unit, (du, dg, dn) in MATERIAL_ITEMS:
        log_rows.append(
            (item_id, OPENED, dec(units, 1), dec(q, 2), dec(gross, 2), dec(per_unit, 2), method, status, sku,
             "cat", "a", "Store", f"item {item_id}", "L1", "NA", "g", None)
        )
        change_rows.append((item_id, at("02-01"), dec(du, 1), dec(dn, 2), dec(dg, 2), "z"))
    log = spark.createDataFrame(log_rows, MATERIAL_LOG)
    changes = spark.createDataFrame(change_rows, MATERIAL_CHANGES)
    return log, changes, material.stock_of(log, changes)


def test_material_balances(material_stock):
    rows = {r["nc_inventory_id"]: r for r in material_stock[2].collect()}
    got = {k: (r["unit_rt"], r["gross_weight_rt"], r["net_weight_rt"], r["status_rt"]) for k, r in rows.items()}
    assert got == {
        "M1": (D("8.0"), D("100.00"), D("80.00"), "in-vault"),
        "M2": (D("0.0"), D("0.00"), D("-5.00"), "outside-vault"),
        "M3": (D("1.0"), D("45.00"), D("40.00"), "outside-LP"),
        "M4": (D("0.0"), D("5.00"), D("0.00"), "error"),
    }


def test_material_summary_rounds_half_up_and_uses_opening_quantity(material_stock):
    summary = {r["nc_sku"]: r for r in reports.material_summary(material_stock[2]).collect()}
    a, b = summary["A"], summary["B"]
    assert (a["number_of_unit"], a["avg_netqty_per_unit"], a["quantity_gram_or_unit"]) == (D("8.0"), D("10.01"), D("150.00"))
    assert (b["number_of_unit"], b["avg_netqty_per_unit"], b["quantity_gram_or_unit"]) == (D("1.0"), D("50.00"), D("100.00"))


def test_material_stage_change_is_summed_but_not_applied(material_stock):
    log, changes, stock = material_stock
    sums = {r["ncinventory_id"]: r["stage_change"] for r in material.change_sums_of(log, changes).collect()}
    assert sums["M1"] == "z"
    assert {r["stage"] for r in reports.material_inventory(stock).collect()} == {"a"}


# Demand plan: (status, ship date, customer SKU, product name, units, cases, excise region).
ORDER_LINES = [
    ("not started", "2025-03-10", "S1", "Alpha", 24, 2, "ON"),
    ("Not Started", "2025-03-05", "S1", "Alpha", 12, 1, "BC"),
    ("not started", "2025/03/07", "S2", "Beta", 6, 1, None),
    ("not started", "", "S9", "Gamma", 5, 1, "ON"),
    ("shipped", "2025-02-01", "S1", "Alpha", 96, 8, "ON"),
]


def shipment_rows(lines):
    return [
        (status, date, "retail", "dist", f"PO-{i}", sku, name, dec(units, 1), cra, D("12.0"), dec(cases, 1), f"store {i}")
        for i, (status, date, sku, name, units, cases, cra) in enumerate(lines, start=1)
    ]


@pytest.fixture(scope="module")
def demand_inputs(spark, product_tables):
    shipments = spark.createDataFrame(shipment_rows(ORDER_LINES), PLANNED_SHIPMENTS)
    customer = spark.createDataFrame([("S1", "G1", "C1", 12), ("S2", "G2", "C2", 6)], CUSTOMER_SKUS)
    forecast = spark.createDataFrame(
        [("G1", "Alpha", D("50.0")), (None, "Alpha", D("7.0")), ("G3", "Delta", D("20.0"))], PRODUCTION_FORECAST
    )
    return shipments, customer, forecast


def test_open_lines_and_pick_list_order(demand_inputs):
    lines = demand.open_order_lines(demand_inputs[0])
    picks = [r["po_number"] for r in demand.open_order_pick_list(lines).collect()]
    assert picks == ["PO-4", "PO-1", "PO-2", "PO-3"]
    dates = {r["po_number"]: r["po_shipdate"] for r in lines.collect()}
    assert dates == {"PO-1": dt.date(2025, 3, 10), "PO-2": dt.date(2025, 3, 5), "PO-3": None, "PO-4": None}


def test_open_order_summary(demand_inputs):
    shipments, customer, _ = demand_inputs
    summary = demand.open_order_summary(demand.open_order_lines(shipments), customer)
    got = sorted((tuple(r) for r in summary.collect()), key=str)
    assert got == sorted(
        [
            (dt.date(2025, 3, 5), dt.date(2025, 3, 10), "G1", "'C1", "Alpha", D("36.0"), 12, D("3.0")),
            (None, None, "G2", "'C2", "Beta", D("6.0"), 6, D("1.0")),
        ],
        key=str,
    )


def test_demand_plan_against_stock(demand_inputs, product_tables):
    shipments, customer, forecast = demand_inputs
    inv, sku_map = product_tables["inventory"], product_tables["sku_map"]
    summary = demand.open_order_summary(demand.open_order_lines(shipments), customer)
    merged = demand.demand_by_product(summary, forecast)
    plan = demand.demand_plan(
        merged,
        sku_map,
        reports.in_vault_tier_summary(inv, sku_map, "labelled"),
        reports.in_vault_tier_summary(inv, sku_map, "packaged"),
        reports.bulk_summary(reports.tier_details(inv, sku_map, "bulk", AS_OF)),
    )
    got = sorted((tuple(r) for r in plan.collect()), key=str)
    expected = [
        ("G1", "Alpha", D("36.0"), D("50.0"), None, D("8.0"), D("8.0"), D("6.0"), D("320.0")),
        ("G2", "Beta", D("6.0"), None, None, None, None, D("6.0"), D("320.0")),
        (None, "Alpha", None, D("7.0"), None, None, None, None, None),
        ("G3", "Delta", None, D("20.0"), None, None, None, None, None),
    ]
    assert got == sorted(expected, key=str)


def test_order_summary_groups_on_joined_text(spark):
    lines = shipment_rows([("not started", "2025-03-10", "S1", "A1", 1, 1, "ON"), ("not started", "2025-03-10", "S2", "A", 2, 1, "ON")])
    customer = spark.createDataFrame([("S1", "G1", "23", 1), ("S2", "G2", "123", 1)], CUSTOMER_SKUS)
    summary = demand.open_order_summary(
        demand.open_order_lines(spark.createDataFrame(lines, PLANNED_SHIPMENTS)), customer
    ).collect()
    assert [(r["product_name"], r["case_gtin"], r["quantity_unit"]) for r in summary] == [("A1", "'23", D("3.0"))]


def test_demand_merges_on_name(spark):
    forecast = spark.createDataFrame([("G1", "X", D("1.0")), ("G2", "X", D("2.0"))], PRODUCTION_FORECAST)
    empty = spark.createDataFrame([], "product_gtin string, product_name string, quantity_unit decimal(18,1)")
    rows = demand.demand_by_product(empty, forecast).collect()
    assert [(r["product_gtin"], r["product_name"], r["threshold_qty_unit"]) for r in rows] == [("G2", "X", D("3.0"))]


def test_lookup_takes_lowest_sku_with_stock(spark):
    sku_map = spark.createDataFrame([("G1", 1002, None, None), ("G1", 1001, None, None)], GTIN_SKUS)
    labelled = spark.createDataFrame(
        [(1001, "a", D("5.0"), "g", D("1.00")), (1002, "b", D("9.0"), "g", D("1.00"))],
        "sku_labelled bigint, product_description string, quantity_unit decimal(18,1), unit_name string, net_weight decimal(18,2)",
    )
    none_packaged = spark.createDataFrame([], labelled.schema.simpleString().replace("sku_labelled", "sku_packaged"))
    none_bulk = spark.createDataFrame(
        [], "sku_bulk string, product_description string, stage string, quantity_unit decimal(18,1), unit_name string, net_weight decimal(18,2)"
    )
    merged = spark.createDataFrame([("G1", "X", D("1.0"), None)], "product_gtin string, product_name string, po_qty_unit decimal(18,1), threshold_qty_unit decimal(18,1)")
    rows = demand.demand_plan(merged, sku_map, labelled, none_packaged, none_bulk).collect()
    assert len(rows) == 1 and rows[0]["inventory_labelled_unit"] == D("5.0")


def test_impossible_ship_date_is_null(spark):
    lines = shipment_rows([("not started", "2025-02-30", "S1", "A", 1, 1, "ON")])
    typed = demand.typed_shipments(spark.createDataFrame(lines, PLANNED_SHIPMENTS)).collect()
    assert typed[0]["po_shipdate"] is None
