"""Month-end jobs against SQL over the same tables, and hand-worked months."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from stockledger.plans import monthly, monthly_sql
from stockledger.schemas import RAW_TABLES
from tests.conftest import RAW, data_dir, rows_of

JOBS = {
    monthly.monthly_stock_rollforward: monthly_sql.MONTHLY_STOCK_ROLLFORWARD,
    monthly.closed_month_restatement: monthly_sql.CLOSED_MONTH_RESTATEMENT,
    monthly.tier_conversion_history: monthly_sql.TIER_CONVERSION_HISTORY,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_equals_its_sql(spark, job, folder):
    root = data_dir(folder)
    con = duckdb.connect()
    for name in (*RAW, "movement_entries", "product_materials"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    expected = Counter(tuple(v.normalize() if isinstance(v, Decimal) else v for v in row) for row in con.execute(JOBS[job]).fetchall())
    assert Counter(rows_of(job(spark, root))) == expected and expected


def at(text):
    return dt.datetime.fromisoformat(text)


def write(spark, folder, name, rows, schema=None):
    """Store some made-up rows, given by column, as one table."""
    schema = schema or RAW_TABLES[name]
    spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def test_rollforward_by_hand(spark, scratch):
    ten = {"inventory_id": "a", "internal_sku": 7, "gross_weight": Decimal(0)}
    write(spark, scratch, "product_log", [
        ten | {"time": at("2024-09-10 08:00"), "number_of_unit": Decimal(10)},
        # A re-count in November finds two fewer than the movements lead to.
        ten | {"time": at("2024-11-05 08:00"), "number_of_unit": Decimal(6), "status": "Closed"},
    ])
    moves = [("2024-09-01", 99), ("2024-09-20", -3), ("2024-09-30 23:59:59", 1), ("2024-11-05 07:00", 4), ("2024-11-05 08:00", -4), ("2024-11-06", -1), ("2025-01-01", 5)]
    write(spark, scratch, "product_changes", [{"inventory_id": "a", "time": at(t), "quantity_change_unit": Decimal(n)} for t, n in moves])
    found = monthly.monthly_stock_rollforward(spark, scratch, "2025-01-31").orderBy("month").collect()
    assert [tuple(map(int, row[2:7])) for row in found] == [
        (0, 1, -3, 10, 8),
        (8, 0, 0, 0, 8),
        (8, 4, -5, -2, 5),
        (5, 0, 0, 0, 5),
    ]
    assert [row["month"].month for row in found] == [9, 10, 11, 12]


def test_an_entry_three_months_late_restates_three_months(spark, scratch):
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/movement_entries.parquet").schema
    entry = {"inventory_id": "a", "quantity_change_unit": Decimal(-2)}
    write(spark, scratch, "movement_entries", [
        entry | {"time": at("2024-09-30 12:00"), "entered_at": at("2024-12-01 00:00")},
        entry | {"time": at("2024-10-01 00:00"), "entered_at": at("2024-10-31 23:59")},
        entry | {"time": None, "entered_at": at("2024-12-05 00:00")},
    ], schema)
    found = monthly.closed_month_restatement(spark, scratch, "2024-12-31").orderBy("month").collect()
    assert [(row["month"].month, row["late_entries"], int(row["unit_restatement"])) for row in found] == [(9, 1, -2), (10, 1, -2), (11, 1, -2)]


def test_a_conversion_counts_once_per_row(spark, scratch):
    record = {"inventory_id": "a", "internal_sku": 5}
    write(spark, scratch, "product_log", [record | {"time": at(f"2024-01-0{day}")} for day in (1, 1, 2)])
    write(spark, scratch, "gtin_skus", [{"gtin": "g", "sku_bulk": 5, "sku_labelled": n} for n in (1, 2)] + [{"gtin": "h", "sku_bulk": 5, "sku_packaged": 5}])
    move = {"inventory_id": "a", "time": at("2024-02-01"), "quantity_change_unit": Decimal(-3), "stage_change": " Packaged "}
    write(spark, scratch, "product_changes", [move, move, move | {"time": at("2024-01-01")}, move | {"stage_change": "bulk"}])
    for name in ("material_log", "material_changes"):
        write(spark, scratch, name, [])
    write(spark, scratch, "product_materials", [], spark.read.parquet(f"{data_dir('sf0.001')}/product_materials.parquet").schema)
    found = monthly.tier_conversion_history(spark, scratch).collect()
    assert sorted((row["gtin"], row["source"], row["target"], row["movements"], int(row["units"])) for row in found) == [
        ("g", "bulk", "packaged", 2, 6),
        ("h", "bulk", "packaged", 2, 6),
    ]
