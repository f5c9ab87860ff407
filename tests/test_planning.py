"""Allocation, forecast and anomaly jobs against brute-force versions."""

import math
import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal as D

import duckdb
import pytest
from pyspark.sql import functions as F

from stockledger.plans import anomalies, forecasting
from stockledger.schemas import RAW_TABLES
from tests.conftest import data_dir

LINE_SCHEMA = "product_gtin string, po_number string, customer_sku string, po_shipdate date, quantity_unit decimal(10,1)"
STOCK_SCHEMA = "product_gtin string, inventory_id string, pack_on_date string, quantity_unit decimal(10,1)"


def greedy(lines, stock):
    """Plain sequential first-in-first-out allocation, one GTIN at a time."""
    out = Counter()
    by_gtin = defaultdict(lambda: ([], []))
    for row in lines:
        if row[0] is not None and row[4] is not None and row[4] > 0:
            by_gtin[row[0]][0].append(row)
    for row in stock:
        if row[0] is not None and row[3] is not None and row[3] > 0:
            by_gtin[row[0]][1].append(row)
    far = dt.date(9999, 12, 31)

    def packed(text):
        try:
            y, m, d = (int(x) for x in text.replace("/", "-").split("-"))
            return dt.date(y, m, d)
        except (ValueError, AttributeError):
            return None

    for gtin, (ls, ss) in by_gtin.items():
        ls = sorted(ls, key=lambda r: (r[3] or far, r[3] is None, r[1], r[2], r[4]))
        ss = sorted(ss, key=lambda r: (packed(r[2]) or far, packed(r[2]) is None, r[1], r[2]))
        items = [[r, r[3]] for r in ss]
        for line in ls:
            need = line[4]
            for item in items:
                if need == 0:
                    break
                take = min(need, item[1])
                if take > 0:
                    out[(gtin, line[1], item[0][1], take)] += 1
                    item[1] -= take
                    need -= take
            if need > 0:
                out[(gtin, line[1], None, need)] += 1
    return out


# Made-up order lines and stock items; ship and pack dates decide the order.
LINES = [
    ("G1", "PO-1", "S1", dt.date(2025, 3, 10), D("5.0")),
    ("G1", "PO-2", "S1", dt.date(2025, 3, 3), D("4.0")),
    ("G1", "PO-3", "S1", None, D("7.0")),
    ("G1", "PO-4", "S1", dt.date(2025, 3, 3), D("0.0")),
    ("G2", "PO-5", "S2", dt.date(2025, 3, 1), D("2.5")),
    ("G3", "PO-6", "S3", dt.date(2025, 3, 1), D("1.0")),
    (None, "PO-7", "S9", dt.date(2025, 3, 1), D("1.0")),
]
STOCK = [
    ("G1", "I-1", "2024-05-01", D("3.0")),
    ("G1", "I-2", "2024/1/15", D("6.0")),
    ("G1", "I-3", "NA", D("2.0")),
    ("G1", "I-4", "2024-05-01", D("0.0")),
    ("G2", "I-5", "2024-02-01", D("10.0")),
]


def test_weekly_level_weighs_all_weeks(spark):
    last_week = dt.date(2024, 12, 23)
    rows = [("a", last_week, 10.0), ("a", last_week - dt.timedelta(weeks=60), 30.0), ("b", last_week - dt.timedelta(weeks=3), 8.0), ("b", last_week + dt.timedelta(weeks=1), 99.0)]
    weekly = spark.createDataFrame(rows, "product_name string, week date, units double")
    fade = 0.5 ** (1 / forecasting.HALF_LIFE_WEEKS)
    units = {"a": 10 + 30 * fade**60, "b": 8 * fade**3}
    weight = {"a": sum(fade**n for n in range(61)), "b": sum(fade**n for n in range(4))}
    common = sum(units.values()) / sum(weight.values())
    for r in forecasting.fit_weekly_level(weekly, last_week).collect():
        name = r["product_name"]
        pull = forecasting.COMMON_WEEKS * common / (units[name] / weight[name] + common)
        assert r["level"] == pytest.approx((units[name] + common * pull) / (weight[name] + pull))


def test_forecast_beats_a_plain_weekly_mean_on_held_out_weeks(spark):
    root = data_dir("sf0.1")
    shipments = spark.read.parquet(f"{root}/planned_shipments.parquet")
    weekly = forecasting.weekly_units(shipments).cache()
    assert weekly.where(F.col("product_name") != F.lower(F.trim("product_name"))).count() == 0
    model = mean = 0
    for last_week in (dt.date(2024, 10, 14), dt.date(2024, 11, 25), dt.date(2024, 12, 23)):
        fit = forecasting.fit_weekly_level(weekly, last_week)
        past = weekly.where(F.col("week") <= F.lit(last_week)).groupBy("product_name").agg(F.sum("units").cast("double").alias("total"))
        predicted = forecasting.forecast_weeks(fit, last_week).join(past, "product_name")
        joined = predicted.join(weekly, ["product_name", "week"], "left").select(
            F.col("predicted_units").cast("double").alias("model"),
            (F.col("total") / F.col("history_weeks")).alias("mean"),
            F.coalesce(F.col("units").cast("double"), F.lit(0.0)).alias("actual"),
        )
        errors = joined.agg(*[F.sum(F.pow(F.col(c) - F.col("actual"), 2)).alias(c) for c in ("model", "mean")]).first()
        model, mean = model + errors["model"], mean + errors["mean"]
    assert model < mean


def test_every_movement_with_a_change_gets_a_score(spark):
    root = data_dir("sf0.001")
    got = anomalies.movement_anomaly_scores(spark, root).collect()
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{root}/product_changes.parquet') WHERE inventory_id IS NOT NULL").fetchall()
    mags = defaultdict(list)
    for item, _, unit, _, gross, _ in rows:
        if gross is not None and gross != 0:
            mags[item].append(math.log10(abs(float(gross))))

    def quantile(values, q):
        values = sorted(values)
        return values[max(0, math.ceil(q * len(values)) - 1)]

    centre = {k: quantile(v, 0.5) for k, v in mags.items()}
    width = {k: (quantile(v, 0.75) - quantile(v, 0.25)) * anomalies.QUARTILES_TO_SIGMA for k, v in mags.items()}
    total, weight = sum(map(len, mags.values())), anomalies.COMMON_WEIGHT
    usual = [sum(part[k] * len(mags[k]) for k in mags) / total for part in (centre, width)]
    assert len(got) == len(rows)
    for r in got:
        g, item = r["quantity_change_gross_weight"], r["inventory_id"]
        if g is None or g == 0:
            assert r["gross_score"] == (None if g is None else 0)
            continue
        n = len(mags[item])
        middle = (centre[item] * n + usual[0] * weight) / (n + weight)
        spread = (width[item] * n + usual[1] * weight) / (n + weight)
        expected = abs(math.log10(abs(float(g))) - middle) / max(spread, anomalies.MIN_SPREAD)
        assert r["gross_score"] == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_a_slipped_digit_stands_out(spark, scratch):
    # A made-up item with steady draws and one that is a thousand times too large.
    moves = [("7-1", None, D("-1.0"), None, D("-12.50"), None)] * 30 + [("7-1", None, D("-1.0"), None, D("-12500.00"), None)]
    spark.createDataFrame(moves, RAW_TABLES["product_changes"]).write.parquet(f"{scratch}/product_changes.parquet")
    flagged = anomalies.movement_anomaly_scores(spark, scratch).where("is_outlier").collect()
    assert [r["quantity_change_gross_weight"] for r in flagged] == [D("-12500.00")]
