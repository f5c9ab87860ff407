"""Negative balances: how often movements are shuffled, and items that are cut into days."""

import datetime as dt
from decimal import Decimal

from stockledger.plans import history
from stockledger.schemas import RAW_TABLES

from tests.test_skew import force, restore


def store(spark, root, table, rows):
    names = RAW_TABLES[table].names
    filled = [tuple(row.get(name) for name in names) for row in rows]
    spark.createDataFrame(filled, RAW_TABLES[table]).write.parquet(f"{root}/{table}.parquet")


def ledger_of_two_items(spark, root):
    """Item a falls below zero on its third day, item b never does."""
    opened = dt.datetime(2024, 1, 1)
    store(spark, root, "product_log", [{"inventory_id": i, "time": opened, "number_of_unit": Decimal(5)} for i in "ab"])
    moves = [("a", 1, 8, -3), ("a", 2, 9, 1), ("a", 3, 8, -2), ("a", 3, 10, -2), ("a", 4, 8, 9), ("a", 5, 8, -7), ("b", 3, 8, -5)]
    store(
        spark,
        root,
        "product_changes",
        [{"inventory_id": i, "time": opened + dt.timedelta(days=d, hours=h), "quantity_change_unit": Decimal(n)} for i, d, h, n in moves],
    )
    return ("a", opened, opened + dt.timedelta(days=3, hours=10), Decimal("-1.0"))


def test_days_of_a_busy_item_add_up(spark, scratch):
    expected = ledger_of_two_items(spark, scratch)
    assert [tuple(row) for row in history.negative_balance_episodes(spark, scratch).collect()] == [expected]
    saved = force(spark)
    try:
        assert [tuple(row) for row in history.negative_balance_episodes(spark, scratch).collect()] == [expected]
    finally:
        restore(spark, saved)


def test_movements_are_shuffled_once(spark, scratch, monkeypatch):
    ledger_of_two_items(spark, scratch)
    plans = []
    kept = history.materialize

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return kept(df)

    monkeypatch.setattr(history, "materialize", seen)
    saved = force(spark)
    try:
        history.negative_balance_episodes(spark, scratch).collect()
    finally:
        restore(spark, saved)
    # One shuffle of the movements and one of the opening records.
    assert plans[0].count("Exchange hashpartitioning") == 2
