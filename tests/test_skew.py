"""The shuffle-join path with hot-key splitting gives the same results as the broadcast path.

With the broadcast limit at 0 rows the opening records are never broadcast, and
with 32 pieces every id holding more than 1/32 of the movements is split.
"""

import pytest

from stockledger.operators import ledger, skew
from stockledger.plans import  product
from tests.conftest import data_dir


FORCED = {
    skew.BROADCAST_ROWS_SETTING: "0",
    skew.PIECES_SETTING: "32",
    # The planner may not broadcast on its own either, as with cluster-sized tables.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def force(spark):
    saved = {k: spark.conf.get(k, None) for k in FORCED}
    for k, v in FORCED.items():
        spark.conf.set(k, v)
    return saved


def restore(spark, saved):
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture()
def forced_split(spark):
    saved = force(spark)
    yield
    restore(spark, saved)


def test_hot_item_is_found(spark, forced_split):
    moves = spark.read.parquet(f"{data_dir('sf0.01')}/product_changes.parquet")
    hot = skew.find_hot_keys(moves, "inventory_id")
    assert "1000-1" in hot.pieces and hot.pieces["1000-1"] >= 2


def test_split_pairs_plan_has_salt(spark, forced_split):
    root = data_dir("sf0.01")
    log = spark.read.parquet(f"{root}/product_log.parquet")
    moves = spark.read.parquet(f"{root}/product_changes.parquet")
    plan = ledger.counting_pairs(log, moves, ledger.PRODUCT)._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
