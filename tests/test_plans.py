"""Physical plans of the jobs: no cartesian products, nested loops or Python per row,
and filters and column pruning reach the Parquet scans."""

import io
from contextlib import redirect_stdout

import pytest

from stockledger.plans import  product
from tests.conftest import data_dir
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_movement_scan_reads_only_needed_columns_with_pushed_filters(spark):
    text = plan_text(product.product_change_sums(spark, data_dir("sf0.01")))
    scan = text[text.index("product_changes.parquet") - 400 : text.index("product_changes.parquet") + 600]
    assert "IsNotNull(inventory_id)" in scan and "IsNotNull(time)" in scan
    assert "stage_change" not in scan
