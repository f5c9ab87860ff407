"""Approximate and sampled jobs against exact answers computed here."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from stockledger.plans import analytics, product
from tests.conftest import data_dir


def exact(root, sql):
    con = duckdb.connect()
    for name in ("product_log", "product_changes", "planned_shipments"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_items_per_sku_within_tolerance(spark, folder):
    root = data_dir(folder)
    truth = dict(exact(root, "SELECT internal_sku, count(DISTINCT inventory_id) FROM product_log WHERE internal_sku IS NOT NULL GROUP BY 1"))
    got = {r["internal_sku"]: r["items_approx"] for r in analytics.approx_items_per_sku(spark, root).collect()}
    assert set(got) == set(truth)
    errors = [abs(got[k] - v) / max(v, 1) for k, v in truth.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_receivers_per_region_within_tolerance(spark):
    root = data_dir("sf0.1")
    truth = dict(
        exact(root, "SELECT excised_for, count(DISTINCT ship_to) FROM planned_shipments WHERE lower(status) = 'not started' GROUP BY 1")
    )
    got = {r["cra"]: r["receivers_approx"] for r in analytics.approx_receivers_per_region(spark, root).collect()}
    assert set(got) == set(truth)
    for k, v in truth.items():
        assert abs(got[k] - v) <= 0.10 * max(v, 1)


def test_movement_quantiles_have_the_right_rank(spark):
    root = data_dir("sf0.1")
    values = defaultdict(list)
    for month, size in exact(
        root,
        "SELECT date_trunc('month', time), abs(quantity_change_gross_weight) FROM product_changes "
        "WHERE time IS NOT NULL AND quantity_change_gross_weight IS NOT NULL",
    ):
        values[month.date() if hasattr(month, "date") else month].append(size)
    got = analytics.movement_size_quantiles(spark, root).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[r["month"]])
        n = len(vals)
        assert r["rows"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            lo = vals.index(r[col])
            hi = n - 1 - vals[::-1].index(r[col])
            # Some occurrence of the value has a rank within 0.01 n of the exact rank.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_hitters_are_exact(spark):
    root = data_dir("sf0.1")
    total = exact(root, "SELECT count(*) FROM product_changes WHERE inventory_id IS NOT NULL")[0][0]
    counts = dict(exact(root, "SELECT inventory_id, count(*) FROM product_changes WHERE inventory_id IS NOT NULL GROUP BY 1"))
    got = {r["inventory_id"]: r["share"] for r in analytics.heavy_hitter_items(spark, root).collect()}
    assert set(got) == {k for k, v in counts.items() if v / total >= 0.01}
    for k, share in got.items():
        assert share == pytest.approx(counts[k] / total, abs=1e-3)


def test_cycle_count_sample_is_a_repeatable_bernoulli_sample(spark):
    root = data_dir("sf0.1")
    candidates = Counter(
        tuple(r) for r in product.product_inventory_report(spark, root).where("product_status = 'in-vault'").collect()
    )
    first = Counter(tuple(r) for r in analytics.cycle_count_sample(spark, root, fraction=0.2).collect())
    second = Counter(tuple(r) for r in analytics.cycle_count_sample(spark, root, fraction=0.2).collect())
    expected = 0.2 * sum(candidates.values())
    assert expected >= 400
    assert first == second
    assert not (first - candidates)
    assert abs(sum(first.values()) - expected) <= 0.2 * expected
    assert math.isclose(sum(first.values()) / sum(candidates.values()), 0.2, abs_tol=0.04)
