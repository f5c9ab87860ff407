"""Shared stock: against augmenting paths on small graphs, and a hand-worked case."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from stockledger.operators.sharing import share_out
from stockledger.plans.sharing import shared_stock_coverage
from tests.conftest import data_dir

SCHEMA = "pool string, taker string, stock long, wanted long"


def greatest_total(links):
    """Units that can be covered, by sending one unit after another along any way that is free."""
    stock, wanted = {p: s for p, _, s, _ in links}, {t: w for _, t, _, w in links}
    units, total = defaultdict(int), 0

    def send(pool, seen):
        for p, taker, _, _ in links:
            if p == pool and taker not in seen:
                seen.add(taker)
                givers = [q for q in stock if units[q, taker] > 0 and q != pool]
                if wanted[taker] > 0:
                    wanted[taker] -= 1
                elif (other := next((q for q in givers if send(q, seen)), None)) is not None:
                    units[other, taker] -= 1
                else:
                    continue
                units[pool, taker] += 1
                return True
        return False

    for pool in stock:
        while stock[pool] and send(pool, set()):
            stock[pool] -= 1
            total += 1
    return total


def test_totals_are_the_greatest_possible(spark):
    random.seed(3)
    graphs = {}
    for n in range(60):
        stock = [random.randrange(1, 9) for _ in range(random.randrange(1, 7))]
        wanted = [random.randrange(1, 9) for _ in range(random.randrange(1, 7))]
        pairs = {(random.randrange(len(stock)), random.randrange(len(wanted))) for _ in range(random.randrange(2, 16))}
        graphs[n] = [(f"{n} p{p}", f"{n} t{t}", stock[p], wanted[t]) for p, t in sorted(pairs)]
    # A chain in which the last taker is served only if all others change their pool.
    graphs[60] = [(f"60 p{p}", f"60 t{t}", 5, 5) for p in range(6) for t in (p - 1, p) if t >= 0]
    links = [link for graph in graphs.values() for link in graph]
    got = share_out(spark.createDataFrame(links, SCHEMA)).collect()
    wanted = {taker: w for _, taker, _, w in links}
    assert all(0 <= r.covered <= wanted[r.taker] for r in got)
    totals = defaultdict(int)
    for row in got:
        totals[int(row.taker.split()[0])] += row.covered
    assert dict(totals) == {n: greatest_total(graph) for n, graph in graphs.items()}


def test_a_shared_pool_goes_to_whoever_has_no_other(spark):
    links = [("a", "x", 10, 10), ("a", "y", 10, 10), ("b", "y", 7, 10), ("b", "y", 7, 10), ("c", "z", 0, 5), (None, "x", 9, 10)]
    got = {r.taker: r.covered for r in share_out(spark.createDataFrame(links, SCHEMA)).collect()}
    assert sum(got.values()) == 17 and set(got) == {"x", "y"}
    assert share_out(spark.createDataFrame([], SCHEMA)).count() == 0


def test_coverage_stays_within_orders_and_stock(spark):
    for folder in ("sf0.01", "odd"):
        found = shared_stock_coverage(spark, data_dir(folder)).cache()
        assert found.count() == found.select("gtin").distinct().count() > 0
        assert found.where("covered_units < 0 or covered_units > open_units or open_units <= 0 or group_gtin > gtin").count() == 0
        sums = found.groupBy("group_gtin").agg(F.sum("open_units").alias("o"), F.sum("covered_units").alias("c"), F.max("group_open").alias("go"), F.max("group_covered").alias("gc"))
        assert sums.where("o != go or c != gc").count() == 0
        assert found.where("covered_units > 0").count() > 0
