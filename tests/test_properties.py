"""Property checks on small random ledgers, against a plain Python version of the rule."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockledger.plans import product
from stockledger.schemas import PRODUCT_CHANGES, PRODUCT_LOG
from stockledger.sources.tables import read_table
from tests.conftest import data_dir, rows_of, same_rows

DAY = dt.datetime(2024, 1, 1)
ids = st.sampled_from(["1-1", "2-1", "3-1", None])
times = st.one_of(st.none(), st.integers(0, 5).map(lambda d: DAY + dt.timedelta(days=d)))
units = st.one_of(st.none(), st.integers(-4, 4).map(lambda x: D(x) / 2).map(lambda x: x.quantize(D("0.1"))))
weights = st.one_of(st.none(), st.integers(-400, 400).map(lambda x: (D(x) / 4).quantize(D("0.01"))))
records = st.lists(st.tuples(ids, times, units, weights, st.sampled_from(["Active", "Closed", None])), max_size=6)
movements = st.lists(st.tuples(ids, times, units, weights, weights), max_size=12)


def log_rows(recs):
    return [
        (i, t, u, w, w, D("1.00"), "net", s, 1, "NA", "a", "b", "c", "d", "g", None, None, None)
        for i, t, u, w, s in recs
    ]


def change_rows(moves):
    return [(i, t, u, n, g, None) for i, t, u, g, n in moves]


def expected_sums(recs, moves):
    sums = defaultdict(lambda: {"u": [], "g": [], "n": [], "start": [], "last": []})
    for mi, mt, mu, mg, mn in moves:
        for ri, rt, *_ in recs:
            if mi is not None and mi == ri and mt is not None and rt is not None and mt > rt:
                s = sums[mi]
                s["u"].append(mu)
                s["g"].append(mg)
                s["n"].append(mn)
                s["start"].append(rt)
                s["last"].append(mt)

    def total(values, scale):
        present = [v for v in values if v is not None]
        return None if not present else sum(present).quantize(D(1).scaleb(-scale))

    return [
        (k, total(s["u"], 2), total(s["g"], 2), total(s["n"], 2), min(s["start"]), max(min(s["start"]), max(s["last"])))
        for k, s in sums.items()
    ]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=records, moves=movements)
def test_change_sums_follow_the_rule(spark, recs, moves):
    log = spark.createDataFrame(log_rows(recs), PRODUCT_LOG)
    changes = spark.createDataFrame(change_rows(moves), PRODUCT_CHANGES)
    got = rows_of(product.change_sums_of(log, changes))
    want = [tuple(v.normalize() if isinstance(v, D) else v for v in row) for row in expected_sums(recs, moves)]
    assert same_rows(got, want)
    # Input order and partitioning change nothing.
    shuffled = rows_of(product.change_sums_of(log.repartition(3), changes.repartition(4)))
    assert same_rows(shuffled, got)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=records, moves=movements)
def test_early_movements_change_no_balance(spark, recs, moves):
    log = spark.createDataFrame(log_rows(recs), PRODUCT_LOG)
    base = rows_of(product.balances_of(log, spark.createDataFrame(change_rows(moves), PRODUCT_CHANGES)))
    # Movements dated before every record, or undated, are added: nothing may change.
    early = [(i, DAY - dt.timedelta(days=3), u, g, n) for i, _, u, g, n in moves] + [(i, None, u, g, n) for i, _, u, g, n in moves]
    more = rows_of(product.balances_of(log, spark.createDataFrame(change_rows(moves + early), PRODUCT_CHANGES)))
    assert same_rows(base, more)


def test_csv_sheet_reads_like_parquet(spark, scratch):
    root = data_dir("sf0.001")
    parquet = read_table(spark, root, "planned_shipments")
    # Spaces in statuses and dates are meaningful, so the export keeps them.
    (
        parquet.write.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(f"{scratch}/planned_shipments.csv")
    )
    csv = read_table(spark, scratch, "planned_shipments", fmt="csv")
    assert csv.schema == parquet.schema
    assert same_rows(rows_of(csv), rows_of(parquet))
