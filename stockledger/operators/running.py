"""Running totals per key, split by day so no key is one task.

A window partitioned only by item id would put every movement of a very busy
item into a single task. Instead each key's timeline is cut into calendar
days: a window inside (key, day) gives the running value within the day, and
a second window over the per-day totals of the key (one row per active day,
so bounded by the calendar, not by the data volume) gives the carry from all
earlier days. Only the rows themselves are shuffled once, by (key, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.expressions import exact_sum, exact_window_sum

DAY = "_day"


def running_sums(rows: DataFrame, key: str, time: str, values: dict[str, int]) -> DataFrame:
    """Add ``running_<v>``: the sum of ``v`` over the key's rows at or before ``time``.

    ``values`` maps each decimal column to its scale. Rows at equal times
    share their total, and NULL values count as 0.
    """
    rows = rows.withColumn(DAY, F.to_date(time))
    within = Window.partitionBy(key, DAY).orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for v in values:
        rows = rows.withColumn(f"_in_{v}", F.coalesce(exact_window_sum(v, values[v], within), F.lit(0)))
    daily = rows.groupBy(key, DAY).agg(*[exact_sum(v, s).alias(f"_day_{v}") for v, s in values.items()])
    before = Window.partitionBy(key).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    carry = daily.select(
        key, DAY, *[F.coalesce(exact_window_sum(f"_day_{v}", values[v], before), F.lit(0)).alias(f"_carry_{v}") for v in values]
    )
    out = rows.join(carry, [key, DAY], "inner")
    for v in values:
        out = out.withColumn(f"running_{v}", F.col(f"_carry_{v}") + F.col(f"_in_{v}"))
    return out.drop(DAY, *[f"_in_{v}" for v in values], *[f"_carry_{v}" for v in values])


FAR_FUTURE = "9999-12-31"


def interval_positions(
    rows: DataFrame, key: str, bucket: str, order: list, qty: str, scale: int
) -> DataFrame:
    """Lay each key's rows end to end in ``order``: add ``pos_start`` and ``pos_end``.

    Row i of a key covers [sum of the quantities before it, that plus its own).
    ``bucket`` is a coarse column consistent with ``order`` (e.g. the month
    of the ordering date); the prefix sum runs inside (key, bucket) and a
    carry over the key's buckets adds everything before, so a key with very
    many rows is still spread over many tasks.
    """
    within = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_start", F.coalesce(exact_window_sum(qty, scale, within), F.lit(0)))
    totals = rows.groupBy(key, bucket).agg(exact_sum(qty, scale).alias("_bucket_total"))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(key, bucket, F.coalesce(exact_window_sum("_bucket_total", scale, before), F.lit(0)).alias("_carry"))
    out = rows.join(carry, [key, bucket], "inner")
    start = (F.col("_carry") + F.col("_in_start")).cast("decimal(20,2)")
    return out.withColumn("pos_start", start).withColumn("pos_end", (start + F.col(qty)).cast("decimal(20,2)")).drop(
        "_in_start", "_carry"
    )
