"""Hot-key handling for joins whose key can be heavily skewed.

One item can carry a large share of all movements (a bulk item drawn from
constantly). A plain sort-merge join on the item id would send all of its rows
to one task. Instead the hot keys are found first with a partially aggregated
count, and each hot key is split into several pieces: rows of the large side
get a salt from a hash of their own columns, and the few rows of the small side
that share the key are copied once per piece. Keys that are not hot keep salt 0
and are joined as usual.

The hot-key list is bounded by construction: only keys holding more than
1/pieces of the rows qualify, so at most ``pieces`` keys are returned to the
driver, and they travel as a literal map inside the plan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SKEW_SETTING = "stockledger.skew.enabled"
PIECES_SETTING = "stockledger.skew.pieces"


@dataclass(frozen=True)
class HotKeys:
    """Hot join keys and the number of pieces each is split into.

    Rows with a NULL key match nothing, so in outer and anti joins they are
    spread over ``null_pieces`` tasks.
    """

    pieces: dict = field(default_factory=dict)
    null_pieces: int = 1

    def __bool__(self) -> bool:
        return bool(self.pieces) or self.null_pieces > 1

    def _count(self, key: Column) -> Column:
        count = F.when(key.isNull(), F.lit(self.null_pieces)).otherwise(F.lit(1))
        if not self.pieces:
            return count
        literal = F.create_map(*[F.lit(x) for kv in sorted(self.pieces.items()) for x in kv])
        return F.coalesce(literal[key], count)

    def salt_large(self, df: DataFrame, key: str, spread: list[str]) -> DataFrame:
        """Give each row of the large side a salt in [0, pieces(key))."""
        if not self:
            return df.withColumn(SALT, F.lit(0))
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), self._count(F.col(key)))
        return df.withColumn(SALT, salt.cast("int"))

    def copy_small(self, df: DataFrame, key: str) -> DataFrame:
        """Copy each row of the small side once per piece of its key."""
        if not self:
            return df.withColumn(SALT, F.lit(0))
        return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), (self._count(F.col(key)) - 1).cast("int"))))


def find_hot_keys(df: DataFrame, key: str, pieces: int | None = None) -> HotKeys:
    """Keys holding more than a fair share (1/pieces) of the rows of ``df``.

    Each hot key is split into ceil(rows / fair share) pieces. The count is a
    grouped aggregate with map-side combine, so the hot key itself costs no
    skew here.
    """
    spark = df.sparkSession
    if spark.conf.get(SKEW_SETTING, "true").lower() != "true":
        return HotKeys()
    if pieces is None:
        pieces = int(spark.conf.get(PIECES_SETTING, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.select(key).where(F.col(key).isNotNull()).groupBy(key).count()
    # The total is a scalar subquery over the same grouped counts, so both
    # share one scan and one shuffle of partial counts.
    total = counts.select(F.sum("count")).scalar()
    hot = counts.where(F.col("count") * F.lit(pieces) > total).withColumn("_total", total)
    rows = hot.collect()
    if not rows:
        return HotKeys()
    fair = max(1, rows[0]["_total"] // max(1, pieces))
    return HotKeys({r[key]: max(2, math.ceil(r["count"] / fair)) for r in rows})


BROADCAST_ROWS_SETTING = "stockledger.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
_counted: dict[tuple, int] = {}


def _row_count(df: DataFrame) -> int:
    """Row count of a plan, remembered per session while its input files stay the same.

    A table that grows by new files gets a new key and is counted again.
    """
    key = (id(df.sparkSession), df.semanticHash(), tuple(sorted(df.inputFiles())))
    if key not in _counted:
        _counted[key] = df.count()
    return _counted[key]


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has been counted at or below ``max_rows`` rows."""
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, None) or DEFAULT_BROADCAST_ROWS)
    return _row_count(df) <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it below ``max_rows``.

    Lookup catalogs grow with the product range, not with the ledger, but
    nothing bounds them; beyond the limit the planner's shuffle join (with
    adaptive execution) is used instead.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def join_per_key(
    large: DataFrame, small: DataFrame, key: str, how: str = "inner", bound: DataFrame | None = None
) -> DataFrame:
    """Join a large frame with a per-key lookup on ``key``, safe for hot keys.

    ``small`` holds few rows per key (a catalog or a per-key aggregate). It is
    broadcast when a count proves it small; ``bound``, when given, is a frame
    with at least as many rows (the raw catalog a lookup is projected from),
    counted instead so that one count serves every lookup of that catalog.
    Otherwise keys holding more than a fair share of ``large`` are split
    across tasks: their rows of ``large`` are salted and their few rows of
    ``small`` copied to every piece. Works for inner, left, left_semi and
    left_anti joins.
    """
    if is_small(small if bound is None else bound):
        return large.join(F.broadcast(small), key, how)
    hot = find_hot_keys(large, key)
    if how in ("left", "left_anti"):
        hot = HotKeys(hot.pieces, int(large.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if not hot:
        return large.join(small, key, how)
    salted = hot.salt_large(large, key, large.columns)
    copies = hot.copy_small(small, key)
    return salted.join(copies, [key, SALT], how).drop(SALT)
