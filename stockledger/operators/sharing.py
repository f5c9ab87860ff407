"""Shares contested stock out so that as much demand as possible is covered.

Pools of stock serve takers, and a taker may draw on several pools. The greatest
total is a maximum flow. It is found for all groups of pools and takers at once,
in rounds over one table of links: what a pool has left, or a taker has too
much of, moves one step along the shortest way to a taker who still lacks
something. A taker who is full makes room by handing units back to another pool.
Rounds end when nothing that is left can reach anybody in need. Their number
follows the length of such ways, not the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.session import Stages

BEFORE = (Window.unboundedPreceding, -1)


def _with_distances(stages: Stages, links: DataFrame) -> DataFrame | None:
    """Links with the steps from each pool and taker to the nearest taker in need; None when no surplus can reach one.

    Distances are worked out only as far as the nearest surplus.
    """
    pool, taker = Window.partitionBy("pool"), Window.partitionBy("taker")
    surplus = {"left": F.col("stock") - F.sum("units").over(pool), "over": F.sum("units").over(taker) - F.col("wanted")}
    start = {"pool_steps": F.lit(None).cast("int"), "taker_steps": F.when(F.col("over") < 0, 0)}
    current, known = stages.keep(links.withColumns(surplus).withColumns(start)), (0, 0)
    while True:
        reached = current.withColumn("pool_steps", F.coalesce("pool_steps", F.min("taker_steps").over(pool) + 1))
        held = F.when(F.col("units") > 0, F.col("pool_steps"))
        following = stages.keep(reached.withColumn("taker_steps", F.coalesce("taker_steps", F.min(held).over(taker) + 1)))
        stages.drop(current)
        current = following
        movable = "(left > 0 and pool_steps is not null) or (over > 0 and taker_steps is not null)"
        *counts, found = current.agg(F.count("pool_steps"), F.count("taker_steps"), F.count(F.when(F.expr(movable), 1))).first()
        if found:
            return current
        if tuple(counts) == known:
            stages.drop(current)
            return None
        known = tuple(counts)


def _moved(links: DataFrame) -> DataFrame:
    """One step of every surplus towards a taker in need."""
    pool, taker = Window.partitionBy("pool"), Window.partitionBy("taker")
    # A taker in need gets what it lacks; one on the way to others takes all and passes it on.
    onward = (F.col("left") > 0) & (F.col("taker_steps") == F.col("pool_steps") - 1)
    room = F.when(onward, F.when(F.col("taker_steps") == 0, -F.col("over")).otherwise(F.col("left"))).otherwise(0)
    back = (F.col("over") > 0) & (F.col("pool_steps") == F.col("taker_steps") - 1)
    loose = F.when(back, F.col("units")).otherwise(0)
    sized = links.withColumns({"room": room, "loose": loose})
    earlier = {
        "room_before": F.coalesce(F.sum("room").over(pool.orderBy(F.desc("room"), "taker").rowsBetween(*BEFORE)), F.lit(0)),
        "loose_before": F.coalesce(F.sum("loose").over(taker.orderBy(F.desc("loose"), "pool").rowsBetween(*BEFORE)), F.lit(0)),
    }
    given = F.greatest(F.lit(0), F.least("room", F.col("left") - F.col("room_before")))
    returned = F.greatest(F.lit(0), F.least("loose", F.col("over") - F.col("loose_before")))
    return sized.withColumns(earlier).select("pool", "taker", "stock", "wanted", (F.col("units") + given - returned).alias("units"))


def share_out(links: DataFrame) -> DataFrame:
    """Units each taker gets, (taker, covered), with the greatest possible total.

    ``links`` has one row per pool and taker that may draw on it: pool, taker,
    and as whole numbers the pool's stock and what the taker wanted. No pool
    gives more than its stock and no taker gets more than it wanted. Links
    with a NULL, without stock or without demand give nothing; repeated links
    count once. Takers without any link left are not returned.
    """
    stages = Stages(links.sparkSession)
    useful = links.where("pool is not null and taker is not null and stock > 0 and wanted > 0")
    once = useful.groupBy("pool", "taker").agg(F.max("stock").cast("long").alias("stock"), F.max("wanted").cast("long").alias("wanted"))
    current = stages.keep(once.withColumn("units", F.lit(0).cast("long")))
    while (distant := _with_distances(stages, current)) is not None:
        following = stages.keep(_moved(distant))
        stages.drop(distant)
        stages.drop(current)
        current = following
    # What a full taker could not pass on stays unused.
    return current.groupBy("taker").agg(F.least(F.max("wanted"), F.sum("units")).alias("covered"))
