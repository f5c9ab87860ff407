"""Mixing of sources to target weights by weighted fair queueing.

Each source queues its documents in a random but fixed order, a second time
after the first when its target asks for repeats. A copy's virtual finish time
is the number of words its source has sent up to and including it, divided by
the source's target. Sorting all copies by finish time interleaves the sources
in proportion, and cutting the order at the total budget ends each one near its
target.

The order inside a source follows a hash, so what a source contributes is
described by one cut-off: the pass it reached and the last hash of that pass.
Documents are then chosen by comparing their hash with the cut-off of their
source, and texts never leave their partition. Running sums are taken in hash
ranges and carried from range to range, so no source has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.session import materialize

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
# Times that a source may be read in full.
PASSES = 2
SEED = 17
# Ranges per source, and of virtual time, within which sums run.
RANGES = 4096

WORD = r"[^ \t-\r]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def queue_order(key: str, text: str, seed: int) -> Column:
    """The hash that orders a source's documents; rows without a key go by their text."""
    return F.when(F.col(key).isNotNull(), F.xxhash64(F.lit(seed), key)).otherwise(F.xxhash64(F.lit(seed), text))


def source_targets(
    sizes: DataFrame, weights: tuple = WEIGHTS, budget_share: float = BUDGET_SHARE, passes: int = PASSES
) -> DataFrame:
    """Words wanted from each source: (source, source_size, target).

    ``weights`` are dealt to the sources in code point order, NULL last, over
    and over. A source stops at ``passes`` times its size, and the rest shares
    what is left by weight. The table has one row per source.
    """
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    listed = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", F.lit(passes) * F.col("source_size"))
        .withColumn("room", F.col("limit") / F.col("weight"))
    )
    # Sources fill up in order of their room per weight; the first that does not fill sets the level.
    full_before = F.coalesce(F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(budget_share) * F.sum("source_size").over(every) - full_before) / weight_left
    return (
        listed.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(every))
        .select(
            "source",
            "source_size",
            F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), "limit")).cast("double").alias("target"),
        )
    )


def queue_cutoffs(sizes: DataFrame, targets: DataFrame, passes: int = PASSES) -> DataFrame:
    """Where each source's queue is cut: (source, source_size, target, last_pass, last_place).

    ``sizes`` has source, size and place, the hash that orders the queue. A
    source that sends nothing has NULL cut-offs.
    """
    span = F.shiftright("place", 64 - (RANGES.bit_length() - 1))
    queued = sizes.withColumn("span", span)
    # Equal places end together, so the cut-off never splits repeated rows.
    inside = Window.partitionBy("source", "span").orderBy("place")
    carried = queued.groupBy("source", "span").agg(F.sum("size").alias("span_size"))
    before = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select(
        F.col("source").alias("s"), F.col("span").alias("p"), F.coalesce(F.sum("span_size").over(before), F.lit(0)).alias("carry")
    )
    places = (
        queued.withColumn("sent", F.sum("size").over(inside))
        .join(carried, F.col("source").eqNullSafe(F.col("s")) & (F.col("span") == F.col("p")))
        .groupBy("source", "place")
        .agg(F.max(F.col("sent") + F.col("carry")).alias("sent"), F.sum("size").alias("size"))
    )
    named = targets.withColumnRenamed("source", "s")
    copies = (
        places.join(named, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(passes))))
        .withColumn("sent", F.col("sent") + (F.col("pass") - 1) * F.col("source_size"))
        # Every source reaches its target with copies that begin before time 1.
        .where(F.col("sent") - F.col("size") < F.col("target"))
        .select("source", "pass", "place", "size", (F.col("sent") / F.col("target")).alias("finish"))
        .withColumn("span", F.floor(F.least("finish", F.lit(1.0)) * RANGES))
    )
    budget = targets.select(F.sum("target")).scalar()
    ahead = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        copies.groupBy("span")
        .agg(F.sum("size").alias("span_size"))
        .select("span", F.coalesce(F.sum("span_size").over(ahead), F.lit(0)).alias("carry"))
    )
    order = Window.partitionBy("span").orderBy("finish")
    last = (
        copies.withColumn("total", F.sum("size").over(order))
        .join(carry, "span")
        .where(F.col("total") + F.col("carry") <= budget + F.lit(0.5))
        .groupBy("source")
        .agg(F.max(F.struct("pass", "place")).alias("last"))
        .select(F.col("source").alias("s"), "last")
    )
    return targets.join(last, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", F.col("last.pass").alias("last_pass"), F.col("last.place").alias("last_place")
    )


def times_taken(place: Column) -> Column:
    """How often a document at ``place`` is in the mix, next to its source's cut-off."""
    full = F.col("last_pass") - 1
    return F.coalesce(full + (place <= F.col("last_place")).cast("int"), F.lit(0))


def plan_mix(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    passes: int = PASSES,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents and the cut-off of each source's queue.

    The sizes are stored, so texts are read once. Equal inputs give equal
    plans, however they are partitioned. NULL texts have size 0, and documents
    without a source form a source of their own.
    """
    sizes = materialize(
        documents.select(
            F.col(key).alias("key"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
            queue_order(key, text, seed).alias("place"),
        )
    )
    # Stored, the tables of one row per source have a known size, and joins broadcast them while it is small.
    targets = materialize(source_targets(sizes, weights, budget_share, passes))
    return sizes, materialize(queue_cutoffs(sizes, targets, passes))


def mix_sources(documents: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The mixed documents: each row as often as its source's queue took it.

    All columns are kept. An empty table gives an empty mix. ``options`` are
    those of ``plan_mix``.
    """
    seed = options.get("seed", SEED)
    _, cutoffs = plan_mix(documents, key, text, source, **options)
    # The row travels as one column, so its names cannot clash with those of the cut-offs.
    rows = documents.select(F.struct("*").alias("row"))
    named = cutoffs.select(F.col("source").alias("queue"), "last_pass", "last_place")
    times = times_taken(queue_order(f"row.{key}", f"row.{text}", seed))
    return (
        rows.join(named, F.col(f"row.{source}").eqNullSafe(F.col("queue")))
        .withColumn("times", times)
        .where("times > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "times")))
        .select("row.*")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document, next to its source's size and target."""
    sizes, cutoffs = plan_mix(spark.read.parquet(f"{root}/documents.parquet"))
    joined = sizes.join(cutoffs.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    taken = (times_taken(F.col("place")) * F.col("size")).cast("long")
    return joined.select(F.col("key").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))
