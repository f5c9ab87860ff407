"""What a chain of quality filters removes, in every order the filters could run in.

Filters overlap, so how much one of them removes depends on those that ran
before it. The audit answers this for all orders at once. A document matters
only through the set of filters that it fails, its mask: documents are counted
by mask, and the few counted cells are folded across an array of all orders.
Each cell yields one weighted entry for each step of each order, and entries at
the same place are summed.

The filters, each of which tells when a document fails:

* A: it has under 200 words.
* B: under half of its words are distinct.
* C: over 3% of its characters are the capitals A-Z.
* D: it holds one of ``#$%&*|``.
* E: a document with a smaller key has the same text.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.operators.skew import join_per_key

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
BLANKS = r"[ \t-\r]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def _text_mask(text: Column) -> Column:
    """The bits of the filters A to D that a text fails."""
    words = F.filter(F.split(text, BLANKS), lambda word: word != "")
    # One struct, so that the words are split once for both counts.
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = {
        "A": sizes["all"] < MIN_WORDS,
        "B": 100 * sizes["distinct"].cast("long") < MIN_DISTINCT_PERCENT * sizes["all"].cast("long"),
        "C": 100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }
    return sum((F.when(failed, _bit(name)).otherwise(0) for name, failed in fails.items()), F.lit(0))


def _cells(documents: DataFrame, labels: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """Documents counted by part and mask: (part, mask, n, good, toxic)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        _text_mask(whole).alias("mask"),
        F.unhex(F.sha2(whole, 256)).alias("digest"),
    )
    marks = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    marked = join_per_key(rows, marks, "key", "left").select(
        "part", "mask", "digest", "key", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    )
    # Copies shrink to one row for each kind of copy before they meet, so a text
    # that makes up much of the corpus is no large group anywhere.
    kind = ["digest", "part", "mask", "good", "toxic"]
    kinds = marked.groupBy(*kind, "key").agg(F.count("*").alias("n")).groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min("key").alias("key"), F.min_by("n", "key").alias("at_key"), F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("unkeyed")
    )
    placed = kinds.withColumn("first", F.min("key").over(Window.partitionBy("digest")))
    passing = F.coalesce("unkeyed", F.lit(0)) + F.when(F.col("key") == F.col("first"), F.col("at_key")).otherwise(0)
    split = F.array(
        F.struct(F.col("mask"), passing.alias("n")),
        F.struct((F.col("mask") + _bit("E")).alias("mask"), (F.col("n") - passing).alias("n")),
    )
    cells = placed.select("part", "good", "toxic", F.explode(split).alias("cell"))
    n = F.col("cell.n")
    return cells.groupBy("part", F.col("cell.mask").alias("mask")).agg(
        F.sum(n).alias("n"),
        F.sum(F.when(F.col("good"), n).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic"),
    )


def _fold(order: Column) -> Column:
    """One weighted entry for each filter of an order, in turn, for the cell at hand."""
    mask, n, none = F.col("mask"), F.col("n"), F.lit(0).cast("long")

    def step(done: Column, bit: Column) -> Column:
        fails = mask.bitwiseAND(bit) != 0
        first = fails & ~done["gone"]
        entry = F.struct(
            F.when(done["gone"] | fails, none).otherwise(n).alias("kept"),
            F.when(first, n).otherwise(none).alias("removed"),
            F.when(fails & done["gone"], n).otherwise(none).alias("redundant"),
            F.when(mask == bit, n).otherwise(none).alias("unique_fails"),
            F.when(first, F.col("good")).otherwise(none).alias("good_lost"),
            F.when(first, F.col("toxic")).otherwise(none).alias("toxic_lost"),
        )
        return F.struct((done["gone"] | fails).alias("gone"), F.concat(done["steps"], F.array(entry)).alias("steps"))

    empty = f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>"
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(empty).alias("steps"))
    return F.aggregate(order, start, step, lambda done: done["steps"])


def audit_filters(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang"
) -> DataFrame:
    """Counts for every part of the corpus, order of the five filters, and step of the order.

    Returns (part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley): documents left after the step, removed by
    it, failing its filter but removed earlier, failing no other filter, and
    removed though labelled good or toxic. ``shapley`` is what the step's
    filter removes in total over all orders.

    A NULL text counts as empty and a NULL part as ''. ``labels`` holds the key,
    ``quality`` and ``toxic``; of several labels of a key, one that says 1 is
    enough, and unlabelled documents are neither good nor toxic. Rows with equal
    keys and texts do not repeat each other, and rows without a key never fail
    E. Every part has all 600 rows; an empty table gives none.
    """
    names = ["".join(order) for order in permutations(FILTERS)]
    orders = F.from_json(F.lit(json.dumps([[_bit(name) for name in order] for order in names])), "array<array<int>>")
    folded = _cells(documents, labels, key, text, part).select("part", F.posexplode(F.transform(orders, _fold)).alias("order", "steps"))
    entries = folded.select("part", "order", F.posexplode("steps").alias("at", "entry"))
    sums = entries.groupBy("part", "order", "at").agg(*[F.sum(f"entry.{c}").alias(c) for c in COUNTS])
    named = sums.select(
        "part",
        F.element_at(F.split(F.lit(",".join(names)), ","), F.col("order") + 1).alias("filter_order"),
        (F.col("at") + 1).alias("step"),
        *COUNTS,
    ).withColumn("_filter", F.col("filter_order").substr(F.col("step"), F.lit(1)))
    shares = named.groupBy("part", "_filter").agg(F.sum("removed").alias("shapley"))
    return named.join(shares, ["part", "_filter"]).select("part", "filter_order", "step", *COUNTS, "shapley")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The filters' interaction over all documents, by language."""
    return audit_filters(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
