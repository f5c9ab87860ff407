"""Suggested SKUs for stock that no tier report shows, learned from how other stock is described."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.functions.expressions import TIERS, normalized_name, tier_sku_column
from stockledger.operators.ledger import open_records
from stockledger.operators.skew import join_per_key
from stockledger.plans.inputs import Inputs
from stockledger.session import materialize

# One item in so many is left out of training to measure how far confidence can be trusted.
HELD_OUT = 5
# Suggestions are made from the confidence on at which this share of them is right.
PRECISION = 0.9
# Weight of a word that a SKU's stock has never been described with.
UNSEEN = 0.05
# About as many texts and SKUs of a word are compared in one group; these take some 10 MB.
BLOCK = 16384


def _words(description: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(normalized_name(description), r"[^\p{L}\p{N}.]+")), "")


def described(records: DataFrame) -> DataFrame:
    """Records with ``words`` of their description and ``marks``, which tell the tiers of one product apart."""
    marks = F.array(*[F.concat(F.lit(f"{c}: "), F.coalesce(normalized_name(c), F.lit(""))) for c in ("stage", "unit")])
    return records.withColumns({"words": F.coalesce(_words(F.col("product_description")), F.array().cast("array<string>")), "marks": marks})


def _profiles(examples: DataFrame) -> DataFrame:
    """One row per SKU: its number of ``items``, and how many of them each of its ``features`` (words and marks) was ``seen`` with."""
    sizes = examples.groupBy("internal_sku").agg(F.sum("n").alias("items"))
    features = examples.select("internal_sku", "n", F.explode(F.concat("words", "marks")).alias("feature"))
    seen = features.groupBy("internal_sku", "feature").agg(F.sum("n").alias("seen"))
    lists = seen.groupBy("internal_sku").agg(F.collect_list(F.struct("feature", "seen")).alias("features"))
    return lists.join(sizes, "internal_sku").select("internal_sku", "items", F.col("features.feature").alias("features"), F.col("features.seen").alias("seen"))


def _best_of_block(texts: pa.Table, rivals: pa.Table) -> pa.Table:
    """For each text the best SKU of a block, its score, and the likelihood of the whole block relative to it."""
    if not texts.num_rows or not rivals.num_rows:
        return texts.select(["words", "marks"]).slice(0, 0).append_column("internal_sku", rivals["internal_sku"].slice(0, 0)).append_column(
            "score", pa.array([], pa.float64())).append_column("weight", pa.array([], pa.float64()))
    rivals = rivals.sort_by("internal_sku").combine_chunks()
    items = rivals["items"].to_numpy().astype(float)
    unseen = np.log(UNSEEN / (items + 2 * UNSEEN))
    owners = np.repeat(np.arange(len(items)), pc.list_value_length(rivals["features"]).to_numpy())
    gains = np.log(1 + pc.list_flatten(rivals["seen"]).to_numpy() / UNSEEN)
    features = pc.list_flatten(rivals["features"]).combine_chunks().dictionary_encode()
    codes = features.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    cuts = np.flatnonzero(np.diff(codes[order])) + 1
    holders = dict(zip(features.dictionary.to_pylist(), zip(np.split(owners[order], cuts), np.split(gains[order], cuts))))
    best = []
    for words, marks in zip(texts["words"].to_pylist(), texts["marks"].to_pylist()):
        fit = np.log(items) + (len(words) + len(marks)) * unseen
        for feature in (*words, *marks):
            if feature in holders:
                at, gain = holders[feature]
                fit[at] += gain
        # Equal scores stay equal in whatever order they were summed; the smallest SKU then comes first.
        first = int(np.argmax(np.round(fit, 9)))
        best.append((first, round(float(fit[first]), 9), float(np.exp(fit - fit[first]).sum())))
    first, score, weight = zip(*best)
    found = texts.select(["words", "marks"]).append_column("internal_sku", rivals["internal_sku"].take(pa.array(first)))
    return found.append_column("score", pa.array(score)).append_column("weight", pa.array(weight))


def classify(texts: DataFrame, examples: DataFrame) -> DataFrame:
    """The likeliest SKU of each text by naive Bayes: (words, marks, suggested_sku, confidence).

    ``examples`` has ``words``, ``marks``, ``internal_sku`` and ``n``, the number of items
    with these. SKUs that share a text's rarest known word are compared; a text
    without a known word gets no row.

    The texts and the SKUs of a word meet in blocks. A text leaves a block with one
    row, so pairs of a text and a SKU are neither shuffled nor stored.
    """
    profiles = materialize(_profiles(examples))
    named = profiles.select("internal_sku", F.explode("features").alias("feature"))
    spread = named.groupBy("feature").agg(F.count("*").alias("skus"))
    known = texts.select("words", "marks", F.explode("words").alias("feature")).join(spread, "feature")
    rarest = known.groupBy("words", "marks").agg(F.min(F.struct("skus", "feature")).alias("rarest"))
    rarest = materialize(rarest.select("words", "marks", "rarest.*"))

    def blocks(rows: str) -> Column:
        return F.ceil(F.col(rows) / BLOCK).cast("int")

    def one_of(count: str, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.col(count)).cast("int")

    def each_of(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    grid = rarest.groupBy("feature").agg(F.count("*").alias("texts"), F.first("skus").alias("skus"))
    grid = grid.select("feature", blocks("texts").alias("text_blocks"), blocks("skus").alias("sku_blocks"))
    asked = rarest.join(grid, "feature").select("words", "marks", "feature", one_of("text_blocks", "words", "marks").alias("text_block"), each_of("sku_blocks").alias("sku_block"))
    rivals = named.join(grid, "feature").select("internal_sku", "feature", one_of("sku_blocks", "internal_sku").alias("sku_block"), each_of("text_blocks").alias("text_block"))
    block = ["feature", "text_block", "sku_block"]
    sku = examples.schema["internal_sku"].dataType.simpleString()
    tops = asked.groupBy(*block).cogroup(rivals.join(profiles, "internal_sku").groupBy(*block)).applyInArrow(
        _best_of_block, f"words array<string>, marks array<string>, internal_sku {sku}, score double, weight double"
    )
    best = F.max("score").over(Window.partitionBy("words", "marks"))
    shares = tops.withColumn("share", F.col("weight") * F.exp(F.col("score") - best))
    return shares.groupBy("words", "marks").agg(
        F.max(F.struct("score", -F.col("internal_sku")))["col2"].alias("_sku"), (1 / F.sum("share")).alias("confidence")
    ).select("words", "marks", (-F.col("_sku")).alias("suggested_sku"), "confidence")


def _examples(items: DataFrame) -> DataFrame:
    return items.groupBy("words", "marks", "internal_sku").agg(F.count("*").alias("n"))


def held_out_suggestions(items: DataFrame) -> DataFrame:
    """Items that training left out, with what was suggested for them; all records of an item stay together."""
    left_out = F.pmod(F.xxhash64("inventory_id"), F.lit(HELD_OUT)) == 0
    tested = _examples(items.where(left_out))
    return tested.join(classify(tested.select("words", "marks").distinct(), _examples(items.where(~left_out))), ["words", "marks"], "left")


def trusted_confidence(tested: DataFrame, precision: float = PRECISION) -> float:
    """The lowest confidence from which on suggestions for held-out items are right often enough; above 1 if there is none."""
    level = F.floor(F.col("confidence") * 100).alias("level")
    right = F.sum(F.when(F.col("suggested_sku") == F.col("internal_sku"), F.col("n")).otherwise(0)).alias("right")
    # At most 101 rows.
    levels = tested.where(F.col("confidence").isNotNull()).groupBy(level).agg(F.sum("n").alias("n"), right).orderBy(F.desc("level"))
    lowest, total, hits = 1.01, 0, 0
    for row in levels.collect():
        total, hits = total + row["n"], hits + row["right"]
        if hits >= precision * total:
            lowest = row["level"] / 100
    return lowest


def mapped_items(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Described open records: those whose SKU has a tier, and those without such a SKU."""
    skus = inputs.gtin_skus.select(F.explode(F.array(*[tier_sku_column(tier) for tier in TIERS])).alias("internal_sku"))
    mapped = skus.where(F.col("internal_sku").isNotNull()).distinct()
    records = described(open_records(inputs.product_log))
    return join_per_key(records, mapped, "internal_sku", "left_semi"), join_per_key(records, mapped, "internal_sku", "left_anti")


def missing_sku_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Open stock without a SKU of any tier, with the SKU that its description, stage and unit point to.

    ``suggested_sku`` is NULL where no suggestion is likely enough: on items with a known
    SKU that the model had not seen, nine in ten suggestions of at least the confidence
    used were right.
    """
    known, unknown = mapped_items(Inputs(spark, root))
    examples = materialize(known.select("inventory_id", "words", "marks", "internal_sku"))
    enough = trusted_confidence(held_out_suggestions(examples))
    found = classify(unknown.select("words", "marks").distinct(), _examples(examples)).where(F.col("confidence") >= enough)
    return unknown.join(found, ["words", "marks"], "left").select(
        "inventory_id", "time", "internal_sku", "product_description", "stage", "unit", "suggested_sku", "confidence"
    )
