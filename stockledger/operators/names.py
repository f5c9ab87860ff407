"""Pairs of names that are within a few typing errors of each other, without comparing all pairs.

A single edit changes at most as many letter pairs of a name as a letter pair
is long. Two names within ``edits`` edits therefore share one of their first few
letter pairs, when each name lists its rarest ones first, and only names that do
are compared. Names too short for this rule meet under a mark of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 2


def _grams(name: Column) -> Column:
    """The letter pairs of a name; repeated ones are numbered, so that each counts."""
    pairs = F.transform(F.sequence(F.lit(1), F.length(name) - 1), lambda at: F.substring(name, at, F.lit(GRAM)))
    pairs = F.when(F.length(name) >= GRAM, pairs).otherwise(F.array().cast("array<string>"))
    return F.transform(pairs, lambda gram, at: F.concat_ws("\n", gram, F.size(F.filter(F.slice(pairs, 1, at), lambda other: other == gram))))


def _signatures(names: DataFrame, edits: int) -> DataFrame:
    """The keys under which each name meets all names that are near enough: (name, side, digits, gram)."""
    grams = names.select("*", F.explode(_grams(F.col("name"))).alias("gram"))
    counted = grams.join(grams.groupBy("gram").agg(F.count("*").alias("names")), "gram")
    order = Window.partitionBy("side", "name").orderBy("names", "gram")
    rarest = counted.withColumn("at", F.row_number().over(order)).where(F.col("at") <= GRAM * edits + 1)
    short = names.where(F.length("name") <= GRAM * (edits + 1) - 1 + edits).withColumn("gram", F.lit(""))
    digits = F.regexp_replace("name", "[^0-9]+", "").alias("digits")
    return rarest.select("side", "name", digits, "gram").union(short.select("side", "name", digits, "gram"))


def near_names(left: DataFrame, right: DataFrame, edits: int = 2) -> DataFrame:
    """All pairs of a ``name`` in both frames that at most ``edits`` edits tell apart: (left_name, right_name, edits).

    An edit inserts, deletes or replaces one character. Digits must agree in
    both names, as sizes tell products apart. NULL names match nothing, and
    repeated names count once.
    """
    names = left.select("name", F.lit("left").alias("side")).union(right.select("name", F.lit("right").alias("side")))
    keys = _signatures(names.where(F.col("name").isNotNull()).distinct(), edits)
    met = keys.where("side = 'left'").select(F.col("name").alias("left_name"), "digits", "gram").join(
        keys.where("side = 'right'").select(F.col("name").alias("right_name"), "digits", "gram"), ["digits", "gram"]
    )
    pairs = met.select("left_name", "right_name").distinct()
    return pairs.withColumn("edits", F.levenshtein("left_name", "right_name", edits)).where(F.col("edits") >= 0)


def misspelt_names(lines: DataFrame, forecast: DataFrame, edits: int = 2) -> DataFrame:
    """Ordered names that no forecast has, each with the forecast names that it may stand for.

    ``lines`` are open order lines and ``forecast`` its planned quantities, both with
    a ``name``. Every pair within ``edits`` edits comes back, with the lines and units
    ordered under the one name and the units planned under the other.
    """
    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(18,1)")

    planned = forecast.where(F.col("name").isNotNull()).groupBy("name").agg(total("qty").alias("forecast_units"))
    ordered = lines.groupBy("name").agg(F.count("*").alias("lines"), total("quantity_unit").alias("open_units")).join(planned, "name", "left_anti")
    pairs = near_names(ordered, planned, edits).withColumnsRenamed({"left_name": "order_name", "right_name": "forecast_name"})
    found = pairs.join(ordered.withColumnRenamed("name", "order_name"), "order_name")
    return found.join(planned.withColumnRenamed("name", "forecast_name"), "forecast_name").select(
        "order_name", "forecast_name", "edits", "lines", "open_units", "forecast_units"
    )
