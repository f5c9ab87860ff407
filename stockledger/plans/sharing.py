"""What stock can really cover when several products draw on the same SKUs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.expressions import exact_sum
from stockledger.operators.graph import bipartite_components
from stockledger.operators.sharing import share_out
from stockledger.plans.inputs import Inputs
from stockledger.plans.supply import ordered_gtins, stock_on_hand
from stockledger.schemas import D18_1
from stockledger.session import materialize, resolve_as_of


def shared_stock_coverage(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per ordered GTIN, the open units that labelled and packaged stock can cover, each unit given out once.

    The demand plan shows a SKU's stock to every GTIN that uses it. Here it is
    one pool, shared out so that the total over all GTINs is the greatest
    possible. GTINs connected through shared SKUs form a group, named by its
    smallest GTIN; its totals hold however contested stock is shared within.
    """
    as_of = resolve_as_of(spark, as_of)
    inputs = Inputs(spark, root)
    open_units = F.coalesce(exact_sum("quantity_unit", 1), F.lit(0)).cast(D18_1).alias("open_units")
    opened = materialize(ordered_gtins(inputs).groupBy("gtin").agg(open_units).where("open_units > 0"))
    skus = F.explode(F.array("sku_labelled", "sku_packaged")).alias("sku")
    uses = materialize(inputs.gtin_skus.where("gtin is not null").select("gtin", skus).where("sku is not null").distinct())
    stock = stock_on_hand(spark, root, as_of).select(F.col("sku_labelled").alias("sku"), "_stock")
    # Units have one decimal place, so tenths are whole numbers.
    links = uses.join(opened, "gtin").join(stock, "sku").select(
        F.col("sku").alias("pool"),
        F.col("gtin").alias("taker"),
        (F.col("_stock") * 10).cast("long").alias("stock"),
        (F.col("open_units") * 10).cast("long").alias("wanted"),
    )
    covered = share_out(links).select(F.col("taker").alias("gtin"), (F.col("covered").cast("decimal(18,0)") / 10).cast(D18_1).alias("_covered"))
    groups = bipartite_components(uses, "gtin", "sku")
    rows = materialize(
        opened.join(groups, "gtin", "left")
        .join(covered, "gtin", "left")
        .select(
            "gtin",
            F.coalesce("component", "gtin").alias("group_gtin"),
            "open_units",
            F.coalesce("_covered", F.lit(0)).cast(D18_1).alias("covered_units"),
        )
    )
    totals = rows.groupBy("group_gtin").agg(
        F.sum("open_units").cast(D18_1).alias("group_open"), F.sum("covered_units").cast(D18_1).alias("group_covered")
    )
    return rows.join(totals, "group_gtin").select("gtin", "group_gtin", "open_units", "covered_units", "group_open", "group_covered")
