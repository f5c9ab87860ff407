"""How unusual each product movement is for its own item.

A mis-keyed quantity is a wrong magnitude: an extra or missing digit, a
weight typed as a count. Each gross and unit change is therefore placed on a
log10 magnitude scale and compared with the item's own changes by a robust
z-score: the distance from the item's median magnitude in units of its spread,
taken from the quartiles so that it matches a standard deviation for normal
data, and never below a tenth of a decade. Zero changes score 0.

Few movements say little about an item, so its median and spread are blended
with the average over all items, which counts as much as five movements. Every
movement that has a change gets a score.

Quartiles come from per-item quantile sketches, which merge map-side, so an
item with a huge share of the movements is never gathered in one task. The
per-item statistics are stored once and attached with a size-checked broadcast
or a salted join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators.skew import SALT, find_hot_keys, is_small
from stockledger.plans.inputs import Inputs
from stockledger.session import materialize

ACCURACY = 10_000
QUARTILES_TO_SIGMA = 1 / 1.349
MIN_SPREAD = 0.1
# Movements that the average over all items counts for.
COMMON_WEIGHT = 5
OUTLIER_SCORE = 5.0
ID = "inventory_id"
MEASURES = {"gross": "quantity_change_gross_weight", "unit": "quantity_change_unit"}


def _attach(moves: DataFrame, stats: DataFrame) -> DataFrame:
    """Join one-row-per-item statistics onto the movements without a hot-item task."""
    if is_small(stats):
        return moves.join(F.broadcast(stats), ID, "left")
    hot = find_hot_keys(moves, ID)
    m = hot.salt_large(moves, ID, list(moves.columns)).alias("m")
    s = hot.copy_small(stats, ID).alias("s")
    joined = m.join(s, (F.col(f"m.{ID}") == F.col(f"s.{ID}")) & (F.col(f"m.{SALT}") == F.col(f"s.{SALT}")), "left")
    return joined.select("m.*", *[F.col(f"s.{c}") for c in stats.columns if c != ID]).drop(SALT)


def _magnitude(c: str):
    value = F.col(c).cast("double")
    return F.when(value != 0, F.log10(F.abs(value)))


def item_statistics(moves: DataFrame) -> DataFrame:
    """Per item and measure: centre and spread of its magnitudes, blended with those of all items."""
    own = moves.groupBy(ID).agg(
        *[F.percentile_approx(_magnitude(c), [0.25, 0.5, 0.75], ACCURACY).alias(f"_{k}_q") for k, c in MEASURES.items()],
        *[F.count(_magnitude(c)).alias(f"_{k}_n") for k, c in MEASURES.items()],
    )
    for k in MEASURES:
        own = own.withColumn(f"_{k}_own", F.col(f"_{k}_q")[1])
        own = own.withColumn(f"_{k}_width", (F.col(f"_{k}_q")[2] - F.col(f"_{k}_q")[0]) * QUARTILES_TO_SIGMA)
    own = materialize(own)
    common = own.agg(
        *[
            (F.sum(F.col(f"_{k}_{part}") * F.col(f"_{k}_n")) / F.nullif(F.sum(f"_{k}_n"), F.lit(0))).alias(f"{k}_{part}")
            for k in MEASURES
            for part in ("own", "width")
        ]
    ).first()
    blended = []
    for k in MEASURES:
        n = F.col(f"_{k}_n")
        for part, name in (("own", "centre"), ("width", "spread")):
            value = F.coalesce(F.col(f"_{k}_{part}"), F.lit(0.0)) * n + F.lit(common[f"{k}_{part}"]) * COMMON_WEIGHT
            blended.append((value / (n + COMMON_WEIGHT)).alias(f"_{k}_{name}"))
    return own.select(ID, *blended)


def movement_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every movement of a named item with magnitude z-scores of its gross and unit change."""
    moves = Inputs(spark, root).product_changes.where(F.col(ID).isNotNull())
    scored = _attach(moves, item_statistics(moves))
    out = []
    for k, c in MEASURES.items():
        spread = F.greatest(F.col(f"_{k}_spread"), F.lit(MIN_SPREAD))
        distance = F.abs(_magnitude(c) - F.col(f"_{k}_centre"))
        score = F.when(F.col(c) == 0, F.lit(0.0)).otherwise(distance / spread)
        out += [F.pow(F.lit(10.0), F.col(f"_{k}_centre")).alias(f"typical_{k}"), score.alias(f"{k}_score")]
    scored = scored.select("*", *out)
    score = F.greatest("gross_score", "unit_score")
    return scored.select(
        ID,
        "time",
        "quantity_change_unit",
        "quantity_change_net_weight",
        "quantity_change_gross_weight",
        "typical_gross",
        "gross_score",
        "typical_unit",
        "unit_score",
        score.alias("score"),
        F.coalesce(score >= OUTLIER_SCORE, F.lit(False)).alias("is_outlier"),
    )
