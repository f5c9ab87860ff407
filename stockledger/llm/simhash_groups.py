"""Near-duplicate groups by SimHash, with tables that cannot miss a pair.

Each text gets a 64-bit fingerprint: a bit is set when it is set in more than
half of the hashes of the text's word shingles. Two texts are linked when their
fingerprints differ in at most ``radius`` bits, and groups are what links
connect.

Links are found with structured bit masks. Each bit position gets a code of
``radius + 1`` bits, and each mask keeps the positions whose code has an odd
overlap with the mask's own number. For any ``radius`` positions there is a
mask that keeps none of them, so two fingerprints that differ only there are
equal under it: every pair within the radius meets in some table.

Copies share a fingerprint and are folded into one row first. A bucket with
many different fingerprints is not compared pair by pair: fingerprints at
distance two or less have a common neighbour one flip away, so members are
linked through the smallest fingerprint at each such neighbour, which takes 65
rows per member whatever the bucket's size and connects the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators.graph import connected_components
from stockledger.session import materialize

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
# Hashes whose bits are counted at once; bounds memory for very long texts.
CHUNK = 1 << 16
# Beyond this size, 65 rows per member are fewer than all pairs of a bucket.
PAIRWISE_MEMBERS = 128


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, last, CHUNK):
        shingles = [b" ".join(words[i : i + shingle_words]) for i in range(start, min(last, start + CHUNK))]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def _masks(radius: int) -> list[int]:
    """For any ``radius`` bit positions, some mask has none of them."""
    codes = [1 + at % (2 ** (radius + 1) - 1) for at in range(64)]
    masks = []
    for number in range(1, 2 ** (radius + 1)):
        mask = sum(1 << at for at, code in enumerate(codes) if (code & number).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _signed(bit: int) -> int:
    return -(1 << 63) if bit == 63 else 1 << bit


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all that lie within the radius."""
    tables = F.array(*[F.struct(F.lit(n).alias("table"), F.lit(m).alias("mask")) for n, m in enumerate(_masks(radius))])
    entries = prints.select("print", F.explode(tables).alias("t")).select(
        "print", "t.table", F.col("print").bitwiseAND(F.col("t.mask")).alias("bucket")
    )
    key = ["table", "bucket"]
    sizes = entries.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(entries.join(sizes, key))
    crowded = shared.where(F.col("members") > PAIRWISE_MEMBERS).select("print").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(bit)).cast("long") for bit in range(64 if radius else 0)])
    near = crowded.select("print", F.explode(F.transform(flips, lambda f: F.col("print").bitwiseXOR(f))).alias("near"))
    if radius == 2:
        hubs = near.groupBy("near").agg(F.min("print").alias("a"), F.count("*").alias("n")).where("n > 1")
        through = near.join(hubs, "near").select("a", F.col("print").alias("b"))
    else:
        through = near.join(crowded.select(F.col("print").alias("near")), "near").select(F.col("near").alias("a"), F.col("print").alias("b"))
    return _pairs(shared.where(F.col("members") <= PAIRWISE_MEMBERS), key, radius).union(through.where("a != b"))


def _pairs(entries: DataFrame, key: list[str], radius: int) -> DataFrame:
    other = entries.select(*key, F.col("print").alias("b"))
    return (
        entries.select(*key, F.col("print").alias("a"))
        .join(other, key)
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
        .select("a", "b")
        .distinct()
    )


def simhash_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """The fingerprint and group of every document: (key, fingerprint, component_id).

    ``component_id`` is the smallest key in the group. One row per input row
    comes back, repeated rows included. NULL and empty texts, and texts of
    white space alone, have fingerprint 0 and are linked like others; rows with
    a NULL key are grouped too but never name a group that has another key.
    ``radius`` is 0, 1 or 2; a wider one has no linear way through crowded
    buckets.
    """
    if radius not in (0, 1, 2):
        raise ValueError("radius must be 0, 1 or 2")

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    rows = materialize(documents.select(F.col(key), prints(F.col(text)).alias("print")))
    heads = rows.groupBy("print").agg(F.min(key).alias("head"))
    groups = _group_heads(heads, radius)
    joined = rows.join(groups, "print")
    return joined.select(key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _group_heads(heads: DataFrame, radius: int) -> DataFrame:
    """The smallest key of the group that each fingerprint belongs to."""
    linked = materialize(connected_components(_links(heads.select("print"), radius), "a", "b"))
    named = heads.join(linked.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    smallest = named.groupBy("component").agg(F.min("head").alias("component_id"))
    return named.join(smallest, "component").select("print", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))
