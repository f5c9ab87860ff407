"""From raw documents to training shards, in five stages.

Each stage takes the documents that the one before it left, and what it
returns is stored before the next one starts. All but the last return the
columns of the documents table, so stages can be run alone or exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.benchmark_leaks import find_leaks
from stockledger.llm.line_quality import judge_quality
from stockledger.llm.shard_table import place_on_shards, shard_names
from stockledger.llm.simhash_groups import simhash_groups
from stockledger.llm.source_mix import mix_sources
from stockledger.session import Stages, materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that failed them."""
    judged = judge_quality(docs)
    cleaned = judged.where("kept").withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")})
    return cleaned.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, repeated rows and rows without an id included."""
    # The stored number tells apart rows that are equal in every column.
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = simhash_groups(numbered, key="_row", shingle_words=3, radius=2)
    dropped = groups.where("_row != component_id").select("_row")
    return numbered.join(dropped, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of each source as often as its target weight asks for, at most twice."""
    return mix_sources(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with its training shard."""
    return place_on_shards(docs, shard_names())


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over ``<root>/documents.parquet``; each is stored in the shared folder and read again."""
    stages = Stages(spark)
    docs, stored = spark.read.parquet(f"{root}/documents.parquet"), None
    for _, stage in STAGES:
        result = stages.keep(stage(spark, docs, root))
        if stored is not None:
            stages.drop(stored)
        docs = stored = result
    return docs
