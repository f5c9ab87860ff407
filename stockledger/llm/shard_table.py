"""Placement of documents on shards through a lookup table that shards fill in turns.

The table has a prime number of slots. Every shard has its own order of
preference over all slots, a walk with its own start and step, and the shards
take turns claiming the first slot on their walk that is still free. Each shard
ends up with an equal number of slots, give or take one. A document hashes to a
slot, and the slot names its shard, so placing a document is one lookup; adding
or removing a shard moves few documents beyond those it gains or loses.

The table's size is a parameter and does not grow with the data, so it is
broadcast. Documents are placed one by one, so no source or group of copies can
overload a shard's task.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime well above the number of shards keeps their shares even.
TABLE_SLOTS = 65537
MAX_TABLE_SLOTS = 10_000_000
SHARDS = 64


def fill_slots(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The shard, as a position in ``shards``, that owns each slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be named, each name once")
    if not len(shards) <= slots <= MAX_TABLE_SLOTS or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"slots must be a prime from the number of shards up to {MAX_TABLE_SLOTS}")
    place = [zlib.crc32(f"start {name}".encode()) % slots for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 if slots > 2 else 1 for name in shards]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def place_on_shards(documents: DataFrame, shards: list[str], key: str = "doc_id", slots: int = TABLE_SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every document.

    The same key always goes to the same shard, so repeated rows stay
    together. Rows with a NULL key are spread by a hash of their other
    columns. Columns named slot or shard are replaced.
    """
    spark = documents.sparkSession
    rows = documents.drop("slot", "shard")
    others = [F.col(f"`{c}`") for c, kind in rows.dtypes if c != key and "map<" not in kind]
    spread = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*others) if others else F.lit(0))
    table = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_slots(shards, slots))], "slot int, shard string"
    )
    placed = rows.withColumn("slot", F.pmod(spread, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*rows.columns, "slot", "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed documents as one folder per shard, each in a set number of files."""
    piece = F.pmod(F.xxhash64("slot"), F.lit(files_per_shard))
    placed.repartition("shard", piece).write.partitionBy("shard").parquet(path)


def shard_names(count: int = SHARDS) -> list[str]:
    return [f"shard-{n:04d}" for n in range(count)]


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The training shard of each document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id")
    return place_on_shards(documents, shard_names())
