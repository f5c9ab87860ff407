"""Session-level settings the jobs read: the shared work folder and the run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# The reporting date of a run. Jobs take it as an argument; when it is not
# given they read the session setting below, then fall back to this date.
AS_OF_SETTING = "stockledger.asOf"
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    if as_of is None:
        as_of = spark.conf.get(AS_OF_SETTING, None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return as_of


def _checkpoint_dir(spark: SparkSession) -> str | None:
    """This application's own checkpoint folder; Spark puts a random one below the configured folder."""
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir() and configured:
        context.setCheckpointDir(configured)
    return context.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (spark.checkpoint.dir), the same one in every session.

    Stores and stream checkpoints live below it, so they survive the loss of
    any executor and a later session finds them again.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    own = _checkpoint_dir(spark)
    if own:
        return own.rstrip("/").rpartition("/")[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs that store data"
        )
    # A single-machine session has no shared storage to lose: give it a fresh folder of its own.
    import tempfile

    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockledger-"))
    return shared_dir(spark)


def store_dir(spark: SparkSession, name: str = "ledger_store") -> str:
    return f"{shared_dir(spark)}/{name}"


def stage_dir(spark: SparkSession) -> str:
    """A fresh folder for one intermediate table, below this application's own part of the shared folder."""
    import uuid

    shared_dir(spark)
    return f"{_checkpoint_dir(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"


def materialize(df, path: str | None = None):
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the input
    once and stores it columnar; a lost executor re-reads the files instead of
    recomputing upstream stages.
    """
    spark = df.sparkSession
    target = path or stage_dir(spark)
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def folder_exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in this run."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    found.getFileSystem(spark._jsc.hadoopConfiguration()).delete(found, True)


class Stages:
    """Intermediate tables of one job, each deleted once the job no longer reads it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: dict[int, tuple] = {}

    def keep(self, df):
        """Store ``df`` and return the frame that reads the stored copy."""
        target = stage_dir(self.spark)
        stored = materialize(df, target)
        self._made[id(stored)] = (stored, target)
        return stored

    def drop(self, stored) -> None:
        """Delete the folder behind a frame that ``keep`` returned."""
        _, target = self._made.pop(id(stored))
        delete_folder(self.spark, target)
