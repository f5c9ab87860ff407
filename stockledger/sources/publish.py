"""Publishing report tables as one consistent set.

A run writes every table once, into its own folder ``<store>/<table>/run=<id>``,
and only then writes a one-row manifest ``<store>/_manifest/run=<id>``.
Readers resolve the newest manifest, so they see the previous set or the new
set and never a mix; a run that stops before its manifest is invisible and a
rerun simply publishes a fresh, identical set.

A run can read back tables that it has already written, and its working tables
are deleted once the set is complete. Older sets stay readable until the
process that published them drops them; folders of other processes are left to
whoever owns the store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.session import delete_folder

MANIFEST = "_manifest"


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def new_run_id() -> str:
    return f"{_now()}-{uuid.uuid4().hex[:8]}"


MANIFEST_SCHEMA = "run_id string, label string, as_of date, tables array<string>, completed string"


class Store:
    """A folder of published tables with an atomic manifest."""

    # Folders that this process wrote, by store and run.
    _made: dict[tuple[str, str], dict[str, str]] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/run={run_id}"

    def _written(self, run_id: str) -> dict[str, str]:
        return Store._made.setdefault((self.root, run_id), {})

    def stage(self, name: str, df: DataFrame, run_id: str) -> DataFrame:
        """Write one table of a run (invisible until the manifest) and read it back."""
        path = self.table_dir(name, run_id)
        self._written(run_id)[name] = path
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(
        self,
        tables: dict[str, DataFrame],
        run_id: str | None = None,
        label: str = "",
        parallel: int = 4,
        as_of: dt.date | None = None,
    ) -> str:
        """Write the tables that are not staged yet, then commit all with one manifest row.

        Independent tables are written by concurrent Spark jobs, so small
        reports do not wait for each other. Staged tables that are not
        published are deleted afterwards.
        """
        run_id = run_id or new_run_id()
        written = self._written(run_id)
        missing = [(name, df) for name, df in tables.items() if name not in written]
        try:
            with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
                list(pool.map(lambda item: self.stage(*item, run_id), missing))
        except Exception:
            for path in written.values():
                delete_folder(self.spark, path)
            raise
        row = [(run_id, label, as_of, sorted(tables), _now())]
        manifest = f"{self.root}/{MANIFEST}/run={run_id}"
        self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(manifest)
        for name in set(written) - set(tables):
            delete_folder(self.spark, written.pop(name))
        return run_id

    def runs(self) -> list:
        """The manifests of all complete runs, in the order in which they were completed.

        Of two runs at once, the one that started first can be completed last.
        """
        try:
            manifests = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/{MANIFEST}")
            # A run id begins with the time of its start, which serves for manifests without a time of completion.
            return manifests.orderBy(F.coalesce("completed", "run_id"), "run_id").collect()
        except Exception as err:  # no manifest written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise

    def keep_newest(self, keep: int) -> None:
        """Drop this process's runs except the newest complete ones, one for each date.

        A run of the same date replaces an older one. The manifest goes first,
        so readers never find a run whose tables are half gone.
        """
        complete = [(run["as_of"], run["run_id"]) for run in self.runs()]
        newest = dict(complete)
        kept = set([run_id for date, run_id in complete if newest[date] == run_id][-keep:])
        for root, run_id in [made for made in Store._made if made[0] == self.root and made[1] not in kept]:
            delete_folder(self.spark, f"{root}/{MANIFEST}/run={run_id}")
            for path in Store._made.pop((root, run_id)).values():
                delete_folder(self.spark, path)

    def current_run(self, table: str | None = None) -> str | None:
        """The run completed last, optionally the last one holding ``table``."""
        held = [run["run_id"] for run in self.runs() if table is None or table in run["tables"]]
        return held[-1] if held else None

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.current_run(name)
        if run_id is None:
            raise FileNotFoundError(f"no committed run holds table {name!r} in {self.root}")
        return self.spark.read.parquet(self.table_dir(name, run_id))
