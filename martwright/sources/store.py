"""A folder of versioned Parquet tables with all-or-nothing publishing.

Parquet has no ``UPDATE`` or ``MERGE``, and overwriting a path that the same
plan reads destroys it. So a table is never rewritten in place: each publish
writes new data folders, then appends one manifest entry per table. The
manifest append is the commit point; readers only follow the manifest, so a
run that stops before committing leaves nothing visible and can simply run
again.

Layout under ``root``::

    data/<table>/run=<n>/...   Parquet files of one run
    _manifest/                 one row per (run, table): mode, path, state

``mode`` is ``replace`` (the table is this run's data), ``append`` (this run's
data adds to the table) or ``patch`` (this run's data takes the place of the
listed ``partitions`` and leaves the files of all others alone). ``state`` is a small JSON document published
with the run, e.g. the load watermark or the last applied extract; each run
carries on what earlier ones published.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("mode", T.StringType(), False),
        T.StructField("path", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        T.StructField("partitions", T.StringType(), True),
    ]
)


class PublishRefused(RuntimeError):
    """A check returned violations, so nothing was published."""


class TableExists(RuntimeError):
    """A table to be created is there already; it was left as it is."""


class TableStore:
    """Versioned tables under one root folder (any Hadoop-compatible path), as
    they were after run ``as_of`` if that is given."""

    def __init__(self, spark: SparkSession, root: str, as_of: int | None = None):
        self.spark = spark
        self.as_of = as_of
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> list[dict]:
        """Committed entries, oldest first (one small row per table and run)."""
        try:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path).collect()
        except Exception as exc:  # no manifest yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        seen = (r.asDict() for r in rows if self.as_of is None or r["run_id"] <= self.as_of)
        return sorted(seen, key=lambda r: (r["run_id"], r["table_name"]))

    def next_run_id(self) -> int:
        entries = self.manifest()
        return (max(e["run_id"] for e in entries) + 1) if entries else 1

    def data_path(self, table: str, run_id: int) -> str:
        return f"{self.root}/data/{table}/run={run_id}"

    def write_run(self, tables: dict[str, DataFrame], run_id: int, partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
        """Write each table's data for ``run_id`` (not yet visible)."""
        paths = {}
        for name, df in tables.items():
            path = self.data_path(name, run_id)
            writer = df.write.mode("overwrite")
            if partition_by and partition_by.get(name):
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(path, compression="zstd")
            paths[name] = path
        return paths

    def commit(
        self,
        run_id: int,
        entries: dict[str, tuple[str, str | None]],
        state: dict | None = None,
        partitions: dict[str, list[dict]] | None = None,
    ) -> None:
        """Publish a run: one manifest row per table, ``entries[name] = (mode, path)``,
        and for a patch the ``partitions`` it replaces.

        ``state`` is added to what earlier runs published, so that jobs which
        share a store keep each other's progress."""
        now = dt.datetime.now().replace(microsecond=0)
        text = json.dumps({**self.state(), **(state or {})}, default=str, sort_keys=True)
        replaced = {name: json.dumps(values) for name, values in (partitions or {}).items() if values is not None}
        rows = [(run_id, name, mode, path, text, now, replaced.get(name)) for name, (mode, path) in entries.items()]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def publish(
        self,
        tables: dict[str, DataFrame],
        state: dict | None = None,
        mode: str = "replace",
        checks: list[DataFrame] | None = None,
        partition_by: dict[str, list[str]] | None = None,
    ) -> int:
        """Write ``tables`` as one run and commit them together.

        ``checks`` are computed over the written data (pass callables via
        ``publish_checked`` for that); any row returned refuses the publish.
        """
        run_id = self.next_run_id()
        paths = self.write_run(tables, run_id, partition_by)
        for check in checks or []:
            if check.limit(1).count() > 0:
                raise PublishRefused(f"check failed: {check.limit(5).collect()}")
        self.commit(run_id, {name: (mode, path) for name, path in paths.items()}, state)
        return run_id

    def publish_checked(
        self,
        tables: dict[str, DataFrame],
        checks,
        state: dict | None = None,
        mode: str = "replace",
        partition_by: dict[str, list[str]] | None = None,
        modes: dict[str, str] | None = None,
        partitions: dict[str, list[dict]] | None = None,
        derived: Sequence[Callable[[dict[str, DataFrame]], dict[str, DataFrame]]] = (),
    ) -> int:
        """Write ``tables``, run ``checks(written_tables)`` over what was
        written, and commit only when every check returns no row. ``modes``
        names the tables whose mode is not ``mode``. Each step of ``derived``
        makes further tables of the run from those written before it."""
        run_id = self.next_run_id()
        paths: dict[str, str] = {}
        written: dict[str, DataFrame] = {}
        for step in (lambda _: tables, *derived):
            made = step(written)
            new = self.write_run(made, run_id, partition_by)
            # A table without rows may have no file to take the schema from.
            written |= {name: self.spark.read.schema(made[name].schema).parquet(path) for name, path in new.items()}
            paths |= new
        for check in checks(written):
            if check.limit(1).count() > 0:
                raise PublishRefused(f"check failed: {check.limit(5).collect()}")
        self.commit(run_id, {name: ((modes or {}).get(name, mode), path) for name, path in paths.items()}, state, partitions)
        return run_id

    def create(self, tables: dict[str, DataFrame]) -> int:
        """Publish tables that must not exist yet, all or none of them."""

        def refuse_existing() -> None:
            there = sorted({e["table_name"] for e in self.manifest()} & tables.keys())
            if there:
                raise TableExists(f"already in {self.root}: {', '.join(there)}")

        refuse_existing()
        run_id = self.next_run_id()
        paths = self.write_run(tables, run_id)
        refuse_existing()  # another job may have been faster
        self.commit(run_id, {name: ("replace", path) for name, path in paths.items()})
        return run_id

    def parts(self, table: str) -> dict[str, list[dict]]:
        """The folders making up a table, each with the partitions in it that
        later patches have replaced."""
        chosen: dict[str, list[dict]] = {}
        for e in self.manifest():
            if e["table_name"] != table or not e["path"]:
                continue
            if e["mode"] == "replace":
                chosen = {}
            elif e["mode"] == "patch":
                gone = json.loads(e["partitions"])
                chosen = {path: known + [g for g in gone if g not in known] for path, known in chosen.items()}
            chosen[e["path"]] = []
        return chosen

    def replaced_since(self, table: str, run_id: int) -> list[dict] | None:
        """The partitions of a table that runs after ``run_id`` have replaced;
        None if one of them added rows or replaced the whole table."""
        later = [e for e in self.manifest() if e["table_name"] == table and e["run_id"] > run_id]
        if any(e["mode"] != "patch" for e in later):
            return None
        return [values for e in later for values in json.loads(e["partitions"])]

    def has(self, table: str) -> bool:
        return bool(self.parts(table))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        parts = self.parts(table)
        if not parts:
            raise KeyError(f"table {table} has not been published")
        reader = self.spark.read.option("basePath", next(iter(parts)).rsplit("/run=", 1)[0])
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*parts)
        if any(parts.values()):
            # Filters on partition columns only, so replaced files are not opened.
            reader = reader.schema(df.schema)
            alike: dict[str, list[str]] = {}
            for path, gone in parts.items():
                alike.setdefault(json.dumps(gone), []).append(path)
            df = reduce(DataFrame.unionByName, [_without(reader.parquet(*paths), json.loads(gone)) for gone, paths in alike.items()])
        return df.drop("run") if "run" in df.columns else df

    def state(self) -> dict:
        """State published with the latest run (empty before the first)."""
        entries = self.manifest()
        if not entries:
            return {}
        last = max(e["run_id"] for e in entries)
        text = next(e["state"] for e in entries if e["run_id"] == last)
        return json.loads(text or "{}")

    def committed_runs(self) -> set[int]:
        return {e["run_id"] for e in self.manifest()}


def in_partitions(partitions: list[dict]) -> Column:
    """Whether a row lies in one of the partitions, a missing value included."""
    each = [reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(v) for c, v in values.items()]) for values in partitions]
    return reduce(lambda a, b: a | b, each, F.lit(False))


def _without(df: DataFrame, partitions: list[dict]) -> DataFrame:
    return df.where(~in_partitions(partitions)) if partitions else df
