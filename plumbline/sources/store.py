"""Atomic commits across a set of Parquet tables.

A job writes each table to a new directory, ``<root>/<table>/<version>-<token>``, and then commits one
small manifest that lists the current directories of every table. Readers use the latest manifest, so they
see all of a load or none of it. Nothing is overwritten or deleted: a job can read the table it is
replacing, and a failed job leaves only unreferenced directories. A store supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.operators.merging import SALT_COL, merge_versions
from plumbline.session import run_in_parallel, shuffle_partitions
from plumbline.sources.files import HadoopFileSystem
from plumbline.sources.layouts import TableLayout

MAX_CHANGE_FOLDERS = 8
MAX_BROADCAST_SCOPES = 1_000_000

_TABLE_FOLDER = re.compile(r"[^/]+/(?P<version>\d+)-[0-9a-f]{12}$")


class StoreSnapshot:
    """A view of the tables in one manifest, with writer-supplied metadata in ``notes``."""

    def __init__(self, store: TableStore, manifest: Mapping):
        self.store = store
        self.version: int = manifest["version"]
        self.notes: dict = dict(manifest["notes"])
        self._tables: dict = dict(manifest["tables"])

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet directories, oldest first."""
        return [
            f"{self.store.root}/{folder}" for folder, _ in self._table(name)["folders"]
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table. Upserts are merged on read, so the latest row for each key supersedes older ones."""
        return self._merged(self._table(name))

    def get(self, name: str) -> DataFrame | None:
        """Like :meth:`read`, but return None if the table has not been written yet."""
        return self.read(name) if name in self else None

    def get_bucketed(self, name: str) -> DataFrame | None:
        """Like :meth:`get`, but preserve bucketing for a join on the table's key.

        The join does not shuffle the table unless it has upserts or was written with a different shuffle partition count.
        """
        entry = self._tables.get(name)
        is_bucketed = entry and not entry["key"] and entry["layout"].get("spread_by")
        if is_bucketed and {buckets for _, buckets in entry["folders"]} == {
            shuffle_partitions(self.store.spark)
        }:
            return reduce(
                DataFrame.union, self._scans(entry, TableLayout.read_bucketed)
            )
        return self.get(name)

    def probe(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read a subset of a table that includes every row whose clustering key (``scope``) appears in ``keys_df``.

        Falls back to a full scan if there is no clustering key, or more than ``MAX_BROADCAST_SCOPES`` distinct keys.
        """
        entry = self._table(name)
        layout = TableLayout(**entry["layout"])
        hashes = (
            layout.hashes(keys_df).limit(MAX_BROADCAST_SCOPES + 1).toArrow()
            if layout.scope
            else None
        )
        return self._merged(
            entry,
            None if hashes is None or len(hashes) > MAX_BROADCAST_SCOPES else hashes,
        )

    def _table(self, name: str) -> dict:
        if name not in self:
            raise LookupError(f"{self.store.root} has no published table {name}.")
        return self._tables[name]

    def _scans(
        self, entry: Mapping, read_fn: Callable[..., DataFrame]
    ) -> list[DataFrame]:
        common_args = (
            TableLayout(**entry["layout"]),
            self.store.spark,
            StructType.fromJson(entry["schema"]),
        )
        return [
            read_fn(*common_args, f"{self.store.root}/{folder}", buckets)
            for folder, buckets in entry["folders"]
        ]

    def _merged(self, entry: Mapping, hashes: pa.Table | None = None) -> DataFrame:
        scans = self._scans(entry, partial(TableLayout.read, hashes=hashes))
        return (
            merge_versions(scans, entry["key"], entry["folds"])
            if entry["key"]
            else reduce(DataFrame.union, scans)
        )


class StoreTransaction(StoreSnapshot):
    """An uncommitted snapshot. It reads its own writes, which are invisible to others until :meth:`publish`.

    A write's ``layout`` options are passed to :class:`TableLayout`. A table keeps them until it is replaced.
    """

    def replace(self, name: str, rows: DataFrame, **layout: object) -> DataFrame:
        """Replace the table's contents with ``rows``. Returns the rows as written."""
        return self._write(name, rows, _new_manifest_entry(rows, layout), whole=True)

    def replace_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Replace independent tables in parallel. Returns the tables as written.

        If building a table triggers Spark jobs, pass it as a callable so that those jobs also run in parallel.
        """
        return run_in_parallel(
            self.store.spark,
            {name: partial(self._build, name, rows) for name, rows in tables.items()},
        )

    def append(self, name: str, rows: DataFrame, **layout: object) -> DataFrame:
        """Append ``rows`` to an append-only table without rewriting it. Returns the appended rows as written."""
        return self._write(
            name, rows, self._compacted(name) or _new_manifest_entry(rows, layout)
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        folds: Mapping[str, str] | None = None,
        **layout: object,
    ) -> DataFrame:
        """Upsert ``rows``, whose ``key`` must be unique and non-null. Returns the rows as written.

        A key's clustering (``scope``) values must never change. With ``folds``, rows that share a key are aggregated
        as in :func:`merge_versions`.
        """
        entry = self._compacted(name) or _new_manifest_entry(rows, layout)
        return self._write(name, rows, entry | {"key": list(key), "folds": folds})

    def check_current(self) -> None:
        """Fail fast, ahead of :meth:`publish`, if another writer has committed since this transaction began."""
        if self.store.latest().version >= self.version:
            raise FileExistsError(
                f"Another writer has published to {self.store.root}; pause it and run this again."
            )

    def publish(self, **notes: object) -> StoreSnapshot:
        """Commit all written tables atomically. ``notes`` are merged into the previous snapshot's metadata."""
        manifest = {
            "version": self.version,
            "notes": {**self.notes, **notes},
            "tables": self._tables,
        }
        self.store.files.create_json(
            f"{self.store.root}/_manifests/{self.version:012d}.json", manifest
        )
        return StoreSnapshot(self.store, manifest)

    def _compacted(self, name: str) -> dict | None:
        """Compact the newest directories if there are more than ``MAX_CHANGE_FOLDERS``, and return the manifest entry.

        An older directory is included only if it is at most twice the combined size of all newer ones, so small
        changes never cause a large table to be rewritten.
        """
        entry = self._tables.get(name)
        if entry and len(folders := entry["folders"]) > MAX_CHANGE_FOLDERS:
            sizes = list(map(self.store.files.size, self.folders(name)))
            start = len(folders) - 2
            while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            self._write(
                name,
                self._merged(entry | {"folders": folders[start:]}),
                entry | {"folders": folders[:start]},
            )
        return self._tables.get(name)

    def _build(self, name: str, rows: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        return self.replace(name, rows if isinstance(rows, DataFrame) else rows())

    def _write(
        self, name: str, rows: DataFrame, entry: dict, whole: bool = False
    ) -> DataFrame:
        if (expected_cols := StructType.fromJson(entry["schema"]).names) != rows.drop(
            SALT_COL
        ).columns:
            raise ValueError(
                f"{name} has the columns {expected_cols}, so it cannot take rows with {rows.columns}."
            )
        folder = f"{name}/{self.version}-{uuid.uuid4().hex[:12]}"
        buckets = TableLayout(**entry["layout"]).write(
            rows, f"{self.store.root}/{folder}", not entry["key"], whole
        )
        self._tables[name] = entry | {"folders": [*entry["folders"], (folder, buckets)]}
        return self._merged(entry | {"folders": [(folder, buckets)]})


def _new_manifest_entry(rows: DataFrame, layout: Mapping) -> dict:
    return {
        "schema": rows.drop(SALT_COL).schema.jsonValue(),
        "layout": layout,
        "key": [],
        "folds": None,
        "folders": [],
    }


class TableStore:
    """A directory of versioned tables on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)

    def latest(self) -> StoreSnapshot:
        """Return the latest snapshot, or an empty one at version 0 if nothing has been committed."""
        path = self.files.last_matching(f"{self.root}/_manifests/*.json")
        return StoreSnapshot(
            self,
            (
                self.files.read_json(path)
                if path
                else {"version": 0, "notes": {}, "tables": {}}
            ),
        )

    def draft(self, from_empty: bool = False) -> StoreTransaction:
        """Begin a transaction that inherits the latest snapshot's tables and metadata, unless ``from_empty`` is set."""
        latest = self.latest()
        notes, tables = ({}, {}) if from_empty else (latest.notes, latest._tables)
        return StoreTransaction(
            self, {"version": latest.version + 1, "notes": notes, "tables": tables}
        )

    def superseded_folders(self) -> list[str]:
        """List directories from earlier or failed loads that the latest snapshot does not reference.

        Intended for use by a retention policy.
        """
        latest = self.latest()
        referenced = {
            folder for name in latest.names for folder in latest.folders(name)
        }
        candidates = []
        for path in self.files.matching(f"{self.root}/*/*-*"):
            match = _TABLE_FOLDER.search(path)
            if match and int(match["version"]) <= latest.version:
                candidates.append(f"{self.root}/{match[0]}")
        return [folder for folder in candidates if folder not in referenced]
