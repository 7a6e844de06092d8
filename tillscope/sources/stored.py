"""Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new one, so an interrupted job loses data.
Here every write goes to a new folder, and a small commit file then records the table's data folders
and the writer's progress. Readers use the latest commit.

Concurrency is optimistic: a write fails if another was committed while it ran. Data is never
deleted; `stale_folders` lists the folders eligible for cleanup.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tillscope.operators.joins import join_null_safe, union_all
from tillscope.operators.ranking import last_per_key
from tillscope.sources.folders import Folder

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedWrite:
    """Rows that are written but not yet committed, split into accepted and rejected."""

    folders: list[str]
    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class _Commit:
    version: int
    schema: StructType
    folders: list[str]
    progress: dict


_NOT_CREATED = _Commit(0, StructType(), [], {})


class StoredTable:
    """A versioned table at `path`. Every write matches columns by name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = Folder(spark, f"{self.path}/commits")
        self._last_seen = _NOT_CREATED

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._head() is not _NOT_CREATED

    @property
    def schema(self) -> StructType:
        """The committed schema, including each column's constraints."""
        return self._existing_head().schema

    @property
    def progress(self) -> dict:
        """Progress metadata from the latest commit, such as a batch ID; initially empty."""
        return dict(self._head().progress)

    @property
    def folders(self) -> list[str]:
        """The current data folders, oldest first, for tools that read the files directly."""
        return [self._data_path(name) for name in self._existing_head().folders]

    def stale_folders(self) -> list[str]:
        """List superseded or uncommitted folders, safe to delete once no running job uses them."""
        referenced = {name.partition("/")[0] for name in self._head().folders}
        existing = Folder(self.spark, f"{self.path}/data").names()
        return [self._data_path(name) for name in existing if name not in referenced]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        head = self._existing_head()
        return self._scan(head.folders, head.schema)

    def create(self, schema: StructType, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally with initial rows."""
        if not self.exists():
            folders = [] if rows is None else [self._write(rows, schema)]
            self._commit(_NOT_CREATED, schema, folders, {})

    def replace(self, rows: DataFrame, **progress: object) -> None:
        """Overwrite the table with `rows`, adopting their schema if columns or types differ."""
        head = self._head()
        current_dtypes = {
            field.name: field.dataType.simpleString() for field in head.schema
        }
        schema = head.schema if current_dtypes == dict(rows.dtypes) else rows.schema
        self._commit(head, schema, [self._write(rows, schema)], progress)

    def append(self, rows: DataFrame, **progress: object) -> None:
        """Append `rows`, creating the table with their schema if it does not exist."""
        head = self._head()
        schema = rows.schema if head is _NOT_CREATED else head.schema
        folders = [*head.folders, self._write(rows, schema)]
        self._commit(head, schema, folders, {**head.progress, **progress})

    def append_missing(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows whose key is not in the table, making the load idempotent."""
        if self.exists():
            rows = join_null_safe(rows, self.read().select(*key), key, "left_anti")
        self.append(rows)

    def stage(self, rows: DataFrame, accept: Column) -> StagedWrite:
        """Write `rows` uncommitted and split by `accept`, so `publish` need not rewrite them."""
        name = uuid.uuid4().hex
        staging_path = self._data_path(name)
        verdict = when(accept, "accepted").otherwise("rejected")
        rows.withColumn("verdict", verdict).write.partitionBy("verdict").parquet(
            staging_path
        )
        staging_folder = Folder(self.spark, staging_path)
        valid, invalid = (
            [f"{name}/{partition}"] if staging_folder.has(partition) else []
            for partition in ("verdict=accepted", "verdict=rejected")
        )
        return StagedWrite(
            valid, self._scan(valid, rows.schema), self._scan(invalid, rows.schema)
        )

    def publish(self, staged: StagedWrite, **progress: object) -> None:
        """Replace the table's contents with the accepted rows of a staged write."""
        head = self._existing_head()
        self._commit(head, head.schema, staged.folders, progress)

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if folders:
            return self._load([self._data_path(name) for name in folders], schema)
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).select(*null_columns).filter(lit(False))

    def _write(self, rows: DataFrame, schema: StructType) -> str:
        name = uuid.uuid4().hex
        typed_columns = [
            col(field.name).cast(field.dataType) for field in schema.toNullable()
        ]
        self._save(rows.select(*typed_columns), self._data_path(name))
        return name

    def _data_path(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _head(self) -> _Commit:
        """Return the latest commit.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        version, stride = self._last_seen.version, 1
        while stride:
            if self._commits.has(_commit_filename(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > self._last_seen.version:
            commit = json.loads(self._commits.read_text(_commit_filename(version)))
            self._last_seen = _Commit(
                version, StructType.fromJson(commit.pop("schema")), **commit
            )
        return self._last_seen

    def _existing_head(self) -> _Commit:
        head = self._head()
        if head is _NOT_CREATED:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return head

    def _commit(
        self, base: _Commit, schema: StructType, folders: list[str], progress: dict
    ) -> None:
        commit = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "progress": progress,
        }
        self._commits.create_text(
            _commit_filename(base.version + 1), json.dumps(commit)
        )
        _log.info("committed version %d of %s", base.version + 1, self.path)


def _commit_filename(version: int) -> str:
    return f"{version:012d}.json"


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, for jobs that make small, frequent upserts.

    An upsert writes only the changed rows as an overlay, which reads merge with earlier data. Once
    `max_overlays` overlays have accumulated, the next upsert compacts the table into one folder.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_overlays: int = 16
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.max_overlays = max_overlays

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._overlaid(self._layers())

    def upsert(self, changes: DataFrame, **progress: object) -> None:
        """Insert or replace whole rows. `changes` must contain at most one row per key."""
        if self.exists() and len(self.folders) > self.max_overlays:
            merged = self._overlaid(
                [*self._layers(), changes.select(*self.schema.fieldNames())]
            )
            self.replace(merged, **{**self.progress, **progress})
        else:
            self.append(changes, **progress)

    def _layers(self) -> list[DataFrame]:
        head = self._existing_head()
        return [self._scan([name], head.schema) for name in head.folders] or [
            super().read()
        ]

    def _overlaid(self, layers: Sequence[DataFrame]) -> DataFrame:
        base, *overlays = layers
        if not overlays:
            return base
        changes = union_all(
            df.withColumn("_layer", lit(i)) for i, df in enumerate(overlays)
        )
        unchanged = join_null_safe(
            base, changes.select(*self.key), self.key, "left_anti"
        )
        latest = (
            last_per_key(changes, self.key, ["_layer"])
            if len(overlays) > 1
            else changes
        )
        return unchanged.unionByName(latest.drop("_layer"))
