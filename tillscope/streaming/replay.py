"""Backfill a streaming job by replaying stored tables in arrival order."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from datetime import timedelta
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string

from tillscope.functions.clock import time_bucket_index
from tillscope.operators.batches import compute_batch_limits, batch_number
from tillscope.operators.joins import join_null_safe
from tillscope.sources.folders import Folder
from tillscope.streaming.job import StreamingJob

BATCH_ROWS = 500_000_000


@dataclass(frozen=True)
class ReplaySource:
    """Historical rows to replay as one stream.

    `key` is the deduplication key, and `arrival` is a non-null integer that determines batch order.
    """

    rows: DataFrame
    key: str
    arrival: Column

    @classmethod
    def of_events(cls, events: DataFrame) -> ReplaySource:
        """Create a source that replays the event log in `received_at` order."""
        return cls(
            events, "event_id", time_bucket_index("received_at", timedelta(seconds=1))
        )

    @classmethod
    def by_id(cls, df: DataFrame, key: str) -> ReplaySource:
        """Create a source that replays rows in ID order, for tables without arrival timestamps."""
        return cls(df, key, col(key))


def replay(
    job: StreamingJob,
    *sources: ReplaySource,
    batch_rows: int = BATCH_ROWS,
    min_batches: int = 3,
) -> None:
    """Replay the sources through one run of the job, in batches of up to about `batch_rows` rows.

    Each source is partitioned into batches in a single write, and each batch is then delivered by
    renaming its directory. A subsequent replay first delivers any pending batches, then processes
    every row with an unseen key, regardless of its arrival time.
    """
    landing_zones = [
        _LandingZone(source, job.warehouse.path(f"landing/{job.name}/{index}"))
        for index, source in enumerate(sources)
    ]
    for zone in landing_zones:
        zone.split_new_rows(batch_rows, min_batches)
    first_batches, *remaining_batches = list(
        zip_longest(*[zone.waiting() for zone in landing_zones])
    ) or [()]

    def deliver_batches(batches: tuple[str | None, ...]) -> None:
        for zone, batch_path in zip(landing_zones, batches):
            if batch_path:
                zone.deliver(batch_path)

    deliver_batches(first_batches)
    query = job.start(*[zone.stream() for zone in landing_zones])
    try:
        query.processAllAvailable()
        for batches in remaining_batches:
            deliver_batches(batches)
            query.processAllAvailable()
    finally:
        query.stop()


class _LandingZone:
    """Stages one source's batches and moves each atomically from `waiting` to `delivered`."""

    def __init__(self, source: ReplaySource, path: str):
        self._history, self._path = source, path
        self._spark = source.rows.sparkSession
        self._schema = source.rows.schema
        self._folder = Folder(self._spark, path)

    def split_new_rows(self, batch_rows: int, min_batches: int) -> None:
        """Stage rows whose keys are in neither `waiting` nor `delivered` as new pending batches."""
        df = self._history.rows
        key = self._history.key
        arrival = self._history.arrival
        if self._folder.has("delivered"):
            paths = f"{self._path}/waiting", f"{self._path}/delivered"
            existing_df = self._spark.read.schema(self._schema).parquet(
                *paths, recursiveFileLookup=True
            )
            df = join_null_safe(
                df, existing_df.select(key).distinct(), [key], "left_anti"
            )
        else:
            # An empty file triggers a batch even for an empty source, so the job creates its tables.
            self._folder.make("waiting")
            df.limit(0).write.parquet(f"{self._path}/{(temp_dir := uuid.uuid4().hex)}")
            self._folder.rename(temp_dir, "delivered")

        batch_limits = compute_batch_limits(
            df, arrival, max(min_batches, math.ceil(df.count() / batch_rows))
        )
        if batch_limits:
            partition_value = format_string("%09d", batch_number(arrival, batch_limits))
            writer = df.withColumn("batch", partition_value).write.partitionBy("batch")
            writer.parquet(f"{self._path}/{(temp_dir := uuid.uuid4().hex)}")
            self._folder.rename(temp_dir, f"waiting/{len(self._names('waiting')):09d}")

    def waiting(self) -> list[str]:
        """Return the relative paths of the pending batches, in delivery order."""
        return [
            f"{split_dir}/{name}"
            for split_dir in self._names("waiting")
            for name in self._names(f"waiting/{split_dir}")
            if name.startswith("batch=")
        ]

    def deliver(self, batch_path: str) -> None:
        self._folder.rename(
            f"waiting/{batch_path}", f"delivered/{batch_path.replace('/batch=', '-')}"
        )

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(f"{self._path}/delivered", recursiveFileLookup=True)

    def _names(self, subdir: str) -> list[str]:
        return Folder(self._spark, f"{self._path}/{subdir}").names()
