"""Shared streaming job utilities: checkpointing, exactly-once commits and allowed lateness."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillscope.sources.stored import StoredTable
from tillscope.sources.warehouse import Warehouse

ALLOWED_DELAY = timedelta(hours=24)


class StreamingJob(ABC):
    """Base class for streaming queries that write each micro-batch to warehouse tables.

    After a restart, Spark may replay the last batch with the same batch ID. Each table records the
    batch ID in the same commit as the batch's rows, so no batch is applied twice.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def start(self, *streams: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start or resume the query on streams from any source.

        `trigger_options` are passed to `DataStreamWriter.trigger`.
        """
        checkpoint_path = self.warehouse.path(f"checkpoints/{self.name}")
        writer = self.transform(*streams).writeStream.foreachBatch(self.commit)
        writer = writer.option("checkpointLocation", checkpoint_path)
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that feeds the sink."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch has not yet been committed to the table."""
    return table.progress.get("batch", -1) < batch_id


def update_running_totals(
    table: StoredTable, deltas: DataFrame, key_columns: Sequence[str], batch_id: int
) -> None:
    """Add a batch's `deltas` to the per-key running totals stored in a small table."""
    if not is_batch_pending(table, batch_id):
        # A stateful query commits its state only when the batch is fully evaluated.
        deltas.write.format("noop").mode("append").save()
        return
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas.columns if name not in key_columns
    ]
    table.create(deltas.groupBy(*key_columns).agg(*sum_exprs).schema)
    table.replace(
        table.read().unionByName(deltas).groupBy(*key_columns).agg(*sum_exprs),
        batch=batch_id,
    )


def quarantine_rows(
    quarantine_table: StoredTable, rows: DataFrame, batch_id: int
) -> None:
    """Quarantine rows that arrived too far out of order to be counted, if there are any."""
    if is_batch_pending(quarantine_table, batch_id) and not rows.isEmpty():
        quarantine_table.append(
            rows.withColumn("reject_reason", lit("out_of_turn")), batch=batch_id
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch, then unpersist it. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def arrival_delay() -> Column:
    """Return the interval from an event's `event_timestamp` to its `received_at`."""
    return col("received_at") - col("event_timestamp")


def is_on_time() -> Column:
    """Return whether an event's arrival delay is between zero and `ALLOWED_DELAY`, inclusive."""
    return arrival_delay().between(lit(timedelta(0)), lit(ALLOWED_DELAY))
