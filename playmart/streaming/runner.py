"""Write a stream to the warehouse in micro-batches with exactly-once semantics.

Spark's checkpoint tracks each batch's input and replays the last batch after an interruption.
Every table write records the batch id in its commit metadata (``notes``), so a replay skips the
tables that were already committed and writes the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.model import Table
from playmart.operators.conform import REJECTION_COLUMN
from playmart.sources.compaction import compact_folders
from playmart.sources.scratch import scratch_scope
from playmart.sources.warehouse import Warehouse

# Every append adds a folder to each affected partition. Compact them into one at this threshold.
COMPACT_AT_FOLDERS = 16


@dataclass(frozen=True)
class MicroBatch:
    """The ``rows`` of one micro-batch of the stream ``name``."""

    warehouse: Warehouse
    name: str
    batch_id: str
    rows: DataFrame

    def step(
        self, table: Table, write: Callable[..., object], *args: Any, **kwargs: Any
    ) -> None:
        """Call ``write(*args, notes=..., **kwargs)`` unless ``table`` already committed this batch."""
        metadata_key = f"stream:{self.name}"
        if self.warehouse.version(table).notes.get(metadata_key) != self.batch_id:
            write(*args, notes={metadata_key: self.batch_id}, **kwargs)
        compact_folders(self.warehouse, table, COMPACT_AT_FOLDERS)

    def split(self) -> tuple[DataFrame, DataFrame]:
        """Split the batch into valid and rejected rows using the ``rejection`` column."""
        is_valid = (
            F.isnull(REJECTION_COLUMN)
            if REJECTION_COLUMN in self.rows.columns
            else F.lit(True)
        )
        return self.rows.filter(is_valid).drop(REJECTION_COLUMN), self.rows.filter(
            ~is_valid
        )


def start_stream(
    warehouse: Warehouse,
    name: str,
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, passing each batch of ``stream_df`` to ``process_batch``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query processes all
    available input and stops. The checkpoint is stored in the warehouse's ``streams`` folder
    and is reused until the target ``table`` is dropped or reset.
    """
    dropped_in = warehouse.version(table).dropped_in
    checkpoint_name = f"{name}-after-{dropped_in}" if dropped_in else name

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, but the query id changes, so the pair is unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_df.persist()
        try:
            with scratch_scope():
                process_batch(
                    MicroBatch(warehouse, name, f"{query_id}/{batch_id}", batch_df)
                )
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{warehouse.root}/streams/{checkpoint_name}")
        .trigger(**trigger)
        .start()
    )
