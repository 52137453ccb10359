"""Maintain exact results over events that may be duplicated or arrive arbitrarily late.

A watermark would drop late events, and without one Spark's state store grows unbounded. Instead,
deduplicated events are stored in a *ledger*, a warehouse table partitioned by day. Each batch
scans only the affected partitions and shuffles only the entries that share its keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.model import Table
from playmart.operators.joins import new_rows, union_all
from playmart.operators.lookups import build_key_filter
from playmart.sources.layout import collect_partition_days
from playmart.sources.scratch import checkpoint
from playmart.sources.warehouse import RowFilter, Warehouse
from playmart.streaming.runner import MicroBatch, start_stream


@dataclass(frozen=True)
class LedgerChange:
    """Ledger entries for the keys a batch affects on its ``days``, ``before`` and ``after`` it.

    ``related`` filters any other table that has the ``unit`` key columns down to those keys.
    """

    before: DataFrame
    after: DataFrame
    days: set[date]
    related: RowFilter

    def gain(
        self, aggregate: Callable[[DataFrame], DataFrame], *metrics: str
    ) -> DataFrame:
        """Return the batch's delta in ``aggregate``'s ``metrics``, which must be additive across keys."""
        negated_before = aggregate(self.before).withColumns(
            {name: -F.col(name) for name in metrics}
        )
        return sum_metrics(aggregate(self.after).unionByName(negated_before), *metrics)


@dataclass(frozen=True)
class LiveTable:
    """A ``result`` table maintained incrementally from the distinct ``entries`` of all events.

    Attributes:
        entries: maps an event stream to ``ledger`` rows, with an optional ``rejection`` column.
        unit, reach: key columns and maximum distance in days. A new entry's effect depends only
            on entries with the same key within that distance.
        update: applies a batch to ``result``, and then to any ``helpers``.
    """

    ledger: Table
    result: Table
    entries: Callable[[DataFrame], DataFrame]
    unit: tuple[str, ...]
    update: Callable[[MicroBatch, LedgerChange], None]
    reach: int = 0
    helpers: tuple[Table, ...] = ()

    def start(
        self, warehouse: Warehouse, events: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the table's streaming query; see :func:`~playmart.streaming.runner.start_stream`."""
        for table in (self.ledger, self.result, *self.helpers):
            warehouse.create(table)
        entries = self.entries(events)
        return start_stream(
            warehouse, self.result.name, self.ledger, entries, self._apply, every
        )

    def _apply(self, batch: MicroBatch) -> None:
        warehouse = batch.warehouse
        valid_rows, rejected_rows = batch.split()
        days = collect_partition_days(valid_rows, self.ledger.dated_by)
        key_filter = build_key_filter(valid_rows, self.unit)
        scan_days = expand_days(days, -self.reach) | expand_days(days, self.reach)
        stored_entries = checkpoint(key_filter(warehouse.read(self.ledger, scan_days)))
        new_entries = checkpoint(new_rows(valid_rows, stored_entries))
        self.update(
            batch,
            LedgerChange(
                stored_entries,
                stored_entries.unionByName(new_entries),
                days,
                key_filter,
            ),
        )
        # Write the ledger last, so that a replayed batch identifies the same entries as new.
        batch.step(
            self.ledger,
            warehouse.append,
            self.ledger,
            union_all([new_entries, rejected_rows]),
        )


def expand_days(days: set[date], offset_days: int) -> set[date]:
    """Return ``days`` plus all dates up to ``offset_days`` later, or earlier if negative."""
    offsets = range(min(offset_days, 0), max(offset_days, 0) + 1)
    return {day + timedelta(days=offset) for offset in offsets for day in days}


def sum_metrics(df: DataFrame, *metrics: str) -> DataFrame:
    """Sum ``metrics``, grouping by all other columns."""
    keys = [name for name in df.columns if name not in metrics]
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in metrics))
