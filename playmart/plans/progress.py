"""Track the progress of a multi-table load so that it can resume after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from contextlib import closing
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame

from playmart.concurrency import iter_job_results
from playmart.model import Table
from playmart.sources.warehouse import CommitMetadata, Warehouse, WriteResult

log = logging.getLogger(__name__)

_LOAD_NOTE_KEY = "load"


class Load:
    """One attempt at loading the input batch identified by ``load_id``.

    Progress is metadata committed atomically with each table's rows, so the two stay consistent.
    Without a ``load_id``, a new load starts with every table pending.
    """

    def __init__(
        self, warehouse: Warehouse, tables: Iterable[Table], load_id: str | None = None
    ) -> None:
        self.warehouse = warehouse
        self.load_id = load_id or uuid4().hex
        self.attempt = 1 + max(
            (self.finished_in(table) or 0 for table in tables), default=0
        )

    def finished_in(self, table: Table) -> int | None:
        """Return the number of the attempt that committed the table, or None if it is pending.

        Attempts are numbered from 1, counting only those that committed at least one table.
        """
        return self._note(table).get("attempt")

    def rows_before(self, table: Table) -> DataFrame:
        """Read the table's pre-load snapshot, even if an earlier attempt has changed the table."""
        return self.warehouse.read(
            table, version=self._note(table).get("replaced_version")
        )

    def step(
        self, table: Table, write_fn: Callable[..., Any], *args: Any, **kwargs: Any
    ) -> Any:
        """Return ``write_fn(*args, notes=..., **kwargs)``, or None if already committed."""
        if self.finished_in(table):
            log.info("Load %s has already committed %s", self.load_id, table.name)
            return None
        metadata = {
            "id": self.load_id,
            "attempt": self.attempt,
            "replaced_version": self.warehouse.version(table).number,
        }
        return write_fn(*args, notes={_LOAD_NOTE_KEY: metadata}, **kwargs)

    def write_all(self, jobs: Mapping[Table, Callable[[Warehouse], Any]]) -> None:
        """Write the pending tables concurrently and commit them in order as they become ready.

        Each job must write its table exactly once, to the warehouse passed to it, and must not read
        the other jobs' tables. Uncommitted drafts are discarded on success or failure, including
        any left by an earlier attempt in this process.
        """

        def write_draft(table: Table) -> WriteResult:
            draft_warehouse = _DraftWarehouse(self.warehouse)
            jobs[table](draft_warehouse)
            [draft] = draft_warehouse.held
            return draft

        pending = [table for table in jobs if not self.finished_in(table)]
        try:
            with closing(
                iter_job_results(self.warehouse.spark, write_draft, pending)
            ) as drafts:
                for table, draft in zip(pending, drafts):
                    self.step(table, self.warehouse.publish, draft)
        finally:
            for table in pending:
                self.warehouse.discard_drafts(table)

    def replace_all(
        self, builders: Mapping[Table, Callable[[], DataFrame]], strict: bool
    ) -> None:
        """Overwrite each pending table with its builder's output, using :meth:`write_all`."""

        def replace_table(table: Table, warehouse: Warehouse) -> None:
            warehouse.replace(table, builders[table](), strict=strict)

        self.write_all({table: partial(replace_table, table) for table in builders})

    def _note(self, table: Table) -> dict[str, Any]:
        metadata = self.warehouse.version(table).notes.get(_LOAD_NOTE_KEY, {})
        return metadata if metadata.get("id") == self.load_id else {}


class _DraftWarehouse(Warehouse):
    """A warehouse view that defers commits, leaving drafts for the underlying one to publish."""

    def __init__(self, warehouse: Warehouse) -> None:
        vars(self).update(vars(warehouse))
        self.held: list[WriteResult] = []

    def publish(
        self, draft: WriteResult, notes: CommitMetadata | None = None
    ) -> WriteResult:
        state = draft.state.but(notes={**draft.state.notes, **(notes or {})})
        self.held.append(WriteResult(draft.rows, draft.rejected, state, draft.folder))
        return draft
