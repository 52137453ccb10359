"""A folder of versioned Parquet tables with atomic commits.

Overwriting a Parquet table in place leaves it empty if the job fails. Instead, Spark writes every
change to a new folder, and a small JSON manifest then lists the folders that make up the table::

    songplays/data/write-3f9c.../slice=2024-10-28/    rows for one period
    songplays/data/write-3f9c.../slice=rejected/      rows quarantined by that write
    songplays/versions/00000007.json                  active folders and job progress

Rows, quarantined records and progress are committed atomically, and files from incomplete writes
are never read. Published files are immutable, so a DataFrame is a snapshot of the version it was
read from. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.model import STAR_TABLES, Table, nullable_fields
from playmart.operators.conform import REJECTION_COLUMN, REJECTION_TYPE, carried, judged
from playmart.operators.joins import union_all
from playmart.operators.ranking import first_per_group
from playmart.sources.files import Location, ManagedFolder
from playmart.sources.layout import (
    LAST_DAY,
    MAX_ROWS_PER_FILE,
    REJECTED_PARTITION,
    PARTITION_COLUMN,
    Layout,
    partition_day,
    is_in_partition_days,
    periods_for_days,
    write_slices,
)

log = logging.getLogger(__name__)

CommitMetadata = Mapping[str, Any]
RowFilter = Callable[[DataFrame], DataFrame]

_PATCH_FIELDS = nullable_fields(patch_no="bigint", is_removed="boolean")


class MissingTableError(LookupError):
    """The table was never created, or has been dropped."""


class RejectedRowsError(ValueError):
    """Rows failed validation during a strict write. Nothing was committed."""


class ConcurrentWriteError(RuntimeError):
    """Another job changed the table during this write, so the write was not committed."""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one published snapshot of a table.

    Attributes:
        declaration: the table definition; None before creation and after a drop.
        adopted: the path of an external Parquet table whose rows are included in this one.
        masked: the days for which the external rows have been overwritten.
        folders, quarantine: the table's own partition paths, relative to its ``data`` folder.
        patches: the partition paths written by :meth:`Warehouse.patch`.
        notes: commit metadata that jobs use to track their progress.
        marks: the watermarks returned by :meth:`Warehouse.marks`, if known at the last write.
        dropped_in: the number of the version that last dropped the table, or 0.
    """

    number: int
    layout: Layout
    declaration: Table | None = None
    adopted: str | None = None
    masked: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    quarantine: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    marks: dict[str, str | None] | None = None
    dropped_in: int = 0

    def but(self, **changes: Any) -> TableVersion:
        """Return a copy with the given attributes replaced."""
        return TableVersion(**{**vars(self), **changes})

    def only(self, predicate: Callable[[str], bool]) -> TableVersion:
        """Return a copy with only the partition paths that match ``predicate``."""
        attrs = "folders", "quarantine", "patches"
        return self.but(
            **{attr: list(filter(predicate, getattr(self, attr))) for attr in attrs}
        )


@dataclass(frozen=True)
class WriteResult:
    """The accepted and quarantined rows of a write, read back from its output files."""

    rows: DataFrame
    rejected: DataFrame
    state: TableVersion
    folder: ManagedFolder


def period_of(folder: str) -> str:
    """Extract the partition value from a path in :attr:`TableVersion.folders`."""
    return folder.rpartition("=")[2]


def _keep_all_rows(rows: DataFrame) -> DataFrame:
    return rows


class Warehouse:
    """Reads and writes the tables under ``root``. Newly created tables use ``layout``.

    Every write validates new rows against the table definition. Invalid rows are quarantined, or
    fail the write if ``strict`` is set. ``notes`` are committed atomically with the rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: Layout = Layout()
    ) -> None:
        self.spark = spark
        self.root = str(Location(spark, root))
        self.layout = layout
        self._last_seen: dict[str, TableVersion] = {}
        # Folders created by this instance, keyed by table name. It never deletes any others.
        self._drafts: dict[str, set[ManagedFolder]] = {}
        self._published: dict[str, set[ManagedFolder]] = {}

    def tables(self) -> list[Table]:
        """List every table ever created in this warehouse. Dropped tables have no columns."""
        candidates = (
            Table(name, ()) for name in Location(self.spark, self.root).names()
        )
        states = ((table, self.version(table)) for table in candidates)
        return [state.declaration or table for table, state in states if state.number]

    def exists(self, table: Table) -> bool:
        return self.version(table).declaration is not None

    def create(self, table: Table, adopt: str | None = None) -> None:
        """Create the table if it doesn't exist.

        It starts empty, or with the rows of the external Parquet table at ``adopt``. The external
        table is read in place and is never copied or modified.
        """
        base = self.version(table)
        if base.declaration is None:
            external_path = str(Location(self.spark, adopt)) if adopt else None
            self._commit(table, base.but(declaration=table, adopted=external_path))

    def drop(self, table: Table) -> None:
        """Drop the table if it exists. Its files remain and appear in :meth:`unused_folders`."""
        base = self.version(table)
        if base.declaration is not None:
            self._commit(table, TableVersion(base.number, self.layout))

    def version(self, table: Table, number: int | None = None) -> TableVersion:
        """Return the given table version, or the latest by default. Versions start at 1."""
        if number is not None:
            return self._load(table, number)
        # Versions are immutable, so list the folder once and then only probe for newer ones.
        state = self._last_seen.get(table.name)
        if state is None:
            versions_dir = Location(self.spark, f"{self.root}/{table.name}/versions")
            state = self._load(table, versions_dir.entry_count())
        while self._version_file(table, state.number + 1).exists():
            state = self._load(table, state.number + 1)
        self._last_seen[table.name] = state
        return state

    def existing(self, table: Table, number: int | None = None) -> TableVersion:
        """Like :meth:`version`, but raise :class:`MissingTableError` if the table doesn't exist."""
        state = self.version(table, number)
        if state.declaration is None:
            raise MissingTableError(f"{self.root} has no table {table.name}")
        return state

    def read(
        self,
        table: Table,
        days: Collection[date] | None = None,
        version: int | None = None,
        related: RowFilter = _keep_all_rows,
    ) -> DataFrame:
        """Read a table. If ``days`` is given, filter to those days and prune other partitions.

        ``related`` filters rows on the ``identity`` columns before any patches are joined.
        """
        state = self.existing(table, version)
        if days is None:
            return self._rows(table, state, related)
        periods = periods_for_days(days)
        rows = self._rows(
            table, state.only(lambda folder: period_of(folder) in periods), related
        )
        return rows.filter(is_in_partition_days(table.dated_by, days))

    def read_since(
        self, table: Table, day: date, related: RowFilter = _keep_all_rows
    ) -> DataFrame:
        """Read the rows dated on or after ``day``, pruning earlier partitions."""
        state = self.existing(table)
        periods = periods_for_days([day])
        start = day.isoformat()
        pruned = state.only(
            lambda folder: period_of(folder) in periods or period_of(folder) > start
        )
        return self._rows(table, pruned, related).filter(
            partition_day(table.dated_by) >= day
        )

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given partition folders, including hidden columns and ``rejection``."""
        schema = f"{table.with_hidden.schema}, {REJECTION_COLUMN} {REJECTION_TYPE}"
        return self._scan(table, folders, schema)

    def with_patches(
        self,
        table: Table,
        rows: DataFrame,
        patches: list[str],
        related: RowFilter = _keep_all_rows,
    ) -> DataFrame:
        """Apply the upserts and deletes in ``patches`` to a table's stored ``rows``."""
        if not patches:
            return rows
        join_keys = list(table.identity)
        changes = related(
            self._scan(table, patches, _with_patch_fields(table).with_hidden.schema)
        )
        latest = first_per_group(
            changes, join_keys, [F.desc("patch_no"), F.asc("is_removed")]
        )
        upserts = latest.filter(F.isnull("is_removed"))
        return union_all([rows.join(changes, join_keys, "left_anti"), upserts]).select(
            table.columns
        )

    def star(self) -> dict[str, DataFrame]:
        """Return the five star schema tables, keyed by name."""
        return {table.name: self.read(table) for table in STAR_TABLES}

    def quarantine(self, table: Table) -> DataFrame:
        """Return the distinct records rejected since the table was last replaced, with reasons."""
        return (
            self._rejected(table, self.version(table).quarantine)
            .drop("copies")
            .distinct()
        )

    def marks(self, table: Table) -> dict[str, str | None]:
        """Return the high watermarks of the surrogate key and time column, as strings or None.

        Appends commit them with their rows. If the last write didn't, the columns are scanned.
        """
        return self._marked(table).marks

    def data_path(self, table: Table, folder: str = "") -> str:
        """Return the full path of an entry in :attr:`TableVersion.folders`."""
        return f"{self.root}/{table.name}/data/{folder}".rstrip("/")

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded and orphaned folders, deletable once no job is running or unfinished."""
        state = self.version(table)
        active = {*state.folders, *state.quarantine, *state.patches}
        unused = []
        for write_dir in Location(self.spark, self.data_path(table)).names():
            partitions = set(self._slices(table, write_dir))
            unused += (
                sorted(partitions - active) if partitions & active else [write_dir]
            )
        return [self.data_path(table, folder) for folder in unused]

    def discard_drafts(self, table: Table) -> None:
        """Delete this instance's unpublished writes for a table."""
        for folder in self._drafts.pop(table.name, ()):
            folder.remove()

    def discard_unused(self, table: Table) -> list[str]:
        """Delete the :meth:`unused_folders` created by this instance, and return the rest.

        DataFrames of the table's earlier versions can no longer be read afterwards.
        """
        self.discard_drafts(table)
        unused = set(self.unused_folders(table))
        published = self._published.get(table.name, set())
        for folder in list(published):
            if self.data_path(table, folder.name) in unused:
                folder.remove()
                published.remove(folder)
            for name in folder.names():
                if self.data_path(table, f"{folder.name}/{name}") in unused:
                    folder.remove_part(name)
        return self.unused_folders(table)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        *,
        strict: bool = False,
        notes: CommitMetadata | None = None,
    ) -> WriteResult:
        """Append rows without enforcing key uniqueness. Generated keys exceed all existing ones."""
        base = self._marked(table)
        return self.publish(
            self._write(table, base, rows, strict, _next_key(table, base)), notes
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        strict: bool = False,
        notes: CommitMetadata | None = None,
    ) -> WriteResult:
        """Fully reload the table, discarding its existing rows, quarantine and commit metadata."""
        return self.publish(self.draft(table, rows, strict=strict), notes)

    def draft(
        self, table: Table, rows: DataFrame, *, strict: bool = False
    ) -> WriteResult:
        """Stage a :meth:`replace` by writing the rows without committing them."""
        base = self.version(table)
        empty = TableVersion(base.number, base.layout, dropped_in=base.dropped_in)
        return self._write(table, empty, rows, strict)

    def publish(
        self, staged: WriteResult, notes: CommitMetadata | None = None
    ) -> WriteResult:
        """Commit a :meth:`draft` as the table's current version."""
        state = staged.state
        table = staged.state.declaration
        # Stop tracking it as a draft first: a commit that appears to fail may still have succeeded.
        self._drafts[table.name].remove(staged.folder)
        self._published.setdefault(table.name, set()).add(staged.folder)
        self._commit(table, state.but(notes={**state.notes, **(notes or {})}))
        return staged

    def note(self, table: Table, notes: CommitMetadata) -> None:
        """Record ``notes`` in a metadata-only commit."""
        state = self.existing(table)
        self._commit(table, state.but(notes={**state.notes, **notes}))

    def rewrite(
        self,
        table: Table,
        rows: DataFrame,
        days: Collection[date] | None = None,
        *,
        strict: bool = False,
        notes: CommitMetadata | None = None,
    ) -> WriteResult:
        """Overwrite the whole table, or only the given ``days``, with ``rows``.

        ``rows`` may be derived from the table itself. Other days that share a partition with
        ``days`` are rewritten unchanged; other partitions and external files are left untouched.
        """
        base = self._marked(table)
        if days is None:
            retained = base.but(
                adopted=None, masked=[], folders=[], patches=[], marks=None
            )
        else:
            periods = periods_for_days(days)
            if base.layout.period != "day":
                affected = base.only(lambda folder: period_of(folder) in periods).but(
                    adopted=None
                )
                unchanged_df = self._rows(table.with_hidden, affected)
                unchanged_df = unchanged_df.filter(
                    ~is_in_partition_days(table.dated_by, days)
                )
                rows = carried(union_all([judged(rows, table), unchanged_df]))
            iso_days = {day.isoformat() for day in days}
            latest_day = (base.marks.get(table.dated_by) or "").split(" ")[0]
            watermarks_valid = max(iso_days, default="") < min(
                latest_day, LAST_DAY.isoformat()
            )
            retained = base.only(lambda folder: period_of(folder) not in periods).but(
                masked=sorted({*base.masked, *iso_days}) if base.adopted else [],
                marks=base.marks if watermarks_valid else None,
            )
        return self.publish(
            self._write(table, retained, rows, strict, _next_key(table, base)), notes
        )

    def patch(
        self,
        table: Table,
        rows: DataFrame,
        removed: DataFrame | None = None,
        *,
        strict: bool = False,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Delete the rows matching ``removed`` on the ``identity`` columns, then upsert ``rows``.

        Only the changes are written. They are merged on read until :meth:`compact` applies them.
        """
        base = self.existing(table)
        if not (base.adopted or base.folders or base.patches):
            self.append(table, rows, strict=strict, notes=notes)
            return
        if removed is not None:
            tombstones = removed.select(
                *table.identity, F.lit(True).alias("is_removed")
            )
            rows = union_all([rows, carried(tombstones)])
        rows = rows.withColumn("patch_no", F.lit(base.number))
        staged = self._write(
            _with_patch_fields(table), base.but(folders=base.patches), rows, strict
        )
        patches = staged.state.folders
        state = staged.state.but(
            declaration=table, folders=base.folders, patches=patches
        )
        self.publish(replace(staged, state=state), notes)

    def replace_folders(
        self,
        table: Table,
        folders: Collection[str],
        rows: DataFrame,
        file_rows: int = MAX_ROWS_PER_FILE,
    ) -> None:
        """Replace partition folders with some or all of their rows from :meth:`read_folders`."""
        retained = self.existing(table).only(lambda folder: folder not in folders)
        self.publish(
            self._write(
                table, retained, carried(rows), strict=False, file_rows=file_rows
            )
        )

    def compact(self, table: Table, min_folders: int = 1) -> None:
        """Compact each period with at least ``min_folders`` folders into one, preserving all rows.

        By default this rewrites the whole table, migrating any external rows to its layout.
        """
        base = self.existing(table)
        folder_counts = Counter(map(period_of, base.folders + base.patches))
        periods = {
            period for period, count in folder_counts.items() if count >= min_folders
        }
        # Patches can't be compacted without the external rows that they replace.
        if min_folders == 1 or (periods and base.patches and base.adopted):
            to_compact = base
            retained = base.but(adopted=None, masked=[], folders=[], patches=[])
        else:
            to_compact = base.only(lambda folder: period_of(folder) in periods).but(
                adopted=None
            )
            retained = base.only(lambda folder: period_of(folder) not in periods)
        if periods or to_compact.adopted:
            rows = carried(self._rows(base.declaration.with_hidden, to_compact))
            self.publish(self._write(base.declaration, retained, rows, strict=False))

    def _write(
        self,
        table: Table,
        base: TableVersion,
        rows: DataFrame,
        strict: bool,
        first_key: int = 0,
        file_rows: int = MAX_ROWS_PER_FILE,
    ) -> WriteResult:
        """Write rows to a new folder and add its partitions to an uncommitted copy of ``base``."""
        target = ManagedFolder(self.spark, self.data_path(table), "write")
        try:
            write_slices(
                judged(rows, table),
                table,
                base.layout,
                str(target),
                first_key,
                file_rows,
            )
            partitions = self._slices(table, target.name)
            valid_dirs = [
                folder
                for folder in partitions
                if period_of(folder) != REJECTED_PARTITION
            ]
            rejected_dirs = [
                folder
                for folder in partitions
                if period_of(folder) == REJECTED_PARTITION
            ]
            valid_df = self._scan(table, valid_dirs, table.schema)
            rejected_df = self._rejected(table, rejected_dirs)
            if strict and rejected_dirs:
                raise RejectedRowsError(
                    f"{table.name} refuses rows: {_format_rejection_counts(rejected_df)}"
                )
        except Exception:
            target.remove()
            raise
        self._drafts.setdefault(table.name, set()).add(target)
        if rejected_dirs:
            log.info(
                "Quarantined rows of %s in %s",
                table.name,
                self.data_path(table, rejected_dirs[0]),
            )
        state = base.but(
            declaration=table,
            folders=base.folders + valid_dirs,
            quarantine=base.quarantine + rejected_dirs,
            marks=_advance_watermarks(base.marks, valid_df) if base.marks else None,
        )
        return WriteResult(valid_df, rejected_df, state, target)

    def _commit(self, table: Table, state: TableVersion) -> None:
        """Commit ``state`` as version ``state.number + 1``."""
        state = state.but(number=state.number + 1)
        pending_file = Location(
            self.spark, f"{self.root}/{table.name}/pending-{uuid4().hex}.json"
        )
        pending_file.write_text(json.dumps(asdict(state), indent=1))
        try:
            pending_file.rename(self._version_file(table, state.number))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{table.name} changed during this write"
            ) from exc
        log.info("Published version %d of %s", state.number, table.name)

    def _load(self, table: Table, number: int) -> TableVersion:
        manifest = (
            json.loads(self._version_file(table, number).read_text()) if number else {}
        )
        if not manifest.get("declaration"):
            return TableVersion(number, self.layout, dropped_in=number)
        manifest["declaration"] = Table.from_dict(manifest["declaration"])
        manifest["layout"] = Layout(**manifest["layout"])
        return TableVersion(**manifest)

    def _marked(self, table: Table) -> TableVersion:
        """Return the latest version, computing its watermarks if it was committed without them."""
        state = self.version(table)
        if state.marks is None:
            columns = (
                filter(None, (table.key, table.dated_by)) if table.generated_key else ()
            )
            watermarks = dict.fromkeys(columns)
            if watermarks and (state.folders or state.adopted):
                watermarks = _advance_watermarks(watermarks, self._rows(table, state))
            state = self._last_seen[table.name] = state.but(marks=watermarks)
        return state

    def _version_file(self, table: Table, number: int) -> Location:
        return Location(
            self.spark, f"{self.root}/{table.name}/versions/{number:08d}.json"
        )

    def _slices(self, table: Table, write_dir: str) -> list[str]:
        names = Location(self.spark, self.data_path(table, write_dir)).names()
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _scan(self, table: Table, folders: Collection[str], schema: str) -> DataFrame:
        paths = [self.data_path(table, folder) for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _rows(
        self, table: Table, state: TableVersion, related: RowFilter = _keep_all_rows
    ) -> DataFrame:
        rows = self._scan(table, state.folders, table.schema)
        if state.adopted:
            # Read the external table separately because it may use any partitioning scheme.
            external_df = self.spark.read.schema(table.schema).parquet(state.adopted)
            is_masked = is_in_partition_days(
                table.dated_by, list(map(date.fromisoformat, state.masked))
            )
            external_df = external_df.select(*table.columns).filter(~is_masked)
            rows = external_df.unionByName(rows) if state.folders else external_df
        return self.with_patches(table, related(rows), state.patches, related)

    def _rejected(self, table: Table, folders: list[str]) -> DataFrame:
        return self._scan(
            table, folders, f"{REJECTION_COLUMN} {REJECTION_TYPE}"
        ).select(f"{REJECTION_COLUMN}.*")


def _with_patch_fields(table: Table) -> Table:
    return replace(table, hidden=table.hidden + _PATCH_FIELDS)


def _next_key(table: Table, state: TableVersion) -> int:
    max_key = state.marks.get(table.key)
    return 0 if max_key is None else max(int(max_key) + 1, 0)


def _advance_watermarks(
    watermarks: Mapping[str, str | None], rows: DataFrame
) -> dict[str, str | None]:
    """Return the greater of each watermark and its column's maximum in ``rows``."""
    dtypes = dict(rows.dtypes)
    max_exprs = (
        F.greatest(F.max(name), F.lit(watermark).cast(dtypes[name]))
        .cast("string")
        .alias(name)
        for name, watermark in watermarks.items()
    )
    return rows.agg(*max_exprs).first().asDict()


def _format_rejection_counts(rejected_df: DataFrame) -> str:
    counts = (
        rejected_df.groupBy(F.concat_ws(" in ", "reason", "bad_column"))
        .count()
        .collect()
    )
    return ", ".join(f"{count} with {reason}" for reason, count in sorted(counts))
