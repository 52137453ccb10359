"""Compaction strategies that select table folders to merge. They never add, drop or modify rows."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable

from pyspark.sql import DataFrame

from playmart.model import Table
from playmart.sources.files import Location
from playmart.sources.warehouse import TableVersion, Warehouse, period_of

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


def compact_small_files(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact small files towards ``target_bytes``, per period and bucket and in the quarantine.

    Folders whose files average at least a quarter of that size are skipped, so a rerun writes
    nothing. Replaced files are deleted only after the commit, and only if this process wrote
    them; the rest become :meth:`~playmart.sources.warehouse.Warehouse.unused_folders`.
    """
    if warehouse.existing(table).patches:
        warehouse.compact(table, min_folders=2)
    snapshot = warehouse.existing(table)
    active_folders = snapshot.folders + snapshot.quarantine
    locations = {folder: _place(warehouse, table, folder) for folder in active_folders}
    sizes = {folder: location.size() for folder, location in locations.items()}
    file_counts = {
        folder: location.data_file_count() for folder, location in locations.items()
    }

    def needs_compaction(folders: list[str]) -> bool:
        num_parts = _parts_per_period(snapshot)
        files_per_part = math.ceil(
            sum(map(sizes.get, folders)) / num_parts / target_bytes
        )
        return (
            len(folders) > 1
            or sum(map(file_counts.get, folders)) > num_parts * files_per_part
        )

    candidates = [
        folder
        for folder in locations
        if 4 * sizes[folder] < file_counts[folder] * target_bytes
    ]
    to_compact = {
        folder
        for group in _group_folders(candidates, period_of)
        if needs_compaction(group)
        for folder in group
    }
    if to_compact:
        df = warehouse.read_folders(table, to_compact)
        num_files = math.ceil(sum(map(sizes.get, to_compact)) / target_bytes)
        rows_per_file = math.ceil(df.count() / num_files)
        warehouse.replace_folders(
            table,
            to_compact,
            _partition_for_compaction(df, table, num_files),
            rows_per_file,
        )
    if unused := warehouse.discard_unused(table):
        log.info(
            "%d unused folders of %s are left for your own clean-up",
            len(unused),
            table.name,
        )


def compact_folders(warehouse: Warehouse, table: Table, merge_factor: int) -> None:
    """Run size-tiered compaction within each period and the quarantine.

    A tier is merged once it has ``merge_factor`` folders. When called after every append, this
    keeps both the folder count and write amplification logarithmic in the number of appends.
    Patches are applied by rewriting their whole period.
    """
    snapshot = warehouse.existing(table)
    if any(
        len(patches) + 1 >= merge_factor
        for patches in _group_folders(snapshot.patches, period_of)
    ):
        warehouse.compact(table, merge_factor)
        snapshot = warehouse.existing(table)
    period_groups = _group_folders(snapshot.folders + snapshot.quarantine, period_of)
    candidates = [
        folder
        for folders in period_groups
        if len(folders) >= merge_factor
        for folder in folders
    ]
    sizes = {folder: _place(warehouse, table, folder).size() for folder in candidates}

    def get_size_tier(folder: str) -> tuple[str, int]:
        return period_of(folder), math.ceil(
            math.log(max(sizes[folder] / TARGET_FILE_BYTES, 1), merge_factor)
        )

    to_compact = {
        folder
        for group in _group_folders(candidates, get_size_tier)
        if len(group) >= merge_factor
        for folder in group
    }
    if to_compact:
        df = warehouse.read_folders(table, to_compact)
        num_files = math.ceil(sum(map(sizes.get, to_compact)) / TARGET_FILE_BYTES)
        warehouse.replace_folders(
            table, to_compact, _partition_for_compaction(df, table, num_files)
        )


def count_files(warehouse: Warehouse, table: Table, folders: Iterable[str]) -> int:
    """Count the data files in the given folders of a table."""
    return sum(_place(warehouse, table, folder).data_file_count() for folder in folders)


def _place(warehouse: Warehouse, table: Table, folder: str) -> Location:
    return Location(warehouse.spark, warehouse.data_path(table, folder))


def _group_folders(
    folders: Iterable[str], key: Callable[[str], Hashable]
) -> list[list[str]]:
    groups = defaultdict(list)
    for folder in folders:
        groups[key(folder)].append(folder)
    return list(groups.values())


def _parts_per_period(snapshot: TableVersion) -> int:
    table = snapshot.declaration
    is_split = table.bucket_by or (table.dated_by and snapshot.layout.period != "day")
    return snapshot.layout.buckets if is_split else 1


def _partition_for_compaction(df: DataFrame, table: Table, num_files: int) -> DataFrame:
    """Coalesce without a shuffle, unless the writer will repartition by period or bucket anyway."""
    return df if table.bucket_by or table.dated_by else df.coalesce(num_files)
