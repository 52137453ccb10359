"""Merge staged rows into the dimension tables.

An upsert or sync first deduplicates the stored table by key, and returns every key's row with the
``change`` made to it. Merges are idempotent: rerunning with the same input changes no values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import star
from playmart.functions.compare import ascending
from playmart.model import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Table
from playmart.operators.conform import REJECTION_COLUMN, IS_STORED_COLUMN, carried, fits
from playmart.operators.joins import new_rows, union_all
from playmart.operators.lookups import build_key_filter
from playmart.operators.merge import upsert
from playmart.operators.ranking import first_per_group
from playmart.sources.layout import collect_partition_days
from playmart.sources.scratch import checkpoint, materialize
from playmart.sources.warehouse import CommitMetadata, Warehouse


def upsert_users(
    warehouse: Warehouse,
    events: DataFrame,
    *,
    strict: bool = False,
    notes: CommitMetadata | None = None,
) -> DataFrame:
    """Upsert users with the name and level from their latest staged play.

    ``change`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` for a user who has no valid
    incoming row, or whose stored row is known to come from a later play.
    """
    target = deduplicate_dimension(warehouse, USERS)
    merged = upsert(target, star.user_rows(events), USERS, prefer_stored=_played_later)
    return _apply(warehouse, USERS, merged, strict, notes)


def advance_users(
    warehouse: Warehouse,
    events: DataFrame,
    *,
    strict: bool = False,
    notes: CommitMetadata | None = None,
) -> None:
    """Incrementally update users to match a full load of all plays, writing only changed rows.

    A late-arriving play never overwrites a newer one, whichever job stored it. A user whose latest
    play fails validation is moved from the table to quarantine until a later valid play arrives.
    """
    incoming = checkpoint(star.user_rows(events))
    quarantined = warehouse.read_folders(
        USERS, warehouse.existing(USERS).quarantine
    ).drop(REJECTION_COLUMN)
    key_filter = build_key_filter(incoming, ["user_id"])
    existing = warehouse.read(USERS.with_hidden, related=key_filter).unionByName(
        key_filter(quarantined)
    )
    order_by = [*star.latest_play_first(), F.desc(IS_STORED_COLUMN)]
    latest = first_per_group(
        union_all([carried(existing), incoming]), ["user_id"], order_by
    )
    changed = checkpoint(latest.filter(F.isnull(IS_STORED_COLUMN)))
    invalid = changed.filter(~fits(changed, USERS))
    warehouse.patch(USERS, changed, invalid, strict=strict, notes=notes)


def upsert_songs(
    warehouse: Warehouse,
    catalogue: DataFrame,
    *,
    strict: bool = False,
    notes: CommitMetadata | None = None,
) -> DataFrame:
    """Upsert songs from a catalogue batch, except where the stored song has the higher year.

    ``change`` is ``inserted``, ``updated`` or ``unchanged``.
    """
    target = deduplicate_dimension(warehouse, SONGS)
    merged = upsert(
        target, star.song_rows(catalogue), SONGS, prefer_stored=_has_higher_year
    )
    return _apply(
        warehouse, SONGS, merged.replace("kept", "unchanged", "change"), strict, notes
    )


def sync_artists(
    warehouse: Warehouse,
    catalogue: DataFrame,
    used_by: Sequence[DataFrame] | None = None,
    *,
    strict: bool = False,
    notes: CommitMetadata | None = None,
) -> DataFrame:
    """Sync artists to a full catalogue snapshot, retaining any that are still referenced.

    ``used_by`` lists the tables to check for ``artist_id`` references, by default the warehouse's
    songs and plays. ``change`` is ``inserted``, ``updated``, ``unchanged`` or ``deleted``.
    """
    if used_by is None:
        used_by = [warehouse.read(SONGS), warehouse.read(SONGPLAYS)]
    # No need to rescan the catalogue: the merge result has ``offered`` set for each of its artists.
    referencing_tables = used_by or [catalogue.limit(0)]
    referenced_ids = union_all(
        df.select("artist_id") for df in referencing_tables
    ).distinct()
    merged = upsert(
        deduplicate_dimension(warehouse, ARTISTS), star.artist_rows(catalogue), ARTISTS
    )
    change = (
        F.when(F.isnull("in_use") & F.isnull("offered"), "deleted")
        .when(F.col("change") == "kept", "unchanged")
        .otherwise(F.col("change"))
    )
    merged = merged.join(
        referenced_ids.withColumn("in_use", F.lit(True)), "artist_id", "left"
    )
    return _apply(
        warehouse, ARTISTS, merged.withColumn("change", change), strict, notes
    )


def add_seconds(
    warehouse: Warehouse, plays: DataFrame, *, notes: CommitMetadata | None = None
) -> None:
    """Append a row for each ``start_time`` in ``plays`` that is missing from the time dimension."""
    timestamps = plays.select(TIME.key)
    existing = build_key_filter(timestamps, [TIME.key])(
        warehouse.read(TIME, collect_partition_days(timestamps, TIME.key))
    )
    warehouse.append(
        TIME,
        star.time_rows(new_rows(timestamps, existing.select(TIME.key))),
        notes=notes,
    )


def deduplicate_dimension(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return one stored row per key: the highest year for songs, otherwise the first in sort order."""
    if table == SONGS:
        return star.deduplicate_songs(warehouse.read(table))
    df = warehouse.read(table.with_hidden)
    return first_per_group(df, [table.key], ascending(*table.with_hidden.value_columns))


def _played_later(stored: Column, offered: Column) -> Column:
    stored_play = stored["last_play"]
    incoming_ts = offered["last_play"]["ts"]
    return (
        stored_play.isNotNull()
        & incoming_ts.isNotNull()
        & (stored_play["ts"].isNull() | (stored_play["ts"] > incoming_ts))
    )


def _has_higher_year(stored: Column, offered: Column) -> Column:
    return offered["year"].isNotNull() & (
        stored["year"].isNull() | (stored["year"] > offered["year"])
    )


def _apply(
    warehouse: Warehouse,
    table: Table,
    merged: DataFrame,
    strict: bool,
    notes: CommitMetadata | None,
) -> DataFrame:
    merged = materialize(merged)
    retained = carried(
        merged.filter(F.col("change") != "deleted").drop(REJECTION_COLUMN)
    )
    rejected = merged.filter(F.isnotnull(REJECTION_COLUMN)).select(
        table.key, "offered.*", REJECTION_COLUMN
    )
    warehouse.rewrite(
        table, union_all([retained, rejected]), strict=strict, notes=notes
    )
    return merged.filter(F.isnotnull("change")).select(*table.columns, "change")
