"""Incrementally refresh the star schema from staging, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.model import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS
from playmart.plans import dimensions, facts, repairs
from playmart.plans.progress import Load
from playmart.quality import checks
from playmart.sources.warehouse import Warehouse


def refresh_star(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    *,
    strict: bool = False,
    load_id: str | None = None,
    enforce: bool = True,
) -> DataFrame:
    """Merge users, songs, artists and plays, repair the time dimension and run quality checks.

    The four merges run concurrently and are committed in that order.

    Returns each check's count before and after. A retry with the same ``load_id`` resumes after
    the last committed table and produces the same result as an uninterrupted run. With
    ``enforce``, failed checks raise :class:`~playmart.quality.checks.QualityError` at the end.
    """
    load = Load(warehouse, STAR_TABLES, load_id)
    tables_before = {table.name: load.rows_before(table) for table in STAR_TABLES}
    artist_refs = [tables_before[SONGS.name], tables_before[SONGPLAYS.name]]

    load.write_all(
        {
            USERS: lambda wh: dimensions.upsert_users(wh, events, strict=strict),
            SONGS: lambda wh: dimensions.upsert_songs(wh, catalogue, strict=strict),
            ARTISTS: lambda wh: dimensions.sync_artists(
                wh, catalogue, artist_refs, strict=strict
            ),
            SONGPLAYS: lambda wh: facts.merge_plays(
                wh, events, catalogue, strict=strict
            ),
        }
    )
    load.step(TIME, repairs.repair_time, warehouse, confirm=False)
    return checks.compare_check_results(
        tables_before, warehouse.star(), enforce=enforce
    )
