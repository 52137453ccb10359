"""Full load: raw JSON to staging tables, then staging tables to a validated star schema.

Each step overwrites its table, so reruns are idempotent. Rejected rows go to the table's
quarantine; with ``strict``, the step fails instead and the table keeps its existing rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from playmart import star
from playmart.concurrency import map_jobs
from playmart.model import (
    ARTISTS,
    CATALOGUE,
    EVENTS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)
from playmart.plans.progress import Load
from playmart.quality import checks
from playmart.sources.raw_json import parse_records, read_files, read_lines
from playmart.sources.warehouse import CommitMetadata, Warehouse, WriteResult

# JSON keys of a log line. They differ from the event column names only by case.
LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page "
    "registration sessionId song status ts userAgent userId"
).split()

DEFAULT_LOG_PATHS = {key.lower(): f"$.{key}" for key in LOG_KEYS}


def stage_events(
    warehouse: Warehouse,
    logs: DataFrame | str,
    paths: Mapping[str, str] = DEFAULT_LOG_PATHS,
    *,
    strict: bool = False,
    notes: CommitMetadata | None = None,
) -> WriteResult:
    """Load the event table from a directory of JSON Lines files or a DataFrame of raw records.

    ``paths`` maps each column to its JSON path.
    """
    records = read_lines(warehouse.spark, logs) if isinstance(logs, str) else logs
    parsed_df = parse_records(records, EVENTS, paths)
    return warehouse.replace(EVENTS, parsed_df, strict=strict, notes=notes)


def stage_catalogue(
    warehouse: Warehouse,
    songs: DataFrame | str,
    *,
    strict: bool = False,
    notes: CommitMetadata | None = None,
) -> WriteResult:
    """Load the catalogue table from a directory of single-object JSON files or raw records."""
    records = read_files(warehouse.spark, songs) if isinstance(songs, str) else songs
    parsed_df = parse_records(records, CATALOGUE)
    return warehouse.replace(CATALOGUE, parsed_df, strict=strict, notes=notes)


def build_star(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    *,
    strict: bool = False,
    load_id: str | None = None,
    stop_after: Table = TIME,
) -> Load:
    """Build and commit users, songs, artists, songplays and time, in that order.

    A retry with the same ``load_id`` writes only the tables that are not yet committed.
    ``stop_after`` ends this attempt early, for example to defer the fact table to a later one.
    This process's uncommitted files are discarded; files left by a killed process are never read.
    """
    load = Load(warehouse, STAR_TABLES, load_id)
    builders = {
        USERS: lambda: star.user_rows(events),
        SONGS: lambda: star.song_rows(catalogue),
        ARTISTS: lambda: star.artist_rows(catalogue),
        SONGPLAYS: lambda: star.fact_rows(events, catalogue),
        TIME: lambda: star.time_rows(warehouse.read(SONGPLAYS)),
    }
    targets = STAR_TABLES[: STAR_TABLES.index(stop_after) + 1]
    # The time dimension is built from the committed fact table, so it must run afterwards.
    for tables in ((USERS, SONGS, ARTISTS, SONGPLAYS), (TIME,)):
        load.replace_all(
            {table: builders[table] for table in tables if table in targets}, strict
        )
    return load


def run_etl(
    warehouse: Warehouse,
    logs: DataFrame | str,
    songs: DataFrame | str,
    paths: Mapping[str, str] = DEFAULT_LOG_PATHS,
    *,
    strict: bool = False,
    load_id: str | None = None,
    enforce: bool = True,
) -> DataFrame:
    """Stage both sources, build the star schema and return the data quality report.

    With ``enforce``, failed checks raise :class:`~playmart.quality.checks.QualityError` after all
    checks have run. Writes are not rolled back, so the tables can be inspected.
    """
    load = Load(warehouse, (EVENTS, CATALOGUE), load_id)
    staging_steps = [
        (EVENTS, stage_events, warehouse, logs, paths),
        (CATALOGUE, stage_catalogue, warehouse, songs),
    ]
    map_jobs(
        warehouse.spark, lambda args: load.step(*args, strict=strict), staging_steps
    )
    staged_dfs = warehouse.read(EVENTS), warehouse.read(CATALOGUE)
    build_star(warehouse, *staged_dfs, strict=strict, load_id=load.load_id)
    return checks.run_quality_gate(warehouse.star(), enforce=enforce)
