"""Incremental load: ingest new log files, append plays after the watermark and run all checks.

A *delivery* is the batch of new log files discovered by one run. It is registered before any of
its data is written, so the run after an interruption first completes exactly that batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import star
from playmart.model import CATALOGUE, EVENTS, LOG_FILES, SONGPLAYS, TIME, USERS
from playmart.operators.conform import REJECTION_COLUMN, filter_valid_rows
from playmart.operators.joins import skewed_join, union_all
from playmart.plans import dimensions, facts
from playmart.plans.full_load import DEFAULT_LOG_PATHS, stage_catalogue
from playmart.plans.progress import Load
from playmart.quality import checks
from playmart.sources.raw_json import list_files, parse_records, read_listed_lines
from playmart.sources.scratch import checkpoint, materialize
from playmart.sources.warehouse import Warehouse

# LOG_FILES metadata keys: last delivery started, watermark at its start, last delivery completed.
_BEGUN = "begun"
_MARK = "mark"
_FINISHED = "finished"


@dataclass(frozen=True)
class IncrementalRun:
    """Result of an incremental run: the staged ``events`` and the data quality ``report``."""

    events: DataFrame
    report: DataFrame


def run_increment(
    warehouse: Warehouse,
    logs: DataFrame | str,
    songs: DataFrame | str | None = None,
    paths: Mapping[str, str] = DEFAULT_LOG_PATHS,
    *,
    strict: bool = False,
    enforce: bool = True,
) -> IncrementalRun:
    """Load the unprocessed files in ``logs`` into an existing warehouse.

    ``songs``, if given, is a full catalogue snapshot and is merged first. Plays at or before the
    watermark are staged but not loaded; use :func:`~playmart.plans.facts.merge_plays` to backfill
    them. With ``enforce``, failed checks raise :class:`~playmart.quality.checks.QualityError` at
    the end.
    """
    batches = [warehouse.read(EVENTS).limit(0)]
    warehouse.create(LOG_FILES)
    if songs is not None:
        catalogue = stage_catalogue(warehouse, songs, strict=strict).rows
        dimensions.upsert_songs(warehouse, catalogue, strict=strict)
        dimensions.sync_artists(warehouse, catalogue, strict=strict)

    progress = warehouse.version(LOG_FILES).notes
    if progress.get(_BEGUN) != progress.get(_FINISHED):
        batches.append(_load_delivery(warehouse, logs, paths, strict))
    if _begin_delivery(warehouse, logs):
        batches.append(_load_delivery(warehouse, logs, paths, strict))
    return IncrementalRun(
        union_all(batches), checks.run_quality_gate(warehouse.star(), enforce=enforce)
    )


def _begin_delivery(warehouse: Warehouse, logs: DataFrame | str) -> bool:
    """Register new log files as a delivery and return whether any were found."""
    source_files = list_files(warehouse.spark, logs) if isinstance(logs, str) else logs
    source_files = source_files.select("file_path").distinct()
    new_files = checkpoint(
        source_files.join(warehouse.read(LOG_FILES), "file_path", "left_anti")
    )
    if new_files.isEmpty():
        return False
    delivery_id = warehouse.version(LOG_FILES).notes.get(_BEGUN, 0) + 1
    notes = {_BEGUN: delivery_id, _MARK: warehouse.marks(SONGPLAYS)["start_time"]}
    warehouse.append(
        LOG_FILES, new_files.withColumn("delivery", F.lit(delivery_id)), notes=notes
    )
    return True


def _load_delivery(
    warehouse: Warehouse, logs: DataFrame | str, paths: Mapping[str, str], strict: bool
) -> DataFrame:
    """Load the latest delivery into the tables that have not committed it; return its events."""
    progress = warehouse.version(LOG_FILES).notes
    delivery_id = progress[_BEGUN]
    files = (
        warehouse.read(LOG_FILES)
        .filter(F.col("delivery") == delivery_id)
        .select("file_path")
    )
    if isinstance(logs, str):
        records = read_listed_lines(files)
    else:
        records = skewed_join(logs, files, ["file_path"], "left_semi")
    parsed_df = parse_records(records, EVENTS, paths, keep=["file_path"])

    load = Load(warehouse, (EVENTS, SONGPLAYS, USERS, TIME), f"delivery-{delivery_id}")
    if result := load.step(EVENTS, warehouse.append, EVENTS, parsed_df, strict=strict):
        events = result.rows
    else:
        events = (
            materialize(parsed_df)
            .filter(F.isnull(REJECTION_COLUMN))
            .select(*EVENTS.columns)
        )
    catalogue = warehouse.read(CATALOGUE)
    load.step(
        SONGPLAYS, facts.load_new_plays, warehouse, events, catalogue, strict=strict
    )
    load.step(USERS, dimensions.advance_users, warehouse, events, strict=strict)
    new_plays = filter_valid_rows(star.play_rows(events), SONGPLAYS).filter(
        facts.is_after_watermark(progress[_MARK])
    )
    load.step(TIME, dimensions.add_seconds, warehouse, new_plays)
    warehouse.note(LOG_FILES, {_FINISHED: delivery_id})
    return events
