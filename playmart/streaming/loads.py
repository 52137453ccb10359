"""Streaming loads for the event staging table, the fact table and the time and user dimensions.

Each loader starts and returns a streaming query; see :func:`~playmart.streaming.runner.start_stream`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart import star
from playmart.functions.json_values import is_blank
from playmart.model import EVENTS, SONGPLAYS, TIME, USERS, Table, nullable_fields
from playmart.operators.conform import filter_valid_rows
from playmart.operators.joins import union_all
from playmart.plans.dimensions import add_seconds, advance_users
from playmart.plans.facts import merge_plays
from playmart.plans.full_load import DEFAULT_LOG_PATHS
from playmart.sources.raw_json import parse_records, read_listed_lines
from playmart.sources.streams import read_path_stream
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import MicroBatch, start_stream

BLANK_LINES = Table(
    "blank_log_lines", nullable_fields(file_path="string", skipped="bigint")
)


def stage_log_lines(
    warehouse: Warehouse,
    source: DataFrame | str,
    json_paths: Mapping[str, str] = DEFAULT_LOG_PATHS,
    every: str | None = None,
) -> StreamingQuery:
    """Append log lines to the event table, and quarantine those that fail to load.

    ``source`` is a folder to watch for new JSON files, or a stream of raw records.
    """
    is_folder = isinstance(source, str)
    warehouse.create(EVENTS)
    warehouse.create(BLANK_LINES)

    def process_batch(batch: MicroBatch) -> None:
        records = read_listed_lines(batch.rows) if is_folder else batch.rows
        parsed = parse_records(records, EVENTS, json_paths, keep=["file_path"])
        blanks_by_file = records.filter(is_blank(F.col("body"))).groupBy("file_path")
        batch.step(EVENTS, warehouse.append, EVENTS, parsed)
        batch.step(
            BLANK_LINES,
            warehouse.append,
            BLANK_LINES,
            blanks_by_file.agg(_count("skipped")),
        )

    stream_df = read_path_stream(warehouse.spark, source) if is_folder else source
    return start_stream(
        warehouse, "stage_log_lines", EVENTS, stream_df, process_batch, every
    )


def summarise_staged_files(warehouse: Warehouse) -> DataFrame:
    """Return per-file load statistics for the lines :func:`stage_log_lines` has processed."""
    loaded = warehouse.read(EVENTS.with_hidden).groupBy("file_path")
    loaded = loaded.agg(
        _count("loaded"),
        F.count_if(star.is_play()).alias("plays"),
        F.max("ts").alias("max_ts"),
    )
    rejected = warehouse.quarantine(EVENTS).groupBy("file_path").agg(_count("rejected"))
    count_columns = ("loaded", "plays", "rejected", "skipped")
    return (
        union_all([loaded, rejected, warehouse.read(BLANK_LINES)])
        .groupBy("file_path")
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            F.max("max_ts").alias("max_ts"),
        )
    )


def load_plays(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append each distinct fact row once, however late a play or its duplicate arrives.

    Each batch is deduplicated against the fact table itself, reading only the batch's dates.
    Restart the stream to join against a newer catalogue.
    """
    warehouse.create(SONGPLAYS)

    def process_batch(batch: MicroBatch) -> None:
        dedup_columns = SONGPLAYS.value_columns
        batch.step(
            SONGPLAYS,
            merge_plays,
            warehouse,
            batch.rows,
            catalogue,
            identity=dedup_columns,
        )

    return start_stream(
        warehouse, "load_plays", SONGPLAYS, star.plays(events), process_batch, every
    )


def load_time(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Add a time dimension row for each new start time that :func:`load_plays` would store."""
    warehouse.create(TIME)

    def process_batch(batch: MicroBatch) -> None:
        batch.step(TIME, add_seconds, warehouse, batch.rows)

    start_times = filter_valid_rows(star.play_rows(events), SONGPLAYS).select(TIME.key)
    return start_stream(warehouse, "load_time", TIME, start_times, process_batch, every)


def upsert_users(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each user from their latest play. Late events never overwrite newer data.

    The user table stores each row's last play time, so this holds across loads and checkpoints.
    """
    warehouse.create(USERS)

    def process_batch(batch: MicroBatch) -> None:
        batch.step(USERS, advance_users, warehouse, batch.rows)

    input_columns = "page", "ts", "userid", "firstname", "lastname", "gender", "level"
    plays = star.plays(events, "userid").select(*input_columns)
    return start_stream(warehouse, "advance_users", USERS, plays, process_batch, every)


def _count(name: str) -> Column:
    return F.count("*").alias(name)
