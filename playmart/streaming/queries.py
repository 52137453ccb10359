"""Run the streaming jobs on a folder of exported tables.

Each function reads its table as a file stream into a scratch warehouse, waits until all available
input has been processed, and returns the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.model import CATALOGUE, SONGPLAYS, TIME, USERS
from playmart.sources.dataset import Dataset
from playmart.streaming import activity, loads, monitor, sessions
from playmart.streaming.ledger import LiveTable


def stream_stage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw log lines into staging and return per-file load statistics."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    loads.stage_log_lines(
        warehouse, dataset.log_line_stream(), dataset.log_paths()
    ).awaitTermination()
    return loads.summarise_staged_files(warehouse)


def stream_fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged events into the fact table and return its rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    loads.load_plays(
        warehouse, dataset.event_stream(), dataset.read(CATALOGUE)
    ).awaitTermination()
    return warehouse.read(SONGPLAYS)


def stream_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged events into the time dimension and return its rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    loads.load_time(warehouse, dataset.event_stream()).awaitTermination()
    return warehouse.read(TIME)


def stream_user_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the staged event stream and return them with their last play timestamp."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    loads.upsert_users(warehouse, dataset.event_stream()).awaitTermination()
    return warehouse.read(USERS.with_hidden).selectExpr(
        *USERS.columns, "last_play.ts AS last_ts"
    )


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's streamed plays with a 30-minute inactivity timeout."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    sessions.track_sessions(warehouse, dataset.event_stream()).awaitTermination()
    return warehouse.read(sessions.LISTENING_SESSIONS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of streamed plays missing a user or catalogue match, with alert flags."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    monitor.monitor_plays(
        warehouse, dataset.event_stream(), dataset.read(CATALOGUE)
    ).awaitTermination()
    return warehouse.read(monitor.PLAY_QUALITY)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct streamed plays and listeners per hour and subscription level."""
    return _run_until_caught_up(activity.HOURLY_PLAYS, Dataset(spark, data_dir))


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten songs by listener count per 24-hour window, sliding every six hours."""
    return _run_until_caught_up(activity.TRENDING_SONGS, Dataset(spark, data_dir))


def stream_errors_after_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed error to its session's latest play within the preceding ten minutes."""
    return _run_until_caught_up(
        activity.ERRORS_AFTER_PLAYS, Dataset(spark, data_dir)
    ).drop("day")


def _run_until_caught_up(live_table: LiveTable, dataset: Dataset) -> DataFrame:
    warehouse = dataset.warehouse()
    live_table.start(warehouse, dataset.event_stream()).awaitTermination()
    return warehouse.read(live_table.result)
