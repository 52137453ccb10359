"""Run multiple streaming jobs concurrently on one folder of JSON logs."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql.streaming import StreamingQuery

from playmart.model import CATALOGUE, EVENTS
from playmart.plans.full_load import DEFAULT_LOG_PATHS
from playmart.sources.streams import read_json_stream
from playmart.sources.warehouse import Warehouse
from playmart.streaming import activity, loads
from playmart.streaming.monitor import monitor_plays
from playmart.streaming.sessions import track_sessions

_EVENT_JOBS = {
    "time": loads.load_time,
    "users": loads.upsert_users,
    "hourly": activity.HOURLY_PLAYS.start,
    "sessions": track_sessions,
    "trending": activity.TRENDING_SONGS.start,
    "errors": activity.ERRORS_AFTER_PLAYS.start,
}
_EVENT_AND_CATALOGUE_JOBS = {"plays": loads.load_plays, "quality": monitor_plays}

STREAM_JOBS = ("events", *_EVENT_AND_CATALOGUE_JOBS, *_EVENT_JOBS)


def follow_logs(
    warehouse: Warehouse,
    log_dir: str,
    jobs: Collection[str] = STREAM_JOBS,
    json_paths: Mapping[str, str] = DEFAULT_LOG_PATHS,
    every: str | None = None,
) -> None:
    """Run ``jobs`` on all available input or, with trigger interval ``every``, until one fails.

    Plays are joined to the warehouse's staged catalogue. Each job has its own checkpoint, so
    one that is added later backfills from the whole folder first.
    """

    def start_job(job: str) -> StreamingQuery:
        if job == "events":
            return loads.stage_log_lines(warehouse, log_dir, json_paths, every)
        events = read_json_stream(warehouse.spark, log_dir, EVENTS, json_paths)
        if job in _EVENT_JOBS:
            return _EVENT_JOBS[job](warehouse, events, every)
        return _EVENT_AND_CATALOGUE_JOBS[job](
            warehouse, events, warehouse.read(CATALOGUE), every
        )

    active_queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            active_queries.append(start_job(job))
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
