"""Play-level records enriched with dimension attributes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.compare import ascending
from playmart.model import SONGPLAYS
from playmart.operators.joins import union_all
from playmart.operators.lookups import join_lookups
from playmart.operators.numbering import number_rows_per_group
from playmart.sources.scratch import materialize


def enrich_plays(star: Mapping[str, DataFrame]) -> DataFrame:
    """Add the user's current level, song title, artist name, week and weekday to each play.

    Dimension keys must be unique, as they are after a load. Unmatched lookups produce nulls.
    """
    daily_calendar, overrides = _build_calendar_lookups(star["songplays"], star["time"])
    # Join the largest dimension first so its shuffle doesn't include the other dimensions' columns.
    plays = join_lookups(
        star["songplays"].select("*", _start_date()),
        (star["songs"].select("song_id", "title"), ["song_id"]),
        (star["artists"].selectExpr("artist_id", "name AS artist_name"), ["artist_id"]),
        (star["users"].selectExpr("user_id", "level AS current_level"), ["user_id"]),
        (daily_calendar, ["date"]),
        (overrides, ["start_time"]),
    ).withColumn("calendar", F.coalesce("of_second", "of_day"))
    attributes = [
        "current_level",
        "title",
        "artist_name",
        "calendar.week",
        "calendar.weekday",
    ]
    return plays.select(*SONGPLAYS.value_columns, *attributes)


def build_listening_history(
    songplays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return all plays, numbered per user (``play_no``) and per user and song (``nth_listen``).

    Duplicate dimension keys resolve to the minimum title or name, so the joins do not fan out.
    """
    plays = songplays.select(
        "user_id", "start_time", "songplay_id", "song_id", "artist_id"
    )
    sort_order = ascending("start_time", "songplay_id", "song_id", "artist_id")
    plays = number_rows_per_group(plays, ["user_id"], sort_order, "play_no")
    plays = number_rows_per_group(
        plays, ["user_id", "song_id"], [F.asc("play_no")], "nth_listen"
    )
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    artist_names = artists.groupBy("artist_id").agg(F.min("name").alias("artist_name"))
    return join_lookups(
        plays, (titles, ["song_id"]), (artist_names, ["artist_id"])
    ).select(
        "user_id",
        "play_no",
        "start_time",
        "songplay_id",
        "song_id",
        "title",
        "artist_name",
        F.when(F.isnotnull("song_id"), F.col("nth_listen")).alias("nth_listen"),
    )


def _build_calendar_lookups(
    songplays: DataFrame, time: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build a daily lookup of week and weekday, plus per-second overrides.

    Overrides cover timestamps whose ``time`` row is missing or differs from the daily value.
    ``time`` has nearly one row per play. These two lookups give the same results and are small
    enough to broadcast, so only the plays' timestamps are shuffled.
    """
    time = time.select("start_time", "week", "weekday")
    fields = F.struct(F.min("week").alias("week"), F.min("weekday").alias("weekday"))
    daily_calendar = materialize(
        time.groupBy(_start_date()).agg(fields.alias("of_day"))
    )
    per_second = union_all([time, songplays.select("start_time")]).groupBy("start_time")
    per_second = (
        per_second.agg(fields.alias("of_second"))
        .select("*", _start_date())
        .join(daily_calendar, "date")
    )
    overrides = per_second.filter(~F.col("of_second").eqNullSafe(F.col("of_day")))
    return daily_calendar, materialize(overrides.select("start_time", "of_second"))


def _start_date() -> Column:
    return F.col("start_time").cast("date").alias("date")
