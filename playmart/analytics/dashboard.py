"""Queries for the five dashboard panels.

Counts match plain inner joins on the star schema: plays with no dimension row are dropped, and
duplicate dimension keys multiply the count. Both sides are pre-aggregated by key before joining,
which avoids skewed joins and a row-level shuffle of the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.concurrency import map_jobs
from playmart.functions.compare import ascending
from playmart.functions.text import title_case
from playmart.functions.times import day_name
from playmart.model import Table, nullable_fields
from playmart.operators.joins import union_all
from playmart.sources.scratch import checkpoint
from playmart.sources.warehouse import Warehouse

DASHBOARD = Table(
    "dashboard",
    nullable_fields(panel="string", ordinal="int", label="string", play_count="bigint"),
)

# Columns that break ties on play count in the top songs and top users panels.
_SONG_TIEBREAKERS = ("song_title", "artist_name")
_USER_TIEBREAKERS = ("user_id", "full_name", "level")


def top_songs(
    songplays: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` songs with chart labels, counting plays by title and artist, not id."""
    counts = _count_plays(songplays, "song_id", "artist_id")
    counts = _join_counts_to_dimension(
        counts, songs.selectExpr("song_id", "title AS song_title"), "song_id"
    )
    counts = _join_counts_to_dimension(
        counts, artists.selectExpr("artist_id", "name AS artist_name"), "artist_id"
    )
    top_k = _top_k_by_play_count(
        _sum_play_counts(counts, "song_title", "artist_name"), k, _SONG_TIEBREAKERS
    )
    return top_k.withColumn(
        "song_and_artist", F.concat("song_title", F.lit(" - "), "artist_name")
    )


def top_users(songplays: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` users with the most plays, with their latest subscription level."""
    user_columns = ["user_id", "first_name", "last_name", "level"]
    counts = _join_counts_to_dimension(
        _count_plays(songplays, "user_id"), users.select(*user_columns), "user_id"
    )
    full_name = F.concat("first_name", F.lit(" "), "last_name").alias("full_name")
    per_user = _sum_play_counts(counts, *user_columns).select(
        "user_id", full_name, "level", "play_count"
    )
    return _top_k_by_play_count(per_user, k, _USER_TIEBREAKERS)


def plays_by_hour(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Count plays per hour of the day, using the time dimension."""
    return _build_hour_panel(_count_plays_by_calendar_fields(songplays, time, "hour"))


def plays_by_weekday(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Count plays per day of the week (Sunday first), using the time dimension."""
    return _build_weekday_panel(
        _count_plays_by_calendar_fields(songplays, time, "weekday")
    )


def plays_by_level(songplays: DataFrame) -> DataFrame:
    """Count plays per subscription level at play time, with pie chart labels and percentages."""
    counts = _count_plays(songplays, "level")
    total = counts.agg(F.sum("play_count")).scalar()
    # Decimal arithmetic represents ties exactly, so half-even rounding applies correctly.
    pct = (100 * F.col("play_count")).cast("decimal(19,0)") / total.cast(
        "decimal(18,0)"
    )
    return counts.select(
        "level",
        title_case(F.col("level")).alias("level_label"),
        "play_count",
        F.bround(pct, 1).cast("decimal(4,1)").alias("pct"),
    )


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Compute and publish all five panels from a single snapshot of the star schema.

    Each panel is written to ``dashboard_<panel>``. The labels and counts of all panels are then
    written in chart order to the ``dashboard`` table in a single commit. Returns that table's rows.
    """
    star = warehouse.star()
    plays = star["songplays"]
    hour_weekday_counts = checkpoint(
        _count_plays_by_calendar_fields(plays, star["time"], "hour", "weekday")
    )
    # Panel name -> (result DataFrame, label column).
    panels = {
        "top_songs": (
            top_songs(plays, star["songs"], star["artists"]),
            "song_and_artist",
        ),
        "plays_by_hour": (
            _build_hour_panel(_sum_play_counts(hour_weekday_counts, "hour")),
            "hour",
        ),
        "plays_by_level": (plays_by_level(plays), "level"),
        "top_users": (top_users(plays, star["users"]), "user_id"),
        "plays_by_weekday": (
            _build_weekday_panel(_sum_play_counts(hour_weekday_counts, "weekday")),
            "day_name",
        ),
    }

    def publish_panel(name: str) -> DataFrame:
        panel_df, label_column = panels[name]
        table = Table(f"dashboard_{name}", nullable_fields(**dict(panel_df.dtypes)))
        published = warehouse.replace(table, panel_df).rows
        return published.withColumns(
            {"panel": F.lit(name), "label": F.col(label_column).cast("string")}
        )

    # A single sort order works for all panels because columns from other panels are null.
    play_count_desc = F.when(
        F.col("panel").isin("top_songs", "top_users"), F.col("play_count")
    ).desc()
    sort_order = [
        play_count_desc,
        *ascending(*_SONG_TIEBREAKERS, *_USER_TIEBREAKERS, "hour", "weekday"),
    ]
    ordinal = F.row_number().over(Window.partitionBy("panel").orderBy(*sort_order))
    all_panels = union_all(map_jobs(warehouse.spark, publish_panel, panels))
    return warehouse.replace(DASHBOARD, all_panels.withColumn("ordinal", ordinal)).rows


def _top_k_by_play_count(
    counts: DataFrame, k: int, tiebreakers: Sequence[str]
) -> DataFrame:
    return counts.orderBy(F.desc("play_count"), *ascending(*tiebreakers)).limit(k)


def _count_plays_by_calendar_fields(
    songplays: DataFrame, time: DataFrame, *fields: str
) -> DataFrame:
    per_second = _count_plays(songplays, "start_time")
    return _sum_play_counts(
        _join_counts_to_dimension(
            per_second, time.select("start_time", *fields), "start_time"
        ),
        *fields,
    )


def _build_hour_panel(counts: DataFrame) -> DataFrame:
    return counts.orderBy(*ascending("hour"))


def _build_weekday_panel(counts: DataFrame) -> DataFrame:
    day_label = day_name(F.col("weekday")).alias("day_name")
    return counts.orderBy(*ascending("weekday")).select(
        "weekday", day_label, "play_count"
    )


def _count_plays(songplays: DataFrame, *keys: str) -> DataFrame:
    return songplays.groupBy(*keys).agg(F.count("*").alias("play_count"))


def _join_counts_to_dimension(
    counts: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Join play counts to a deduplicated dimension, scaling by each row's number of occurrences."""
    dimension_counts = dimension.groupBy(*dimension.columns).agg(
        F.count("*").alias("copies")
    )
    joined = counts.join(dimension_counts, join_key)
    return joined.withColumn("play_count", F.col("play_count") * F.col("copies")).drop(
        "copies"
    )


def _sum_play_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("play_count").alias("play_count"))
