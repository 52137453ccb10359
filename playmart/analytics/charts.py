"""Song charts, artist audience metrics and catalogue coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.times import period_start
from playmart.operators.ranking import top_per_group
from playmart.sources.scratch import materialize
from playmart.star import FIRST_YEAR, LAST_YEAR, is_paid


def build_monthly_chart(songplays: DataFrame, k: int = 20) -> DataFrame:
    """Return each month's top ``k`` songs with their previous month's rank, even if outside the top.

    To avoid fully sorting each month, a charted song's previous rank is computed in parallel by
    counting the songs that ranked at least as high in that month.
    """
    counts = materialize(
        songplays.filter(F.isnotnull("song_id"))
        .groupBy(
            period_start(F.col("start_time"), "month").alias("month_start"), "song_id"
        )
        .agg(F.count("*").alias("play_count"))
    )
    rank_order = [F.desc("play_count"), F.asc("song_id")]
    chart = top_per_group(counts, ["month_start"], rank_order, k, "chart_rank")

    join_keys = ["month_start", "song_id"]
    sort_key = F.struct((-F.col("play_count")).alias("plays"), "song_id")
    previous_month = counts.select(
        F.add_months("month_start", 1).alias("month_start"),
        "song_id",
        sort_key.alias("standing"),
    )
    # Both broadcasts stay small because they hold at most ``k`` rows per month.
    charted = previous_month.join(F.broadcast(chart), join_keys, "left_semi")
    previous_sort_keys = previous_month.select(
        "month_start", F.col("standing").alias("rival")
    )
    previous_ranks = (
        previous_sort_keys.join(F.broadcast(charted), "month_start")
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("previous_rank"))
    )
    months_on_chart = F.row_number().over(
        Window.partitionBy("song_id").orderBy("month_start")
    )
    return chart.join(previous_ranks, join_keys, "left").select(
        "month_start",
        "chart_rank",
        "song_id",
        "play_count",
        "previous_rank",
        months_on_chart.alias("months_on_chart"),
    )


def compute_monthly_artist_stats(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute plays, listeners, listening time and share of plays per artist and month."""
    month = period_start(F.col("start_time"), "month").alias("month_start")
    plays = songplays.filter(F.isnotnull("artist_id")).select("*", month)
    group_keys = ["month_start", "artist_id"]

    durations = songs.groupBy("song_id").agg(F.max("duration").alias("duration"))
    listening_seconds = F.zeroifnull(F.sum(F.col("plays") * F.col("duration")))
    play_stats = materialize(
        plays.groupBy(*group_keys, "song_id")
        .agg(F.count("*").alias("plays"), F.count_if(is_paid()).alias("paid"))
        .join(durations, "song_id", "left")
        .groupBy(*group_keys)
        .agg(
            F.sum("plays").alias("play_count"),
            F.sum("paid").alias("paid_plays"),
            listening_seconds.cast("decimal(20,5)").alias("listening_seconds"),
        )
    )
    listener_counts = plays.groupBy(*group_keys).agg(
        F.count_distinct("user_id").alias("listeners")
    )
    # Small enough to broadcast: one row per calendar month.
    monthly_totals = play_stats.groupBy("month_start").agg(
        F.sum("play_count").alias("month_plays")
    )
    return (
        play_stats.join(listener_counts, group_keys)
        .join(F.broadcast(monthly_totals), "month_start")
        .select(
            *group_keys,
            "play_count",
            "paid_plays",
            "listeners",
            "listening_seconds",
            (F.col("play_count") / F.col("month_plays")).alias("play_share"),
        )
    )


def rank_artists_by_location(songplays: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` artists with the most listeners in each location.

    ``lift`` is an artist's share of the location's listeners divided by their overall share.
    """
    audience = materialize(
        songplays.filter(F.isnotnull("artist_id") & (F.col("location") != ""))
        .select("location", "artist_id", "user_id")
        .distinct()
    )
    user_count = F.count_distinct("user_id")
    local_counts = audience.groupBy("location", "artist_id").agg(
        F.count("*").alias("listeners")
    )
    rank_order = [F.desc("listeners"), F.asc("artist_id")]
    local_share = F.col("listeners") / F.col("location_users")
    overall_share = F.col("artist_users") / audience.agg(user_count).scalar()
    return (
        top_per_group(local_counts, ["location"], rank_order, k, "local_rank")
        .join(
            audience.groupBy("location").agg(user_count.alias("location_users")),
            "location",
        )
        .join(
            audience.groupBy("artist_id").agg(user_count.alias("artist_users")),
            "artist_id",
        )
        .withColumn("lift", local_share / overall_share)
        .select("location", "local_rank", "artist_id", "listeners", "lift")
    )


def compute_catalogue_coverage(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count songs, played songs and plays per release decade, with the top song's share of plays.

    Songs with a missing or out-of-range year are grouped under a null decade.
    """
    year = F.max(F.when(F.col("year").between(FIRST_YEAR, LAST_YEAR), F.col("year")))
    decades = songs.groupBy("song_id").agg(
        (year - year % 10).cast("int").alias("decade")
    )
    return (
        decades.join(songplays.groupBy("song_id").count(), "song_id", "left")
        .groupBy("decade")
        .agg(
            F.count("*").alias("song_count"),
            F.count("count").alias("played_songs"),
            F.zeroifnull(F.sum("count")).alias("play_count"),
            (F.max("count") / F.sum("count")).alias("top_song_share"),
        )
    )
