"""Exact listener activity, engagement and retention metrics from the fact table.

Plays are pre-aggregated before grouping by user alone, so a per-user window partition holds at most
one row per active day or month, regardless of how many plays the user has.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import parse_user_agent_app, parse_user_agent_device
from playmart.functions.times import period_start, weekday
from playmart.operators.calendar import fill_missing_days
from playmart.operators.joins import null_safe_join
from playmart.star import is_paid


def compute_engagement_by_level(songplays: DataFrame) -> DataFrame:
    """Compute listeners, sessions, distinct songs and plays per listener by subscription level.

    A user is counted under every level at which they have plays.
    """
    per_listener = songplays.groupBy("level", "user_id").agg(
        F.count("*").alias("plays"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(_play_date()).alias("days"),
    )
    # The exact median needs little memory: Spark keeps one counter per distinct value, and
    # N plays produce at most about sqrt(2N) distinct counts.
    per_level = per_listener.groupBy("level").agg(
        F.sum("plays").alias("play_count"),
        F.count("*").alias("listeners"),
        F.sum("sessions").alias("sessions"),
        F.sum("days").alias("listener_days"),
        F.median("plays").alias("median_plays"),
    )
    song_counts = songplays.groupBy("level").agg(
        F.count_distinct("song_id").alias("songs_played")
    )
    return null_safe_join(per_level, song_counts, ["level"], "inner").select(
        "level",
        "play_count",
        "listeners",
        "sessions",
        "listener_days",
        "songs_played",
        (F.col("play_count") / F.col("listeners")).alias("mean_plays"),
        "median_plays",
    )


def build_listener_profiles(songplays: DataFrame) -> DataFrame:
    """Compute each user's plays, distinct songs, top artist, paid share and longest daily streak."""
    user_days = songplays.groupBy("user_id", _play_date()).agg(
        F.count("*").alias("plays"),
        F.count_if(is_paid()).alias("paid"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    user_window = Window.partitionBy("user_id").orderBy("play_date")
    user_days = user_days.withColumn(
        "run", F.unix_date("play_date") - F.row_number().over(user_window)
    )
    user_days = user_days.withColumn(
        "streak", F.count("*").over(Window.partitionBy("user_id", "run"))
    )
    play_stats = user_days.groupBy("user_id").agg(
        F.sum("plays").alias("play_count"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        F.count("*").alias("active_days"),
        F.max("streak").alias("longest_streak"),
        (F.sum("paid") / F.sum("plays")).alias("paid_share"),
    )
    # Unpivot the song and artist ids to count both in one pass.
    ids = F.posexplode(F.array("song_id", "artist_id")).alias("is_artist", "id")
    item_counts = (
        songplays.select("user_id", ids).groupBy("user_id", "is_artist", "id").count()
    )
    is_song, is_artist = (
        F.isnotnull("id") & (F.col("is_artist") == flag) for flag in (0, 1)
    )
    top_artist = F.min(F.when(is_artist, F.struct(-F.col("count"), "id")))["id"]
    preferences = item_counts.groupBy("user_id").agg(
        F.count_if(is_song).alias("songs_played"), top_artist.alias("top_artist_id")
    )
    return play_stats.join(preferences, "user_id").select(
        "user_id",
        "play_count",
        "songs_played",
        "first_play",
        "last_play",
        "active_days",
        "longest_streak",
        "top_artist_id",
        "paid_share",
    )


def count_active_listeners(
    songplays: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count each day's new listeners and distinct active listeners over each trailing window.

    Each active day is carried forward only until the user's next one, so no user is double-counted
    and no window needs a separate distinct count.
    """
    max_window_days = max(window_days)
    user_window = Window.partitionBy("user_id").orderBy("play_date")
    days_until_next = F.date_diff(F.lead("play_date").over(user_window), "play_date")
    interval_counts = (
        songplays.select("user_id", _play_date())
        .distinct()
        .select(
            "play_date",
            F.least(days_until_next, F.lit(max_window_days)).alias("days"),
            F.lag("play_date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("play_date", "days", "is_first")
        .count()
    )
    age, user_count = F.col("age"), F.col("count")
    daily_counts = (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("play_date", age).alias("play_date"))
        .agg(
            *(
                F.sum(F.when(age < days, user_count)).alias(f"active_{days}d")
                for days in window_days
            ),
            F.sum(F.when((age == 0) & F.col("is_first"), user_count)).alias(
                "new_listeners"
            ),
        )
    )
    last_day = songplays.agg(F.to_date(F.max("start_time"))).scalar()
    return fill_missing_days(
        daily_counts.filter(F.col("play_date") <= last_day), "play_date"
    )


def compute_cohort_retention(songplays: DataFrame) -> DataFrame:
    """Compute monthly retention by first-play cohort, including months with no activity."""
    user_months = songplays.select("user_id", _month_start().alias("month")).distinct()
    cohort_month = F.min("month").over(Window.partitionBy("user_id"))
    active_counts = (
        user_months.withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month", _months_since_cohort(F.col("month")).alias("months_since")
        )
        .agg(F.count("*").alias("active_users"))
    )
    last_play = songplays.agg(F.max("start_time")).scalar()
    cohorts = active_counts.filter(F.col("months_since") == 0).select(
        "cohort_month",
        F.col("active_users").alias("cohort_size"),
        _months_since_cohort(last_play).alias("age"),
    )
    return (
        cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), "age")))
        .drop("age")
        .join(active_counts, ["cohort_month", "months_since"], "left")
        .fillna({"active_users": 0})
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def build_plays_cube(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate plays and listeners by month, weekday, level and gender, with all subtotals.

    ``rolled_up`` is a bitmask of the dimensions aggregated out of a row, from 8 for month to 1 for
    gender. Each user has one gender, so counts are additive across genders and only the other three
    attributes multiply the number of shuffled rows.
    """
    attributes = ["month_start", "weekday", "level"]
    genders = users.groupBy("user_id").agg(F.min("gender").alias("gender"))
    base_counts = (
        songplays.groupBy(
            "user_id",
            _month_start(),
            weekday(F.col("start_time")).alias("weekday"),
            "level",
        )
        .agg(F.count("*").alias("plays"))
        .join(genders, "user_id", "left")
    )
    user_columns = ["user_id", "gender"]
    grouping_sets = [
        [*user_columns, *subset]
        for size in range(4)
        for subset in combinations(attributes, size)
    ]
    per_user = base_counts.groupingSets(grouping_sets, *user_columns, *attributes).agg(
        F.grouping_id().alias("left_out"), F.sum("plays").alias("plays")
    )
    group_keys = ["left_out", *attributes]
    return (
        per_user.groupingSets(
            [[*group_keys, "gender"], group_keys], *group_keys, "gender"
        )
        .agg(
            (2 * F.col("left_out") + F.grouping("gender"))
            .cast("int")
            .alias("rolled_up"),
            F.sum("plays").alias("play_count"),
            F.count("*").alias("listeners"),
        )
        .select("rolled_up", *attributes, "gender", "play_count", "listeners")
    )


def aggregate_plays_by_device(songplays: DataFrame) -> DataFrame:
    """Compute plays, listeners and paid share by app and device type, parsed from the user agent."""
    per_agent = songplays.groupBy("user_agent", "user_id").agg(
        F.count("*").alias("plays"), F.count_if(is_paid()).alias("paid")
    )
    app = parse_user_agent_app(F.col("user_agent"))
    device = parse_user_agent_device(F.col("user_agent"))
    return per_agent.groupBy(app.alias("app"), device.alias("device")).agg(
        F.sum("plays").alias("play_count"),
        F.count_distinct("user_id").alias("listeners"),
        (F.sum("paid") / F.sum("plays")).alias("paid_share"),
    )


def _play_date() -> Column:
    return F.to_date("start_time").alias("play_date")


def _month_start() -> Column:
    return period_start(F.col("start_time"), "month").alias("month_start")


def _months_since_cohort(time: Column) -> Column:
    years = F.year(time) - F.year("cohort_month")
    return 12 * years + F.month(time) - F.month("cohort_month")
