"""App usage metrics from the staged events: sessions, skips, upgrades and concurrent plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart import star
from playmart.functions.compare import ascending, fingerprint, nulls_last_fields
from playmart.functions.times import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    millis_to_date,
    floor_to_interval,
    period_start,
    millis_to_timestamp,
)
from playmart.operators.sequences import first_event_after, with_next
from playmart.sources.scratch import checkpoint
from playmart.star import MAX_SONG_SECONDS, SESSION_KEY, MIN_SONG_SECONDS


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return each session's time range, action, play and artist counts, and entry and exit pages.

    Duplicate events are counted once. Timestamp ties are broken by the smallest page name.
    """
    ts = F.col("ts")
    page_sort_fields = nulls_last_fields("page")
    # Bitwise NOT reverses the sort order of integers and, unlike negation, can't overflow.
    ts_desc = F.bitwise_not(ts).alias("ts")
    return (
        star.session_events(events)
        .select(*SESSION_KEY, ts, "page", "artist", fingerprint(*events.columns))
        .distinct()
        .groupBy(
            F.col("userid").alias("user_id"), F.col("sessionid").alias("session_id")
        )
        .agg(
            millis_to_timestamp(F.min(ts)).alias("started_at"),
            millis_to_timestamp(F.max(ts)).alias("ended_at"),
            F.count("*").alias("action_count"),
            F.count_if(star.is_play()).alias("play_count"),
            F.count_distinct(F.when(star.is_play(), F.col("artist"))).alias(
                "artist_count"
            ),
            F.min(F.struct(ts, *page_sort_fields))["page"].alias("entry_page"),
            F.min(F.struct(ts_desc, *page_sort_fields))["page"].alias("exit_page"),
        )
    )


def compute_skip_rates(
    events: DataFrame, threshold_ms: int = 30 * SECOND_MS
) -> DataFrame:
    """Compute each song's skip rate.

    A play is a skip if the session's next play starts less than ``threshold_ms`` later. The last
    play of a session is excluded because its listening time is unknown.
    """
    plays = (
        star.plays(events, *SESSION_KEY, "ts")
        .select(*SESSION_KEY, "ts", "song", "artist")
        .distinct()
    )
    hour_bucket = floor_to_interval(F.col("ts"), HOUR_MS)
    plays_with_next = with_next(
        plays, SESSION_KEY, hour_bucket, ascending("ts", "song", "artist"), "ts"
    )
    return (
        plays_with_next.dropna(subset=["song", "artist", "next_ts"])
        .groupBy("song", "artist")
        .agg(
            F.count("*").alias("judged_plays"),
            F.count_if(F.col("next_ts") - F.col("ts") < threshold_ms).alias(
                "skipped_plays"
            ),
        )
        .withColumn("skip_rate", F.col("skipped_plays") / F.col("judged_plays"))
    )


def build_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count users at each funnel step: free play, plans page view, upgrade and paid play.

    Each step uses the earliest matching event after the previous step, in any session. Users are
    grouped by the week of their first free play.
    """
    ts, page = F.col("ts"), F.col("page")
    # The last step only needs an existence check, so each user's latest paid play is enough.
    users = checkpoint(
        star.plays(events, "userid", "ts")
        .groupBy("userid")
        .agg(
            F.min(F.when(star.is_free(), ts)).alias("ts"),
            F.max(F.when(star.is_paid(), ts)).alias("last_paid"),
        )
        .filter(ts.isNotNull())
    )
    funnel_events = events.filter(page.isin(star.PLANS_PAGE, star.UPGRADE_PAGE)).select(
        "userid", page, ts
    )
    funnel_events = checkpoint(funnel_events.distinct())
    plan_views = first_event_after(
        users, funnel_events.filter(page == star.PLANS_PAGE), "userid", "ts", HOUR_MS
    )
    plan_views = checkpoint(plan_views)
    upgrades = first_event_after(
        plan_views,
        funnel_events.filter(page == star.UPGRADE_PAGE),
        "userid",
        "ts",
        HOUR_MS,
    )
    return (
        users.join(plan_views.withColumnRenamed("ts", "viewed"), "userid", "left")
        .join(upgrades.withColumnRenamed("ts", "bought"), "userid", "left")
        .groupBy(period_start(millis_to_date(ts), "week").alias("week_start"))
        .agg(
            F.count("*").alias("played_free"),
            F.count("viewed").alias("saw_plans"),
            F.count("bought").alias("upgraded"),
            F.count_if(F.col("last_paid") > F.col("bought")).alias("played_paid"),
        )
    )


def compute_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute daily peak concurrent plays, the time of the peak, and total seconds played.

    Uses a sweep line at one-second resolution: +1 when a play starts and -1 when it ends. Plays are
    split at midnight, so each day is an independent running sum over at most 86,400 net deltas.
    """
    has_valid_length = F.col("length").between(MIN_SONG_SECONDS, MAX_SONG_SECONDS)
    plays = star.plays(events, "ts").filter(has_valid_length)
    plays = plays.select(
        "userid", "ts", "length", fingerprint(*events.columns)
    ).distinct()
    start = floor_to_interval(F.col("ts"), SECOND_MS)
    end = start + F.ceil("length") * SECOND_MS
    midnight = floor_to_interval(start, DAY_MS) + DAY_MS
    boundaries = [
        (start, 1),
        (F.when(end > midnight, midnight), 1),
        (F.nullif(end, midnight), -1),
    ]
    boundary_array = F.array(
        *(
            F.struct(ts.alias("at"), F.lit(delta).alias("step"))
            for ts, delta in boundaries
        )
    )
    net_deltas = (
        plays.select(F.inline(boundary_array))
        .filter(F.isnotnull("at"))
        .groupBy("at")
        .agg(F.sum("step").alias("step"))
        .withColumn("day", floor_to_interval(F.col("at"), DAY_MS))
    )
    concurrent_plays = F.sum("step").over(Window.partitionBy("day").orderBy("at"))
    seconds_to_midnight = ((F.col("day") + DAY_MS - F.col("at")) / SECOND_MS).cast(
        "bigint"
    )
    return (
        net_deltas.withColumn("playing", concurrent_plays)
        .groupBy("day")
        .agg(
            millis_to_date(F.col("day")).alias("play_date"),
            F.max("playing").alias("peak_plays"),
            millis_to_timestamp(F.min(F.struct(-F.col("playing"), "at"))["at"]).alias(
                "peak_time"
            ),
            F.sum(F.col("step") * seconds_to_midnight).alias("play_seconds"),
        )
        .drop("day")
    )
