"""Transform staged events and catalogue records into star schema rows.

Dimension rows are validated against their table's schema on write, or by
:func:`playmart.operators.conform.filter_valid_rows`. If the row kept by deduplication is invalid,
it is therefore rejected with no fallback to the next-ranked row. Plays are validated here, while
all their staged values are still available.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.compare import all_of, ascending
from playmart.functions.times import (
    calendar_fields,
    truncate_to_second,
    is_in_timestamp_range,
    millis_to_timestamp,
)
from playmart.model import ARTISTS, SONGPLAYS, USERS
from playmart.operators.conform import REJECTION_COLUMN, rejection, verdict
from playmart.operators.lookups import is_broadcastable, join_lookups
from playmart.operators.popular import join_with_partial_broadcast
from playmart.operators.ranking import first_per_group
from playmart.operators.repeats import flag_possible_duplicates

# Event page values for a song start, a pricing page view, a completed upgrade
# and an app error.
PLAY_PAGE = "NextSong"
PLANS_PAGE = "Plans"
UPGRADE_PAGE = "UpgradeDone"
ERROR_PAGE = "Error"

# Join key between plays and the catalogue. All three columns must match exactly.
RECORDING_KEY = ["song", "artist", "length"]

# Session ids are not unique across users, so a session needs a composite key.
SESSION_KEY = ["userid", "sessionid"]

# Valid range of release years. The catalogue uses 0 for an unknown year.
FIRST_YEAR = 1900
LAST_YEAR = 2030

# Valid range of recording durations, in seconds.
MIN_SONG_SECONDS = 1
MAX_SONG_SECONDS = 86_400


def is_play() -> Column:
    """Whether an event is the start of a song."""
    return F.col("page") == PLAY_PAGE


def is_paid() -> Column:
    """Whether an event or play happened under a paid subscription."""
    return F.col("level") == "paid"


def is_free() -> Column:
    """Whether an event or play happened on the free tier. Other levels are neither free nor paid."""
    return F.col("level") == "free"


def plays(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return the play events with no nulls in ``required_columns``."""
    return events.filter(is_play() & all_of(map(F.isnotnull, required_columns)))


def session_events(events: DataFrame) -> DataFrame:
    """Return events of any page type with a non-null user, session and timestamp."""
    return events.filter(all_of(map(F.isnotnull, [*SESSION_KEY, "ts"])))


def catalogue_recordings(catalogue: DataFrame) -> DataFrame:
    """Select the catalogue ids, with title, artist name and duration aliased to the join key."""
    return catalogue.selectExpr(
        "title AS song",
        "artist_name AS artist",
        "duration AS length",
        "song_id",
        "artist_id",
    )


def timestamp_rejection(events: DataFrame) -> Column:
    """Build the ``rejection`` column for an out-of-range ``ts``, such as one in microseconds."""
    ts_rejection = rejection(
        F.lit("bad_value"), F.lit("ts"), F.to_json(F.struct(*events.columns))
    )
    return F.when(~is_in_timestamp_range(F.col("ts")), ts_rejection).alias(
        REJECTION_COLUMN
    )


def latest_play_first() -> list[Column]:
    """Return a latest-first sort order for user rows: null ``ts`` first, null ``last_play`` last."""
    time_order = F.isnull("last_play").asc(), F.desc_nulls_first("last_play.ts")
    return [*time_order, *ascending(*USERS.value_columns)]


def user_rows(events: DataFrame) -> DataFrame:
    """Return one row per user, taken from their latest play."""
    user_records = plays(events, "userid").selectExpr(
        "userid AS user_id",
        "firstname AS first_name",
        "lastname AS last_name",
        "gender",
        "level",
        "struct(ts) AS last_play",
    )
    return first_per_group(user_records, ["user_id"], latest_play_first())


def deduplicate_songs(songs: DataFrame) -> DataFrame:
    """Keep the row with the latest year for each song. A null year ranks first."""
    order_by = [
        F.desc_nulls_first("year"),
        *ascending("title", "artist_id", "duration"),
    ]
    return first_per_group(songs, ["song_id"], order_by)


def song_rows(catalogue: DataFrame) -> DataFrame:
    """Return one row per song id in the catalogue."""
    records = catalogue.select("song_id", "title", "artist_id", "year", "duration")
    return deduplicate_songs(records.filter(F.isnotnull("song_id")))


def artist_records(catalogue: DataFrame) -> DataFrame:
    """Select the artist columns from each catalogue record."""
    return catalogue.selectExpr(
        "artist_id", *(f"artist_{name} AS {name}" for name in ARTISTS.value_columns)
    )


def artist_rows(catalogue: DataFrame) -> DataFrame:
    """Keep each artist's first record by name, which prefers ``X`` over ``X feat. Y``."""
    records = artist_records(catalogue).filter(F.isnotnull("artist_id"))
    return first_per_group(records, ["artist_id"], ascending(*ARTISTS.value_columns))


def play_rows(events: DataFrame, *extra_columns: Column) -> DataFrame:
    """Map plays to the fact table's columns, with the recording key in place of the ids."""
    return plays(events).select(
        millis_to_timestamp(truncate_to_second(F.col("ts"))).alias("start_time"),
        F.col("userid").alias("user_id"),
        "level",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
        *RECORDING_KEY,
        *extra_columns,
    )


def fact_rows(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return distinct plays with their song and artist ids, before ``songplay_id`` is assigned.

    Plays are joined to the staged catalogue, because the dimensions don't retain alternative
    names or exact durations. An unmatched play keeps null ids, and one that matches two
    songs produces two rows. Duplicates within the same second are removed.

    Plays that fail validation are not matched. Their ``rejection`` holds the full staged event.
    """
    staged = _validate_plays(events).withColumn(
        "song", F.when(F.isnull(REJECTION_COLUMN), F.col("song"))
    )
    recordings = catalogue_recordings(catalogue).distinct()
    if is_broadcastable(recordings):
        return _deduplicate_facts(join_lookups(staged, (recordings, RECORDING_KEY)))

    # This join shuffles the plays of infrequent recordings. Only plays that match another on all
    # non-recording columns can become duplicates, so only those are shuffled for deduplication.
    dedup_columns = [name for name in SONGPLAYS.value_columns if name in staged.columns]
    flagged = flag_possible_duplicates(
        staged, dedup_columns, "may_repeat", set_aside=True
    )
    joined = join_with_partial_broadcast(
        flagged, recordings, RECORDING_KEY, texts=["location", "user_agent"]
    )
    unique_rows = joined.filter(~F.col("may_repeat")).select(
        *SONGPLAYS.value_columns, REJECTION_COLUMN
    )
    return unique_rows.unionByName(_deduplicate_facts(joined.filter("may_repeat")))


def rejected_plays(events: DataFrame) -> DataFrame:
    """Return the subset of :func:`fact_rows` with a non-null ``rejection``."""
    null_ids = dict.fromkeys(("song_id", "artist_id"), F.lit(None).cast("string"))
    return _deduplicate_facts(
        _validate_plays(events)
        .filter(F.isnotnull(REJECTION_COLUMN))
        .withColumns(null_ids)
    )


def time_rows(songplays: DataFrame) -> DataFrame:
    """Return the calendar fields for each distinct play start time."""
    start_times = songplays.select("start_time").distinct()
    return start_times.withColumns(calendar_fields(F.col("start_time")))


def _validate_plays(events: DataFrame) -> DataFrame:
    staged = play_rows(
        events, timestamp_rejection(events), F.struct(*events.columns).alias("event")
    )
    return staged.withColumn(
        REJECTION_COLUMN, F.expr(verdict(staged, SONGPLAYS, "event"))
    ).drop("event")


def _deduplicate_facts(df: DataFrame) -> DataFrame:
    rejection_with_count = (
        F.col(REJECTION_COLUMN)
        .withField("copies", F.col("count"))
        .alias(REJECTION_COLUMN)
    )
    deduplicated = df.groupBy(*SONGPLAYS.value_columns, REJECTION_COLUMN).count()
    return deduplicated.select(*SONGPLAYS.value_columns, rejection_with_count)
