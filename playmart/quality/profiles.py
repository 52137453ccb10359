"""Data profiling checks: null rates, value ranges, freshness, daily volume and missing events.

Each check scans a table once, regardless of how many columns it covers.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.times import (
    DAY_MS,
    truncate_to_second,
    to_epoch_millis,
    millis_to_timestamp,
)
from playmart.operators.calendar import fill_missing_days
from playmart.operators.joins import union_all
from playmart.star import (
    FIRST_YEAR,
    LAST_YEAR,
    MAX_SONG_SECONDS,
    MIN_SONG_SECONDS,
    plays,
)

# A key column may have at most one null per this many rows.
ROWS_PER_NULL_KEY = 1000

# A day's play count is compared with the median for the same weekday over this many prior weeks.
BASELINE_WEEKS = 7


def compute_null_rates(
    df: DataFrame, source: str, key_columns: Collection[str]
) -> DataFrame:
    """Count nulls and blank strings per column. Only key columns over the null threshold fail."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.trim(name) == "" if dtype == "string" else F.lit(False)).alias(
                "blank_count"
            ),
        )
        for name, dtype in df.dtypes
    ]
    is_key = F.col("column_name").isin(*key_columns)
    exceeds_threshold = F.col("null_count") * ROWS_PER_NULL_KEY > F.col("row_count")
    return (
        df.agg(F.array(*column_stats).alias("counts"))
        .select(F.lit(source).alias("source"), F.inline("counts"))
        .withColumn("null_rate", F.try_divide("null_count", "row_count"))
        .withColumn("passed", ~(is_key & exceeds_threshold))
    )


def compute_staged_null_rates(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Run :func:`compute_null_rates` on the staged plays and the staged catalogue."""
    return compute_null_rates(plays(events), "plays", ["userid", "ts"]).unionByName(
        compute_null_rates(catalogue, "catalogue", ["song_id", "artist_id"])
    )


def count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count tested and violating rows per column rule, skipping rows where the rule is null."""
    rule_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(predicate).alias("tested"),
            F.count_if(~predicate).alias("violations"),
        )
        for name, predicate in rules.items()
    ]
    results = df.agg(F.array(*rule_stats).alias("counts")).select(F.inline("counts"))
    return results.withColumn("passed", F.col("violations") == 0)


def check_staged_value_ranges(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Range-check staged years, coordinates, durations, status codes and registration times."""
    catalogue_rules = {
        "year": F.nullif("year", F.lit(0)).between(FIRST_YEAR, LAST_YEAR),
        "artist_latitude": F.col("artist_latitude").between(-90, 90),
        "artist_longitude": F.col("artist_longitude").between(-180, 180),
        "duration": F.col("duration").between(MIN_SONG_SECONDS, MAX_SONG_SECONDS),
    }
    event_rules = {
        "length": F.col("length").between(MIN_SONG_SECONDS, MAX_SONG_SECONDS),
        "status": F.col("status").between(100, 599),
        "registration": F.when(
            F.isnotnull("ts"), F.col("registration").between(0, F.col("ts"))
        ),
    }
    return count_rule_violations(catalogue, catalogue_rules).unionByName(
        count_rule_violations(events, event_rules)
    )


def check_freshness(timestamps: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Check that each table has rows in the 24 hours up to ``as_of``, and report its lag.

    ``timestamps`` maps each table name to a single-column DataFrame of ``timestamp_ntz`` values or
    epoch milliseconds. ``as_of`` is a parameter so that past runs are reproducible.
    """
    as_of_ms = to_epoch_millis(as_of)

    def measure_freshness(name: str, df: DataFrame) -> DataFrame:
        [(column, dtype)] = df.dtypes
        millis = F.col(column)
        if dtype == "timestamp_ntz":
            millis = F.timestamp_diff(
                "MILLISECOND", millis_to_timestamp(F.lit(0)), millis
            )
        millis = truncate_to_second(millis)
        latest = F.max(F.when(millis <= as_of_ms, millis))
        return df.agg(
            F.lit(name).alias("table_name"),
            millis_to_timestamp(latest).alias("latest"),
            ((as_of_ms - latest) / 1000).cast("bigint").alias("lag_seconds"),
            F.count_if(millis.between(as_of_ms - DAY_MS, as_of_ms)).alias(
                "recent_rows"
            ),
            F.count_if(millis > as_of_ms).alias("future_rows"),
        )

    results = union_all(measure_freshness(name, df) for name, df in timestamps.items())
    return results.withColumn("passed", F.col("recent_rows") > 0)


def check_daily_volume(songplays: DataFrame) -> DataFrame:
    """Compare daily plays to a ``baseline``: ``low`` suggests a missed load, ``high`` a duplicate.

    Days without plays are included. ``verdict`` is ``unknown`` until there is enough history.
    """
    by_day = songplays.groupBy(F.to_date("start_time").alias("play_date"))
    daily_counts = fill_missing_days(
        by_day.agg(F.count("*").alias("play_count")), "play_date"
    )
    weekday_window = Window.partitionBy(F.dayofweek("play_date")).orderBy("play_date")
    history = F.collect_list("play_count").over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )
    median = F.get(F.sort_array("earlier"), BASELINE_WEEKS // 2)
    verdict = (
        F.when(F.isnull("baseline"), "unknown")
        .when(F.col("play_count") > 1.5 * F.col("baseline"), "high")
        .when(F.col("play_count") < 0.5 * F.col("baseline"), "low")
        .otherwise("normal")
    )
    return (
        daily_counts.withColumn("earlier", history)
        .withColumn("baseline", F.when(F.size("earlier") == BASELINE_WEEKS, median))
        .select("play_date", "play_count", "baseline", verdict.alias("verdict"))
    )


def find_session_gaps(events: DataFrame) -> DataFrame:
    """Find gaps in each session's ``iteminsession`` sequence, which indicate missing events.

    Sequence numbers are 16-bit, so a session has at most 32,768 rows after deduplication.
    """
    session_items = (
        events.filter(F.isnotnull("sessionid") & (F.col("iteminsession") >= 0))
        .select(
            F.col("sessionid").alias("session_id"),
            F.col("iteminsession").alias("number"),
        )
        .distinct()
    )
    seq_num = F.col("number").cast("int")
    prev_seq_num = F.lag(seq_num, 1, -1).over(
        Window.partitionBy("session_id").orderBy("number")
    )
    return session_items.select(
        "session_id",
        (prev_seq_num + 1).alias("first_missing"),
        (seq_num - 1).alias("last_missing"),
        (seq_num - prev_seq_num - 1).alias("missing_count"),
    ).filter(F.col("missing_count") > 0)
