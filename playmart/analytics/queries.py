"""Entry points that run the analytics reports on a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import star
from playmart.analytics import (
    charts,
    dashboard,
    estimates,
    history,
    listeners,
    sessions,
)
from playmart.model import ARTISTS, EVENTS, SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS
from playmart.operators.conform import filter_valid_rows
from playmart.sources.catalog import run_sql
from playmart.sources.dataset import Dataset
from playmart.statements import statement


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs in the stored star schema, with their chart labels."""
    data = Dataset(spark, data_dir)
    return dashboard.top_songs(
        data.read(SONGPLAYS), data.read(SONGS), data.read(ARTISTS)
    )


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored plays per hour of the day."""
    data = Dataset(spark, data_dir)
    return dashboard.plays_by_hour(data.read(SONGPLAYS), data.read(TIME))


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored plays per subscription level, with each level's label and percentage."""
    return dashboard.plays_by_level(Dataset(spark, data_dir).read(SONGPLAYS))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most stored plays."""
    data = Dataset(spark, data_dir)
    return dashboard.top_users(data.read(SONGPLAYS), data.read(USERS))


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored plays per day of the week."""
    data = Dataset(spark, data_dir)
    return dashboard.plays_by_weekday(data.read(SONGPLAYS), data.read(TIME))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five dashboard panels from the stored star schema and return their results."""
    return dashboard.refresh_dashboard(Dataset(spark, data_dir).warehouse(*STAR_TABLES))


def staged_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the top ten songs that loading the staging tables would produce, without writing."""
    events, catalogue = Dataset(spark, data_dir).staging()
    top_k = dashboard.top_songs(
        filter_valid_rows(star.fact_rows(events, catalogue), SONGPLAYS),
        filter_valid_rows(star.song_rows(catalogue), SONGS),
        filter_valid_rows(star.artist_rows(catalogue), ARTISTS),
    )
    return top_k.drop("song_and_artist")


def adhoc_star_sql(
    spark: SparkSession, data_dir: str, sql: str | None = None
) -> DataFrame:
    """Run ``sql`` against the stored star schema.

    Defaults to an example that joins all five tables to compare weekend and weekday listening.
    """
    warehouse = Dataset(spark, data_dir).warehouse(*STAR_TABLES)
    return run_sql(warehouse, sql or statement("weekend_listening"))


def engagement_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listener engagement metrics per subscription level."""
    return listeners.compute_engagement_by_level(
        Dataset(spark, data_dir).read(SONGPLAYS)
    )


def user_listening_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's stored plays, numbered chronologically, with title and artist name."""
    data = Dataset(spark, data_dir)
    return history.build_listening_history(
        data.read(SONGPLAYS), data.read(SONGS), data.read(ARTISTS)
    )


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per listener."""
    return listeners.build_listener_profiles(Dataset(spark, data_dir).read(SONGPLAYS))


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-day, 7-day and 28-day active listeners for each day."""
    return listeners.count_active_listeners(Dataset(spark, data_dir).read(SONGPLAYS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly listener retention by first-play cohort."""
    return listeners.compute_cohort_retention(Dataset(spark, data_dir).read(SONGPLAYS))


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays and listeners by month, weekday, level and gender, with all subtotals."""
    data = Dataset(spark, data_dir)
    return listeners.build_plays_cube(data.read(SONGPLAYS), data.read(USERS))


def plays_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by app and device type."""
    return listeners.aggregate_plays_by_device(Dataset(spark, data_dir).read(SONGPLAYS))


def monthly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top twenty songs with their current and previous ranks."""
    return charts.build_monthly_chart(Dataset(spark, data_dir).read(SONGPLAYS))


def artist_monthly_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plays, listeners, listening time and share of plays per artist and month."""
    data = Dataset(spark, data_dir)
    return charts.compute_monthly_artist_stats(data.read(SONGPLAYS), data.read(SONGS))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five artists with the most listeners in each location."""
    return charts.rank_artists_by_location(Dataset(spark, data_dir).read(SONGPLAYS))


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many songs from each release decade have been played."""
    data = Dataset(spark, data_dir)
    return charts.compute_catalogue_coverage(data.read(SONGPLAYS), data.read(SONGS))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each app session in the staged events."""
    return sessions.summarise_sessions(Dataset(spark, data_dir).read(EVENTS))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped within thirty seconds."""
    return sessions.compute_skip_rates(Dataset(spark, data_dir).read(EVENTS))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the free-to-paid conversion funnel for each weekly cohort."""
    return sessions.build_upgrade_funnel(Dataset(spark, data_dir).read(EVENTS))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per day."""
    return sessions.compute_peak_concurrency(Dataset(spark, data_dir).read(EVENTS))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist."""
    return estimates.estimate_artist_listeners(Dataset(spark, data_dir).read(EVENTS))


def approx_listener_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate listeners per day, week, month and year."""
    warehouse = Dataset(spark, data_dir).warehouse(SONGPLAYS)
    estimates.write_daily_sketches(warehouse)
    return estimates.estimate_listener_rollups(warehouse)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session durations per week."""
    return estimates.estimate_session_quantiles(Dataset(spark, data_dir).read(EVENTS))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, songs and artists that account for at least 0.5% of the staged plays."""
    plays = star.plays(Dataset(spark, data_dir).read(EVENTS))
    return estimates.find_hot_keys(plays, ["userid", "song", "artist"])
