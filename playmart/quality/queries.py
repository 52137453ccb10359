"""Data quality checks and diagnostics that run on a folder of exported tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.model import EVENTS, SONGPLAYS, SONGS, TIME
from playmart.quality import checks, matching, profiles, raw_records
from playmart.sources.dataset import Dataset


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all fifteen checks on the stored star schema without raising on failure."""
    return checks.run_quality_gate(Dataset(spark, data_dir).star(), enforce=False)


def dq_offending_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored key values that fail the foreign-key and duplicate-key checks."""
    return checks.find_offending_keys(Dataset(spark, data_dir).star())


def dq_inconsistent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored plays with only one of their two ids, or an artist other than their song's."""
    dataset = Dataset(spark, data_dir)
    return matching.find_inconsistent_plays(
        dataset.read(SONGPLAYS), dataset.read(SONGS)
    )


def dq_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null rates and blank counts for every staged column."""
    return profiles.compute_staged_null_rates(*Dataset(spark, data_dir).staging())


def dq_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values that are outside their valid range."""
    return profiles.check_staged_value_ranges(*Dataset(spark, data_dir).staging())


def dq_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 1, 20)
) -> DataFrame:
    """Check the freshness of staging and the stored star schema at ``as_of`` (UTC)."""
    dataset = Dataset(spark, data_dir)
    timestamps = {
        "events_data": dataset.read(EVENTS).select("ts"),
        "stored_songplays": dataset.read(SONGPLAYS).select("start_time"),
        "stored_time": dataset.read(TIME).select("start_time"),
    }
    return profiles.check_freshness(timestamps, as_of)


def dq_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored plays per day and flag days that suggest a missed or duplicate load."""
    return profiles.check_daily_volume(Dataset(spark, data_dir).read(SONGPLAYS))


def session_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each staged session's sequence numbers."""
    return profiles.find_session_gaps(Dataset(spark, data_dir).read(EVENTS))


def staging_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged play counts with fact row counts for each day."""
    return matching.reconcile_fact(*Dataset(spark, data_dir).staging())


def unmatched_play_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each unmatched staged recording has no catalogue match."""
    return matching.classify_unmatched_recordings(*Dataset(spark, data_dir).staging())


def suggest_song_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best fuzzy catalogue match for each unmatched staged recording."""
    return matching.suggest_matches(*Dataset(spark, data_dir).staging())


def ambiguous_catalogue_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged recordings with multiple id pairs and count the plays they fan out."""
    return matching.find_ambiguous_recordings(*Dataset(spark, data_dir).staging())


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw log lines and song files that would fail a strict load."""
    dataset = Dataset(spark, data_dir)
    return raw_records.find_load_errors(
        dataset.log_lines(), dataset.song_files(), dataset.log_paths()
    )


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in the raw log lines and song files."""
    dataset = Dataset(spark, data_dir)
    return raw_records.profile_json_keys(
        {"logs": dataset.log_lines(), "songs": dataset.song_files()}
    )


def late_log_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival delays of the events in each day's raw log files."""
    return raw_records.compute_arrival_delays(Dataset(spark, data_dir).log_lines())
