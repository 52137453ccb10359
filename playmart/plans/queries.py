"""Entry points that run the load, merge and repair jobs on a directory of exported tables.

Each function uses its own temporary warehouse and returns results read back from it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import star
from playmart.analytics.history import enrich_plays
from playmart.model import (
    ARTISTS,
    CATALOGUE,
    EVENTS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.operators.conform import filter_valid_rows
from playmart.operators.joins import union_all
from playmart.plans import (
    daily_summary,
    dimensions,
    facts,
    full_load,
    lifecycle,
    repairs,
)
from playmart.plans.incremental import run_increment
from playmart.plans.level_history import write_level_history
from playmart.plans.refresh import refresh_star
from playmart.plans.sampling import sample_listeners
from playmart.sources.catalog import create_views, open_warehouse
from playmart.sources.dataset import Dataset
from playmart.sources.warehouse import RejectedRowsError
from playmart.statements import statement

log = logging.getLogger(__name__)


def run_full_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw JSON into a star schema and return all check results, including failures."""
    dataset = Dataset(spark, data_dir)
    sources = dataset.log_lines(), dataset.song_files(), dataset.log_paths()
    return full_load.run_etl(dataset.warehouse(), *sources, enforce=False)


def run_incremental_etl(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = ("logs/2025/01/2025-01-27", "logs/2025/02"),
) -> DataFrame:
    """Load the raw logs incrementally and return each run's metrics and check results.

    Each cutoff defines a run over the files whose paths sort before it. A final run sees all files.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    logs = dataset.log_lines()
    paths = dataset.log_paths()
    lifecycle.create_tables(warehouse)
    run_inputs = [
        *(logs.filter(F.col("file_path") < cutoff) for cutoff in cutoffs),
        logs,
    ]

    def run_batch(run_no: int, available_logs: DataFrame) -> DataFrame:
        is_new = facts.is_after_watermark(warehouse.marks(SONGPLAYS)["start_time"])
        songs = dataset.song_files() if run_no == 1 else None
        result = run_increment(warehouse, available_logs, songs, paths, enforce=False)
        candidates = filter_valid_rows(
            star.fact_rows(result.events, warehouse.read(CATALOGUE)), SONGPLAYS
        )
        watermark = F.lit(warehouse.marks(SONGPLAYS)["start_time"]).cast(
            "timestamp_ntz"
        )
        check_counts = F.sort_array(F.collect_list(F.struct("check_id", "observed")))[
            "observed"
        ]
        return result.report.agg(check_counts.alias("observed")).select(
            F.lit(run_no).alias("run_no"),
            _size(result.events).alias("staged_rows"),
            _size(warehouse.read(SONGPLAYS).filter(is_new)).alias("added_plays"),
            _size(candidates.filter(~is_new)).alias("passed_over"),
            watermark.alias("high_water"),
            _size(warehouse.read(USERS).filter(star.is_paid())).alias("paid_users"),
            "observed",
        )

    return union_all(
        run_batch(run_no, df) for run_no, df in enumerate(run_inputs, start=1)
    )


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated warehouse and list its columns with row counts before and after."""
    warehouse = Dataset(spark, data_dir).warehouse(*lifecycle.ALL_TABLES)
    before_df = lifecycle.count_table_rows(warehouse).withColumnRenamed(
        "row_count", "rows_before"
    )
    lifecycle.reset(warehouse)
    after_df = lifecycle.describe_tables(warehouse).withColumnRenamed(
        "row_count", "rows_after"
    )
    return after_df.join(before_df, "table_name").select(
        "table_name", "column_name", "ordinal", "required", "rows_before", "rows_after"
    )


def stage_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log lines into the event staging table and return its rows."""
    dataset = Dataset(spark, data_dir)
    return full_load.stage_events(
        dataset.warehouse(), dataset.log_lines(), dataset.log_paths()
    ).rows


def stage_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw song files into the catalogue staging table and return its rows."""
    dataset = Dataset(spark, data_dir)
    return full_load.stage_catalogue(dataset.warehouse(), dataset.song_files()).rows


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five star tables from staging and return each play joined to its dimensions."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    full_load.build_star(warehouse, *dataset.staging())
    return enrich_plays(warehouse.star())


def resume_stopped_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a build before the fact commit, resume it and report which run wrote each table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    full_load.build_star(
        warehouse, *dataset.staging(), load_id="initial", stop_after=ARTISTS
    )
    warehouse.draft(SONGPLAYS, star.fact_rows(*dataset.staging()))
    load = full_load.build_star(warehouse, *dataset.staging(), load_id="initial")
    return union_all(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.key).alias("key_count"),
            F.lit(load.finished_in(table)).alias("written_in_run"),
        )
        for table in STAR_TABLES
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension from each user's latest staged play."""
    dataset = Dataset(spark, data_dir)
    return dataset.warehouse().replace(USERS, star.user_rows(dataset.read(EVENTS))).rows


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song dimension from each song's staged record with the highest year."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset.warehouse().replace(SONGS, star.song_rows(dataset.read(CATALOGUE))).rows
    )


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension from each artist's first staged record, ordered by name."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset.warehouse()
        .replace(ARTISTS, star.artist_rows(dataset.read(CATALOGUE)))
        .rows
    )


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the staged plays and their exact catalogue matches."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset.warehouse().replace(SONGPLAYS, star.fact_rows(*dataset.staging())).rows
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the staged plays that pass fact table validation."""
    dataset = Dataset(spark, data_dir)
    valid_plays = filter_valid_rows(star.play_rows(dataset.read(EVENTS)), SONGPLAYS)
    return dataset.warehouse().replace(TIME, star.time_rows(valid_plays)).rows


def assign_songplay_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the stored plays to new sequential ids in time order, starting at 0."""
    return facts.build_id_mapping(Dataset(spark, data_dir).read(SONGPLAYS))


def append_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the catalogue's artist records in strict mode, falling back to only the valid ones."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(ARTISTS)
    source_df = star.artist_records(dataset.read(CATALOGUE))
    try:
        warehouse.append(ARTISTS, source_df, strict=True)
    except RejectedRowsError as exc:
        log.warning("%s; appending the others", exc)
        warehouse.append(ARTISTS, source_df)
    return warehouse.read(ARTISTS)


def write_star_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket and sort the stored tables, register them as SQL views and audit the file layout."""
    warehouse = Dataset(spark, data_dir).warehouse(*STAR_TABLES)
    lifecycle.compact(warehouse)
    create_views(warehouse)
    return lifecycle.audit_layout(warehouse)


def reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and load a warehouse, then join its plays and users in a new Spark session."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(*STAR_TABLES)
    lifecycle.compact(warehouse)
    facts.load_new_plays(warehouse, *dataset.staging())
    new_session = spark.newSession()
    open_warehouse(new_session, warehouse.root)
    return new_session.sql(statement("plays_by_both_levels"))


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged plays after the watermark and return daily row counts."""
    dataset = Dataset(spark, data_dir)
    result, _ = facts.load_new_plays(dataset.warehouse(SONGPLAYS), *dataset.staging())
    return facts.compare_by_day(dataset.read(SONGPLAYS), result.rows).toDF(
        "play_date", "stored_rows", "added_rows", "added_matched", "added_listeners"
    )


def merge_late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged plays into the fact table and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    return facts.merge_plays(dataset.warehouse(SONGPLAYS), *dataset.staging())


def reload_fact_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 10, 21),
    last_day: date = date(2024, 11, 3),
) -> DataFrame:
    """Reload a date range from staging and return daily row counts before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(SONGPLAYS)
    facts.reload_days(warehouse, *dataset.staging(), first_day, last_day)
    return facts.compare_by_day(
        dataset.read(SONGPLAYS), warehouse.read(SONGPLAYS)
    ).toDF("play_date", "rows_before", "rows_after", "matched_after", "listeners_after")


def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into all five star tables and return the check results before and after."""
    dataset = Dataset(spark, data_dir)
    return refresh_star(
        dataset.warehouse(*STAR_TABLES), *dataset.staging(), enforce=False
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the staged plays and return each user with its change type."""
    dataset = Dataset(spark, data_dir)
    return dimensions.upsert_users(dataset.warehouse(USERS), dataset.read(EVENTS))


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert songs from the staged catalogue and return each song with its change type."""
    dataset = Dataset(spark, data_dir)
    return dimensions.upsert_songs(dataset.warehouse(SONGS), dataset.read(CATALOGUE))


def sync_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync artists with the staged catalogue and return each artist with its change type."""
    dataset = Dataset(spark, data_dir)
    return dimensions.sync_artists(
        dataset.warehouse(ARTISTS, SONGS, SONGPLAYS), dataset.read(CATALOGUE)
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's subscription history from the staged plays."""
    dataset = Dataset(spark, data_dir)
    return write_level_history(dataset.warehouse(), dataset.read(EVENTS))


def remove_double_loaded_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left by a repeated load and return the deduplicated fact table."""
    return repairs.remove_duplicate_plays(Dataset(spark, data_dir).warehouse(SONGPLAYS))


def repair_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the time dimension and return the repaired rows."""
    return repairs.repair_time(Dataset(spark, data_dir).warehouse(SONGPLAYS, TIME))


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair duplicates and orphaned keys, and return the check results before and after."""
    return repairs.repair_star(
        Dataset(spark, data_dir).warehouse(*STAR_TABLES), enforce=False
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from staging and count rejected records by table and reason."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    full_load.build_star(warehouse, *dataset.staging(), stop_after=SONGPLAYS)
    return lifecycle.summarise_quarantine(warehouse)


def bucket_key_skew(
    spark: SparkSession, data_dir: str, num_buckets: int = 64
) -> DataFrame:
    """Measure the skew of each candidate bucketing key in the fact table."""
    keys = ["user_id", "song_id", "artist_id", "session_id", "start_time"]
    return lifecycle.measure_bucket_skew(
        Dataset(spark, data_dir).read(SONGPLAYS), keys, num_buckets
    )


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored plays by day and level, then update the summary with staged plays."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(SONGPLAYS)
    daily_summary.build_summary(warehouse)
    return daily_summary.update_summary(warehouse, dataset.read(EVENTS))


def sample_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from a 10% sample of listeners and return the sampled users."""
    dataset = Dataset(spark, data_dir)
    return sample_listeners(dataset.star(), dataset.warehouse())


def _size(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()
