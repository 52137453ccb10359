"""Maintenance jobs that run on a folder of exported tables.

Each function runs in its own scratch warehouse and returns results read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import star
from playmart.concurrency import map_jobs
from playmart.model import ARCHIVE, CATALOGUE, EVENTS, SONGPLAYS, USERS, Table
from playmart.operators.conform import REJECTION_COLUMN, carried, fits
from playmart.operators.joins import union_all
from playmart.operators.repeats import flag_possible_duplicates
from playmart.plans.full_load import build_star
from playmart.sources.compaction import (
    TARGET_FILE_BYTES,
    count_files,
    compact_small_files,
)
from playmart.sources.dataset import Dataset
from playmart.sources.raw_json import parse_records
from playmart.sources.scratch import checkpoint
from playmart.sources.warehouse import Warehouse
from playmart.upkeep import erasure
from playmart.upkeep.comparison import compare_star_schemas
from playmart.upkeep.rematching import rematch_plays

# Locations of personal data, as (table, attribute of the table version that lists the folders).
_PERSONAL_DATA_TABLES = {
    "events_data": (EVENTS, "folders"),
    "archived_events": (ARCHIVE, "folders"),
    "songplays": (SONGPLAYS, "folders"),
    "users": (USERS, "folders"),
    "rejected_plays": (SONGPLAYS, "quarantine"),
    "rejected_users": (USERS, "quarantine"),
    "rejected_lines": (EVENTS, "quarantine"),
}


def compare_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from the archive and count its differences from the stored one."""
    data = Dataset(spark, data_dir)
    rebuilt = data.warehouse()
    build_star(rebuilt, data.read(ARCHIVE), data.read(CATALOGUE))
    return compare_star_schemas(data.star(), rebuilt.star(), rebuilt)


def rematch_stored_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rematch plays without ids to the catalogue via their archived events, and return them."""
    data = Dataset(spark, data_dir)
    return rematch_plays(
        data.warehouse(SONGPLAYS), data.read(ARCHIVE), data.read(CATALOGUE)
    )


def erase_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests and return each table's row counts before and after."""
    data = Dataset(spark, data_dir)
    warehouse = _create_personal_data_warehouse(data)
    requests = data.erasure_requests()
    users = erasure.get_distinct_user_ids(requests)

    def summarize_table(name: str) -> DataFrame:
        df = _read_rows_with_counts(warehouse, name)
        matched_ids = erasure.match_rows_to_users(df, users).select("named")
        return union_all([df.select("copies"), matched_ids]).agg(
            F.lit(name).alias("table_name"),
            F.zeroifnull(F.sum("copies")).alias("rows"),
            F.count_distinct("named").alias("users_erased"),
        )

    before = checkpoint(union_all(map(summarize_table, _PERSONAL_DATA_TABLES)))
    erasure.erase_users(warehouse, requests)
    after = union_all(map(summarize_table, _PERSONAL_DATA_TABLES)).selectExpr(
        "table_name", "rows AS rows_after"
    )
    return before.join(after, "table_name").selectExpr(
        "table_name", "rows AS rows_before", "rows_after", "users_erased"
    )


def compact_warehouse(
    spark: SparkSession,
    data_dir: str,
    num_appends: int = 8,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append events and plays in batches, compact their files, and return row and file counts."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse()
    events = data.read(EVENTS)
    plays = data.read(SONGPLAYS)

    def append_batches(table: Table) -> None:
        for batch in range(num_appends):
            df = events.filter(
                F.pmod(F.hash("ts", "sessionid"), F.lit(num_appends)) == batch
            )
            if table == SONGPLAYS:
                stored = carried(
                    plays.filter(
                        F.pmod(F.hash("songplay_id"), F.lit(num_appends)) == batch
                    )
                )
                df = union_all([stored, star.rejected_plays(df)])
            warehouse.append(table, df)

    def count_table_files(name: str) -> int:
        table, folder_attr = _PERSONAL_DATA_TABLES[name]
        return count_files(
            warehouse, table, getattr(warehouse.existing(table), folder_attr)
        )

    def summarize_table(name: str) -> DataFrame:
        (table, folder_attr), df = _PERSONAL_DATA_TABLES[name], _read_rows_with_counts(
            warehouse, name
        )
        columns = table.columns
        if folder_attr == "quarantine":
            staged = F.from_json(f"{REJECTION_COLUMN}.record", EVENTS.schema)
            df = df.withColumn("staged", staged)
            columns = ["staged"]
        return _count_row_copies(df, columns).agg(
            F.lit(name).alias("table_name"),
            F.zeroifnull(F.sum("copies")).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.lit(files_before[name]).cast("bigint").alias("files_before"),
            F.lit(count_table_files(name)).cast("bigint").alias("files_after"),
            F.lit(_count_stale_files(warehouse, table))
            .cast("bigint")
            .alias("stale_files"),
        )

    tables = EVENTS, SONGPLAYS
    map_jobs(spark, append_batches, tables)
    files_before = {
        name: count_table_files(name)
        for name in ("events_data", "songplays", "rejected_plays")
    }
    map_jobs(
        spark,
        lambda table: compact_small_files(warehouse, table, target_file_bytes),
        tables,
    )
    return union_all(map(summarize_table, files_before))


def _create_personal_data_warehouse(data: Dataset) -> Warehouse:
    """Create a warehouse with its own copy of the personal data tables and their rejected rows."""
    warehouse = data.warehouse()
    events = data.read(EVENTS)
    lines = parse_records(data.log_lines(), EVENTS, data.log_paths())
    users = star.user_rows(events)
    sources = {
        EVENTS: [
            events,
            lines.select(
                F.explode(F.array(REJECTION_COLUMN)).alias(REJECTION_COLUMN)
            ).dropna(),
        ],
        ARCHIVE: [data.read(ARCHIVE)],
        SONGPLAYS: [carried(data.read(SONGPLAYS)), star.rejected_plays(events)],
        USERS: [carried(data.read(USERS)), users.filter(~fits(users, USERS))],
    }
    map_jobs(
        data.spark,
        lambda table: warehouse.replace(table, union_all(sources[table])),
        sources,
    )
    return warehouse


def _read_rows_with_counts(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table or quarantine, adding each row's occurrence count as ``copies``."""
    table, folder_attr = _PERSONAL_DATA_TABLES[name]
    df = warehouse.read_folders(table, getattr(warehouse.existing(table), folder_attr))
    return df.withColumn("copies", F.coalesce(f"{REJECTION_COLUMN}.copies", F.lit(1)))


def _count_row_copies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sum ``copies`` per distinct row. Only possible duplicates are shuffled and compared."""
    flagged = flag_possible_duplicates(df, columns, "may_repeat")
    aggregated = (
        flagged.filter("may_repeat")
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
    )
    return (
        flagged.filter("NOT may_repeat")
        .select("copies")
        .unionByName(aggregated.select("copies"))
    )


def _count_stale_files(warehouse: Warehouse, table: Table) -> int:
    reader = warehouse.spark.read.schema(table.schema).option(
        "recursiveFileLookup", True
    )
    return len(reader.parquet(*warehouse.unused_folders(table)).inputFiles())
