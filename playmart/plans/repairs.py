"""Repair the star schema using only its own data, without reading staging tables.

For the two large tables, songplays and time, only the affected days are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import star
from playmart.functions.compare import any_of, ascending
from playmart.functions.times import calendar_fields
from playmart.model import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Table
from playmart.operators.conform import carried
from playmart.operators.joins import null_safe_join, skewed_join, union_all
from playmart.operators.ranking import first_per_group
from playmart.plans.dimensions import deduplicate_dimension
from playmart.quality import checks
from playmart.sources.layout import collect_partition_days, is_in_partition_days
from playmart.sources.scratch import checkpoint, materialize
from playmart.sources.warehouse import CommitMetadata, Warehouse


def repair_star(warehouse: Warehouse, *, enforce: bool = True) -> DataFrame:
    """Run every repair and return each check's count before and after.

    Afterwards, a check can fail only on an empty table or a song with no artist id.
    Each repair detects the rows it needs to fix, so an interrupted run can safely be restarted.
    """
    tables_before = warehouse.star()
    remove_duplicate_plays(warehouse)
    reassign_duplicate_ids(warehouse)
    plays = warehouse.read(SONGPLAYS)
    repair_dimension(warehouse, USERS, plays.select("user_id"))
    # Use year 0: null ranks highest and would stop the real song from replacing the placeholder.
    repair_dimension(
        warehouse, SONGS, plays.selectExpr("song_id", "artist_id", "0S AS year")
    )
    artist_refs = union_all([plays, warehouse.read(SONGS)]).select("artist_id")
    repair_dimension(warehouse, ARTISTS, artist_refs)
    repair_time(warehouse, confirm=False)
    return checks.compare_check_results(
        tables_before, warehouse.star(), enforce=enforce
    )


def repair_dimension(warehouse: Warehouse, table: Table, references: DataFrame) -> None:
    """Deduplicate a dimension by key and add a placeholder for each orphaned key in ``references``.

    ``references`` contains the key and any other known columns. Placeholders keep plays from
    dropping out of inner joins until a merge supplies the real values.
    """
    deduped_df = deduplicate_dimension(warehouse, table)
    candidates = references.dropna(subset=table.key).distinct()
    candidates = first_per_group(
        candidates, [table.key], ascending(*candidates.columns)
    )
    placeholders = candidates.join(deduped_df, table.key, "left_anti")
    warehouse.rewrite(
        table, union_all([carried(deduped_df), placeholders]), strict=True
    )


def reassign_duplicate_ids(warehouse: Warehouse) -> None:
    """Resolve id collisions between distinct plays: the earliest keeps its id, the rest get new ones."""
    key = SONGPLAYS.key
    value_cols = SONGPLAYS.value_columns
    plays = warehouse.read(SONGPLAYS)
    duplicate_ids = materialize(plays.groupBy(key).count().filter(F.col("count") > 1))
    colliding_plays = materialize(skewed_join(plays, duplicate_ids, [key], "left_semi"))
    if days := collect_partition_days(colliding_plays, "start_time"):
        earliest_plays = first_per_group(colliding_plays, [key], ascending(*value_cols))
        earliest_plays = earliest_plays.select(
            key, F.struct(*value_cols).alias("owner")
        )
        keeps_id = F.isnull("owner") | (F.col("owner") == F.struct(*value_cols))
        df = skewed_join(warehouse.read(SONGPLAYS, days), earliest_plays, [key], "left")
        df = df.withColumn(key, F.when(keeps_id, F.col(key)))
        warehouse.rewrite(SONGPLAYS, carried(df), days)


def remove_duplicate_plays(warehouse: Warehouse) -> DataFrame:
    """Deduplicate plays, keeping the row with the smallest id.

    Returns the repaired table with a ``removed_rows`` count for each play.
    """
    value_cols = SONGPLAYS.value_columns
    # Shuffle only hashes to find the affected days. A collision just adds a day with no duplicates.
    hash_counts = (
        warehouse.read(SONGPLAYS).groupBy("start_time", F.xxhash64(*value_cols)).count()
    )
    days = collect_partition_days(hash_counts.filter(F.col("count") > 1), "start_time")

    deduped_df = (
        warehouse.read(SONGPLAYS, days)
        .groupBy(*value_cols)
        .agg(
            F.min("songplay_id").alias("songplay_id"),
            (F.count("*") - 1).alias("removed_rows"),
        )
    )
    if days:
        warehouse.rewrite(SONGPLAYS, carried(deduped_df), days)
    removed_counts = deduped_df.filter(F.col("removed_rows") > 0).drop("songplay_id")
    repaired_df = null_safe_join(
        warehouse.read(SONGPLAYS, days), removed_counts, value_cols, "left"
    )
    unchanged_df = warehouse.read(SONGPLAYS).filter(
        ~is_in_partition_days("start_time", days)
    )
    return union_all([repaired_df, unchanged_df]).fillna({"removed_rows": 0})


def find_time_repairs(songplays: DataFrame, time_df: DataFrame) -> DataFrame:
    """Return the expected row for each second to be ``added``, ``corrected`` or ``deduplicated``."""
    fields = calendar_fields(F.col("start_time"))
    has_mismatch = any_of(
        ~F.col(name).eqNullSafe(expected) for name, expected in fields.items()
    )
    sources = [
        time_df.select("start_time", has_mismatch.alias("is_wrong")),
        songplays.select("start_time"),
    ]
    repair_type = (
        F.when(F.count("is_wrong") == 0, "added")
        .when(F.bool_or("is_wrong"), "corrected")
        .when(F.count("is_wrong") > 1, "deduplicated")
    )
    return (
        union_all(sources)
        .groupBy("start_time")
        .agg(repair_type.alias("repair"))
        .filter(F.isnotnull("repair"))
        .withColumns(
            {name: expected.cast("smallint") for name, expected in fields.items()}
        )
        .select(*TIME.columns, "repair")
    )


def repair_time(
    warehouse: Warehouse, *, confirm: bool = True, notes: CommitMetadata | None = None
) -> DataFrame:
    """Ensure exactly one correct time row per second in songplays or time; return the repairs.

    With ``confirm``, the written table must then pass its foreign key and uniqueness checks.
    """
    repairs = checkpoint(
        find_time_repairs(warehouse.read(SONGPLAYS), warehouse.read(TIME))
    )
    days = collect_partition_days(repairs, "start_time")
    if days:
        # Added rows are distinct, new to the table and already have their calendar fields. Only the
        # year is recomputed, so that the write still rejects a value that overflows its column.
        inserts = repairs.filter(F.col("repair") == "added").withColumn(
            "year", F.year("start_time")
        )
        df = union_all(
            [star.time_rows(warehouse.read(TIME, days)), inserts.drop("repair")]
        )
        warehouse.rewrite(TIME, df, days, strict=True, notes=notes)
    if confirm:
        tables = {table.name: warehouse.read(table) for table in (SONGPLAYS, TIME)}
        checks.run_quality_gate(tables, checks.named("fk_play_time", "dup_time"))
    return repairs
