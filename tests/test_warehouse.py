"""Test that warehouse writes are atomic, enforce the schema, and modify only affected data."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import date, datetime
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from playmart.model import ARTISTS, SONGPLAYS, USERS, Table, nullable_fields
from playmart.plans import lifecycle
from playmart.plans.queries import bucket_key_skew
from playmart.sources.catalog import (
    TransientCatalogError,
    declare_table,
    register_tables,
    run_sql,
)
from playmart.sources.dataset import Dataset
from playmart.sources.files import Location
from playmart.sources.layout import Layout
from playmart.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from playmart.sources.warehouse import (
    ConcurrentWriteError,
    MissingTableError,
    RejectedRowsError,
    Warehouse,
)
from tests.support import bag, get_final_plan, create_df, settings


def users(spark, *levels):
    return create_df(
        spark, USERS, [{"user_id": i, "level": level} for i, level in enumerate(levels)]
    )


def plays(spark, *days, user_id=1):
    rows = [
        {"start_time": datetime(2024, 1, day, 12), "user_id": user_id} for day in days
    ]
    return create_df(spark, SONGPLAYS, rows).drop("songplay_id")


def test_invalid_rows_are_quarantined_with_original_values(spark, warehouse):
    input_df = create_df(
        spark,
        "artist_id string, name string, location string, latitude double, longitude double",
        [
            ("fits", "🎵" * 255),
            (None,),
            ("long", "n" * 256),
            ("far", None, None, 1000.0),
        ],
    )
    warehouse.append(ARTISTS, input_df)
    assert [row.artist_id for row in warehouse.read(ARTISTS).collect()] == ["fits"]
    rejected = {
        row[:2]: json.loads(row.record)
        for row in warehouse.quarantine(ARTISTS).collect()
    }
    assert rejected == {
        ("missing_value", "artist_id"): {},
        ("too_long", "name"): {"artist_id": "long", "name": "n" * 256},
        ("bad_value", "latitude"): {"artist_id": "far", "latitude": 1000.0},
    }


@pytest.mark.parametrize("method", ["append", "replace", "rewrite"])
def test_failed_write_preserves_existing_rows_and_leaves_no_orphan_files(
    spark, warehouse, method
):
    warehouse.replace(USERS, users(spark, "old"))
    write = getattr(warehouse, method)
    with pytest.raises(RejectedRowsError):
        write(USERS, users(spark, "new", "eleven long"), strict=True)
    with pytest.raises(Exception, match="broken task"):
        write(
            USERS,
            users(spark, "new").withColumn("gender", F.raise_error("broken task")),
        )
    with pytest.raises(ValueError, match="gender"):
        write(USERS, users(spark, "new").drop("gender"))
    assert [row.level for row in warehouse.read(USERS).collect()] == ["old"]
    assert warehouse.unused_folders(USERS) == []


def test_reads_are_snapshot_isolated_and_conflicting_commit_fails(spark, warehouse):
    warehouse.replace(USERS, users(spark, "first"))
    snapshot_df = warehouse.read(USERS)
    stale_draft = warehouse.draft(USERS, users(spark, "slower"))
    warehouse.replace(USERS, users(spark, "faster"))
    with pytest.raises(ConcurrentWriteError):
        warehouse.publish(stale_draft)
    assert snapshot_df.first().level == "first"
    assert warehouse.read(USERS).first().level == "faster"
    assert len(warehouse.unused_folders(USERS)) == 2


def test_surrogate_keys_are_unique_and_increase_across_appends(spark, warehouse):
    batches = [
        warehouse.append(SONGPLAYS, plays(spark, 1, 2, 3).repartition(3))
        for _ in range(3)
    ]
    ids = [
        id_
        for batch in batches
        for id_ in sorted(r.songplay_id for r in batch.rows.collect())
    ]
    assert ids == sorted(set(ids)) and ids[0] >= 0 and len(ids) == 9
    expected_watermarks = {
        "songplay_id": str(ids[-1]),
        "start_time": "2024-01-03 12:00:00",
    }
    assert warehouse.version(SONGPLAYS).marks == expected_watermarks


@pytest.mark.parametrize("period", ["day", "month"])
def test_rewrite_preserves_rows_outside_target_dates(spark, tmp_path, period):
    warehouse = Warehouse(spark, str(tmp_path), Layout(period, 2))
    before_df = warehouse.replace(SONGPLAYS, plays(spark, 1, 1, 2, 3)).rows
    unaffected_rows = bag(before_df.filter("day(start_time) = 1"))
    warehouse.rewrite(
        SONGPLAYS, plays(spark, 2, user_id=9), [date(2024, 1, 2), date(2024, 1, 3)]
    )

    after_df = warehouse.read(SONGPLAYS)
    assert bag(after_df.filter("user_id = 1")) == unaffected_rows
    assert bag(after_df.select(F.dayofmonth("start_time"), "user_id")) == bag(
        [(1, 1), (1, 1), (2, 9)]
    )
    assert after_df.select("songplay_id").distinct().count() == 3


def test_watermark_survives_backfill_and_decreases_when_latest_day_is_deleted(
    spark, warehouse
):
    warehouse.append(SONGPLAYS, plays(spark, 1, 2, 3))
    warehouse.rewrite(SONGPLAYS, plays(spark, 1), [date(2024, 1, 1)])
    assert warehouse.version(SONGPLAYS).marks["start_time"] == "2024-01-03 12:00:00"
    warehouse.rewrite(SONGPLAYS, plays(spark), [date(2024, 1, 3)])
    assert warehouse.marks(SONGPLAYS)["start_time"] == "2024-01-02 12:00:00"


def test_reads_and_rewrites_prune_unrelated_partitions(spark, warehouse):
    warehouse.replace(SONGPLAYS, plays(spark, 1, 2, 3))
    initial_files = set(warehouse.read(SONGPLAYS).inputFiles())
    [second_day_file] = warehouse.read(SONGPLAYS, [date(2024, 1, 2)]).inputFiles()
    assert len(warehouse.read_since(SONGPLAYS, date(2024, 1, 2)).inputFiles()) == 2

    warehouse.rewrite(SONGPLAYS, plays(spark), [date(2024, 1, 2)])
    assert set(warehouse.read(SONGPLAYS).inputFiles()) == initial_files - {
        second_day_file
    }


def test_compaction_can_be_limited_to_fragmented_partitions(spark, warehouse):
    for days in ([1, 2], [2], [2]):
        warehouse.append(SONGPLAYS, plays(spark, *days), notes={"batch": "last"})
    expected_rows = bag(warehouse.read(SONGPLAYS))
    old_version = warehouse.version(SONGPLAYS)
    warehouse.compact(SONGPLAYS, min_folders=3)

    new_version = warehouse.version(SONGPLAYS)
    assert (
        len(new_version.folders) == 2
        and new_version.folders[0] == old_version.folders[0]
    )
    assert (new_version.marks, new_version.notes) == (
        old_version.marks,
        old_version.notes,
    )
    assert bag(warehouse.read(SONGPLAYS)) == expected_rows


def test_adopted_external_files_are_never_modified(spark, warehouse, tmp_path):
    external_dir = tmp_path / "outside"
    users(spark, "free", "paid").write.partitionBy("level").parquet(str(external_dir))
    files = {
        path: path.read_bytes() for path in external_dir.rglob("*") if path.is_file()
    }

    warehouse.create(USERS, adopt=str(external_dir))
    warehouse.append(USERS, users(spark, "added"))
    lifecycle.compact(warehouse, [USERS])
    assert sorted(row.level for row in warehouse.read(USERS).collect()) == [
        "added",
        "free",
        "paid",
    ]
    lifecycle.reset(warehouse)
    assert {
        path: path.read_bytes() for path in external_dir.rglob("*") if path.is_file()
    } == files


def test_reset_is_idempotent_and_preserves_unrelated_tables(spark, warehouse):
    unrelated_table = Table("other", nullable_fields(user_id="bigint"))
    warehouse.replace(unrelated_table, users(spark, "free"))
    warehouse.replace(USERS, users(spark, "free"))
    for _ in range(2):
        lifecycle.reset(warehouse)
        assert {
            row.row_count for row in lifecycle.count_table_rows(warehouse).collect()
        } == {0}
    assert set(warehouse.tables()) == {unrelated_table, *lifecycle.ALL_TABLES}
    assert warehouse.read(unrelated_table).count() == 1

    lifecycle.drop_tables(warehouse)
    with pytest.raises(MissingTableError):
        warehouse.read(USERS)


def test_creation_order_respects_foreign_key_dependencies():
    order = [table.name for table in lifecycle.creation_order(lifecycle.ALL_TABLES)]
    assert order.index("artists") < order.index("songs")
    assert order[-1] == "songplays"


def test_sql_joins_plays_and_users_without_a_shuffle_after_every_load(spark, warehouse):
    lifecycle.create_tables(warehouse)
    warehouse.replace(USERS, users(spark, *["free"] * 6))
    # The layout is stored in table metadata, so a new reader needs only the root path.
    reader = Warehouse(spark.newSession(), warehouse.root)
    reader.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for load_count in (1, 2):
        warehouse.append(SONGPLAYS, plays(spark, 1, 2, user_id=load_count))
        joined_df = run_sql(reader, "FROM songplays JOIN users USING (user_id)")
        assert "Exchange" not in get_final_plan(joined_df)
        assert joined_df.count() == 2 * load_count

    warehouse.patch(USERS, users(spark, "paid"), users(spark, "any", "any"))
    assert bag(run_sql(reader, "SELECT level FROM users")) == {
        ("paid",): 1,
        ("free",): 4,
    }
    single_day_df = run_sql(
        reader, "SELECT * FROM songplays WHERE period = '2024-01-02'"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*2024-01-02", get_final_plan(single_day_df)
    )
    assert single_day_df.count() == 2


def test_ddl_includes_lengths_and_keys_and_registration_requires_metastore(
    spark, warehouse
):
    lifecycle.create_tables(warehouse)
    table_name = declare_table(
        warehouse, f"test_{uuid4().hex}", warehouse.version(SONGPLAYS)
    )
    ddl = spark.sql(f"SHOW CREATE TABLE {table_name}").first()[0]
    assert "level VARCHAR(10)" in ddl
    assert "'playmart.foreign_key.user_id' = 'users'" in ddl
    with pytest.raises(TransientCatalogError):
        register_tables(warehouse, "lasting")


def test_patches_preserve_base_files_and_are_merged_by_compaction(spark, warehouse):
    base_files = set(
        warehouse.replace(USERS, users(spark, "a", "b", "c")).rows.inputFiles()
    )
    warehouse.patch(USERS, users(spark, "x"), removed=users(spark, "a", "b"))
    warehouse.patch(USERS, users(spark, "y"))
    assert base_files < set(warehouse.read(USERS).inputFiles())
    for _ in range(2):
        assert dict(warehouse.read(USERS).select("user_id", "level").collect()) == {
            0: "y",
            2: "c",
        }
        warehouse.compact(USERS, min_folders=2)
    assert not warehouse.version(USERS).patches


def test_registering_never_replaces_a_managed_table(spark, warehouse):
    database = f"test_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    users(spark, "precious").write.saveAsTable(f"{database}.users")
    warehouse.create(USERS)
    with pytest.raises(ValueError, match="not an external table"):
        declare_table(warehouse, database, warehouse.version(USERS))
    assert spark.table(f"{database}.users").count() == 1


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    skewed_df = plays(spark, 1).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(20_000))).alias("n")
    )
    skewed_df = skewed_df.repartition(8, "n").withColumn("session_id", F.xxhash64("n"))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        written_df = warehouse.replace(SONGPLAYS, skewed_df).rows
    assert len(written_df.inputFiles()) >= 4
    assert written_df.select("songplay_id").distinct().count() == 20_000


def test_predicted_bucket_skew_matches_written_files(spark, awkward_dir):
    warehouse = Dataset(spark, awkward_dir).warehouse(SONGPLAYS)
    warehouse.compact(SONGPLAYS)
    rows = warehouse.read(SONGPLAYS).select("_metadata.file_name").collect()
    bucket_sizes = Counter(
        re.search(r"_(\d+)\.c", file_name)[1] for (file_name,) in rows
    )

    num_buckets = warehouse.layout.buckets
    max_size = max(bucket_sizes.values())
    skew_df = bucket_key_skew(spark, awkward_dir, num_buckets).filter(
        "column_name = 'user_id'"
    )
    assert skew_df.first()[1:] == (
        len(bucket_sizes),
        max_size,
        max_size * num_buckets / len(rows),
    )


def test_partition_granularity_and_bucket_count_scale_with_fact_table_size():
    assert Layout.for_size(10**6) == Layout("year", 4)
    assert Layout.for_size(10**14) == Layout("day", 1024)


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_folder(session) == "hdfs:///shared"


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope():
        [path] = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert get_checkpoint_folder(spark).removeprefix("file:") in path
        assert Location(spark, path).exists()
    assert not Location(spark, path).exists()
    assert outer_scope_df.count() == 3
