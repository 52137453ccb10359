"""Tests for physical plan properties that matter on large or skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from playmart import star
from playmart.analytics import sessions
from playmart.analytics.queries import user_listening_history
from playmart.model import EVENTS
from playmart.operators.joins import skewed_join
from playmart.operators.lookups import join_lookups
from playmart.plans.queries import build_star_schema
from playmart.quality import checks
from playmart.quality.queries import staging_fact_reconciliation
from playmart.sources.dataset import Dataset
from tests.support import assert_matches_sql, bag, get_final_plan, settings

# Simulate large tables: disable automatic broadcasts and lower the AQE size thresholds to 4 KB.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


def test_user_dimension_prunes_at_scan_and_before_shuffle(data):
    with settings(data.spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(star.user_rows(data.read(EVENTS)))
    assert "EqualTo(page,NextSong)" in plan
    assert "useragent" not in plan
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_quality_checks_avoid_joins_and_read_only_key_columns(data):
    plan = get_final_plan(checks.report(data.star()))
    assert "Join" not in plan
    assert "user_agent" not in plan


def test_skewed_join_splits_hot_key_between_aggregations_on_join_key(spark):
    ids = spark.range(30_000, numPartitions=8)
    skewed_df = ids.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value")
    key_counts = skewed_df.groupBy("key").count()

    def get_aggregation_plan(joined):
        return get_final_plan(joined.groupBy("key", "count").agg(F.max("value")))

    with settings(spark, LARGE_SCALE_CONFIG):
        assert "skew=true" not in get_aggregation_plan(
            skewed_df.join(key_counts, "key")
        )
        assert "skew=true" in get_aggregation_plan(
            skewed_join(skewed_df, key_counts, ["key"])
        )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(spark, hot_key):
    skewed_df = spark.range(60_000, numPartitions=40).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup = spark.range(30_000).selectExpr("id div 2 AS key", "id AS value")
    with settings(spark, {**LARGE_SCALE_CONFIG, "spark.sql.adaptive.enabled": False}):
        joined = join_lookups(skewed_df, (lookup, ["key"]))
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert bag(joined) == bag(skewed_df.join(lookup, "key", "left"))
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_small_catalogue_is_broadcast_without_salting(data):
    plan = get_final_plan(star.fact_rows(*data.staging()))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize(
    "query", [build_star_schema, staging_fact_reconciliation, user_listening_history]
)
def test_results_are_unchanged_with_auto_broadcast_disabled(spark, awkward_dir, query):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(query(spark, awkward_dir), query.__name__, awkward_dir)


def test_chunk_boundaries_reuse_chunk_shuffle(data):
    plan = get_final_plan(sessions.compute_skip_rates(data.read(EVENTS)))
    assert plan.count("FileScan") == 1
