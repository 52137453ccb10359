"""Large catalogue joins are exact and avoid shuffling plays of popular songs or common strings."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from playmart import star
from playmart.model import ARTISTS, CATALOGUE, EVENTS, SONGPLAYS
from playmart.operators import popular
from playmart.plans.full_load import build_star
from tests.support import (
    NOISE_BYTES,
    bag,
    create_df,
    measured,
    generate_incompressible_text,
    play,
    settings,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_resumed_build_shuffles_popular_song_plays_only_on_write(spark, warehouse):
    song = {"song": "T", "artist": "A", "length": 1.0}
    events = [
        play("2024-01-01", user, useragent=generate_incompressible_text(user), **song)
        for user in range(1000)
    ]
    record = {"song_id": "S", "title": "T", "artist_name": "A", "duration": 1.0}
    staging = create_df(spark, EVENTS, events + events[:10]), create_df(
        spark, CATALOGUE, [record] * 2
    )
    with settings(spark, NO_BROADCASTS):
        build_star(warehouse, *staging, load_id="first", stop_after=ARTISTS)
        with measured(spark) as metrics:
            build_star(warehouse, *staging, load_id="first")

    stored = warehouse.read(SONGPLAYS).select("user_id", "song_id", "user_agent")
    assert bag(stored) == bag(
        (user, "S", generate_incompressible_text(user)) for user in range(1000)
    )
    assert metrics.shuffled_bytes < 1.5 * 1000 * NOISE_BYTES


def test_rare_song_plays_are_shuffled_without_common_strings(spark):
    count = 30_000
    agents = F.lit([generate_incompressible_text(i) for i in range(100)])
    key = F.col("id").cast("string")
    agent = F.get(agents, F.pmod(F.hash("id"), F.lit(100)))
    ids_df = spark.range(count, numPartitions=4)
    events = ids_df.crossJoin(
        create_df(spark, EVENTS, [play("2024-01-01", artist="A", length=1.0)])
    )
    events = events.withColumns(
        {"userid": F.col("id"), "song": key, "useragent": agent}
    )
    catalogue = ids_df.crossJoin(
        create_df(spark, CATALOGUE, [{"artist_name": "A", "duration": 1.0}])
    )
    catalogue = catalogue.withColumns({"title": key, "song_id": key})

    with settings(spark, NO_BROADCASTS), measured(spark) as metrics:
        fact_df = star.fact_rows(events.drop("id"), catalogue).withColumnRenamed(
            "user_id", "id"
        )
        is_correct = (
            (F.col("song_id") == key)
            & (F.col("user_agent") == agent)
            & F.isnull("location")
        )
        counts = fact_df.agg(
            F.count("*"), F.count_distinct("id"), F.count_if(is_correct)
        ).first()
    assert tuple(counts) == (count, count, count)
    assert metrics.shuffled_bytes < 0.3 * count * NOISE_BYTES


@pytest.mark.parametrize("limit", [1, 10, 1000])
def test_partial_broadcast_join_matches_left_join_at_any_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(popular, "MAX_POPULAR_ROWS", limit)
    monkeypatch.setattr(popular, "MAX_COMMON_TEXTS", limit)
    sizes = [0.0, -0.0, math.nan, 1.5, None]
    texts = [None, "", "é", "é", "x" * 2000, "a"]
    values = [
        (
            (None, "hit", str(n))[n % 3],
            sizes[n % 5],
            [*texts, str(n)][n % 7],
            texts[n % 4],
        )
        for n in range(6000)
    ]
    df = create_df(
        spark, "name string, size double, a string, b string", values + values[:50]
    )
    names = [None, *["hit"] * 12, *map(str, range(0, 6000, 2)), "2"]
    lookup_rows = [
        (name, size, n)
        for n, name in enumerate(names)
        for size in (-0.0, math.nan, None)
    ]
    lookup = create_df(spark, "name string, size double, id int", lookup_rows)

    with settings(spark, NO_BROADCASTS):
        joined = popular.join_with_partial_broadcast(
            df, lookup, ["name", "size"], texts=["a", "b"]
        )
        assert bag(joined) == bag(df.join(lookup, ["name", "size"], "left"))


@pytest.mark.parametrize("hot_key", ["7", "-1", "NULL"])
def test_matched_and_unmatched_hot_keys_do_not_skew_partitions(spark, hot_key):
    ids_df = spark.range(60_000, numPartitions=16)
    df = ids_df.selectExpr(f"if(id % 3 = 0, {hot_key}, id) AS key", "'same' AS text")
    lookup = spark.range(30_000).selectExpr("id div 2 AS key", "id AS value")
    with settings(spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": False}):
        joined = popular.join_with_partial_broadcast(
            df, lookup, ["key"], texts=["text"]
        )
        sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert bag(joined) == bag(df.join(lookup, "key", "left"))
    assert max(sizes) < sum(sizes) / 8
