"""Compare estimates and rankings that have no reference SQL statement with exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise

import pytest

from playmart.analytics import estimates
from playmart.analytics import queries as analytics
from playmart.discovery import queries as discovery
from playmart.model import SONGPLAYS
from playmart.sources.dataset import Dataset
from tests.support import bag, connect_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_close_counts(estimated_df, exact_rows):
    """Assert that rows match, allowing the distinct count (last column) to differ by 5% or 2."""
    expected = {row[:-1]: row[-1] for row in exact_rows}
    actual = {row[:-1]: row[-1] for row in estimated_df.collect()}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_artist_listeners(spark, folder):
    sql = """
        SELECT artist, count(*), count(DISTINCT userid) FROM events_data
        WHERE page = 'NextSong' AND artist IS NOT NULL AND userid IS NOT NULL GROUP BY ALL
    """
    assert_close_counts(
        analytics.approx_artist_listeners(spark, folder),
        run_reference_query(folder, sql),
    )


def test_listener_rollups(spark, folder):
    sql = """
        SELECT grain, date_trunc(grain, start_time)::DATE, count(*), count(DISTINCT user_id)
        FROM stored_songplays, unnest(['day', 'week', 'month', 'year']) AS grains (grain)
        GROUP BY ALL
    """
    assert_close_counts(
        analytics.approx_listener_rollups(spark, folder),
        run_reference_query(folder, sql),
    )


def test_rollups_use_only_sketches_and_daily_rebuild_is_idempotent(spark, awkward_dir):
    warehouse = Dataset(spark, awkward_dir).warehouse(SONGPLAYS)
    estimates.write_daily_sketches(warehouse)
    baseline = bag(estimates.estimate_listener_rollups(warehouse))
    estimates.write_daily_sketches(warehouse, [date(2024, 10, 21)])
    warehouse.drop(SONGPLAYS)
    assert bag(estimates.estimate_listener_rollups(warehouse)) == baseline


def test_session_quantiles(spark, folder):
    sql = """
        SELECT date_trunc('week', epoch_ms(began))::DATE, list(length ORDER BY length)
        FROM (
            SELECT min(ts) AS began, max(ts) - min(ts) AS length FROM events_data
            WHERE COLUMNS(['userid', 'sessionid', 'ts']) IS NOT NULL GROUP BY userid, sessionid
        ) GROUP BY ALL
    """
    lengths = dict(run_reference_query(folder, sql))
    weeks = analytics.approx_session_quantiles(spark, folder).collect()
    assert {week[:2] for week in weeks} == {
        (day, len(values)) for day, values in lengths.items()
    }
    for week_start, count, *quantiles in weeks:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                n for n, length in enumerate(lengths[week_start], 1) if length == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_hot_keys(spark, folder):
    sql = (
        "SELECT userid::VARCHAR, song, artist FROM events_data WHERE page = 'NextSong'"
    )
    plays = run_reference_query(folder, sql)
    counts = Counter(
        pair for row in plays for pair in zip(("userid", "song", "artist"), row)
    )
    actual = {
        row[:2]: row[2] for row in analytics.approx_hot_keys(spark, folder).collect()
    }
    hot_keys = {
        key
        for key, n in counts.items()
        if key[1] is not None and n >= 0.005 * len(plays)
    }
    assert hot_keys <= actual.keys()
    for key, estimate in actual.items():
        assert abs(estimate - counts[key]) <= 0.0025 * len(plays) <= counts[key]


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 401 = 1 THEN -2 ELSE id END AS value"
    )
    df = spark.range(400_000, numPartitions=16).selectExpr(value_expr)
    [hot_key] = estimates.find_hot_keys(df, ["value"]).collect()
    assert hot_key.key_value == "-1" and abs(hot_key.approx_count - 2000) <= 1000


def test_similar_listeners(spark, folder):
    sql = """
        SELECT userid, list(DISTINCT artist) FROM events_data
        WHERE page = 'NextSong' AND artist IS NOT NULL AND userid IS NOT NULL
        GROUP BY userid HAVING count(DISTINCT artist) >= 5 ORDER BY userid
    """
    artist_sets = [
        (user, set(artists)) for user, artists in run_reference_query(folder, sql)
    ]
    expected = bag(
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(artist_sets, 2)
        if 10 * len(left & right) >= 3 * len(left | right)
    )
    actual = bag(discovery.approx_similar_listeners(spark, folder))
    assert expected and actual == expected


def test_song_flow_rank(spark, folder):
    sql = """
        SELECT list(song_id ORDER BY start_time, song_id)
        FROM (SELECT DISTINCT user_id, session_id, start_time, song_id FROM stored_songplays)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY user_id, session_id
    """
    sessions = [songs for (songs,) in run_reference_query(folder, sql)]
    songs = {song for session in sessions for song in session}
    successors = defaultdict(list)
    for src, dst in (edge for session in sessions for edge in pairwise(session)):
        if src != dst:
            successors[src].append(dst)

    scores = dict.fromkeys(songs, 1 / len(songs))
    for _ in range(20):
        previous_scores = scores
        scores = dict.fromkeys(songs, 0.15 / len(songs))
        for song, score in previous_scores.items():
            targets = successors[song] or songs
            for target in targets:
                scores[target] += 0.85 * score / len(targets)
    assert dict(discovery.song_flow_rank(spark, folder).collect()) == pytest.approx(
        scores, 1e-9
    )
