"""Models must recover synthetic structure and beat baselines on holdout data without leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playmart.discovery.communities import find_artist_communities, find_communities
from playmart.functions.times import to_epoch_millis
from playmart.learning import (
    embeddings,
    forecast,
    propensity,
    queries,
    recommend,
    segments,
)
from playmart.model import EVENTS, SONGPLAYS
from playmart.sources.dataset import Dataset
from tests.support import bag, connect_duckdb, create_df, play

START = datetime(2023, 12, 1)
CUTOFF = datetime(2024, 12, 23)


@pytest.fixture(scope="module")
def genre_plays(spark):
    """Generate plays where each user picks their preferred genre 90% of the time.

    There are four genres, identified by the first letter of the artist and song IDs.
    """
    rng = random.Random(5)
    rows = []
    for user in range(200):
        for play_index in range(24):
            genre = "abcd"[user % 4] if rng.random() < 0.9 else rng.choice("abcd")
            artist = f"{genre}{min(rng.randrange(12), rng.randrange(12))}"
            time = START + timedelta(days=play_index // 6 * 11, minutes=25 * play_index)
            song = f"{artist}-{rng.randrange(6)}"
            rows.append((len(rows), time, user, "free", song, artist, play_index // 6))
    edge_cases = [
        (0, START, 900, None, "lone-0", "lone", 1),
        (0, START, 901),
        rows[0],
        rows[0],
    ]
    return create_df(spark, SONGPLAYS, rows + edge_cases)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_communities_recover_genres(genre_plays):
    members = defaultdict(list)
    for row in find_artist_communities(genre_plays).collect():
        members[row.community_id].append(row)
    assert sum(map(len, members.values())) == 49
    assert [row[:3] for row in members["lone"]] == [("lone", "lone", 1)]
    assert len(members) == 5
    for name, rows in members.items():
        assert {(row.artist_id[0], row.community_size) for row in rows} == {
            (name[0], len(rows))
        }


def test_each_disjoint_audience_forms_one_community(spark):
    audience_sizes = {group: 60 if group < 2 else 4 for group in range(25)}
    rows = [
        (0, START, 100 * group + user, None, None, f"{group}-{artist}")
        for group, listener_count in audience_sizes.items()
        for user in range(listener_count)
        for artist in range(10)
    ]
    communities = find_artist_communities(create_df(spark, SONGPLAYS, rows))
    assert bag(communities.select("artist_id", "community_id")) == bag(
        (f"{group}-{artist}", f"{group}-0")
        for group in audience_sizes
        for artist in range(10)
    )


def test_nearest_song_embedding_has_same_genre(genre_plays):
    embeddings_df = embeddings.train_song_embeddings(genre_plays, size=6)
    songs, vectors = zip(*embeddings_df.collect())
    assert set(songs) == {row.song_id for row in genre_plays.collect()} - {None}
    similarity = np.array(vectors) @ np.array(vectors).T
    assert np.diag(similarity) == pytest.approx(1, abs=1e-5)
    np.fill_diagonal(similarity, -1)
    same_genre = [
        song[0] == songs[i][0] for song, i in zip(songs, similarity.argmax(axis=1))
    ]
    assert np.mean(same_genre) > 0.85

    top_similarities = np.sort(similarity[songs.index("a0-0")])[::-1][:5]
    playlist = embeddings.build_playlist(embeddings_df, "a0-0", 5).collect()
    assert [row.similarity for row in playlist] == pytest.approx(top_similarities)


def test_recommendations_match_brute_force_top_scores(genre_plays):
    interactions = recommend.get_user_song_interactions(genre_plays)
    assignments, _ = find_communities(
        interactions.select("user_id", "artist_id").distinct()
    )
    community_by_user = dict(assignments.select("user_id", "community").collect())
    rows = interactions.toPandas()
    user_songs = pd.crosstab(rows.user_id, rows.song_id)
    user_artists = pd.crosstab(rows.user_id, rows.artist_id)

    def smooth(counts, prior, weight):
        return (counts + weight * prior).div(counts.sum(axis=1) + weight, axis=0)

    groups = user_artists.groupby(community_by_user)
    priors = smooth(
        groups.transform("sum"), user_artists.sum() / len(rows), recommend.GLOBAL_WEIGHT
    )
    per_listen = (
        smooth(user_artists, priors, recommend.COMMUNITY_WEIGHT) / user_artists.sum()
    )
    artists = rows.groupby("song_id").artist_id.first()
    scores = (
        per_listen[artists].to_numpy()
        * user_songs.sum().to_numpy()
        * (1 - user_songs.to_numpy())
    )

    actual_scores = [
        row.score for row in sorted(recommend.recommend(interactions).collect())
    ]
    assert actual_scores == pytest.approx(np.sort(scores)[:, :-11:-1].ravel())


def test_recommendations_beat_popularity_baseline_when_preferences_differ(genre_plays):
    is_train = F.year("start_time") < 2024
    train_df = recommend.get_user_song_interactions(genre_plays.where(is_train))
    hit_rates = recommend.compute_hit_rates(
        train_df, recommend.recommend(train_df), genre_plays.where(~is_train)
    )
    assert hit_rates.judged == 200
    assert hit_rates.model > 1.5 * hit_rates.baseline > 0


def test_recommends_ten_unheard_songs_per_user_and_beats_popularity_on_holdout(
    spark, large_dir
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in (
        Dataset(spark, large_dir).read(SONGPLAYS).dropna(subset="song_id").collect()
    ):
        (train if row.start_time.year < 2024 else holdout)[row.user_id].add(row.song_id)
    listener_counts = Counter(song for songs in train.values() for song in songs)
    top_songs = sorted(listener_counts, key=lambda song: (-listener_counts[song], song))

    recommendations = defaultdict(list)
    for row in sorted(queries.recommend_songs(spark, large_dir).collect()):
        recommendations[row.user_id].append(row)
    assert recommendations.keys() == train.keys()
    hits = baseline_hits = 0
    for user, rows in recommendations.items():
        _, ranks, songs, scores = map(list, zip(*rows))
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len((set(songs) & listener_counts.keys()) - train[user]) == 10
        hits += not holdout[user].isdisjoint(songs)
        baseline_hits += not holdout[user].isdisjoint(
            [s for s in top_songs if s not in train[user]][:10]
        )
    assert hits > baseline_hits


def test_recommendations_are_limited_to_available_unheard_songs(spark):
    history = {1: "abc", 2: "a", 3: "d"}
    rows = [
        (0, START, user, None, song)
        for user, songs in history.items()
        for song in songs
    ]
    recommendations = recommend.recommend(
        recommend.get_user_song_interactions(create_df(spark, SONGPLAYS, rows))
    )
    assert bag(recommendations.select("user_id", "song_id")) == bag(
        (user, song)
        for user, songs in history.items()
        for song in set("abcd") - set(songs)
    )


@pytest.mark.parametrize(
    ("outcome", "applies", "happened", "least_quality"),
    [
        (propensity.CHURN, "last_play >= -28", "later_plays = 0", 0.65),
        (propensity.UPGRADE, "last_free = last_play", "later_upgrades > 0", 0.62),
    ],
    ids=["churn", "upgrade"],
)
def test_propensity_scores_meet_minimum_auc_without_leakage(
    spark, large_dir, outcome, applies, happened, least_quality
):
    events = Dataset(spark, large_dir).read(EVENTS)
    backtest_df = propensity.backtest(events, outcome, CUTOFF)
    sql = f"""
        SELECT userid, {happened}
        FROM (
            SELECT
                userid,
                max(day) FILTER (page = 'NextSong' AND day < 0) AS last_play,
                max(day) FILTER (page = 'NextSong' AND day < 0 AND level = 'free') AS last_free,
                count(*) FILTER (page = 'NextSong' AND day >= 0 AND day < 28) AS later_plays,
                count(*) FILTER (page = 'UpgradeDone' AND day >= 0 AND day < 28) AS later_upgrades
            FROM (SELECT *, (ts - {to_epoch_millis(CUTOFF)}) / 86400000 AS day FROM events_data)
            WHERE userid IS NOT NULL GROUP BY userid
        ) WHERE {applies}
    """
    with connect_duckdb(large_dir) as connection:
        assert bag(backtest_df.drop("score")) == bag(connection.sql(sql).fetchall())

    _, scores, labels = map(np.array, zip(*backtest_df.collect()))
    auc = (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2
    assert propensity.compute_roc_auc(backtest_df) == pytest.approx(auc)
    assert auc >= least_quality and 0 <= scores.min() <= scores.max() <= 1

    history = events.where(F.col("ts") < to_epoch_millis(CUTOFF)).repartition(5)
    assert bag(propensity.score_users(history, outcome, CUTOFF)) == bag(
        backtest_df.drop("happened")
    )


def test_users_get_equal_scores_without_training_history(spark):
    events = create_df(
        spark, EVENTS, [play("2024-12-22", 1), play("2024-12-20", 2), play(None, 3)]
    )
    backtest_df = propensity.backtest(events, propensity.CHURN, CUTOFF)
    assert bag(backtest_df) == bag([(1, 0.5, True), (2, 0.5, True)])
    assert propensity.compute_roc_auc(backtest_df) is None


def test_segments_are_compact_converged_clusters_of_exact_daypart_shares(
    spark, sample_dir
):
    dayparts_by_user = defaultdict(list)
    for row in Dataset(spark, sample_dir).read(SONGPLAYS).collect():
        dayparts_by_user[row.user_id].append(row.start_time.hour // 6)
    members = queries.listener_segments(spark, sample_dir)
    assert bag(members.drop("segment")) == bag(
        (user, *(dayparts.count(daypart) / len(dayparts) for daypart in range(4)))
        for user, dayparts in dayparts_by_user.items()
        if len(dayparts) >= 10
    )

    rows = np.array(members.drop("user_id").collect())
    points = rows[:, :4]
    labels = rows[:, 4].astype(int)
    centroids = np.array(sorted(segments.compute_segment_centroids(members).collect()))[
        :, 2:
    ]
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_segmentation_handles_fewer_listeners_than_segments(spark):
    plays = create_df(spark, SONGPLAYS, [(0, START, 1)] * 10 + [(0, START, 2)] * 9)
    assert bag(segments.segment_listeners(plays)) == bag([(1, 1.0, 0.0, 0.0, 0.0, 0)])


def test_forecast_is_exact_for_stable_weekly_seasonality(spark):
    cutoff = datetime(2025, 1, 13)
    hours = [cutoff + timedelta(hours=hour) for hour in range(-3 * 168, 168)]
    events = [
        play(str(hour))
        for hour in hours
        for _ in range(hour.hour % 3 * (1 + hour.weekday() // 5))
    ]
    week = forecast.forecast_week(
        create_df(spark, EVENTS, [*events, play(None)]), cutoff
    ).collect()
    assert sorted(row.hour_start for row in week) == hours[-168:]
    for row in week:
        assert row.forecast_plays == pytest.approx(row.actual_plays)
        assert row.last_week_plays == row.actual_plays


def test_forecast_beats_last_week_baseline_without_leakage(spark, large_dir):
    forecast_df = queries.forecast_hourly_plays(spark, large_dir)
    errors = forecast.compute_forecast_errors(forecast_df)
    assert errors.forecast < errors.last_week

    cutoff = datetime(2025, 1, 13)
    history = (
        Dataset(spark, large_dir)
        .read(EVENTS)
        .where(F.col("ts") < to_epoch_millis(cutoff))
    )
    history_only_df = forecast.forecast_week(history, cutoff)
    assert bag(history_only_df.drop("actual_plays")) == bag(
        forecast_df.drop("actual_plays")
    )
