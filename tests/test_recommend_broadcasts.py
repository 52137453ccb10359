"""Tests that the recommender does not broadcast users, songs or their interactions."""

from __future__ import annotations

from playmart.learning import recommend
from playmart.model import SONGPLAYS
from playmart.sources.scratch import materialize
from tests.support import bag, create_df, measured


def test_training_and_evaluation_do_not_broadcast(spark):
    def make_play(user, song):
        return {
            "user_id": user,
            "song_id": f"{user % 2}-{song % 3}",
            "artist_id": str(user % 2),
        }

    train_rows = [
        make_play(user, user + offset) for user in range(12) for offset in (1, 2)
    ]
    test_df = create_df(spark, SONGPLAYS, [make_play(user, user) for user in range(12)])
    with measured(spark) as metrics:
        interactions = recommend.get_user_song_interactions(
            create_df(spark, SONGPLAYS, train_rows)
        )
        recommendations = materialize(recommend.recommend(interactions, k=1))
        hit_rates = recommend.compute_hit_rates(
            interactions, recommendations, test_df, k=1
        )
    assert bag(recommendations.select("user_id", "song_id")) == bag(
        test_df.select("user_id", "song_id")
    )
    assert (hit_rates.judged, hit_rates.model) == (12, 1.0)
    assert metrics.broadcasts == 0
