"""Recommend unheard songs based on user and community preferences.

The model is ``P(song | user) = P(artist | user) * P(song | artist)``. Per-user data is sparse, so
each user's artist distribution is smoothed toward their community's, which is in turn smoothed
toward the global distribution.

The exact top ``k`` does not require scoring every user-song pair. Candidates come from shared
rankings (per artist, per community and global) whose order does not depend on the user. The first
``k`` unheard songs from each of a user's rankings therefore contain that user's top ``k``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.discovery.communities import find_communities
from playmart.operators.joins import shuffled_join, union_all
from playmart.operators.numbering import number_rows_per_group
from playmart.operators.ranking import first_per_group, top_per_group
from playmart.sources.scratch import materialize

# Smoothing pseudo-counts, in songs: the weight of the community prior for a user, and of the
# global prior for a community.
COMMUNITY_WEIGHT = 50.0
GLOBAL_WEIGHT = 200.0

_SONGS_PER_PAGE = 16


@dataclass(frozen=True)
class HitRates:
    """Fractions of evaluated users who later played a recommendation; ``judged`` counts them all."""

    judged: int
    model: float | None
    baseline: float | None


def get_user_song_interactions(songplays: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, song_id)`` pairs with each song's most frequent ``artist_id``."""
    plays = songplays.filter(F.isnotnull("song_id"))
    song_artist_counts = plays.groupBy("song_id", "artist_id").count()
    artist_order = [F.isnull("artist_id").asc(), F.desc("count"), F.asc("artist_id")]
    song_artists = first_per_group(
        song_artist_counts, ["song_id"], artist_order
    ).select("song_id", F.coalesce("artist_id", "song_id").alias("artist_id"))
    interactions = plays.select("user_id", "song_id").distinct()
    return materialize(shuffled_join(interactions, song_artists, ["song_id"]))


def recommend(interactions: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` unheard songs by ``score``, given :func:`get_user_song_interactions`."""
    user_artists = materialize(
        interactions.groupBy("user_id", "artist_id").agg(F.count("*").alias("known"))
    )
    users = _build_user_profiles(user_artists)
    songs = _compute_song_shares(interactions)
    user_artists = shuffled_join(user_artists, users, ["user_id"])
    affinities = _compute_artist_affinities(user_artists, songs)

    artist_key = F.concat(F.lit("artist "), "artist_id")
    community_key = F.concat(F.lit("community "), "community")
    global_key = F.lit("overall")
    community_songs = shuffled_join(songs, affinities, ["artist_id"])
    rankings = [
        songs.select(artist_key, "song_id", "of_artist"),
        community_songs.select(
            community_key, "song_id", F.col("liking") * F.col("of_artist")
        ),
        songs.select(global_key, "song_id", F.col("fame") * F.col("of_artist")),
    ]

    smoothed_total = F.col("songs") + COMMUNITY_WEIGHT
    artist_weight = (
        F.col("known") + COMMUNITY_WEIGHT * F.col("liking")
    ) / smoothed_total
    community_backoff = COMMUNITY_WEIGHT / smoothed_total
    global_backoff = community_backoff * GLOBAL_WEIGHT / F.col("community_evidence")
    user_affinities = shuffled_join(
        user_artists, affinities, ["community", "artist_id"]
    )
    user_weights = [
        user_affinities.select(artist_key, "user_id", artist_weight, "known"),
        users.select(community_key, "user_id", community_backoff, "songs"),
        users.select(global_key, "user_id", global_backoff, "songs"),
    ]
    return _top_k_unheard_songs(
        union_all(df.toDF("chart", "song_id", "share") for df in rankings),
        union_all(
            df.toDF("chart", "user_id", "weight", "known") for df in user_weights
        ),
        interactions,
        k,
    )


def recommend_most_popular(interactions: DataFrame, k: int = 10) -> DataFrame:
    """Return the popularity baseline: each user's top ``k`` unheard songs by listener count."""
    listens = interactions.withColumn("chart", F.lit("overall"))
    popularity = listens.groupBy("chart", "song_id").agg(F.count("*").alias("share"))
    user_counts = listens.groupBy("chart", "user_id").agg(F.count("*").alias("known"))
    return _top_k_unheard_songs(
        popularity, user_counts.withColumn("weight", F.lit(1.0)), interactions, k
    )


def compute_hit_rates(
    interactions: DataFrame, recs: DataFrame, holdout: DataFrame, k: int = 10
) -> HitRates:
    """Compute model and baseline hit rates for users in both ``interactions`` and ``holdout``."""
    holdout_pairs = (
        holdout.filter(F.isnotnull("song_id")).select("user_id", "song_id").distinct()
    )
    recs_by_method = {
        "model": recs,
        "baseline": recommend_most_popular(interactions, k),
    }
    flag_dfs = {
        name: holdout_pairs.join(df.hint("merge"), holdout_pairs.columns, "left_semi")
        for name, df in recs_by_method.items()
    }
    flag_dfs |= {"trained": interactions, "returned": holdout_pairs}
    user_flags = (
        union_all(
            df.select("user_id", F.lit(1).alias(name)) for name, df in flag_dfs.items()
        )
        .groupBy("user_id")
        .agg(*(F.zeroifnull(F.max(name)).alias(name) for name in flag_dfs))
        .filter("trained = 1 AND returned = 1")
    )
    return HitRates(
        *user_flags.agg(F.count("*"), F.avg("model"), F.avg("baseline")).first()
    )


def _build_user_profiles(user_artists: DataFrame) -> DataFrame:
    """Return each user's song count, ``community`` and smoothed community interaction count."""
    memberships, _ = find_communities(user_artists.select("user_id", "artist_id"))
    users = user_artists.groupBy("user_id").agg(F.sum("known").alias("songs"))
    users = materialize(
        users.join(memberships.select("user_id", "community").hint("merge"), "user_id")
    )
    smoothed_total = (F.sum("songs") + GLOBAL_WEIGHT).alias("community_evidence")
    return shuffled_join(
        users, users.groupBy("community").agg(smoothed_total), ["community"]
    )


def _compute_song_shares(interactions: DataFrame) -> DataFrame:
    """Compute ``P(song | artist)`` as ``of_artist`` and ``P(artist)`` as ``fame`` for each song."""
    songs = interactions.groupBy("artist_id", "song_id").agg(
        F.count("*").alias("listeners")
    )
    artists = songs.groupBy("artist_id").agg(F.sum("listeners").alias("listens"))
    shares = shuffled_join(songs, artists, ["artist_id"]).select(
        "artist_id",
        "song_id",
        (F.col("listeners") / F.col("listens")).alias("of_artist"),
        (F.col("listens") / interactions.agg(F.count("*")).scalar()).alias("fame"),
    )
    return materialize(shares)


def _compute_artist_affinities(user_artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each community's smoothed affinity (``liking``) for artists its members played."""
    affinity = (F.col("known") + GLOBAL_WEIGHT * F.col("fame")) / F.col(
        "community_evidence"
    )
    return materialize(
        user_artists.groupBy("community", "community_evidence", "artist_id")
        .agg(F.sum("known").alias("known"))
        .join(songs.select("artist_id", "fame").distinct().hint("merge"), "artist_id")
        .select("community", "artist_id", affinity.alias("liking"))
    )


def _top_k_unheard_songs(
    rankings: DataFrame, user_weights: DataFrame, interactions: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unheard songs by maximum ``weight * share`` across rankings.

    If a user has heard at most ``known`` songs in a ranking, its first ``known + k`` entries
    contain ``k`` unheard songs, so only the pages covering those entries are joined.
    """
    rank_order = [F.desc("share"), F.asc("song_id")]
    ranked = number_rows_per_group(materialize(rankings), ["chart"], rank_order, "rank")
    max_rank = F.col("known") + k
    pages = F.sequence(F.lit(0), F.floor(max_rank / _SONGS_PER_PAGE).cast("int"))
    paged = ranked.withColumn("page", F.floor(F.col("rank") / _SONGS_PER_PAGE))
    candidates = (
        shuffled_join(
            user_weights.withColumn("page", F.explode(pages)), paged, ["chart", "page"]
        )
        .filter(F.col("rank") <= max_rank)
        .select("user_id", "song_id", (F.col("weight") * F.col("share")).alias("score"))
    )
    unheard = (
        union_all([candidates, interactions.select("user_id", "song_id")])
        .groupBy("user_id", "song_id")
        .agg(F.when(F.every(F.isnotnull("score")), F.max("score")).alias("score"))
        .filter(F.isnotnull("score"))
    )
    top_k = top_per_group(
        unheard, ["user_id"], [F.desc("score"), F.asc("song_id")], k, "rec_rank"
    )
    return top_k.select("user_id", "rec_rank", "song_id", "score")
