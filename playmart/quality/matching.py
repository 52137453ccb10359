"""Diagnostics for the exact match of plays to songs on title, artist and duration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import star
from playmart.functions.compare import all_of, any_of, fingerprint, is_finite
from playmart.functions.text import normalise_text
from playmart.functions.times import millis_to_date
from playmart.model import SONGPLAYS
from playmart.operators.conform import fits
from playmart.operators.fuzzy import edit_distance_join
from playmart.operators.joins import skewed_join
from playmart.operators.lookups import join_lookups
from playmart.operators.ranking import first_per_group
from playmart.operators.sequences import as_of_join
from playmart.sources.scratch import materialize
from playmart.star import RECORDING_KEY


def count_plays_by_recording(events: DataFrame) -> DataFrame:
    """Aggregate plays to one count per recording, so that popular songs don't skew joins."""
    return (
        star.plays(events).groupBy(*RECORDING_KEY).agg(F.count("*").alias("play_count"))
    )


def find_unmatched_recordings(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return :func:`count_plays_by_recording` for recordings with no exact catalogue match."""
    catalogue_keys = (
        star.catalogue_recordings(catalogue).select(*RECORDING_KEY).distinct()
    )
    return count_plays_by_recording(events).join(
        catalogue_keys, RECORDING_KEY, "left_anti"
    )


def classify_unmatched_recordings(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Label each unmatched recording with a ``reason`` based on its closest partial match."""
    normalised_cols = {
        "loose_song": normalise_text("song"),
        "loose_artist": normalise_text("artist"),
    }
    recordings = star.catalogue_recordings(catalogue).withColumns(normalised_cols)
    # Reasons in order of precedence, each with the join keys that a catalogue row must match.
    keys_by_reason = {
        "length_differs": ["song", "artist"],
        "spelling_differs": ["loose_song", "loose_artist"],
        "unknown_title": ["loose_artist"],
    }
    unmatched = find_unmatched_recordings(events, catalogue).withColumns(
        normalised_cols
    )
    for reason, join_keys in keys_by_reason.items():
        reason_lookup = (
            recordings.select(*join_keys).distinct().withColumn(reason, F.lit(reason))
        )
        unmatched = skewed_join(unmatched, reason_lookup, join_keys, "left")
    missing_field_reason = F.when(any_of(map(F.isnull, RECORDING_KEY)), "missing_field")
    reason = F.coalesce(missing_field_reason, *keys_by_reason, F.lit("unknown_artist"))
    return unmatched.select(*RECORDING_KEY, reason.alias("reason"), "play_count")


def suggest_matches(
    events: DataFrame,
    catalogue: DataFrame,
    max_edits: int = 2,
    max_seconds: float = 2.0,
) -> DataFrame:
    """Return the best fuzzy match for each unmatched recording, for manual review.

    A candidate has the same artist (ignoring case and surrounding spaces), a duration within
    ``max_seconds`` and a title within ``max_edits``. Candidates are ranked by edit distance, then
    duration difference, then song id, all ascending.

    Distinct titles are matched first. For each matched title, only the nearest duration on either
    side of the played length is considered, regardless of how many durations the title has.
    """
    unmatched = materialize(
        find_unmatched_recordings(events, catalogue)
        .filter(F.isnotnull("song") & is_finite(F.col("length")))
        .withColumns(
            {"name": normalise_text("artist"), "typed": normalise_text("song")}
        )
    )
    name = normalise_text("artist_name").alias("name")
    title = normalise_text("title").alias("title")
    songs = materialize(
        catalogue.filter(is_finite(F.col("duration")))
        .groupBy(name, title, "duration")
        .agg(F.min("song_id").alias("song_id"))
        .dropna()
    )
    played_titles = unmatched.select("name", "typed")
    song_titles = songs.select("name", "title")
    title_matches = edit_distance_join(
        played_titles.distinct(),
        song_titles.distinct(),
        ["name"],
        "typed",
        "title",
        max_edits,
    )
    candidates = skewed_join(unmatched, title_matches.distinct(), ["name", "typed"])

    def explode_search_directions(df: DataFrame, duration_col: str) -> DataFrame:
        exploded = df.withColumn("side", F.explode(F.lit([1, -1])))
        return exploded.withColumn("at", F.col("side") * F.col(duration_col))

    join_inputs = explode_search_directions(
        candidates, "length"
    ), explode_search_directions(songs, "duration")
    nearest = as_of_join(*join_inputs, ["name", "title", "side"], "at", max_seconds)
    nearest = nearest.filter(F.isnotnull("match")).select(
        "*", "match.song_id", "match.duration"
    )
    rank_order = [
        F.asc("edits"),
        F.abs(F.col("duration") - F.col("length")),
        F.asc("song_id"),
    ]
    best_matches = first_per_group(nearest, RECORDING_KEY, rank_order)
    return best_matches.select(*RECORDING_KEY, "song_id", "edits", "play_count")


def find_ambiguous_recordings(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find recordings with multiple id pairs, which fan one play out into several fact rows."""
    ambiguous = (
        star.catalogue_recordings(catalogue)
        .filter(all_of(map(F.isnotnull, RECORDING_KEY)))
        .distinct()
        .groupBy(*RECORDING_KEY)
        .agg(
            F.count("*").alias("id_pairs"),
            F.sort_array(F.collect_set("song_id")).alias("song_ids"),
        )
        .filter(F.col("id_pairs") > 1)
    )
    return (
        ambiguous.join(count_plays_by_recording(events), RECORDING_KEY, "left")
        .fillna({"play_count": 0})
        .withColumnsRenamed(
            {"song": "title", "artist": "artist_name", "length": "duration"}
        )
    )


def find_inconsistent_plays(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Find inconsistent song and artist id pairs in stored plays, which key checks cannot detect.

    Matching sets both ids or neither, so ``problem`` is ``no_artist`` or ``no_song`` if only one is
    null, or ``other_artist`` if the song dimension lists the song only under other artists.
    """
    id_cols = ["song_id", "artist_id"]
    valid_pairs = songs.select(*id_cols).dropna().distinct()
    pairs = songplays.groupBy(*id_cols).agg(F.count("*").alias("play_count"))
    credited_songs = valid_pairs.select(
        "song_id", F.lit(True).alias("is_credited")
    ).distinct()
    problem = (
        F.when(F.isnull("song_id"), F.when(F.isnotnull("artist_id"), "no_song"))
        .when(F.isnull("artist_id"), "no_artist")
        .when(F.col("is_credited"), "other_artist")
    )
    unmatched = skewed_join(
        pairs.join(valid_pairs, id_cols, "left_anti"),
        credited_songs,
        ["song_id"],
        "left",
    )
    return unmatched.select(*id_cols, problem.alias("problem"), "play_count").dropna(
        subset="problem"
    )


def reconcile_fact(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Reconcile daily fact row counts as ``staged - rejected + fanned_out - collapsed``.

    ``fanned_out`` counts a play's matches beyond the first, and ``collapsed`` counts those dropped
    as duplicate fact rows. Duplicate catalogue records are counted rather than joined.
    """
    plays = star.play_rows(events, millis_to_date(F.col("ts")).alias("play_date"))
    play_key = ["play_date", "start_time", "user_id", "session_id"]
    details_hash = fingerprint("level", "location", "user_agent")
    plays = plays.select(
        *play_key,
        details_hash,
        fits(plays, SONGPLAYS).alias("is_valid"),
        *RECORDING_KEY,
    )

    # A play joins to every id pair of its recording, but is counted only on the first pair.
    id_pair = F.struct("song_id", "artist_id")
    pairs = (
        star.catalogue_recordings(catalogue)
        .groupBy(*RECORDING_KEY, "song_id", "artist_id")
        .count()
    )
    totals = pairs.groupBy(*RECORDING_KEY).agg(
        F.min(id_pair).alias("first"), F.sum("count").alias("copies")
    )
    matches = skewed_join(pairs, totals, RECORDING_KEY).withColumn(
        "is_first", id_pair == F.col("first")
    )

    is_counted = F.coalesce("is_first", F.lit(True))
    is_valid = F.col("is_valid")
    metrics = {
        "staged": F.count_if(is_counted),
        "rejected": F.count_if(is_counted & ~is_valid),
        "unmatched": F.count_if(is_valid & F.isnull("copies")),
        "fanned_out": F.zeroifnull(
            F.sum(F.when(is_counted & is_valid, F.col("copies") - 1))
        ),
    }
    per_fact_row = (
        join_lookups(plays, (matches, RECORDING_KEY))
        .groupBy(*play_key, "fingerprint", "is_valid", "song_id", "artist_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return per_fact_row.groupBy("play_date").agg(
        *(F.sum(name).alias(name) for name in metrics),
        F.expr("sum(staged - rejected + fanned_out) - count_if(is_valid) AS collapsed"),
        F.count_if(is_valid).alias("fact_rows"),
    )
