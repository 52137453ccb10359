"""Backfill song and artist ids on unmatched plays from late-arriving catalogue records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import star
from playmart.model import SONGPLAYS
from playmart.operators.conform import carried
from playmart.operators.joins import skewed_join
from playmart.operators.lookups import join_lookups
from playmart.plans.facts import PLAY_KEY
from playmart.sources.layout import collect_partition_days
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse

_ID_COLUMNS = ("song_id", "artist_id")


def rematch_plays(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Backfill each unmatched play whose source rows in ``events`` all resolve to the same ids.

    Only days with a backfilled play are rewritten, and their other rows are unchanged. Returns the
    current state of each previously unmatched play with its ``outcome``: ``no_copy`` (no source
    event), ``ambiguous`` (source events resolve to different ids), ``no_song`` or ``filled``.
    """
    unmatched = warehouse.read(SONGPLAYS).filter(_is_unmatched())
    matches = materialize(_find_matches(unmatched, events, catalogue))
    updates = matches.filter("outcome = 'filled'")
    days = collect_partition_days(updates.select("play.start_time"), "start_time")
    if days:
        updated_plays = _apply_matches(warehouse.read(SONGPLAYS, days), updates)
        warehouse.rewrite(SONGPLAYS, carried(updated_plays), days)

    outcomes = _apply_matches(unmatched, matches).fillna({"outcome": "no_copy"})
    row_struct = F.struct(*SONGPLAYS.columns).alias("row")
    written = (
        warehouse.read(SONGPLAYS, days)
        .select(row_struct)
        .distinct()
        .selectExpr("*", "row AS now")
    )
    filled = outcomes.filter("outcome = 'filled'").select(row_struct, "outcome")
    filled = join_lookups(filled, (written, ["row"]))
    return outcomes.filter("outcome != 'filled'").unionByName(
        filled.select("now.*", "outcome")
    )


def _find_matches(
    unmatched: DataFrame, events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the ``outcome`` and ``found`` ids for each unmatched ``play`` with a source event."""
    source_events = (
        star.play_rows(events).select(_play_key(), *star.RECORDING_KEY).distinct()
    )
    source_events = materialize(
        skewed_join(source_events, unmatched.select(_play_key()).distinct(), ["play"])
    )
    candidates = skewed_join(
        source_events,
        star.catalogue_recordings(catalogue).distinct(),
        star.RECORDING_KEY,
        "left",
    )
    min_ids = F.min(F.struct(*_ID_COLUMNS))
    max_ids = F.max(F.struct(*_ID_COLUMNS))
    outcome = (
        F.when(min_ids != max_ids, "ambiguous")
        .when(F.every(_is_unmatched()), "no_song")
        .otherwise("filled")
    )
    return candidates.groupBy("play").agg(
        min_ids.alias("found"), outcome.alias("outcome")
    )


def _apply_matches(plays: DataFrame, matches: DataFrame) -> DataFrame:
    should_fill = _is_unmatched() & (F.col("outcome") == "filled")
    ids = {
        name: F.when(should_fill, F.col("found")[name]).otherwise(F.col(name))
        for name in _ID_COLUMNS
    }
    joined = join_lookups(plays.select("*", _play_key()), (matches, ["play"]))
    return joined.withColumns(ids).select(*SONGPLAYS.columns, "outcome")


def _play_key() -> Column:
    """Return a play's join key as a struct, so that null fields compare as equal."""
    return F.struct(*PLAY_KEY).alias("play")


def _is_unmatched() -> Column:
    return F.isnull("song_id") & F.isnull("artist_id")
