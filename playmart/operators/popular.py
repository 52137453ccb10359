"""A left join to a large lookup table that keeps hot keys and frequent strings out of the shuffle.

Frequent values are detected by sampling, which affects only the join strategy. Every row is joined
on its actual key values, so neither the sample nor a hash collision can change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.compare import any_of
from playmart.operators.lookups import HOT_KEY_SAMPLE_FRACTION, join_lookups
from playmart.sources.scratch import checkpoint

# At 200 bytes per lookup row, this limits the broadcast to about 200 MB.
MAX_POPULAR_ROWS = 1_000_000

# Together these limit the broadcast string dictionary to about 50 MB.
MAX_COMMON_TEXTS = 50_000
MAX_TEXT_BYTES = 1024


def join_with_partial_broadcast(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], texts: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` on ``keys`` to a lookup table that is too large to broadcast in full.

    Rows with a hot key join a broadcast subset of the lookup, and null keys never match, so neither
    is shuffled. The remaining rows have no hot keys. They are shuffled with frequent values of the
    non-key string columns ``texts`` dictionary-encoded.

    ``rows`` is evaluated several times and must be deterministic.
    """
    key_hash = F.xxhash64(*keys)
    hashed = rows.select(key_hash.alias("_key"), *texts)
    sample = checkpoint(hashed.sample(HOT_KEY_SAMPLE_FRACTION, seed=0))
    hot_keys = checkpoint(
        _find_frequent_values(sample, ["_key"], MAX_POPULAR_ROWS).toDF("_popular")
    )
    is_hot_key = key_hash == F.col("_popular")
    hot_lookup = checkpoint(lookup.join(F.broadcast(hot_keys), is_hot_key, "left_semi"))
    if hot_lookup.count() > MAX_POPULAR_ROWS:
        return join_lookups(rows, (lookup, keys))

    flagged = rows.join(F.broadcast(hot_keys), is_hot_key, "left")
    use_broadcast = F.isnotnull("_popular") | any_of(map(F.isnull, keys))
    hot_joined = (
        flagged.filter(use_broadcast)
        .drop("_popular")
        .join(F.broadcast(hot_lookup), list(keys), "left")
    )

    dictionary = _build_text_dictionary(sample, texts)
    encoded = _dictionary_encode(
        flagged.filter(~use_broadcast).drop("_popular"), texts, dictionary
    )
    return hot_joined.unionByName(
        _dictionary_decode(encoded.join(lookup, list(keys), "left"), texts, dictionary)
    )


def _find_frequent_values(
    sample: DataFrame, columns: Sequence[str], limit: int
) -> DataFrame:
    """Return each ``value`` with a sample frequency of at least ``1 / limit`` (up to ``limit`` rows)."""
    counts = (
        sample.select(F.explode(F.array(*columns)).alias("value"))
        .groupBy("value")
        .count()
    )
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= total / limit).select("value")


def _build_text_dictionary(sample: DataFrame, texts: Sequence[str]) -> DataFrame:
    is_short = F.octet_length("value") <= MAX_TEXT_BYTES
    frequent_values = _find_frequent_values(sample, texts, MAX_COMMON_TEXTS).filter(
        is_short
    )
    # Checkpoint so that encoding and decoding see the same ids.
    return checkpoint(
        frequent_values.withColumn("number", F.monotonically_increasing_id())
    )


def _dictionary_encode(
    rows: DataFrame, texts: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Add a dictionary id column for each of ``texts``, and null out the strings that have an id."""
    for text_col in texts:
        id_col = f"_{text_col}_number"
        rows = rows.join(
            F.broadcast(dictionary.toDF(text_col, id_col)), text_col, "left"
        )
        rows = rows.withColumn(text_col, F.when(F.isnull(id_col), F.col(text_col)))
    return rows


def _dictionary_decode(
    rows: DataFrame, texts: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Restore the strings encoded by :func:`_dictionary_encode`."""
    for text_col in texts:
        id_col = f"_{text_col}_number"
        rows = rows.join(F.broadcast(dictionary.toDF("_text", id_col)), id_col, "left")
        rows = rows.withColumn(text_col, F.coalesce(text_col, "_text")).drop(
            "_text", id_col
        )
    return rows
