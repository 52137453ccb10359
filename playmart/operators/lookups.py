"""Left joins of individual events or plays to lookup tables with few rows per key.

Small lookups are broadcast; otherwise hot keys are salted. Spark's built-in skew join handling is
not enough here: it measures partitions in compressed bytes, so a partition with many duplicates of
one event looks small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.sources.scratch import checkpoint

# Fraction of rows sampled to detect hot keys. The join itself processes every row.
HOT_KEY_SAMPLE_FRACTION = 0.01

# Broadcasting this many key hashes takes about 200 MB.
MAX_BROADCAST_KEYS = 5_000_000


def join_lookups(df: DataFrame, *lookups: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Left-join ``df`` to each lookup. Join keys must have the same name and type on both sides."""
    broadcastable = [is_broadcastable(lookup) for lookup, _ in lookups]
    keys_to_salt = [
        keys for (_, keys), is_small in zip(lookups, broadcastable) if not is_small
    ]
    hot_keys = _find_hot_keys(df, keys_to_salt) if keys_to_salt else None
    for (lookup, keys), is_small in zip(lookups, broadcastable):
        if is_small:
            df = df.join(lookup, list(keys), "left")
        else:
            df = _salted_join(df, lookup, keys, hot_keys)
    return df


def build_key_filter(
    incoming: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter that drops existing rows whose ``keys`` are not in ``incoming``.

    This is only an optimisation, so callers must not rely on it for correctness. It keeps all or
    none of a key's rows, and is a no-op if there are too many incoming keys to broadcast.
    """
    key_hashes = checkpoint(incoming.select(F.xxhash64(*keys).alias("_key")).distinct())
    if key_hashes.count() > MAX_BROADCAST_KEYS:
        return lambda df: df
    condition = F.xxhash64(*keys) == F.col("_key")
    return lambda df: df.join(F.broadcast(key_hashes), condition, "left_semi")


def is_broadcastable(lookup: DataFrame) -> bool:
    """Check whether the lookup's estimated size is within the session's broadcast threshold."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the join key, including its column names to distinguish keys of different lookups."""
    return F.xxhash64(F.lit(",".join(keys)), *keys)


def _find_hot_keys(df: DataFrame, key_lists: Sequence[Sequence[str]]) -> DataFrame:
    """Return the hash and salt count of each key that exceeds a quarter of a shuffle partition.

    A single pass covers all lookups. Each lookup has at most four hot keys per partition, so the
    result is safe to broadcast.
    """
    total_salts = (
        4
        * len(key_lists)
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    hashes = df.select(F.array(*map(_key_hash, key_lists)).alias("_keys"))
    sampled = hashes.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).select(
        F.explode("_keys").alias("_key")
    )
    counts = sampled.groupBy("_key").count()
    num_salts = F.ceil(
        total_salts * F.col("count") / counts.agg(F.sum("count")).scalar()
    )
    # Checkpoint so that both sides of the join see the same salt counts, even after retries.
    return checkpoint(
        counts.select("_key", num_salts.alias("_salts")).filter("_salts > 1")
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Left-join with hot keys salted, replicating their lookup rows once per salt."""
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt_counts(side: DataFrame) -> DataFrame:
        return side.withColumn("_key", _key_hash(keys)).join(
            F.broadcast(hot_keys), "_key", "left"
        )

    # Unlike a random salt, this is stable across task retries. It also spreads duplicate rows.
    row_hash = F.hash(*df.columns, F.spark_partition_id())
    salted = add_salt_counts(df).select(
        *df.columns, F.pmod(row_hash, num_salts).alias("_salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    replicated = add_salt_counts(lookup).select(*lookup.columns, all_salts)
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")
