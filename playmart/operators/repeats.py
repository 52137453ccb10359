"""Flag possible duplicate rows, shuffling only their key hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.compare import fingerprint
from playmart.operators.lookups import MAX_BROADCAST_KEYS
from playmart.sources.scratch import checkpoint, materialize


def flag_possible_duplicates(
    rows: DataFrame, keys: Sequence[str], name: str, *, set_aside: bool = False
) -> DataFrame:
    """Add the boolean column ``name``, which is false only if no other row has the same ``keys``.

    Flagged rows must still be compared by value, so a hash collision adds work without changing the
    result. If there are too many duplicate hashes to broadcast, every row is flagged. ``rows`` is
    evaluated several times and must be deterministic.

    Use ``set_aside`` when reading the flagged rows more than once. It materializes them in a
    scratch table, so a filter on ``name`` finds them without rescanning ``rows``.
    """
    hashed = rows.withColumn("_hash", fingerprint(*keys))
    duplicate_hashes = checkpoint(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    if duplicate_hashes.count() > MAX_BROADCAST_KEYS:
        return rows.withColumn(name, F.lit(True))
    unique = hashed.join(F.broadcast(duplicate_hashes), "_hash", "left_anti").drop(
        "_hash"
    )
    flagged = hashed.join(F.broadcast(duplicate_hashes), "_hash", "left_semi").drop(
        "_hash"
    )
    if set_aside:
        flagged = materialize(flagged)
    return unique.withColumn(name, F.lit(False)).unionByName(
        flagged.withColumn(name, F.lit(True))
    )
