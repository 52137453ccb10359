"""Generate candidate pairs of rows that share a key, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skewed_join

TILE_ROWS = 512

# Emits each pair twice, the second time with ``a`` and ``b`` swapped.
SYMMETRIC_PAIRS_EXPR = "inline(array((a, b), (b AS a, a AS b)))"


def generate_tiled_pairs(
    df: DataFrame, keys: Sequence[str], value: Column, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``keys`` with each pair of their distinct values ``a`` and ``b``, where ``a < b``.

    Intended as the last step of a search, once blocking has narrowed each key to likely matches.
    If a key still has many values, they are hashed into buckets of about ``tile_rows``. Each pair
    of buckets (a tile) has its own join key, which spreads the work across all available tasks.
    """
    sizes = df.groupBy(*keys).count().filter(F.col("count") > 1)
    bucket_counts = sizes.select(
        *keys, F.ceil(F.col("count") / tile_rows).cast("int").alias("_strips")
    )
    values = skewed_join(df.select(*keys, value.alias("_value")), bucket_counts, keys)
    bucket = F.pmod(F.hash("_value"), "_strips")

    def build_join_side(
        value_col: str, bucket_col: str, other_col: str, other_buckets: Column
    ) -> DataFrame:
        value = F.col("_value").alias(value_col)
        return values.select(
            *keys,
            value,
            bucket.alias(bucket_col),
            F.explode(other_buckets).alias(other_col),
        )

    left = build_join_side(
        "_x", "_row", "_column", F.sequence(bucket, F.col("_strips") - 1)
    )
    right = build_join_side("_y", "_column", "_row", F.sequence(F.lit(0), bucket))
    tiles = left.join(right.hint("merge"), [*keys, "_row", "_column"])
    is_canonical_pair = (F.col("_row") < F.col("_column")) | (F.col("_x") < F.col("_y"))
    ordered_pair = F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b")
    return tiles.filter(is_canonical_pair).select(*keys, *ordered_pair)
