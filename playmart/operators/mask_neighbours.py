"""Nearest-neighbour candidates for items, based on bit masks of their large baskets.

Each item has a ``mask`` and a total count of ``baskets``, masked or not. Items with equal masks
form a *mask group*. The *distance* between two items is the sum of their basket counts divided by
the number of shared bits; it decreases as their Jaccard index increases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.bit_masks import BitMaskOps
from playmart.operators.joins import skewed_join
from playmart.operators.pairs import SYMMETRIC_PAIRS_EXPR, generate_tiled_pairs
from playmart.operators.ranking import top_per_group
from playmart.sources.scratch import materialize


def find_masked_neighbours(items: DataFrame, mask_ops: BitMaskOps, k: int) -> DataFrame:
    """For each item ``a``, return every ``b`` that can be in its top ``k`` by masked baskets alone.

    Among items with the same overlap with ``a``, those in the fewest baskets are the most similar.
    Keeping ``k + 1`` of them is enough, allowing for one being ``a`` itself.
    """
    items = items.filter(mask_ops.count("mask") >= 2)
    candidates = find_close_candidates(items, mask_ops, k)
    candidates = top_per_group(
        candidates, ["mask", "overlap"], _rarity_order(), k + 1, "rank"
    )
    candidates = candidates.selectExpr("mask", "(item, baskets, kin AS mask) AS b")
    pairs = skewed_join(
        items.selectExpr("mask", "(item, baskets, mask) AS a"), candidates, ["mask"]
    )
    return pairs.filter(F.col("a.item") != F.col("b.item")).select("a", "b")


def find_close_candidates(items: DataFrame, mask_ops: BitMaskOps, k: int) -> DataFrame:
    """Pair each ``mask`` with the rarest items of each ``kin`` mask not pruned by distance bounds."""
    rarest = top_per_group(items, ["mask"], _rarity_order(), k + 1, "rank").groupBy(
        "mask"
    )
    top_items = rarest.agg(F.collect_list(F.struct("item", "baskets")).alias("leaders"))
    min_max_aggs = F.min("baskets").alias("fewest"), F.max("baskets").alias("most")
    groups = materialize(
        top_items.join(items.groupBy("mask").agg(*min_max_aggs), "mask")
    )
    groups = materialize(
        groups.join(_distance_bounds(groups, mask_ops, k), "mask", "left")
    )

    pairs = _pair_overlapping_masks(
        groups, _explode_join_bits(groups, mask_ops), ["bit"], mask_ops
    )
    exceeds_at_min = _distance("a.fewest", "b.fewest") > F.col("a.limit_at_fewest")
    exceeds_at_max = _distance("a.most", "b.fewest") > F.col("a.limit_at_most")
    return _explode_candidates(
        pairs.filter(F.isnull("a.limit_at_most") | ~(exceeds_at_min & exceeds_at_max))
    )


def _distance_bounds(groups: DataFrame, mask_ops: BitMaskOps, k: int) -> DataFrame:
    """Bound the distance from each group's rarest and most frequent item to ``k + 1`` neighbours.

    Both bounds use the same neighbours, and distance is linear in an item's basket count. A
    candidate that exceeds both therefore ranks below those neighbours for every item in the group.
    Any choice of neighbours gives valid bounds, so only a small fraction of pairs is searched.
    Groups with too few neighbours get no bounds.
    """
    bits = _explode_join_bits(groups, mask_ops)
    # More buckets mean fewer pairs here but looser bounds; the square root balances the two.
    bucket_counts = bits.groupBy("bit").agg(
        F.ceil(F.sqrt(F.count("*") / (k + 1))).alias("strips")
    )
    bucket = F.pmod(F.xxhash64("bit", "mask"), "strips")
    bucketed = skewed_join(bits, bucket_counts, ["bit"]).withColumn("strip", bucket)
    candidates = _explode_candidates(
        _pair_overlapping_masks(groups, bucketed, ["bit", "strip"], mask_ops)
    )

    candidates = candidates.withColumns(
        {name: _distance(name, "baskets") for name in ("fewest", "most")}
    )
    nearest = top_per_group(
        candidates, ["mask"], [F.asc("fewest"), F.asc("most")], k + 1, "rank"
    )
    bounds = nearest.groupBy("mask").agg(
        F.max("fewest").alias("limit_at_fewest"),
        F.max("most").alias("limit_at_most"),
        F.count("*").alias("witnesses"),
    )
    return bounds.filter(F.col("witnesses") > k).drop("witnesses")


def _explode_join_bits(groups: DataFrame, mask_ops: BitMaskOps) -> DataFrame:
    """Return one row per mask group and set ``bit``, excluding the highest set bit."""
    bits = groups.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(mask_ops.bits - 1)))
    )
    bits = bits.filter("bit_get(mask[int(bit div 64)], bit % 64) = 1")
    return bits.filter(mask_ops.count("mask", lowest="bit") >= 2)


def _pair_overlapping_masks(
    groups: DataFrame, bits: DataFrame, keys: list[str], mask_ops: BitMaskOps
) -> DataFrame:
    """Pair each group ``a`` with itself and each ``b`` matched on ``keys``, adding ``overlap``."""
    group = F.struct(*groups.columns)
    # Keep a pair only at its second-highest shared bit, so the largest basket is never a join key.
    matched = generate_tiled_pairs(bits, keys, group).filter(
        mask_ops.count("a.mask", "b.mask", lowest="bit") == 2
    )
    pairs = matched.selectExpr(SYMMETRIC_PAIRS_EXPR).union(groups.select(group, group))
    return pairs.withColumn("overlap", mask_ops.count("a.mask", "b.mask"))


def _explode_candidates(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "a.mask", "a.fewest", "a.most", "overlap", "b.mask AS kin", "inline(b.leaders)"
    )


def _distance(count_col: str, other_count_col: str) -> Column:
    return (F.col(count_col) + F.col(other_count_col)) / F.col("overlap")


def _rarity_order() -> list[Column]:
    return [F.asc("baskets"), F.asc("item")]
