"""Exact item co-occurrence in baskets, even when some baskets contain most of the items.

Input is one row per distinct ``basket`` and ``item``. Pair generation is quadratic in basket size,
so the largest baskets are handled separately: each becomes one bit in a per-item bitmask, and their
co-occurrences are counted from the masks. Items with identical masks are then compared as a group,
and each pair of masks produces one row, regardless of how many baskets they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.bit_masks import BitMaskOps
from playmart.operators.joins import skewed_join, union_all
from playmart.operators.mask_neighbours import find_masked_neighbours
from playmart.operators.numbering import number_rows
from playmart.operators.pairs import SYMMETRIC_PAIRS_EXPR, generate_tiled_pairs
from playmart.operators.ranking import top_per_group
from playmart.sources.scratch import checkpoint, materialize

# Pair generation is cheap for baskets up to this size.
SMALL_BASKET_ITEMS = 256


def find_frequent_itemsets(
    df: DataFrame,
    min_support: int,
    max_size: int,
    small_basket: int = SMALL_BASKET_ITEMS,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` sorted ``items`` in at least ``min_support`` ``baskets``.

    Candidates are generated within a basket from two frequent itemsets that differ in their last
    item (Zaki, "Scalable Algorithms for Association Mining", 2000), and pruned unless all their
    other subsets are frequent too. Duplicate baskets are processed once.
    """
    tagged, _, mask_ops = _assign_basket_bits(
        _filter_frequent_items(df, min_support), small_basket
    )
    # An itemset may occur only in masked baskets. It is then found in the basket for which
    # ``min_support - 1`` larger baskets contain it, so at least as many contain each subset.
    is_unmasked = F.isnull("bit")
    rank = mask_ops.count("mask", lowest="bit")
    # Each row is a frequent itemset in a basket: its prefix (``stem``), last ``item`` and ``mask``.
    itemsets = _collapse_duplicate_baskets(tagged).filter(
        is_unmasked | (rank >= min_support)
    )
    itemsets = itemsets.withColumn("stem", F.slice(F.array("item"), 1, 0))

    levels = []
    for size in range(2, max_size + 1):
        payload = F.struct("item", "mask", "bit", "weight")
        candidates = generate_tiled_pairs(
            materialize(itemsets), ["basket", "stem"], payload
        ).select(
            "basket",
            "a.bit",
            "a.weight",
            F.array_append("stem", F.col("a.item")).alias("stem"),
            "b.item",
            mask_ops.common("a.mask", "b.mask").alias("mask"),
        )
        is_needed = rank >= min_support if size < max_size else rank == min_support
        candidates = candidates.filter(is_unmasked | is_needed)
        for omitted_index in range(size - 2):
            subset = F.array_remove("stem", F.col("stem")[omitted_index])
            prev_level = levels[-1].selectExpr("item", "stem AS subset")
            candidates = candidates.withColumn("subset", subset)
            candidates = skewed_join(
                candidates, prev_level, prev_level.columns, "left_semi"
            )

        unmasked_count = F.zeroifnull(F.sum(F.when(is_unmasked, F.col("weight"))))
        support = candidates.groupBy("stem", "item", "mask").agg(
            unmasked_count.alias("listed")
        )
        support = support.withColumn(
            "baskets", F.col("listed") + mask_ops.count("mask")
        )
        frequent = support.filter(F.col("baskets") >= min_support).select(
            "stem", "item", "baskets"
        )
        levels.append(materialize(frequent) if size < max_size else frequent)
        itemsets = skewed_join(
            candidates.drop("subset"), levels[-1], ["item", "stem"], "left_semi"
        )
    items = F.array_append("stem", F.col("item"))
    return union_all(levels).select(items.alias("items"), "baskets")


def find_nearest_items(
    df: DataFrame, k: int, small_basket: int = SMALL_BASKET_ITEMS
) -> DataFrame:
    """Find each ``item``'s ``k`` nearest neighbours (``other``), with their ``rank``.

    ``similarity`` is the Jaccard index of their baskets, and ties go to the smaller item. Only
    pairs with at least two ``shared`` baskets are considered.
    """
    tagged, items, mask_ops = _assign_basket_bits(
        _filter_frequent_items(df, 2), small_basket
    )
    unmasked = tagged.filter(F.isnull("bit"))
    masked_count = mask_ops.count("a.mask", "b.mask")
    pairs = generate_tiled_pairs(
        unmasked, ["basket"], F.struct("item", "baskets", "mask")
    )
    pair_counts = (
        pairs.groupBy("a", "b").count().filter(F.col("count") + masked_count >= 2)
    )
    directed_pairs = pair_counts.selectExpr(SYMMETRIC_PAIRS_EXPR, "count")
    if mask_ops.bits:
        directed_pairs = union_all(
            [directed_pairs, find_masked_neighbours(items, mask_ops, k)]
        )
    union_size = F.col("a.baskets") + F.col("b.baskets") - F.col("shared")
    scored = (
        directed_pairs.groupBy("a", "b")
        .agg((F.zeroifnull(F.max("count")) + masked_count).alias("shared"))
        .select(
            "a.item",
            F.col("b.item").alias("other"),
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
    )
    return top_per_group(
        scored, ["item"], [F.desc("similarity"), F.asc("other")], k, "rank"
    )


def _filter_frequent_items(df: DataFrame, min_support: int) -> DataFrame:
    """Keep rows whose item occurs in at least ``min_support`` ``baskets``."""
    counts = df.groupBy("item").agg(F.count("*").alias("baskets"))
    frequent_items = counts.filter(F.col("baskets") >= min_support)
    return materialize(skewed_join(df, frequent_items, ["item"]))


def _collapse_duplicate_baskets(df: DataFrame) -> DataFrame:
    """Deduplicate unmasked baskets, recording the number of copies as ``weight``."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"hash_{seed}")
        for seed in (0, 1)
    ]
    by_hash = (
        df.groupBy("basket", "bit").agg(*hashes).groupBy("bit", "hash_0", "hash_1")
    )
    unique_baskets = by_hash.agg(
        F.min("basket").alias("basket"), F.count("*").alias("weight")
    )
    return skewed_join(df, unique_baskets.select("basket", "weight"), ["basket"])


def _assign_basket_bits(
    df: DataFrame, small_basket: int
) -> tuple[DataFrame, DataFrame, BitMaskOps]:
    """Assign each large basket a ``bit``, with higher bits for larger baskets.

    The mask grows while every masked basket has more items than the mask has bits; beyond that,
    an extra bit costs more than generating the basket's pairs. Returns all rows with their basket's
    bit, if any, and one row per item of a masked basket; both include the item's ``mask``.
    """
    large_baskets = checkpoint(
        df.groupBy("basket").count().filter(F.col("count") > small_basket)
    )
    if large_baskets.isEmpty():
        empty_mask = "CAST(array() AS array<bigint>) AS mask"
        tagged = df.selectExpr("*", "int(NULL) AS bit", empty_mask)
        return tagged, tagged.limit(0), BitMaskOps(0)

    masked = number_rows(
        large_baskets, [F.desc("count"), F.col("basket")], "rank"
    ).filter("rank < count")
    mask_ops = BitMaskOps(masked.count())
    # Safe to broadcast: its row count is below the square root of the input's.
    bits = F.broadcast(
        masked.selectExpr("basket", f"int({mask_ops.bits} - 1 - rank) AS bit")
    )
    tagged = df.join(bits, "basket", "left")
    items = materialize(
        tagged.groupBy("item", "baskets").agg(mask_ops.of_group("bit").alias("mask"))
    )
    return skewed_join(tagged.drop("baskets"), items, ["item"]), items, mask_ops
