"""Exact set similarity join using prefix and positional filtering (Xiao et al., WWW 2008)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skewed_join
from playmart.operators.numbering import number_rows_per_group
from playmart.operators.pairs import generate_tiled_pairs
from playmart.sources.scratch import materialize

# Approximate maximum number of members per shard array, regardless of the set's size.
SHARD_MEMBERS = 4096

# The 64-bit words of a set's bitmap signature, in which each member sets one bit.
_WORDS = [f"word_{i}" for i in range(8)]


def find_similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    shard_members: int = SHARD_MEMBERS,
) -> DataFrame:
    """Return owner pairs ``a < b`` whose sets have a Jaccard index of at least ``threshold``.

    ``members`` has the columns ``owner`` and ``member``, the latter compared by a 64-bit hash. Two
    sets share nothing rarer than their rarest shared member, so they are joined only on a prefix
    of rare members that leaves both with enough more frequent members to reach the threshold.

    Most candidate pairs have little overlap. Their bitmap signatures prune them immediately, so
    they are never shuffled (Sandes et al., "Bitmap Filter", 2020).
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return overlap * (denominator + numerator) >= total_size * numerator

    shared = _shared_members(members, min_size)
    ranked = number_rows_per_group(
        shared, ["owner"], [F.desc("owners"), F.desc("member")], "left"
    )
    prefixes = ranked.filter(
        F.col("left") * denominator >= F.col("size") * numerator
    ).drop("owners")
    prefixes = materialize(skewed_join(prefixes, _build_signatures(shared), ["owner"]))
    candidates = generate_tiled_pairs(
        prefixes, ["member"], F.struct("owner", "size", "left", "hidden", *_WORDS)
    )
    for upper_bound in (F.least("a.left", "b.left"), _overlap_upper_bound()):
        candidates = candidates.filter(
            meets_threshold(upper_bound, F.col("a.size") + F.col("b.size"))
        )
    pairs = candidates.selectExpr(
        "a.owner AS a", "b.owner AS b", "a.size AS a_size", "b.size AS b_size"
    )

    overlap = F.col("shared")
    total_size = F.col("a_size") + F.col("b_size")
    similar = _with_overlap(pairs.distinct(), shared, shard_members).filter(
        meets_threshold(overlap, total_size)
    )
    return similar.select(
        "a", "b", overlap, (overlap / (total_size - overlap)).alias("similarity")
    )


def _shared_members(members: DataFrame, min_size: int) -> DataFrame:
    """Return members with multiple ``owners``, each with the full ``size`` of its owner's set."""
    members = members.select("owner", F.xxhash64("member").alias("member")).distinct()
    set_sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    owner_counts = members.groupBy("member").agg(F.count("*").alias("owners"))
    with_sizes = skewed_join(
        members, set_sizes.filter(F.col("size") >= min_size), ["owner"]
    )
    return materialize(
        skewed_join(with_sizes, owner_counts.filter("owners > 1"), ["member"])
    )


def _build_signatures(members: DataFrame) -> DataFrame:
    """Build each owner's bitmap signature, with its number of bit collisions as ``hidden``."""
    word_index = F.pmod(F.shiftright("member", 6), F.lit(len(_WORDS)))
    bit = F.expr("shiftleft(1L, int(member & 63))")
    words = [
        F.bit_or(F.when(word_index == i, bit).otherwise(0)).alias(name)
        for i, name in enumerate(_WORDS)
    ]
    signatures = members.groupBy("owner").agg(F.count("*").alias("count"), *words)
    collisions = F.col("count") - sum(map(F.bit_count, _WORDS))
    return signatures.select("owner", collisions.alias("hidden"), *_WORDS)


def _overlap_upper_bound() -> Column:
    """Bound the overlap of ``a`` and ``b`` by their shared bits plus the smaller collision count."""
    shared_bit_counts = (
        F.bit_count(F.col(f"a.{word}").bitwiseAND(F.col(f"b.{word}")))
        for word in _WORDS
    )
    return sum(shared_bit_counts, F.least("a.hidden", "b.hidden"))


def _with_overlap(
    pairs: DataFrame, members: DataFrame, shard_members: int
) -> DataFrame:
    """Add each pair's intersection size as ``shared``, comparing only corresponding hash shards."""

    def get_shard_count(size: Column) -> Column:
        return F.pow(2, F.ceil(F.log2(F.ceil(size / shard_members)))).cast("bigint")

    shard = F.pmod("member", get_shard_count(F.col("size"))).alias("shard")
    shards = members.groupBy("owner", shard).agg(
        F.collect_list("member").alias("members")
    )
    shards = materialize(shards)
    max_shard_count = get_shard_count(F.greatest("a_size", "b_size"))
    shard_pairs = pairs.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), max_shard_count - 1))
    )
    for side in "ab":
        shard_pairs = shard_pairs.withColumn(
            "shard", F.col("piece") % get_shard_count(F.col(f"{side}_size"))
        )
        shard_pairs = skewed_join(
            shard_pairs, shards.toDF(side, "shard", f"{side}_members"), [side, "shard"]
        )
    overlap = F.size(F.array_intersect("a_members", "b_members"))
    return shard_pairs.groupBy(*pairs.columns).agg(F.sum(overlap).alias("shared"))
