"""Check generic operators against brute force, using low thresholds to exercise skew handling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.functions.bit_masks import BitMaskOps
from playmart.functions.compare import ascending, fingerprint
from playmart.operators.baskets import find_frequent_itemsets, find_nearest_items
from playmart.operators.fuzzy import edit_distance_join
from playmart.operators.graphs import components, pagerank
from playmart.operators.mask_neighbours import find_close_candidates
from playmart.operators.numbering import number_rows, number_rows_per_group
from playmart.operators.pairs import generate_tiled_pairs
from playmart.operators.sequences import with_next, with_previous, with_recent
from playmart.operators.set_similarity import find_similar_sets
from tests.support import bag, get_final_plan, create_df, settings


@pytest.fixture
def dice():
    return random.Random(7)


def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, dice):
    values = [dice.choice([5, dice.randrange(1000), None]) for _ in range(3000)]
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    for num_partitions in (1, 7):
        df = create_df(spark, "value int", [(value,) for value in values]).repartition(
            num_partitions
        )
        with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
            numbered = number_rows(df, ascending("value"), "number", start=10, step=2)
        assert bag(numbered) == bag(zip(sorted_values, range(10, 6010, 2)))


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark):
    duplicates = spark.range(8000, numPartitions=8).select(
        (F.col("id") < 0).alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered = number_rows(duplicates, [F.asc("value")], "number")
    assert len(numbered.inputFiles()) >= 4
    assert sorted(row.number for row in numbered.collect()) == list(range(8000))


def test_skewed_group_numbering_matches_window_row_number(spark, dice):
    rows = [
        (dice.choice([None, 3, dice.randrange(40)]), dice.randrange(50))
        for _ in range(900)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    df = create_df(spark, "key int, value int", rows)
    assert bag(
        number_rows_per_group(df, ["key"], [F.desc("value")], "n", crowded_rows=9)
    ) == bag(
        (key, value, number)
        for key, values in groups.items()
        for number, value in enumerate(sorted(values, reverse=True), 1)
    )


@pytest.mark.parametrize("chunk_size", [1, 10, 10_000])
def test_lag_and_lead_cross_chunk_boundaries(spark, dice, chunk_size):
    times = {
        key: sorted(dice.sample(range(500), size))
        for key, size in enumerate([1, 2, 9, 200])
    }
    df = create_df(
        spark, "key int, time int", [(key, t) for key in times for t in times[key]]
    )
    args = df, ["key"], F.floor(F.col("time") / chunk_size), [F.asc("time")], "time"

    def build_expected(selector):
        return bag(
            (key, time, selector(dict(enumerate(key_times)).get, i))
            for key, key_times in times.items()
            for i, time in enumerate(key_times)
        )

    assert bag(with_previous(*args)) == build_expected(
        lambda get_time, i: get_time(i - 1)
    )
    assert bag(with_next(*args)) == build_expected(lambda get_time, i: get_time(i + 1))
    assert bag(with_recent(*args, 3)) == build_expected(
        lambda get_time, i: [get_time(i - offset) for offset in (1, 2, 3)]
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize(("max_edits", "small_block_rows"), [(2, 0), (1, 0), (2, 1000)])
def test_edit_distance_join_matches_brute_force(
    spark, dice, max_edits, small_block_rows
):
    def generate_texts():
        words = ("".join(dice.choices("aд🎵", k=dice.randrange(9))) for _ in range(150))
        return sorted({(dice.randrange(2), word) for word in words})

    probes = generate_texts()
    entries = generate_texts()
    inputs = create_df(spark, "b int, p string", probes), create_df(
        spark, "b int, e string", entries
    )
    matches = edit_distance_join(*inputs, ["b"], "p", "e", max_edits, small_block_rows)
    assert bag(matches.distinct()) == bag(
        (block, probe, entry, edits)
        for block, probe in probes
        for entry_block, entry in entries
        if block == entry_block and (edits := edit_distance(probe, entry)) <= max_edits
    )


def test_tiling_generates_each_pair_exactly_once(spark):
    groups = {"alone": [1], "small": [1, 2, 3], "large": range(60)}
    rows = [(key, value) for key, values in groups.items() for value in values]
    pairs = generate_tiled_pairs(
        create_df(spark, "key string, v int", rows), ["key"], F.col("v"), tile_rows=7
    )
    assert bag(pairs) == bag(
        (key, *pair)
        for key, values in groups.items()
        for pair in combinations(values, 2)
    )


@pytest.fixture
def baskets(dice):
    sizes = [30, 30, 24, 20, 16, 12] + [dice.randrange(1, 7) for _ in range(120)]
    return [sorted(dice.sample(range(30), size)) for size in sizes]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_df(spark, "number int, item int", rows).selectExpr(
        "struct(number) basket", "item"
    )


def nearest_by_brute_force(baskets, k):
    basket_ids = defaultdict(set)
    neighbours = defaultdict(list)
    for basket_id, items in enumerate(baskets):
        for item in items:
            basket_ids[item].add(basket_id)
    for item, other in permutations(basket_ids, 2):
        shared = len(basket_ids[item] & basket_ids[other])
        if shared >= 2:
            neighbours[item].append(
                (-shared / len(basket_ids[item] | basket_ids[other]), other, shared)
            )
    return bag(
        (item, other, shared, -neg_jaccard, rank)
        for item, candidates in neighbours.items()
        for rank, (neg_jaccard, other, shared) in enumerate(sorted(candidates)[:k], 1)
    )


@pytest.mark.parametrize("small_basket", [1, 10, 1000])
def test_nearest_items_are_exact_with_and_without_bitmasks(
    spark, baskets, small_basket
):
    nearest = find_nearest_items(
        create_basket_items_df(spark, baskets), 3, small_basket
    )
    assert bag(nearest) == nearest_by_brute_force(baskets, 3)


def test_bitmasks_span_multiple_words_with_many_distinct_large_baskets(spark, dice):
    baskets = [sorted(dice.sample(range(100), 85)) for _ in range(75)]
    nearest = find_nearest_items(
        create_basket_items_df(spark, baskets), 3, small_basket=10
    )
    assert "mask[1]" in get_final_plan(nearest)
    assert bag(nearest) == nearest_by_brute_force(baskets, 3)

    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [(pair, count) for pair, count in counts.items() if count >= 58]
    assert expected and bag(
        find_frequent_itemsets(create_basket_items_df(spark, baskets), 58, 2, 10)
    ) == bag(expected)


def test_dissimilar_items_in_large_baskets_are_pruned_from_candidates(spark, dice):
    rows = [(bit, item) for bit in range(70) for item in dice.sample(range(600), 150)]
    masks = BitMaskOps(70)
    by_item = create_df(spark, "bit int, item int", rows).groupBy("item")
    items = by_item.agg(
        F.count("*").alias("baskets"), masks.of_group("bit").alias("mask")
    )
    assert find_close_candidates(items, masks, 3).count() < 600**2 / 10


def test_pruning_bounds_hold_for_rare_and_common_items_sharing_a_bitmask(spark, dice):
    # Large baskets contain items in groups of three; small baskets skew the item frequencies.
    groups = (dice.sample(range(80), 30) for _ in range(16))
    baskets = [
        [3 * group + n for group in sample for n in range(3)] for sample in groups
    ]
    baskets += [
        [item] for item in range(240) for _ in range(dice.choice([0, 1, 4, 15, 60]))
    ]
    baskets += [dice.sample(range(240), 4) for _ in range(200)]
    nearest = find_nearest_items(
        create_basket_items_df(spark, baskets), 3, small_basket=10
    )
    assert bag(nearest) == nearest_by_brute_force(baskets, 3)


def test_baskets_containing_all_items_avoid_pair_explosion(spark):
    full_baskets = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    nearest = find_nearest_items(full_baskets, 2)
    assert nearest.count() == 200_000
    assert bag(
        nearest.filter("item IN (1, 999)").select("item", "other", "rank")
    ) == bag([(1, 0, 1), (1, 2, 2), (999, 0, 1), (999, 1, 2)])


@pytest.mark.parametrize("small_basket", [1, 10, 1000])
def test_frequent_itemsets_are_exact_with_and_without_bitmasks(
    spark, baskets, small_basket
):
    counts = Counter(
        subset
        for items in baskets
        for size in (2, 3, 4)
        for subset in combinations(items, size)
    )
    expected = [(subset, count) for subset, count in counts.items() if count >= 5]
    assert any(len(subset) == 4 for subset, _ in expected)
    assert bag(
        find_frequent_itemsets(
            create_basket_items_df(spark, baskets), 5, 4, small_basket
        )
    ) == bag(expected)


def test_jaccard_similarity_is_exact_for_sharded_sets(spark, dice):
    sets = [set(dice.sample(range(40), dice.randrange(1, 30))) for _ in range(60)]
    rows = [(owner, member) for owner, members in enumerate(sets) for member in members]
    expected = bag(
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 5
        and 10 * len(left & right) >= 3 * len(left | right)
    )
    actual = bag(
        find_similar_sets(
            create_df(spark, "owner int, member int", rows), 0.3, 5, shard_members=8
        )
    )
    assert len(expected) > 100 and actual == expected


def test_connected_components_handle_long_chains_and_large_stars(spark, dice):
    nodes = dice.sample(range(10_000), 700)
    chain = nodes[:300]
    hub = nodes[300:650]
    ring = nodes[650:]
    edges = [*zip(chain, chain[1:]), *((hub[0], node) for node in hub)]
    edges += [*zip(ring, ring[1:] + ring[:1]), (-1, -1), edges[0]]
    assert bag(components(create_df(spark, "a int, b int", edges))) == bag(
        (node, min(group)) for group in (chain, hub, ring) for node in group
    )


def test_pagerank_matches_power_iteration(spark):
    weights = np.random.default_rng(3).integers(-6, 4, (12, 12)).clip(0)
    weights[[4, 5]] = 0
    weights[:, 5] = 0
    adjacency = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    expected = np.full(12, 1 / 12)
    for _ in range(4):
        expected = 0.15 / 12 + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    rows = [(*edge, int(weight)) for edge, weight in np.ndenumerate(weights) if weight]
    edges = create_df(spark, "source long, target long, weight long", rows)
    scores = pagerank(
        spark.range(12).toDF("node"), edges, iterations=4, edges_per_task=2
    )
    assert dict(scores.collect()) == pytest.approx(dict(enumerate(expected)))


def test_fingerprint_equality_matches_distinct_semantics(spark):
    rows = [
        ("x", None, 0.0),
        (None, "x", 0.0),
        ("x", None, -0.0),
        ("", "x", float("nan")),
    ] * 2
    df = create_df(spark, "a string, b string, c double", rows)
    assert df.select(fingerprint("a", "b", "c")).distinct().count() == 3
