"""Tests that set signatures prune dissimilar pairs before the shuffle with no false negatives."""

from __future__ import annotations

import random
from itertools import combinations

from playmart.operators.set_similarity import find_similar_sets
from tests.support import bag, create_df, measured


def assert_matches_exact_pairs(spark, sets):
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    expected = bag(
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if 13 * len(left & right) >= 3 * (len(left) + len(right))
    )
    assert (
        expected
        and bag(find_similar_sets(create_df(spark, "owner int, member int", rows), 0.3))
        == expected
    )


def test_low_overlap_pairs_are_pruned_before_shuffle(spark):
    rng = random.Random(1)
    sets = [set(rng.sample(range(400), 20)) for _ in range(1000)]
    with measured(spark) as metrics:
        assert_matches_exact_pairs(spark, sets + sets[:5])
    assert metrics.shuffled < 8 * sum(map(len, sets))


def test_pairs_at_threshold_are_kept_regardless_of_signature_saturation(spark):
    sets = []
    for scale in (1, 5, 20, 60, 400):
        starts = (100_000 * scale + offset for offset in (0, 7 * scale, -7 * scale - 1))
        sets += [set(range(start, start + 13 * scale)) for start in starts]
    assert_matches_exact_pairs(spark, sets)
