"""Compare bit-sliced search with brute-force inner products."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from playmart.llm import queries
from playmart.llm.bit_slices import build_bit_sliced_index, find_top_k_rows
from playmart.llm.search import build_index, quantise, search_index, search_top_k
from playmart.sources.scratch import materialize
from tests.support import assert_matches_sql, bag, create_df


@pytest.mark.parametrize("rows", [1, 63, 64, 200])
@pytest.mark.parametrize("spread", [0, 1, 40, 2**29])
def test_bit_sliced_search_returns_exact_scores_and_breaks_ties_by_row_order(
    rows, spread
):
    rng = np.random.default_rng(rows + spread)
    vectors, query_vectors = (
        rng.integers(-spread, spread + 1, (count, 9)) for count in (rows, 6)
    )
    mask = rng.random((6, rows)) < 0.9
    scores = query_vectors @ vectors.T
    expected = [
        (query, row, scores[query, row])
        for query in range(6)
        for row in sorted(
            np.flatnonzero(mask[query]), key=lambda row: -scores[query, row]
        )[:5]
    ]
    assert sorted(
        zip(*find_top_k_rows(build_bit_sliced_index(vectors), query_vectors, mask, 5))
    ) == sorted(expected)


@pytest.mark.parametrize("count", [0, 3, 150])
def test_search_returns_exact_top_k_across_blocks(spark, count):
    rng = random.Random(count)
    valid = {
        n: [rng.uniform(-1, 1) for _ in range(rng.choice([5, 5, 3]))]
        for n in range(count)
    }
    valid |= {n: [0.5, -0.5, 0.25, 1.0, 1.0] for n in range(0, count, 3)}
    valid |= {-10: [], -20: [0.0] * 5} if count else {}
    invalid = [None, [1.0, None], [math.nan], [-math.inf], [math.inf]]
    rows = [*valid.items(), *valid.items(), *enumerate(invalid, 1000), (None, [1.0])]
    vectors = quantise(
        create_df(spark, "vec_id bigint, embedding array<double>, block int", rows)
    )

    quantised = {n: [math.floor(64 * x) for x in vector] for n, vector in valid.items()}
    expected = []
    for query in (n for n in quantised if n % 10 == 0):
        scores = {
            n: sum(map(math.prod, zip(quantised[query], quantised[n])))
            for n in quantised
            if n != query
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:7]
        expected += [(query, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    query_vectors = vectors.filter("vec_id % 10 = 0")
    result_df = search_top_k(
        vectors, query_vectors, 7, rows_per_block=40, queries_per_block=6
    )
    assert bag(result_df) == bag(expected)
    index_df = materialize(build_index(vectors, rows_per_block=40))
    assert bag(search_index(index_df, query_vectors, 7)) == bag(expected)


def test_bit_sliced_search_is_exact_across_int64_range():
    boundary_values = [-(2**63), -1, 0, 1, 2**63 - 1]
    vectors = np.array([(x, y) for x in boundary_values for y in boundary_values])
    index = build_bit_sliced_index(vectors)
    mask = np.ones((1, len(vectors)), bool)
    for query_vector in vectors:
        scores = vectors.astype(object) @ query_vector.astype(object)
        top_rows = sorted(range(len(vectors)), key=lambda row: -scores[row])[:20]
        _, rows, actual_scores = find_top_k_rows(index, query_vector[None], mask, 20)
        assert dict(zip(rows, actual_scores)) == {row: scores[row] for row in top_rows}


def test_large_norm_vector_works_as_query_and_match(spark):
    rows = [(1, [1e9, 0.0]), (2, [0.5, 0.25]), (3, [-0.25, 1.0])]
    vectors = quantise(create_df(spark, "vec_id bigint, embedding array<double>", rows))
    high_score = 64 * 10**9 * 32
    low_score = 64 * 10**9 * -16
    first_ranked = [(1, 1, 2, high_score), (2, 1, 1, high_score), (3, 1, 2, 512)]
    second_ranked = [(1, 2, 3, low_score), (2, 2, 3, 512), (3, 2, 1, low_score)]
    assert bag(search_top_k(vectors, vectors, 2)) == bag(first_ranked + second_ranked)


@pytest.mark.parametrize(
    ("other", "culprit"),
    [
        (1e9, "query 1 and vector 2"),
        (-1e9, "query 1 and vector 2"),
        (1e300, "of vector 2"),
    ],
)
def test_raises_on_int64_overflow(spark, other, culprit):
    rows = [(1, [1e9]), (2, [other])]
    vectors = quantise(create_df(spark, "vec_id bigint, embedding array<double>", rows))
    with pytest.raises(PySparkException, match=f"{culprit} exceeds 64 bits"):
        search_top_k(vectors, vectors.filter("vec_id = 1"), 1).collect()


def test_top_k_search_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.top_k_search(spark, sample_dir), "top_k_search", sample_dir
    )
