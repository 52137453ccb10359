"""Test fingerprint collision rates against the weighted Jaccard similarity."""

from __future__ import annotations

from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm.fingerprints import (
    fingerprint_texts,
    gamma_quantiles,
    estimate_similarity,
)
from tests.llm.corpus import documents, generate_corpus, words_of
from tests.support import get_final_plan, create_df

# Each case maps (term frequency in text A, term frequency in text B) to the number of such terms.
TERM_WEIGHT_CASES = {
    "same terms, other weights": {(1, 4): 10},
    "half the terms": {(1, 1): 20, (1, 0): 10, (0, 1): 10},
    "one heavy term": {(90, 90): 1, (1, 0): 5, (0, 1): 5},
    "heavy and light": {(20, 5): 2, (1, 2): 30, (3, 3): 10},
    "nothing shared": {(2, 0): 10, (0, 2): 10},
}


def test_quantiles_match_gamma_distribution():
    x = gamma_quantiles(4096)
    assert 1 - (1 + x) * np.exp(-x) == pytest.approx((np.arange(4096) + 0.5) / 4096)


def test_collision_rate_matches_weighted_jaccard(spark):
    rows = []
    for case, histogram in TERM_WEIGHT_CASES.items():
        counts = [
            pair for pair, num_terms in histogram.items() for _ in range(num_terms)
        ]
        for trial, side in np.ndindex(300, 2):
            text = "".join(
                f"t{trial}_{term} " * pair[side] for term, pair in enumerate(counts)
            )
            rows.append((case, trial, side, text))
    texts = create_df(spark, "mix string, trial int, side int, text string", rows)
    fingerprints = fingerprint_texts(
        texts, ("mix", "trial", "side"), weigh=lambda count: count
    )
    pairs = fingerprints.groupBy("mix", "trial").agg(
        estimate_similarity(F.min("fingerprint"), F.max("fingerprint"))
    )
    estimates = pairs.collect()

    for case, histogram in TERM_WEIGHT_CASES.items():
        intersection, union = (
            sum(agg(pair) * n for pair, n in histogram.items()) for agg in (min, max)
        )
        rate = fmean(similarity for name, _, similarity in estimates if name == case)
        assert rate == pytest.approx(intersection / union, abs=0.015)


def test_same_bag_of_words_gives_same_fingerprint_without_python_udfs(spark):
    texts = generate_corpus(0) | {
        7000: "b a  A\nc",
        7001: "a a b c",
        7002: "a a a a a a a a b c",
    }
    result = fingerprint_texts(documents(spark, texts))
    assert not any(
        name in get_final_plan(result) for name in ("Python", "Pandas", "InArrow")
    )
    fingerprints = dict(result.collect())

    assert fingerprints.keys() == {*texts, None}
    assert {len(value) for value in fingerprints.values()} == {256}
    assert fingerprints[7000] == fingerprints[7001] != fingerprints[7002]
    bags = {
        doc_id: tuple(sorted(words_of((text or "").lower())))
        for doc_id, text in texts.items()
    }
    assert len({(bags[doc_id], fingerprints[doc_id]) for doc_id in texts}) == len(
        set(bags.values())
    )
    assert fingerprint_texts(documents(spark, {})).collect() == []
