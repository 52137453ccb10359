"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from playmart.llm import queries
from playmart.llm.forests import find_connected_components
from playmart.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_corpus,
    generate_text,
    words_of,
)
from tests.support import assert_matches_sql, bag, create_df, measured


def shingles(text, width):
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_pairs_by_brute_force(sets, threshold):
    pairs = ((a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and sets[b])
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    scored = (
        (a, b, Fraction(n, len(sets[a]) + len(sets[b]) - n)) for a, b, n in overlaps
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored
        if similarity >= Fraction(str(threshold))
    ]


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8), (2, 0.5)])
def test_links_and_components_match_brute_force(spark, width, threshold):
    texts = generate_corpus(width)
    rng = random.Random(1)
    # Build a chain of small edits whose first and last documents have low similarity.
    texts[9000] = generate_text(rng, 150)
    for doc_id in range(9001, 9030):
        texts[doc_id] = apply_random_edits(rng, texts[doc_id - 1], 2)
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    component, link_counts = {doc_id: doc_id for doc_id in sets}, Counter()
    for a, b, _ in find_pairs_by_brute_force(sets, threshold):
        link_counts.update([a, b])
        low, high = sorted((component[a], component[b]))
        component = {
            doc: low if label == high else label for doc, label in component.items()
        }

    docs = documents(spark, texts)
    join = JaccardJoin(docs, width, threshold, block_bytes=60_000, holders_per_task=8)
    assert bag(join.components()) == bag(
        (doc, len(sets[doc]), component[doc]) for doc in sets
    )

    canonical_ids = {sets[doc]: doc for doc in sorted(sets, reverse=True) if sets[doc]}
    assert dict(join.copies().collect()) == {
        doc: canonical_ids.get(sets[doc], doc) for doc in sets
    }
    distinct_sets = {doc: shingle_set for shingle_set, doc in canonical_ids.items()}
    assert bag(join.links()) == bag(find_pairs_by_brute_force(distinct_sets, threshold))
    assert bag(join.link_counts()) == bag((doc, link_counts[doc]) for doc in sets)


def test_large_near_duplicate_cluster_avoids_quadratic_shuffle(spark):
    rng = random.Random(2)
    base = generate_text(rng, 150)
    texts = {
        doc_id: apply_random_edits(rng, base, rng.randrange(6))
        for doc_id in range(6000)
    }
    join = JaccardJoin(documents(spark, texts), words=4, threshold=0.85)
    with measured(spark) as metrics:
        max_component_size = (
            join.components()
            .groupBy("component_id")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
    assert max_component_size > len(texts) / 2
    assert metrics.shuffled < len(texts) ** 2 / 50


def test_dedup_threshold_is_inclusive_and_lowest_id_is_kept(spark):
    texts = {
        3: "a b c d e",
        2: "A B C D",
        5: "f g h i j k l m n",
        4: "f g h i j k l",
        6: "",
        7: "",
    }
    docs = documents(spark, texts)
    deduped = drop_near_duplicates(docs, words=1, threshold=0.8)
    assert deduped.columns == docs.columns
    assert sorted(row.doc_id for row in deduped.collect()) == [2, 4, 5, 6, 7]


def test_empty_input_has_no_components(spark):
    assert JaccardJoin(documents(spark, {})).components().collect() == []


def test_chain_spanning_multiple_tasks_forms_one_component(spark):
    nodes = random.Random(0).sample(range(100, 160), 60)
    links = create_df(spark, "a bigint, b bigint", [*pairwise(nodes), (7, 8)])
    components = dict(find_connected_components(links, links_per_task=20).collect())
    assert components == {**dict.fromkeys(nodes, 100), 7: 7, 8: 7}


def test_jaccard_join_matches_reference_sql(spark, data_root):
    folder = str(data_root / "sf0.001")
    assert_matches_sql(queries.jaccard_join(spark, folder), "jaccard_join", folder)
