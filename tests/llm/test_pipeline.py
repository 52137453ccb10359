"""Test the corpus pipeline stages on documents with injected data quality issues."""

from __future__ import annotations

import random

import corpus_pipeline
from playmart.sources.scratch import materialize
from tests.llm.corpus import COLLIDING_COLUMNS_DDL, generate_text, words_of
from tests.support import create_df

SCHEMA = f"doc_id bigint, text string, lang string, n_chars bigint, others int, {COLLIDING_COLUMNS_DDL}"


def test_each_stage_removes_only_its_target_defect(spark):
    rng = random.Random(0)
    clean, base, passage, *unique = (
        " ".join(words_of(generate_text(rng, 100))) for _ in range(7)
    )
    footer = "first line\nsecond line\nthird line"
    texts = {
        1: f" {clean}\n",
        2: None,
        3: "12 345",
        4: f"{unique[0]}\n{footer}",
        5: f"{unique[1]}\n{footer}",
        6: footer,
        7: base,
        8: f"{base} more",
        9: f"{unique[2]} {passage}",
        10: f"{passage} {unique[3]}",
    }
    rows = [
        (doc_id, text, "en", len(text or ""), doc_id) for doc_id, text in texts.items()
    ]
    docs = input_df = create_df(spark, SCHEMA, [*rows, rows[0]])
    expected_changes = [
        ({2, 3}, {}),
        ({6}, {5: unique[1]}),
        ({8}, {}),
        (set(), {9: unique[2], 10: unique[3]}),
    ]

    for (_, stage), (dropped_ids, updates) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs = materialize(stage(spark, docs, ""))
        texts = {
            n: text for n, text in (texts | updates).items() if n not in dropped_ids
        }
        assert docs.dtypes == input_df.dtypes
        assert {row[:5] for row in docs.collect()} == {
            (doc_id, text, "en", len(text), doc_id) for doc_id, text in texts.items()
        }
    packed = corpus_pipeline.sequence_packing(spark, docs, "").collect()
    assert sorted(row.doc_id for row in packed) == sorted(texts)
    assert {row.sequence_id for row in packed} == {0}


def test_keeps_only_first_occurrence_of_short_boilerplate(spark):
    rng = random.Random(0)
    # The banner and footer are synthetic test data.
    banner = "Subscribe to our newsletter"
    footer = "All rights reserved\nBack to the top"
    bodies = {
        doc_id: " ".join(words_of(generate_text(rng, 50))) for doc_id in range(60)
    }
    texts = {
        n: f"{text}\n{footer}" if n % 2 else f"{banner}\n{text}"
        for n, text in bodies.items()
    }
    rows = [
        (doc_id, text, "en", len(text))
        for doc_id, text in (texts | {60: banner}).items()
    ]
    docs = create_df(spark, SCHEMA, rows)

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
    assert dict(docs.select("doc_id", "text").collect()) == bodies | {
        0: texts[0],
        1: texts[1],
    }


def test_corpus_without_text_produces_no_sequences(spark, tmp_path):
    create_df(spark, SCHEMA, [{}]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
