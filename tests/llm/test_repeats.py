"""Compare substring and line deduplication with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.lines import remove_repeated_lines, winnow
from playmart.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.corpus import documents, generate_corpus, generate_text, words_of
from tests.support import assert_matches_sql, get_final_plan


def sliding_windows(units, width):
    return [
        tuple(units[start : start + width]) for start in range(len(units) - width + 1)
    ]


def lines_of(text):
    trimmed = (line.strip(" \t\r\v\f") for line in (text or "").split("\n"))
    return [line for line in trimmed if line]


def assert_removed(row, text, split_fn, removed):
    assert {
        span.start + i for span in row.removed for i in range(span.length)
    } == removed
    assert row.n_removed == len(removed)
    assert split_fn(row.text) == [
        unit for i, unit in enumerate(split_fn(text)) if i not in removed
    ]
    assert removed or row.text == (text or "")
    assert (row.block, row.score, row.carried, row["a.b"]) == (1, "kept", "kept", 7)


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_has_common_shift_for_every_position_pair(period, size):
    cover = set(difference_cover(period))
    assert len(cover) == size
    for i, j in np.ndindex(period, period):
        assert any(
            {(i + shift) % period, (j + shift) % period} <= cover
            for shift in range(period)
        )


@pytest.mark.parametrize("window", [1, 11, 35])
def test_substring_dedup_removes_exactly_the_duplicate_windows(spark, window):
    texts = generate_corpus(window)
    rng = random.Random(0)
    # Add passages of window and window - 1 words at every offset from the difference cover.
    for shift in range(42):
        passage = " ".join(f"p{shift}_{i}" for i in range(window - shift // 21))
        texts[10_000 + shift] = (
            f"{generate_text(rng, shift, 10**9)} {passage} {generate_text(rng, 3, 10**9)}"
        )
        texts[20_000 + shift] = passage
    counts = Counter(
        ngram
        for text in texts.values()
        for ngram in sliding_windows(words_of(text), window)
    )

    rows = remove_repeated_passages(
        documents(spark, texts), window, block_bytes=40_000
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words = words_of(texts[row.doc_id])
        starts = [
            i
            for i, ngram in enumerate(sliding_windows(words, window))
            if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        assert row.n_words == len(words)
        assert_removed(row, texts[row.doc_id], words_of, removed)


def test_keep_first_preserves_first_occurrence_of_passage(spark):
    texts, window = generate_corpus(5), 20
    deduped_df = remove_repeated_passages(
        documents(spark, texts), window, keep_first=True, block_bytes=40_000
    )
    rows = sorted(deduped_df.collect(), key=lambda row: row.doc_id)
    seen = set()
    assert [row.doc_id for row in rows] == sorted(texts)
    for row in rows:
        removed = set()
        for start, passage in enumerate(
            sliding_windows(words_of(texts[row.doc_id]), window)
        ):
            removed |= set(range(start, start + window)) if passage in seen else set()
            seen.add(passage)
        assert_removed(row, texts[row.doc_id], words_of, removed)


@pytest.mark.parametrize("min_run", [1, 2, 3])
def test_line_dedup_removes_only_later_occurrences(spark, min_run):
    texts = generate_corpus(min_run)
    rows = remove_repeated_lines(
        documents(spark, texts), min_run, block_bytes=40_000
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    seen = set()
    for row in sorted(rows, key=lambda row: row.doc_id):
        lines = lines_of(texts[row.doc_id])
        removed = set()
        for start, run in enumerate(sliding_windows(lines, min_run)):
            removed |= set(range(start, start + min_run)) if run in seen else set()
            seen.add(run)
        assert row.n_lines == len(lines)
        assert_removed(row, texts[row.doc_id], lines_of, removed)


def test_line_dedup_query_removes_one_and_two_line_duplicates(spark, tmp_path):
    texts = {
        1: "a\nb\nc\nd",
        2: "top\nb\nend",
        3: "c\nd\nown",
        4: "a",
        5: "twice\ntwice",
        6: "a\nb\nc\nlast\nd",
    }
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = dict(
        queries.line_dedup(spark, str(tmp_path)).select("doc_id", "text").collect()
    )
    assert actual == {
        1: texts[1],
        2: "top\nend",
        3: "own",
        4: "",
        5: "twice",
        6: "last",
    }


def test_line_dedup_handles_hot_passage_counted_in_multiple_parts(spark, monkeypatch):
    monkeypatch.setattr("playmart.llm.blocks.BLOCKS_PER_PART", 4)
    texts = {doc_id: f"own {doc_id}\na\nb\nc" for doc_id in range(100)}
    deduped_df = remove_repeated_lines(documents(spark, texts), block_bytes=250).select(
        "doc_id", "text"
    )
    assert dict(deduped_df.collect()) == {
        doc_id: f"own {doc_id}" for doc_id in texts
    } | {0: texts[0]}


def test_line_dedup_preserves_indentation_and_blank_lines(spark):
    texts = {
        1: "a\nb\nc",
        2: "top\n\n  a\r\n\nb\nc\n\n    end\n",
        3: "a\nb\nc\n\n\tlast",
        4: " a\nb\nc \n",
    }
    actual = dict(
        remove_repeated_lines(documents(spark, texts))
        .select("doc_id", "text")
        .collect()
    )
    assert actual == {1: "a\nb\nc", 2: "top\n\n    end\n", 3: "\tlast", 4: ""}


def test_winnowing_selects_rightmost_minimum():
    assert winnow(np.array([5, 2, 2, 9, 7, 1]), np.arange(4), 3).tolist() == [
        2,
        2,
        2,
        5,
    ]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_lines])
@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_dedup_handles_empty_table_and_null_text(spark, remove, texts):
    assert [row.text for row in remove(documents(spark, texts)).collect()] == [
        ""
    ] * len(texts)


def test_line_dedup_scans_input_once_across_passes(spark, data_root):
    plan = get_final_plan(queries.line_dedup(spark, str(data_root / "sf0.001")))
    assert plan.count("FileScan") == 1


def test_substring_dedup_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result_df = queries.substring_dedup(spark, data_dir).drop("removed")
    assert_matches_sql(result_df, "substring_dedup", data_dir)
