"""Detect language spans in a text from the model's per-byte language probabilities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    to_list_array,
    to_large_string_array,
    sizes_to_offsets,
    owners,
    find_run_offsets,
    get_text_buffers,
)
from playmart.llm.frames import with_text_columns
from playmart.llm.language import LanguageModel, has_letter

_SPANS_TYPE = (
    "array<struct<start: bigint, length: bigint, lang: string, score: double>>"
)


def find_language_spans(
    docs: DataFrame, model: LanguageModel, context_words: int = 8
) -> DataFrame:
    """Add a ``languages`` column that splits each full text into single-language spans.

    Each span has a 0-based ``start`` and a ``length`` in code points, a ``lang``, and a ``score``
    (the language's mean probability over the span). Spans cover the text without gaps and never
    split a word. Each word is labelled with the most probable language over a window of
    ``context_words`` words on either side, so a name or loanword does not start a new span. Ties
    go to the language that sorts first.

    The array is empty if the text is null or has no letters, or if the model has no languages.
    Rows are processed independently, including duplicates. Empty input returns an empty result.
    """
    if context_words < 0:
        raise ValueError("The context can't be negative")
    if not model.languages:
        return docs.withColumn("languages", F.array().cast(_SPANS_TYPE))

    def detect_batch(texts: pa.LargeStringArray) -> list[pa.ListArray]:
        return [
            _detect_spans(
                to_large_string_array(pc.if_else(has_letter(texts), texts, "")),
                model,
                context_words,
            )
        ]

    return with_text_columns(docs, detect_batch, f"languages {_SPANS_TYPE}")


def _detect_spans(
    texts: pa.LargeStringArray, model: LanguageModel, context_words: int
) -> pa.ListArray:
    data, text_offsets = get_text_buffers(texts)
    boundaries = _find_word_boundaries(data, text_offsets)
    prefix_sums = _probability_prefix_sums(boundaries, texts, model)

    text_word_offsets = np.searchsorted(boundaries, text_offsets)
    text_idx = owners(text_word_offsets)
    word_idx = np.arange(len(boundaries) - 1)
    window_start = np.maximum(word_idx - context_words, text_word_offsets[text_idx])
    window_end = np.minimum(
        word_idx + context_words + 1, text_word_offsets[text_idx + 1]
    )
    labels = (prefix_sums[window_end] - prefix_sums[window_start]).argmax(axis=1)

    run_offsets = find_run_offsets(text_idx * len(model.languages) + labels)
    starts, ends = run_offsets[:-1], run_offsets[1:]
    labels = labels[starts]
    byte_lengths = boundaries[ends] - boundaries[starts]
    # Every byte except a UTF-8 continuation byte (10xxxxxx) starts a code point.
    char_offsets = sizes_to_offsets(data >> 6 != 0b10)
    fields = {
        "start": char_offsets[boundaries[starts]]
        - char_offsets[text_offsets[text_idx[starts]]],
        "length": char_offsets[boundaries[ends]] - char_offsets[boundaries[starts]],
        "lang": pa.array(model.languages).take(labels),
        "score": (
            (prefix_sums[ends, labels] - prefix_sums[starts, labels]) / byte_lengths
        )
        .round(5)
        .clip(0, 1),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(spans, np.searchsorted(starts, text_word_offsets))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the sorted byte offsets of all text boundaries and word starts."""
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return np.union1d(text_offsets, 1 + np.flatnonzero(is_space[:-1] & ~is_space[1:]))


def _probability_prefix_sums(
    boundaries: np.ndarray, texts: pa.LargeStringArray, model: LanguageModel
) -> np.ndarray:
    """Return each language's probabilities summed over all bytes before each boundary."""
    sums = np.zeros((len(boundaries), len(model.languages)))
    byte_offset = 0
    for probs in model.byte_probabilities(texts):
        next_boundary = np.searchsorted(
            boundaries, byte_offset + np.arange(len(probs)), side="right"
        )
        run_starts = find_run_offsets(next_boundary)[:-1]
        sums[next_boundary[run_starts]] += np.add.reduceat(probs, run_starts)
        byte_offset += len(probs)
    return np.cumsum(sums, axis=0, out=sums)
