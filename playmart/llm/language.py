"""Language identification with a byte-level bidirectional GRU.

The network classifies every byte, and a document's probabilities are the mean over its bytes.
As in training, text is split into chunks of :data:`CHUNK_BYTES` bytes, so each array operation
processes a large batch of chunks and a long text needs no more memory than a short one.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import gru
from playmart.llm.arrays import (
    to_large_string_array,
    sizes_to_offsets,
    owners,
    positions_in_lists,
    get_text_buffers,
)
from playmart.llm.frames import (
    sample_balanced_by_label,
    unique_column_name,
    with_text_columns,
)

UNDETERMINED = "und"
CHUNK_BYTES = 64

# Sized so that a batch's gate activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 1024


class LanguageModel(NamedTuple):
    """A language classifier: the sorted language labels and the trained network weights."""

    languages: list[str]
    network: gru.GRUWeights | None

    def probabilities(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return language probabilities averaged over each text's bytes, or zeros if it is empty."""
        data, offsets = get_text_buffers(texts)
        text_indices, starts, ends = _split_into_chunks(offsets)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            symbols = _symbols(data, starts[batch], ends[batch])
            byte_probs = gru.predict_position_probabilities(self.network, symbols)
            np.add.at(
                sums,
                text_indices[batch],
                (byte_probs * (symbols != gru.PAD)[:, None]).sum(axis=0).T,
            )
        return sums / np.maximum(np.diff(offsets), 1)[:, None]

    def byte_probabilities(self, texts: pa.LargeStringArray) -> Iterator[np.ndarray]:
        """Yield the language probabilities for every byte, in order and in bounded batches."""
        data, offsets = get_text_buffers(texts)
        _, starts, ends = _split_into_chunks(offsets)
        for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            symbols = _symbols(data, starts[batch], ends[batch])
            byte_probs = gru.predict_position_probabilities(self.network, symbols)
            yield byte_probs.transpose(2, 0, 1)[symbols.T != gru.PAD]

    def to_json(self) -> str:
        """Serialise the model to JSON, so that later data can be scored with the same weights."""
        arrays = self.network._asdict() if self.network else {}
        weights = {name: array.tolist() for name, array in arrays.items()}
        return json.dumps({"languages": self.languages, "network": weights})

    @classmethod
    def from_json(cls, text: str) -> LanguageModel:
        """Load a model serialised by :meth:`to_json`."""
        payload = json.loads(text)
        weights = {
            name: np.array(values, np.float32)
            for name, values in payload["network"].items()
        }
        return cls(payload["languages"], gru.GRUWeights(**weights) if weights else None)


def has_letter(texts: pa.Array | pa.ChunkedArray) -> pa.BooleanArray | pa.ChunkedArray:
    """Check whether each text contains a Unicode letter, which language identification requires."""
    return pc.match_substring_regex(texts, r"\p{L}")


def train_language_model(
    docs: DataFrame,
    max_documents: int = 4000,
    max_characters: int = 2000,
    units: int = 8,
    steps: int = 250,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns of a language-balanced sample.

    Samples up to ``max_documents`` documents and takes up to ``max_characters`` from a random offset
    in each. Rows without an id, a language or a letter are ignored; if none remain, the model has
    no languages. Increase ``units`` (the hidden size) and ``steps`` when there are many languages.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample_df = sample_balanced_by_label(docs, labels, max_documents)
    num_starts = F.greatest(F.length("text") - max_characters, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), num_starts).cast("int") + 1
    sample_df = sample_df.withColumn("text", F.substring("text", start, max_characters))
    sample_table = sample_df.toArrow().sort_by(
        [(name, "ascending") for name in sample_df.columns]
    )
    sample_table = sample_table.filter(has_letter(sample_table["text"]))
    if not len(sample_table):
        return LanguageModel([], None)

    languages, labels = np.unique(sample_table["label"].to_numpy(), return_inverse=True)
    data, offsets = get_text_buffers(to_large_string_array(sample_table["text"]))
    text_indices, starts, ends = _split_into_chunks(offsets)
    network = gru.train(
        _symbols(data, starts, ends), labels[text_indices], units, steps
    )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its probability ``score``.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties go to the language that sorts first. Only ``text`` is read, and each
    row is scored independently, including duplicates. Empty input returns an empty result.
    """
    labels = np.array([UNDETERMINED, *model.languages], object)

    def predict_batch(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        probs = np.zeros((len(texts), len(labels)))
        if model.languages:
            letter_mask = has_letter(texts).to_numpy(zero_copy_only=False)
            probs[letter_mask, 1:] = model.probabilities(texts.filter(letter_mask))
        return labels[probs.argmax(axis=1)], probs.max(axis=1).round(5).clip(0, 1)

    return with_text_columns(docs, predict_batch, "lang_pred string, score double")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows in ``languages`` (default: any) that score at least ``min_score``, unchanged."""
    row_col = unique_column_name(docs)
    scored_df = identify_languages(
        docs.select("text", F.struct("*").alias(row_col)), model
    )
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return scored_df.filter(is_allowed & (F.col("score") >= min_score)).select(
        f"{row_col}.*"
    )


def _split_into_chunks(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's text index, its start offset and the end offset of its text."""
    chunk_offsets = sizes_to_offsets(-(-np.diff(offsets) // CHUNK_BYTES))
    text_indices = owners(chunk_offsets)
    return (
        text_indices,
        offsets[text_indices] + positions_in_lists(chunk_offsets) * CHUNK_BYTES,
        offsets[text_indices + 1],
    )


def _symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    positions = starts + np.arange(CHUNK_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(gru.PAD)
    )
