"""Tokenize batches of texts, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_large_string_array,
    sizes_to_offsets,
    flatten_list_array,
    get_text_buffers,
)

Built = TypeVar("Built")

# Number of chunks whose token ids each worker caches, using about 50 MB.
CHUNK_CACHE_SIZE = 1_000_000
_CHUNKS_PER_CALL = 4096

_LATIN_LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]

# Chunking is enabled only if it leaves the tokenizer's output for this text unchanged.
_PROBE_TEXT = (
    "It's 1,234.5 km,\nisn't it?  Yes:\n\n\tcafé, au Lait!\r\nA.B. é  x; (y) 日本 . "
)


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class WorkerResource(Generic[Built]):
    """A resource built lazily from a broadcast vocabulary file, once per Python worker."""

    def __init__(
        self, spark: SparkSession, path: Path, build: Callable[[bytes], Built]
    ) -> None:
        self._shipped = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})
        self._build = build

    def get(self) -> Built:
        # Cache in the broadcast value, which a worker keeps across tasks and releases with the job.
        cache = self._shipped.value
        if "built" not in cache:
            cache["built"] = self._build(cache["file"])
        return cache["built"]


class ChunkEncoder:
    """Split texts at guaranteed token boundaries and encode only the chunks that aren't cached.

    ``find_boundaries`` marks the bytes that can start a chunk, and ``encode`` returns each chunk's
    token ids.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], list[list[int]]],
        capacity: int = CHUNK_CACHE_SIZE,
    ) -> None:
        self._cuts = find_boundaries
        self._encode = encode
        self._capacity = capacity
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array with per-text offsets."""
        data, text_offsets = get_text_buffers(texts)
        is_boundary = np.append(self._cuts(data), True)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, token_offsets = flatten_list_array(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        # Arrow's allocator would otherwise retain several stale copies of the chunk cache.
        pa.default_memory_pool().release_unused()
        return ids, token_offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def _ids_of(self, chunks: pa.LargeBinaryArray) -> pa.ListArray:
        input_idx = pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(chunks), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._chunks) + np.arange(len(misses))
        self._remember(chunks.take(misses))
        self._uses[cache_idx] += 1
        ids = self._ids.take(cache_idx)
        if len(self._chunks) > self._capacity:
            self._forget_least_used()
        return ids

    def _remember(self, chunks: pa.LargeBinaryArray) -> None:
        id_arrays = [self._ids]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL].cast(pa.large_string())
            ids = self._encode(batch.to_numpy(zero_copy_only=False).tolist())
            flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
            id_arrays.append(
                to_list_array(flat_ids, sizes_to_offsets(list(map(len, ids))))
            )
        self._ids = pa.concat_arrays(id_arrays)
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._uses = np.append(self._uses, np.zeros(len(chunks), np.int32))

    def _forget_least_used(self) -> None:
        n_evicted = len(self._uses) - self._capacity * 3 // 4
        retained_idx = np.sort(np.argsort(self._uses, kind="stable")[n_evicted:])
        self._chunks, self._ids = self._chunks.take(retained_idx), self._ids.take(
            retained_idx
        )
        self._uses = self._uses[retained_idx]


class TextEncoder:
    """Encode full texts to the same ids as ``tokenizers``, without adding special tokens."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join(
            [_PROBE_TEXT, *(token.content for token in added_tokens), _PROBE_TEXT]
        )
        self._spelling = self._letter_forms()
        self._is_word = re.compile(
            f" ?[a{''.join(map(chr, self._spelling))}]+"
        ).fullmatch
        self._spelling[ord(" ")] = "".join(self._pre_tokens(" a"))[:-1]
        self._chunked = ChunkEncoder(_find_word_boundaries, self._encode_chunks)
        if (
            self._chunked(to_large_string_array(pa.array([probe])))[0].tolist()
            != self._encode([probe])[0]
        ):
            self._chunked = ChunkEncoder(
                lambda data: np.zeros(len(data), bool), self._encode, 0
            )

    def __call__(
        self, texts: pa.LargeStringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, with ``end_id`` appended to each text."""
        ids, offsets = self._chunked(texts)
        return np.insert(ids, offsets[1:], end_id).astype("<u4"), offsets + np.arange(
            len(offsets)
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """Encode chunks, passing plain words directly to the tokenizer's model for a 4x speedup."""
        tokenize = self._tokenizer.model.tokenize
        word_mask = list(map(self._is_word, chunks))
        fallback_ids = iter(
            self._encode(
                [chunk for chunk, is_word in zip(chunks, word_mask) if not is_word]
            )
        )
        return [
            (
                [t.id for t in tokenize(chunk.translate(self._spelling))]
                if is_word
                else next(fallback_ids)
            )
            for chunk, is_word in zip(chunks, word_mask)
        ]

    def _letter_forms(self) -> dict[int, str]:
        """Map each Latin letter that doesn't split a word to its normalized, pre-tokenized form."""
        pre_tokens = {
            letter: self._pre_tokens(f"a{letter}a") for letter in _LATIN_LETTERS
        }
        return {
            ord(letter): parts[0][1:-1]
            for letter, parts in pre_tokens.items()
            if len(parts) == 1
        }

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def distribute_text_encoder(
    spark: SparkSession, tokenizer_path: Path
) -> WorkerResource[TextEncoder]:
    """Broadcast a ``tokenizers`` JSON file so that each worker can build its own encoder."""

    def build_encoder(tokenizer_json: bytes) -> TextEncoder:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return TextEncoder(tokenizer_json)

    return WorkerResource(spark, tokenizer_path, build_encoder)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a new chunk.

    Boundaries fall before a word's leading space, between a letter and a following punctuation
    mark or newline, and after a single newline.
    """
    # UTF-8 lead bytes C3 to DF cover U+00C0 to U+07FF, none of which is whitespace. Characters
    # with lead byte C3 are letters, except for the signs × and ÷.
    is_visible = ((data > 0x20) & (data < 0x7F)) | ((data >= 0xC3) & (data <= 0xDF))
    lower = data | 0x20
    ends_letter = (lower >= ord("a")) & (lower <= ord("z"))
    ends_letter[1:] |= (data[:-1] == 0xC3) & (lower[1:] != 0xB7)
    is_delimiter = np.logical_or.reduce([data == byte for byte in b".,;:!?\n"])
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:] |= ends_letter[:-1] & is_delimiter[1:]
    is_boundary[2:] |= (
        is_visible[:-2]
        & (data[1:-1] == ord("\n"))
        & (ends_letter[2:] | (data[2:] == 0xC3))
    )
    return is_boundary
