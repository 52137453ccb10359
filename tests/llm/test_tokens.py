"""Test chunked encoding, the token store and sequence packing against full-text tokenization."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playmart.llm.arrays import to_large_string_array
from playmart.llm.packing import assemble_sequences, tokenize_and_split, pack
from playmart.llm.packing_plan import (
    group_lengths_linearly,
    plan_packing,
    sequences_used,
)
from playmart.llm.perfect_hash import hash_to_cells, find_pilots, hash_to_slots
from playmart.llm.token_store import TokenStore, write_token_store
from playmart.llm.tokens import ChunkEncoder, TextEncoder, resolve_tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_corpus
from tests.support import create_df, settings

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


@cache
def tokenizer(name):
    return Tokenizer.from_file(str(resolve_tokenizer_file(name)))


def encode_full_text(name, text, eos_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def listed(ids, offsets):
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    parts = [*"aZsé ß.,!?;:'\n\t\r19<|>^~Σİ日\u0301\u00a0\u0085\u2028"]
    parts += [*"  \n×÷ÉǅŉẞɏÿK", "ll", "<|endoftext|>"]
    encoder = TextEncoder(resolve_tokenizer_file(name).read_bytes())
    for _ in range(3):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(parts, k=20)) for _ in range(1000)),
        ]
        encoded = listed(*encoder(to_large_string_array(pa.array(texts)), 7))
        assert encoded == [encode_full_text(name, text, 7) for text in texts]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_latin_characters_match_full_text_encoding_at_every_word_position(name):
    texts = [f"{c} {c}{c}b, b{c}.\n{c}b'{c}" for c in map(chr, range(0x300))]
    encoder = TextEncoder(resolve_tokenizer_file(name).read_bytes())
    encoded = listed(*encoder(to_large_string_array(pa.array(texts)), 7))
    assert encoded == [encode_full_text(name, text, 7) for text in texts]


def test_falls_back_to_full_text_encoding_when_chunking_is_unsafe():
    config = json.loads(resolve_tokenizer_file(BYTE_BPE).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    config = json.dumps(config)
    text = "One, two.\nThree"
    expected = Tokenizer.from_str(config).encode(text, add_special_tokens=False).ids
    encoded = TextEncoder(config.encode())(to_large_string_array(pa.array([text])), 0)
    assert listed(*encoded) == [[*expected, 0]]


def test_full_cache_evicts_rare_chunks_and_retains_frequent_ones():
    cache_misses = Counter()

    def encode(chunks):
        cache_misses.update(chunks)
        return [[int(chunk)] for chunk in chunks]

    encoder = ChunkEncoder(lambda data: data == ord(" "), encode, capacity=8)
    for number in [*range(1, 30), 1]:
        assert listed(*encoder(to_large_string_array(pa.array([f" 0 {number}"])))) == [
            [0, number]
        ]
    assert (cache_misses[" 0"], cache_misses[" 1"]) == (1, 2)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 50_000])
def test_hash_is_perfect_and_minimal(size):
    keys = np.arange(size) * 7 - 5
    pilots = find_pilots(keys)[hash_to_cells(keys, size)]
    assert sorted(hash_to_slots(keys, pilots, size)) == list(range(size))


def test_token_store_returns_all_documents_and_ignores_unknown_keys(spark, tmp_path):
    texts = generate_corpus(0)
    store_dir = str(tmp_path / "token store")
    expected = {
        doc_id: encode_full_text(BYTE_BPE, texts[doc_id], 0) for doc_id in sorted(texts)
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            documents(spark, texts), store_dir, resolve_tokenizer_file(BYTE_BPE), 0, 50
        )
    store = TokenStore(store_dir)

    shards = [np.fromfile(path, store.id_type).tolist() for path in store.shard_files()]
    assert len(shards) > 1
    assert sum(shards, []) == sum(expected.values(), [])
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(store.get(doc_id) is None for doc_id in range(6000, 6300))
    assert sorted(row.doc_id for row in store.keys(spark).collect()) == list(expected)

    lookup_ids = random.Random(0).sample(list(expected), 120)
    keys_df = create_df(
        spark,
        "doc_id bigint",
        [(key,) for key in [*lookup_ids, lookup_ids[0], 6000, None]],
    )
    offsets = dict(zip(expected, accumulate(map(len, expected.values()), initial=0)))
    actual = sorted(
        (*row[:3], unpack_token_ids(row.ids)) for row in store.lookup(keys_df).collect()
    )
    assert actual == [
        (n, offsets[n], len(expected[n]), expected[n]) for n in sorted(lookup_ids)
    ]


@pytest.mark.parametrize("texts", [{}, {5: None}])
def test_token_store_allows_empty_input_and_widens_dtype_for_large_ids(
    spark, tmp_path, texts
):
    docs = documents(spark, texts)
    store = write_token_store(
        docs, str(tmp_path), resolve_tokenizer_file(BYTE_BPE), 70_000
    )
    rows = store.lookup(create_df(spark, "doc_id bigint", [(5,)])).collect()
    assert [unpack_token_ids(row.ids) for row in rows] == [[70_000]] * len(texts)
    assert store.get(6) is None


def test_linear_grouping_builds_equal_sized_groups_and_rounds_lengths_up():
    groups = group_lengths_linearly({10: 3, 11: 1, 12: 2, 20: 2, 30: 1}, 3)
    assert groups == {10: {10: 3}, 12: {11: 1, 12: 2}, 30: {20: 2, 30: 1}}


@pytest.mark.parametrize("seed", range(30))
def test_packing_plan_places_every_piece_once_without_gaps(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 300])
    lengths = sorted(
        (rng.randint(1, capacity) for _ in range(rng.randrange(600))), reverse=True
    )
    plan = plan_packing(
        Counter(lengths), capacity, rng.choice([0.1, 0.25]), rng.choice([1, 5, 40])
    )
    sequences, placed_pieces = defaultdict(list), []
    for placement in plan:
        for i in range(placement.pieces):
            sequence, slot = divmod(i, placement.each)
            offset = placement.first_offset + slot * placement.length
            sequences[placement.first_sequence + sequence].append(
                (offset, placement.length)
            )
            placed_pieces.append((placement.first_piece + i, placement.length))
    assert sorted(placed_pieces) == list(enumerate(lengths))
    assert len(sequences) == sequences_used(plan)
    for pieces in sequences.values():
        offsets, sizes = zip(*sorted(pieces))
        assert (*offsets, min(sum(sizes), capacity)) == tuple(
            accumulate(sizes, initial=0)
        )


def test_configuration_packing_finds_optimum_missed_by_best_fit():
    billion = 10**9
    histogram = {51: 6 * billion, 27: 6 * billion, 26: 6 * billion, 23: 12 * billion}
    assert sequences_used(plan_packing(histogram, 100, 1, 1)) == 11 * billion
    assert sequences_used(plan_packing(histogram, 100, 0.2, 5)) == 9 * billion


def test_packing_preserves_all_tokens_with_high_fill_rate(spark):
    texts, capacity = generate_corpus(1), 512
    expected = {
        doc_id: encode_full_text(WORD_BPE, text, 1) for doc_id, text in texts.items()
    }
    pieces_df = tokenize_and_split(
        documents(spark, texts), resolve_tokenizer_file(WORD_BPE), 1, capacity
    )
    packed_df = pack(pieces_df.withColumn("offset", pieces_df["piece"]), capacity)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }

    rebuilt = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        assert row.start == row.piece * capacity == len(rebuilt[row.doc_id])
        rebuilt[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert rebuilt == expected
    total_tokens = sum(map(len, expected.values()))
    assert sum(map(len, sequences.values())) == total_tokens
    assert max(map(len, sequences.values())) == capacity
    assert len(sequences) <= 1.03 * total_tokens / capacity


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack(
            tokenize_and_split(
                documents(spark, {}), resolve_tokenizer_file(WORD_BPE), 1, 8
            ),
            8,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="longer than 8"):
        pack(
            create_df(spark, "doc_id bigint, piece int, length bigint", [(1, 0, 9)]), 8
        )
