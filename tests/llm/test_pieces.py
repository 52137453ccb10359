"""Compare the transducer-based codec with the SentencePiece library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from playmart.llm.arrays import to_large_string_array
from playmart.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from playmart.llm.tokens import resolve_tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_corpus
from tests.support import connect_duckdb, create_df

MODEL = "piece_bpe_32k.model"

# Appending a protobuf field to a model file overrides it, creating variants without retraining.
REMOVE_EXTRA_WHITESPACE = b"\x1a\x02\x20\x01"
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
UNIGRAM = b"\x12\x02\x18\x01"
WORD_MODEL = b"\x12\x02\x18\x03"

# Synthetic symbols that nest, overlap, start a word, or contain text a normaliser would rewrite.
SYMBOLS = ["<turn>", "<turn>=", "\n", "\n\n", "=1", "1.", "▁1", "ﬁＡ", "①"]


def build_tokenizer_pair(*fields):
    model_proto = resolve_tokenizer_file(MODEL).read_bytes() + b"".join(fields)
    return PieceCodec(model_proto), SentencePieceProcessor(model_proto=model_proto)


def user_defined(symbols):
    """Return the protobuf fields that add ``symbols`` to a model as user-defined pieces."""
    pieces = (
        b"\x0a%c%b\x18\x04" % (len(text), text) for text in map(str.encode, symbols)
    )
    return b"".join(b"\x0a%c%b" % (len(piece), piece) for piece in pieces)


def build_nfkc_rules():
    normaliser = SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True
    )
    return normaliser.serialized_model_proto()


def generate_random_texts(count, *extra_parts):
    rng = random.Random(0)
    parts = [
        *"aeinst  \n\t.-=1é日🎉ﬁＡ①▁\u0301\u00a0\u200b\x01",
        "   ",
        " " * 9,
        "ing",
        "the",
        "ll",
    ]
    return [
        "".join(rng.choices([*parts, *extra_parts], k=rng.randrange(25)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "options", ["as given", "squeezed", "no leading space", "nfkc"]
)
def test_encode_and_decode_match_sentencepiece(data_root, options):
    fields = {
        "squeezed": REMOVE_EXTRA_WHITESPACE,
        "no leading space": NO_LEADING_SPACE,
        "nfkc": build_nfkc_rules(),
    }
    codec, reference = build_tokenizer_pair(fields.get(options, b""))
    with connect_duckdb(data_root / "sf0.001") as connection:
        sample = [
            text for (text,) in connection.sql("SELECT text FROM documents").fetchall()
        ]
    texts = [*EDGE_CASE_TEXTS[1:], *generate_random_texts(2000), *sample]

    encoded = codec.encode(to_large_string_array(pa.array(texts)))
    assert encoded.to_pylist() == reference.encode(texts)
    rng = random.Random(1)
    random_ids = [
        rng.choices([*range(3), *range(190, 275), 28705], k=5) for _ in range(2000)
    ]
    ids = [*encoded.to_pylist(), *random_ids]
    assert codec.decode(pa.array(ids)).to_pylist() == list(map(reference.decode, ids))


def test_unigram_selects_highest_scoring_segmentation():
    codec, reference = build_tokenizer_pair(UNIGRAM)
    scores = {
        reference.id_to_piece(n): reference.get_score(n)
        for n in range(259, len(reference))
    }

    def score_paths(text):
        prefixes = (
            text[:end] for end in range(1, len(text) + 1) if text[:end] in scores
        )
        return [
            scores[p] + rest for p in prefixes for rest in score_paths(text[len(p) :])
        ] or [0]

    texts = ["the quick fox", "unbelievably", "naïve café-owner"]
    for ids, text in zip(
        codec.encode(to_large_string_array(pa.array(texts))).to_pylist(), texts
    ):
        assert reference.decode(ids) == text
        assert sum(reference.get_score(ids)) == max(
            score_paths(f" {text}".replace(" ", "▁"))
        )
        assert sum(reference.get_score(ids)) >= sum(
            reference.get_score(reference.encode(text))
        )


@pytest.mark.parametrize("normalised", [False, True])
def test_user_defined_symbols_are_not_split_and_match_sentencepiece(normalised):
    codec, reference = build_tokenizer_pair(
        user_defined(SYMBOLS), build_nfkc_rules() if normalised else b""
    )
    texts = ["a<turn>b", *generate_random_texts(2000, *SYMBOLS, "<tur")]
    encoded = codec.encode(to_large_string_array(pa.array(texts)))
    assert reference.id_to_piece(encoded[0].as_py()) == ["▁a", "<turn>", "b"]
    assert encoded.to_pylist() == reference.encode(texts)
    assert codec.decode(encoded).to_pylist() == list(
        map(reference.decode, encoded.to_pylist())
    )


def test_unigram_prefers_user_defined_symbols():
    # Avoid spaces: a lone space scores -1e9 here, so SentencePiece's 32-bit sums lose precision.
    codec, reference = build_tokenizer_pair(
        UNIGRAM, NO_LEADING_SPACE, user_defined(SYMBOLS)
    )
    texts = ["the<turn>fox", "a<turn>=b", "one\n\ntwo\n", "x=1is1.", "<turn><turn>"]
    assert codec.encode(
        to_large_string_array(pa.array(texts))
    ).to_pylist() == reference.encode(texts)


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="word or character models"):
        build_tokenizer_pair(WORD_MODEL)


def test_document_encode_decode_round_trip(spark):
    docs = documents(spark, generate_corpus(0))
    model = resolve_tokenizer_file(MODEL)
    encoded_df = encode_pieces(docs, model, verify=True).withColumnRenamed(
        "text", "given"
    )
    rows = decode_pieces(encoded_df, model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.text == (row.given or "").replace("▁", " ")
        assert row.round_trip == (row.text == (row.given or ""))
    assert (
        decode_pieces(encode_pieces(documents(spark, {}), model), model).collect() == []
    )


def test_decode_handles_null_control_and_out_of_range_ids(spark):
    ids_df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([1, 2],), ([None, -1, 32_000],)]
    )
    texts = [
        row.text
        for row in decode_pieces(ids_df, resolve_tokenizer_file(MODEL)).collect()
    ]
    assert texts == ["", "", "", " ⁇ " * 3]
