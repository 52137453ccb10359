"""SentencePiece encoding and decoding of documents, using shortest-path search over transducers."""

from __future__ import annotations

import codecs
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    to_list_array,
    flatten_list_array,
    iter_slices_by_size,
    get_text_buffers,
)
from playmart.llm.frames import with_text_columns
from playmart.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_MARK,
    TEXT_PIECE_TYPES,
    Piece,
    read_piece_model,
)
from playmart.llm.tokens import ChunkEncoder, WorkerResource
from playmart.llm.transducers import Normaliser, Segmenter

# Maps each surrogate that "surrogateescape" produces for an invalid byte to U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece ``.model`` file."""

    def __init__(self, model_bytes: bytes) -> None:
        self._model = model = read_piece_model(model_bytes)
        self._normalise = Normaliser(model)
        segmenter = Segmenter(model)
        self._segment = ChunkEncoder(
            segmenter.cuts, lambda chunks: list(map(segmenter.shortest_path, chunks))
        )
        # The extra final entry is used for all out-of-vocabulary ids.
        surfaces = [*map(self._surface, model.pieces), model.unknown_surface.encode()]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._leads_word = [
            p.kind in TEXT_PIECE_TYPES and p.text[0] == SPACE_MARK for p in model.pieces
        ]
        self._leads_word.append(False)

    def encode(self, texts: pa.LargeStringArray) -> pa.ListArray:
        normalised = pa.array(
            map(self._normalise, texts.to_pylist()), pa.large_string()
        )
        return to_list_array(*self._segment(normalised))

    def decode(self, encoded: pa.ListArray) -> pa.StringArray:
        ids, row_offsets = flatten_list_array(encoded)
        oov_id = len(self._model.pieces)
        ids = np.where((ids >= 0) & (ids < oov_id), ids, oov_id).astype(np.int32)
        data, byte_offsets = get_text_buffers(self._surfaces.take(ids))
        texts = []
        for start, end in pairwise(row_offsets):
            start_byte = byte_offsets[start] + self._added_spaces(ids[start:end])
            # Split at control pieces so that bytes on either side never combine into one character.
            control_offsets = byte_offsets[start:end][
                np.diff(byte_offsets[start : end + 1]) == 0
            ]
            byte_ranges = pairwise(
                [
                    start_byte,
                    *control_offsets[control_offsets > start_byte],
                    byte_offsets[end],
                ]
            )
            texts.append(
                "".join(_decode_utf8(data[low:high]) for low, high in byte_ranges)
            )
        return pa.array(texts, pa.string())

    def _surface(self, piece: Piece) -> bytes:
        if piece.kind == BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        if piece.kind in TEXT_PIECE_TYPES:
            return piece.text.replace(SPACE_MARK, " ").encode()
        return b"" if piece.kind == CONTROL else self._model.unknown_surface.encode()

    def _added_spaces(self, ids: Iterable[int]) -> int:
        """Count the leading spaces in these pieces that were added by the normaliser."""
        model, num_spaces = self._model, 0
        for piece_id in ids:
            surface = self._surfaces[piece_id].as_py()
            if self._leads_word[piece_id] and (
                model.adds_leading_space or model.squeezes_spaces
            ):
                num_spaces += 1
                surface = surface[model.squeezes_spaces :]
            if surface:
                break
        return num_spaces


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return codecs.decode(data)
    except UnicodeDecodeError:
        return codecs.decode(data, errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def encode_pieces(docs: DataFrame, model_path: Path, verify: bool = False) -> DataFrame:
    """Encode each full text into an ``ids`` column with a unigram or BPE SentencePiece model.

    With ``verify``, also decode the ids and add a ``round_trip`` column indicating whether the
    result matches the text. It is false where normalisation is lossy, as for a literal "▁".
    Null and empty texts produce no ids. Only ``text`` is read, and rows are encoded independently,
    including duplicates. Empty input returns an empty result.
    """
    codec = WorkerResource(docs.sparkSession, model_path, PieceCodec)

    def encode(texts: pa.LargeStringArray) -> list[pa.Array]:
        ids = codec.get().encode(texts)
        return [ids, pc.equal(codec.get().decode(ids), texts)] if verify else [ids]

    output_schema = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    return with_text_columns(docs, encode, output_schema)


def decode_pieces(df: DataFrame, model_path: Path) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    Null or empty arrays decode to an empty string, and control pieces produce no text. Null and
    out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    codec = WorkerResource(df.sparkSession, model_path, PieceCodec)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        byte_sizes = 4 * pc.list_value_length(ids).fill_null(0).to_numpy()
        chunks = [
            codec.get().decode(ids[row_slice])
            for row_slice in iter_slices_by_size(byte_sizes)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return df.withColumn("text", decode("ids"))
