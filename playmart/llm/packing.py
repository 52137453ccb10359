"""Pack documents into fixed-length training sequences, splitting only oversized documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    to_binary_array,
    to_large_string_array,
    sizes_to_offsets,
    owners,
    positions_in_lists,
    iter_text_slices,
)
from playmart.llm.frames import (
    ddl_to_arrow_schema,
    deduplicate_by_key,
    unique_column_name,
    valid_utf8_text,
)
from playmart.llm.packing_plan import Placement, plan_packing, sequences_used
from playmart.llm.tokens import distribute_text_encoder
from playmart.operators.numbering import number_rows
from playmart.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: Path, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian 32-bit integers); other columns are dropped. A null or empty text
    produces one piece containing only the EOS token. Rows with a null id are dropped, and
    duplicate ids keep the maximum text.
    """
    encoder = distribute_text_encoder(docs.sparkSession, tokenizer_path)
    schema = ddl_to_arrow_schema(_PIECES_SCHEMA)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = to_large_string_array(batch["text"])
            for row_slice in iter_text_slices(texts):
                ids, doc_token_offsets = encoder.get()(texts[row_slice], eos_id)
                doc_piece_offsets = sizes_to_offsets(
                    -(-np.diff(doc_token_offsets) // capacity)
                )
                doc_idx = owners(doc_piece_offsets)
                piece_idx = positions_in_lists(doc_piece_offsets)
                offsets = np.append(
                    doc_token_offsets[doc_idx] + piece_idx * capacity, len(ids)
                )
                doc_ids = batch["doc_id"][row_slice].take(doc_idx)
                arrays = [
                    doc_ids,
                    piece_idx,
                    piece_idx * capacity,
                    np.diff(offsets),
                    to_binary_array(ids, offsets),
                ]
                yield pa.record_batch(arrays, schema=schema)

    texts = deduplicate_by_key(docs).select(
        F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int,
    small_fractions: Sequence[float] = (1 / 4, 1 / 3),
    num_groups: int = 256,
) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a ``sequence_id`` and an ``offset``.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; other columns pass through unless an
    output column overwrites them. Offsets are contiguous from 0. Pieces of equal length are placed
    in id order, and duplicate rows are treated as separate pieces. Pieces without a positive
    length are dropped, and a length above ``capacity`` raises ``ValueError``. Empty input returns
    an empty result.

    Packing is global, but only the length histogram (at most ``capacity`` entries) is collected to
    the driver for :func:`plan_packing`. Each piece's rank by length then determines its placement.
    The best size threshold for rounding depends on the corpus, so one plan is built for each value
    in ``small_fractions`` and the plan with the fewest sequences is used.
    """
    # Materialize once to keep row ids stable. Token ids are then shuffled only in the final join.
    row_id_col = unique_column_name(pieces)
    pieces = pieces.drop("sequence_id", "offset").filter(F.col("length") > 0)
    pieces = materialize(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    histogram = dict(
        pieces.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(f"{histogram[capacity + 1]} pieces are longer than {capacity}")
    plans = [
        plan_packing(histogram, capacity, fraction, num_groups)
        for fraction in small_fractions
    ]
    lengths = pieces.select(row_id_col, "doc_id", "piece", "length")
    assignments = _assign_placements(lengths, min(plans, key=sequences_used)).select(
        row_id_col, "sequence_id", "offset"
    )
    return pieces.join(assignments.hint("shuffle_hash"), row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _assign_placements(pieces: DataFrame, placements: list[Placement]) -> DataFrame:
    """Rank the pieces in plan order and join to the plan to get each one's sequence and offset."""
    ranked = number_rows(
        pieces, [F.desc("length"), F.col("doc_id"), F.col("piece")], "rank"
    )
    plan_columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(plan_columns), names=Placement._fields)
    )
    # Safe to broadcast: plan size is bounded by capacity, not corpus size (~10,000 rows for 4,096 tokens).
    joined = ranked.join(F.broadcast(plan), "length").withColumn(
        "nth", F.expr("rank - first_piece")
    )
    return joined.filter("0 <= nth AND nth < pieces").selectExpr(
        "*",
        "first_sequence + nth div each AS sequence_id",
        "first_offset + nth % each * length AS offset",
    )
