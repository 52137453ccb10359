"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. All but the last preserve the input columns.
Null text is treated as empty and is filtered out in the first stage. From the second stage on, rows
with a null id are dropped, and rows with the same id are treated as one document. Empty input
produces empty output.

Run with ``spark-submit corpus_pipeline.py DATA OUTPUT``. Rerun it to resume an interrupted job.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.frames import column
from playmart.llm.jaccard import drop_near_duplicates
from playmart.llm.language import filter_by_language, train_language_model
from playmart.llm.lines import remove_repeated_lines
from playmart.llm.packing import tokenize_and_split, pack
from playmart.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS
from playmart.llm.stages import run_stages
from playmart.llm.substrings import remove_repeated_passages
from playmart.llm.tokens import resolve_tokenizer_file
from playmart.session import build_session
from playmart.sources.scratch import create_scratch_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the corpus and keep documents mostly in one known language."""
    return filter_by_language(docs, train_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, whether single or consecutive, keeping the first occurrence."""
    return _apply_text_removal(docs, remove_repeated_lines)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining duplicate passages of 35 or more words."""
    return _apply_text_removal(docs, remove_repeated_passages)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in 4,096-token sequences."""
    chunks = tokenize_and_split(
        docs, resolve_tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pack(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("jaccard_join", jaccard_join),
    ("substring_dedup", substring_dedup),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, writing each result to shared storage."""
    return spark.read.parquet(
        prepare_corpus(spark, sf_dir, create_scratch_folder(spark))
    )


def prepare_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> str:
    """Run the stages not yet written to ``output_dir`` and return the path of the packed output."""
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(spark, f"{sf_dir}/documents.parquet", stages, output_dir)


def main() -> None:
    """Prepare a corpus, logging the rows after each stage, and print the result's path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the stages' results")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    print(prepare_corpus(build_session(), args.data, args.output))


def _apply_text_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``remove_fn`` to the text and drop the documents it empties, preserving the schema."""
    other_columns = F.struct(*(column(name) for name in docs.columns if name != "text"))
    cleaned = remove_fn(docs.select("doc_id", "text", other_columns.alias("others")))
    cleaned = cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text")}
    output_columns = [
        (
            updated_columns[name].cast(dtype)
            if name in updated_columns
            else F.col("others")[name]
        )
        for name, dtype in docs.dtypes
    ]
    return cleaned.select(*output_columns).toDF(*docs.columns)


if __name__ == "__main__":
    main()
