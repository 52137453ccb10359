"""Queries that run each operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``toxic``)
and ``embeddings`` (``vec_id``, ``embedding``). Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.jaccard import JaccardJoin
from playmart.llm.language import identify_languages, train_language_model
from playmart.llm.lines import remove_repeated_lines
from playmart.llm.packing import tokenize_and_split, pack
from playmart.llm.pieces import encode_pieces
from playmart.llm.search import quantise, search_top_k
from playmart.llm.substrings import remove_repeated_passages
from playmart.llm.token_store import write_token_store
from playmart.llm.tokens import resolve_tokenizer_file
from playmart.llm.toxicity import learn_lexicon, score_toxicity
from playmart.sources.scratch import create_scratch_folder

SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1

# Allowlist of benign phrases containing a word that is an insult in other contexts.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of documents held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's placement and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows; return per-document word counts and a hash of the kept text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return remove_repeated_passages(docs, window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
        "removed",
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each one back through the store's index."""
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs,
        create_scratch_folder(spark),
        resolve_tokenizer_file("byte_bpe_50k.json"),
        0,
    )
    return (
        store.lookup(store.keys(spark))
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines across documents, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training split's labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = score_toxicity(docs, learn_lexicon(docs, labels, HARMLESS_PHRASES))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches across all embeddings for each one whose id is divisible by 20."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), scale=64)
    return search_top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_pieces(
        docs, resolve_tokenizer_file("piece_bpe_32k.model"), verify=True
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "round_trip")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, words=4, threshold=0.85).components()
