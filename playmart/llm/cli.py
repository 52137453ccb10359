"""Command-line entry point for the operators: ``python -m playmart.llm <command> INPUT OUTPUT ...``.

Each command reads one Parquet table and writes a new table, model file or token store. Outputs are
never overwritten: if the output path exists, the command fails before doing any work.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from playmart.llm.fingerprints import fingerprint_texts
from playmart.llm.jaccard import drop_near_duplicates
from playmart.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from playmart.llm.language_spans import find_language_spans
from playmart.llm.lines import remove_repeated_lines
from playmart.llm.packing import assemble_sequences, tokenize_and_split, pack
from playmart.llm.pieces import decode_pieces, encode_pieces
from playmart.llm.search import build_index, quantise, search_index
from playmart.llm.substrings import remove_repeated_passages
from playmart.llm.token_store import write_token_store
from playmart.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from playmart.session import build_session
from playmart.sources.files import Location

# Takes the input table. Returns the output table, or None if it writes the output itself.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = build_session(options.master)
    if Location(spark, options.output).exists():
        parser.error(f"{options.output} exists already")
    result_df = options.command(spark.read.parquet(options.input), options)
    if result_df is not None:
        result_df.write.parquet(options.output)


def _learn_languages(docs: DataFrame, options: Namespace) -> None:
    """Train a language model on the text and lang of the documents."""
    model = train_language_model(
        docs, options.sample, units=options.units, steps=options.steps
    )
    Location(docs.sparkSession, options.output).write_text(model.to_json())


def _identify_languages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add each document's language, or the spans of each language in it."""
    model = LanguageModel.from_json(
        Location(docs.sparkSession, options.model).read_text()
    )
    return (
        find_language_spans(docs, model)
        if options.spans
        else identify_languages(docs, model)
    )


def _learn_lexicon(docs: DataFrame, options: Namespace) -> None:
    """Learn a toxicity lexicon from labelled documents."""
    lexicon = learn_lexicon(docs, docs.sparkSession.read.parquet(options.labels))
    Location(docs.sparkSession, options.output).write_text(lexicon.to_json())


def _score_toxicity(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add each document's toxicity, and the terms that caused it."""
    lexicon = Lexicon.from_json(
        Location(docs.sparkSession, options.lexicon).read_text()
    )
    return score_toxicity(docs, lexicon)


def _dedup_lines(docs: DataFrame, options: Namespace) -> DataFrame:
    """Delete the lines that occurred earlier."""
    return remove_repeated_lines(docs, options.min_run)


def _dedup_passages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Cut passages that occur more than once."""
    return remove_repeated_passages(docs, options.window, options.keep_first)


def _dedup_documents(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the first of each group of near duplicates."""
    return drop_near_duplicates(docs, options.words, options.threshold)


def _fingerprint(docs: DataFrame, options: Namespace) -> DataFrame:
    """Give each document a signature of its weighted words."""
    return fingerprint_texts(docs, samples=options.samples)


def _index_vectors(vectors: DataFrame, options: Namespace) -> DataFrame:
    """Build a search index of embeddings."""
    return build_index(quantise(vectors, options.scale))


def _search(queries: DataFrame, options: Namespace) -> DataFrame:
    """Find each embedding's best matches in an index."""
    index_df = queries.sparkSession.read.parquet(options.index)
    return search_index(index_df, quantise(queries, options.scale), options.top)


def _encode_pieces(docs: DataFrame, options: Namespace) -> DataFrame:
    """Replace each text by its SentencePiece ids."""
    return encode_pieces(docs, options.tokenizer).drop("text")


def _decode_pieces(rows: DataFrame, options: Namespace) -> DataFrame:
    """Replace SentencePiece ids by their text."""
    return decode_pieces(rows, options.tokenizer).drop("ids")


def _pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    chunks_df = tokenize_and_split(
        docs, options.tokenizer, options.end_id, options.length
    )
    return assemble_sequences(pack(chunks_df, options.length))


def _store_tokens(docs: DataFrame, options: Namespace) -> None:
    """Write raw token shards with an index by document."""
    write_token_store(docs, options.output, options.tokenizer, options.end_id)


def _build_parser() -> ArgumentParser:
    common_args, scale_args, tokenizer_args, eos_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    common_args.add_argument("input", help="Parquet table")
    common_args.add_argument("output", help="new folder or file")
    common_args.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    scale_args.add_argument(
        "--scale", type=float, default=64, help="factor before rounding down"
    )
    tokenizer_args.add_argument(
        "--tokenizer", type=Path, required=True, help="vocabulary file"
    )
    eos_args.add_argument(
        "--end-id", type=int, required=True, help="token after each document"
    )

    parser = ArgumentParser(prog="playmart.llm")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_args, *parents], help=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    learn_parser = add_command("learn-languages", _learn_languages)
    learn_parser.add_argument(
        "--sample", type=int, default=4000, help="documents to learn from"
    )
    learn_parser.add_argument(
        "--units", type=int, default=8, help="size of the network's state"
    )
    learn_parser.add_argument("--steps", type=int, default=250, help="training steps")
    identify_parser = add_command("identify-languages", _identify_languages)
    identify_parser.add_argument(
        "--model", required=True, help="file from learn-languages"
    )
    identify_parser.add_argument(
        "--spans", action="store_true", help="label the parts of each text"
    )
    add_command("learn-lexicon", _learn_lexicon).add_argument(
        "--labels", required=True, help="Parquet table of doc_id and toxic"
    )
    add_command("score-toxicity", _score_toxicity).add_argument(
        "--lexicon", required=True, help="JSON file of weights and exceptions"
    )
    add_command("dedup-lines", _dedup_lines).add_argument(
        "--min-run", type=int, default=1
    )
    passages_parser = add_command("dedup-passages", _dedup_passages)
    passages_parser.add_argument(
        "--window", type=int, default=35, help="words in the shortest passage"
    )
    passages_parser.add_argument(
        "--keep-first", action="store_true", help="spare the first occurrence"
    )
    documents_parser = add_command("dedup-documents", _dedup_documents)
    documents_parser.add_argument(
        "--words", type=int, default=5, help="words in a shingle"
    )
    documents_parser.add_argument(
        "--threshold", type=float, default=0.8, help="least Jaccard similarity"
    )
    add_command("fingerprint", _fingerprint).add_argument(
        "--samples", type=int, default=64
    )
    add_command("index-vectors", _index_vectors, scale_args)
    search_parser = add_command("search", _search, scale_args)
    search_parser.add_argument(
        "--index", required=True, help="table from index-vectors"
    )
    search_parser.add_argument(
        "--top", type=int, default=20, help="matches for each query"
    )
    add_command("encode-pieces", _encode_pieces, tokenizer_args)
    add_command("decode-pieces", _decode_pieces, tokenizer_args)
    add_command("pack", _pack, tokenizer_args, eos_args).add_argument(
        "--length", type=int, default=4096
    )
    add_command("store-tokens", _store_tokens, tokenizer_args, eos_args)
    return parser
