"""Test the operator CLI, including reuse of saved models and indexes by later commands."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm.cli import main
from playmart.llm.token_store import TokenStore
from playmart.llm.tokens import resolve_tokenizer_file

# The two languages and the toxic term are synthetic.
TEXTS = [f"aba bab abba snarg a{n}b" for n in range(8)] + [
    f"zyz yzzy z{n}y" for n in range(8)
]
LANGUAGES = ["ab"] * 8 + ["zy"] * 8


@pytest.fixture
def table(tmp_path):
    """Provide a helper that writes columns as a Parquet table and returns its path."""

    def write_table(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return tmp_path / name

    return write_table


@pytest.fixture
def docs(table):
    return table("docs", doc_id=range(len(TEXTS)), text=TEXTS, lang=LANGUAGES)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a CLI command and returns its output path."""

    def run_command(command, source, *options):
        main([str(arg) for arg in (command, source, tmp_path / command, *options)])
        return tmp_path / command

    return run_command


def values(path, column, order="doc_id"):
    return pq.read_table(path).sort_by(order)[column].to_pylist()


def test_identify_languages_uses_saved_model(run, docs):
    model = run("learn-languages", docs, "--steps", 20)
    assert (
        values(run("identify-languages", docs, "--model", model), "lang_pred")
        == LANGUAGES
    )


def test_score_toxicity_uses_saved_lexicon(run, docs, table):
    toxic = [int("snarg" in text) for text in TEXTS]
    labels = table("labels", doc_id=range(len(TEXTS)), toxic=toxic)
    lexicon = run("learn-lexicon", docs, "--labels", labels)
    scores = values(run("score-toxicity", docs, "--lexicon", lexicon), "score")
    assert [int(score >= 0.3) for score in scores] == toxic


def test_search_uses_saved_index(run, table):
    vectors = table(
        "vectors", vec_id=[1, 2, 3], embedding=[[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]]
    )
    queries = table("queries", vec_id=[9], embedding=[[0.0, 1.0]])
    results = run(
        "search", queries, "--index", run("index-vectors", vectors), "--top", 2
    )
    assert values(results, "vec_id", order="rank") == [2, 3]


def test_dedup_commands_can_be_chained(run, table):
    docs = table("docs", doc_id=[1, 2, 3], text=["a b c\nmenu", "menu\nd", "e a b c"])
    deduped_lines = run("dedup-lines", docs, "--min-run", 1)
    deduped_passages = run(
        "dedup-passages", deduped_lines, "--window", 3, "--keep-first"
    )
    assert values(deduped_passages, "text") == ["a b c\nmenu", "d", "e"]


def test_duplicates_share_fingerprint_and_dedup_keeps_first(run, table):
    docs = table("docs", doc_id=[1, 2, 3], text=["a b", "c d", "a b"])
    first, other, duplicate = values(
        run("fingerprint", docs, "--samples", 4), "fingerprint"
    )
    assert first == duplicate != other
    assert values(run("dedup-documents", docs), "doc_id") == [1, 2]


def test_encode_decode_pieces_round_trip(run, docs):
    tokenizer_args = "--tokenizer", resolve_tokenizer_file("piece_bpe_32k.model")
    encoded = run("encode-pieces", docs, *tokenizer_args)
    assert values(run("decode-pieces", encoded, *tokenizer_args), "text") == TEXTS


def test_packed_sequences_match_token_store(run, docs):
    options = "--tokenizer", resolve_tokenizer_file("byte_bpe_50k.json"), "--end-id", 0
    store = TokenStore(str(run("store-tokens", docs, *options)))
    sequences = pq.read_table(run("pack", docs, *options, "--length", 64)).to_pylist()
    assert sorted(doc for row in sequences for doc in row["doc_ids"]) == list(
        range(len(TEXTS))
    )
    for row in sequences:
        assert row["ids"] == b"".join(
            store.get(doc).astype("<u4") for doc in row["doc_ids"]
        )


def test_rejects_existing_output_path(spark, docs, capsys):
    with pytest.raises(SystemExit):
        main(["dedup-lines", str(docs), str(docs)])
    assert "exists already" in capsys.readouterr().err
    assert values(docs, "text") == TEXTS
