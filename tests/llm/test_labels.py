"""Unit tests and held-out accuracy tests for language identification and toxicity scoring."""

from __future__ import annotations

import math
from itertools import accumulate
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import gru, queries
from playmart.llm.folding import fold_words, get_spelling_variants
from playmart.llm.frames import sample_balanced_by_label
from playmart.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from playmart.llm.language_spans import find_language_spans
from playmart.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpus import documents, generate_corpus
from tests.support import create_df


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    return train_language_model(docs.filter(~queries.is_held_out()))


@pytest.fixture(scope="module")
def held_out(spark, sample_dir, model):
    docs = queries.read_table(spark, sample_dir, "documents")
    return identify_languages(docs.filter(queries.is_held_out()), model).collect()


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.GRUWeights(
        *(array.astype(float) for array in gru.init_weights(3, 4, rng))
    )
    symbols = rng.integers(0, 5, (7, 6))
    labels = rng.integers(0, 3, 6)
    symbols[4:, 0] = gru.PAD
    _, gradients = gru.compute_loss_and_gradient(network, symbols, labels)
    for name, gradient in gradients._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        perturbed = (
            network._replace(**{name: getattr(network, name) + delta})
            for delta in (step, -step)
        )
        loss_plus, loss_minus = (
            gru.compute_loss_and_gradient(weights, symbols, labels)[0]
            for weights in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_weights(2, 4, np.random.default_rng(0))

    def predict_middle(*symbols):
        return gru.predict_position_probabilities(network, np.array(symbols)[:, None])[
            1, 0, 0
        ]

    assert predict_middle(1, 2, 3, gru.PAD, gru.PAD) == pytest.approx(
        predict_middle(1, 2, 3), abs=1e-6
    )
    assert (
        len({predict_middle(1, 2, 3), predict_middle(9, 2, 3), predict_middle(1, 2, 9)})
        == 3
    )


def test_language_id_is_accurate_on_held_out_documents_and_uses_full_text(
    spark, model, held_out
):
    assert fmean(row.lang_pred == row.lang for row in held_out) >= 0.98

    top_text_by_lang = {
        row.lang: row.text for row in sorted(held_out, key=lambda row: row.score)
    }
    english, french = (
        (top_text_by_lang[lang] * 5000)[:50_000] for lang in ("en", "fr")
    )
    edge_cases = documents(
        spark, {1: None, 2: "", 3: "12 !! 🎉", 4: english + french * 3, 5: english}
    )
    predictions = identify_languages(edge_cases, model).collect()
    assert [
        row.lang_pred for row in predictions
    ] == "und und und fr en en und en".split()
    assert [row.score for row in predictions[:4]] == pytest.approx(
        [0, 0, 0, 0.75], abs=0.1
    )
    assert (
        filter_by_language(edge_cases, model, ["fr"]).collect()
        == edge_cases.filter("doc_id = 4").collect()
    )


def test_spans_detect_language_boundaries(spark, model, held_out):
    english, french = (
        " ".join(row.text for row in held_out if row.lang == lang and row.score > 0.9)[
            :3000
        ]
        for lang in ("en", "fr")
    )
    # Make the text long enough to be labelled in multiple chunks.
    text = (english + french) * 15
    [row] = find_language_spans(
        create_df(spark, "text string", [(text,)]), model
    ).collect()
    predicted = [span.lang for span in row.languages for _ in range(span.length)]
    expected = (["en"] * len(english) + ["fr"] * len(french)) * 15
    assert (
        fmean(pred == label for pred, label in zip(predicted, expected, strict=True))
        >= 0.97
    )


def test_spans_cover_texts_with_letters_without_gaps_or_overlaps(spark, model):
    docs = documents(spark, generate_corpus(0))
    rows = find_language_spans(docs, model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        expected_length = len(row.text) if any(map(str.isalpha, row.text or "")) else 0
        boundaries = list(
            accumulate((span.length for span in row.languages), initial=0)
        )
        assert boundaries == [*(span.start for span in row.languages), expected_length]
        assert all(span.length > 0 and 0 <= span.score <= 1 for span in row.languages)
    no_letters = find_language_spans(documents(spark, {1: None, 2: "12"}), model)
    assert not any(row.languages for row in no_letters.collect())
    assert find_language_spans(documents(spark, {}), model).collect() == []


def test_language_model_json_round_trip(model):
    restored = LanguageModel.from_json(model.to_json())
    assert restored.languages == model.languages
    for actual, expected in zip(restored.network, model.network):
        np.testing.assert_array_equal(actual, expected, strict=True)
    assert LanguageModel.from_json(LanguageModel([], None).to_json()) == ([], None)


def test_language_is_undetermined_without_training_labels(spark):
    rows = [(1, "abc", None), (2, None, "en")]
    docs = create_df(spark, "doc_id bigint, text string, lang string", rows)
    model = train_language_model(docs)
    assert {
        (row.lang_pred, row.score) for row in identify_languages(docs, model).collect()
    } == {("und", 0)}
    assert identify_languages(documents(spark, {}), model).collect() == []
    assert [row.languages for row in find_language_spans(docs, model).collect()] == [
        [],
        [],
    ]


def test_balanced_sample_is_bounded_and_keeps_rare_labels(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "'' AS text", "id % 100 = 0 AS label"
    )
    labels = [row.label for row in sample_balanced_by_label(df, df, 100).collect()]
    assert (len(labels), sum(labels)) == (100, 30)


# The toxic terms and their obfuscated spellings below are synthetic test data.
@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ＩＤＩＯＴ",
        "ídíöt",
        "id\u200biot",
        "idiot$$$",
    ],
)
def test_obfuscated_spellings_are_normalized(disguised):
    assert "an idiot yes" in get_spelling_variants(
        " ".join(fold_words(f"an {disguised}, yes!!"))
    )
    assert Lexicon({"idiot": 1, "idiòt": 1}).score(disguised)[1] == ["idiot"]


def test_lexicon_handles_word_boundaries_stems_exceptions_and_text_length():
    lexicon = Lexicon(
        {"ass": 1, "trash": 1, "lose*": 0.5, "shut up": 2}, ["trash can", "loses"]
    )
    assert lexicon.score("class 455 assets; the Trash-can loses its lid")[1] == []
    assert lexicon.score("a trash can for tr4sh, 1osers. SHUT\nUP") == (
        pytest.approx(1 - math.exp(-3.5 / 0.58)),
        ["lose*", "shut up", "trash"],
    )
    assert 0 < lexicon.score("word " * 100_000 + "trash")[0] < 0.01


def test_lexicon_json_round_trip():
    lexicon = Lexicon({"trash": 1, "crétin*": 0.5}, ["trash can"])
    text = "a trash can for crétins"
    assert Lexicon.from_json(lexicon.to_json()).score(text) == lexicon.score(text)
    assert Lexicon.from_json('{"weights": {"trash": 1}}').score(text)[1] == ["trash"]


def test_learn_lexicon_finds_toxic_term_and_benign_exception(spark):
    texts = [f"you snarg and r{n}x" for n in range(60)]
    texts += [f"you friend and c{n}x" for n in range(60)]
    texts += ["the snarg beetle flies", "one snarg beetle crawls", None]
    docs = create_df(spark, "doc_id bigint, text string", enumerate(texts))
    labels = docs.select(
        "doc_id", F.expr("if(doc_id = 70, NULL, int(doc_id < 60)) AS toxic")
    )
    lexicon = learn_lexicon(docs, labels.union(labels))
    assert lexicon.score("what a sn4rg")[0] > 0.5
    assert lexicon.score("you and a snarg beetle snarl")[0] == 0


def test_every_row_is_scored_even_without_labels(spark):
    docs = documents(spark, generate_corpus(0))
    lexicon = learn_lexicon(docs, create_df(spark, "doc_id bigint, toxic int", []))
    assert [row.score for row in score_toxicity(docs, lexicon).collect()] == [
        0
    ] * docs.count()
    assert score_toxicity(documents(spark, {}), lexicon).collect() == []


def test_toxicity_is_accurate_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = queries.read_table(spark, folder, "labels")
    rows = (
        queries.toxicity(spark, folder)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert fmean(row.predicted for row in rows if row.toxic) >= 0.95
    assert fmean(row.predicted for row in rows if not row.toxic) <= 0.01
