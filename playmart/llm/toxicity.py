"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on normalized text.

The score is ``1 - exp(-evidence)``, where evidence is the total match weight per hundred words, so
one offensive word has little effect on a long text. Matches inside an exception phrase are ignored.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate, chain
from math import expm1, fsum

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.folding import fold_words, get_spelling_variants
from playmart.llm.frames import (
    ddl_to_arrow_schema,
    sample_balanced_by_label,
    with_text_columns,
)
from playmart.sources.scratch import materialize

# Added to every word count so that a single match doesn't inflate the score of a very short text.
SMOOTHING_WORDS = 50

# Candidate terms are whole words and stems of these lengths. Each must reach a minimum number of
# toxic documents and a minimum share of its total frequency in toxic documents.
_STEM_LENGTHS = range(3, 9)
_MIN_DOCUMENTS = 2
_MIN_TOXIC_SHARE = 0.6
# Fitting parameters: baseline evidence per text, to account for labels that no term explains; the
# L1 penalty on weights; and the weight below which a term is pruned.
_BASE_EVIDENCE = 0.005
_WEIGHT_PENALTY = 1.0
_MIN_WEIGHT = 0.02
_EM_ITERATIONS = 200


class Lexicon:
    """Weighted words, phrases and stems (``idiot*``), with exception phrases that suppress matches.

    Entries are normalized the same way as texts. Entries with the same normalized form use the
    highest of their weights. An unaccented entry also matches accented text.
    """

    def __init__(
        self, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> None:
        if any(weight < 0 for weight in weights.values()):
            raise ValueError(
                "A weight can't be negative; list harmless phrases as exceptions"
            )
        self.weights = dict(weights)
        self.exceptions = list(exceptions)
        self._automaton = ahocorasick.Automaton()
        terms = [(term, term) for term in sorted(weights, key=weights.get)]
        for entry, term in [*terms, *((phrase, None) for phrase in self.exceptions)]:
            if words := fold_words(entry):
                pattern = " " + " ".join(words) + ("" if entry.endswith("*") else " ")
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def score(self, text: str) -> tuple[float, list[str]]:
        """Return the text's score from 0 to 1 and the sorted terms that contributed to it."""
        words = fold_words(text)
        terms = self._matches(f" {' '.join(words)} ") if len(self._automaton) else []
        evidence = fsum(self.weights[term] for term in terms) / _length_norm(len(words))
        return 0 - expm1(-evidence), sorted(set(terms))

    def to_json(self) -> str:
        """Serialize the lexicon to JSON, one entry per line, for review, editing and reuse."""
        payload = {"weights": self.weights, "exceptions": self.exceptions}
        return json.dumps(payload, ensure_ascii=False, indent=2)

    @classmethod
    def from_json(cls, text: str) -> Lexicon:
        """Load a lexicon from a JSON object with ``weights`` by term and optional ``exceptions``."""
        payload = json.loads(text)
        return cls(payload["weights"], payload.get("exceptions", ()))

    def _matches(self, normalized_text: str) -> list[str]:
        hits = chain.from_iterable(
            map(self._automaton.iter, get_spelling_variants(normalized_text))
        )
        matches = {(end - size, end, term) for end, (size, term) in hits}
        exception_spans = sorted(
            (start, end) for start, end, term in matches if term is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return [
            term
            for start, end, term in matches
            if max_ends[bisect_right(starts, start)] < end
        ]


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each full text, and the contributing ``terms``.

    Null and empty texts score 0. Only ``text`` is read, and every row is scored independently,
    including duplicates. Empty input gives an empty result.
    """

    def score_batch(texts: pa.LargeStringArray) -> list[list]:
        return list(map(list, zip(*map(lexicon.score, texts.to_pylist()))))

    return with_text_columns(docs, score_batch, "score double, terms array<string>")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Iterable[str] = (),
    max_documents: int = 6000,
    max_terms: int = 5000,
) -> Lexicon:
    """Learn terms, weights and exceptions from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Samples at most ``max_documents`` labelled documents, about half of them toxic, and fits weights
    for the ``max_terms`` most common words and stems that occur mostly in toxic ones. Unigrams and
    bigrams that match a term but occur only in clean documents are added to ``exceptions``. Null
    labels are ignored, conflicting labels resolve to toxic, and empty ``labels`` yield no terms.
    """
    labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    # Deduplicate by text, since duplicates would make all of their words look predictive.
    sample = sample_balanced_by_label(docs, labels, max_documents).repartition(
        n_partitions, "text"
    )
    sample = sample.groupBy("text").agg(F.max("label").alias("toxic"))
    sample = materialize(sample.withColumn("doc", F.xxhash64("text"))).repartition(
        n_partitions, "doc"
    )
    weights = _fit_weights(_candidate_term_frequencies(sample, max_terms))
    return Lexicon(
        weights, [*exceptions, *_find_harmless_phrases(sample, set(weights), max_terms)]
    )


def _length_norm(n_words: int) -> float:
    return (n_words + SMOOTHING_WORDS) / 100


def _matching_terms(word: str) -> dict[str, int]:
    """Map each candidate term matching a normalized word to the next character's code point.

    Whole-word terms map to 0.
    """
    terms = {}
    for variant in sorted(get_spelling_variants(f"{word} ")):
        terms[variant[:-1]] = 0
        for length in range(_STEM_LENGTHS.start, min(_STEM_LENGTHS.stop, len(variant))):
            terms[f"{variant[:length]}*"] = ord(variant[length])
    return terms


def _term_frequencies(text: str) -> list[tuple[str, int, float]]:
    words, rates = fold_words(text), Counter()
    for word, count in Counter(words).items():
        rate = count / _length_norm(len(words))
        for term_key in _matching_terms(word).items():
            rates[term_key] += rate
    return [(*term_key, rate) for term_key, rate in rates.items()]


def _candidate_term_frequencies(sample: DataFrame, max_terms: int) -> pa.Table:
    """Return each candidate ``term``'s ``rate`` per toxic ``doc`` and ``total`` over the sample."""

    def explode_term_rates(df: DataFrame) -> DataFrame:
        extracted = _with_extracted_list(
            df, _term_frequencies, "struct<term: string, next: int, rate: double>"
        )
        return extracted.select("doc", "toxic", F.inline("found"))

    toxic_rates = materialize(explode_term_rates(sample.filter("toxic")))
    toxic_stats = toxic_rates.groupBy("term").agg(
        F.count_distinct("doc").alias("documents"),
        F.sum("rate").alias("in_toxic"),
        # Require multiple continuations per stem, or "pathetic" alone would make "path" toxic.
        F.expr("min(next) = 0 OR min(next) < max(next)").alias("branches"),
    )
    toxic_stats = toxic_stats.filter(
        F.col("branches") & (F.col("documents") >= _MIN_DOCUMENTS)
    )
    clean_stats = (
        explode_term_rates(sample.filter("NOT toxic"))
        .groupBy("term")
        .agg(F.sum("rate").alias("in_clean"))
    )
    total = F.col("in_toxic") + F.zeroifnull("in_clean")
    predictive_terms = toxic_stats.join(clean_stats, "term", "left").filter(
        F.col("in_toxic") > _MIN_TOXIC_SHARE * total
    )
    candidates = predictive_terms.orderBy(F.desc("documents"), "term").limit(max_terms)
    candidate_rates = toxic_rates.join(F.broadcast(candidates), "term")
    return candidate_rates.select("doc", "term", "rate", total.alias("total")).toArrow()


def _fit_weights(term_rates: pa.Table) -> dict[str, float]:
    """Fit term weights by maximizing the L1-penalized log-likelihood of the labels.

    Uses expectation-maximization: responsibility for each toxic label is split among the document's
    terms in proportion to their evidence, so a word that merely co-occurs with toxic terms loses
    its weight to them.
    """
    terms, term_idx = np.unique(term_rates["term"].to_numpy(), return_inverse=True)
    doc_idx = np.unique(term_rates["doc"].to_numpy(), return_inverse=True)[1]
    rate, total, weights = (
        term_rates["rate"].to_numpy(),
        np.zeros(len(terms)),
        np.ones(len(terms)),
    )
    total[term_idx] = term_rates["total"].to_numpy()
    for _ in range(_EM_ITERATIONS):
        scores = -np.expm1(
            -np.bincount(doc_idx, weights[term_idx] * rate) - _BASE_EVIDENCE
        )
        weights *= np.bincount(term_idx, rate / scores[doc_idx]) / (
            total + _WEIGHT_PENALTY
        )
    return {
        t: round(w, 3)
        for t, w in zip(terms.tolist(), weights.tolist())
        if w >= _MIN_WEIGHT
    }


def _find_harmless_phrases(sample: DataFrame, terms: set[str], limit: int) -> list[str]:
    """Return matching unigrams and bigrams that occur in several clean texts and no toxic ones."""

    def extract_matching_ngrams(text: str) -> list[str]:
        words = fold_words(text)
        matched = {
            word for word in set(words) if not terms.isdisjoint(_matching_terms(word))
        }
        positions = [pos for pos, word in enumerate(words) if word in matched]
        spans = [
            (max(pos - a, 0), pos + b)
            for pos in positions
            for a, b in ((0, 1), (0, 2), (1, 1))
        ]
        return list({" ".join(words[start:end]) for start, end in spans})

    extracted = _with_extracted_list(sample, extract_matching_ngrams, "string")
    phrase_stats = extracted.select(
        "toxic", F.explode("found").alias("phrase")
    ).groupBy("phrase")
    phrase_stats = phrase_stats.agg(
        F.count("*").alias("documents"), F.max("toxic").alias("toxic")
    )
    harmless = phrase_stats.filter(
        ~F.col("toxic") & (F.col("documents") >= _MIN_DOCUMENTS)
    )
    return [
        row.phrase
        for row in harmless.orderBy(F.desc("documents"), "phrase").take(limit)
    ]


def _with_extracted_list(
    df: DataFrame, extract: Callable[[str], list], element_type: str
) -> DataFrame:
    """Add an array column ``found`` with the result of applying ``extract`` to each text."""
    output_schema = f"found array<{element_type}>"
    [arrow_type] = ddl_to_arrow_schema(output_schema).types

    def extract_batch(texts: pa.LargeStringArray) -> list[pa.ChunkedArray]:
        # Convert to Arrow one text at a time to avoid holding millions of Python objects per batch.
        arrays = [pa.array([extract(text)], arrow_type) for text in texts.to_pylist()]
        return [pa.chunked_array(arrays)]

    return with_text_columns(df, extract_batch, output_schema)
