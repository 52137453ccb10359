"""Text fingerprinting by consistent weighted sampling (Ioffe, ICDM 2010), using only Spark built-ins.

For each sample and term, ``r`` and ``c`` are drawn from Gamma(2, 1) and ``beta`` from U(0, 1), with
a seed that is independent of the document. With ``t = floor(ln(weight) / r + beta)``, the term's
score is ``ln(c) - r * (t - beta + 1)``. The sample is the minimum score, which identifies its term
and ``t``. Two texts match on a sample with probability equal to their generalised Jaccard
similarity: the sum of per-term minimum weights divided by the sum of per-term maximum weights.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import column

# At this width, two different samples collide with probability 1 in 65,536.
HEX_DIGITS_PER_SAMPLE = 4

# Gamma variates come from a lookup table of 2 ** 14 quantiles, saving three logarithms per score.
_QUANTILE_BITS = 14


def damped_count(count: Column) -> Column:
    """Return the sublinear term frequency ``1 + ln(count)``, so common words don't dominate."""
    return 1 + F.log(count)


def fingerprint_texts(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = 64,
    weigh: Callable[[Column], Column] = damped_count,
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of each full text, as ``samples`` hex-digit groups.

    Terms are lowercased words, and ``weigh`` maps a term's count to a positive weight. Terms are
    counted and sampled map-side, so at most one row per document is shuffled.
    Keep ``samples`` below ``spark.sql.codegen.maxFields`` so that whole-stage codegen applies.

    Null and blank texts all get the fingerprint of the empty term. Rows with equal keys, including
    null keys, are merged using each term's maximum weight, so duplicate rows have no effect. Other
    columns are dropped. Empty input returns an empty result.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms_df = _count_terms(
        docs.select(*map(column, keys), "text").toDF(*key_aliases, "text"), key_aliases
    )

    quantiles = gamma_quantiles(1 << _QUANTILE_BITS)
    terms_df = terms_df.select(
        *key_aliases,
        "term",
        F.log(weigh(F.col("count"))).alias("log_weight"),
        _lookup_table(quantiles).alias("gamma"),
        _lookup_table(np.log(quantiles)).alias("log_gamma"),
    )
    min_scores = [
        F.expr(f"min({_sample_score_sql(sample_index)})")
        for sample_index in range(samples)
    ]
    sampled_df = terms_df.groupBy(*key_aliases).agg(F.array(*min_scores).alias("bids"))
    hex_samples = F.transform(
        "bids",
        lambda score: F.lpad(
            _hex_digits(F.xxhash64(score)), HEX_DIGITS_PER_SAMPLE, "0"
        ),
    )
    return sampled_df.select(*key_aliases, F.array_join(hex_samples, "")).toDF(
        *keys, "fingerprint"
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate similarity as the fraction of matching samples in two fingerprints."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(HEX_DIGITS_PER_SAMPLE))
    width = F.lit(HEX_DIGITS_PER_SAMPLE)
    matches = F.filter(
        starts, lambda start: left.substr(start, width) == right.substr(start, width)
    )
    return F.size(matches) / F.size(starts)


def gamma_quantiles(count: int) -> np.ndarray:
    """Return the Gamma(2, 1) quantiles at the midpoints of ``count`` equal-probability bins."""
    # Newton's method on the logarithm of the survival function, (1 + x) * exp(-x).
    target = -np.log1p(-(np.arange(count) + 0.5) / count)
    x = target + np.sqrt(2 * target)
    for _ in range(8):
        x -= (x - np.log1p(x) - target) * (1 + x) / x
    return x


def _count_terms(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Return each text's ``term`` hashes and their ``count`` by run-length encoding sorted hashes."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s"), "")
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    docs = docs.select(*keys, hashes.alias("terms"))
    is_boundary = "i = 0 OR i >= size(terms) OR terms[i] != terms[i - 1]"
    boundaries = F.expr(
        f"filter(sequence(0, greatest(size(terms), 1)), i -> {is_boundary})"
    )
    runs_df = docs.withColumn("edges", boundaries).select(
        "*",
        F.posexplode(F.slice("edges", 1, F.size("edges") - 1)).alias("run", "first"),
    )
    term_sql = "zeroifnull(get(terms, first)) AS term"
    count_sql = "edges[run + 1] - first AS count"
    return runs_df.selectExpr(*keys, term_sql, count_sql)


def _lookup_table(values: np.ndarray) -> Column:
    constant = F.from_json(F.lit(json.dumps(values.round(5).tolist())), "array<float>")
    # The condition is always true. It stops Spark from inlining the constant at every use.
    return F.when(F.col("count") > 0, constant)


def _sample_score_sql(sample_index: int) -> str:
    hash_sql = f"xxhash64(term ^ {sample_index}L)"
    mask = (1 << _QUANTILE_BITS) - 1
    r = f"double(get(gamma, int({hash_sql} & {mask})))"
    log_c = f"get(log_gamma, int(shiftright({hash_sql}, {_QUANTILE_BITS}) & {mask}))"
    beta = f"(shiftrightunsigned({hash_sql}, 32) * {2.0**-32}D)"
    return f"{log_c} - {r} * (floor(log_weight / {r} + {beta}) - {beta} + 1)"


def _hex_digits(value: Column) -> Column:
    return F.lower(F.hex(value.bitwiseAND(16**HEX_DIGITS_PER_SAMPLE - 1)))
