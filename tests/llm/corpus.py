"""Small synthetic corpora covering edge cases for the operators."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Column names that collide with output and intermediate columns, plus one that needs quoting.
COLLIDING_COLUMNS_DDL = (
    "block int, score string, carried string, n_removed string, size string, `a.b` int"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "12 345 !!",
    "no\u00a0break\u2003here \x1c nor\x00here",
    "Ünï cödé e\u0301 ΟΔΟΣ. 日本語 🎉🎉 \ufeff",
    "  leading,  doubled\n\n\n and trailing. \n",
    "it's <|endoftext|> don't 'll ▁mark▁ <s> <0x41>",
    "w" * 5000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words with occasional line breaks."""
    separators = [" "] * 8 + ["\n", "  "]
    return "".join(
        f"w{rng.randrange(vocabulary)}{rng.choice(separators)}"
        for _ in range(num_words)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions or deletions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], [f"e{rng.randrange(3)}"]])
    return " ".join(words)


def generate_corpus(seed: int) -> dict[int, str | None]:
    """Generate edge-case, unique, (near-)duplicate, periodic, long and overlapping texts by id."""
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    base = generate_text(rng, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 80,
        "a\nb\n" * 30,
        generate_text(rng, 30_000),
        base.upper(),
    ]
    texts += [generate_text(rng, rng.randrange(1, 150)) for _ in range(40)]
    texts += [generate_text(rng, rng.randrange(1, 60), vocabulary=2) for _ in range(20)]
    texts += [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(70)]
    for _ in range(30):
        shared = passage[rng.randrange(60) : -rng.randrange(1, 120)]
        texts.append(
            f"{generate_text(rng, rng.randrange(30))} {shared} {generate_text(rng, rng.randrange(30))}"
        )
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 5000), len(texts) - 2)]
    rng.shuffle(ids)
    return dict(zip(ids, texts))


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Create a DataFrame of the texts with colliding column names.

    Unless ``texts`` is empty, also add a duplicate row, a duplicate id and a null id.
    """
    rows = [
        (doc_id, text, 1, "kept", "kept", "old", None, 7)
        for doc_id, text in texts.items()
    ]
    if rows:
        rows += [rows[-1], (rows[-1][0], None), (None, rows[-1][1])]
    return create_df(
        spark, f"doc_id bigint, text string, {COLLIDING_COLUMNS_DDL}", rows
    )
