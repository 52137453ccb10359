"""String expressions for names, labels and user agents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_text(text: Column | str) -> Column:
    """Trim and lower-case ``text``. Accents are preserved, so matching stays accent-sensitive."""
    return F.lower(F.trim(text))


def title_case(text: Column) -> Column:
    """Upper-case the first letter of each run of letters, and lower-case the others.

    Unlike ``initcap``, this also starts a word after a hyphen, an underscore or a digit.
    """
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, _capitalise), "")


def _capitalise(word: Column) -> Column:
    return F.concat(F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2))))


def parse_user_agent_app(user_agent: Column) -> Column:
    """Extract ``App`` from ``App/1.2 (Device; System)``, defaulting to ``unknown``."""
    return _extract_user_agent_field(user_agent, r"^([^/]*)")


def parse_user_agent_device(user_agent: Column) -> Column:
    """Extract ``Device`` from ``App/1.2 (Device; System)``, defaulting to ``unknown``."""
    return _extract_user_agent_field(user_agent, r"\(([^;)]*)")


def _extract_user_agent_field(user_agent: Column, pattern: str) -> Column:
    field = F.trim(F.regexp_extract(F.replace(user_agent, F.lit('"')), pattern, 1))
    return F.coalesce(F.nullif(field, F.lit("")), F.lit("unknown"))
