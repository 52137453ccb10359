"""Bit masks of any length, held as arrays of 64-bit words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BitMaskOps:
    """Expressions on masks of so many ``bits``. They spell out each word, and so get compiled."""

    bits: int

    def of_group(self, bit: str) -> Column:
        """The aggregate mask of a group's values of ``bit``."""
        return self._array(
            f"bit_or(if({bit} div 64 = {{n}}, shiftleft(1L, {bit} % 64), 0))"
        )

    def common(self, one: str, other: str) -> Column:
        """The bits that both masks have."""
        return self._array(f"{one}[{{n}}] & {other}[{{n}}]")

    def count(self, *masks: str, lowest: str = "0") -> Column:
        """How many bits, from number ``lowest`` up, all these masks have."""

        def in_word(n: int) -> Column:
            word = " & ".join(f"{mask}[{n}]" for mask in masks)
            shifted = f"shiftrightunsigned({word}, greatest({lowest} - {64 * n}, 0))"
            return F.expr(f"if({lowest} < {64 * (n + 1)}, bit_count({shifted}), 0)")

        return _balanced_sum([in_word(n) for n in self._words])

    def _array(self, word: str) -> Column:
        return F.array(*(F.expr(word.format(n=n)) for n in self._words)).cast(
            "array<bigint>"
        )

    @property
    def _words(self) -> range:
        return range(-(-self.bits // 64))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """A balanced sum, whose depth stays small however many terms there are."""
    if len(terms) <= 1:
        return terms[0] if terms else F.lit(0)
    return _balanced_sum(terms[::2]) + _balanced_sum(terms[1::2])
