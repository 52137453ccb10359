"""A SentencePiece model as a cascade of finite-state transducers over the tropical semiring.

Composing the text with the stages below gives a lattice whose shortest path yields the token ids.

* The *normaliser* is sequential: composing it with a text produces a single string.
* The *lexicon* is the closure of the piece trie, with a fallback arc for every out-of-vocabulary
  character. In a unigram model, a piece's arc weight is its negative log probability.
* The *adjacency automaton* tracks the previous piece. A sequence is a valid BPE encoding if and
  only if each adjacent pair, encoded in isolation, gives that same pair (Berglund, Martens and van
  der Merwe, "Constructing a BPE Tokenization DFA", 2024). Those pairs have weight 0 and all others
  infinity, so the shortest path is exactly the BPE encoding. Its arcs are computed lazily.

User-defined symbols pass through the normaliser unchanged. A unigram model gives them lower weights
than any other piece. In a BPE model every path must include them, matched leftmost-longest.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from itertools import pairwise
from math import inf

import numpy as np

from playmart.llm.piece_model import (
    BPE,
    BYTE,
    SPACE_MARK,
    TEXT_PIECE_TYPES,
    UNKNOWN,
    PieceModel,
)

# In a unigram model, an unknown character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# A user-defined symbol scores this much for each byte after its first.
_SYMBOL_BONUS = 0.1
_ADJACENCY_CACHE_SIZE = 500_000


class Normaliser:
    """Applies the model's normalisation rules, longest match first, and its whitespace options."""

    def __init__(self, model: PieceModel) -> None:
        self._leading = " " if model.adds_leading_space else ""
        self._squeezes = model.squeezes_spaces
        # Binary layout of the rules: trie size, byte-level double-array trie, replacement strings.
        trie_size = int.from_bytes(model.rules[:4], "little")
        self._units = np.frombuffer(model.rules[4 : 4 + trie_size], "<u4").tolist()
        self._outputs = model.rules[4 + trie_size :]
        self._symbols = re.compile(
            _longest_match_pattern(model.user_symbols()).encode()
        )

    def __call__(self, text: str) -> str:
        """Return the normalised text, with plain spaces instead of the whitespace marker."""
        if not text:
            return ""
        if self._units:
            text = self._rewrite(text.encode()).decode()
        if not self._squeezes:
            return self._leading + text.replace(SPACE_MARK, " ")
        collapsed = re.sub(" +", " ", text).lstrip(" ")
        return (self._leading + collapsed.replace(SPACE_MARK, " ")).rstrip(" ")

    def _rewrite(self, data: bytes) -> bytes:
        units, result, start = self._units, bytearray(), 0
        while start < len(data):
            if symbol := self._symbols.match(data, start):
                result += symbol[0]
                start = symbol.end()
                continue
            output = data[start : start + 1]
            end = start + 1
            state = _trie_offset(units[0])
            for pos in range(start, len(data)):
                unit = units[state ^ data[pos]]
                if unit & 0x800000FF != data[pos]:
                    break
                state ^= data[pos] ^ _trie_offset(unit)
                if unit & 0x100:
                    offset = units[state] & 0x7FFFFFFF
                    output = self._outputs[offset : self._outputs.index(0, offset)]
                    end = pos + 1
            result += output
            start = end
        return bytes(result)


def _trie_offset(unit: int) -> int:
    return (unit >> 10) << (8 if unit & 0x200 else 0)


def _longest_match_pattern(texts: Iterable[str]) -> str:
    """Build a regex capturing the longest match among ``texts``; with none, it never matches."""
    alternatives = "|".join(map(re.escape, sorted(texts, key=len, reverse=True)))
    return f"({alternatives or '(?!)'})"


class Segmenter:
    """Segments text into pieces using the lexicon composed with the adjacency automaton."""

    def __init__(self, model: PieceModel) -> None:
        indexed = list(enumerate(model.pieces))
        self._ids = {
            p.text.replace(SPACE_MARK, " "): i
            for i, p in indexed
            if p.kind in TEXT_PIECE_TYPES
        }
        self._byte_ids = {
            int(p.text[1:-1], 16): i for i, p in indexed if p.kind == BYTE
        }
        self._unknown_id = next(i for i, piece in indexed if piece.kind == UNKNOWN)
        self._byte_fallback = model.byte_fallback

        scores = {
            text: model.pieces[piece_id].score for text, piece_id in self._ids.items()
        }
        symbols = [symbol.replace(SPACE_MARK, " ") for symbol in model.user_symbols()]
        scores |= {
            symbol: _SYMBOL_BONUS * (len(symbol.encode()) - 1) for symbol in symbols
        }
        is_bpe = model.algorithm == BPE
        self._forced = (
            re.compile(_longest_match_pattern(symbols)) if is_bpe and symbols else None
        )
        self._neighbours = _AdjacencyAutomaton(scores if is_bpe else None)
        self._fallback_weight = (
            0.0 if is_bpe else _UNKNOWN_PENALTY - min(scores.values())
        )
        # Trie states are keyed by prefix. Each complete piece has an arc back to the start state.
        self._exits = {
            text[:end]: inf for text in scores for end in range(2, len(text))
        }
        self._exits |= {
            text: 0.0 if is_bpe else -score for text, score in scores.items()
        }

        self._inside_piece = np.zeros((256, 256), bool)
        self._inside_piece[:, 0x80:0xC0] = True
        for left, right in {
            pair for text in scores for pair in pairwise(text.encode())
        }:
            self._inside_piece[left, right] = True
        if not model.byte_fallback:
            unknown_bytes = [
                byte for byte in range(256) if byte > 0x7F or chr(byte) not in scores
            ]
            self._inside_piece[np.ix_(unknown_bytes, unknown_bytes)] = True

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes of normalised text that start a piece on every path."""
        return np.append(True, ~self._inside_piece[data[:-1], data[1:]])[: len(data)]

    def shortest_path(self, text: str) -> list[int]:
        """Return the token ids on the shortest path through a normalised text's lattice."""
        if self._forced is None:
            return self._free_path(text)
        first, *rest = self._forced.split(text)
        ids = self._free_path(first)
        for symbol, segment in zip(rest[::2], rest[1::2]):
            ids += [self._ids[symbol], *self._free_path(segment)]
        return ids

    def _free_path(self, text: str) -> list[int]:
        """Return the token ids on the shortest path through a segment with no forced symbols."""
        exit_weights = self._exits
        adjacency = self._neighbours
        size = len(text)
        # The lattice is acyclic, so one left-to-right Viterbi pass suffices. One backpointer per
        # position is enough, as BPE allows only one path to reach it.
        distance = [0.0] + [inf] * size
        last_piece = [""] * (size + 1)
        for start, piece in enumerate(text):
            prefix_cost = distance[start]
            prev_piece = last_piece[start]
            end = start + 1
            weight = exit_weights.get(piece, self._fallback_weight)
            while weight is not None:
                if (
                    prefix_cost + weight < distance[end]
                    and adjacency[prev_piece, piece]
                ):
                    distance[end], last_piece[end] = prefix_cost + weight, piece
                if end == size:
                    break
                end += 1
                piece = text[start:end]
                weight = exit_weights.get(piece)

        reversed_ids: list[int] = []
        while size:
            piece = last_piece[size]
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            elif self._byte_fallback:
                reversed_ids += (
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                )
            elif reversed_ids[-1:] != [self._unknown_id]:
                reversed_ids.append(self._unknown_id)
            size -= len(piece)
        return reversed_ids[::-1]


class _AdjacencyAutomaton(dict):
    """Caches whether one piece may follow another. Without merge scores, all pairs are allowed."""

    def __init__(self, scores: dict[str, float] | None) -> None:
        super().__init__()
        self._scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if self._scores is None:
            return True
        if len(self) >= _ADJACENCY_CACHE_SIZE:
            self.clear()
        is_allowed = self._merged("".join(pair)) == [piece for piece in pair if piece]
        self[tuple(map(sys.intern, pair))] = is_allowed
        return is_allowed

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == -inf:
                break
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts
