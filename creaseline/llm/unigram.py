"""A unigram vocabulary, and a trie that caches the Viterbi state of each prefix."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

WORD_START = "▁"

# A path's cost is packed into one integer: the negated score in millionths in the high bits and the
# token count in the low bits. The minimum thus has the best score, with ties going to fewer tokens.
_SCORE_SCALE = 1_000_000
_TOKEN_BITS = 40
_UNKNOWN_PENALTY = 10.0

_MAX_NODES = 50_000
_MAX_SHARED_CHARS = 256

# Partially matched pieces, as (path cost at the start of the piece, text matched so far).
PartialPieces = list[tuple[int, str]]


@dataclass(frozen=True)
class UnigramModel:
    """Log-probabilities by piece. An out-of-vocabulary character counts as one token, or as one
    token per UTF-8 byte with `byte_fallback`."""

    scores: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "UnigramModel":
        """Load the normal (non-special) pieces from a SentencePiece model file.

        BPE models store merge ranks instead of scores. Zipf's law converts them to probabilities.
        """
        processor = SentencePieceProcessor(model_file=model_file)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            i for i in piece_ids if not any(check(i) for check in special_checks)
        ]
        scores = {processor.id_to_piece(i): processor.get_score(i) for i in normal_ids}
        if all(score.is_integer() for score in scores.values()):
            harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * harmonic)
                for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, any(map(processor.is_byte, piece_ids)))


class _TrieNode:
    """A trie node holding the Viterbi forward state for its prefix."""

    __slots__ = ("cost", "open_pieces", "children", "n_tokens")

    def __init__(self, cost: int, open_pieces: PartialPieces):
        self.cost, self.open_pieces = cost, open_pieces
        self.children: dict[str, _TrieNode] = {}
        self.n_tokens: int | None = None


class PreTokenTrie:
    """Counts the tokens in the most probable segmentation of pre-tokens.

    The forward score of a prefix does not depend on what follows it, so inserting a pre-token
    scores only the characters beyond its longest cached prefix. Memory is bounded by clearing
    the trie when it is full, which adds negligible cost if pre-tokens are sorted.
    """

    def __init__(self, model: UnigramModel):
        self._byte_fallback = model.byte_fallback
        self._unknown = _cost(
            min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        )
        prefixes = (
            piece[:end] for piece in model.scores for end in range(1, len(piece))
        )
        self._piece_costs = dict.fromkeys(prefixes, math.inf)
        self._piece_costs |= {
            piece: _cost(score) + 1 for piece, score in model.scores.items()
        }
        self._root = self._extend(_TrieNode(0, [(0, "")]), WORD_START)
        self.n_nodes = 0

    def insert(self, pre_token: str) -> int:
        """Insert a word and return the token count stored at its terminal node."""
        if self.n_nodes >= _MAX_NODES:
            self._root.children, self.n_nodes = {}, 0
        node = self._root
        for char in pre_token[:_MAX_SHARED_CHARS]:
            if (child := node.children.get(char)) is None:
                child = node.children[char] = self._extend(node, char)
                self.n_nodes += 1
            node = child
        # The rest of a very long word is scored in the same way, but its nodes are not cached.
        for char in pre_token[_MAX_SHARED_CHARS:]:
            node = self._extend(node, char)
        if node.n_tokens is None:
            node.n_tokens = node.cost & ((1 << _TOKEN_BITS) - 1)
        return node.n_tokens

    def _extend(self, prefix: _TrieNode, char: str) -> _TrieNode:
        best_cost = (
            prefix.cost
            + self._unknown
            + (len(char.encode()) if self._byte_fallback else 1)
        )
        open_pieces = []
        for start_cost, piece in prefix.open_pieces:
            piece += char
            if (cost := self._piece_costs.get(piece)) is not None:
                open_pieces.append((start_cost, piece))
                if start_cost + cost < best_cost:
                    best_cost = start_cost + cost
        open_pieces.append((best_cost, ""))
        return _TrieNode(best_cost, open_pieces)


def _cost(score: float) -> int:
    return round(-score * _SCORE_SCALE) << _TOKEN_BITS
