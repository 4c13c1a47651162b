"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Each state represents a history and has an arc for every token observed after it in training. Any
other token takes the failure arc, which applies the backoff weight and drops the history's oldest
token (Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models", 2003). Only the part of the automaton reachable by one batch of texts is built.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from creaseline.llm.words import GOLDEN_GAMMA, factorize_hashes, mix64

# End-of-text token, also the history of the next text's first token. It cannot equal any word.
_BOUNDARY = b" "
_EMPTY_CONTEXT = 0


@dataclass(frozen=True)
class Smoothing:
    """Parameters of an interpolated n-gram model up to `order`, with add-one smoothed unigrams.

    P(w | h) = (c(h w) + a P(w | h')) / (c(h) + a), where h' is h without its oldest token. Witten
    and Bell (1991) set `a` to the number of distinct tokens that follow h. Here it is estimated
    with Heaps' law as `variety * c(h) ** growth`, so all weights depend only on counts.
    """

    order: int = 3
    variety: float = 8.0
    growth: float = 0.8

    def backoff(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the probability mass assigned to the lower-order model; 1 for unseen histories."""
        return self.variety / (history_counts ** (1 - self.growth) + self.variety)


class TokenBatch:
    """Concatenated token hashes for a batch of texts: each text's lowercase words, then a boundary."""

    def __init__(self, texts: Iterable[bytes]):
        tokenized = ([*text.lower().split(), _BOUNDARY] for text in texts)
        hashed = [
            np.fromiter(map(xxh3_64_intdigest, seq), np.uint64, len(seq))
            for seq in tokenized
        ]
        self.hashes = np.concatenate(hashed)
        self.lengths = np.array(list(map(len, hashed)))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hashes of the n-grams of each length up to `order`.

        An n-gram never extends back past the boundary token that precedes its text.
        """
        keys = self.hashes
        is_valid = np.ones(len(self.hashes), bool)
        for length in range(1, order + 1):
            if length > 1:
                keys = mix64(np.roll(keys, 1) * GOLDEN_GAMMA + self.hashes)
            if length > 2:
                is_valid = np.roll(is_valid, 1)
                is_valid[self.starts] = False
            yield np.flatnonzero(is_valid), keys[is_valid]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.starts)


class BackoffAutomaton:
    """Automaton restricted to the states and arcs reachable by a batch, with log10 weights.

    `counts` holds, for each n-gram length, the training counts of the batch's distinct n-grams in
    ascending hash order. `n_outcomes` is the add-one smoothing denominator: training token count +
    vocabulary size + 1. Arc ids follow n-gram ids, so `labels` gives each token's unigram arc.
    """

    def __init__(
        self,
        tokens: TokenBatch,
        counts: Sequence[np.ndarray],
        n_outcomes: int,
        smoothing: Smoothing,
    ):
        arcs = []
        failures = [(np.zeros(1, np.int32), np.zeros(1))]
        # Id of the (n-1)-gram ending at each position. Initially there is only the empty n-gram.
        prev_ids = np.zeros(len(tokens.hashes), np.int32)
        states = np.full(1, _EMPTY_CONTEXT, np.int32)
        probs = None
        n_states = 1
        # For each token, track the arc of the longest n-gram that ends there and has an arc.
        self._taken = np.zeros_like(prev_ids)
        self._starts = tokens.starts
        n_arcs = 0
        for length, (positions, keys) in enumerate(tokens.ngrams(smoothing.order), 1):
            freqs = counts[length - 1]
            ngram_ids = np.zeros_like(prev_ids)
            ngram_ids[positions] = codes = factorize_hashes(keys)[1]
            example_pos = np.empty(len(freqs), np.int32)
            example_pos[codes] = positions
            history = prev_ids[example_pos - 1]
            suffix = prev_ids[example_pos]
            if length == 1:
                self.labels = ngram_ids
                probs = (freqs + 1) / n_outcomes
                has_arc = slice(None)
            else:
                history_freqs = counts[length - 2][history]
                has_arc = (freqs > 0)[codes]
                backoff = smoothing.backoff(history_freqs)
                probs = (1 - backoff) * freqs / np.maximum(
                    history_freqs, 1
                ) + backoff * probs[suffix]
            sources = states[history]
            states = states[suffix]
            prev_ids = ngram_ids
            if length < smoothing.order:
                observed = np.flatnonzero(freqs)
                failures.append(
                    (states[observed], np.log10(smoothing.backoff(freqs[observed])))
                )
                states[observed], n_states = n_states + np.arange(
                    len(observed)
                ), n_states + len(observed)
            arcs.append((sources, states, np.log10(probs)))
            self._taken[positions[has_arc]], n_arcs = n_arcs + codes[
                has_arc
            ], n_arcs + len(freqs)

        self._arcs = list(map(np.concatenate, zip(*arcs)))
        self._failures = list(map(np.concatenate, zip(*failures)))
        self._longest_history = smoothing.order - 1

    def read(self) -> np.ndarray:
        """Return each token's log-probability: its arc weight plus those of any failure arcs taken.

        Each token starts in the target state of the previous arc, or in the boundary state at the
        start of a text, and follows failure arcs until it reaches its own arc's source state. This
        allows the traversal to be vectorized over all tokens.
        """
        sources, targets, weights = (column[self._taken] for column in self._arcs)
        (_, all_targets, _), (fallbacks, backoffs) = self._arcs, self._failures
        states = np.roll(targets, 1)
        states[self._starts] = all_targets[self.labels[-1]]
        for _ in range(self._longest_history):
            pending = np.flatnonzero(states != sources)
            current = states[pending]
            states[pending], weights[pending] = (
                fallbacks[current],
                weights[pending] + backoffs[current],
            )
        return weights

    def weights_without_history(self) -> np.ndarray:
        """Return each token's unigram log-probability. Unigram arcs come first, indexed by label."""
        _, _, weights = self._arcs
        return weights[self.labels]
