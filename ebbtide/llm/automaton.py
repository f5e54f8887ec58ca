"""An n-gram model represented as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each history seen in training is a state, and each observed n-gram is an arc weighted by its smoothed log10 probability.
A state has one failure arc, which backs off by dropping the oldest word and is taken only if no arc matches the word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ebbtide.llm.blocks import positions_within_groups

EMPTY_HISTORY = 0
_LANE_TOKENS = 256


class Ngrams(NamedTuple):
    """The n-grams of a single order.

    ``history`` and ``suffix`` index the next lower order: the n-gram without its last and first word, respectively.
    """

    count: np.ndarray
    word: np.ndarray
    history: np.ndarray
    suffix: np.ndarray


@dataclass(frozen=True)
class Smoothing:
    """Hierarchical Dirichlet smoothing (MacKay and Peto, 1995) over an additively smoothed unigram model.

    P(w | h) = (c(hw) + a P(w | shorter h)) / (c(h) + a), which sums to 1 for every history. The prior weight
    a = ``strength`` * c(h) ** ``growth`` grows with the history count, mirroring the number of distinct continuations.
    Only n-gram counts are required, so the continuations of a frequent word never have to be shuffled to one task.
    """

    pseudo_count: float = 0.1
    strength: float = 10.0
    growth: float = 0.75

    def unigram(
        self, counts: np.ndarray | int, n_tokens: int, n_distinct: int
    ) -> np.ndarray | float:
        """Return smoothed unigram probabilities, reserving one extra vocabulary entry for all unknown words."""
        return (counts + self.pseudo_count) / (
            n_tokens + self.pseudo_count * (n_distinct + 1)
        )

    def prior_weight(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(history_counts, 1) ** self.growth


class BackoffAutomaton:
    """The subset of a model that covers the given n-grams. Word IDs are indices into the unigrams."""

    def __init__(
        self,
        orders: Sequence[Ngrams],
        smoothing: Smoothing,
        n_tokens: int,
        n_distinct: int,
    ):
        self._n_words = len(orders[0].count)
        self._memory = len(orders) - 1
        self._unknown_weight = np.log10(smoothing.unigram(0, n_tokens, n_distinct))
        arcs = []
        failure_arcs = [(np.array([EMPTY_HISTORY]), np.zeros(1))]
        lower_order_states = np.array([EMPTY_HISTORY])
        n_states = 1
        probs = smoothing.unigram(orders[0].count, n_tokens, n_distinct)
        for level, ngrams in enumerate(orders):
            if level:
                history_counts = orders[level - 1].count
                prior = smoothing.prior_weight(history_counts)[ngrams.history]
                probs = (ngrams.count + prior * probs[ngrams.suffix]) / (
                    history_counts[ngrams.history] + prior
                )
            # An n-gram's target state is its longest suffix that is also a history.
            states = lower_order_states[ngrams.suffix]
            seen = np.flatnonzero(ngrams.count)
            if level < self._memory:
                prior = smoothing.prior_weight(ngrams.count[seen])
                failure_arcs.append(
                    (states[seen], np.log10(prior / (ngrams.count[seen] + prior)))
                )
                states[seen], n_states = n_states + np.arange(
                    len(seen)
                ), n_states + len(seen)
            labels = self._label(
                lower_order_states[ngrams.history[seen]], ngrams.word[seen]
            )
            sort_idx = np.argsort(labels)
            arcs.append(
                (
                    labels[sort_idx],
                    states[seen[sort_idx]],
                    np.log10(probs[seen[sort_idx]]),
                )
            )
            lower_order_states = states

        # States are numbered by n-gram order, so the arcs are globally sorted. Append a sentinel that never matches.
        arcs.append(
            (np.array([np.iinfo(np.int64).max]), np.array([EMPTY_HISTORY]), np.zeros(1))
        )
        self._labels, self._targets, self._weights = map(np.concatenate, zip(*arcs))
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    def _label(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states * self._n_words + words

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each of ``states`` by one word and return the next states and the words' log10 probabilities."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            labels = self._label(states[pending], words[pending])
            # Sort for cache locality: consecutive binary searches then share most of their path through the arcs.
            sort_idx = np.argsort(labels)
            pending = pending[sort_idx]
            labels = labels[sort_idx]
            arcs = np.searchsorted(self._labels, labels)
            found = self._labels[arcs] == labels
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]

            is_unknown = states[pending] == EMPTY_HISTORY
            weights[pending[is_unknown]] += self._unknown_weight
            pending = pending[~is_unknown]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return states, weights

    def traverse(
        self, words: np.ndarray, lengths: np.ndarray, given: int
    ) -> np.ndarray:
        """Return the left-to-right log10 probability of each sequence, conditioned on its first ``given`` words.

        Scoring is vectorized across sequences, and long sequences are split into lanes. Each lane first replays the
        preceding context words, so it starts in exactly the state in which the previous lane ends.
        """
        lane_counts = -(-(lengths - given) // _LANE_TOKENS)
        seq_ids = np.repeat(np.arange(len(lengths)), lane_counts)
        seq_ends = np.cumsum(lengths)[seq_ids]
        seq_starts = seq_ends - lengths[seq_ids]
        lane_starts = (
            seq_starts + given + positions_within_groups(lane_counts) * _LANE_TOKENS
        )

        states = np.full(len(seq_ids), EMPTY_HISTORY)
        totals = np.zeros(len(seq_ids))
        for offset in range(-self._memory, min(_LANE_TOKENS, lengths.max(initial=0))):
            active = np.flatnonzero(
                (seq_starts <= lane_starts + offset) & (lane_starts + offset < seq_ends)
            )
            states[active], weights = self.step(
                states[active], words[lane_starts[active] + offset]
            )
            if offset >= 0:
                totals[active] += weights
        return np.bincount(seq_ids, totals, len(lengths))
