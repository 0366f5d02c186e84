"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each state is a context seen in training. It has one arc per word observed after that context, and a
failure (backoff) arc to the context without its oldest word. Smoothing uses a Dirichlet prior
centred on the lower-order distribution (MacKay and Peto, 1995):

    p(w | h) = (count(h w) + prior * p(w | shorter h)) / (count(h) + prior)
    p(w)     = (count(w) + 1) / (tokens + distinct tokens + 1)

The backoff weight is therefore prior / (count(h) + prior), and each state's probabilities sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

# Separator token that marks the end of one text and the start of the next.
BOUNDARY_TOKEN = 0
# The empty context. A word with no arc from this state is out of vocabulary.
ROOT_STATE = 0
LANE_TOKENS = 128


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one order in a token sequence.

    `ends` holds the end position of one occurrence of each n-gram, and `counts` its frequency in
    the training texts. `at` maps each position to the index of the n-gram that ends there.
    """

    ends: np.ndarray
    counts: np.ndarray
    at: np.ndarray


class BackoffAutomaton:
    """The subset of the model reachable from `tokens`. Weights are log10 probabilities.

    `tokens` holds zero-based token IDs and starts with a boundary token. `ngrams_by_order` yields
    its n-grams for each n from 1 to `order`, and `unigram_total` is the denominator of p(w).
    """

    def __init__(
        self,
        tokens: np.ndarray,
        ngrams_by_order: Iterable[NGrams],
        order: int,
        unigram_total: int,
        prior: float,
    ):
        self._memory = order - 1
        self._alphabet = np.int64(tokens.max()) + 1
        arc_keys, weights, targets = [], [], []
        failures = [np.array([ROOT_STATE])]
        failure_weights = [np.log10([1 / unigram_total])]
        lower_order = probability = states = start_state = None
        for n, ngrams in enumerate(ngrams_by_order, 1):
            words = tokens[ngrams.ends]
            if n == 1:
                sources = suffix_states = np.full(len(words), ROOT_STATE, np.int32)
                probability = (ngrams.counts + 1) / unigram_total
            else:
                context = lower_order.at[ngrams.ends - 1]
                suffix = lower_order.at[ngrams.ends]
                sources = states[context]
                suffix_states = states[suffix]
                smoothed_counts = ngrams.counts + prior * probability[suffix]
                probability = smoothed_counts / (lower_order.counts[context] + prior)
            if n < order:
                states = sum(map(len, failures)) + np.arange(len(words), dtype=np.int32)
                failures.append(suffix_states)
                failure_weights.append(np.log10(prior / (ngrams.counts + prior)))
            else:
                states = suffix_states
            if n == 1:
                start_state = states[ngrams.at[0]]

            seen = ngrams.counts > 0
            arc_keys.append(sources[seen] * self._alphabet + words[seen])
            weights.append(np.log10(probability[seen]))
            targets.append(np.where(words == BOUNDARY_TOKEN, start_state, states)[seen])
            lower_order = ngrams

        self._arcs = pd.Index(np.concatenate(arc_keys))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failures = np.concatenate(failures)
        self._failure_weights = np.concatenate(failure_weights)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, backing off as needed. Return the next states and weights."""
        next_states = np.full(len(states), ROOT_STATE)
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(states * self._alphabet + words[pending])
            has_arc = arcs >= 0
            matched, arcs = pending[has_arc], arcs[has_arc]
            next_states[matched] = self._targets[arcs]
            weights[matched] += self._weights[arcs]

            pending = pending[~has_arc]
            states = states[~has_arc]
            weights[pending] += self._failure_weights[states]
            can_back_off = states != ROOT_STATE
            pending = pending[can_back_off]
            states = self._failures[states[can_back_off]]
        return next_states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability, scoring left to right from the start of a text.

        The tokens are split into fixed-size lanes that are processed in lockstep. A state depends
        only on the last `order - 1` tokens, so prefixing each lane with those tokens puts it in
        the state where the previous lane ends.
        """
        padding = (self._memory, -len(tokens) % LANE_TOKENS)
        padded = np.pad(tokens, padding, constant_values=BOUNDARY_TOKEN)
        steps = sliding_window_view(padded, self._memory + LANE_TOKENS)[::LANE_TOKENS].T
        states = np.full(steps.shape[1], ROOT_STATE)
        weights = np.empty(steps.shape)
        for step_idx, words in enumerate(steps):
            states, weights[step_idx] = self.step(states, words.copy())
        return weights[self._memory :].T.ravel()[: len(tokens)]
