"""An n-gram model as a weighted automaton with failure arcs.

A state is a history that occurs in training, and has an arc for each word seen after it. Any other
word takes the state's failure arc, which applies the backoff weight and drops the oldest word
(Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models",
2003). The empty history has an arc for every word.

Smoothing interpolates each order with the next lower one, down to add-one unigrams:

    P(w | h) = (c(h w) + a(h) P(w | h without its oldest word)) / (c(h) + a(h))

This is Witten-Bell smoothing, with a(h), the number of distinct words that follow a history,
estimated from the history's count by Heaps' law. Every state's probabilities sum to one, with all
out-of-vocabulary words treated as a single token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from keyferry.llm.arrays import GOLDEN_RATIO_64, mix64

# End-of-text token. It also serves as the history of the next text's first word.
END = 0

_ROOT = 0
_START = END + 1
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Model order and smoothing parameters, where a(h) = `variety` * c(h) ** `growth`."""

    order: int = 3
    variety: float = 8.0
    growth: float = 0.75


class Ngrams:
    """The distinct n-grams of a token stream. ID 0 is the empty n-gram, followed by the unigrams.

    Attributes:
        history: ID of each n-gram without its last word.
        word: Last word of each n-gram.
        suffix: ID of each n-gram without its first word.
        key: Hash of each n-gram's words, stable across streams.
        counts: Number of occurrences of each n-gram that end at a counted token.
        levels: Slice of IDs for each n-gram length, starting at 1.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        is_counted: np.ndarray,
        word_keys: np.ndarray,
        order: int,
    ) -> None:
        n_words = len(word_keys)
        self.history = self.suffix = np.full(n_words + 1, _ROOT, np.int32)
        self.word = np.arange(-1, n_words, dtype=np.int32)
        self.key = np.concatenate([[np.uint64(0)], word_keys])
        self.counts = np.bincount(tokens[is_counted] + 1, minlength=n_words + 1)
        self.levels = [slice(1, n_words + 1)]

        is_text_start = np.roll(tokens, 1) == END
        ngram_ids = tokens + 1
        for length in range(2, order + 1):
            history = np.roll(ngram_ids, 1)
            history[is_text_start] = _START if length == 2 else -1
            positions = np.flatnonzero(history >= 0)
            local_ids, codes = pd.factorize(
                history[positions] * n_words + tokens[positions]
            )
            suffix = np.empty(len(codes), np.int32)
            suffix[local_ids] = ngram_ids[positions]
            ngram_ids = np.full(len(tokens), -1)
            ngram_ids[positions] = local_ids + len(self.key)
            counts = np.bincount(local_ids[is_counted[positions]], minlength=len(codes))
            self._add_level(*np.divmod(codes, n_words), suffix, counts)

    def _add_level(
        self,
        history: np.ndarray,
        word: np.ndarray,
        suffix: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        self.levels.append(slice(len(self.key), len(self.key) + len(word)))
        self.key = np.append(
            self.key, mix64(self.key[history] * GOLDEN_RATIO_64 + self.key[word + 1])
        )
        self.history = np.append(self.history, history.astype(np.int32))
        self.word = np.append(self.word, word.astype(np.int32))
        self.suffix = np.append(self.suffix, suffix)
        self.counts = np.append(self.counts, counts)


class BackoffAutomaton:
    """The subset of a corpus's automaton that is reachable from one token stream."""

    def __init__(
        self,
        ngrams: Ngrams,
        totals: np.ndarray,
        unigram_denominator: int,
        smoothing: Smoothing,
    ) -> None:
        """Build the automaton from the corpus-wide n-gram counts in `totals`.

        `unigram_denominator` is the corpus's token count + vocabulary size + 1.
        """
        self._order = smoothing.order
        self._n_words = ngrams.levels[0].stop - 1
        n_continuations = smoothing.variety * np.maximum(totals, 1) ** smoothing.growth
        probability = (totals + 1) / unigram_denominator
        for level in ngrams.levels[1:]:
            history = ngrams.history[level]
            backoff_mass = n_continuations[history] * probability[ngrams.suffix[level]]
            probability[level] = (totals[level] + backoff_mass) / (
                totals[history] + n_continuations[history]
            )
        self._failure_state = ngrams.suffix
        self._failure_weight = np.log10(n_continuations / (totals + n_continuations))

        next_state = np.arange(len(totals), dtype=np.int32)
        next_state[ngrams.levels[-1]] = ngrams.suffix[ngrams.levels[-1]]
        next_state[ngrams.word == END] = next_state[_START]
        next_state[totals == 0] = _ROOT
        is_arc = totals > 0
        is_arc[ngrams.levels[0]] = True
        self._arcs = pd.Index(self._code(ngrams.history[is_arc], ngrams.word[is_arc]))
        self._arc_state = next_state[is_arc]
        self._arc_weight = np.log10(probability[is_arc])

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, given the tokens before it.

        A state depends only on the last `order - 1` tokens, so the stream is split into lanes that
        advance in lockstep. Each lane first warms up on that many preceding tokens.
        """
        n_warmup = self._order - 1
        padded = np.pad(
            tokens, (n_warmup, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        step_weights = [
            self._step(states, padded[lane_starts + i])
            for i in range(n_warmup + _LANE_TOKENS)
        ]
        return np.stack(step_weights[n_warmup:], axis=1).ravel()[: len(tokens)]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, in place, and return the weights of the arcs taken."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(self._code(states[pending], words[pending]))
            matched, arcs, pending = (
                pending[arcs >= 0],
                arcs[arcs >= 0],
                pending[arcs < 0],
            )
            weights[matched] += self._arc_weight[arcs]
            states[matched] = self._arc_state[arcs]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure_state[states[pending]]
        return weights

    def _code(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_words + words
