"""A smoothed n-gram model represented as a weighted automaton with failure (backoff) arcs.

Each state is a history of fewer than n tokens seen in training, and the root is the empty history.
An arc consumes one token and is weighted by its log10 probability. If a state has no arc for a
token, its failure arc drops the oldest token from the history and is weighted by the probability
mass reserved by smoothing. Smoothing uses a Dirichlet prior (MacKay and Peto, 1995):

    P(w | h) = (c(h w) + prior * P(w | shorter h)) / (c(h) + prior)

This only requires counts for the n-grams in the text being scored, so only the part of the
automaton reachable from the input texts is built.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

from playmill.llm.words import extend_hashes

END = 0
ROOT = 0
# A stream is split into lanes of this many tokens, which are scored together in vectorized steps.
LANE_TOKENS = 128


@dataclass(frozen=True)
class TokenStream:
    """Texts as ``tokens`` that index ``hashes``. END follows each text and precedes the first."""

    tokens: np.ndarray
    hashes: np.ndarray

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hashes of the n-grams for n = 1, 2 and so on.

        END may only start an n-gram, as the history of a text's first word, or end it.
        """
        ends = np.arange(len(self.tokens))
        keys = self.hashes[self.tokens]
        for n in count(1):
            yield ends, keys
            can_extend = (ends + 1 < len(self.tokens)) & (
                (self.tokens[ends] != END) | (n == 1)
            )
            ends = ends[can_extend] + 1
            keys = extend_hashes(keys[can_extend], self.hashes[self.tokens[ends]])


class BackoffAutomaton:
    """The states and arcs reachable from ``stream``.

    ``counts[n - 1]`` holds the training counts of the stream's distinct n-grams, sorted by hash.
    ``unigram`` holds the probability of each of its tokens at the root state.
    """

    def __init__(
        self,
        stream: TokenStream,
        counts: Sequence[np.ndarray],
        unigram: np.ndarray,
        prior: float,
    ):
        self._order = len(counts)
        self._labels = len(stream.hashes)
        arcs = []
        failures = [(np.array([ROOT]), np.zeros(1))]
        # State, count and probability of the (n - 1)-gram that ends at each position.
        state_at = np.full(len(stream.tokens), ROOT)
        count_at = np.zeros(len(stream.tokens))
        prob_at = unigram[stream.tokens]
        num_states = 1
        for n, (freq, (ends, keys)) in enumerate(zip(counts, stream.ngrams()), start=1):
            ngram_idx = np.unique(keys, return_inverse=True)[1]
            pos = np.empty(len(freq), dtype=np.int64)
            pos[ngram_idx] = ends
            label = stream.tokens[pos]
            backoff_state = state_at[pos]
            prob = prob_at[pos]
            source = state_at[pos - 1]
            if n > 1:
                prob = (freq + prior * prob) / (count_at[pos - 1] + prior)

            is_state = (freq > 0) & (n < self._order) & ((label != END) | (n == 1))
            target = np.where(
                is_state, num_states + np.cumsum(is_state) - 1, backoff_state
            )
            num_states += is_state.sum()
            failures.append(
                (backoff_state[is_state], np.log10(prior / (freq[is_state] + prior)))
            )
            is_arc = (freq > 0) | (n == 1)
            arc_key = source * self._labels + label
            arcs.append(
                (
                    arc_key[is_arc],
                    target[is_arc].astype(np.int32),
                    np.log10(prob[is_arc]),
                )
            )
            state_at[ends], count_at[ends] = target[ngram_idx], freq[ngram_idx]
            prob_at[ends] = prob[ngram_idx]

        self._failure, self._failure_weight = map(np.concatenate, zip(*failures))
        order = np.argsort(np.concatenate([keys for keys, _, _ in arcs]))
        self._arc, self._target, self._weight = (
            np.concatenate(x)[order] for x in zip(*arcs)
        )

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        A state depends only on the last n - 1 tokens, so each lane starts that many tokens early
        and is in the correct state when it reaches its own first token.
        """
        offsets = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(offsets), ROOT)
        weights = np.empty((len(offsets), LANE_TOKENS))
        for step in range(1 - self._order, LANE_TOKENS):
            weights[:, max(step, 0)] = self._step(
                states, tokens.take(offsets + step, mode="clip")
            )
        return weights.reshape(-1)[: len(tokens)]

    def _step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one token, following failure arcs until an arc matches."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            state = states[pending]
            arc_key = state * self._labels + labels[pending]
            arc_idx = np.searchsorted(self._arc, arc_key, side="right") - 1
            found = self._arc[arc_idx] == arc_key
            weights[pending] += np.where(
                found, self._weight[arc_idx], self._failure_weight[state]
            )
            states[pending] = np.where(
                found, self._target[arc_idx], self._failure[state]
            )
            pending = pending[~found]
        return weights
