"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorized across sequences."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from freshet.llm.batches import lengths_to_offsets, ranges

PSEUDO_COUNT = 0.01


class _PackedSequences:
    """Non-empty sequences packed in time-major order, longest first, so that each time step is a contiguous block."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.steps = [
            slice(*bounds) for bounds in pairwise(lengths_to_offsets(n_active).tolist())
        ]
        self.sequences = np.argsort(-lengths, kind="stable")[
            ranges(np.zeros_like(n_active), n_active)
        ]
        self.symbols = symbols[
            offsets[self.sequences] + np.repeat(np.arange(len(n_active)), n_active)
        ].astype(np.intp)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A discrete HMM where ``transition[i, j]`` is P(state j | state i) and ``emission[s, j]`` is P(symbol s | state j)."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Run the M-step. ``counts`` has one column per state and stacks the initial, transition and emission counts."""
        initial_counts, transition_counts, emission_counts = np.split(
            counts + PSEUDO_COUNT, [1, 1 + counts.shape[1]]
        )
        return cls(
            initial_counts[0] / initial_counts.sum(),
            transition_counts / transition_counts.sum(axis=1, keepdims=True),
            emission_counts / emission_counts.sum(axis=0),
        )

    @classmethod
    def around(
        cls, symbol_counts: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize a model that favors self-transitions, with the symbol counts randomly perturbed for each state."""
        transition_counts = 1 + 10 * n_states * np.eye(n_states)
        emission_counts = symbol_counts[:, None] * np.random.default_rng(
            seed
        ).lognormal(size=(len(symbol_counts), n_states))
        return cls.from_counts(
            np.vstack([np.ones(n_states), transition_counts, emission_counts])
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        batch = _PackedSequences(symbols, offsets)
        _, scales = self._forward(batch)
        return np.bincount(batch.sequences, np.log10(scales))

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the E-step, returning counts in the layout of :meth:`from_counts`. Counts are additive across batches."""
        batch = _PackedSequences(symbols, offsets)
        posterior, scales = self._forward(batch)
        transition_weights = np.zeros_like(self.transition)
        evidence = np.empty((0, len(self.initial)))
        for step in reversed(batch.steps):
            nonfinal_posterior = posterior[step][: len(evidence)]
            transition_weights += nonfinal_posterior.T @ evidence
            backward = evidence @ self.transition.T
            nonfinal_posterior *= backward
            evidence = (
                self.emission.take(batch.symbols[step], axis=0) / scales[step, None]
            )
            evidence[: len(backward)] *= backward
        emission_counts = np.stack(
            [
                np.bincount(batch.symbols, state_probs, len(self.emission))
                for state_probs in posterior.T
            ],
            axis=1,
        )
        return np.vstack(
            [
                posterior[batch.steps[0]].sum(axis=0),
                transition_weights * self.transition,
                emission_counts,
            ]
        )

    def _forward(self, batch: _PackedSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each position, the filtered state probabilities and the conditional probability of its symbol."""
        forward = self.emission.take(batch.symbols, axis=0)
        scales = np.empty(len(batch.symbols))
        predicted = self.initial[None]
        ones = np.ones(len(self.initial))
        for step in batch.steps:
            current = forward[step]
            current *= predicted[: len(current)]
            current /= np.dot(current, ones, out=scales[step])[:, None]
            predicted = np.dot(current, self.transition)
        return forward, scales
