"""A hidden Markov model over integer symbols (Rabiner, 1989), vectorised over batches of complete sequences."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from docgrid.llm.batches import concat_ranges, slices_by_size, start_offsets

TRELLIS_SYMBOLS = 1 << 20


class _Trellis(NamedTuple):
    """Sequences packed in time-major order, longest first. Time step t is `symbols[edges[t]:edges[t + 1]]`."""

    members: np.ndarray
    symbols: np.ndarray
    owners: np.ndarray
    edges: list[int]


def _iter_trellises(symbols: np.ndarray, lengths: np.ndarray) -> Iterator[_Trellis]:
    """Group sequences of similar length into batches of about `TRELLIS_SYMBOLS` symbols. No sequence may be empty."""
    starts = start_offsets(lengths)
    order = np.argsort(-lengths, kind="stable")
    for chunk in slices_by_size(lengths[order], TRELLIS_SYMBOLS):
        seq_ids = order[chunk]
        n_active = len(seq_ids) - np.cumsum(np.bincount(lengths[seq_ids]))[:-1]
        local_ids = concat_ranges(0, n_active)
        time_steps = np.repeat(np.arange(len(n_active)), n_active)
        yield _Trellis(
            seq_ids,
            symbols[starts[seq_ids][local_ids] + time_steps],
            local_ids,
            [0, *np.cumsum(n_active).tolist()],
        )


class HiddenMarkovModel(NamedTuple):
    """An HMM with probabilities `initial[state]`, `transitions[state, next state]` and `emissions[symbol, state]`.

    Count matrices have one column per state and stack the initial, transition and emission rows, in that order.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Build a model by normalising counts into probabilities (the Baum-Welch M-step)."""
        initial, transitions, emissions = np.split(counts, [1, 1 + counts.shape[1]])
        return cls(
            initial[0] / initial.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence concatenated in `symbols`, marginalised over state paths."""
        log_likelihoods = np.zeros(len(lengths))
        for trellis in _iter_trellises(symbols, lengths):
            log_likelihoods[trellis.members] = np.bincount(
                trellis.owners, np.log10(self._forward(trellis))
            )
        return log_likelihoods

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute expected counts (the Baum-Welch E-step), running forward-backward in single precision."""
        model = HiddenMarkovModel(*(probs.astype(np.float32) for probs in self))
        initial, transitions, emissions = (np.zeros(probs.shape) for probs in self)
        for trellis in _iter_trellises(symbols, lengths):
            posteriors = np.empty((len(trellis.symbols), len(initial)), np.float32)
            model._forward(trellis, posteriors)
            transitions += model._backward(trellis, posteriors)
            initial += posteriors[: len(trellis.members)].sum(axis=0)
            _scatter_add_rows(emissions, trellis.symbols, posteriors)
        return np.vstack([initial, transitions, emissions])

    def _forward(
        self, trellis: _Trellis, posteriors: np.ndarray | None = None
    ) -> np.ndarray:
        """Run the scaled forward algorithm and return each symbol's probability given the preceding symbols.

        If provided, `posteriors` is filled with the filtered state distribution at each time step.
        """
        scales = np.empty(len(trellis.symbols))
        ones = np.ones_like(self.transitions)
        predicted = self.initial[None]
        for start, end in pairwise(trellis.edges):
            joint = self.emissions.take(trellis.symbols[start:end], axis=0)
            joint *= predicted[: end - start]
            totals = joint.dot(ones)
            scales[start:end] = totals[:, 0]
            posterior = np.divide(
                joint,
                totals,
                out=joint if posteriors is None else posteriors[start:end],
            )
            predicted = posterior.dot(self.transitions)
        return scales

    def _backward(self, trellis: _Trellis, posteriors: np.ndarray) -> np.ndarray:
        """Smooth the filtered posteriors in place and return the expected transition counts."""
        transition_weights = np.zeros(self.transitions.shape)
        transitions_t = self.transitions.T.copy()
        offsets = trellis.edges[::-1]
        for end, start, prev_start in zip(offsets, offsets[1:], offsets[2:]):
            posterior = posteriors[prev_start : prev_start + end - start]
            correction = posteriors[start:end] / posterior.dot(self.transitions)
            transition_weights += posterior.T.dot(correction)
            posterior *= correction.dot(transitions_t)
        return transition_weights * self.transitions


def _scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, rows: np.ndarray, chunk_size: int = 4096
) -> None:
    """Add `rows[i]` to `totals[indices[i]]` in place, in chunks that fit the CPU cache."""
    flat_totals = totals.reshape(-1)
    n_cols = totals.shape[1]
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        flat_indices = indices[chunk].astype(np.intp)[:, None] * n_cols + np.arange(
            n_cols
        )
        np.add.at(
            flat_totals, flat_indices.ravel(), rows[chunk].astype(totals.dtype).ravel()
        )
