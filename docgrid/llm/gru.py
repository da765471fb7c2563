"""A bidirectional GRU (Cho et al., 2014) that labels every byte in a window of text.

Windows are the columns of a byte array with shape (position, window). Gates use (1 + tanh x) / 2, which
equals sigmoid(2x) and is faster in NumPy than an exponential and a division.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. Its input weights stay zero, so the reverse hidden state stays zero over padding.
PADDING = 0xFF

_DIRECTIONS = (slice(None), slice(None, None, -1))


class _Step(NamedTuple):
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def _forward_pass(
    input_weights: np.ndarray, recurrent_weights: np.ndarray, windows: np.ndarray
) -> Iterator[_Step]:
    """Yield the activations at each time step for one direction, vectorised over all windows."""
    state = np.zeros(
        (windows.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
    )
    for step_bytes in windows:
        input_proj = input_weights.take(step_bytes, axis=1)
        hidden_proj = state @ recurrent_weights
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, candidate - state
        state *= gates[0]
        state += prev_state
        yield _Step(prev_state, gates[0], gates[1], hidden_proj[2], candidate, state)


def _backward_pass(
    recurrent_weights: np.ndarray,
    windows: np.ndarray,
    steps: list[_Step],
    state_grads: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one direction's input and recurrent weight gradients using backpropagation through time."""
    input_proj_grads = np.empty((3, *state_grads.shape), recurrent_weights.dtype)
    recurrent_grad = np.zeros_like(recurrent_weights)
    weights_t = recurrent_weights.swapaxes(1, 2).copy()
    carry_grad = 0
    for position, step in reversed(list(enumerate(steps))):
        state_grad = state_grads[position] + carry_grad
        candidate_grad = state_grad * step.update
        proj_grads = input_proj_grads[:, position]
        proj_grads[0] = (
            candidate_grad * (step.candidate - step.previous) * 2 * (1 - step.update)
        )
        proj_grads[2] = candidate_grad * (1 - step.candidate**2)
        hidden_proj_grad = proj_grads[2] * step.reset
        proj_grads[1] = hidden_proj_grad * step.recalled * 2 * (1 - step.reset)
        proj_grads = np.stack([proj_grads[0], proj_grads[1], hidden_proj_grad])
        recurrent_grad += step.previous.T @ proj_grads
        carry_grad = state_grad - candidate_grad + (proj_grads @ weights_t).sum(axis=0)
    unique_bytes = np.setdiff1d(windows, [PADDING]).astype(np.uint8)
    input_grad = np.zeros(
        (3, 256, recurrent_weights.shape[-1]), recurrent_weights.dtype
    )
    one_hot = (unique_bytes[:, None] == windows.ravel()).astype(recurrent_weights.dtype)
    input_grad[:, unique_bytes] = one_hot @ input_proj_grads.reshape(
        3, windows.size, -1
    )
    return input_grad, recurrent_grad


class ByteNetwork(NamedTuple):
    """GRU weights. Axis 0 is direction; axis 1 of `inputs` and `recurrent` is (update gate, reset gate, candidate)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def random(
        cls, n_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        shapes = (
            (2, 3, 256, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, n_labels, hidden_size),
        )
        network = cls(
            *(
                rng.normal(0, 0.5 / np.sqrt(hidden_size), shape).astype(np.float32)
                for shape in shapes
            )
        )
        # Initialise update gates near zero so that gradients propagate over many time steps early in training.
        network.inputs[:, 0] -= 1
        network.inputs[:, :, PADDING] = 0
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (position, label, window). Padded positions are zero."""
        return self._read_out(windows, self._passes(windows))

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean per-byte cross-entropy. `labels` has the same shape as `windows`."""
        passes = [list(steps) for steps in self._passes(windows)]
        logit_grads, valid_mask = self._read_out(windows, passes), windows != PADDING
        logit_grads -= (
            labels[:, None] == np.arange(logit_grads.shape[1])[:, None]
        ) & valid_mask[:, None]
        logit_grads /= int(valid_mask.sum())
        grads = []
        for direction, recurrent_weights, output_weights, steps in zip(
            _DIRECTIONS, self.recurrent, self.outputs, passes
        ):
            output_grad = sum(
                logit_grad @ step.state
                for logit_grad, step in zip(logit_grads[direction], steps)
            )
            state_grads = logit_grads[direction].swapaxes(1, 2) @ output_weights
            grads.append(
                (
                    *_backward_pass(
                        recurrent_weights, windows[direction], steps, state_grads
                    ),
                    output_grad,
                )
            )
        return ByteNetwork(*map(np.stack, zip(*grads)))

    def fit(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], rates: Iterable[float]
    ) -> None:
        """Update the weights in place with one Adam step (Kingma and Ba, 2015) per (windows, labels) batch."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, (learning_rate, batch) in enumerate(zip(rates, batches), 1):
            for weights, grad, m, v in zip(
                self, self.gradient(*batch), first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                weights -= (
                    learning_rate
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
                )

    def _passes(self, windows: np.ndarray) -> list[Iterator[_Step]]:
        return [
            _forward_pass(*weights, windows[direction])
            for direction, *weights in zip(_DIRECTIONS, self.inputs, self.recurrent)
        ]

    def _read_out(
        self, windows: np.ndarray, passes: Iterable[Iterable[_Step]]
    ) -> np.ndarray:
        scores = np.zeros(
            (len(windows), self.outputs.shape[1], windows.shape[1]), self.outputs.dtype
        )
        for direction, output_weights, steps in zip(_DIRECTIONS, self.outputs, passes):
            for step_scores, step in zip(scores[direction], steps):
                step_scores += output_weights @ step.state.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= ((windows != PADDING) / scores.sum(axis=1))[:, None]
        return scores
