"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays are laid out as (step, direction, window, feature). The second direction reads the steps in
reverse, so that one loop advances both.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


class ForwardCache(NamedTuple):
    """Activations cached by the forward pass for use in the backward pass."""

    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


class BidirectionalGRU(NamedTuple):
    """Model weights. The first three have leading axes (gate, direction); gate order is update, reset, candidate."""

    from_input: np.ndarray
    from_state: np.ndarray
    bias: np.ndarray
    query: np.ndarray
    readout: np.ndarray
    intercept: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> BidirectionalGRU:
        """Initialize random weights for ``input_size`` features and ``hidden_size`` units per direction."""
        weights = (
            rng.normal(0, input_size**-0.5, (3, 2, input_size, hidden_size)),
            rng.normal(0, 0.5 * hidden_size**-0.5, (3, 2, hidden_size, hidden_size)),
            np.zeros((3, 2, 1, hidden_size)),
            rng.normal(0, 0.1, 2 * hidden_size),
            rng.normal(0, 0.1, 2 * hidden_size),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def forward(
        self, vectors: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, ForwardCache]:
        """Compute one logit per window of ``vectors`` (step, window, feature), skipping steps where ``mask`` is false."""
        inputs = np.stack([vectors, vectors[::-1]], axis=1)
        step_mask = np.stack([mask, mask[::-1]], axis=1)[..., None].astype(
            vectors.dtype
        )
        states = np.zeros(
            (len(inputs) + 1, *inputs.shape[1:3], self.bias.shape[-1]), vectors.dtype
        )
        gates = []
        for step, state in enumerate(states[:-1]):
            x_proj = inputs[step] @ self.from_input + self.bias
            h_proj = state @ self.from_state
            update, reset = sigmoid(x_proj[:2] + h_proj[:2])
            update *= step_mask[step]
            candidate = np.tanh(x_proj[2] + reset * h_proj[2])
            np.add(state, update * (candidate - state), out=states[step + 1])
            gates.append((update, reset, candidate, h_proj[2]))

        outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=-1)
        scores = np.where(mask, outputs @ self.query, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("sw,swf->wf", attention, outputs)
        return pooled @ self.readout + self.intercept, ForwardCache(
            inputs, states, gates, outputs, attention, pooled
        )

    def backward(
        self, cache: ForwardCache, d_logits: np.ndarray
    ) -> tuple[BidirectionalGRU, np.ndarray]:
        """Backpropagate through time and return the gradients for the weights and the input vectors."""
        d_pooled = d_logits[:, None] * self.readout
        d_scores = cache.attention * np.einsum(
            "swf,wf->sw", cache.outputs - cache.pooled, d_pooled
        )
        d_outputs = (
            cache.attention[..., None] * d_pooled + d_scores[..., None] * self.query
        )
        d_forward, d_reverse = np.split(d_outputs, 2, axis=-1)
        d_states = np.stack([d_forward, d_reverse[::-1]], axis=1)

        d_x_proj = np.empty((len(d_states), 3, *d_states.shape[1:]), d_states.dtype)
        d_h_proj, d_state = np.empty_like(d_x_proj), 0
        for step in reversed(range(len(d_states))):
            update, reset, candidate, candidate_h_proj = cache.gates[step]
            d_state = d_state + d_states[step]
            d_update = (
                d_state * (candidate - cache.states[step]) * update * (1 - update)
            )
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
            d_x_proj[step], d_h_proj[step] = (d_update, d_reset, d_candidate), (
                d_update,
                d_reset,
                d_candidate * reset,
            )
            d_state = d_state * (1 - update) + (
                d_h_proj[step] @ self.from_state.mT
            ).sum(axis=0)

        gradients = BidirectionalGRU(
            from_input=(cache.inputs[:, None].mT @ d_x_proj).sum(axis=0),
            from_state=(cache.states[:-1, None].mT @ d_h_proj).sum(axis=0),
            bias=d_x_proj.sum(axis=0).sum(axis=2, keepdims=True),
            query=np.einsum("sw,swf->f", d_scores, cache.outputs),
            readout=d_logits @ cache.pooled,
            intercept=d_logits.sum(keepdims=True),
        )
        d_inputs = (d_x_proj @ self.from_input.mT).sum(axis=1)
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba). Updates the given weight arrays in place."""

    def __init__(self, weights: tuple[np.ndarray, ...], learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]

    def step(self, gradients: tuple[np.ndarray, ...]) -> None:
        """Apply one optimization step to every weight array."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for weight, gradient, (mean, mean_square) in zip(
            self._weights, gradients, self._moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            weight -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
