"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (steps, features, batch_size), so one matrix multiplication processes a time step
for a whole batch of windows. Both directions are stacked on an extra axis and computed together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise the weights. Gate matrix rows are ordered as update gate, reset gate, candidate state."""

    def scaled_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": scaled_normal(2, 3 * hidden_size, input_size),
        "state": scaled_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": scaled_normal(2 * hidden_size),
        "output": scaled_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """Forward pass over a batch of windows. ``mask`` marks non-padding steps and must include the first step."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> None:
        steps, _, batch_size = inputs.shape
        hidden_size = weights["state"].shape[-1]
        self.weights = weights
        self.inputs = inputs
        self._trace = []
        self.states = np.empty((steps, 2 * hidden_size, batch_size), inputs.dtype)
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        for step in range(steps):
            input_proj = (
                weights["input"] @ inputs[[step, -1 - step]] + weights["gate_bias"]
            )
            state_proj = weights["state"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate_proj = state_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * candidate_proj
            )
            self._trace.append((state, update, reset, candidate_proj, candidate))
            state = state + update * (candidate - state)
            self.states[step, :hidden_size], self.states[-1 - step, hidden_size:] = (
                state
            )
        scores = np.where(mask, weights["attention"] @ self.states, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.pooled = np.einsum("sw,sfw->fw", self.attention, self.states)
        self.logits = weights["output"] @ self.pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the weight and input gradients, computed by backpropagation through time."""
        weights = self.weights
        hidden_size = self.weights["state"].shape[-1]
        d_pooled = np.outer(weights["output"], d_logits)
        d_attention = np.einsum("fw,sfw->sw", d_pooled, self.states)
        d_scores = self.attention * (
            d_attention - (self.attention * d_attention).sum(axis=0)
        )
        d_states = (
            self.attention[:, None] * d_pooled
            + d_scores[:, None] * weights["attention"][:, None]
        )
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["output"], grads["output_bias"] = self.pooled @ d_logits, d_logits.sum(
            keepdims=True
        )
        grads["attention"] = np.einsum("sw,sfw->f", d_scores, self.states)

        d_inputs, d_state = np.zeros_like(self.inputs), 0
        for step, (prev_state, update, reset, candidate_proj, candidate) in reversed(
            list(enumerate(self._trace))
        ):
            d_state = d_state + np.stack(
                [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
            )
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_state_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            grads["input"] += d_input_proj @ self.inputs[[step, -1 - step]].swapaxes(
                1, 2
            )
            grads["state"] += d_state_proj @ prev_state.swapaxes(1, 2)
            grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_forward, d_backward = weights["input"].swapaxes(1, 2) @ d_input_proj
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_state = (
                d_state * (1 - update) + weights["state"].swapaxes(1, 2) @ d_state_proj
            )
        return grads, d_inputs


@dataclass
class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with the default decay rates."""

    weights: Weights
    steps: int = 0
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            mean, mean_sq = self.moments.get(name, (0, 0))
            self.moments[name] = mean, mean_sq = (
                0.9 * mean + 0.1 * gradient,
                0.999 * mean_sq + 0.001 * gradient**2,
            )
            denominator = np.sqrt(mean_sq / (1 - 0.999**self.steps)) + 1e-8
            self.weights[name] -= (
                learning_rate * mean / (1 - 0.9**self.steps) / denominator
            )
