"""Forward and backward passes for a bidirectional GRU with attention pooling.

Internal arrays have shape (time, direction, unit, window), so one time step over both directions
and all windows takes only a few operations on contiguous memory.
"""

from dataclasses import dataclass

import numpy as np

from closebook.llm.training import sigmoid

Weights = dict[str, np.ndarray]


def initial_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * units, input_size),
        "recurrent": sample_normal(2, 3 * units, units),
        "bias": np.zeros((2, 3 * units, 1), np.float32),
        "attention": sample_normal(2 * units),
        "output": sample_normal(2 * units),
        "output_bias": np.zeros(1, np.float32),
    }


@dataclass(frozen=True)
class ForwardPass:
    """Forward pass output: one logit per window, plus activations cached for backpropagation."""

    weights: Weights
    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    joined: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients by backpropagation through time."""
        weights = self.weights
        units = self.states.shape[2]
        d_pooled = weights["output"][:, None] * d_logits
        d_scores = self.attention * ((self.joined - self.pooled) * d_pooled).sum(axis=1)
        d_joined = self.attention[:, None] * d_pooled
        d_joined += d_scores[:, None] * weights["attention"][:, None]
        d_states = np.stack((d_joined[:, :units], d_joined[::-1, units:]), axis=1)

        d_input_proj = np.empty(
            (len(self.gates), 2, 3 * units, len(d_logits)), d_states.dtype
        )
        d_hidden_proj = np.empty_like(d_input_proj)
        d_carry = 0
        for step, (update, reset, hidden_proj, candidate) in reversed(
            list(enumerate(self.gates))
        ):
            d_state = d_states[step] + d_carry
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - self.states[step]) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj[step] = np.concatenate(
                (d_update, d_reset, d_candidate), axis=1
            )
            d_hidden_proj[step] = np.concatenate(
                (d_update, d_reset, d_candidate * reset), axis=1
            )
            d_carry = (
                d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj[step]
            )

        d_inputs = d_input_proj.mT @ weights["input"]
        return {
            "input": (d_input_proj @ self.inputs).sum(axis=0),
            "recurrent": (d_hidden_proj @ self.states[:-1].mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tun,tn->u", self.joined, d_scores),
            "output": self.pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }, d_inputs[:, 0] + d_inputs[::-1, 1]


def forward(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> ForwardPass:
    """Run on ``inputs`` of shape (time, window, feature), attending only where ``mask`` is true."""
    n_steps, n_windows, _ = inputs.shape
    units = weights["recurrent"].shape[-1]
    inputs = np.stack((inputs, inputs[::-1]), axis=1)
    states = np.zeros((n_steps + 1, 2, units, n_windows), inputs.dtype)
    gates = []
    for step in range(n_steps):
        state = states[step]
        input_proj = weights["input"] @ inputs[step].mT + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gate_values = sigmoid(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
        update = gate_values[:, :units]
        reset = gate_values[:, units:]
        hidden_proj = hidden_proj[:, 2 * units :]
        candidate = np.tanh(input_proj[:, 2 * units :] + reset * hidden_proj)
        states[step + 1] = state + update * (candidate - state)
        gates.append((update, reset, hidden_proj, candidate))

    joined = np.concatenate((states[1:, 0], states[:0:-1, 1]), axis=1)
    scores = np.where(mask, weights["attention"] @ joined, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tun,tn->un", joined, attention)
    logits = weights["output"] @ pooled + weights["output_bias"]
    return ForwardPass(
        weights, inputs, states, gates, joined, attention, pooled, logits
    )
