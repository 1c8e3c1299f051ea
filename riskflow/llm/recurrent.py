"""A bidirectional GRU with attention pooling: forward pass, backpropagation and optimiser.

See Cho et al. (2014) for the GRU, and Yang et al., "Hierarchical Attention Networks for Document
Classification" (2016), for the pooling. The last axis is the batch dimension, so each time step is
vectorised across all windows. Recurrent arrays have an axis for the two directions.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise the weights. Rows of ``input``, ``recurrent`` and ``bias`` are ordered reset gate, update gate, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "keys": (hidden_size, 2 * hidden_size),
        "query": (hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.standard_normal(shape, np.float32) / shape[-1] ** 0.5
        for name, shape in shapes.items()
    }
    return weights | {
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "threshold": np.zeros(1, np.float32),
    }


def _reverse_backward_direction(steps: np.ndarray) -> np.ndarray:
    """Reverse the time axis for the backward direction of a (step, direction, ...) array. This is its own inverse."""
    return np.stack([steps[:, 0], steps[::-1, 1]], axis=1)


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of two arrays' feature vectors over the time and batch axes."""
    return (left @ right.swapaxes(-1, -2)).sum(axis=0)


class BiGruPass:
    """A forward pass over ``inputs`` of shape (step, feature, batch). ``word_mask`` is false at padded positions."""

    def __init__(self, weights: Weights, inputs: np.ndarray, word_mask: np.ndarray):
        self._weights = weights
        seq_len, _, batch_size = inputs.shape
        self._size = hidden_size = weights["recurrent"].shape[-1]
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
        for step, prev_state in enumerate(self._states[:-1]):
            _, update, _, candidate = self._gates(step)
            self._states[step + 1] = candidate + update * (prev_state - candidate)

        self._outputs = _reverse_backward_direction(self._states[1:]).reshape(
            seq_len, 2 * hidden_size, batch_size
        )
        self._keys = np.tanh(weights["keys"] @ self._outputs)
        attention_scores = np.where(word_mask, weights["query"] @ self._keys, -np.inf)
        self.attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self._votes = weights["output"] @ self._outputs
        self.logits = (self.attention * self._votes).sum(axis=0) - weights["threshold"]

    def _gates(self, step: int) -> tuple[np.ndarray, ...]:
        """Return the reset gate, the update gate, the candidate's recurrent term, and the candidate state."""
        weights, hidden_size = self._weights, self._size
        input_proj = weights["input"] @ self._inputs[step] + weights["bias"]
        hidden_proj = weights["recurrent"] @ self._states[step]
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        recurrent_term = hidden_proj[:, 2 * hidden_size :]
        return (
            reset,
            update,
            recurrent_term,
            np.tanh(input_proj[:, 2 * hidden_size :] + reset * recurrent_term),
        )

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and the inputs."""
        weights, hidden_size = self._weights, self._size
        grad_step_logits = self.attention * grad_logits
        grad_scores = grad_step_logits * (
            self._votes - (self.attention * self._votes).sum(axis=0)
        )
        grad_keys = (
            weights["query"][:, None] * grad_scores[:, None] * (1 - self._keys**2)
        )
        grad_outputs = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["keys"].T @ grad_keys
        )
        grad_states = _reverse_backward_direction(
            grad_outputs.reshape(self._states[1:].shape)
        )

        grad_input_proj, grad_hidden_proj = np.empty(
            (2, len(grad_states), 2, 3 * hidden_size, len(grad_logits)),
            grad_states.dtype,
        )
        grad_state = np.zeros_like(grad_states[0])
        for step in reversed(range(len(grad_states))):
            reset, update, recurrent_term, candidate = self._gates(step)
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_reset = grad_candidate * recurrent_term * reset * (1 - reset)
            grad_update = (
                grad_state * (self._states[step] - candidate) * update * (1 - update)
            )
            np.concatenate(
                [grad_reset, grad_update, grad_candidate],
                axis=1,
                out=grad_input_proj[step],
            )
            np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset],
                axis=1,
                out=grad_hidden_proj[step],
            )
            grad_state = (
                grad_state * update
                + weights["recurrent"].swapaxes(1, 2) @ grad_hidden_proj[step]
            )

        grad_weights = {
            "input": _outer_sum(grad_input_proj, self._inputs),
            "recurrent": _outer_sum(grad_hidden_proj, self._states[:-1]),
            "bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "keys": _outer_sum(grad_keys, self._outputs),
            "query": _outer_sum(grad_scores[:, None], self._keys)[0],
            "output": _outer_sum(grad_step_logits[:, None], self._outputs)[0],
            "threshold": -grad_logits.sum(keepdims=True),
        }
        return grad_weights, _reverse_backward_direction(
            weights["input"].swapaxes(1, 2) @ grad_input_proj
        ).sum(axis=1)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2014) with the paper's default decay rates. Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
