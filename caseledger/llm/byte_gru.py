"""A bidirectional GRU for byte-level sequence labelling, implemented in NumPy.

Each direction is a gated recurrent unit (Cho et al., 2014)::

    reset, update = sigmoid(2 * (inputs[byte] + state @ recurrent))
    candidate = tanh(inputs[byte] + reset * (state @ recurrent))
    state += update * (candidate - state)

A softmax layer over both directions' hidden states gives each position's class probabilities. The
directions are stacked, with the window reversed for the second, so a single loop computes both.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Pads short windows. Its embedding stays zero, so the state is zero until the first real byte.
PADDING = 256

_VOCAB_SIZE = PADDING + 1
_GATES, _DIRECTIONS = 3, 2


class ByteGru(NamedTuple):
    """The network's weights. Input windows are byte arrays with one column per window."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Create a network with random weights and ``hidden_size`` units per direction."""
        inputs = rng.normal(0, 0.1, (_GATES, _DIRECTIONS * _VOCAB_SIZE, hidden_size))
        inputs[:, PADDING::_VOCAB_SIZE] = 0
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (_GATES, _DIRECTIONS, hidden_size, hidden_size)
        )
        outputs = rng.normal(
            0, 1 / hidden_size**0.5, (_DIRECTIONS, n_classes, hidden_size)
        )
        params = inputs, recurrent, outputs, np.zeros(n_classes)
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities, indexed by class, position and window."""
        return self._softmax(self._states(_bidirectional_input_indices(windows)))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteGru"]:
        """Return the mean cross-entropy over non-padding positions and its gradients via BPTT."""
        input_ids = _bidirectional_input_indices(windows)
        cache = []
        states = self._states(input_ids, cache.append)
        probabilities = self._softmax(states)
        weights = ((windows != PADDING) / np.count_nonzero(windows != PADDING)).astype(
            states.dtype
        )
        one_hot = labels == np.arange(len(self.bias))[:, None, None]
        loss = -(np.log((probabilities * one_hot).sum(axis=0) + 1e-30) * weights).sum()

        d_logits = (probabilities - one_hot) * weights
        d_stacked_logits = np.stack([d_logits, d_logits[:, ::-1]])
        d_output_states = d_stacked_logits.transpose(0, 2, 3, 1) @ self.outputs[:, None]
        d_embedded = np.empty(
            (_GATES, *input_ids.shape, states.shape[-1]), states.dtype
        )
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for t, (prev_state, gates, projected) in reversed(list(enumerate(cache))):
            reset, update, candidate = gates
            d_state = d_state + d_output_states[:, t]
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * projected * 2 * reset * (1 - reset)
            d_update = d_state * (candidate - prev_state) * 2 * update * (1 - update)
            d_gates = np.stack([d_reset, d_update, d_candidate])
            d_embedded[:, t] = d_gates
            d_gates[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_gates
            d_state_via_gates = (d_gates @ self.recurrent.swapaxes(2, 3)).sum(axis=0)
            d_state = d_state * (1 - update) + d_state_via_gates

        hidden_size = states.shape[-1]
        flat_indices = (
            input_ids.reshape(-1, 1) * hidden_size + np.arange(hidden_size)
        ).ravel()
        d_inputs = [
            np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
            for d_gate in d_embedded
        ]
        d_inputs = np.array(d_inputs, states.dtype).reshape(self.inputs.shape)
        d_inputs[:, PADDING::_VOCAB_SIZE] = 0
        flat_states = states.reshape(_DIRECTIONS, -1, hidden_size)
        d_outputs = (
            d_stacked_logits.reshape(_DIRECTIONS, len(self.bias), -1) @ flat_states
        )
        return float(loss), ByteGru(
            d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(1, 2))
        )

    def _states(
        self, input_ids: np.ndarray, on_step: Callable | None = None
    ) -> np.ndarray:
        """Return hidden states, indexed by direction, time step and window.

        ``on_step`` is called at each step with the activations needed for backpropagation.
        """
        seq_len, _, batch_size = input_ids.shape
        state = np.zeros(
            (_DIRECTIONS, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        states = np.empty((_DIRECTIONS, seq_len, *state.shape[1:]), state.dtype)
        for t in range(seq_len):
            gates = self.inputs.take(input_ids[t], axis=1)
            projected = state @ self.recurrent
            sigmoid_gates, candidate = gates[:2], gates[2]
            sigmoid_gates += projected[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += sigmoid_gates[0] * projected[2]
            np.tanh(candidate, out=candidate)
            if on_step:
                on_step((state, gates, projected[2]))
            delta = candidate - state
            delta *= sigmoid_gates[1]
            state = np.add(state, delta, out=states[:, t])
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        flat = states.reshape(_DIRECTIONS, -1, states.shape[-1])
        forward, backward = (self.outputs @ flat.swapaxes(1, 2)).reshape(
            2, -1, *states.shape[1:3]
        )
        scores = forward + backward[:, ::-1]
        scores += self.bias[:, None, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores


def fit(
    network: ByteGru,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.03,
) -> ByteGru:
    """Train with Adam and gradient clipping on batches of windows and per-position labels."""
    weights = [param.copy() for param in network]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        _, gradients = ByteGru(*weights).gradients(*next_batch())
        norm = max(sum(float(np.square(grad).sum()) for grad in gradients) ** 0.5, 1.0)
        step_size = (
            learning_rate
            * (1 - 0.9 * step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / norm - m)
            v += 0.01 * (np.square(gradient / norm) - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return ByteGru(*weights)


def _bidirectional_input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``inputs``, indexed by time step, direction and window."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)
