"""A small bidirectional GRU for per-byte classification, with training implemented in NumPy.

Gates and candidate states use the softsign activation x / (1 + |x|), which is shaped like tanh at a sixth of the cost.
Inputs have shape (time steps, batch size), with one sequence per column, padded with PADDING.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_MOMENTUM_DECAY, _SCALE_DECAY = 0.9, 0.99
_MAX_GRADIENT_NORM = 1.0


class _StepCache(NamedTuple):
    """Activations of one time step. `recalled` is the candidate's projection of the previous state, before the reset gate."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    denominator = np.abs(values)
    denominator += 1
    values /= denominator
    return values


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _order_by_direction(steps: np.ndarray, direction: int) -> np.ndarray:
    return steps[::-1] if direction else steps


class Network(NamedTuple):
    """GRU weights. Axis 0 is the direction for all but `bias`; axis 1 of `inputs` and `recurrence` is the gate."""

    inputs: np.ndarray
    recurrence: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize random weights. PADDING weights are fixed at zero, so padding leaves the initial state at zero."""
        inputs = rng.normal(0, 0.5, (2, 3, PADDING + 1, hidden_size))
        # Vary the update gate bias so that units start with a mix of long and short memory.
        inputs[:, _UPDATE] += np.linspace(-4, 2, hidden_size)
        inputs[:, :, PADDING] = 0
        recurrence = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, n_classes, hidden_size))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrence, outputs, np.zeros((n_classes, 1)))
            )
        )

    def _read(self, tokens: np.ndarray, direction: int) -> Iterator[_StepCache]:
        state = np.zeros((tokens.shape[1], self.inputs.shape[-1]), self.inputs.dtype)
        for step_tokens in _order_by_direction(tokens, direction):
            input_proj = self.inputs[direction].take(step_tokens, axis=1)
            hidden_proj = state @ self.recurrence[direction]
            gates = input_proj[:_CANDIDATE]
            candidate = input_proj[_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            _sigmoid(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            prev_state = state
            state = state + gates[_UPDATE] * (_sigmoid(candidate) - state)
            yield _StepCache(
                prev_state, gates, hidden_proj[_CANDIDATE], candidate, state
            )

    def _classify(
        self, shape: tuple[int, int], steps_by_direction: Iterable[Iterable[_StepCache]]
    ) -> np.ndarray:
        logits = np.tile(self.bias, (shape[0], 1, shape[1]))
        for direction, steps in enumerate(steps_by_direction):
            for step_logits, step in zip(_order_by_direction(logits, direction), steps):
                step_logits += self.outputs[direction] @ step.state.T
        return _softmax(logits)

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the class probabilities at every position, with shape (time steps, classes, batch size)."""
        return self._classify(
            tokens.shape, (self._read(tokens, direction) for direction in range(2))
        )

    def gradient(self, tokens: np.ndarray, labels: np.ndarray) -> "Network":
        """Backpropagate through time the mean cross-entropy between each byte's prediction and its sequence's label."""
        steps_by_direction = [
            list(self._read(tokens, direction)) for direction in range(2)
        ]
        d_logits = self._classify(tokens.shape, steps_by_direction)
        is_byte = tokens != PADDING
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= is_byte[:, None] / is_byte.sum()

        grads = Network(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        for direction, steps in enumerate(steps_by_direction):
            transposed = np.ascontiguousarray(
                self.recurrence[direction].transpose(0, 2, 1)
            )
            d_inputs = np.empty(
                (len(steps), 3, *steps[0].state.shape), self.inputs.dtype
            )
            d_state = np.zeros_like(steps[0].state)
            for step, d_output, d_input in zip(
                steps[::-1],
                _order_by_direction(d_logits, direction)[::-1],
                d_inputs[::-1],
            ):
                grads.outputs[direction] += d_output @ step.state
                d_state += d_output.T @ self.outputs[direction]
                d_candidate = d_state * step.gates[_UPDATE]
                d_input[_CANDIDATE] = d_candidate * (1 - np.abs(step.candidate)) ** 2
                d_input[_UPDATE] = d_state * (step.candidate - step.before)
                d_input[_RESET] = d_input[_CANDIDATE] * step.recalled
                d_input[:_CANDIDATE] *= 2 * np.minimum(step.gates, 1 - step.gates) ** 2
                d_hidden_proj = d_input.copy()
                d_hidden_proj[_CANDIDATE] *= step.gates[_RESET]
                grads.recurrence[direction] += step.before.T @ d_hidden_proj
                d_state += (d_hidden_proj @ transposed).sum(axis=0) - d_candidate

            flat_tokens = _order_by_direction(tokens, direction).ravel()
            order = np.argsort(flat_tokens, kind="stable")
            unique_tokens, starts = np.unique(flat_tokens[order], return_index=True)
            time_idx, batch_idx = np.divmod(order, len(labels))
            grads.inputs[direction][:, unique_tokens] = np.add.reduceat(
                d_inputs[time_idx, :, batch_idx], starts
            ).transpose(1, 0, 2)
        grads.inputs[:, :, PADDING] = 0
        return grads


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update the network in place, taking one Adam step with gradient clipping per batch of tokens and labels."""
    first_moments, second_moments = (
        list(map(np.zeros_like, network)) for _ in range(2)
    )
    for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
        grads = network.gradient(*batch)
        grad_norm = sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        bias_corrected_rate = (
            learning_rate
            * (1 - _SCALE_DECAY**step) ** 0.5
            / (1 - _MOMENTUM_DECAY**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad /= max(1.0, grad_norm / _MAX_GRADIENT_NORM)
            first_moment += (1 - _MOMENTUM_DECAY) * (grad - first_moment)
            second_moment += (1 - _SCALE_DECAY) * (grad**2 - second_moment)
            weights -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
