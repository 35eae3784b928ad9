"""A NumPy bidirectional LSTM that predicts a probability for each time step of a sequence."""

from collections.abc import Iterator, Sequence

import numpy as np

# Sequences of similar length are padded into batches of about this many time steps.
TRAINING_STEPS, PREDICTING_STEPS = 768, 8192


class BiLstm:
    """A dense layer, a forward and a backward LSTM, and a logistic output layer over all three.

    Array axes are (step, direction, sequence, unit). The backward LSTM receives each sequence reversed, so both
    directions advance in a single matrix multiplication and padding always follows the valid steps.
    """

    def __init__(
        self, inputs: int, units: int = 32, seed: int = 42, dtype: type = np.float32
    ):
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(dtype)

        self._seed = seed
        self.weights = {
            "dense": init_weights(inputs, units),
            "dense_bias": np.zeros(units, dtype),
            "entering": init_weights(2, units, 4 * units),
            "recurrent": init_weights(2, units, 4 * units),
            # Gate order is input, forget, output, candidate. The forget bias starts at 1 so cells retain their state.
            "gate_bias": np.tile(
                np.repeat(np.array([0, 1, 0, 0], dtype), units), (2, 1, 1)
            ),
            "output": init_weights(3 * units, 1),
            "output_bias": np.zeros(1, dtype),
        }

    def predict(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return per-step probabilities for each sequence. Sequences may have any length, including zero."""
        results = [np.zeros(0)] * len(sequences)
        for batch in _batch_by_length(sequences, PREDICTING_STEPS):
            inputs, lengths = _pad_sequences([sequences[i] for i in batch])
            probabilities = _ForwardPass(self.weights, inputs, lengths).probabilities
            for batch_idx, (seq_idx, length) in enumerate(zip(batch, lengths)):
                results[seq_idx] = probabilities[:length, batch_idx]
        return results

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the cross-entropy loss, averaged over all time steps."""
        return _ForwardPass(self.weights, *_pad_sequences(sequences)).gradients(
            _pad_sequences(labels)[0]
        )

    def fit(
        self,
        sequences: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        epochs: int,
        learning_rate: float,
    ) -> "BiLstm":
        """Train with Adam and weight decay, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(self._seed)
        batches = list(_batch_by_length(sequences, TRAINING_STEPS))
        schedule = [
            batches[i] for _ in range(epochs) for i in rng.permutation(len(batches))
        ]
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step, batch in enumerate(schedule, start=1):
            step_size = learning_rate * (1 - (step - 1) / len(schedule))
            for name, gradient in self.gradients(
                [sequences[i] for i in batch], [labels[i] for i in batch]
            ).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6)
                )
                self.weights[name] -= step_size * (update + 0.05 * self.weights[name])
        return self


class _ForwardPass:
    """A forward pass over a padded batch that caches the activations for backpropagation through time."""

    def __init__(
        self, weights: dict[str, np.ndarray], inputs: np.ndarray, lengths: np.ndarray
    ):
        inputs = inputs.astype(weights["dense"].dtype, copy=False)
        self._weights, self._inputs = weights, inputs
        steps = np.arange(len(inputs))[:, None]
        self._real = steps < lengths
        self._reversed = np.where(self._real, lengths - 1 - steps, steps), np.arange(
            len(lengths)
        )
        self._dense = np.maximum(
            _matmul(inputs, weights["dense"]) + weights["dense_bias"], 0
        )
        self._read = np.stack([self._dense, self._dense[self._reversed]], axis=1)
        # Express sigmoid as a scaled and shifted tanh, so a single call activates all four gates.
        scale = np.repeat(
            np.array([0.5, 0.5, 0.5, 1], inputs.dtype), self._dense.shape[-1]
        )
        shift = 1 - scale
        recurrent = weights["recurrent"] * scale
        self._gates = (
            self._read @ (weights["entering"] * scale) + weights["gate_bias"] * scale
        )
        # Index t holds the state before step t.
        self._cells, self._hidden = np.zeros(
            (2, len(inputs) + 1, *self._read.shape[1:]), inputs.dtype
        )
        cell, hidden = self._cells[0], self._hidden[0]
        for step, (gates, in_gate, forget_gate, out_gate, candidate) in enumerate(
            zip(self._gates, *_split_gates(self._gates)), 1
        ):
            gates += hidden @ recurrent
            np.add(np.tanh(gates) * scale, shift, out=gates)
            cell = np.add(
                forget_gate * cell, in_gate * candidate, out=self._cells[step]
            )
            hidden = np.multiply(out_gate, np.tanh(cell), out=self._hidden[step])
        self._joined = np.concatenate(
            [self._dense, self._hidden[1:, 0], self._hidden[1:, 1][self._reversed]],
            axis=-1,
        )
        self.probabilities = _sigmoid(
            _matmul(self._joined, weights["output"]) + weights["output_bias"]
        )[..., 0]

    def gradients(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        weights = self._weights
        d_output = ((self.probabilities - labels) * self._real / int(self._real.sum()))[
            ..., None
        ]
        d_dense, d_forward, d_backward = np.split(
            d_output * weights["output"][:, 0], 3, axis=-1
        )
        d_lstm_out = np.stack([d_forward, d_backward[self._reversed]], axis=1)
        # Local gate derivatives are vectorised over all steps, so the loop only applies the chain rule.
        in_gate, forget_gate, out_gate, candidate = map(
            np.ascontiguousarray, _split_gates(self._gates)
        )
        tanh_cells = np.tanh(self._cells[1:])
        recurrent = np.ascontiguousarray(weights["recurrent"].mT)
        gate_operands = [
            (in_gate, candidate),
            (forget_gate, self._cells[:-1]),
            (out_gate, tanh_cells),
        ]
        local_grads = [
            *(gate * (1 - gate) * operand for gate, operand in gate_operands),
            in_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(local_grads, axis=-1)
        d_hidden_d_cell = out_gate * (1 - tanh_cells**2)
        d_hidden = d_cell = 0.0
        for step in reversed(range(len(d_gates))):
            d_hidden = d_hidden + d_lstm_out[step]
            d_cell = d_cell + d_hidden * d_hidden_d_cell[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=-1)
            d_hidden = d_gates[step] @ recurrent
            d_cell = d_cell * forget_gate[step]
        d_lstm_in = d_gates @ weights["entering"].mT
        d_dense = (d_dense + d_lstm_in[:, 0] + d_lstm_in[:, 1][self._reversed]) * (
            self._dense > 0
        )
        return {
            "dense": _sum_outer_products(self._inputs, d_dense),
            "dense_bias": d_dense.sum(axis=(0, 1)),
            "entering": np.stack(
                [
                    _sum_outer_products(self._read[:, direction], d_gates[:, direction])
                    for direction in (0, 1)
                ]
            ),
            "recurrent": np.stack(
                [
                    _sum_outer_products(
                        self._hidden[:-1, direction], d_gates[:, direction]
                    )
                    for direction in (0, 1)
                ]
            ),
            "gate_bias": d_gates.sum(axis=(0, 2))[:, None],
            "output": _sum_outer_products(self._joined, d_output),
            "output_bias": d_output.sum(axis=(0, 1)),
        }


def _batch_by_length(
    sequences: Sequence[np.ndarray], max_steps: int
) -> Iterator[list[int]]:
    """Yield batches of indices of the non-empty sequences, longest first.

    Each batch holds at most ``max_steps`` padded steps, or a single sequence if that alone exceeds the limit.
    """
    order = sorted(
        (i for i, sequence in enumerate(sequences) if len(sequence)),
        key=lambda i: -len(sequences[i]),
    )
    start = 0
    while start < len(order):
        batch_size = max(max_steps // len(sequences[order[start]]), 1)
        yield order[start : start + batch_size]
        start += batch_size


def _pad_sequences(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array(list(map(len, sequences)))
    batch = np.zeros(
        (lengths.max(), len(sequences), *sequences[0].shape[1:]), sequences[0].dtype
    )
    for i, sequence in enumerate(sequences):
        batch[: len(sequence), i] = sequence
    return batch, lengths


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    units = gates.shape[-1] // 4
    return [gates[..., start : start + units] for start in range(0, 4 * units, units)]


def _matmul(tensor: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return np.tensordot(tensor, matrix, 1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
