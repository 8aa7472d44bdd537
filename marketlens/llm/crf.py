"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Sequences are packed in time-major order, longest first, so each step of forward-backward or Viterbi is
one array operation over all active sequences. Every sequence starts with an implicit transition from label 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marketlens.llm.arrays import sizes_to_bounds, enumerate_rows

EPOCHS = 10
SEQUENCES_PER_STEP = 128
LEARNING_RATE = 0.5
L2_PENALTY = 0.05


@dataclass(frozen=True)
class ChainModel:
    """A linear-chain CRF with an emission weight per (feature, label) and a transition weight per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        shape: tuple[int, int],
    ) -> ChainModel:
        """Maximise the L2-regularised conditional likelihood with AdaGrad. Sequences should be in random order.

        Each row of `features` contains one feature index per token, `bounds` contains the sequence
        offsets, and `shape` is (number of features, number of labels).
        """
        n_features, n_labels = shape
        parameters = np.zeros((n_features + n_labels, n_labels), np.float32)
        model = cls(parameters[:n_features], parameters[n_features:])
        batches = []
        for start in range(0, len(bounds) - 1, SEQUENCES_PER_STEP):
            order, steps = order_by_time_step(
                bounds[start : start + SEQUENCES_PER_STEP + 1]
            )
            batches.append((features[:, order], np.eye(n_labels)[labels[order]], steps))
        squared_grad_sum = np.full(parameters.shape, 0.1)
        for batch in batches * EPOCHS:
            gradient = model.gradient(*batch) + L2_PENALTY / len(batches) * parameters
            squared_grad_sum += gradient**2
            parameters -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros(
            (features.shape[1], len(self.transitions)), self.weights.dtype
        )
        for row in features:
            scores += self.weights.take(row, axis=0)
        return scores

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each token's label in the most likely label sequence, using Viterbi decoding."""
        order, steps = order_by_time_step(bounds)
        # Scores are relative to staying in label 0, to preserve precision on long sequences.
        emissions = self.emissions(features)[order]
        transitions = self.transitions - self.transitions[0, 0]
        scores = np.ascontiguousarray(emissions.T) - emissions[:, 0]
        for prev_step, step in zip([None, *steps], steps):
            if prev_step is None:
                scores[:, step] += transitions[0, :, None]
            else:
                scores[:, step] += (
                    scores[:, None, _continuing_slice(prev_step, step)]
                    + transitions[:, :, None]
                ).max(axis=0)
        labels = np.empty(len(order), np.int64)
        next_labels = np.empty(0, np.int64)
        for step in reversed(steps):
            scores[:, step.start : step.start + len(next_labels)] += transitions[
                :, next_labels
            ]
            labels[order[step]] = next_labels = scores[:, step].argmax(axis=0)
        return labels

    def gradient(
        self, features: np.ndarray, targets: np.ndarray, steps: list[slice]
    ) -> np.ndarray:
        """Compute the negative log-likelihood gradient (expected minus observed counts) for time-major tokens."""
        emissions = np.exp(self.emissions(features), dtype=np.float64)
        transitions = np.exp(self.transitions, dtype=np.float64)
        forward = np.empty_like(emissions)
        backward = np.ones_like(emissions)
        for prev_step, step in zip([None, *steps], steps):
            forward_message = (
                transitions[0]
                if prev_step is None
                else forward[_continuing_slice(prev_step, step)] @ transitions
            )
            forward[step] = _normalise_rows(forward_message * emissions[step])
        transition_grad = np.zeros_like(transitions)
        for prev_step, step in reversed(list(zip(steps, steps[1:]))):
            prev_active = _continuing_slice(prev_step, step)
            suffix_scores = emissions[step] * backward[step]
            backward_message = suffix_scores @ transitions.T
            backward[prev_active] = _normalise_rows(backward_message)
            scaled_forward = forward[prev_active] / (
                forward[prev_active] * backward_message
            ).sum(axis=1, keepdims=True)
            transition_grad += (
                transitions * (scaled_forward.T @ suffix_scores)
                - targets[prev_active].T @ targets[step]
            )
        residuals = _normalise_rows(forward * backward) - targets
        transition_grad[0] += sum(
            residuals[first_step].sum(axis=0) for first_step in steps[:1]
        )
        feature_ids = features.ravel()
        feature_grad = [
            np.bincount(
                feature_ids, np.tile(residual, len(features)), len(self.weights)
            )
            for residual in residuals.T
        ]
        return np.r_[np.transpose(feature_grad), transition_grad]


def order_by_time_step(bounds: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return token indices ordered by time step, then by descending sequence length, and a slice for each step."""
    sizes = np.diff(bounds)
    sorted_starts = bounds[:-1][np.argsort(-sizes, kind="stable")]
    active_counts = np.cumsum(np.bincount(sizes, minlength=1)[::-1])[::-1][1:]
    position, sequence = enumerate_rows(active_counts)
    step_bounds = sizes_to_bounds(active_counts).tolist()
    return sorted_starts[sequence] + position, list(
        map(slice, step_bounds, step_bounds[1:])
    )


def _continuing_slice(prev_step: slice, step: slice) -> slice:
    """Return the part of `prev_step` whose sequences are still active at `step`."""
    return slice(prev_step.start, prev_step.start + step.stop - step.start)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
