"""Forward-backward algorithm for a linear-chain CRF, vectorized over a batch of sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LANE_STEPS = 128
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearChain:
    """Forward and backward messages for concatenated sequences, shaped (n_labels, n_items)."""

    evidence: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray
    moves: np.ndarray
    begins: np.ndarray

    @classmethod
    def of(
        cls, scores: np.ndarray, log_transitions: np.ndarray, is_start: np.ndarray
    ) -> LinearChain:
        """Run forward-backward on log-potentials. `is_start` marks each sequence's first item."""
        emissions = np.exp(scores - scores.max(axis=0), dtype=float)
        transitions = np.exp(log_transitions - log_transitions.max())
        forward = _compute_forward_messages(emissions, transitions, is_start)
        backward = _compute_forward_messages(
            emissions[:, ::-1], transitions.T, np.roll(is_start, -1)[::-1]
        )[:, ::-1]
        return cls(emissions, forward, backward, transitions, is_start)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each item, given its full sequence."""
        joint = self.from_left * self.evidence
        joint *= self.from_right
        joint /= joint.sum(axis=0)
        return joint

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        left = (self.from_left * self.evidence)[:, :-1]
        right = (self.evidence * self.from_right)[:, 1:]
        weight = ~self.begins[1:] / (left * (self.moves @ right)).sum(axis=0)
        return self.moves * ((left * weight) @ right.T)


def _compute_forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute each item's normalized forward message from the earlier items in its sequence.

    Items are split into fixed-length lanes that run in parallel, regardless of sequence length.
    Each lane starts from a uniform message on the first sweep, and from the preceding lane's final
    message after that. Sweeps repeat until every lane matches the previous sweep within tolerance,
    which a chain reaches within a few items.
    """
    n_labels, n_items = emissions.shape
    n_lanes = max(-(-n_items // _LANE_STEPS), 1)
    padding = n_lanes * _LANE_STEPS - n_items
    emissions = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    emissions = (
        emissions.reshape(n_labels, n_lanes, _LANE_STEPS).transpose(2, 0, 1).copy()
    )
    is_start = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(n_lanes, _LANE_STEPS)
        .T
    )

    messages = np.zeros_like(emissions)
    message = np.full((n_labels, n_lanes), 1 / n_labels)
    for iteration in range((n_lanes + 1) * _LANE_STEPS):
        step = iteration % _LANE_STEPS
        if step == 0:
            message = np.roll(message, 1, axis=1)
        message[:, is_start[step]] = 1 / n_labels
        if (
            iteration >= _LANE_STEPS
            and np.abs(message / messages[step] - 1).max() < _TOLERANCE
        ):
            break
        messages[step] = message
        message = transitions.T @ (message * emissions[step])
        message /= message.sum(axis=0)
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_items]
