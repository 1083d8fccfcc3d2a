"""A linear-chain conditional random field (CRF) with 0/1 labels, vectorized across chains."""

from dataclasses import dataclass

import numpy as np

from threadlake.llm.batches import sizes_to_offsets
from threadlake.llm.training import minimise


class ChainLayout:
    """Index layout for chains of the given `lengths`, stored consecutively in one flat array."""

    def __init__(self, lengths: np.ndarray):
        self.offsets = sizes_to_offsets(lengths)
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        self.last = self.offsets[1:][np.asarray(lengths) > 0] - 1
        position = np.arange(len(self.owner)) - self.offsets[self.owner]
        self.followers = np.flatnonzero(position)
        # Group item indices by time step, starting from the second item of each chain.
        by_position = np.argsort(position, kind="stable")
        self.steps = np.split(by_position, np.cumsum(np.bincount(position)))[1:-1]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission `weights` for label 1, where `transitions[a, b]` scores b following a."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        chains: ChainLayout,
        l2_penalty: float,
    ) -> "ChainCrf":
        """Fit the CRF by maximum likelihood with L2 regularization."""
        next_indices = chains.followers
        transition_ids = (2 * labels[next_indices - 1] + labels[next_indices]).astype(
            int
        )
        observed = np.concatenate(
            [labels @ features, np.bincount(transition_ids, minlength=4)]
        )

        def build_model(params: np.ndarray) -> ChainCrf:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = build_model(params)._expectations(
                features, chains
            )
            loss = log_partition - params @ observed + l2_penalty / 2 * params @ params
            return loss, expected - observed + l2_penalty * params

        return build_model(minimise(objective, np.zeros(len(observed))))

    def marginals(self, features: np.ndarray, chains: ChainLayout) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        _, forward, backward = self._forward_backward(features, chains)
        return _softmax(forward + backward)[:, 1]

    def _forward_backward(
        self, features: np.ndarray, chains: ChainLayout
    ) -> tuple[np.ndarray, ...]:
        """Return the log-space emission, forward and backward scores per item and label."""
        emissions = np.column_stack(
            [np.zeros(len(features)), (features * self.weights).sum(axis=1)]
        )
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in chains.steps:
            path_scores = forward[indices - 1, :, None] + self.transitions
            forward[indices] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in reversed(chains.steps):
            path_scores = (
                self.transitions + (emissions[indices] + backward[indices])[:, None]
            )
            backward[indices - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
        return emissions, forward, backward

    def _expectations(
        self, features: np.ndarray, chains: ChainLayout
    ) -> tuple[float, np.ndarray]:
        """Return the log partition function and the expected feature sums and transition counts."""
        emissions, forward, backward = self._forward_backward(features, chains)
        next_indices = chains.followers
        pair_scores = (
            forward[next_indices - 1, :, None]
            + self.transitions
            + (emissions + backward)[next_indices, None]
        )
        expected = [
            _softmax(forward + backward)[:, 1] @ features,
            _softmax(pair_scores.reshape(-1, 4)).sum(axis=0),
        ]
        return np.logaddexp(*forward[chains.last].T).sum(), np.concatenate(expected)


def _softmax(log_scores: np.ndarray) -> np.ndarray:
    scores = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)
