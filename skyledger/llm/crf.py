"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Each item consists of a list of feature names and the type of its link to the previous item.
Feature weights contribute to the score of label 1. Each link type has its own 2x2 matrix of
transition weights. Every chain starts from an implicit label 0.
"""

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa

ChainItem = tuple[Sequence[str], int]
CHAIN_TYPE = pa.list_(
    pa.struct({"features": pa.list_(pa.string()), "link": pa.int32()})
)


@dataclass(frozen=True)
class ChainModel:
    """CRF feature weights and transition weights, indexed as ``transitions[link][previous label][label]``."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(self, chain: Sequence[ChainItem]) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to label 0."""
        score_0, score_1, backpointers = 0.0, -np.inf, []
        for features, link in chain:
            (w00, w01), (w10, w11) = self.transitions[link]
            backpointers.append(
                (score_1 + w10 > score_0 + w00, score_1 + w11 > score_0 + w01)
            )
            score_0, score_1 = max(score_0 + w00, score_1 + w10), max(
                score_0 + w01, score_1 + w11
            )
            score_1 += sum(map(self.weights.get, features, repeat(0.0)))
        labels, label = [], score_1 > score_0
        for best_previous in reversed(backpointers):
            labels.append(label)
            label = best_previous[label]
        return labels[::-1]


def fit_crf(
    chains: pa.ListArray,
    labels: pa.ListArray,
    num_link_types: int,
    l2_penalty: float = 1.0,
    max_iterations: int = 100,
) -> ChainModel:
    """Fit a CRF by maximising the conditional log likelihood minus ``l2_penalty * ||w||^2 / 2``."""
    likelihood = ChainLikelihood(chains, labels, num_link_types)

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = likelihood(parameters)
        return (
            l2_penalty * (parameters @ parameters) / 2 - value,
            l2_penalty * parameters - gradient,
        )

    feature_names = likelihood.names
    fitted = _minimize_lbfgs(
        loss, np.zeros(len(feature_names) + 4 * num_link_types), max_iterations
    )
    transitions = fitted[len(feature_names) :].reshape(-1, 2, 2).tolist()
    return ChainModel(dict(zip(feature_names, fitted.tolist())), transitions)


class ChainLikelihood:
    """Computes the log likelihood and its gradient for labelled ``CHAIN_TYPE`` values.

    The parameter vector holds the feature weights in ``names`` order, then the transition weights.
    """

    def __init__(self, chains: pa.ListArray, labels: pa.ListArray, num_link_types: int):
        if not chains.value_lengths().equals(labels.value_lengths()):
            raise ValueError("every item of a chain needs exactly one label")
        features, links = chains.flatten().flatten()
        encoded = features.flatten().dictionary_encode()
        self.names = encoded.dictionary.to_pylist()
        self.features = encoded.indices.to_numpy().astype(int)
        self.rows = features.value_parent_indices().to_numpy()
        self.links = np.eye(num_link_types)[links.to_numpy()]

        lengths = chains.value_lengths().to_numpy()
        lengths = lengths[lengths > 0]
        self.firsts = np.cumsum(lengths) - lengths
        self.lasts = np.cumsum(lengths) - 1
        self.chain_of = np.repeat(np.arange(len(lengths)), lengths)
        # Group item indices by position, from the second onward, to vectorise each step across chains.
        self.steps = [
            self.firsts[lengths > n] + n for n in range(1, lengths.max(initial=0))
        ]

        current = labels.flatten().cast(pa.int64()).to_numpy()
        previous = np.roll(current, 1)
        previous[self.firsts] = 0
        self.observed = np.eye(4)[2 * previous + current].reshape(-1, 2, 2)

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.split(parameters, [len(self.names)])
        scores = (self.links @ transitions.reshape(-1, 4)).reshape(-1, 2, 2)
        scores[:, :, 1] += np.bincount(self.rows, weights[self.features], len(scores))[
            :, None
        ]
        expected, log_partition = self._marginals(scores)
        residuals = self.observed - expected
        item_residuals = residuals[:, :, 1].sum(axis=1)
        feature_gradient = np.bincount(
            self.features, item_residuals[self.rows], len(self.names)
        )
        transition_gradient = self.links.T @ residuals.reshape(-1, 4)
        return (scores * self.observed).sum() - log_partition, np.append(
            feature_gradient, transition_gradient
        )

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, float]:
        """Run forward-backward and return the transition marginals and the summed log partition function."""
        log_alpha, log_beta = np.zeros((2, len(scores), 2))
        log_alpha[self.firsts, 1] = -np.inf
        for step in self.steps:
            path_scores = log_alpha[step - 1, :, None] + scores[step - 1]
            log_alpha[step] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for step in reversed(self.steps):
            path_scores = scores[step] + log_beta[step, None, :]
            log_beta[step - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
        log_joint = log_alpha[:, :, None] + scores + log_beta[:, None, :]
        log_partitions = np.logaddexp.reduce(
            log_joint[self.lasts].reshape(-1, 4), axis=1
        )
        return (
            np.exp(log_joint - log_partitions[self.chain_of, None, None]),
            log_partitions.sum(),
        )


def _minimize_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    value, gradient = loss(point)
    history = deque(maxlen=20)
    for _ in range(max_iterations):
        if np.abs(gradient).max() < 0.05:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss(point + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
