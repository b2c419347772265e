"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one chain whose state resets at the start of each sequence. The
forward-backward pass is then a prefix product of 2 x 2 matrices, computed with a pairwise scan. This
takes linear work in a few array operations, whether a batch has one long sequence or many short ones.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np

# Scores are clipped to prevent underflow in products. Probabilities saturate well before this bound.
_MAX_SCORE = 40.0


class FeatureMatrix(Protocol):
    """A matrix with one row per position and one column per weight, such as a numpy array."""

    shape: tuple[int, int]

    def __matmul__(self, weights: np.ndarray) -> np.ndarray: ...

    def __rmatmul__(self, per_position: np.ndarray) -> np.ndarray: ...


class SparseIndicatorMatrix:
    """A sparse binary :class:`FeatureMatrix`. Each row of ``columns`` lists a position's active feature indices."""

    __array_ufunc__ = None

    def __init__(self, columns: np.ndarray, width: int):
        self._positions, slots = np.nonzero(columns >= 0)
        self._columns = columns[self._positions, slots]
        self.shape = (len(columns), width)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._positions, weights[self._columns], self.shape[0])

    def __rmatmul__(self, per_position: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, per_position[self._positions], self.shape[1])


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. ``weights`` score label 1 against label 0; ``transitions[i, j]`` scores label j following i."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: FeatureMatrix,
        labels: np.ndarray,
        is_start: np.ndarray,
        penalty: float,
    ) -> "ChainCrf":
        """Maximise the conditional likelihood of boolean ``labels``, with an L2 ``penalty``.

        ``is_start`` marks the first position of each sequence. Empty input gives all-zero weights.
        """
        initial_params = np.zeros(features.shape[1] + 4)
        params = (
            _minimize_lbfgs(
                build_objective(features, labels, is_start, penalty), initial_params
            )
            if len(labels)
            else initial_params
        )
        return cls(params[:-4], params[-4:].reshape(2, 2))

    def marginals(self, scores: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, where ``scores`` is ``features @ weights``."""
        potentials = _compute_potentials(scores, self.transitions, is_start)
        forward, backward = _forward_backward_odds(potentials)
        odds = (
            backward
            * (potentials[0, 1] + forward * potentials[1, 1])
            / (potentials[0, 0] + forward * potentials[1, 0])
        )
        return odds / (1 + odds)


Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def build_objective(
    features: FeatureMatrix, labels: np.ndarray, is_start: np.ndarray, penalty: float
) -> Objective:
    """Build a function that returns the regularised negative log-likelihood and its gradient.

    Its parameter vector contains the feature weights followed by the transition scores.
    """
    transition_counts = np.bincount(
        (2 * np.roll(labels, 1) + labels)[~is_start], minlength=4
    )

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.clip(features @ params[:-4], -_MAX_SCORE, _MAX_SCORE)
        transitions = params[-4:]
        potentials = _compute_potentials(scores, transitions.reshape(2, 2), is_start)
        forward, backward = _forward_backward_odds(potentials)
        potentials[1] *= forward
        log_partition = np.log(potentials.sum(axis=(0, 1)) / (1 + forward)).sum()
        potentials[:, 1] *= backward
        pair_marginals = potentials / potentials.sum(axis=(0, 1))
        residuals = pair_marginals[0, 1] + pair_marginals[1, 1] - labels
        gradient = np.concatenate(
            [
                residuals @ features,
                (pair_marginals * ~is_start).sum(axis=2).ravel() - transition_counts,
            ]
        )
        loss = log_partition - scores[labels].sum() - transitions @ transition_counts
        return loss + penalty / 2 * params @ params, gradient + penalty * params

    return evaluate


def _compute_potentials(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return an array whose ``[i, j, t]`` entry is the potential of label j at position t following label i."""
    potentials = np.repeat(
        np.exp(np.clip(transitions, -_MAX_SCORE, _MAX_SCORE))[:, :, None],
        len(scores),
        axis=2,
    )
    potentials[:, :, np.flatnonzero(is_start)] = 1
    potentials[:, 1] *= np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    return potentials


def _forward_backward_odds(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the odds of label 1 in the incoming forward message and the backward message at each position."""
    length = potentials.shape[2]
    if length <= 1:
        return np.ones(length), np.ones(length)
    if length % 2:
        potentials = np.concatenate([potentials, np.eye(2)[:, :, None]], axis=2)
    left = potentials[:, :, 0::2]
    right = potentials[:, :, 1::2]
    products = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    products /= products[0, 0] + products[1, 1]
    pair_forward, pair_backward = _forward_backward_odds(products)

    forward = np.repeat(pair_forward, 2)
    backward = np.repeat(pair_backward, 2)
    forward[1::2] = (left[0, 1] + pair_forward * left[1, 1]) / (
        left[0, 0] + pair_forward * left[1, 0]
    )
    backward[0::2] = (right[1, 0] + right[1, 1] * pair_backward) / (
        right[0, 0] + right[0, 1] * pair_backward
    )
    return forward[:length], backward[:length]


def _minimize_lbfgs(
    objective: Objective,
    params: np.ndarray,
    max_iterations: int = 80,
    history_size: int = 8,
) -> np.ndarray:
    """Minimise the objective using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iterations):
        step = -_precondition_gradient(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-9:
            step /= 2
        grad_delta = trial[1] - gradient
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement < 1e-4 * loss or step @ grad_delta <= 0:
            break
        history = [*history[1 - history_size :], (step, grad_delta)]
    return params


def _precondition_gradient(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    gradient = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        gradient = (
            gradient + (alpha - grad_delta @ gradient / (step @ grad_delta)) * step
        )
    return gradient
