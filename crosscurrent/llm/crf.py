"""A linear-chain conditional random field with labels bad (0) and good (1), vectorised across sequences."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from crosscurrent.llm.words import lengths_to_offsets


class LinearChainCRF(NamedTuple):
    """A CRF that scores ``features @ weights`` per good position and ``transitions[a, b]`` per label transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each position's probability of being good, for concatenated sequences of the given ``lengths``."""
        return _forward_backward(features @ self.weights, self.transitions, lengths)[0]


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward and return the marginals, expected transition counts and log partition function."""
    lengths = lengths[lengths > 0]
    longest_first = np.argsort(-lengths, kind="stable")
    first_indices = lengths_to_offsets(lengths)[longest_first]
    lengths = lengths[longest_first]
    last_indices = first_indices + lengths - 1
    emissions = np.stack([np.zeros_like(scores), scores], axis=1)
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    steps = np.arange(1, lengths.max(initial=0))
    for step, n_active in zip(steps, np.searchsorted(-lengths, -steps)):
        idx = first_indices[:n_active] + step
        forward[idx] += np.logaddexp.reduce(
            forward[idx - 1, :, None] + transitions, axis=1
        )
        idx = last_indices[:n_active] - step
        backward[idx] = np.logaddexp.reduce(
            transitions + (emissions[idx + 1] + backward[idx + 1])[:, None], axis=2
        )

    log_z = np.logaddexp.reduce(forward + backward, axis=1)
    non_initial = np.delete(np.arange(len(scores)), first_indices)
    suffix_scores = (emissions + backward - log_z[:, None])[non_initial, None]
    expected_counts = np.exp(
        forward[non_initial - 1, :, None] + transitions + suffix_scores
    ).sum(axis=0)
    return (
        np.exp(forward[:, 1] + backward[:, 1] - log_z),
        expected_counts,
        log_z[first_indices].sum(),
    )


def fit(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood. Sequences must be non-empty."""
    non_initial = np.delete(np.arange(len(labels)), lengths_to_offsets(lengths)[:-1])
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    observed = np.concatenate([labels @ features, transition_counts])

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, expected_counts, log_z = _forward_backward(
            features @ params[:-4], params[-4:].reshape(2, 2), lengths
        )
        loss = log_z - observed @ params + penalty * params @ params / 2
        return (
            loss,
            np.concatenate([marginals @ features, expected_counts.ravel()])
            - observed
            + penalty * params,
        )

    # The features are strongly correlated, so precondition the optimiser with their second moments.
    initial_hessian = np.eye(len(observed)) * (len(labels) + penalty)
    initial_hessian[:-4, :-4] = features.T @ features + 100 * penalty * np.eye(
        features.shape[1]
    )
    best_params = _minimise_bfgs(loss_and_grad, np.linalg.inv(initial_hessian))
    return LinearChainCRF(best_params[:-4], best_params[-4:].reshape(2, 2))


def _minimise_bfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    inv_hessian: np.ndarray,
) -> np.ndarray:
    """Minimise a strictly convex loss with BFGS, starting at zero, until the relative improvement is below 1e-7."""
    params = np.zeros(len(inv_hessian))
    identity = np.eye(len(inv_hessian))
    loss, grad = loss_and_grad(params)
    while True:
        step = -inv_hessian @ grad
        while (trial := loss_and_grad(params + step))[0] > loss + 1e-4 * (grad @ step):
            step /= 2
        if not loss - trial[0] > 1e-7 * (1 + loss):
            return params + step
        grad_delta = trial[1] - grad
        projection = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        params, (loss, grad) = params + step, trial
