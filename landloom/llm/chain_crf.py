"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A label sequence's score is the sum of the `emissions` of its positive tokens, plus
`transition_score` for each adjacent pair of positive tokens. With two labels, this is as
expressive as a full transition matrix.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from landloom.kernels import ragged

# Clip scores so the odds cannot overflow; at this limit probabilities are effectively 0 or 1.
_MAX_SCORE = 40.0


@dataclass(frozen=True)
class Marginals:
    """Per-token results of the forward-backward algorithm.

    `marked` is the probability that the token is positive, `continued` is the probability that
    both it and the previous token are positive, and `log_partition` is its contribution to the
    sequence's log partition function.
    """

    marked: np.ndarray
    continued: np.ndarray
    log_partition: np.ndarray


def forward_backward(
    emissions: np.ndarray, transition_score: float, sizes: np.ndarray
) -> Marginals:
    """Compute exact marginals for concatenated sequences whose lengths are given by `sizes`."""
    odds = np.exp(np.clip(emissions, -_MAX_SCORE, _MAX_SCORE))
    transitions = np.full(
        len(odds) + 1, np.exp(np.clip(transition_score, -_MAX_SCORE, _MAX_SCORE))
    )
    transitions[ragged.offsets(sizes)] = 1
    forward = _forward_odds(odds * transitions[:-1], odds, np.ones(len(odds)))
    backward = _forward_odds(
        (odds * transitions[1:])[::-1], odds[::-1], np.ones(len(odds))
    )[::-1]

    posterior_odds = forward * backward / odds
    probs = posterior_odds / (1 + posterior_odds)
    prev_odds = np.concatenate(([0], forward)) * transitions
    prev_odds[ragged.offsets(sizes)] = 0
    return Marginals(
        probs, probs * (prev_odds / (1 + prev_odds))[:-1], np.log1p(forward)
    )


def _forward_odds(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Solve x[t] = (p[t] x[t-1] + q[t]) / (r[t] x[t-1] + 1) from x[-1] = 0.

    Two consecutive steps compose into one of the same form, so a recursive prefix scan can halve
    the sequence at each level. This takes O(n) work in O(log n) array operations.
    """
    if len(p) < 2:
        return q
    (p1, q1, r1), (p2, q2, r2) = (
        [x[part] for x in (p, q, r)] for part in np.s_[:-1:2, 1::2]
    )
    scale = 1 / (r2 * q1 + 1)
    odd_terms = _forward_odds(
        (p2 * p1 + q2 * r1) * scale, (p2 * q1 + q2) * scale, (r2 * p1 + r1) * scale
    )
    result = np.empty(len(p))
    prev = odd_terms[: (len(p) - 1) // 2]
    result[0], result[1::2] = q[0], odd_terms
    result[2::2] = (p[2::2] * prev + q[2::2]) / (r[2::2] * prev + 1)
    return result


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a convex function using L-BFGS with a backtracking line search.

    `objective` must return the function's value and gradient.
    """
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=12)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] ** 2).sum()
            )
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_delta @ direction / (step @ grad_delta)
            )

        for step_size in 0.5 ** np.arange(20):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        if value - new_value <= 1e-4 * abs(value):
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((step_size * direction, new_gradient - gradient))
        x = x + step_size * direction
        value = new_value
        gradient = new_gradient
    return x
