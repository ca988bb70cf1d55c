"""L-BFGS with a strong Wolfe line search (Nocedal and Wright, 2006), configured to match MLlib's estimators."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Maps a weight vector to its (loss, gradient).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_EVALS = 10
_DECREASE, _CURVATURE, _GROWTH = 1e-4, 0.9, 1.5


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize(
    objective: Objective, weights: np.ndarray, max_iter: int, tolerance: float
) -> tuple[np.ndarray, list]:
    """Run up to ``max_iter`` iterations and return the weights and the loss history, including the initial loss."""
    loss, gradient = objective(weights)
    losses = [float(loss)]
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while len(losses) <= max_iter and np.linalg.norm(gradient) > max(
        tolerance * losses[-1], 1e-8
    ):
        direction = _compute_search_direction(gradient, history)
        start = _LineSearchPoint(0.0, losses[-1], gradient @ direction, gradient)
        step = 1 / np.linalg.norm(direction) if len(losses) == 1 else 1.0
        if accepted := _line_search(objective, weights, direction, start, step):
            history.append((accepted.step * direction, accepted.gradient - gradient))
            weights = weights + accepted.step * direction
            gradient = accepted.gradient
            losses.append(float(accepted.loss))
        elif history:
            history.clear()
        else:
            break
    return weights, losses


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction with the L-BFGS two-loop recursion over recent weight and gradient deltas."""
    direction, alphas = -gradient, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        weight_delta, grad_delta = history[-1]
        direction *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
    for (weight_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - grad_delta @ direction / (weight_delta @ grad_delta)
        ) * weight_delta
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step: float,
) -> _LineSearchPoint | None:
    """Return a point that satisfies the strong Wolfe conditions, or None if the search fails."""

    def evaluate(step: float) -> _LineSearchPoint:
        loss, gradient = objective(weights + step * direction)
        return _LineSearchPoint(step, loss, gradient @ direction, gradient)

    def has_insufficient_decrease(
        point: _LineSearchPoint, best: _LineSearchPoint
    ) -> bool:
        return (
            point.loss > start.loss + _DECREASE * point.step * start.slope
            or point.loss >= best.loss
        )

    def satisfies_curvature(point: _LineSearchPoint) -> bool:
        return abs(point.slope) <= _CURVATURE * abs(start.slope)

    def zoom(
        best: _LineSearchPoint, other: _LineSearchPoint
    ) -> _LineSearchPoint | None:
        for _ in range(_MAX_LINE_SEARCH_EVALS):
            point = evaluate(
                _cubic_minimum(
                    *sorted((best, other), key=lambda endpoint: endpoint.step)
                )
            )
            if has_insufficient_decrease(point, best):
                other = point
            elif satisfies_curvature(point):
                return point
            else:
                best, other = point, (
                    best if point.slope * (other.step - best.step) >= 0 else other
                )
        return None

    best = start
    for _ in range(_MAX_LINE_SEARCH_EVALS):
        point = evaluate(step)
        if has_insufficient_decrease(point, best):
            return zoom(best, point)
        if satisfies_curvature(point):
            return point
        if point.slope >= 0:
            return zoom(point, best)
        best, step = point, _GROWTH * step
    return None


def _cubic_minimum(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the step that minimizes the cubic interpolant of two points, clipped to the middle 80% of the interval."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
