"""Multinomial logistic regression with an L1 penalty, solved within a task.

Objective: mean log-loss + ``penalty`` * sum of |weight|, intercepts free. It is minimised by
orthant-wise limited-memory quasi-Newton steps (Andrew and Gao 2007). A problem is one region's
training days, so it is as small as the calendar; for many refits of so few rows, steps spread over
tasks would cost far more than the rows in them.
"""

from __future__ import annotations

import numpy as np

MEMORY = 10
# Steps over which the objective has to improve by more than the tolerance.
PATIENCE = 20


def _direction(slope: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Quasi-Newton direction from the last moves and changes of the gradient, where it descends."""
    d, shares = -slope, []
    for move, change in reversed(steps):
        shares.append((move @ d) / (move @ change))
        d = d - shares[-1] * change
    if steps:
        move, change = steps[-1]
        d = d * (move @ change) / (change @ change)
    for (move, change), share in zip(steps, reversed(shares)):
        d = d + (share - (change @ d) / (move @ change)) * move
    return np.where(d * slope < 0, d, 0.0)


def fit(x: np.ndarray, label: np.ndarray, classes: int, penalty: float, max_iter: int = 1000,
        tol: float = 1e-9) -> np.ndarray:
    """Weights ``(classes, features)`` for rows ``x`` with labels ``0 .. classes - 1``."""
    n, p = x.shape
    spread = x.std(axis=0, ddof=1) if n > 1 else np.zeros(p)
    scale = np.divide(1.0, spread, out=np.zeros(p), where=spread > 0)
    z = np.hstack([(x - x.mean(axis=0)) * scale, np.ones((n, 1))])
    truth = np.eye(classes)[label]
    l1 = np.tile(np.append(penalty * scale, 0.0), classes)

    def loss(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Penalised loss, gradient of the plain loss, and steepest slope of the penalised one."""
        margins = z @ w.reshape(classes, -1).T
        margins -= margins.max(axis=1, keepdims=True)
        chances = np.exp(margins)
        total = chances.sum(axis=1, keepdims=True)
        value = float(np.log(total).sum() - (margins * truth).sum()) / n
        grad = ((chances / total - truth).T @ z).ravel() / n
        at_zero = np.sign(grad) * np.maximum(np.abs(grad) - l1, 0.0)
        return value + float(l1 @ np.abs(w)), grad, np.where(w == 0, at_zero, grad + np.sign(w) * l1)

    start = np.zeros((classes, p + 1))
    start[:, -1] = np.log1p(truth.sum(axis=0))
    start[:, -1] -= start[:, -1].mean()
    w = start.ravel()
    value, grad, slope = loss(w)
    values, steps = [value], []
    for _ in range(max_iter):
        if np.linalg.norm(slope) <= max(tol * value, 1e-8):
            break
        d = _direction(slope, steps)
        side = np.where(w != 0, np.sign(w), -np.sign(slope))
        t = 1.0 if steps else 0.5 / np.linalg.norm(grad)
        while True:
            new = w + t * d
            new[np.sign(new) != side] = 0.0
            found = loss(new)
            if found[0] <= value + 1e-4 * t * float(slope @ d) or t < 1e-10:
                break
            t *= 0.5 if steps else 0.1
        if found[0] >= value:
            break
        move, change = new - w, found[1] - grad
        if move @ change > 0:
            steps = [*steps[1 - MEMORY:], (move, change)]
        w, (value, grad, slope) = new, found
        values.append(value)
        if len(values) > PATIENCE and values[-PATIENCE] - value <= tol * values[0]:
            break
    return w.reshape(classes, -1)[:, :-1] * scale
