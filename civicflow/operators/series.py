"""Statistics of one short series, such as a value per day or month.

Events are counted by Spark; these functions see one number per period, so
their input grows with the calendar and not with the events.
"""

from __future__ import annotations

import math

import numpy as np


def level_breaks(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Start of each segment of the cheapest cut of ``values``.

    A cut costs the squared differences from each segment's mean plus
    ``penalty`` per segment after the first; segments have at least ``shortest``
    values. Of cuts that cost the same but for rounding, one with the fewest
    segments is taken. Sums since the start give every segment's cost at once.
    """
    n = len(values)
    values = np.asarray(values, float) - np.mean(values) if n else np.empty(0)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    rounding = 1e-12 * (squares[-1] + 1e-12)
    cost, pieces, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -penalty
    for end in range(min(shortest, n), n + 1):
        first = np.arange(0, max(end - shortest, 0) + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / np.maximum(end - first, 1)
        total = cost[first] + np.maximum(spread, 0) + penalty
        least = total.min()
        if np.isfinite(least):
            ties = np.flatnonzero(total <= least + rounding)
            start[end] = ties[pieces[ties].argmin()]
            cost[end], pieces[end] = total[start[end]], pieces[start[end]] + 1
    found, at = [], n
    while at > 0:
        at = int(start[at])
        found.append(at)
    return found[::-1]


def lagged_regression(x: np.ndarray, y: np.ndarray, lags: int) -> list[tuple]:
    """Least squares of ``y`` on the columns of ``x``, with errors that allow for dependence between ``lags`` neighbours.

    The covariance of the estimates weighs products of residuals up to ``lags``
    rows apart by falling weights (Newey and West, 1987). Per column: estimate,
    standard error, z, two-sided p by the normal distribution, and the 95 %
    interval. What the data leave open is None: estimates of columns that others
    replace, and the errors of a perfect fit.
    """
    columns = x.shape[1]
    if not len(y):
        return [(None,) * 6] * columns
    inverse = np.linalg.pinv(x)
    estimates = inverse @ y
    settled = np.abs(inverse @ x - np.eye(columns)).max(0) < 1e-8
    left = y - x @ estimates
    perfect = np.abs(left).max() <= 1e-9 * max(1.0, np.abs(y).max())
    weighted = x * left[:, None]
    middle = weighted.T @ weighted
    for lag in range(1, min(lags, len(y) - 1) + 1):
        product = weighted[lag:].T @ weighted[:-lag]
        middle += (1 - lag / (lags + 1)) * (product + product.T)
    bread = inverse @ inverse.T
    variances = np.diag(bread @ middle @ bread)
    out = []
    for estimate, variance, known in zip(estimates, variances, settled):
        if not known:
            out.append((None,) * 6)
        elif perfect or variance <= 0:
            out.append((float(estimate),) + (None,) * 5)
        else:
            error = math.sqrt(variance)
            z = estimate / error
            reach = 1.959963984540054 * error
            out.append((float(estimate), error, float(z), math.erfc(abs(z) / math.sqrt(2)), float(estimate - reach), float(estimate + reach)))
    return out
