"""Cutting an ordered series into runs with levels of their own."""

from __future__ import annotations

import numpy as np

# Costs this close count as equal.
EQUAL = 1e-9


def best_cuts(values: np.ndarray, min_size: int, penalty: float) -> list[int]:
    """Where to cut a series into runs of at least ``min_size`` values, at least cost.

    The cost of a run is the sum of squared differences from its mean, plus
    ``penalty``.  Of divisions that cost the same, the one with fewest runs holds, then
    the one whose first differing cut comes earlier.  A series too short to cut has no
    cuts.  Each cut is the position of the first value after it.

    The best division of every tail of the series is found from the end.  Sums over all
    beginnings of the series give the cost of any run at once."""
    n = len(values)
    if n < 2 * min_size:
        return []
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (centred, centred**2))
    cost, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - min_size, -1, -1):
        ends = np.arange(start + min_size, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0) + penalty + cost[ends]
        equal = ends[total <= total.min() + EQUAL]
        # The first of the smallest is the earliest cut.
        end = equal[runs[equal].argmin()]
        cost[start], runs[start], following[start] = total[end - ends[0]], runs[end] + 1, end
    cuts, at = [], following[0]
    while at < n:
        cuts.append(int(at))
        at = following[at]
    return cuts
