"""Least-squares fits from aggregated sufficient statistics.

Spark computes the statistics (means, variances, covariances, or cell counts
and sums) with map-side combining aggregates, so a fit over billions of rows
reads each row once and moves only a few numbers per group.  The small solve
per group runs in ``applyInPandas`` over the statistics rows, never over raw
rows.  When the minimiser is not unique, the solution of least Euclidean norm
is returned (Moore-Penrose pseudo-inverse).
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def two_regressor_fit(stats: pd.Series) -> tuple[float, float, float]:
    """``y = b0 + b1 x1 + b2 x2`` from population moments.

    ``stats`` holds n, m1, m2, my (means), v11, v22, v12 (covariances of the
    regressors) and c1y, c2y (covariances with y)."""
    n = float(stats["n"])
    m = np.array([stats["m1"], stats["m2"]], dtype=float)
    cov = np.array([[stats["v11"], stats["v12"]], [stats["v12"], stats["v22"]]], dtype=float)
    cy = np.array([stats["c1y"], stats["c2y"]], dtype=float)
    my = float(stats["my"])
    # Standardised first: regressors of very different spread are not collinear.
    spread = np.sqrt(np.maximum(np.diag(cov), 0.0))
    varies = (spread > 1e-9 * np.maximum(np.abs(m), 1e-300)).all()
    correlation = cov[0, 1] / (spread[0] * spread[1]) if varies else 1.0
    if 1.0 - correlation**2 > 1e-10:
        b = np.linalg.solve([[1.0, correlation], [correlation, 1.0]], cy / spread) / spread
        return float(my - b @ m), float(b[0]), float(b[1])
    # Not unique: least-norm solution of the normal equations with intercept.
    gram = n * np.array(
        [
            [1.0, m[0], m[1]],
            [m[0], cov[0, 0] + m[0] ** 2, cov[0, 1] + m[0] * m[1]],
            [m[1], cov[0, 1] + m[0] * m[1], cov[1, 1] + m[1] ** 2],
        ]
    )
    rhs = n * np.array([my, cy[0] + m[0] * my, cy[1] + m[1] * my])
    x = np.linalg.pinv(gram) @ rhs
    return float(x[0]), float(x[1]), float(x[2])


def indicator_fit(cells: pd.DataFrame, factors: list[str], response_sum: str, weight: str) -> pd.DataFrame:
    """Least squares of a response on an intercept and factor indicators.

    ``cells`` has one row per combination of factor levels with the number of
    rows (``weight``) and the sum of the response (``response_sum``).  Each
    factor drops its lowest level (nulls lowest, then ascending).  Rows of one
    cell share a design row, so the fit equals weighted least squares on cell
    means.  Returns ``(term, coefficient)`` rows."""
    columns = ["intercept"]
    designs = [np.ones(len(cells))]
    for factor in factors:
        values = cells[factor].tolist()
        levels = sorted(set(values), key=lambda v: (v is not None, v))
        for level in levels[1:]:
            columns.append(f"{factor}={level}")
            designs.append(np.array([1.0 if v == level else 0.0 for v in values]))
    x = np.column_stack(designs)
    w = np.sqrt(cells[weight].to_numpy(dtype=float))
    y = cells[response_sum].to_numpy(dtype=float) / cells[weight].to_numpy(dtype=float)
    coef, *_ = np.linalg.lstsq(x * w[:, None], y * w, rcond=None)
    return pd.DataFrame({"term": columns, "coefficient": coef.astype(float)})
