"""Lasso and ridge for linear models, fitted from sums of squares and products instead of rows.

One pass over the rows gives the sums of every split; all penalties and strengths are then solved on the driver, whose
work depends only on the number of terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditspark.operators.glm import partition_sums

INTERCEPT = "intercept"


@dataclass
class Moments:
    """Sums over the rows of one split: X'X and X'y with the intercept first, and y'y."""

    xx: np.ndarray
    xy: np.ndarray
    yy: float

    @property
    def n(self) -> int:
        return round(self.xx[0, 0])

    def mse(self, coef: np.ndarray) -> float | None:
        """Mean squared error of a linear model on these rows; None without rows."""
        if not self.n:
            return None
        return max(float(self.yy - 2 * coef @ self.xy + coef @ self.xx @ coef), 0.0) / self.n


def split_moments(df: DataFrame, y: str, features: dict[str, Column], splits: dict[str, Column]) -> dict[str, Moments]:
    """The sums of each split in one pass; rows with a null outcome or feature are left out."""
    names = [f"f{i}" for i in range(len(features) + 1)]
    rows = df.select(F.col(y).cast("double").alias("y"), F.lit(1.0).alias("f0"),
                     *[c.cast("double").alias(n) for n, c in zip(names[1:], features.values())],
                     *[F.when(c, 1.0).otherwise(0.0).alias(f"w{i}") for i, c in enumerate(splits.values())]).dropna()
    groups = []
    for i in range(len(splits)):
        w = F.col(f"w{i}")
        rows = rows.withColumns({f"wy{i}": w * F.col("y"), f"wyy{i}": w * F.col("y") * F.col("y")})
        groups.append((f"w{i}", f"wy{i}", f"wyy{i}"))
    return {s: Moments(xx, xy, float(yy)) for s, (yy, xy, xx) in zip(splits, partition_sums(rows, names, groups))}


def ridge(train: Moments, strength: float) -> np.ndarray:
    """Minimise the sum of squared errors plus ``strength`` times the squared coefficients, the intercept free."""
    free = np.diag([0.0] + [strength] * (len(train.xy) - 1))
    return np.linalg.lstsq(train.xx + free, train.xy, rcond=None)[0]


def lasso(train: Moments, strength: float, start: np.ndarray | None = None, tolerance: float = 1e-12, sweeps: int = 100_000) -> np.ndarray:
    """Minimise the sum of squared errors plus ``strength`` times the absolute coefficients, the intercept free.

    Coordinate descent on centred sums, from ``start`` where given. The intercept follows from the means, so the mean
    residual is 0. Raises ``RuntimeError`` if coefficients still move after ``sweeps`` sweeps.
    """
    if not train.n:
        return np.zeros(len(train.xy))
    means = train.xx[0, 1:] / train.n
    xx = train.xx[1:, 1:] - train.n * np.outer(means, means)
    xy = train.xy[1:] - train.xy[0] * means
    b = np.zeros(len(xy)) if start is None else start[1:].copy()
    varies = np.flatnonzero(np.diag(xx) > 1e-9 * np.maximum(np.diag(train.xx)[1:], 1e-300))
    b[np.setdiff1d(np.arange(len(b)), varies)] = 0.0
    for _ in range(sweeps):
        moved = 0.0
        for j in varies:
            pull = xy[j] - xx[j] @ b + xx[j, j] * b[j]
            new = np.sign(pull) * max(abs(pull) - strength / 2, 0.0) / xx[j, j]
            moved, b[j] = max(moved, abs(new - b[j])), new
        if moved <= tolerance * max(1.0, np.abs(b).max(initial=0.0)):
            return np.concatenate([[train.xy[0] / train.n - means @ b], b])
    raise RuntimeError(f"lasso coefficients still move by {moved} after {sweeps} sweeps")
