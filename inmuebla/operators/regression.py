"""Least squares with a constant for every group, from sums that Spark computes.

Deviations from group means remove the constants, so the common effects follow from sums of
products of deviations: one small matrix, whatever the number of rows and groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Effects count as undetermined if a regressor's part that the others don't explain is smaller than this share of it.
LEAST_SHARE = 1e-9


@dataclass(frozen=True)
class Effects:
    """Common effects by regressor, null where the data don't determine them, and the group means."""

    values: dict[str, float | None]
    means: DataFrame  # the group columns, ``n``, and the mean of each variable

    def constant(self, target: str) -> Column:
        """Each group's constant, for ``means``; null if an effect is undetermined."""
        if None in self.values.values():
            return F.lit(None).cast("double")
        out = F.col(target)
        for name, effect in self.values.items():
            out = out - F.lit(effect) * F.col(name)
        return out


def group_effects(rows: DataFrame, groups: Sequence[str], target: str, regressors: Sequence[str]) -> Effects:
    """Fit ``target`` to ``regressors`` and one constant per group, all rows weighing the same.

    Rows are summed per group before the shuffle, so a group with a third of all rows costs one row
    per task. Variables must not be null. The driver receives one number per pair of variables.
    """
    names = [*regressors, target]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    products = [(F.covar_pop(a, b) * F.count(F.lit(1))).alias(f"_{i}") for i, (a, b) in enumerate(pairs)]
    sums = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in names], *products)
    total = sums.agg(*[F.sum(f"_{i}") for i in range(len(pairs))]).first()
    size = len(regressors)
    matrix, right = np.zeros((size, size)), np.zeros(size)
    for (a, b), value in zip(pairs, total):
        i, j = names.index(a), names.index(b)
        if j < size:
            matrix[i, j] = matrix[j, i] = value or 0.0
        elif i < size:
            right[i] = value or 0.0
    return Effects(dict(zip(regressors, _solve(matrix, right))), sums.select(*groups, "n", *names))


def _solve(matrix: np.ndarray, right: np.ndarray) -> list[float | None]:
    """Solve the normal equations; an effect that other regressors could take over is null."""
    scale = np.sqrt(np.diag(matrix))
    used = np.flatnonzero(scale > 0)
    out: list[float | None] = [None] * len(right)
    if len(used):
        values, vectors = np.linalg.eigh(matrix[np.ix_(used, used)] / np.outer(scale[used], scale[used]))
        free = vectors[:, values < LEAST_SHARE]
        kept = values >= LEAST_SHARE
        solved = vectors[:, kept] @ (vectors[:, kept].T @ (right[used] / scale[used]) / values[kept])
        for place, at in enumerate(used):
            if not (np.abs(free[place]) > 1e-6).any():
                out[at] = float(solved[place] / scale[at])
    return out
