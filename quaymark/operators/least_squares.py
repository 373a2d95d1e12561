"""Weighted least squares for an additive model with one effect per factor level."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quaymark.errors import DataCheckError
from quaymark.operators.reshape import explode_rows

# The normal equations have one term per pair of co-occurring levels. Categories such as regions and
# products stay well below this limit; ID-like, high-cardinality factors exceed it and are rejected.
MAX_TERMS = 2_000_000
# Convergence threshold for the difference between each level's observed and fitted mean.
TOLERANCE = 1e-10


def fit_additive_effects(
    df: DataFrame, factors: Sequence[str], ridge: float = 0.0
) -> DataFrame:
    """Fit an ``effect`` for each ``factor`` and ``factor_value``, treating null as its own level.

    ``df`` must contain the factors as strings, a positive ``weight``, and ``excess``: the weight
    times the target that the row's effects should sum to. ``ridge`` shrinks effects towards 0.

    Spark aggregates the normal equations, whose size depends on the number of levels rather than
    rows. They are solved by the conjugate gradient method, which handles nearly collinear factors.
    """
    factor_pairs = (
        {"a": lit(a), "a_value": a, "b": lit(b), "b_value": b}
        for a, b in combinations_with_replacement(factors, 2)
    )
    keys = ["a", "a_value", "b", "b_value"]
    terms = (
        explode_rows(df, factor_pairs, keep=["weight", "excess"])
        .groupBy(*keys)
        .agg(_deterministic_sum("weight"), _deterministic_sum("excess"))
        .limit(MAX_TERMS + 1)
        .toArrow()
        .sort_by([(key, "ascending") for key in keys])
    )
    if len(terms) > MAX_TERMS:
        raise ValueError(
            f"the values of {', '.join(factors)} form over {MAX_TERMS} pairs"
        )

    level_index: dict[tuple[str, str | None], int] = {}

    def encode_levels(side: str) -> np.ndarray:
        levels = zip(terms[side].to_pylist(), terms[f"{side}_value"].to_pylist())
        return np.array(
            [level_index.setdefault(level, len(level_index)) for level in levels],
            np.int64,
        )

    rows = encode_levels("a")
    cols = encode_levels("b")
    effects = _solve_conjugate_gradient(
        rows, cols, terms["weight"].to_numpy(), terms["excess"].to_numpy(), ridge
    )
    solution = {
        "factor": pa.array([factor for factor, _ in level_index], pa.string()),
        "factor_value": pa.array([value for _, value in level_index], pa.string()),
        "effect": effects,
    }
    return df.sparkSession.createDataFrame(pa.table(solution))


def _deterministic_sum(name: str) -> Column:
    """Sum a double column as decimals so that the result does not depend on task order."""
    return F.sum(col(name).cast("decimal(28,12)")).cast("double").alias(name)


def _solve_conjugate_gradient(
    rows: np.ndarray,
    cols: np.ndarray,
    weights: np.ndarray,
    excess: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Solve a symmetric linear system with the Jacobi-preconditioned conjugate gradient method.

    ``rows``, ``cols`` and ``weights`` hold one triangle of the matrix in coordinate (COO) format.
    """
    is_diag = rows == cols
    diagonal = np.bincount(rows[is_diag], weights[is_diag]) + ridge
    residual = np.bincount(rows[is_diag], excess[is_diag])
    rows = rows[~is_diag]
    cols = cols[~is_diag]
    weights = weights[~is_diag]
    size = len(diagonal)
    # Shifting one factor's effects up and another's down leaves the fit unchanged. A tiny ridge
    # term stops rounding errors in the sums from growing along that null-space direction.
    diagonal = diagonal * (1 + TOLERANCE)

    effects = np.zeros(size)
    direction = np.zeros(size)
    prev_rho = 1.0
    for _ in range(10 * size + 100):
        scaled_residual = residual / diagonal
        if np.abs(scaled_residual).max(initial=0) < TOLERANCE:
            return effects
        rho = residual @ scaled_residual
        direction = scaled_residual + rho / prev_rho * direction
        prev_rho = rho
        matvec = diagonal * direction
        matvec += np.bincount(rows, weights * direction[cols], size)
        matvec += np.bincount(cols, weights * direction[rows], size)
        step_size = rho / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
    raise DataCheckError("the effects did not settle")
