"""Single-pass ordinary least squares with exact detection of singular systems.

MLlib's solver returns one of many possible solutions for a singular system. Here the predictors
are integers and their sums are exact, so singularity is detected without a numerical tolerance.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, var_pop, when


class LinearFit(NamedTuple):
    """The result of a least squares fit.

    ``coefficients`` holds the intercept and then the slopes, or is empty without a unique solution.
    """

    rows: int
    coefficients: list[float]
    r_squared: float | None


def _solve_linear_system(matrix: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve a positive semi-definite system by Gauss-Jordan elimination of its augmented matrix.

    Returns None if the system is singular.
    """
    for i in range(len(matrix)):
        pivot = matrix[i][i]
        if pivot == 0:
            return None
        pivot_row = [value / pivot for value in matrix[i]]
        matrix = [[v - row[i] * p for v, p in zip(row, pivot_row)] for row in matrix]
        matrix[i] = pivot_row
    return [row[-1] for row in matrix]


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> LinearFit:
    """Regress ``target`` on integer ``predictors`` with an intercept. Values must be non-null."""
    decimal_cols = [col(name).cast("decimal(13,0)") for name in predictors]
    count, target_mean, target_variance, covariances, sums, cross_products = df.agg(
        F.count("*"),
        avg(target),
        when(F.min(target) < F.max(target), var_pop(target)),
        array(*(covar_pop(name, target) for name in predictors)),
        array(*(F.sum(x_i) for x_i in decimal_cols)),
        array(
            *(
                array(*(F.sum(x_i * x_j) for x_j in decimal_cols))
                for x_i in decimal_cols
            )
        ),
    ).first()
    if not count:
        return LinearFit(0, [], None)

    means = [Fraction(total) / count for total in sums]
    slopes = _solve_linear_system(
        [
            [
                Fraction(product) / count - mean_i * mean_j
                for product, mean_j in zip(row, means)
            ]
            + [Fraction(covariance)]
            for row, mean_i, covariance in zip(cross_products, means, covariances)
        ]
    )
    if slopes is None:
        return LinearFit(count, [], None)
    intercept = target_mean - sum(slope * mean for slope, mean in zip(slopes, means))
    explained_variance = sum(
        slope * covariance for slope, covariance in zip(slopes, covariances)
    )
    r_squared = explained_variance / target_variance if target_variance else None
    return LinearFit(count, [float(intercept), *map(float, slopes)], r_squared)
