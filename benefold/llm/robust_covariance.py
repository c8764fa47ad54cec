"""Minimum covariance determinant (MCD) estimation for many groups of points, each of any size.

A concentration step (C-step) refits on the fraction of a group closest to the current estimate,
which never increases the determinant (Rousseeuw and Van Driessen, "A fast algorithm for the
minimum covariance determinant estimator", 1999). Here each step pre-aggregates moments into narrow
distance bins (`shell`), so a single task receives only a group's bins rather than all its points.
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, lit, log2, median

from benefold.operators.skew import lookup_join
from benefold.sources.scratch import materialize

_BINS_PER_DOUBLING = 32
_CONVERGENCE_TOLERANCE = 0.02
_MODEL_SCHEMA = (
    "group bigint, n bigint, centre array<double>, whitener array<double>, "
    "log_det double, gain double"
)


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation to the cube root of (chi-square / `dof`)."""
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile for `dof` degrees of freedom.

    This is the squared Mahalanobis distance that encloses `probability` of a normal distribution.
    """
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of a row's `point` from its joined model."""
    whitened_exprs = (
        " + ".join(
            f"whitener[{row * n_features + column}] * (point[{column}] - centre[{column}])"
            for column in range(row + 1)
        )
        for row in range(n_features)
    )
    return F.expr(" + ".join(f"power({expr}, 2)" for expr in whitened_exprs))


def _estimate_model(
    bins: pa.Table, min_stddevs: np.ndarray, support_fraction: float
) -> pa.Table:
    """Fit a model to the closest `support_fraction` of a group, prorating the boundary bin."""
    bins = bins.sort_by("shell")
    n_features = len(min_stddevs)
    moment_sums = (
        bins["moments"].combine_chunks().flatten().to_numpy().reshape(len(bins), -1)
    )
    counts = moment_sums[:, 0]
    weights = np.clip(
        (support_fraction * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
    )
    moments = np.zeros((n_features + 1, n_features + 1))
    moments[np.tril_indices(n_features + 1)] = (
        weights @ moment_sums / (weights @ counts)
    )
    moments += np.tril(moments, -1).T
    centre = moments[0, 1:]

    # Trimming a normal distribution underestimates its covariance by a known factor.
    cutoff = chi_square_quantile(support_fraction, n_features) / (n_features + 2)
    correction = support_fraction / _wilson_hilferty_distribution(n_features + 2).cdf(
        cutoff ** (1 / 3)
    )
    covariance = (moments[1:, 1:] - np.outer(centre, centre)) * correction + np.diag(
        min_stddevs**2
    )
    log_det = np.linalg.slogdet(covariance).logabsdet
    model = {
        "group": bins["group"][0].as_py(),
        "n": int(counts.sum()),
        "centre": centre,
        "whitener": np.linalg.inv(np.linalg.cholesky(covariance)).ravel(),
        "log_det": log_det,
        "gain": bins["log_det"][0].as_py() - log_det,
    }
    return pa.Table.from_pylist([model])


def join_models(points_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Join each `point` to the model for its `group`, if one exists."""
    return lookup_join(points_df, models_df, ["group"], census=models_df, weight="n")


def fit_group_models(
    points_df: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Fit a robust model to the `point` arrays of each `group`.

    The fit tolerates an outlier fraction of up to 1 - `support_fraction`. `min_stddevs` holds a
    minimum standard deviation per feature. Their squares are added to the covariance diagonal, so
    a near-constant feature neither makes it singular nor turns every deviation into an outlier.
    Iteration starts from the medians and stops once every group's determinant has converged, or
    after `max_steps`.
    """
    stddevs = np.array(min_stddevs)
    n_features = len(min_stddevs)
    # Rounding bounds the number of distinct values that an exact median keeps in memory.
    medians = [
        median(F.round(col("point")[i] / (min_stddev / 4))) * (min_stddev / 4)
        for i, min_stddev in enumerate(min_stddevs)
    ]
    initial_models_df = points_df.groupBy("group").agg(
        count("*").alias("n"),
        array(*medians).alias("centre"),
        lit(np.diag(1 / stddevs).ravel()).alias("whitener"),
        lit(float("inf")).alias("log_det"),
    )
    terms = ["1D", *(f"point[{i}]" for i in range(n_features))]
    moment_exprs = [
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.tril_indices(len(terms)))
    ]
    distance_bin = floor(log2(1 + squared_distance(n_features)) * _BINS_PER_DOUBLING)

    models_df = materialize(initial_models_df, "models")
    for _ in range(max_steps):
        models_df = materialize(
            join_models(points_df, models_df)
            .groupBy("group", "log_det", distance_bin.alias("shell"))
            .agg(F.expr(f"array({', '.join(moment_exprs)})").alias("moments"))
            .groupBy("group")
            .applyInArrow(
                lambda bins: _estimate_model(bins, stddevs, support_fraction),
                _MODEL_SCHEMA,
            ),
            "models",
        )
        if models_df.filter(col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
    return models_df.select("group", "n", "centre", "whitener")
