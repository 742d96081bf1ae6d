"""Imputation of missing visit weights by linear regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.models.scaling import has_variance
from studyflow.session import materialize

PREDICTORS = ("height", "prealbumin", "total_chol")

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-11


def impute_weights(visits: DataFrame) -> DataFrame:
    """Predict ``imputed_weight`` for each distinct observation with all predictors but no weight."""
    measurements = visits.select("visit_id", "visit_type", *PREDICTORS, "weight")
    observations = materialize(measurements.dropna(subset=[*PREDICTORS]).distinct())
    is_missing = F.col("weight").isNull()
    prediction = fit_least_squares(
        observations.filter(~is_missing), "weight", PREDICTORS
    )
    return (
        observations.filter(is_missing)
        .drop("weight")
        .withColumn("imputed_weight", prediction)
    )


def fit_least_squares(df: DataFrame, outcome: str, predictors: Sequence[str]) -> Column:
    """Fit ordinary least squares with an intercept in one pass and return the prediction column.

    The prediction is null if the solution is not unique. MLlib's solver would silently pick one of
    many solutions, so the normal equations are solved on the driver from the covariance matrix.
    """
    covariance_exprs = [
        F.covar_pop(x, y) for x in predictors for y in (*predictors, outcome)
    ]
    mean_exprs = [F.avg(name) for name in (*predictors, outcome)]
    moments = df.agg(F.array(*covariance_exprs), F.array(*mean_exprs)).first()
    covariances, means = (np.array(values, dtype=float) for values in moments)
    covariances = covariances.reshape(len(predictors), -1)
    stddevs = np.sqrt(covariances.diagonal())
    if not (np.isfinite(covariances).all() and all(map(has_variance, means, stddevs))):
        return F.lit(None).cast("double")
    correlations = covariances[:, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations).min() < _SINGULARITY_TOLERANCE:
        return F.lit(None).cast("double")
    slopes = np.linalg.solve(correlations, covariances[:, -1] / stddevs) / stddevs
    terms = zip(predictors, means.tolist(), slopes.tolist())
    return sum(
        ((F.col(name) - mean) * slope for name, mean, slope in terms), float(means[-1])
    )
