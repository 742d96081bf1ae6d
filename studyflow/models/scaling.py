"""Feature scaling and rounding of fitted parameters."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_fitted_value(value: float, digits: int = 9) -> float:
    """Round to ``digits`` significant digits, as the rest vary with distributed summation order."""
    return float(f"{value:.{digits}g}")


def has_variance(mean: float | None, spread: float | None) -> bool:
    """Check that the standard deviation ``spread`` is finite and above floating-point noise."""
    return spread is not None and 1e-12 * abs(mean) < spread < math.inf


def standardize(df: DataFrame, columns: Sequence[Column]) -> list[Column]:
    """Scale each column to mean 0 and variance 1 over ``df``. Constant columns become 0."""
    moments = df.agg(
        *(F.struct(F.avg(column), F.stddev_pop(column)) for column in columns)
    ).first()
    return [
        (
            (column - round_fitted_value(mean)) / round_fitted_value(stddev)
            if has_variance(mean, stddev)
            else F.lit(0.0)
        )
        for column, (mean, stddev) in zip(columns, moments)
    ]
