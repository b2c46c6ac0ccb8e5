"""Numeric expressions for ratings, similarities and error metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WEIGHT_DECIMALS = 9

# A sum of squared deviations below this is floating-point noise around a constant rating.
_VARIANCE_EPSILON = 1e-20


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Uses a range check to allow predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def round_weight(weight: Column) -> Column:
    """Round to nine decimals, half away from zero, so that floating-point noise cannot break ties.

    This runs once per neighbour, where the ``BigDecimal`` arithmetic in ``F.round`` is too slow.
    """
    scale = 10.0**WEIGHT_DECIMALS
    scaled = weight * scale
    rounded = (scaled + F.signum(scaled) * 0.5).cast("long") / scale
    return F.when(F.abs(scaled) < 2.0**52, rounded).otherwise(weight)


def pearson_similarity(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Compute Pearson correlation from sums over centred ratings; null if either side has zero variance."""
    has_variance = (sum_xx >= _VARIANCE_EPSILON) & (sum_yy >= _VARIANCE_EPSILON)
    return F.when(
        has_variance, round_weight(F.try_divide(sum_xy, F.sqrt(sum_xx * sum_yy)))
    )


def mean_gap_similarity(mean_a: Column, mean_b: Column, scale: float = 5.0) -> Column:
    """Compute the similarity of two businesses from their mean ratings alone; equal means give 1."""
    return round_weight((scale - F.abs(mean_a - mean_b)) / scale)


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.avg(F.abs(error))
