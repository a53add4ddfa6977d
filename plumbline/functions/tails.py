"""Tail probabilities for significance tests, accurate well beyond the six decimal places shown in reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

from plumbline.functions.values import clip

# Below this statistic the Kolmogorov tail differs from 1 by less than 1e-12; above it 30 terms are enough.
_KOLMOGOROV_MIN_STATISTIC = 0.2
_KOLMOGOROV_TERMS = 30

# Stirling's series is accurate for large arguments, so arguments are first shifted up by this amount.
_STIRLING_SHIFT = 16


def kolmogorov_tail(t: Column) -> Column:
    """Compute P(K > t) for the Kolmogorov distribution using its alternating series (Smirnov 1948)."""
    series = aggregate(
        sequence(lit(1), lit(_KOLMOGOROV_TERMS)),
        lit(0.0),
        lambda acc, j: acc + 2 * F.pow(-1.0, j - 1) * exp(-2 * F.pow(j * t, 2)),
    )
    return when(t < _KOLMOGOROV_MIN_STATISTIC, 1.0).otherwise(series)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Compute the chi-squared upper tail probability, or null if there is less than one degree of freedom.

    This is 1 minus the regularized lower incomplete gamma function, whose power series (Abramowitz and Stegun 6.5.29)
    needs a number of terms that grows only with the square root of the degrees of freedom.
    """
    shape, x = dof / 2.0, statistic / 2.0
    tail_margin = 12 * sqrt(shape) + 40
    first_term = exp(shape * log(x) - x - _log_gamma(shape + 1))
    cdf = aggregate(
        sequence(lit(1), ceil(3 * tail_margin)),
        struct(first_term.alias("term"), lit(0.0).alias("total")),
        lambda acc, k: struct(
            (acc["term"] * x / (shape + k)).alias("term"),
            (acc["total"] + acc["term"]).alias("total"),
        ),
        lambda acc: clip(acc["total"], 0.0, 1.0),
    )
    return when(
        dof >= 1,
        when(x <= 0, 1.0).when(x > shape + tail_margin, 0.0).otherwise(1 - cdf),
    )


def normal_two_sided_tail(z: Column) -> Column:
    return chi_squared_tail(F.pow(z, 2), lit(1))


def _log_gamma(value: Column) -> Column:
    z = value + _STIRLING_SHIFT
    stirling = (z - 0.5) * log(z) - z + math.log(2 * math.pi) / 2
    correction = F.pow(z, -1) / 12 - F.pow(z, -3) / 360 + F.pow(z, -5) / 1260
    offsets = sequence(lit(0), lit(_STIRLING_SHIFT - 1))
    return aggregate(
        offsets, stirling + correction, lambda acc, offset: acc - log(value + offset)
    )
