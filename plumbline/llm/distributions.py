"""Binomial and Poisson CDF tables computed in pure Spark SQL.

Each probability is derived from the previous one by a recurrence ratio. Only outcomes within ten standard deviations of
the mean, plus a margin, are included. The omitted tail mass is below 1e-20, so the tables are exact to double
precision, and their size grows only with the square root of the mean.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

from plumbline.operators.ordering import cumulative_window


def poisson_cdf(df: DataFrame, key: str, mean: Column) -> DataFrame:
    """Explode each row into Poisson outcomes ``k`` with ``cdf`` = P(X <= k). Rows must be unique by ``key``."""
    low, high = _outcome_bounds(mean)
    return _cdf(df, key, low, when(mean > 0, high).otherwise(0), mean / col("k"))


def binomial_cdf(
    df: DataFrame, key: str, trials: Column, success_prob: float
) -> DataFrame:
    """Like ``poisson_cdf``, for the success count in ``trials``. ``success_prob`` must be strictly between 0 and 1."""
    low, high = _outcome_bounds(trials * success_prob)
    ratio = (trials - col("k") + 1) / col("k") * (success_prob / (1 - success_prob))
    return _cdf(df, key, low, least(high, trials), ratio)


def _outcome_bounds(mean: Column) -> tuple[Column, Column]:
    half_width = 10 * sqrt(mean) + 20
    return greatest(floor(mean - half_width), lit(0)), ceil(mean + half_width)


def _cdf(
    df: DataFrame, key: str, low: Column, high: Column, ratio_to_previous: Column
) -> DataFrame:
    running_window = cumulative_window([key], ["k"])
    log_ratio = when(col("k") > low, log(ratio_to_previous)).otherwise(0.0)
    return (
        df.withColumn("k", explode(sequence(low, high)))
        .withColumn("mass", exp(F.sum(log_ratio).over(running_window)))
        .withColumn(
            "cdf",
            F.sum("mass").over(running_window)
            / F.sum("mass").over(Window.partitionBy(key)),
        )
        .drop("mass")
    )
