"""Control limits: derive a metric's expected range from its variation across baseline chunks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, stddev_pop

from plumbline.functions.values import (
    ColumnOrName,
    clip,
    to_column,
    double,
    null_to_false,
)
from plumbline.operators.frames import BASELINE, join_per_feature, side
from plumbline.session import materialize

DEFAULT_NUM_STDDEVS = 3

# Values this close to a limit count as equal to it. Per-chunk rates often match their limit up to floating-point error.
TOLERANCE = 1e-9

Bound = Column | float | None


def control_limits(
    metrics_df: DataFrame,
    metric_col: str,
    by: Sequence[str] = (),
    lowest: Bound = None,
    highest: Bound = None,
    num_stddevs: float = DEFAULT_NUM_STDDEVS,
) -> DataFrame:
    """Compute limits at ``num_stddevs`` population standard deviations around the mean, ``center`` (Shewhart 1931).

    ``lower_threshold`` and ``upper_threshold`` are clipped to ``[lowest, highest]``. Null metric values are ignored,
    and ``n_chunks`` is the non-null count.
    """
    center = avg(metric_col)
    margin = num_stddevs * stddev_pop(metric_col)
    return metrics_df.groupBy(*by).agg(
        count(metric_col).alias("n_chunks"),
        center.alias("center"),
        clip(center - margin, lowest, highest).alias("lower_threshold"),
        clip(center + margin, lowest, highest).alias("upper_threshold"),
    )


def is_outside_limits(
    metric_col: ColumnOrName,
    lower: ColumnOrName = "lower_threshold",
    upper: ColumnOrName = "upper_threshold",
    tolerance: float = 0.0,
) -> Column:
    """Check whether a metric is outside its control limits. Null values return false, and null limits are ignored."""
    value = to_column(metric_col)
    return null_to_false(
        (to_column(lower) - value > tolerance) | (value - to_column(upper) > tolerance)
    )


def with_alerts(
    metrics_df: DataFrame,
    metric_col: str,
    by: Sequence[str] = (),
    lowest: Bound = None,
    highest: Bound = None,
    tolerance: float = 0.0,
    upper_only: bool = False,
    num_stddevs: float = DEFAULT_NUM_STDDEVS,
) -> DataFrame:
    """Add control limits fitted on the baseline chunks, and an ``alert`` flag, to both baseline and current chunks.

    ``by`` lists the columns that identify each series, such as feature or metric.
    """
    metrics_df = materialize(metrics_df)
    limit_cols = ["lower_threshold", "upper_threshold"]
    limits_df = control_limits(
        side(metrics_df, BASELINE), metric_col, by, lowest, highest, num_stddevs
    ).select(*by, *limit_cols)
    if by:
        with_limits_df = join_per_feature(metrics_df, limits_df, by)
    else:
        with_limits_df = metrics_df.withColumns(
            {name: double(value) for name, value in limits_df.first().asDict().items()}
        )
    if upper_only:
        return with_limits_df.withColumn(
            "alert", is_outside_limits(metric_col, double(None), tolerance=tolerance)
        ).drop(limit_cols[0])
    return with_limits_df.withColumn(
        "alert", is_outside_limits(metric_col, tolerance=tolerance)
    )
