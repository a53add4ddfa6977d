"""Fast approximate statistics with error bounds. Tasks pre-aggregate their rows, so only small sketches are shuffled."""

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    percentile_approx,
    posexplode_outer,
    try_divide,
)

from plumbline.functions.values import double_array, finite
from plumbline.operators.curves import with_floor_index
from plumbline.operators.frames import (
    collect_column_stats,
    create_feature_df,
    join_per_feature,
    create_local_df,
    melt,
    melt_sides,
)
from plumbline.operators.ordering import cumulative_window
from plumbline.operators.profile import QUARTILES
from plumbline.operators.ranking import bounded_roc_auc

SUMMARY_POINTS = 200


def approx_column_profile(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute exact counts and min/max, quartiles (rank error 0.002) and distinct counts (standard error 0.6%)."""
    values = melt_sides(baseline, current, columns).withColumn(
        "value", finite("value") + 0.0
    )
    sketches = values.groupBy("side", "feature").agg(
        count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        _approx_quantiles(col("value"), QUARTILES.values(), rank_error=0.002).alias(
            "quartiles"
        ),
        expr("hll_sketch_agg(IF(value IS NULL, NULL, xxhash64(value)), 15) AS seen"),
    )
    quartiles = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return sketches.selectExpr(
        *sketches.columns[:-2], *quartiles, "hll_sketch_estimate(seen) AS n_distinct"
    )


def approx_ks(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    max_error: float = 0.01,
) -> DataFrame:
    """Compute a lower bound on the Kolmogorov-Smirnov ``statistic`` per group and feature, within ``max_error``.

    Values are binned, with one bin for each baseline quantile, which keeps heavily tied values exact, and one for each
    interval between quantiles. The CDFs are compared at the bin edges. Within an interval, their difference can exceed
    the value at the edges by at most the baseline's share of that interval.
    """
    n_points = math.ceil(2 / max_error)
    quantiles = collect_column_stats(
        baseline,
        columns,
        grid=lambda value: _quantile_grid(value, n_points, rank_error=max_error / 5),
    )
    rows = [(name, np.unique([-np.inf, *row.grid])) for name, row in quantiles.items()]
    grids = create_local_df(
        baseline.sparkSession, rows, "feature string, _grid array<double>"
    )

    def assign_bins(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        values = join_per_feature(
            melt(df, columns, keys).withColumn("value", finite("value")), grids
        )
        indexed = with_floor_index(
            values, col("_grid"), col("value"), n_points + 1, "_passed"
        )
        bin_expr = "2 * _passed - IF(_grid[_passed] = value, 1, 0) AS step"
        return indexed.selectExpr(
            *keys, "feature", bin_expr, "bigint(value IS NOT NULL) AS n"
        )

    empty_bins = create_feature_df(baseline.sparkSession, columns).selectExpr(
        "feature", f"explode(sequence(0, {2 * n_points})) AS step", "0L AS n"
    )
    baseline_cdf = _cumulative_shares(
        assign_bins(baseline, []).union(empty_bins), ["feature"]
    )
    baseline_lookup = baseline_cdf.selectExpr(
        "feature", "step", "struct(below, upto) AS usual"
    )
    return (
        join_per_feature(
            _cumulative_shares(assign_bins(current, by), [*by, "feature"]),
            baseline_lookup,
            ["feature", "step"],
        )
        .groupBy(*by, "feature")
        .agg(
            expr("sum(n) AS n_values"),
            expr(
                "max(greatest(abs(below - usual.below), abs(upto - usual.upto))) AS statistic"
            ),
        )
    )


def approx_roc_auc(
    df: DataFrame, score: str, label: str, by: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Compute exact class counts and ``roc_auc`` within ``max_error`` per group, aggregating the input once.

    Each class is summarized by evenly spaced score quantiles, and the exact ROC-AUC is computed on those. This shifts
    each class's CDF, and therefore the ROC-AUC, by at most half the quantile spacing plus the rank error, which totals
    less than half of ``max_error``.
    """
    n_points = math.ceil(2 / max_error)
    grid = _quantile_grid(col(score), n_points, rank_error=max_error / 5)
    class_summaries = df.groupBy(*by, label).agg(
        count("*").alias("size"), grid.alias("grid")
    )
    # Weight each point by its class size. The weights cancel in the ROC-AUC and preserve the exact class counts.
    score_weights = (
        class_summaries.select(*by, label, "size", explode("grid").alias("score"))
        .groupBy(*by, "score")
        .agg(
            F.sum("size").alias("n"), F.sum(col("size") * col(label)).alias("positive")
        )
    )
    count_exprs = expr(f"sum(positive) DIV {n_points} AS n_positive"), expr(
        f"sum(n - positive) DIV {n_points} AS n_negative"
    )
    return bounded_roc_auc(score_weights, by, *count_exprs)


def compute_quantile_summaries(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return ``n_rows``, ``n_values`` and 200 evenly spaced quantile ``points`` per group and feature (under 2 kB)."""
    values = melt(df, columns, by).withColumn("value", finite("value"))
    grid = _quantile_grid(col("value"), SUMMARY_POINTS, rank_error=0.002)
    count_exprs = count("*").alias("n_rows"), count("value").alias("n_values")
    return values.groupBy(*by, "feature").agg(*count_exprs, grid.alias("points"))


def merge_quantile_summaries(
    summaries: DataFrame, levels: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Merge a few ``compute_quantile_summaries`` rows per group into quantiles with a rank error of at most 0.005.

    Each point represents an equal fraction of its summary's values. Errors do not accumulate, because the merged CDF is
    a weighted mean of the individual CDFs. ``n_summaries`` counts the non-empty summaries.
    """
    group_cols = [*by, "feature"]
    points = summaries.select(
        *group_cols, "n_values", posexplode_outer("points").alias("index", "point")
    )
    running_total = F.sum("n_values").over(cumulative_window(group_cols, ["point"]))
    return (
        points.withColumn(
            "share",
            try_divide(
                running_total, F.sum("n_values").over(Window.partitionBy(*group_cols))
            ),
        )
        .groupBy(*group_cols)
        .agg(
            expr("sum(IF(index = 0, n_values, 0)) AS n_values"),
            expr("count_if(index = 0) AS n_summaries"),
            *[
                expr(f"min(point) FILTER (WHERE share >= {level}D) AS {name}")
                for name, level in levels.items()
            ],
        )
    )


def _cumulative_shares(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's CDF just before each bin (``below``) and at the end of the bin (``upto``)."""
    total = F.sum("n").over(Window.partitionBy(*group_cols))
    running_total = F.sum("n").over(cumulative_window(group_cols, ["step"]))
    bin_counts = counts.groupBy(*group_cols, "step").agg(F.sum("n").alias("n"))
    return bin_counts.withColumns(
        {
            "below": try_divide(running_total - col("n"), total),
            "upto": try_divide(running_total, total),
        }
    )


def _quantile_grid(value: Column, n_points: int, rank_error: float) -> Column:
    """Return approximate quantiles at the midpoints of ``n_points`` equal-frequency bins."""
    return _approx_quantiles(value, (np.arange(n_points) + 0.5) / n_points, rank_error)


def _approx_quantiles(
    value: Column, levels: Iterable[float], rank_error: float
) -> Column:
    """Estimate quantiles with extra accuracy, as Spark's integer ranks can double its nominal error on small groups."""
    return percentile_approx(value, double_array(levels), math.ceil(3 / rank_error))
