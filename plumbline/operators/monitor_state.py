"""Fitted state for the chunk monitors, so that later runs do not need to read the baseline."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from plumbline.operators.chunk_drift import chunk_ks
from plumbline.operators.chunks import (
    CHUNK,
    unpivot_metrics,
    chunk_baseline,
    chunk_log,
    summary_stats,
)
from plumbline.operators.estimation import auc_limits
from plumbline.operators.frames import join_per_feature, create_local_df
from plumbline.operators.limits import TOLERANCE, control_limits, is_outside_limits
from plumbline.operators.profile import value_counts
from plumbline.spec import ModelSpec

SUMMARY_METRICS = ("missing_rate", "mean", "std")


class MonitorState(NamedTuple):
    """``limits`` has one row per ``feature`` and ``metric``; ``distribution`` holds the baseline value counts."""

    limits: DataFrame
    distribution: DataFrame

    @classmethod
    def fit(cls, baseline: DataFrame, spec: ModelSpec) -> "MonitorState":
        distribution_df = value_counts(baseline, spec.names)
        metrics_df = _compute_chunk_metrics(
            chunk_baseline(baseline, spec, spec.names), distribution_df, spec
        )
        feature_limits_df = _fit_control_limits(
            metrics_df, spec, [*SUMMARY_METRICS, "ks"]
        )
        score_limits_df = auc_limits(baseline, spec).withColumns(
            {"feature": lit(spec.score), "metric": lit("roc_auc")}
        )
        return cls(feature_limits_df.unionByName(score_limits_df), distribution_df)

    def check(self, log_df: DataFrame, spec: ModelSpec) -> DataFrame:
        """Compute each feature's metrics per log chunk, with their control limits and an ``alert`` flag."""
        metrics_df = _compute_chunk_metrics(
            chunk_log(log_df, spec, spec.names), self.distribution, spec
        )
        with_limits_df = join_per_feature(
            metrics_df, self.limits.drop("n_chunks", "center"), ["feature", "metric"]
        )
        return with_limits_df.withColumn(
            "alert", is_outside_limits("figure", tolerance=TOLERANCE)
        )


def fit_summary_limits(
    baseline: DataFrame, spec: ModelSpec, metrics: Sequence[str] = SUMMARY_METRICS
) -> DataFrame:
    """Fit control limits for ``summary_stats`` only, which is much cheaper than fitting a full ``MonitorState``."""
    stats_df = summary_stats(
        chunk_baseline(baseline, spec, spec.names), spec.names, [CHUNK]
    )
    return _fit_control_limits(
        unpivot_metrics(stats_df, metrics, [CHUNK]), spec, metrics
    )


def _compute_chunk_metrics(
    chunked_df: DataFrame, distribution_df: DataFrame, spec: ModelSpec
) -> DataFrame:
    stats_df = unpivot_metrics(
        summary_stats(chunked_df, spec.names, [CHUNK]), SUMMARY_METRICS, [CHUNK]
    )
    ks_df = chunk_ks(distribution_df, chunked_df, spec.names)
    return stats_df.unionByName(
        ks_df.selectExpr(CHUNK, "feature", "'ks' AS metric", "statistic AS figure")
    )


def _fit_control_limits(
    metrics_df: DataFrame, spec: ModelSpec, metrics: Sequence[str]
) -> DataFrame:
    """Fit control limits for every feature and metric pair, including pairs with no data.

    The KS statistic has no lower limit, because only large distances indicate drift.
    """
    series_keys = [(name, metric) for name in spec.names for metric in metrics]
    all_series_df = create_local_df(
        metrics_df.sparkSession, series_keys, "feature string, metric string"
    )
    limits_df = control_limits(
        metrics_df.unionByName(all_series_df, allowMissingColumns=True),
        "figure",
        ["feature", "metric"],
        lowest=expr("IF(metric = 'mean', NULL, 0D)"),
        highest=expr("IF(metric IN ('missing_rate', 'ks'), 1D, NULL)"),
    )
    return limits_df.withColumn(
        "lower_threshold", expr("IF(metric = 'ks', NULL, lower_threshold)")
    )
