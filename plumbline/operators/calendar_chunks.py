"""Drift monitoring by calendar period. Periods can be arbitrarily large, so no task ever holds an entire period."""

from pyspark.sql import DataFrame

from plumbline.operators.chunk_drift import chunk_js, chunk_ks
from plumbline.operators.chunks import (
    CHUNK,
    Period,
    assign_calendar_chunks,
    calendar_chunk_start,
    chunk_baseline,
)
from plumbline.operators.comparison import CountedBaseline, compare_distributions
from plumbline.operators.frames import (
    BASELINE,
    CURRENT,
    join_per_feature,
    side,
    union_sides,
)
from plumbline.operators.limits import TOLERANCE, control_limits, is_outside_limits
from plumbline.operators.multivariate import MultivariateMonitor
from plumbline.operators.profile import value_counts
from plumbline.session import materialize, run_concurrently
from plumbline.spec import ModelSpec


def compute_calendar_drift(
    baseline: DataFrame, log: DataFrame, spec: ModelSpec, period: Period = "day"
) -> DataFrame:
    """Compute per-feature ``ks`` and ``js``, and ``reconstruction_error`` over ``all`` features, per ``period_start``.

    Each row holds a ``metric``, its value (``figure``), control limits and an ``alert`` flag. The baseline has no
    dates, so the limits are derived from chunks of consecutive baseline rows. Distance metrics have no lower limit.
    """
    period_chunks = assign_calendar_chunks(log, spec.logged_at, period).select(
        CHUNK, *spec.names
    )
    baseline_chunks = chunk_baseline(baseline, spec, spec.names)

    def compute_ks() -> DataFrame:
        counts = materialize(value_counts(baseline, spec.names))
        current_metrics = compare_distributions(
            CountedBaseline(counts), period_chunks, spec.names, [CHUNK]
        )
        return _with_control_limit(
            current_metrics,
            chunk_ks(counts, baseline_chunks, spec.names).withColumnRenamed(
                "statistic", "ks"
            ),
            "ks",
        )

    def compute_js() -> DataFrame:
        distances = chunk_js(
            baseline,
            union_sides(baseline_chunks, period_chunks),
            spec.names,
            spec.categorical,
            ["side"],
        )
        distances = materialize(distances.withColumnRenamed("distance", "js"))
        return _with_control_limit(
            side(distances, CURRENT), side(distances, BASELINE), "js"
        )

    def compute_reconstruction_error() -> DataFrame:
        return materialize(
            MultivariateMonitor.fit(baseline, spec).by_group(period_chunks, [CHUNK])
        )

    ks_metrics, js_metrics, reconstruction_errors = run_concurrently(
        baseline.sparkSession, compute_ks, compute_js, compute_reconstruction_error
    )
    limit_cols = ["lower_threshold", "upper_threshold"]
    multivariate_metrics = reconstruction_errors.selectExpr(
        CHUNK,
        "'all'",
        "'reconstruction_error' AS metric",
        "reconstruction_error",
        *limit_cols,
    )
    return (
        ks_metrics.union(js_metrics)
        .union(multivariate_metrics)
        .join(reconstruction_errors.select(CHUNK, "n_rows"), CHUNK)
        .select(
            calendar_chunk_start(period).alias("period_start"),
            "feature",
            "metric",
            "n_rows",
            "figure",
            *limit_cols,
        )
        .withColumn("alert", is_outside_limits("figure", tolerance=TOLERANCE))
    )


def _with_control_limit(
    current_metrics: DataFrame, baseline_metrics: DataFrame, metric: str
) -> DataFrame:
    limits = control_limits(baseline_metrics, metric, ["feature"], highest=1.0).select(
        "feature", "upper_threshold"
    )
    metric_exprs = (
        f"'{metric}' AS metric",
        f"{metric} AS figure",
        "double(NULL) AS lower_threshold",
    )
    return join_per_feature(
        current_metrics.selectExpr(CHUNK, "feature", *metric_exprs), limits
    )
