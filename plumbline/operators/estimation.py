"""Estimate ROC-AUC before labels arrive.

A calibrated score q is the probability that a row is positive. Weighting each row as q positive and 1 - q negative
gives the expected ROC-AUC. This assumes the baseline calibration still holds, so the estimate captures covariate shift
but not concept drift (a change in the relationship between features and label). Backtests detect the latter.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from plumbline.functions.values import double
from plumbline.kernels.ranked_pairs import compute_chunk_metrics
from plumbline.operators.calibration import Calibration
from plumbline.operators.calibration_need import assess_calibration_need
from plumbline.operators.chunks import CHUNK, chunk_baseline, colocate_chunks, chunk_log
from plumbline.operators.frames import keyed_schema
from plumbline.operators.limits import control_limits, is_outside_limits
from plumbline.operators.predictions import scored, filter_scored_and_labelled
from plumbline.operators.ranking import roc_auc, aggregate_by_score
from plumbline.session import run_concurrently
from plumbline.spec import ModelSpec

SUMMARY_DECIMALS = 4
BACKTEST_TOLERANCE = 0.02

_IDENTITY_CALIBRATION = Calibration(np.array([0.0, 1.0]), np.array([0.0, 1.0]))


def chunk_auc(
    chunked_df: DataFrame,
    score_col: str,
    target_cols: Mapping[str, str],
    by: Sequence[str] = (),
    least: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows``, the minimum of each column in ``least``, and one ROC-AUC per target for every chunk.

    ``target_cols`` maps each output ROC-AUC name to a column of labels or positive-class probabilities. Reuses the
    partitioning from ``assign_chunks``.
    """
    keys = [*by, CHUNK]
    dtypes = dict(chunked_df.dtypes)
    metric_fields = [
        "n_rows bigint",
        *(f"`{name}` {dtypes[name]}" for name in least),
        *(f"{name} double" for name in target_cols),
    ]
    schema = keyed_schema(chunked_df, keys, ", ".join(metric_fields))
    return (
        colocate_chunks(chunked_df, by, then_by=[score_col])
        .select(*dict.fromkeys([*keys, score_col, *target_cols.values(), *least]))
        .mapInArrow(
            lambda batches: compute_chunk_metrics(
                batches, keys, score_col, target_cols, least
            ),
            schema,
        )
    )


def realized_chunk_auc(
    chunked_df: DataFrame, spec: ModelSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and the realized ``roc_auc`` for each chunk of labelled rows."""
    return chunk_auc(chunked_df, spec.score, {"roc_auc": spec.label}, by)


def auc_limits(baseline: DataFrame, spec: ModelSpec) -> DataFrame:
    """Compute ``control_limits`` from the realized ROC-AUC of the baseline chunks."""
    chunked_df = chunk_baseline(
        filter_scored_and_labelled(baseline, spec), spec, [spec.score, spec.label]
    )
    return control_limits(
        realized_chunk_auc(chunked_df, spec), "roc_auc", lowest=0.0, highest=1.0
    )


def fit_calibration(baseline: DataFrame, spec: ModelSpec) -> Calibration:
    return Calibration.fit(
        filter_scored_and_labelled(baseline, spec), spec.score, spec.label
    )


def score_counts(log_df: DataFrame, spec: ModelSpec, by: Sequence[str]) -> DataFrame:
    """Return the count ``n`` of each valid ``score`` per group. These counts are sufficient to estimate ROC-AUC."""
    return (
        scored(log_df, spec)
        .groupBy(*by, col(spec.score).alias("score"))
        .agg(count("*").alias("n"))
    )


@dataclass(frozen=True)
class AucEstimator:
    """ROC-AUC estimator whose calibration and control limits are fitted on the baseline only."""

    spec: ModelSpec
    calibration: Calibration
    lower_threshold: float | None
    upper_threshold: float | None

    @classmethod
    def fit(
        cls,
        baseline: DataFrame,
        spec: ModelSpec,
        calibrate: bool | Literal["auto"] = True,
    ) -> "AucEstimator":
        """Fit on the baseline. With ``calibrate="auto"``, calibrate only if cross-validation shows an improvement."""
        if calibrate == "auto":
            calibrate = (
                assess_calibration_need(
                    filter_scored_and_labelled(baseline, spec), spec
                )
                .first()
                .needs_calibration
            )
        limits, calibration = run_concurrently(
            baseline.sparkSession,
            lambda: auc_limits(baseline, spec).first(),
            lambda: (
                fit_calibration(baseline, spec) if calibrate else _IDENTITY_CALIBRATION
            ),
        )
        return cls(spec, calibration, limits.lower_threshold, limits.upper_threshold)

    def by_chunk(self, log_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Chunk each group's scored rows and return the estimated ROC-AUC, control limits and alert flag per chunk.

        ``uncalibrated_auc`` is the estimate obtained by treating the raw scores as probabilities.
        """
        spec = self.spec
        calibrated_df = self.calibration.apply(
            scored(log_df, spec), spec.score, "_chance"
        )
        chunked_df = chunk_log(calibrated_df, spec, [spec.score, "_chance"], by)
        target_cols = {"estimated_auc": "_chance", "uncalibrated_auc": spec.score}
        estimates_df = chunk_auc(
            chunked_df, spec.score, target_cols, by, least=[spec.logged_at]
        )
        return self._with_alert(
            estimates_df.withColumnRenamed(spec.logged_at, "start_ts")
        )

    def by_group(self, counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Estimate ROC-AUC per group from ``score_counts``, with limits and an alert flag. Groups may be any size."""
        weights_df = self.calibration.apply(counts_df, "score", "chance").selectExpr(
            *by, "score", "n", "n * chance AS positive", "n * (1 - chance) AS negative"
        )
        return self._with_alert(
            roc_auc(weights_df, by).selectExpr(
                *by, "n AS n_rows", "roc_auc AS estimated_auc"
            )
        )

    def summarize(self, estimates_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate ``by_chunk`` results into the unweighted mean and minimum estimate, lower limit and alert flag."""
        return estimates_df.groupBy(*by).agg(
            count("*").alias("chunks"),
            F.round(avg("estimated_auc"), SUMMARY_DECIMALS).alias("estimated_auc_mean"),
            F.round(F.min("estimated_auc"), SUMMARY_DECIMALS).alias(
                "estimated_auc_min"
            ),
            F.round(double(self.lower_threshold), SUMMARY_DECIMALS).alias(
                "alert_threshold"
            ),
            (count_if("alert") > 0).alias("alert_detected"),
        )

    def _with_alert(self, estimates_df: DataFrame) -> DataFrame:
        limit_cols = {
            "lower_threshold": double(self.lower_threshold),
            "upper_threshold": double(self.upper_threshold),
        }
        return estimates_df.withColumns(limit_cols).withColumn(
            "alert", is_outside_limits("estimated_auc")
        )


def backtest(
    predictions_df: DataFrame,
    calibration: Calibration,
    spec: ModelSpec,
    by: Sequence[str],
) -> DataFrame:
    """Compare each group's estimated ROC-AUC over all predictions with the realized ROC-AUC of those labelled so far.

    Groups with no labels are excluded.
    """
    counts_df = predictions_df.groupBy(*by, col(spec.score).alias("score")).agg(
        count("*").alias("rows"),
        count(spec.label).alias("known"),
        count_if(col(spec.label) == 1).alias("ones"),
    )
    stacked_df = calibration.apply(counts_df, "score", "q").selectExpr(
        *by,
        "score",
        "stack(2, true, rows, rows * q, rows * (1 - q), false, known, double(ones), double(known - ones)) "
        "AS (estimated, n, positive, negative)",
    )
    return (
        roc_auc(stacked_df, [*by, "estimated"])
        .groupBy(*by)
        .agg(
            expr("max_by(n, estimated) AS n_predictions"),
            expr("min_by(n, estimated) AS n_labelled"),
            expr("max_by(roc_auc, estimated) AS estimated_auc"),
            expr("min_by(roc_auc, estimated) AS realized_auc"),
        )
        .filter("n_labelled > 0")
        .withColumn("auc_error", expr("estimated_auc - realized_auc"))
        .withColumn("within_tolerance", F.abs("auc_error") <= BACKTEST_TOLERANCE)
    )
