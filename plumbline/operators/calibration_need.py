"""Assess whether calibration improves the scores. With few labels, it can perform worse than the raw scores."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, explode, expr, lit, pmod, sequence, xxhash64

from plumbline.functions.scores import score_bin
from plumbline.functions.values import clip
from plumbline.operators.calibration import Calibration
from plumbline.operators.training import SEED
from plumbline.spec import ModelSpec

_SCORE_KINDS = ["raw", "calibrated"]


def assess_calibration_need(
    labelled_df: DataFrame,
    spec: ModelSpec,
    n_folds: int = 3,
    n_repeats: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate calibration with repeated k-fold cross-validation and return a one-row summary.

    Each fold is calibrated with a curve fitted on the other folds, and its expected calibration error (ECE, over ten
    bins) and Brier score are compared with those of the raw scores. ``needs_calibration`` is true if both improve on
    average and the ECE improves in a majority of splits.
    """
    fold_index = pmod(
        xxhash64(lit(seed), expr(f"split DIV {n_folds}"), spec.baseline_id),
        lit(n_folds),
    )
    splits_df = labelled_df.withColumn(
        "split", explode(sequence(lit(0), lit(n_folds * n_repeats - 1)))
    ).select(
        "split",
        (fold_index == col("split") % n_folds).alias("held_out"),
        col(spec.score).alias("raw"),
        col(spec.label).alias("y"),
    )
    split_metrics_df = (
        _calibrate_held_out(splits_df)
        .unpivot(["split", "y"], _SCORE_KINDS, "kind", "chance")
        .groupBy("split", "kind", score_bin("chance"))
        .agg(
            expr("count(*) AS n"),
            expr("abs(sum(chance - y)) AS ece"),
            expr("sum(pow(chance - y, 2)) AS brier"),
        )
        .groupBy("split")
        .agg(
            *[
                _split_mean(metric, kind)
                for metric in ("ece", "brier")
                for kind in _SCORE_KINDS
            ]
        )
    )
    summary_df = split_metrics_df.agg(
        expr("count(*) AS n_splits"),
        expr("count_if(calibrated_ece < raw_ece) AS n_improved"),
        *[avg(name).alias(name) for name in split_metrics_df.columns[1:]],
    )
    is_improved = "calibrated_ece < raw_ece AND calibrated_brier < raw_brier AND 2 * n_improved > n_splits"
    return summary_df.withColumn(
        "needs_calibration", expr(f"coalesce({is_improved}, false)")
    )


def _calibrate_held_out(splits_df: DataFrame) -> DataFrame:
    """Fit all splits in one regression and add a ``calibrated`` score to each held-out row from its split's curve.

    Scores and labels in split ``i`` are offset by ``2 * i``. This puts the splits in ascending order, so isotonic
    regression never pools across splits.
    """
    shifted_df = splits_df.selectExpr(
        "*", "raw + 2 * split AS moved_score", "y + 2 * split AS moved_label"
    )
    curves = _extend_curve_endpoints(
        Calibration.fit(shifted_df.filter("NOT held_out"), "moved_score", "moved_label")
    )
    has_curve = col("split").isin(np.unique(curves.scores // 2).astype(int).tolist())
    held_out_df = curves.apply(
        shifted_df.filter(col("held_out") & has_curve), "moved_score", "moved_rate"
    )
    return held_out_df.withColumn(
        "calibrated", clip(expr("round(moved_rate - 2 * split, 12)"), 0.0, 1.0)
    )


def _split_mean(metric: str, kind: str) -> Column:
    filter_clause = f"FILTER (WHERE kind = '{kind}')"
    return expr(
        f"sum({metric}) {filter_clause} / sum(n) {filter_clause} AS {kind}_{metric}"
    )


def _extend_curve_endpoints(curves: Calibration) -> Calibration:
    """Extend each split's curve to both ends of its score range to prevent interpolation between adjacent splits."""
    knots = dict(zip(curves.scores, curves.rates, strict=True))
    for split in np.unique(curves.scores // 2):
        rates = curves.rates[curves.scores // 2 == split]
        knots.update({2 * split: rates[0], 2 * split + 1: rates[-1]})
    scores = sorted(knots)
    return Calibration(np.array(scores), np.array([knots[score] for score in scores]))
