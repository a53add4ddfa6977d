"""Ranking metrics: ROC-AUC, ROC curves and precision-recall curves.

All metrics are computed from *score counts*: one row per group and distinct ``score``, with the row count ``n`` and the
``positive`` and ``negative`` weights. With labels, the weights are class counts. With positive-class probabilities in
place of labels, the same formulas estimate performance before any labels are available.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from plumbline.functions.values import ColumnOrName, to_column
from plumbline.kernels.ranked_pairs import merge_score_ranges
from plumbline.operators.ordering import (
    SLICE,
    assign_range_slices,
    running_totals,
    cumulative_window,
)


def aggregate_by_score(
    df: DataFrame, score: ColumnOrName, positive: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows into score counts. ``positive`` is each row's label or positive-class probability."""
    return df.groupBy(*by, to_column(score).alias("score")).agg(
        count("*").alias("n"),
        F.sum(positive).alias("positive"),
        F.sum(1 - to_column(positive)).alias("negative"),
    )


def pooled(score_counts: DataFrame) -> DataFrame:
    """Sum the score counts across all groups."""
    return score_counts.groupBy("score").agg(
        *[F.sum(name).alias(name) for name in ("n", "positive", "negative")]
    )


def roc_auc(
    score_counts: DataFrame,
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the exact ``roc_auc`` for groups of any size, counting ties as half; null if a class has zero weight.

    Also returns the totals of ``n``, ``positive``, ``negative`` and any ``sums`` expressions over the score counts.
    Pairs are counted first within each sorted range partition and then across partitions, so no task has to process a
    whole group.
    """
    sums, keys = sums or {}, [*by, SLICE]
    sum_cols = ["n", "positive", "negative", "wins", *sums]
    ranges = (
        assign_range_slices(score_counts, [*by, "score"])
        .sortWithinPartitions(*by, "score")
        .withColumns({"wins": expr("double(positive) * negative / 2"), **sums})
        .select(*keys, *sum_cols)
    )
    totals = _merge_slices(
        ranges.mapInArrow(
            lambda batches: merge_score_ranges(batches, keys), ranges.schema
        ),
        by,
        sum_cols,
    )
    return totals.withColumn(
        "roc_auc", expr("try_divide(wins, double(positive) * negative)")
    ).drop("wins")


def bounded_roc_auc(
    score_counts: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``roc_auc`` and any other ``aggregates`` in one step, for groups with a bounded number of scores.

    ``score_counts`` needs only ``score``, ``n`` and ``positive``; the negative weight is ``n - positive``.
    """
    negative = expr("n - positive")
    negatives_below = (
        F.sum(negative).over(cumulative_window(by, ["score"])) - negative / 2
    )
    auc = expr(
        "try_divide(sum(wins), double(sum(positive)) * sum(n - positive)) AS roc_auc"
    )
    return (
        score_counts.withColumn("wins", col("positive") * negatives_below)
        .groupBy(*by)
        .agg(*aggregates, auc)
    )


def threshold_counts(score_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``tp`` and ``fp`` at or above each distinct score (``threshold``), with the group's class totals."""
    totals = running_totals(
        score_counts.drop("n"), ["positive", "negative"], [desc("score")], by
    )
    renames = {"score": "threshold", "running_positive": "tp", "running_negative": "fp"}
    return totals.drop("positive", "negative").withColumnsRenamed(renames)


def roc_points(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve from ``threshold_counts``, without dropping or adding points."""
    rates = [
        "try_divide(tp, total_positive) AS tpr",
        "try_divide(fp, total_negative) AS fpr",
    ]
    return thresholds.selectExpr(*by, "threshold", "tp", "fp", *rates)


def precision_recall_points(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the precision-recall curve from ``threshold_counts``, without interpolation."""
    rates = ["tp / (tp + fp) AS precision", "try_divide(tp, total_positive) AS recall"]
    return thresholds.selectExpr(*by, "threshold", "tp + fp AS n_flagged", "tp", *rates)


def _merge_slices(
    slices: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each group's partial aggregates. ``wins`` is the weighted count of concordant pairs, with ties as half."""
    negatives_below = F.sum("negative").over(cumulative_window(by, [SLICE])) - col(
        "negative"
    )
    concordant_pairs = col("wins") + col("positive").cast("double") * negatives_below
    return (
        slices.withColumn("wins", concordant_pairs)
        .groupBy(*by)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )
