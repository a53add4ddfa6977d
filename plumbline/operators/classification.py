"""Binary classification metrics. All operators expect rows with a valid score and a label of 0 or 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from plumbline.functions.scores import SCORE_BINS, score_bin
from plumbline.functions.values import equal_width_bin, finite
from plumbline.operators.frames import collect_column_stats, explode_records
from plumbline.operators.ranking import roc_auc
from plumbline.spec import ModelSpec

MISSING_BIN = -1

# Each cell of the confusion matrix as (actual class, predicted class).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

_METRIC_EXPRS = (
    "try_divide(tp, tp + fp) AS precision",
    "try_divide(tp, tp + fn) AS recall",
    "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy",
)


def confusion_aggregates(spec: ModelSpec) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``tn`` and ``fn``, with 1 as the positive class."""
    label = col(spec.label)
    prediction = (col(spec.score) >= spec.decision_threshold).cast("int")
    return [
        count_if((label == a) & (prediction == p)).alias(name)
        for name, (a, p) in CONFUSION_CELLS.items()
    ]


def confusion_counts(
    labelled_df: DataFrame, spec: ModelSpec, by: Sequence[str] = ()
) -> DataFrame:
    return labelled_df.groupBy(*by).agg(*confusion_aggregates(spec))


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall``, ``f1`` and ``accuracy`` to confusion counts. Division by zero yields null."""
    return counts_df.selectExpr("*", *_METRIC_EXPRS)


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts to four rows per group, keyed by ``actual`` and ``predicted`` class."""
    cells = explode_records(
        {"actual": a, "predicted": p, "n_rows": col(name)}
        for name, (a, p) in CONFUSION_CELLS.items()
    )
    return counts_df.select("*", cells).selectExpr(
        *by,
        "actual",
        "predicted",
        "n_rows",
        "try_divide(n_rows, tp + fp + tn + fn) AS row_share",
    )


def class_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class metrics from confusion counts: two rows per group, each treating its ``label`` as positive."""
    per_class_df = counts_df.selectExpr(
        *by, "stack(2, 0, tn, fn, tp, fp, 1, tp, fp, tn, fn) AS (label, tp, fp, tn, fn)"
    )
    return per_class_df.selectExpr(
        *by,
        "label",
        "tp + fn AS support",
        "try_divide(tp + fn, tp + fp + tn + fn) AS class_share",
        *_METRIC_EXPRS,
    )


def compute_performance_metrics(
    score_weights_df: DataFrame, spec: ModelSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC-AUC, confusion counts and derived metrics per group in one pass over per-score class weights."""
    prediction = (col("score") >= spec.decision_threshold).cast("int")
    totals_df = roc_auc(
        score_weights_df,
        by,
        {"tp": prediction * col("positive"), "fp": prediction * col("negative")},
    )
    return with_metrics(
        totals_df.selectExpr("*", "negative - fp AS tn", "positive - tp AS fn")
    )


def with_monthly_change(
    monthly_df: DataFrame, month_col: str, change_cols: dict[str, str]
) -> DataFrame:
    """Add each metric's change from the previous calendar month. ``change_cols`` maps metrics to output columns."""
    previous_df = monthly_df.select(
        add_months(month_col, 1).alias(month_col),
        struct(*change_cols).alias("previous"),
    )
    change_exprs = {
        name: col(metric) - col("previous")[metric]
        for metric, name in change_cols.items()
    }
    return (
        monthly_df.join(previous_df, month_col, "left")
        .withColumns(change_exprs)
        .drop("previous")
    )


def class_separation(score_weights_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a score histogram for each true class over ten equal-width bins, including empty bins."""

    def build_histogram_expr(label: int, weight_col: str) -> str:
        bin_sums = ", ".join(
            f"coalesce(sum({weight_col}) FILTER (WHERE bin = {index}), 0)"
            for index in range(SCORE_BINS)
        )
        return f"struct({label} AS label, sum({weight_col}) AS total, array({bin_sums}) AS counts)"

    return (
        score_weights_df.withColumn("bin", score_bin("score"))
        .groupBy(*by)
        .agg(
            expr(
                f"array({build_histogram_expr(0, 'negative')}, {build_histogram_expr(1, 'positive')}) AS classes"
            )
        )
        .select(*by, inline("classes"))
        .selectExpr("*", "posexplode(counts) AS (bin, n_rows)")
        .selectExpr(
            *by, "label", "bin", "n_rows", "try_divide(n_rows, total) AS class_share"
        )
    )


def quality_by_feature(
    labelled_df: DataFrame, spec: ModelSpec, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute confusion counts per equal-width feature bin. All groups share the bins; missing values go in bin -1."""
    ranges = collect_column_stats(labelled_df, spec.names, low=F.min, high=F.max)

    def bin_feature(name: str) -> Column:
        low, high = (
            (ranges[name].low, ranges[name].high) if name in ranges else (0.0, 0.0)
        )
        return coalesce(
            equal_width_bin(finite(name), low, high, n_bins), lit(MISSING_BIN)
        ).alias(name)

    id_cols = [*by, spec.score, spec.label]
    binned_df = labelled_df.select(*id_cols, *map(bin_feature, spec.names)).unpivot(
        id_cols, spec.names, "feature", "bin"
    )
    return confusion_counts(binned_df, spec, [*by, "feature", "bin"])


def positive_rates_by_score_bin(
    baseline: DataFrame, current: DataFrame, spec: ModelSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compare current and baseline positive rates in each of ten equal-width score bins."""
    bin_expr = score_bin(spec.score).alias("bin")
    expected_df = baseline.groupBy(bin_expr).agg(avg(spec.label).alias("baseline_rate"))
    observed_df = current.groupBy(*by, bin_expr).agg(
        count("*").alias("n_labelled"),
        avg(spec.score).alias("mean_score"),
        avg(spec.label).alias("rate"),
    )
    return observed_df.join(expected_df, "bin", "left").selectExpr(
        *observed_df.columns, "baseline_rate", "rate - baseline_rate AS rate_change"
    )
