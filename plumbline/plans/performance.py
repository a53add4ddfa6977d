"""Realized model performance reports. Predictions are deduplicated and joined to their latest label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plumbline.credit import CREDIT, RELEASE_AUC
from plumbline.functions.periods import days_between
from plumbline.functions.scores import sigmoid
from plumbline.functions.values import null_to_false
from plumbline.operators import classification, estimation, labels, ranking, scoring
from plumbline.operators.frames import union_sides
from plumbline.operators.predictions import scored
from plumbline.plans.inputs import MONTH, WEEK, Inputs
from plumbline.session import materialize

LABEL_DUE_DAYS = 45


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to its label as of the last log timestamp, preventing leakage from later corrections."""
    data = Inputs(spark, data_dir)
    max_logged_at = data.log().agg(F.max(CREDIT.logged_at)).scalar()
    return labels.with_labels(
        data.log(), data.outcomes(), CREDIT, as_of=max_logged_at
    ).select(
        CREDIT.prediction_id,
        CREDIT.logged_at,
        col(CREDIT.label).alias("label"),
        "arrived_at",
        days_between(CREDIT.logged_at, "arrived_at").alias("delay_days"),
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly label coverage and label delay to show which weeks are ready for audit."""
    data = Inputs(spark, data_dir)
    return labels.label_coverage(
        data.log(WEEK), data.outcomes(), CREDIT, [WEEK], LABEL_DUE_DAYS
    )


def classification_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the baseline columns needed for an audit: features, score, target and predicted class."""
    return scoring.select_audit_columns(
        Inputs(spark, data_dir).baseline(), CREDIT, [CREDIT.baseline_id]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC for the baseline and each production model version."""
    by = ["side", "model_version"]
    labelled = union_sides(*_labelled_sides(spark, data_dir)).fillna(
        {"model_version": "unknown"}
    )
    metrics = ranking.roc_auc(_aggregate_by_score(labelled, by), by)
    return metrics.selectExpr(
        *by, "positive AS n_positive", "negative AS n_negative", "roc_auc"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted class for the baseline and labelled production data."""
    return classification.confusion_matrix(_confusion_counts(spark, data_dir), ["side"])


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class support, precision, recall and F1 for the baseline and labelled production data."""
    return classification.class_report(_confusion_counts(spark, data_dir), ["side"])


def quality_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts per feature bin to show where misclassifications occur."""
    labelled = union_sides(*_labelled_sides(spark, data_dir)).select(
        "side", *CREDIT.names, CREDIT.score, CREDIT.label
    )
    return classification.quality_by_feature(materialize(labelled), CREDIT, ["side"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full baseline and production ROC curves, with one point per distinct score."""
    score_counts = _aggregate_by_score(
        union_sides(*_labelled_sides(spark, data_dir)), ["side"]
    )
    return ranking.roc_points(
        ranking.threshold_counts(score_counts, ["side"]), ["side"]
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly precision-recall curves for reviewing the decision threshold."""
    score_counts = _aggregate_by_score(
        Inputs(spark, data_dir).labelled_log(MONTH), [MONTH]
    )
    return ranking.precision_recall_points(
        ranking.threshold_counts(score_counts, [MONTH]), [MONTH]
    )


def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score distribution per true class to show how well the model separates the classes."""
    return union_sides(
        *(
            classification.class_separation(_aggregate_by_score(df))
            for df in _labelled_sides(spark, data_dir)
        )
    )


def calibration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly default rates per score bin to the baseline. Label-free estimates assume they are stable."""
    data = Inputs(spark, data_dir)
    rates = classification.positive_rates_by_score_bin(
        data.labelled_baseline(), data.labelled_log(MONTH), CREDIT, [MONTH]
    )
    return rates.withColumnsRenamed({"mean_score": "mean_prob", "rate": "default_rate"})


def broker_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized performance metrics per broker, alongside the overall ROC-AUC."""
    score_counts = materialize(
        _aggregate_by_score(Inputs(spark, data_dir).labelled_log(), ["broker_id"])
    )
    overall_auc = (
        ranking.roc_auc(ranking.pooled(score_counts)).select("roc_auc").scalar()
    )
    return (
        classification.compute_performance_metrics(score_counts, CREDIT, ["broker_id"])
        .selectExpr(
            "broker_id",
            "n AS n_labelled",
            "positive / n AS default_rate",
            "precision",
            "recall",
            "roc_auc",
        )
        .withColumn("overall_auc", overall_auc)
    )


def backtest_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each month's label-free ROC-AUC estimate is within 0.02 of the realized value."""
    data = Inputs(spark, data_dir)
    predictions = labels.with_labels(
        scored(data.log(MONTH), CREDIT), data.outcomes(), CREDIT
    )
    return estimation.backtest(
        predictions,
        estimation.fit_calibration(data.baseline(), CREDIT),
        CREDIT,
        [MONTH],
    )


def model_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each registered model meets the release ROC-AUC threshold on labelled history.

    Records are ranked by log-odds because probabilities close to 1 become indistinguishable in floating point.
    """
    data = Inputs(spark, data_dir)
    by = ["model_version"]
    scores = scoring.score_with_all_models(
        data.trainable_history(), data.registry(), CREDIT, [CREDIT.label]
    )
    score_counts = ranking.aggregate_by_score(scores, "log_odds", CREDIT.label, by)
    metrics = ranking.roc_auc(
        score_counts, by, {"prob_sum": sigmoid(col("score")) * col("n")}
    )
    versions = data.registry().select(*by)
    return (
        versions.join(metrics, by, "left")
        .selectExpr(
            *by, "coalesce(n, 0) AS n_records", "prob_sum / n AS mean_prob", "roc_auc"
        )
        .withColumn("passed", null_to_false(col("roc_auc") >= RELEASE_AUC))
    )


def _labelled_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    data = Inputs(spark, data_dir)
    return data.labelled_baseline(), data.labelled_log()


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_sides(
        *(
            classification.confusion_counts(df, CREDIT)
            for df in _labelled_sides(spark, data_dir)
        )
    )


def _aggregate_by_score(labelled: DataFrame, by: list[str] | None = None) -> DataFrame:
    return ranking.aggregate_by_score(labelled, CREDIT.score, CREDIT.label, by or [])
