"""Approximate reports that trade a small, documented error for speed on very large tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.credit import CREDIT
from plumbline.functions.scores import sigmoid
from plumbline.functions.values import all_finite, null_to_false
from plumbline.operators import approximate
from plumbline.operators.drift import KS_THRESHOLD
from plumbline.operators.labels import with_labels
from plumbline.operators.scoring import score_with_all_models
from plumbline.plans.inputs import MONTH, WEEK, Inputs


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature in the baseline and the log in one pass, with approximate quartiles and distinct counts."""
    data = Inputs(spark, data_dir)
    return approximate.approx_column_profile(data.baseline(), data.log(), CREDIT.names)


def approx_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's weekly Kolmogorov-Smirnov statistic to within 0.01, flagging drift above 0.1."""
    data = Inputs(spark, data_dir)
    statistics = approximate.approx_ks(
        data.baseline(), data.log(WEEK), CREDIT.numeric, [WEEK]
    )
    return statistics.withColumn(
        "drift_detected", null_to_false(col("statistic") > KS_THRESHOLD)
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every registered model on each month's labelled applications, estimating ROC-AUC to within 0.002."""
    data = Inputs(spark, data_dir)
    complete_rows = data.log(MONTH).filter(all_finite(CREDIT.names))
    labelled = with_labels(complete_rows, data.outcomes(), CREDIT).filter(
        col(CREDIT.label).isNotNull()
    )
    scores = score_with_all_models(
        labelled, data.registry(), CREDIT, [MONTH, CREDIT.label]
    )
    scores = scores.withColumn(CREDIT.score, sigmoid(col("log_odds")))
    return approximate.approx_roc_auc(
        scores, CREDIT.score, CREDIT.label, [MONTH, "model_version"]
    )
