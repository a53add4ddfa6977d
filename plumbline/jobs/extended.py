"""Five extended reports for investigating alerts: classification, and score, targeted, univariate and PCA drift."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from plumbline.credit import CREDIT, TARGETED_FEATURES
from plumbline.operators.chunk_drift import chunk_js, chunk_ks
from plumbline.operators.chunks import CHUNK, chunk_log
from plumbline.operators.classification import confusion_counts, with_metrics
from plumbline.operators.drift import wasserstein_drift
from plumbline.operators.frames import create_local_df
from plumbline.operators.predictions import (
    filter_scored_and_labelled,
    nullify_invalid_scores,
)
from plumbline.operators.profile import value_counts
from plumbline.operators.quality import missing_by_column
from plumbline.operators.reconstruction import ReconstructionModel
from plumbline.plans.inputs import Inputs
from plumbline.session import materialize, run_concurrently
from plumbline.sources.outputs import Outputs
from plumbline.spec import ModelSpec

logger = logging.getLogger(__name__)

_METRIC_SCHEMA = "report string, item string, figure double"
_ERROR_SCHEMA = f"{CHUNK} bigint, n_rows bigint, reconstruction_error double"


def publish_extended_reports(
    baseline: DataFrame,
    log: DataFrame,
    spec: ModelSpec,
    targeted_features: Sequence[str],
    outputs: Outputs,
) -> DataFrame:
    """Write the reports and return their key metrics in the columns ``report``, ``item`` and ``figure``."""
    chunked = chunk_log(log, spec, spec.names)
    metric_dfs = run_concurrently(
        outputs.spark,
        lambda: _publish_classification_report(baseline, spec, outputs),
        lambda: _publish_column_drift(baseline, log, spec, targeted_features, outputs),
        lambda: _publish_missing_values(log, spec, outputs),
        lambda: _publish_univariate_drift(baseline, chunked, spec, outputs),
        lambda: _publish_multivariate_drift(baseline, chunked, spec, outputs),
    )
    return reduce(DataFrame.union, metric_dfs).toDF("report", "item", "figure")


def extended_monitoring_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate all five extended reports in one run.

    Writes ``classification_report``, ``score_drift``, ``targeted_drift`` with ``missing_values``, ``univariate_drift``
    and ``multivariate_drift``. A failure in the multivariate report does not affect the others: its table is written
    empty, its metric is null, and the error is recorded in the JSON table ``multivariate_status``.
    """
    inputs = Inputs(spark, data_dir)
    return publish_extended_reports(
        inputs.baseline(),
        inputs.log(),
        CREDIT,
        TARGETED_FEATURES,
        Outputs(spark, output_dir),
    )


def _publish_classification_report(
    baseline: DataFrame, spec: ModelSpec, outputs: Outputs
) -> DataFrame:
    metrics = with_metrics(
        confusion_counts(filter_scored_and_labelled(baseline, spec), spec)
    )
    report = outputs.snapshot("classification_report").replace(metrics).read()
    return report.selectExpr(
        "'classification'",
        "stack(3, 'precision', precision, 'recall', recall, 'f1', f1)",
    )


def _publish_column_drift(
    baseline: DataFrame,
    log: DataFrame,
    spec: ModelSpec,
    targeted_features: Sequence[str],
    outputs: Outputs,
) -> DataFrame:
    cleaned_dfs = (nullify_invalid_scores(df, spec) for df in (baseline, log))
    distances = materialize(
        wasserstein_drift(*cleaned_dfs, [spec.score, *targeted_features])
    )
    is_score = col("feature") == spec.score
    score_drift = (
        outputs.snapshot("score_drift").replace(distances.filter(is_score)).read()
    )
    targeted_drift = (
        outputs.snapshot("targeted_drift").replace(distances.filter(~is_score)).read()
    )
    report_name = when(is_score, "target_drift").otherwise("column_drift")
    return score_drift.union(targeted_drift).select(
        report_name, "feature", "scaled_distance"
    )


def _publish_missing_values(
    log: DataFrame, spec: ModelSpec, outputs: Outputs
) -> DataFrame:
    report = (
        outputs.snapshot("missing_values")
        .replace(missing_by_column(log, spec.names))
        .read()
    )
    return report.filter("feature = 'all'").selectExpr(
        "'column_drift'", "'missing_share' AS item", "missing_share"
    )


def _publish_univariate_drift(
    baseline: DataFrame, chunked: DataFrame, spec: ModelSpec, outputs: Outputs
) -> DataFrame:
    ks = chunk_ks(
        value_counts(baseline, spec.names), chunked, spec.names
    ).withColumnRenamed("statistic", "ks")
    js = chunk_js(baseline, chunked, spec.names, spec.categorical).withColumnRenamed(
        "distance", "jensen_shannon"
    )
    report = (
        outputs.snapshot("univariate_drift")
        .replace(ks.join(js, [CHUNK, "feature"]))
        .read()
    )
    all_features = create_local_df(
        outputs.spark,
        [(name, None) for name in spec.names],
        "feature string, ks double",
    )
    max_ks = (
        report.select("feature", "ks")
        .union(all_features)
        .groupBy("feature")
        .agg(F.max("ks"))
    )
    return max_ks.selectExpr("'univariate'", "*")


def _publish_multivariate_drift(
    baseline: DataFrame, chunked: DataFrame, spec: ModelSpec, outputs: Outputs
) -> DataFrame:
    max_error, failure_message = None, None
    try:
        reconstruction_errors = ReconstructionModel.fit(baseline, spec.names).errors(
            chunked, [CHUNK]
        )
        report = (
            outputs.snapshot("multivariate_drift").replace(reconstruction_errors).read()
        )
        max_error = report.agg(F.max("reconstruction_error")).first()[0]
    except Exception as exc:
        logger.exception(
            "The multivariate report failed; the other reports are not affected"
        )
        failure_message = f"{type(exc).__name__}: {exc}"
        outputs.snapshot("multivariate_drift").replace(
            create_local_df(outputs.spark, [], _ERROR_SCHEMA)
        )
    status = create_local_df(
        outputs.spark,
        [(failure_message is None, failure_message)],
        "succeeded boolean, error string",
    )
    outputs.snapshot("multivariate_status", "json").replace(status)
    return create_local_df(
        outputs.spark,
        [("multivariate", "reconstruction_error", max_error)],
        _METRIC_SCHEMA,
    )
