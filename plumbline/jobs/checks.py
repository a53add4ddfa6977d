"""Jobs that check all current data against the baseline, plus an end-to-end training and monitoring run."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, size, struct

from plumbline.credit import CREDIT
from plumbline.functions.texts import format_fraction, format_percent
from plumbline.functions.values import all_finite
from plumbline.jobs.training import (
    RECORD_ID,
    baseline_table,
    metadata_table,
    publish_model,
    load_published_model,
    get_release_outputs,
)
from plumbline.operators import quality
from plumbline.operators.drift import column_drift, dataset_drift
from plumbline.operators.estimation import AucEstimator
from plumbline.operators.frames import require_columns, union_sides
from plumbline.plans.inputs import Inputs
from plumbline.session import materialize, run_concurrently
from plumbline.sources.outputs import Outputs, SnapshotTable
from plumbline.sources.summaries import DRIFT_SUMMARY_SCHEMA, ESTIMATE_SUMMARY_SCHEMA
from plumbline.sources.tables import BASELINE_SCORES, PREDICTION_LOG, InputTable
from plumbline.spec import ModelSpec


def drift_summary_table(outputs: Outputs) -> SnapshotTable:
    return outputs.snapshot("drift_summary", "json", DRIFT_SUMMARY_SCHEMA)


def estimate_summary_table(outputs: Outputs) -> SnapshotTable:
    return outputs.snapshot("estimate_summary", "json", ESTIMATE_SUMMARY_SCHEMA)


def publish_drift_check(
    baseline: DataFrame, current: DataFrame, spec: ModelSpec, outputs: Outputs
) -> DataFrame:
    """Write ``column_drift``, ``data_quality`` and the JSON ``drift_summary``, and return the stored summary."""
    require_columns(baseline, spec.names, "baseline")
    require_columns(current, spec.names, "current data")
    combined = union_sides(baseline.select(*spec.names), current.select(*spec.names))
    drift_table, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.snapshot("column_drift").replace(
            column_drift(baseline, current, spec.names, spec.categorical)
        ),
        lambda: outputs.snapshot("data_quality").replace(
            quality.summarize_feed_health(combined, spec, ["side"])
        ),
    )
    return (
        drift_summary_table(outputs).replace(dataset_drift(drift_table.read())).read()
    )


def publish_estimate(
    estimator: AucEstimator, current: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write ``chunk_estimates`` and the JSON ``estimate_summary``, and return the stored summary."""
    chunk_table = outputs.snapshot("chunk_estimates").replace(
        estimator.by_chunk(current)
    )
    return (
        estimate_summary_table(outputs)
        .replace(estimator.summarize(chunk_table.read()))
        .read()
    )


def drift_card_text_columns() -> dict[str, Column]:
    """Return columns that format a drift summary's drifted feature count as a fraction and a percentage."""
    n_drifted = col("number_of_drifted_columns")
    n_features = size("drift_by_column")
    return {
        "drift_text": format_fraction(n_drifted, n_features),
        "share_text": format_percent(n_drifted, n_features),
    }


def read_published_status(outputs: Outputs) -> DataFrame:
    """Return one row per feature with its ``status`` and the key metrics from the latest published summaries."""
    estimate = estimate_summary_table(outputs).read().select(struct("*")).scalar()
    return (
        drift_summary_table(outputs)
        .read()
        .select(
            "*",
            estimate.alias("estimate"),
            explode("drift_by_column").alias("feature", "drifted"),
        )
        .withColumns(drift_card_text_columns())
        .selectExpr(
            "feature",
            "IF(drifted, 'DRIFTED', 'STABLE') AS status",
            "dataset_drift_detected",
            "number_of_drifted_columns AS drifted_features",
            "bigint(size(drift_by_column)) AS total_features",
            "drift_text",
            "share_text",
            "estimate.estimated_auc_mean AS estimated_auc",
            "estimate.alert_detected",
        )
    )


def drift_check_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the log's drift and quality against the baseline and publish a summary. Fail on missing feature columns."""
    baseline, log = (
        table.read_as_stored(spark, data_dir)
        for table in (BASELINE_SCORES, PREDICTION_LOG)
    )
    return publish_drift_check(baseline, log, CREDIT, Outputs(spark, output_dir))


def performance_estimate_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the ROC-AUC of every chunk of the log without labels, and publish the summary with its alert flag."""
    inputs = Inputs(spark, data_dir)
    return publish_estimate(
        AucEstimator.fit(inputs.baseline(), CREDIT),
        inputs.log(),
        Outputs(spark, output_dir),
    )


def monitor_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the drift check and performance estimate on the log, and return the dashboard status from their summaries."""
    outputs = Outputs(spark, output_dir)
    baseline = _read_with_required_columns(
        BASELINE_SCORES, spark, data_dir, [*CREDIT.names, CREDIT.score, CREDIT.label]
    )
    log = _read_with_required_columns(
        PREDICTION_LOG, spark, data_dir, [*CREDIT.names, CREDIT.score]
    )
    run_concurrently(
        spark,
        lambda: publish_drift_check(baseline, log, CREDIT, outputs),
        lambda: publish_estimate(AucEstimator.fit(baseline, CREDIT), log, outputs),
    )
    return read_published_status(outputs)


def train_to_monitor_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model, score the log with it, check drift and estimate performance. Return one row of key metrics.

    Each stage reads the saved output of earlier stages, as it would in a separate process. Any failure stops the run.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    spec = replace(CREDIT, baseline_id=RECORD_ID)
    log = _read_with_required_columns(PREDICTION_LOG, spark, data_dir, spec.names)
    publish_model(inputs.history(), spec, outputs)

    release = get_release_outputs(outputs)
    score = load_published_model(outputs).probability().alias(spec.score)
    scored = log.filter(all_finite(spec.names)).select(
        spec.prediction_id, spec.logged_at, *spec.names, score
    )
    current_table = outputs.snapshot("current", "csv").replace(scored)

    # Both checks scan their inputs several times, so materialize them to parse the CSV only once.
    baseline, current = (
        materialize(table.read())
        for table in (baseline_table(release, spec), current_table)
    )
    drift = publish_drift_check(baseline, current, spec, outputs).first()
    estimate = publish_estimate(AucEstimator.fit(baseline, spec), current, outputs)
    return estimate.select(
        lit(metadata_table(release).read().first().n_train)
        .cast("bigint")
        .alias("n_train"),
        lit(current.count()).cast("bigint").alias("n_current"),
        "chunks",
        lit(drift.number_of_drifted_columns)
        .cast("bigint")
        .alias("number_of_drifted_columns"),
        lit(drift.dataset_drift_detected).alias("dataset_drift_detected"),
        *estimate.columns[1:],
    )


def _read_with_required_columns(
    table: InputTable, spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    """Check the files for required columns, then read the table. Its declared schema would silently fill in nulls."""
    require_columns(table.read_as_stored(spark, data_dir), columns, table.name)
    return table.read(spark, data_dir)
