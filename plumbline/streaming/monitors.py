"""Monitors that need a period's full distribution, which is too large for streaming state.

Each micro-batch writes its partial data, partitioned by period and batch ID. The affected periods are then recomputed
from all their stored partials, so a late row updates only its own period.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from plumbline.credit import CREDIT
from plumbline.functions.periods import utc_date, week_start
from plumbline.jobs.fitting import saved_estimator
from plumbline.operators.comparison import CountedBaseline
from plumbline.operators.drift import detect_drift_by_distance
from plumbline.operators.estimation import AucEstimator, score_counts
from plumbline.operators.profile import value_counts
from plumbline.plans.inputs import DAY, WEEK, Inputs
from plumbline.session import materialize
from plumbline.sources.outputs import PartitionedTable, Outputs
from plumbline.sources.tables import PREDICTION_LOG
from plumbline.spec import ModelSpec
from plumbline.streaming.runner import start


def daily_drift_table(outputs: Outputs) -> PartitionedTable:
    schema = f"{DAY} date, feature string, n_rows bigint, n_missing bigint, distance double, drift_detected boolean"
    return outputs.history("live_daily_drift", DAY, schema=schema)


def weekly_estimate_table(outputs: Outputs) -> PartitionedTable:
    return outputs.history(
        "live_weekly_estimates",
        WEEK,
        schema=f"{WEEK} date, n_rows bigint, estimated_auc double, alert boolean",
    )


def start_daily_drift_stream(
    log: DataFrame,
    baseline: DataFrame,
    spec: ModelSpec,
    outputs: Outputs,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains daily drift metrics and missing-value counts in ``live_daily_drift``.

    The baseline is read once, when the stream first starts. All batches and restarts use its stored value counts.
    """
    baseline_counts = outputs.snapshot("live_drift_baseline").read_or_make(
        lambda: value_counts(baseline, spec.names)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = _store_and_load_partials(
            batch_df,
            batch_id,
            outputs.history("daily_features", DAY, "batch", large=True),
        )
        drift_df = detect_drift_by_distance(
            CountedBaseline(baseline_counts),
            daily_df,
            spec.names,
            spec.categorical,
            [DAY],
        )
        metric_exprs = [
            "n_rows",
            "n_rows - n_values AS n_missing",
            "distance",
            "drift_detected",
        ]
        daily_drift_table(outputs).replace_partitions(
            drift_df.selectExpr(DAY, "feature", *metric_exprs)
        )

    features = log.select(utc_date(spec.logged_at).alias(DAY), *spec.names)
    return start(features, write_batch, outputs, "live_daily_drift", every)


def start_weekly_estimates_stream(
    log: DataFrame, estimator: AucEstimator, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains a label-free ROC-AUC estimate per calendar week in ``live_weekly_estimates``."""
    spec = estimator.spec

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials_table = outputs.history("weekly_scores", WEEK, "batch", large=True)
        partial_counts = _store_and_load_partials(
            score_counts(batch_df, spec, [WEEK]), batch_id, partials_table
        )
        estimates = estimator.by_group(
            partial_counts.groupBy(WEEK, "score").agg(F.sum("n").alias("n")), [WEEK]
        )
        weekly_estimate_table(outputs).replace_partitions(
            estimates.select(WEEK, "n_rows", "estimated_auc", "alert")
        )

    scores = log.select(week_start(spec.logged_at).alias(WEEK), spec.score)
    return start(scores, write_batch, outputs, "live_weekly_estimates", every)


def stream_daily_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return daily drift metrics and missing-value counts, recomputing days that receive late data."""
    outputs = Outputs(spark, output_dir)
    baseline = Inputs(spark, data_dir).baseline()
    start_daily_drift_stream(
        PREDICTION_LOG.stream(spark, data_dir), baseline, CREDIT, outputs
    ).awaitTermination()
    return daily_drift_table(outputs).read()


def stream_weekly_estimated_auc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the weekly label-free ROC-AUC estimates. Restarts load the saved estimator."""
    outputs = Outputs(spark, output_dir)
    estimator = saved_estimator(outputs, CREDIT, Inputs(spark, data_dir).baseline)
    start_weekly_estimates_stream(
        PREDICTION_LOG.stream(spark, data_dir), estimator, outputs
    ).awaitTermination()
    return weekly_estimate_table(outputs).read()


def _store_and_load_partials(
    partial_df: DataFrame, batch_id: int, partials_table: PartitionedTable
) -> DataFrame:
    """Write a batch's rows, overwriting any previous attempt, and return all rows for the affected periods."""
    partial_df = materialize(
        partial_df.withColumn("batch", lit(batch_id).cast("bigint"))
    )
    existing_df = partials_table.read_periods_of(partial_df).filter(
        col("batch") != batch_id
    )
    partials_table.replace_partitions(partial_df)
    return existing_df.unionByName(partial_df)
