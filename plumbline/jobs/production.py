"""End-to-end production pipeline: score raw requests, monitor the stored log, and produce dashboard cards and alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc

from plumbline.credit import CREDIT, LIVE_MODEL
from plumbline.functions.periods import start_of_week
from plumbline.jobs.checks import drift_card_text_columns
from plumbline.jobs.scoring import rejected_requests, request_log, serve_requests
from plumbline.operators.drift import dataset_drift, detect_drift_by_distance
from plumbline.operators.estimation import AucEstimator
from plumbline.operators.predictions import nullify_invalid_scores
from plumbline.plans.inputs import DAY, WEEK, Inputs
from plumbline.session import materialize, run_concurrently
from plumbline.sources.outputs import Outputs
from plumbline.sources.tables import SCORING_REQUESTS
from plumbline.spec import ModelSpec


def serve_to_alert_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_version: str = LIVE_MODEL,
) -> DataFrame:
    """Score the requests, run daily and weekly monitoring on the stored log, and return one dashboard card per day.

    Only the range of weeks spanned by the requests is monitored. Overwrites the matching partitions of the JSON tables
    ``daily_drift_summaries`` and ``weekly_estimate_summaries``, and appends new alerts to ``production_alerts``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    responses = serve_requests(
        SCORING_REQUESTS.read(spark, data_dir),
        inputs.model(model_version),
        CREDIT,
        outputs,
    )
    min_day, max_day = responses.agg(F.min(DAY), F.max(DAY)).first()
    date_filter = (
        col(DAY).between(
            start_of_week(min_day), start_of_week(max_day) + timedelta(days=6)
        )
        if min_day
        else lit(False)
    )

    column_mapping = {
        "request_id": CREDIT.prediction_id,
        "received_at": CREDIT.logged_at,
    }
    log = (
        request_log(outputs, CREDIT)
        .read()
        .filter(date_filter)
        .withColumnsRenamed(column_mapping)
    )
    rejected = rejected_requests(outputs).read().filter(date_filter)
    daily_df, weekly_df = run_concurrently(
        spark,
        lambda: _publish_daily_summaries(
            inputs.baseline(), log, rejected, CREDIT, outputs
        ),
        lambda: _publish_weekly_summaries(
            AucEstimator.fit(inputs.baseline(), CREDIT), log, outputs
        ),
    )
    _send_alerts(daily_df, weekly_df, outputs)

    cards = (
        daily_df.withColumn(WEEK, trunc(DAY, "week"))
        .join(weekly_df, WEEK, "left")
        .withColumns(drift_card_text_columns())
    )
    return cards.selectExpr(
        DAY,
        "n_scored",
        "n_rejected",
        "sort_array(map_keys(map_filter(drift_by_column, (name, drifted) -> drifted))) AS drifted_features",
        "dataset_drift_detected AS dataset_drift",
        "drift_text",
        "share_text",
        "score_distance",
        "estimated_auc_mean AS week_auc",
        "coalesce(alert_detected, false) AS week_alert",
    )


def _publish_daily_summaries(
    baseline: DataFrame,
    log: DataFrame,
    rejected: DataFrame,
    spec: ModelSpec,
    outputs: Outputs,
) -> DataFrame:
    statuses = log.selectExpr(DAY, "true AS scored").union(
        rejected.selectExpr(DAY, "false")
    )
    counts = statuses.groupBy(DAY).agg(
        expr("count_if(scored) AS n_scored"), expr("count_if(NOT scored) AS n_rejected")
    )
    counts = materialize(counts)
    # Add a null placeholder row per day so days with only rejected requests get a summary. Distances are unaffected.
    padded_log = log.unionByName(counts.select(DAY), allowMissingColumns=True)
    columns = [*spec.names, spec.score]
    is_score = col("feature") == spec.score
    baseline = nullify_invalid_scores(baseline, spec)
    drift_results = materialize(
        detect_drift_by_distance(baseline, padded_log, columns, spec.categorical, [DAY])
    )
    score_drift = drift_results.filter(is_score).selectExpr(
        DAY, "distance AS score_distance"
    )
    summaries = (
        dataset_drift(drift_results.filter(~is_score), [DAY])
        .join(score_drift, DAY)
        .join(counts, DAY)
    )
    return (
        outputs.history("daily_drift_summaries", DAY, format="json")
        .replace_partitions(summaries)
        .last_written()
    )


def _publish_weekly_summaries(
    estimator: AucEstimator, log: DataFrame, outputs: Outputs
) -> DataFrame:
    summaries = estimator.summarize(
        estimator.by_chunk(log.withColumn(WEEK, trunc(DAY, "week")), [WEEK]), [WEEK]
    )
    return (
        outputs.history("weekly_estimate_summaries", WEEK, format="json")
        .replace_partitions(summaries)
        .last_written()
    )


def _send_alerts(daily_df: DataFrame, weekly_df: DataFrame, outputs: Outputs) -> None:
    drift_alerts = daily_df.filter("dataset_drift_detected").selectExpr(
        DAY, "'dataset_drift'", "share_of_drifted_columns"
    )
    auc_alerts = weekly_df.filter("alert_detected").selectExpr(
        WEEK, "'estimated_auc'", "estimated_auc_mean"
    )
    alerts = drift_alerts.union(auc_alerts).toDF("period_start", "monitor", "figure")
    outputs.journal("production_alerts", ["period_start", "monitor"]).append_new(alerts)
