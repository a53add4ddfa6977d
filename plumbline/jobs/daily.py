"""Daily monitoring jobs. Days are UTC dates of the prediction timestamp, and redelivered rows are not deduplicated."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lit

from plumbline.credit import CREDIT
from plumbline.functions.periods import utc_date
from plumbline.operators import quality
from plumbline.operators.drift import (
    DEFAULT_THRESHOLDS,
    dataset_drift,
    detect_drift_by_distance,
    with_dataset_verdict,
)
from plumbline.operators.estimation import AucEstimator, score_counts
from plumbline.operators.frames import join_per_feature
from plumbline.operators.monitor_state import fit_summary_limits
from plumbline.operators.predictions import filter_by_days, nullify_invalid_scores
from plumbline.plans.inputs import DAY, Inputs
from plumbline.session import materialize, run_concurrently
from plumbline.sources.outputs import PartitionedTable, Outputs
from plumbline.spec import ModelSpec


def daily_drift(baseline: DataFrame, log: DataFrame, spec: ModelSpec) -> DataFrame:
    """Run ``detect_drift_by_distance`` per day and feature, and add each day's dataset drift flag."""
    dated_log = log.withColumn(DAY, utc_date(spec.logged_at))
    return _compute_drift(baseline, dated_log, spec, spec.names, [DAY])


def check_day(
    baseline: DataFrame, log: DataFrame, spec: ModelSpec, day: date | None
) -> DataFrame:
    """Check one day's features and score for drift, missing values and values outside the baseline range."""
    columns = [*spec.names, spec.score]
    current = filter_by_days(log, spec, [day] if day else [])
    baseline, current = (nullify_invalid_scores(df, spec) for df in (baseline, current))
    violations = quality.range_violations(
        current, {"baseline": quality.infer_feature_bounds(baseline, columns)}
    )
    out_of_range_counts = violations.selectExpr(
        "feature", "n_below + n_above AS n_outside"
    )
    return (
        join_per_feature(
            _compute_drift(baseline, current, spec, columns, []), out_of_range_counts
        )
        .withColumn("run_day", lit(day).cast("date"))
        .selectExpr(
            "run_day",
            "feature AS column_name",
            "n_rows",
            "n_rows - n_values AS n_missing",
            "n_outside",
            "distance",
            "drift_detected",
            "dataset_drift",
        )
    )


def daily_alerts(baseline: DataFrame, log: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return each day's alerts with the ``monitor``, ``item`` and triggering metric value (``figure``)."""
    dated_log = log.withColumn(DAY, utc_date(spec.logged_at))
    baseline, dated_log = (
        nullify_invalid_scores(df, spec) for df in (baseline, dated_log)
    )
    drift, thresholds, estimator = run_concurrently(
        baseline.sparkSession,
        lambda: _compute_drift(
            baseline, dated_log, spec, [*spec.names, spec.score], [DAY]
        ),
        lambda: fit_summary_limits(baseline, spec, ["missing_rate"]),
        lambda: AucEstimator.fit(baseline, spec),
    )
    # The dataset drift flag is repeated on all of a day's rows, so use only the score row to avoid duplicate alerts.
    unpivot_expr = f"""stack(3,
        'drift', feature, distance, drift_detected,
        'dataset_drift', 'all', drifted_share, dataset_drift AND feature = '{spec.score}',
        'missing_rate', feature, missing_rate, missing_rate > upper_threshold
    ) AS (monitor, item, figure, alert)"""
    column_checks = (
        join_per_feature(drift, thresholds)
        .withColumn("missing_rate", expr("(n_rows - n_values) / n_rows"))
        .selectExpr(DAY, unpivot_expr)
    )
    estimates = estimator.by_group(score_counts(dated_log, spec, [DAY]), [DAY])
    performance_checks = estimates.select(
        DAY, lit("estimated_auc"), lit(spec.score), "estimated_auc", "alert"
    )
    return column_checks.union(performance_checks).filter("alert").drop("alert")


def restate_days(
    history: PartitionedTable,
    baseline: DataFrame,
    log: DataFrame,
    spec: ModelSpec,
    days: list[date],
) -> DataFrame:
    """Recompute the given days from all their rows, overwrite only those history partitions and return the new rows."""
    restated = materialize(
        _to_history_rows(daily_drift(baseline, filter_by_days(log, spec, days), spec))
    )
    history.replace_partitions(restated)
    return restated


def daily_monitor_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Check one day of predictions, by default the last complete day of the log.

    Overwrites that day's ``daily_checks`` partition and writes its JSON summary to ``daily_summaries/<day>``. If the
    dataset drifted, writes an alert record to ``daily_alerts/<day>``. A rerun that finds no drift clears the record.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    day = (
        day
        or inputs.log()
        .select(date_sub(utc_date(F.max(CREDIT.logged_at)), 1))
        .first()[0]
    )
    checks = materialize(check_day(inputs.baseline(), inputs.log(), CREDIT, day))
    if day:
        outputs.history("daily_checks", "run_day").replace_partitions(checks)
        feature_checks = checks.withColumnRenamed("column_name", "feature").filter(
            col("feature") != CREDIT.score
        )
        summary = outputs.snapshot(f"daily_summaries/{day}", "json").replace(
            dataset_drift(feature_checks, ["run_day"])
        )
        outputs.snapshot(f"daily_alerts/{day}", "json").replace(
            summary.read().filter("dataset_drift_detected")
        )
    return checks


def daily_drift_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the ``daily_drift`` history for the whole log. All days are compared with the baseline in one pass."""
    inputs = Inputs(spark, data_dir)
    drift = _to_history_rows(daily_drift(inputs.baseline(), inputs.log(), CREDIT))
    return (
        Outputs(spark, output_dir)
        .history("daily_drift", DAY)
        .replace_partitions(drift)
        .last_written()
        .drop("n_rows")
    )


def daily_quality_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the ``daily_quality`` history: missing and invalid values, empty or constant features, and duplicates."""
    metrics = quality.summarize_feed_health(
        Inputs(spark, data_dir).log(DAY), CREDIT, [DAY], CREDIT.prediction_id
    )
    return (
        Outputs(spark, output_dir)
        .history("daily_quality", DAY)
        .replace_partitions(metrics)
        .last_written()
    )


def late_row_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate days with late-arriving rows (not shipped by midnight) and report how their drift results changed.

    The ``restated_daily_drift`` history is first written from the on-time rows available to the midnight runs. Then
    only the partitions with late rows are overwritten. A rerun never reverts a restated day to its initial state.
    """
    inputs = Inputs(spark, data_dir)
    baseline, log = inputs.baseline(), inputs.log(DAY)
    is_late = utc_date("shipped_at") > col(DAY)
    late_days = [
        row[DAY] for row in log.filter(is_late).select(DAY).distinct().collect()
    ]
    history = Outputs(spark, output_dir).history("restated_daily_drift", DAY)

    initial_drift = materialize(
        _to_history_rows(daily_drift(baseline, log.filter(~is_late), CREDIT))
    )
    stored_late_days = history.read_periods_of(initial_drift).filter(
        col(DAY).isin(late_days)
    )
    history.replace_partitions(initial_drift.join(stored_late_days, DAY, "left_anti"))
    restated_drift = restate_days(history, baseline, inputs.log(), CREDIT, late_days)

    initial_metrics = initial_drift.selectExpr(
        DAY, "feature", "n_rows AS n_on_time", "distance AS first_distance"
    )
    return (
        restated_drift.join(initial_metrics, [DAY, "feature"], "left")
        .fillna(0, ["n_on_time"])
        .selectExpr(
            DAY,
            "feature",
            "n_on_time",
            "n_rows - n_on_time AS n_late",
            "first_distance",
            "distance AS final_distance",
        )
        .withColumn(
            "verdict_changed",
            DEFAULT_THRESHOLDS.is_far(col("first_distance"))
            != DEFAULT_THRESHOLDS.is_far(col("final_distance")),
        )
    )


def alert_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all daily drift, quality and performance alerts, and append new ones to ``alert_outbox``."""
    inputs = Inputs(spark, data_dir)
    alerts = materialize(daily_alerts(inputs.baseline(), inputs.log(), CREDIT))
    Outputs(spark, output_dir).journal(
        "alert_outbox", [DAY, "monitor", "item"]
    ).append_new(alerts)
    return alerts


def _compute_drift(
    baseline: DataFrame,
    current: DataFrame,
    spec: ModelSpec,
    columns: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    return with_dataset_verdict(
        detect_drift_by_distance(baseline, current, columns, spec.categorical, by),
        spec.names,
        by,
    )


def _to_history_rows(drift: DataFrame) -> DataFrame:
    return drift.select(
        DAY,
        "feature",
        "n_rows",
        "n_values",
        "distance",
        "drift_detected",
        "dataset_drift",
    )
