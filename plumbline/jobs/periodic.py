"""Weekly and monthly jobs that maintain history tables partitioned by period."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from plumbline.credit import CREDIT
from plumbline.functions.periods import start_of_month
from plumbline.jobs.fitting import saved_estimator, saved_multivariate_monitor
from plumbline.operators import approximate, classification, ranking
from plumbline.operators.chunks import CHUNK
from plumbline.operators.estimation import AucEstimator
from plumbline.operators.labels import labelled_predictions
from plumbline.operators.limits import TOLERANCE, is_outside_limits
from plumbline.operators.predictions import (
    filter_by_date_range,
    filter_by_week,
    filter_by_days,
)
from plumbline.operators.revisions import RUN_MONTH, compute_point_in_time_audits
from plumbline.plans.inputs import DAY, MONTH, WEEK, Inputs
from plumbline.session import materialize, run_concurrently
from plumbline.sources.outputs import Outputs

logger = logging.getLogger(__name__)

MONTHLY_LEVELS = {"p05": 0.05, "p50": 0.50, "p95": 0.95}


def weekly_estimate_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week: date | None = None,
) -> DataFrame:
    """Estimate ROC-AUC without labels for every week in the log, or only for the week containing the date ``week``.

    Each week is chunked separately. Overwrites those weeks' partitions in ``weekly_estimates``, and appends a record
    to ``weekly_alerts`` the first time a week triggers an alert.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    estimator = AucEstimator.fit(inputs.baseline(), CREDIT)
    log = filter_by_week(inputs.log(WEEK), CREDIT, week)
    weekly_estimates = materialize(
        estimator.summarize(estimator.by_chunk(log, [WEEK]), [WEEK])
    )
    outputs.history("weekly_estimates", WEEK).replace_partitions(weekly_estimates)
    outputs.journal("weekly_alerts", [WEEK]).append_new(
        weekly_estimates.filter("alert_detected")
    )
    return weekly_estimates


def saved_state_weekly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week: date | None = None,
) -> DataFrame:
    """Compute the estimated ROC-AUC and reconstruction error of each week's chunks using saved monitor state.

    The baseline is read and the monitors are fitted only if ``output_dir`` has no saved state yet. If ``week`` is set,
    only predictions from the week containing that date are read. Overwrites the processed weeks' partitions in
    ``weekly_chunk_checks`` and returns the written rows, read back from the table.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    log = filter_by_week(inputs.log(WEEK), CREDIT, week)

    def run_monitor(metric: str, load_monitor: Callable) -> DataFrame:
        chunks = load_monitor(outputs, CREDIT, inputs.baseline).by_chunk(log, [WEEK])
        chunk_cols = (CHUNK, "n_rows", "start_ts")
        limit_cols = ("lower_threshold", "upper_threshold")
        return chunks.selectExpr(
            WEEK,
            f"'{metric}' AS monitor",
            *chunk_cols,
            f"{metric} AS figure",
            *limit_cols,
        )

    estimates, reconstruction_errors = run_concurrently(
        spark,
        partial(run_monitor, "estimated_auc", saved_estimator),
        partial(run_monitor, "reconstruction_error", saved_multivariate_monitor),
    )
    checks = estimates.union(reconstruction_errors).withColumn(
        "alert", is_outside_limits("figure", tolerance=TOLERANCE)
    )
    return (
        outputs.history("weekly_chunk_checks", WEEK, large=True)
        .replace_partitions(checks)
        .last_written()
    )


def monthly_performance_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Compute realized performance per month, and its month-over-month change, from the labels received so far.

    Overwrites the audited months' partitions in ``monthly_audit``, ``monthly_confusion``, ``monthly_roc_curve``,
    ``monthly_pr_curve`` and ``monthly_class_separation``. The log and labels are joined once, and all five tables are
    derived from the per-score counts. If ``month`` is set, only the month containing that date is audited, and only
    predictions from that month and the previous one are read.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    group_cols = [MONTH]
    log, month_filter = inputs.log(MONTH), lit(True)
    if month:
        log = filter_by_date_range(
            log, CREDIT, start_of_month(month, -1), start_of_month(month, 1)
        )
        month_filter = col(MONTH) == start_of_month(month)
    labelled = labelled_predictions(log, inputs.outcomes(), CREDIT)
    score_counts = materialize(
        ranking.aggregate_by_score(labelled, CREDIT.score, CREDIT.label, group_cols)
    )
    monthly_metrics = materialize(
        classification.compute_performance_metrics(score_counts, CREDIT, group_cols)
    )
    threshold_counts = ranking.threshold_counts(
        score_counts.filter(month_filter), group_cols
    )
    change_cols = {"roc_auc": "auc_change", "f1": "f1_change"}
    audit = classification.with_monthly_change(
        monthly_metrics, MONTH, change_cols
    ).selectExpr(
        MONTH,
        "n AS n_labelled",
        "positive AS n_defaults",
        *("accuracy", "precision", "recall", "f1", "roc_auc"),
        *change_cols.values(),
    )
    reports = {
        "monthly_confusion": classification.confusion_matrix(
            monthly_metrics, group_cols
        ),
        "monthly_roc_curve": ranking.roc_points(threshold_counts, group_cols),
        "monthly_pr_curve": ranking.precision_recall_points(
            threshold_counts, group_cols
        ),
        "monthly_class_separation": classification.class_separation(
            score_counts, group_cols
        ),
        "monthly_audit": audit,
    }
    tables = {
        name: outputs.history(name, MONTH, large=name.endswith("_curve"))
        for name in reports
    }
    run_concurrently(
        spark,
        *[
            partial(tables[name].replace_partitions, reports[name].filter(month_filter))
            for name in reports
        ],
    )
    return audit.filter(month_filter)


def month_end_audit_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_month: date | None = None,
) -> DataFrame:
    """Audit the prediction months whose labels changed, as of each month end, and report the ROC-AUC revision.

    If ``run_month`` is set, only the run for the month containing that date is computed. Overwrites those runs'
    partitions in ``month_end_audits`` and returns the audit history.
    """
    inputs = Inputs(spark, data_dir)
    audits = compute_point_in_time_audits(
        inputs.log(), inputs.outcomes(), CREDIT, run_month and start_of_month(run_month)
    )
    history = (
        Outputs(spark, output_dir)
        .history("month_end_audits", RUN_MONTH)
        .replace_partitions(audits)
    )
    return history.read() if run_month else history.last_written()


def approx_monthly_quantiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert daily quantile summaries of numeric features into ``daily_quantiles`` and derive monthly quantiles.

    Monthly quantiles use only the stored summaries, so they still include days that have expired from the log. If
    ``days`` is set, only those days are read, and they are always refreshed. Otherwise all days are refreshed, except
    those with fewer rows in the log than were previously summarized: these keep their summary, and a warning is logged.
    """
    log = Inputs(spark, data_dir).log(DAY)
    if days is not None:
        log = filter_by_days(log, CREDIT, days)
    summaries = approximate.compute_quantile_summaries(log, CREDIT.numeric, [DAY])
    summaries = materialize(summaries.withColumn(MONTH, trunc(DAY, "month")))
    table = Outputs(spark, output_dir).history("daily_quantiles", MONTH)
    key_cols = [DAY, "feature"]
    if days is None and table.exists():
        stored_counts = table.read_periods_of(summaries).selectExpr(
            *key_cols, "n_rows AS n_earlier"
        )
        partial_days_df = (
            summaries.join(stored_counts, key_cols)
            .filter("n_rows < n_earlier")
            .select(DAY)
            .distinct()
        )
        if partial_days := sorted(row[DAY] for row in partial_days_df.collect()):
            logger.warning(
                "Keeping the stored summaries of days that have partly left the log: %s",
                partial_days,
            )
            summaries = summaries.filter(~col(DAY).isin(partial_days))
    quantiles = approximate.merge_quantile_summaries(
        table.upsert(summaries, key_cols).read(), MONTHLY_LEVELS, [MONTH]
    )
    return quantiles.withColumnRenamed("n_summaries", "n_days")
