"""Point-in-time month-end audits and their revisions from late-arriving and corrected labels."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lag, lead, lit

from plumbline.functions.periods import start_of_month, start_of_day, month_start
from plumbline.operators.classification import compute_performance_metrics
from plumbline.operators.frames import broadcast_if_small
from plumbline.operators.labels import filter_valid_outcomes, outcome_sort_key
from plumbline.operators.predictions import deduplicate_predictions, scored
from plumbline.session import materialize
from plumbline.spec import ModelSpec

RUN_MONTH = "run_month"

_MONTH = "month_start"


def compute_point_in_time_audits(
    log: DataFrame, outcomes: DataFrame, spec: ModelSpec, run_month: date | None = None
) -> DataFrame:
    """Return one row per ``run_month`` and prediction month for which that run has new or corrected labels.

    Each row has ``n_new`` and ``n_corrected``; ``n_labelled``, ``roc_auc`` and ``f1`` over all the month's labels as of
    the run; and the ``auc_revision`` since the month's previous audit. The log and labels are joined once regardless of
    the number of runs, because a run's score counts are the cumulative sum of the changes up to that run.
    """
    if run_month:
        cutoff = start_of_day(start_of_month(run_month, 1))
        log = log.filter(col(spec.logged_at) < cutoff)
        outcomes = outcomes.filter(col("arrived_at") < cutoff)
    changes = materialize(_count_label_changes(log, outcomes, spec))
    keys = [RUN_MONTH, _MONTH]
    run_window = Window.partitionBy(_MONTH).orderBy(RUN_MONTH)
    audits = changes.groupBy(*keys).agg(
        F.sum("n_new").alias("n_new"), F.sum("n_corrected").alias("n_corrected")
    )
    if run_month:
        is_current_or_previous = lit(run_month).isin(
            col(RUN_MONTH), lead(RUN_MONTH).over(run_window)
        )
        audits = (
            audits.withColumn("needed", is_current_or_previous)
            .filter("needed")
            .drop("needed")
        )
    audits = broadcast_if_small(audits)

    score_counts = (
        changes.withColumnRenamed(RUN_MONTH, "changed_in")
        .join(audits.select(*keys), _MONTH)
        .filter(col("changed_in") <= col(RUN_MONTH))
        .groupBy(*keys, "score")
        .agg(F.sum("n_new").alias("n"), F.sum("positive").alias("positive"))
        .withColumn("negative", expr("n - positive"))
    )
    metrics = compute_performance_metrics(materialize(score_counts), spec, keys).join(
        audits, keys
    )
    revisions = metrics.selectExpr(
        *audits.columns, "n AS n_labelled", "roc_auc", "f1"
    ).withColumn("auc_revision", col("roc_auc") - lag("roc_auc").over(run_window))
    return revisions.filter(col(RUN_MONTH) == run_month) if run_month else revisions


def _count_label_changes(
    log: DataFrame, outcomes: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Count new labels, corrections and the net change in ``positive`` labels per run, prediction month and score."""
    key = spec.prediction_id
    predictions = scored(log, spec).select(
        key, month_start(spec.logged_at).alias(_MONTH), spec.score
    )
    monthly = filter_valid_outcomes(outcomes, spec).groupBy(
        key, month_start("arrived_at").alias("arrival_month")
    )
    label = col("label")
    previous_label = lag("label").over(Window.partitionBy(key).orderBy(RUN_MONTH))
    return (
        monthly.agg(F.max(outcome_sort_key(spec)).alias("latest"))
        .join(deduplicate_predictions(predictions, spec), key)
        .groupBy(
            key,
            _MONTH,
            col(spec.score).alias("score"),
            greatest("arrival_month", _MONTH).alias(RUN_MONTH),
        )
        .agg(F.max("latest")[spec.label].alias("label"))
        .withColumn("previous", previous_label)
        .filter(~label.eqNullSafe(col("previous")))
        .groupBy(RUN_MONTH, _MONTH, "score")
        .agg(
            expr("count_if(previous IS NULL) AS n_new"),
            expr("count(previous) AS n_corrected"),
            expr("sum(label - coalesce(previous, 0)) AS positive"),
        )
    )
