"""Join predictions to late-arriving labels, which may be duplicated or corrected.

An outcome table has the spec's prediction id and label columns, plus ``outcome_id`` and ``arrived_at``. Each prediction
uses its latest outcome with a label of 0 or 1, with ties broken by the highest ``outcome_id``. Both sides of every join
are first deduplicated to one row per prediction, which prevents skew from heavily duplicated ids and leaves both sides
partitioned by the join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct

from plumbline.functions.periods import days_between
from plumbline.functions.values import is_label
from plumbline.operators.ordering import summarize_counts
from plumbline.operators.predictions import deduplicate_predictions, scored
from plumbline.spec import ModelSpec


def filter_valid_outcomes(outcomes_df: DataFrame, spec: ModelSpec) -> DataFrame:
    return outcomes_df.filter(
        is_label(spec.label) & col(spec.prediction_id).isNotNull()
    )


def outcome_sort_key(spec: ModelSpec) -> Column:
    """Build a sortable struct whose maximum is the latest outcome."""
    return struct("arrived_at", "outcome_id", spec.label)


def get_latest_labels(outcomes_df: DataFrame, spec: ModelSpec) -> DataFrame:
    latest_df = (
        filter_valid_outcomes(outcomes_df, spec)
        .groupBy(spec.prediction_id)
        .agg(F.max(outcome_sort_key(spec)).alias("latest"))
    )
    return latest_df.select(
        spec.prediction_id, f"latest.{spec.label}", "latest.arrived_at"
    )


def with_labels(
    log_df: DataFrame,
    outcomes_df: DataFrame,
    spec: ModelSpec,
    as_of: Column | None = None,
) -> DataFrame:
    """Deduplicate predictions and left join the latest label and ``arrived_at``, ignoring outcomes after ``as_of``."""
    available_df = (
        outcomes_df if as_of is None else outcomes_df.filter(col("arrived_at") <= as_of)
    )
    return deduplicate_predictions(log_df, spec).join(
        get_latest_labels(available_df, spec), spec.prediction_id, "left"
    )


def labelled_predictions(
    log_df: DataFrame, outcomes_df: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Return the deduplicated predictions that have both a valid score and a label."""
    return deduplicate_predictions(scored(log_df, spec), spec).join(
        get_latest_labels(outcomes_df, spec), spec.prediction_id
    )


def label_coverage(
    log_df: DataFrame,
    outcomes_df: DataFrame,
    spec: ModelSpec,
    by: Sequence[str],
    due_days: int,
) -> DataFrame:
    """Compute label coverage and the delay in days from prediction to first label, per group."""
    first_arrivals_df = (
        filter_valid_outcomes(outcomes_df, spec)
        .groupBy(spec.prediction_id)
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    delay_counts_df = (
        deduplicate_predictions(log_df, spec)
        .join(first_arrivals_df, spec.prediction_id, "left")
        .withColumn("value", days_between(spec.logged_at, "arrived_at"))
        .groupBy(*by, "value")
        .agg(count("*").alias("predictions"), count("value").alias("n"))
    )
    coverage_exprs = {
        "n_predictions": "sum(predictions)",
        "n_labelled": "sum(n)",
        "labelled_share": "sum(n) / sum(predictions)",
        f"n_within_{due_days}": f"sum(IF(value <= {due_days}, n, 0))",
    }
    agg_exprs = [
        F.expr(f"{expr} AS {name}")
        for name, expr in {**coverage_exprs, "max_delay": "max(value)"}.items()
    ]
    coverage_df = summarize_counts(
        delay_counts_df, {"median_delay": 0.5}, by, agg_exprs
    )
    return coverage_df.select(*by, *coverage_exprs, "median_delay", "max_delay")


def as_label_records(outcomes_df: DataFrame) -> DataFrame:
    """Convert raw outcomes to the record schema that ``merge_label_records`` accepts and returns."""
    return outcomes_df.withColumns(
        {"first_arrived_at": col("arrived_at"), "disputed": lit(False)}
    )


def merge_label_records(
    records_df: DataFrame, spec: ModelSpec, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Merge to one record per prediction with the latest outcome, first arrival time and a conflicting-labels flag.

    The merge is associative and idempotent, so out-of-order or replayed deliveries do not change the result.
    """
    merged_df = records_df.groupBy(spec.prediction_id, *extra_keys).agg(
        F.max(outcome_sort_key(spec)).alias("latest"),
        F.min("first_arrived_at").alias("first_arrived_at"),
        (bool_or("disputed") | (F.min(spec.label) < F.max(spec.label))).alias(
            "disputed"
        ),
    )
    return merged_df.select(
        spec.prediction_id, *extra_keys, "latest.*", "first_arrived_at", "disputed"
    )
