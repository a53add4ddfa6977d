"""Build dashboard tables from the output of ``parse_summaries``.

Each report has a ``kind`` ('drift' or 'estimate'). Reports are ordered by ``written_at``, then ``report_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline_outer,
    lit,
    max_by,
    struct,
    when,
)

from plumbline.operators.ordering import SLICE, assign_range_slices
from plumbline.session import materialize


def build_status_cards(reports_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest drift results and the latest estimate, if any, for each group with a readable drift report.

    Missing fields in the latest report are never filled from older reports.
    """

    def get_latest_report(kind: str, *fields: str) -> Column:
        sort_key = when(
            col("readable") & (col("kind") == kind), struct("written_at", "report_id")
        )
        return max_by(struct("report_id", *fields), sort_key).alias(kind)

    latest_df = reports_df.groupBy(*by).agg(
        get_latest_report(
            "drift", "dataset_drift_detected", "number_of_drifted_columns", "verdicts"
        ),
        get_latest_report("estimate", "estimated_auc_mean", "alert_detected"),
    )
    return latest_df.filter("drift IS NOT NULL").selectExpr(
        *by,
        "drift.report_id AS drift_report_id",
        "drift.dataset_drift_detected AS drift_detected",
        "drift.number_of_drifted_columns AS drifted_features",
        "bigint(size(drift.verdicts)) AS total_features",
        "sort_array(filter(drift.verdicts, verdict -> verdict.drifted).feature) AS drifted_names",
        "estimate.report_id AS estimate_report_id",
        "estimate.estimated_auc_mean AS estimated_auc",
        "estimate.alert_detected",
    )


def feature_status_history(reports_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the drift count, current status and start of the ongoing drift run per group and feature.

    Results are aggregated within ordered range slices and then across slices, so no task processes a full history.
    """
    group_cols = [*by, "feature"]
    drift_results_df = materialize(
        reports_df.filter("kind = 'drift'")
        .select(*by, "written_at", "report_id", inline_outer("verdicts"))
        .filter("drifted IS NOT NULL")
    )
    segments_df = assign_range_slices(
        drift_results_df, [*group_cols, "written_at", "report_id"]
    ).selectExpr(
        "*",
        "1L AS n_reports",
        "bigint(drifted) AS n_drifted",
        "IF(drifted, written_at, NULL) AS drifted_since",
    )
    slice_stats_df = _merge_verdict_segments(
        segments_df, [*group_cols, SLICE], struct("written_at", "report_id")
    )
    return _merge_verdict_segments(slice_stats_df, group_cols, col(SLICE)).selectExpr(
        *group_cols,
        "n_reports",
        "n_drifted",
        "IF(drifted_since IS NULL, 'STABLE', 'DRIFTED') AS status",
        "drifted_since",
    )


def _merge_verdict_segments(
    segments_df: DataFrame, by: Sequence[str], sort_key: Column
) -> DataFrame:
    """Merge consecutive result segments. The ongoing drift run starts in or after the last one with a stable result."""
    last_stable_key = F.max(when(expr("n_drifted < n_reports"), sort_key)).over(
        Window.partitionBy(*by)
    )
    return (
        segments_df.withColumn(
            "in_final_run", coalesce(sort_key >= last_stable_key, lit(True))
        )
        .groupBy(*by)
        .agg(
            expr("sum(n_reports) AS n_reports"),
            expr("sum(n_drifted) AS n_drifted"),
            expr("min(drifted_since) FILTER (WHERE in_final_run) AS drifted_since"),
        )
    )
