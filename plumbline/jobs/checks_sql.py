"""DuckDB reference queries for the drift and performance estimate summaries."""

from plumbline.plans import shared_sql as sql
from plumbline.plans.chunks_sql import CHUNK_ESTIMATED_AUC

DRIFT_CHECK_JOB = f"""
WITH {sql.log_comparison_ctes()}, {sql.drift_method_cte("baseline_scores")}
SELECT {sql.count_if("drift_detected")} >= 3 AS dataset_drift_detected,
       {sql.count_if("drift_detected")} AS number_of_drifted_columns,
       round(number_of_drifted_columns / 6, 3) AS share_of_drifted_columns,
       map_from_entries(list((feature, drift_detected) ORDER BY feature)) AS drift_by_column
FROM chosen"""

PERFORMANCE_ESTIMATE_JOB = f"""
SELECT count(*) AS chunks, round(avg(estimated_auc), 4) AS estimated_auc_mean,
       round(min(estimated_auc), 4) AS estimated_auc_min,
       (WITH {sql.AUC_LIMITS} SELECT round(lower_threshold, 4) FROM auc_limits) AS alert_threshold,
       coalesce(bool_or(alert), false) AS alert_detected
FROM ({CHUNK_ESTIMATED_AUC})"""

MONITOR_STATUS = f"""
SELECT feature, if(drift_by_column[feature], 'DRIFTED', 'STABLE') AS status, dataset_drift_detected,
       number_of_drifted_columns AS drifted_features, 6::bigint AS total_features,
       drifted_features || '/6' AS drift_text, round(100 * drifted_features / 6)::int || '%' AS share_text,
       estimated_auc_mean AS estimated_auc, alert_detected
FROM {sql.names(sql.FEATURES)}, ({DRIFT_CHECK_JOB}), ({PERFORMANCE_ESTIMATE_JOB})"""
