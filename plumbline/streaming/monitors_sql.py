"""DuckDB reference queries for the final results of the streaming monitors."""

from plumbline.plans import shared_sql as sql

STREAM_DAILY_DRIFT = f"""
WITH {sql.log_comparison_ctes(sql.DAY)}
SELECT g AS log_date, feature, n_rows, n_rows - n_values AS n_missing, distance, far AS drift_detected FROM compared"""

STREAM_WEEKLY_ESTIMATED_AUC = f"""
WITH RECURSIVE {sql.CALIBRATED_PROBABILITIES}, {sql.AUC_LIMITS}
SELECT week_start, n AS n_rows, auc AS estimated_auc, {sql.is_outside_limits("auc")} AS alert
FROM {sql.auc("calibrated", "week_start", "q")}, auc_limits"""
