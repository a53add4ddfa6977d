"""DuckDB SQL equivalents of the monitor limit and score calibration jobs."""

from plumbline.plans import shared_sql as sql

FIT_MONITOR_LIMITS = f"""
WITH {sql.BASELINE_METRICS}, {sql.AUC_LIMITS}, {sql.log_comparison_ctes("chunk_index", log="chunked_baseline")},
figures AS (
    FROM baseline_figures UNION ALL SELECT feature, 'ks', ks FROM compared
    UNION ALL SELECT *, NULL
    FROM {sql.names(sql.FEATURES)}, {sql.names(["missing_rate", "mean", "std", "ks"], "metric")}),
feature_limits AS (
    SELECT feature AS column_name, metric, count(figure) AS n_chunks, avg(figure) AS center,
           {sql.limits("figure", "if(metric = 'mean', NULL, 0)", "if(metric IN ('mean', 'std'), NULL, 1)")}
    FROM figures GROUP BY feature, metric)
SELECT * REPLACE (if(metric = 'ks', NULL, lower_threshold) AS lower_threshold) FROM feature_limits
UNION ALL SELECT 'prob', 'roc_auc', * FROM auc_limits"""

CALIBRATE_SCORES = f"""
WITH RECURSIVE {sql.CALIBRATED_PROBABILITIES} SELECT DISTINCT prediction_id, prob, q AS calibrated_prob FROM calibrated"""

MONITOR_WITH_SAVED_LIMITS = f"""
WITH saved AS ({FIT_MONITOR_LIMITS}), {sql.CHUNKED_LOG}, {sql.log_comparison_ctes("chunk_index", log="chunked_log")},
stats AS (SELECT g, feature, {sql.SUMMARY_STATS} FROM current_cells GROUP BY 1, 2),
figures AS (
    FROM (SELECT stats.*, ks FROM stats JOIN compared USING (g, feature))
    UNPIVOT INCLUDE NULLS (figure FOR metric IN (missing_rate, mean, std, ks)))
SELECT g AS chunk_index, feature, figures.metric, figure, lower_threshold, upper_threshold,
       {sql.is_outside_limits("figure", 1e-9)} AS alert
FROM figures JOIN saved ON column_name = feature AND saved.metric = figures.metric"""
