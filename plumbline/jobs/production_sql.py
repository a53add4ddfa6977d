"""DuckDB SQL equivalent of the production pipeline's daily dashboard cards."""

from plumbline.jobs.periodic_sql import WEEKLY_ESTIMATE_RUN
from plumbline.plans import shared_sql as sql

_DRIFTED = "far AND feature != 'prob'"

SERVE_TO_ALERT_RUN = f"""
WITH {sql.REQUESTS},
prediction_log AS (
    SELECT request_id AS prediction_id, received_at AS logged_at, {sql.FEATURE_LIST}, round(new_prob, 4) AS prob
    FROM {sql.with_model_score("checked", "lr-v1")} WHERE is_valid),
{sql.log_comparison_ctes(sql.DAY, (*sql.FEATURES, "prob"))},
days AS (
    SELECT {sql.utc_day("received_at")} AS log_date, {sql.count_if("is_valid")} AS n_scored,
           {sql.count_if("NOT is_valid")} AS n_rejected
    FROM checked GROUP BY ALL)
SELECT log_date, n_scored, n_rejected,
       coalesce(list(feature ORDER BY feature) FILTER ({_DRIFTED}), []) AS drifted_features,
       {sql.count_if(_DRIFTED)} >= 3 AS dataset_drift, {sql.count_if(_DRIFTED)} || '/6' AS drift_text,
       round(100 * {sql.count_if(_DRIFTED)} / 6)::int || '%' AS share_text,
       max(distance) FILTER (feature = 'prob') AS score_distance, max(estimated_auc_mean) AS week_auc,
       coalesce(bool_or(alert_detected), false) AS week_alert
FROM days LEFT JOIN compared ON g = log_date
LEFT JOIN ({WEEKLY_ESTIMATE_RUN}) ON week_start = date_trunc('week', log_date)
GROUP BY 1, 2, 3"""
