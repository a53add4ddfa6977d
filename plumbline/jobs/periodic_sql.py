"""DuckDB SQL equivalents of the weekly and monthly jobs."""

from plumbline.plans import shared_sql as sql

WEEKLY_ESTIMATE_RUN = f"""
WITH RECURSIVE {sql.CALIBRATED_PROBABILITIES}, {sql.AUC_LIMITS},
cut AS {sql.chunked("calibrated", "logged_at, prediction_id", "week_start")}
SELECT week_start, count(*) AS chunks, round(avg(auc), 4) AS estimated_auc_mean,
       round(min(auc), 4) AS estimated_auc_min,
       round(min(lower_threshold), 4) AS alert_threshold, bool_or({sql.is_outside_limits("auc")}) AS alert_detected
FROM {sql.auc("cut", "week_start, chunk_index", "q")}, auc_limits GROUP BY ALL"""

MONTHLY_PERFORMANCE_AUDIT = f"""
WITH {sql.PREDICTIONS},
months AS (
    SELECT month_start, n AS n_labelled, tp + fn AS n_defaults, (tp + tn) / n AS accuracy,
           tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
           2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, auc AS roc_auc
    FROM (SELECT month_start, {sql.CONFUSION_COUNTS} FROM labelled GROUP BY ALL)
    JOIN {sql.auc("labelled", "month_start")} USING (month_start))
SELECT m.*, m.roc_auc - earlier.roc_auc AS auc_change, m.f1 - earlier.f1 AS f1_change
FROM months m LEFT JOIN months earlier ON earlier.month_start + INTERVAL 1 MONTH = m.month_start"""

MONTH_END_AUDIT_RUN = f"""
WITH outcomes AS (
    SELECT *, date_trunc('month', {sql.utc_day("arrived_at")})::date AS arrival FROM loan_outcomes
    WHERE defaulted IN (0, 1)),
predictions AS (SELECT DISTINCT prediction_id, prob, {sql.MONTH} AS month_start FROM prediction_log WHERE {sql.HAS_VALID_SCORE}),
runs AS (SELECT arrival AS run_month FROM outcomes UNION SELECT month_start FROM predictions),
known AS (
    SELECT run_month, month_start, prediction_id, prob, defaulted
    FROM predictions JOIN outcomes USING (prediction_id) JOIN runs ON run_month >= greatest(arrival, month_start)
    QUALIFY row_number() OVER (PARTITION BY run_month, prediction_id ORDER BY arrived_at DESC, outcome_id DESC) = 1),
audits AS (
    SELECT run_month, month_start, {sql.count_if("earlier IS NULL")} AS n_new,
           {sql.count_if("earlier != defaulted")} AS n_corrected, {sql.CONFUSION_COUNTS}
    FROM (SELECT *, lag(defaulted) OVER (PARTITION BY prediction_id ORDER BY run_month) AS earlier FROM known)
    GROUP BY ALL HAVING n_new + n_corrected > 0)
SELECT run_month, month_start, n_new, n_corrected, n AS n_labelled, auc AS roc_auc,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       auc - lag(auc) OVER (PARTITION BY month_start ORDER BY run_month) AS auc_revision
FROM audits JOIN {sql.auc("known", "run_month, month_start")} USING (run_month, month_start)"""
