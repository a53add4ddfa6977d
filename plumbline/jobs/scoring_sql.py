"""DuckDB SQL equivalents of the scoring jobs."""

from plumbline.plans import shared_sql as sql

VALIDATE_REQUESTS = (
    f"WITH {sql.REQUESTS} SELECT request_id, errors, is_valid FROM checked"
)

SCORE_REQUESTS_JOB = f"""
WITH {sql.REQUESTS}
SELECT request_id, if(is_valid, 'scored', 'rejected') AS status, round(new_prob, 4) AS prob,
       {sql.risk_level("new_prob")} AS risk_level, if(is_valid, 'lr-v1', NULL) AS model_version
FROM {sql.with_model_score("checked", "lr-v1")}"""

INGEST_SERVICE_LOG = sql.PARSED_LOG_LINES

RESCORE_WITH_SAVED_MODEL = f"""
SELECT DISTINCT prediction_id, new_prob, {sql.risk_level("new_prob")} AS new_level,
       {sql.risk_level("prob")} AS old_level,
       new_level != old_level AS level_changed
FROM {sql.with_model_score("prediction_log", "lr-v3")}"""

LOGGED_SCORE_AUDIT = f"""
WITH audited AS (
    SELECT {sql.DAY} AS log_date, model_version, {sql.finite("prob")} AS logged,
           1 / (1 + exp(-({sql.LOG_ODDS}))) AS expected, abs(logged - expected) AS gap
    FROM (SELECT DISTINCT * FROM prediction_log) LEFT JOIN model_registry USING (model_version))
SELECT log_date, model_version, count(*) AS n_predictions, count(*) - count(logged) AS n_unscored,
       count(gap) AS n_checked, {sql.count_if("gap > 0.0001")} AS n_mismatched,
       max(gap) FILTER (gap > 0.0001) AS max_gap,
       {sql.count_if(f"gap > 0.0001 AND {sql.risk_level('logged')} != {sql.risk_level('expected')}")} AS n_wrong_level
FROM audited GROUP BY ALL"""
