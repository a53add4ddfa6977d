"""DuckDB reference queries for the final results of the ingestion streams."""

from plumbline.plans import shared_sql as sql

SCORE_REQUESTS_STREAM = f"""
WITH {sql.REQUESTS}
SELECT request_id, received_at, {sql.utc_day("received_at")} AS log_date, age::int AS age, limit_bal,
       pay_delay::int AS pay_delay, bill_amt, pay_amt, education::int AS education, round(new_prob, 4) AS prob,
       {sql.risk_level("new_prob")} AS risk_level, 'lr-v1' AS model_version
FROM {sql.with_model_score("checked", "lr-v1")} WHERE is_valid"""

STREAM_LOG_TO_TABLE = f"""
SELECT {sql.DAY} AS log_date, count(*) AS n_predictions, {sql.count_if(sql.HAS_VALID_SCORE)} AS n_scored,
       {sql.count_if(f"{sql.utc_day('shipped_at')} > {sql.DAY}")} AS n_late,
       avg(prob) FILTER ({sql.HAS_VALID_SCORE}) AS mean_prob,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY 1"""
