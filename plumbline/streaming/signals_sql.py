"""DuckDB reference queries for the final results of the hourly streams."""

from plumbline.plans import shared_sql as sql

_HOUR = "floor(epoch(logged_at) / 3600)"


def _alert(metric: str) -> str:
    return f"bool_or(coalesce(metric = '{metric}', false) AND {sql.is_outside_limits(metric, 1e-9)})"


STREAM_HOURLY_SUMMARY_STATS = f"""
WITH {sql.BASELINE_METRICS},
fitted AS (SELECT feature, metric, {sql.limits("figure")} FROM baseline_figures GROUP BY ALL),
hours AS (
    SELECT to_timestamp(hour * 3600) AS hour_start, feature, {sql.SUMMARY_STATS}
    FROM {sql.cells("prediction_log", keep=f"{_HOUR} AS hour")} GROUP BY hour, feature)
SELECT hour_start, feature, n_rows, mean, std, missing_rate, {_alert("mean")} AS mean_alert,
       {_alert("std")} AS std_alert, {_alert("missing_rate")} AS missing_alert
FROM hours LEFT JOIN fitted USING (feature) GROUP BY ALL"""

STREAM_ROLLING_RISK_MIX = f"""
SELECT to_timestamp(({_HOUR} + ahead) * 3600) AS window_end, {sql.count_if("prob < 0.4")} AS n_low,
       {sql.count_if("prob >= 0.4 AND prob < 0.7")} AS n_medium, {sql.count_if("prob >= 0.7")} AS n_high,
       n_high / count(*) AS high_share,
       high_share - (SELECT avg((prob >= 0.7)::int) FROM baseline_scores WHERE {sql.HAS_VALID_SCORE}) AS high_share_change
FROM prediction_log, range(1, 25) hours(ahead) WHERE {sql.HAS_VALID_SCORE} GROUP BY 1"""
