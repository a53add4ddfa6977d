"""DuckDB reference queries for the daily jobs."""

from plumbline.plans import shared_sql as sql

_FEATURES_AND_SCORE = (*sql.FEATURES, "prob")
_RUN_DAY = f"(SELECT max({sql.DAY}) - 1 FROM prediction_log)"

DAILY_MONITOR_RUN = f"""
WITH {sql.log_comparison_ctes("0", _FEATURES_AND_SCORE, f"prediction_log WHERE {sql.DAY} = {_RUN_DAY}")}
SELECT {_RUN_DAY} AS run_day, feature AS column_name, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_rows - n_values, 0) AS n_missing, coalesce(n_outside, 0) AS n_outside, distance,
       coalesce(far, false) AS drift_detected, {sql.count_if("far AND feature != 'prob'")} OVER () >= 3 AS dataset_drift
FROM {sql.names(_FEATURES_AND_SCORE)} LEFT JOIN compared USING (feature)"""

DAILY_DRIFT_BACKFILL = f"""
WITH {sql.log_comparison_ctes(sql.DAY)}
SELECT g AS log_date, feature, n_values, distance, far AS drift_detected,
       sum(far::int) OVER (PARTITION BY g) >= 3 AS dataset_drift
FROM compared"""

DAILY_QUALITY_BACKFILL = f"""
WITH by_feature AS (
    SELECT log_date, feature, count(*) - count(v) AS missing, count(DISTINCT v) AS levels,
           {sql.count_if(f"{sql.TOO_LOW} OR {sql.TOO_HIGH}")} AS invalid
    FROM {sql.cells("prediction_log", keep=f"{sql.DAY} AS log_date")} GROUP BY ALL),
by_row AS (
    SELECT {sql.DAY} AS log_date, count(*) AS n_rows, count(DISTINCT prediction_id) AS ids,
           count(DISTINCT [{", ".join(map(sql.finite, sql.FEATURES))}]) AS contents
    FROM prediction_log GROUP BY ALL)
SELECT log_date, n_rows, sum(missing)::bigint AS missing_cells, sum(invalid)::bigint AS invalid_cells,
       coalesce(list(feature ORDER BY feature) FILTER (levels = 0), []) AS empty_features,
       coalesce(list(feature ORDER BY feature) FILTER (levels = 1), []) AS constant_features,
       n_rows - contents AS duplicate_rows, n_rows - ids AS redelivered_rows
FROM by_row JOIN by_feature USING (log_date) GROUP BY ALL"""

LATE_ROW_RESTATEMENT = f"""
WITH passes AS (
    FROM prediction_log, (VALUES (false), (true)) p(final) WHERE final OR {sql.utc_day("shipped_at")} <= {sql.DAY}),
{sql.log_comparison_ctes(f"{{'day': {sql.DAY}, 'final': final}}", log="passes")}
SELECT g.day AS log_date, feature, coalesce(max(n_rows) FILTER (NOT g.final), 0) AS n_on_time,
       max(n_rows) - n_on_time AS n_late, max(distance) FILTER (NOT g.final) AS first_distance,
       max(distance) FILTER (g.final) AS final_distance, {sql.count_if("far")} = 1 AS verdict_changed
FROM compared GROUP BY 1, 2 HAVING n_late > 0"""

ALERT_FEED = f"""
WITH RECURSIVE {sql.CALIBRATED_PROBABILITIES}, {sql.AUC_LIMITS}, {sql.BASELINE_METRICS}, {sql.log_comparison_ctes(sql.DAY, _FEATURES_AND_SCORE)},
missing_limits AS (
    SELECT feature, {sql.limits("figure")} FROM baseline_figures WHERE metric = 'missing_rate' GROUP BY ALL)
SELECT g AS log_date, 'drift' AS monitor, feature AS item, distance AS figure FROM compared WHERE far
UNION ALL
SELECT g, 'dataset_drift', 'all', avg(far::int) AS share FROM compared WHERE feature != 'prob'
GROUP BY g HAVING share >= 0.5
UNION ALL
SELECT g, 'missing_rate', feature, (n_rows - n_values) / n_rows AS rate
FROM compared JOIN missing_limits USING (feature) WHERE rate > upper_threshold
UNION ALL
SELECT log_date, 'estimated_auc', 'prob', auc
FROM {sql.auc("calibrated", "log_date", "q")}, auc_limits WHERE {sql.is_outside_limits("auc")}"""
