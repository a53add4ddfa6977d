"""DuckDB SQL implementations of the drift reports."""

from plumbline.plans import shared_sql as sql

_BUREAU_BASELINE = "bureau_attributes WHERE cohort = 'baseline'"
_BUREAU = sql.comparison_ctes(
    sql.cells(_BUREAU_BASELINE, sql.ATTRIBUTES),
    sql.ungrouped_cells("bureau_attributes WHERE cohort = 'current'", sql.ATTRIBUTES),
)
_LIVE_TERMS = "(SELECT unnest(terms, recursive := true) FROM model_registry WHERE model_version = 'lr-v1')"
_PEARSON = """count(x + y) AS n_pairs,
    if(count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1,
       corr(x, y), NULL)"""

KS_DRIFT = f"""
WITH {sql.log_comparison_ctes(columns=sql.NUMERIC_FEATURES)}
SELECT feature, n_baseline, n_values AS n_current, ks AS statistic, round(ks_p, 6) AS p_value,
       coalesce(ks_p < 0.05, false) AS drift_detected
FROM compared"""

CHI2_DRIFT = f"""
WITH {sql.log_comparison_ctes(sql.MONTH, ["education", "pay_delay"])}
SELECT g AS month_start, feature, n_values AS n_current, n_distinct AS n_categories, n_new, chi2 AS statistic,
       round(chi2_p, 6) AS p_value, coalesce(chi2_p < 0.05, false) AS drift_detected
FROM compared"""

WASSERSTEIN_DRIFT = f"""
WITH {sql.log_comparison_ctes(columns=sql.NUMERIC_FEATURES)}
SELECT feature, wasserstein AS distance, scaled AS scaled_distance, far AS drift_detected FROM compared"""

JS_DRIFT = f"""
WITH every_cell AS (
    SELECT 'baseline' AS side, feature, v FROM {sql.cells("baseline_scores")}
    UNION ALL SELECT 'current', feature, v FROM {sql.ungrouped_cells("prediction_log")}),
shapes AS (
    SELECT feature, min(v) AS lo, max(v) AS hi, count(DISTINCT v) <= 20 AS few,
           if(few, count(DISTINCT v), ceil(log2(greatest(count(v), 1))) + 1)::int AS k
    FROM every_cell GROUP BY feature),
binned AS (
    SELECT side, 0 AS g, feature, if(few OR v IS NULL, v, least(floor(k * (v - lo) / (hi - lo)), k - 1)) AS v
    FROM every_cell JOIN shapes USING (feature)),
{sql.comparison_ctes("(FROM binned WHERE side = 'baseline')", "(FROM binned WHERE side = 'current')")}
SELECT feature, k AS n_bins, js AS distance, coalesce(js >= 0.1, false) AS drift_detected
FROM compared JOIN shapes USING (feature)"""

PROPORTION_DRIFT = f"""
WITH {_BUREAU}
SELECT feature AS attribute, n_baseline, n_values AS n_current, top_p AS baseline_share, top_q AS current_share,
       z AS statistic, round(z_p, 6) AS p_value, coalesce(z_p < 0.05, false) AS drift_detected
FROM compared WHERE n_distinct = 2"""

COLUMN_DRIFT_AUTO = f"""
WITH {_BUREAU}, {sql.drift_method_cte(_BUREAU_BASELINE)}
SELECT feature AS attribute, if(discrete, 'discrete', 'continuous') AS column_type, method, score, drift_detected
FROM chosen"""

WEEKLY_DRIFT_BY_TESTS = f"""
WITH {sql.log_comparison_ctes(sql.WEEK)}
SELECT g AS week_start, n_rows,
       coalesce(list(feature ORDER BY feature) FILTER (if(feature = 'education', chi2_p, ks_p) < 0.05), [])
           AS drifted_features,
       len(drifted_features) AS number_of_drifted_columns,
       round(number_of_drifted_columns / 6, 3) AS share_of_drifted_columns,
       number_of_drifted_columns >= 3 AS dataset_drift_detected
FROM compared GROUP BY g, n_rows"""

BROKER_DRIFT = f"""
WITH {sql.log_comparison_ctes("broker_id")}
SELECT g AS broker_id, feature, n_values, distance, far AS drift_detected,
       sum(far::int) OVER (PARTITION BY g) >= 3 AS dataset_drift
FROM compared"""

SERVICE_LOG_DRIFT = f"""
WITH loaded AS (FROM ({sql.PARSED_LOG_LINES}) WHERE status = 'loaded'),
{sql.log_comparison_ctes(sql.WEEK, [*sql.FEATURES, "prob"], "loaded")}
SELECT g AS week_start, feature AS column_name, n_values, distance, far AS drift_detected,
       {sql.count_if("far AND feature != 'prob'")} OVER (PARTITION BY g) >= 3 AS dataset_drift
FROM compared"""

PREDICTION_DRIFT = f"""
WITH {sql.PREDICTIONS}, {sql.log_comparison_ctes("month_start", ["prob", "defaulted"], "predictions")}
SELECT g AS month_start, feature AS column_name, n_values AS n_current, baseline_mean, mean AS current_mean, distance,
       far AS drift_detected
FROM compared"""

IMPORTANT_FEATURE_DRIFT = f"""
WITH {sql.log_comparison_ctes()},
importances AS (
    SELECT feature, avg(abs(weight * (v - baseline_mean) / spread)) AS importance
    FROM base_cells JOIN base_facts USING (feature) JOIN {_LIVE_TERMS} USING (feature)
    WHERE v IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY importance DESC, feature)::int AS importance_rank, feature, importance, distance,
       far AS drift_detected
FROM importances JOIN compared USING (feature) QUALIFY importance_rank <= 3"""

SCORE_SHIFT_ATTRIBUTION = f"""
WITH usual AS (SELECT feature, avg(v) AS usual FROM {sql.cells("baseline_scores")} GROUP BY ALL),
weekly AS (
    SELECT week_start, feature, avg(v) AS mean
    FROM {sql.cells("prediction_log", keep=f"{sql.WEEK} AS week_start")} GROUP BY ALL)
SELECT week_start, feature, mean - usual AS mean_change, weight * mean_change / spread AS contribution,
       row_number() OVER (PARTITION BY week_start ORDER BY abs(contribution) DESC NULLS LAST, feature)::int
           AS driver_rank
FROM weekly LEFT JOIN usual USING (feature) JOIN {_LIVE_TERMS} USING (feature)"""

RISK_MIX = f"""
WITH {sql.BOTH_SIDES}
SELECT risk_level, {sql.count_if("side = 'baseline'")} AS n_baseline, {sql.count_if("side = 'current'")} AS n_current,
       n_baseline / nullif(sum(n_baseline) OVER (), 0) AS baseline_share,
       n_current / nullif(sum(n_current) OVER (), 0) AS current_share, current_share - baseline_share AS share_change
FROM {sql.names(["LOW", "MEDIUM", "HIGH"], "risk_level")} LEFT JOIN both_sides ON risk_level = {sql.risk_level("prob")}
GROUP BY risk_level"""

SCORE_CORRELATIONS = f"""
WITH {sql.BOTH_SIDES},
pairs AS (SELECT *, v AS x FROM {sql.cells("both_sides", keep=f"side, {sql.finite('prob')} AS y")})
SELECT side, feature, {_PEARSON} AS correlation
FROM (FROM {sql.SIDES}, {sql.names(sql.FEATURES)}) LEFT JOIN pairs USING (side, feature) GROUP BY ALL"""

CORRELATION_SHIFT = f"""
WITH {sql.BOTH_SIDES},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS serial, {sql.WEEK} AS week_start FROM both_sides),
every_cell AS {sql.cells("numbered", keep="serial, week_start")},
pearson AS (
    SELECT week_start, feature_a, feature_b, {_PEARSON} AS r
    FROM (SELECT a.week_start, a.feature AS feature_a, b.feature AS feature_b, a.v AS x, b.v AS y
          FROM every_cell a JOIN every_cell b ON a.serial = b.serial AND a.feature < b.feature)
    GROUP BY ALL)
SELECT c.week_start, feature_a, feature_b, c.n_pairs, b.r AS baseline_corr, c.r AS current_corr,
       c.r - b.r AS corr_change
FROM (FROM pearson WHERE week_start IS NOT NULL) c
LEFT JOIN (FROM pearson WHERE week_start IS NULL) b USING (feature_a, feature_b)"""

FEATURE_HISTOGRAMS = f"""
WITH {sql.BOTH_SIDES},
spanned AS (
    SELECT *, min(v) OVER span AS lo, max(v) OVER span AS hi,
           if(lo = hi, 0, least(floor(30 * (v - lo) / (hi - lo)), 29)) AS bin
    FROM {sql.cells("both_sides", sql.NUMERIC_FEATURES, "side")}, {sql.names(["own", "shared"], "edges")}
    WHERE v IS NOT NULL WINDOW span AS (PARTITION BY edges, feature, if(edges = 'own', side, ''))),
bins AS (
    SELECT *, unnest(range(if(lo = hi, 1, 30)))::int AS bin
    FROM (SELECT DISTINCT edges, side, feature, lo, hi FROM spanned))
SELECT edges, side, feature, bins.bin, lo + bin * (hi - lo) / 30 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
       count(v) AS n_values
FROM bins LEFT JOIN spanned USING (edges, side, feature, lo, hi, bin) GROUP BY ALL"""

FEATURE_STATUS_HISTORY = f"""
WITH {sql.REPORTS},
verdicts AS (
    SELECT *, bool_and(verdict = 'true')
              OVER (PARTITION BY broker_id, feature ORDER BY written_at DESC, report_id DESC) AS unbroken
    FROM entries WHERE verdict IN ('true', 'false'))
SELECT broker_id, feature, count(*) AS n_reports, {sql.count_if("verdict = 'true'")} AS n_drifted,
       if(bool_or(unbroken), 'DRIFTED', 'STABLE') AS status, min(written_at) FILTER (unbroken) AS drifted_since
FROM verdicts GROUP BY ALL"""
