"""DuckDB SQL implementations of the chunk monitors."""

from plumbline.plans import shared_sql as sql

_CHUNK_KEY = "{'side': side, 'chunk_index': chunk_index}"
_CELLS = sql.cells("chunked_sides", keep="side, chunk_index")
_STATS = f"(SELECT side, chunk_index, feature, {sql.SUMMARY_STATS} FROM {_CELLS} GROUP BY 1, 2, 3)"
_LOG_KS = (
    f"{sql.CHUNKED_LOG}, {sql.log_comparison_ctes('chunk_index', log='chunked_log')}"
)


def _baseline_window(partition_by: str) -> str:
    return f"FILTER (side = 'baseline') OVER (PARTITION BY {partition_by})"


def _with_upper_limit(metrics_query: str, metric_col: str, tolerance: float) -> str:
    return f"""
    SELECT * EXCLUDE (lower_threshold), coalesce({metric_col} - upper_threshold > {tolerance}, false) AS alert
    FROM (SELECT *, {sql.limits(metric_col, highest="1", over=_baseline_window("feature"))} FROM ({metrics_query}))"""


ASSIGN_CHUNKS = f"""
WITH {sql.CHUNKED_SIDES}
SELECT side, chunk_index, min(place) AS start_index, max(place) AS end_index, count(*) AS n_rows,
       first(id ORDER BY place) AS first_id, last(id ORDER BY place) AS last_id,
       first(logged_at ORDER BY place) AS start_ts, last(logged_at ORDER BY place) AS end_ts
FROM chunked_sides GROUP BY ALL"""

CHUNK_KS = f"""
WITH {sql.CHUNKED_SIDES}, {sql.log_comparison_ctes(_CHUNK_KEY, log="chunked_sides")}
{_with_upper_limit("SELECT g.*, feature, n_values, ks AS statistic FROM compared", "statistic", 1e-9)}"""

CHUNK_JS = f"""
WITH {sql.CHUNKED_SIDES},
moments AS (
    SELECT feature, count(v) AS n, min(v) AS lo, max(v) AS hi, avg(pow(v - mean, 3)) / pow(stddev_pop(v), 3) AS skew
    FROM (SELECT *, avg(v) OVER (PARTITION BY feature) AS mean FROM {sql.cells("baseline_scores")})
    WHERE feature != 'education' GROUP BY feature HAVING n >= 3 AND lo < hi),
doane AS (
    SELECT *, ceil(1 + log2(n) + log2(1 + abs(skew) / sqrt(6 * (n - 2) / ((n + 1) * (n + 3))))) AS k FROM moments),
binned AS (
    SELECT side, {_CHUNK_KEY} AS g, feature,
           CASE WHEN k IS NULL OR v IS NULL THEN v WHEN v NOT BETWEEN lo AND hi THEN -1
                ELSE least(floor(k * (v - lo) / (hi - lo)), k - 1) END AS v
    FROM {_CELLS} LEFT JOIN doane USING (feature)),
{sql.comparison_ctes("(FROM binned WHERE side = 'baseline')", "(FROM binned)")}
{_with_upper_limit("SELECT g.*, feature, js / sqrt(ln(2)) AS distance FROM compared", "distance", 0.0)}"""

CHUNK_MISSING_RATE = f"""
WITH {sql.CHUNKED_SIDES}
SELECT side, chunk_index, feature, n_missing, missing_rate,
       {sql.limits("missing_rate", "0", "1", _baseline_window("feature"))}, {sql.is_outside_limits("missing_rate", 1e-9)} AS alert
FROM {_STATS}"""

CHUNK_SUMMARY_STATS = f"""
WITH {sql.CHUNKED_SIDES}
SELECT side, chunk_index, feature, metric, figure,
       {sql.limits("figure", "if(metric = 'std', 0, NULL)", over=_baseline_window("feature, metric"))},
       {sql.is_outside_limits("figure", 1e-9)} AS alert
FROM {_STATS} UNPIVOT INCLUDE NULLS (figure FOR metric IN (mean, std))"""

CHUNK_REALIZED_AUC = f"""
WITH {sql.LABELLED_SIDES}
SELECT side, chunk_index, n AS n_rows, auc AS roc_auc, {sql.limits("auc", "0", "1", _baseline_window("true"))},
       {sql.is_outside_limits("auc")} AS alert
FROM {sql.auc(sql.chunked("labelled_sides", "logged_at, id", "side"), "side, chunk_index")}"""

CHUNK_ESTIMATED_AUC = f"""
WITH RECURSIVE {sql.CALIBRATED_PROBABILITIES}, {sql.AUC_LIMITS}, cut AS {sql.chunked("calibrated", "logged_at, prediction_id")}
SELECT chunk_index, e.n AS n_rows, start_ts, e.auc AS estimated_auc, u.auc AS uncalibrated_auc, lower_threshold,
       upper_threshold, {sql.is_outside_limits("e.auc")} AS alert
FROM {sql.auc("cut", "chunk_index", "q")} e JOIN {sql.auc("cut", "chunk_index", "prob")} u USING (chunk_index)
JOIN (SELECT chunk_index, min(logged_at) AS start_ts FROM cut GROUP BY ALL) USING (chunk_index), auc_limits"""

DRIFT_ONSET = f"""
WITH {_LOG_KS},
verdicts AS (
    SELECT feature, g, start_ts, coalesce(ks - 0.1 > 1e-9, false) AS alert,
           count(*) FILTER (NOT alert) OVER (PARTITION BY feature ORDER BY g) AS calm_chunks
    FROM compared JOIN (SELECT chunk_index AS g, min(logged_at) AS start_ts FROM chunked_log GROUP BY ALL) USING (g)),
alerts AS (SELECT *, count(*) OVER (PARTITION BY feature, calm_chunks) AS run FROM verdicts WHERE alert)
SELECT feature, count(g) AS n_alerts, min(g) AS first_chunk, first(start_ts ORDER BY g) AS first_ts,
       coalesce(max(run), 0) AS longest_run, first(g ORDER BY run DESC, g) AS run_chunk,
       first(start_ts ORDER BY run DESC, g) AS run_ts
FROM {sql.names(sql.FEATURES)} LEFT JOIN alerts USING (feature) GROUP BY ALL"""

TOP_DRIFTED_FEATURES = f"""
WITH {_LOG_KS}
SELECT row_number() OVER (ORDER BY round(avg(ks), 12) DESC, feature)::int AS drift_rank, feature, avg(ks) AS mean_ks,
       max(ks) AS max_ks
FROM compared WHERE ks IS NOT NULL GROUP BY feature QUALIFY drift_rank <= 3"""
