"""Shared fragments of the reference DuckDB SQL that the tests compare Spark results against.

The SQL follows the textbook definitions, by brute force where that is shortest, and shares no logic with the operators.
The fragments are expressions, subqueries and CTEs over views named after the input tables.
"""

from collections.abc import Sequence

FEATURES = ("age", "limit_bal", "pay_delay", "bill_amt", "pay_amt", "education")
NUMERIC_FEATURES = FEATURES[:5]
ATTRIBUTES = tuple(f"attr_{number:02d}" for number in range(1, 51))
FEATURE_LIST = ", ".join(FEATURES)


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::date"


DAY = utc_day("logged_at")
WEEK = f"date_trunc('week', {DAY})::date"
MONTH = f"date_trunc('month', {DAY})::date"

# isfinite is required: Parquet statistics exclude NaN, and DuckDB skips a range check they appear to satisfy.
HAS_VALID_SCORE = "(isfinite(prob) AND prob BETWEEN 0 AND 1)"
HAS_ALL_FEATURES = " AND ".join(f"isfinite({name}::double)" for name in FEATURES)
JSON_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"

TOO_LOW = """CASE feature WHEN 'age' THEN v < 18 WHEN 'limit_bal' THEN v <= 0 WHEN 'pay_delay' THEN v < -2
                          WHEN 'education' THEN v < 1 ELSE v < 0 END"""
TOO_HIGH = """CASE feature WHEN 'age' THEN v > 100 WHEN 'pay_delay' THEN v > 10
                           WHEN 'education' THEN v > 4 ELSE false END"""

SIDES = "(VALUES ('baseline'), ('current')) sides(side)"


def names(values: Sequence[str], alias: str = "feature") -> str:
    return f"(SELECT unnest({list(values)}) AS {alias})"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def finite(name: str) -> str:
    is_valid = {"prob": HAS_VALID_SCORE, "defaulted": "defaulted IN (0, 1)"}.get(
        name, f"isfinite({name}::double)"
    )
    return f"CASE WHEN {is_valid} THEN {name}::double END"


def risk_level(score: str) -> str:
    level_expr = f"CASE WHEN {score} >= 0.7 THEN 'HIGH' WHEN {score} >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END"
    return (
        f"CASE WHEN isfinite({score}) AND {score} BETWEEN 0 AND 1 THEN {level_expr} END"
    )


def cells(table: str, columns: Sequence[str] = FEATURES, keep: str = "") -> str:
    """Unpivot to one row per cell: ``feature``, the ``raw`` value, and ``v``, which is null for missing values."""
    structs = ", ".join(
        f"{{'feature': '{name}', 'raw': {name}::double, 'v': {finite(name)}}}"
        for name in columns
    )
    return f"(SELECT {keep}{', ' * bool(keep)}unnest([{structs}], recursive := true) FROM {table})"


def kolmogorov_tail(statistic: str) -> str:
    series = f"list_sum([2 * pow(-1, j - 1) * exp(-2 * pow(j * ({statistic}), 2)) FOR j IN range(1, 201)])"
    return f"CASE WHEN {statistic} < 0.1 THEN 1 ELSE {series} END"


def chi_squared_tail(statistic: str, degrees_of_freedom: str) -> str:
    x = f"(({statistic}) / 2)"
    a = f"(({degrees_of_freedom}) / 2)"
    cdf = f"list_sum([exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1)) FOR k IN range(2000)])"
    return f"CASE WHEN {x} <= 0 THEN 1 WHEN {x} > {a} + 1000 THEN 0 WHEN {x} > 0 THEN greatest(1 - {cdf}, 0) END"


def comparison_ctes(baseline_cells: str, current_cells: str) -> str:
    """Build CTEs ending in ``compared``: exact drift statistics against the baseline per group ``g`` and feature."""
    return f"""
    base_cells AS {baseline_cells}, current_cells AS {current_cells},
    base_facts AS (
        SELECT feature, count(v) AS nb, avg(v) AS baseline_mean, stddev_pop(v) AS sd, min(v) AS lo, max(v) AS hi
        FROM base_cells GROUP BY ALL),
    group_facts AS (
        SELECT g, feature, count(*) AS n_rows, count(v) AS n_values, avg(v) AS mean, coalesce(max(nb), 0) AS n_baseline,
               max(baseline_mean) AS baseline_mean, max(sd) AS sd, {count_if("v < lo OR v > hi")} AS n_outside
        FROM current_cells LEFT JOIN base_facts USING (feature) GROUP BY ALL),
    pooled AS (
        SELECT g, feature, v, sum(b) AS b, sum(c) AS c
        FROM (SELECT g, feature, v, b, 0 AS c
              FROM group_facts JOIN (SELECT feature, v, count(*) AS b FROM base_cells GROUP BY ALL) USING (feature)
              UNION ALL SELECT g, feature, v, 0, 1 FROM current_cells)
        WHERE v IS NOT NULL GROUP BY ALL),
    steps AS (
        SELECT *, nullif(sum(b) OVER whole, 0) AS nb, nullif(sum(c) OVER whole, 0) AS nc, b / nb AS p, c / nc AS q,
               abs(sum(b) OVER so_far / nb - sum(c) OVER so_far / nc) AS gap,
               coalesce(lead(v) OVER so_far - v, 0) AS width, (b + c) / (nb + nc) AS s
        FROM pooled WINDOW whole AS (PARTITION BY g, feature), so_far AS (PARTITION BY g, feature ORDER BY v)),
    measures AS (
        SELECT g AS same_g, feature AS same_feature, count(*) AS levels, {count_if("b = 0")} AS unseen, max(gap) AS ks,
               sum(gap * width) AS wasserstein,
               sqrt(abs(sum(p * ln(if(p > 0, 2 * p / (p + q), 1)) + q * ln(if(q > 0, 2 * q / (p + q), 1)))) / 2) AS js,
               if(unseen = 0 AND levels > 1, sum(pow(c - p * nc, 2) / (p * nc)), NULL) AS chi2,
               arg_max((q - p) / nullif(sqrt(s * (1 - s) * (1 / nb + 1 / nc)), 0), v) AS z,
               arg_max(p, v) AS top_p, arg_max(q, v) AS top_q
        FROM steps GROUP BY g, feature),
    compared AS (
        SELECT *, coalesce(levels, 0) AS n_distinct, coalesce(unseen, 0) AS n_new,
               wasserstein / greatest(sd, 0.001) AS scaled,
               if(feature IN ('education', 'defaulted'), js, scaled) AS distance,
               coalesce(distance >= 0.1, false) AS far,
               {kolmogorov_tail("ks * sqrt(n_baseline * n_values / (n_baseline + n_values))")} AS ks_p,
               CASE WHEN ks IS NOT NULL AND levels > 1 THEN if(unseen > 0, 0, {chi_squared_tail("chi2", "levels - 1")})
               END AS chi2_p,
               {chi_squared_tail("z * z", "1")} AS z_p
        FROM group_facts LEFT JOIN measures ON g IS NOT DISTINCT FROM same_g AND feature = same_feature)"""


def ungrouped_cells(table: str, columns: Sequence[str] = FEATURES) -> str:
    """Unpivot into a single group, adding one null per feature so that the group exists even for an empty table."""
    return f"(SELECT 0 AS g, * FROM (FROM {cells(table, columns)} UNION ALL BY NAME FROM {names(columns)}))"


def log_comparison_ctes(
    group: str | None = None,
    columns: Sequence[str] = FEATURES,
    log: str = "prediction_log",
) -> str:
    current_cells = (
        cells(log, columns, f"{group} AS g") if group else ungrouped_cells(log, columns)
    )
    return comparison_ctes(cells("baseline_scores", columns), current_cells)


def drift_method_cte(baseline: str) -> str:
    """Build the ``chosen`` CTE: a drift method per feature of ``compared``, by type, cardinality and baseline size."""
    return f"""
    chosen AS (
        SELECT feature, feature = 'education' OR n_distinct <= 5 AS discrete,
               CASE WHEN large THEN if(discrete, 'jensen_shannon', 'wasserstein')
                    WHEN NOT discrete THEN 'ks' WHEN n_distinct > 2 THEN 'chi2' ELSE 'z' END AS method,
               CASE method WHEN 'jensen_shannon' THEN js WHEN 'wasserstein' THEN scaled
                           WHEN 'ks' THEN ks_p WHEN 'chi2' THEN chi2_p ELSE z_p END AS exact,
               if(large, exact, round(exact, 6)) AS score,
               coalesce(if(large, exact >= 0.1, exact < 0.05), false) AS drift_detected
        FROM compared, (SELECT count(*) > 1000 AS large FROM {baseline}))"""


BOTH_SIDES = """
    both_sides AS (
        SELECT 'baseline' AS side, row_id AS id, * FROM baseline_scores
        UNION ALL BY NAME SELECT 'current' AS side, prediction_id AS id, * FROM prediction_log)"""


def chunked(table: str, order_by: str, partition_by: str = "") -> str:
    window = f"{'PARTITION BY ' * bool(partition_by)}{partition_by} ORDER BY {order_by}"
    return f"(SELECT *, row_number() OVER ({window}) - 1 AS place, place // 200 AS chunk_index FROM {table})"


CHUNKED_SIDES = (
    f"{BOTH_SIDES}, chunked_sides AS {chunked('both_sides', 'logged_at, id', 'side')}"
)
CHUNKED_LOG = f"chunked_log AS {chunked('prediction_log', 'logged_at, prediction_id')}"

PREDICTIONS = f"""
    latest AS (
        SELECT prediction_id, defaulted FROM loan_outcomes WHERE defaulted IN (0, 1)
        QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY arrived_at DESC, outcome_id DESC) = 1),
    predictions AS (
        SELECT *, {MONTH} AS month_start
        FROM (SELECT DISTINCT * FROM prediction_log) LEFT JOIN latest USING (prediction_id)),
    labelled AS (SELECT * FROM predictions WHERE {HAS_VALID_SCORE} AND defaulted IS NOT NULL)"""

LABELLED_BASELINE = (
    f"(SELECT * FROM baseline_scores WHERE {HAS_VALID_SCORE} AND defaulted IN (0, 1))"
)

LABELLED_SIDES = f"""{PREDICTIONS},
    labelled_sides AS (
        SELECT 'baseline' AS side, row_id AS id, * FROM {LABELLED_BASELINE}
        UNION ALL BY NAME SELECT 'current' AS side, prediction_id AS id, * FROM labelled)"""

TRAINABLE = (
    f"(SELECT * FROM credit_history WHERE {HAS_ALL_FEATURES} AND defaulted IN (0, 1))"
)

CONFUSION_COUNTS = ", ".join(
    f"{count_if(f'defaulted = {actual} AND prob {operator} 0.4')} AS {name}"
    for name, actual, operator in (
        ("tp", 1, ">="),
        ("fp", 0, ">="),
        ("tn", 0, "<"),
        ("fn", 1, "<"),
    )
)

# Log-odds expression. The row must contain the features and the model's intercept and terms.
LOG_ODDS = f"""CASE WHEN {HAS_ALL_FEATURES} THEN intercept + list_sum([
    t.weight * (CASE t.feature {" ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES)} END - t.center) / t.spread
    FOR t IN terms]) END"""


def with_model_score(table: str, version: str) -> str:
    """Build a subquery that adds the model's score to the table as ``new_prob``."""
    model = f"(SELECT intercept, terms FROM model_registry WHERE model_version = '{version}')"
    return f"(SELECT *, 1 / (1 + exp(-({LOG_ODDS}))) AS new_prob FROM {table}, {model})"


def auc(
    table: str, group_by: str, positive_weight: str = "defaulted", score: str = "prob"
) -> str:
    """Compute ``n``, ``positives`` and ``auc`` per group from cumulative negative-class weight. Ties count half."""
    return f"""(
        SELECT {group_by}, count(*) AS n, sum(w) AS positives,
               sum(w * (up_to - tied / 2)) / nullif(sum(w) * sum(1 - w), 0) AS auc
        FROM (SELECT {group_by}, {positive_weight} AS w, sum(1 - w) OVER (PARTITION BY {group_by} ORDER BY {score}) AS up_to,
                     sum(1 - w) OVER (PARTITION BY {group_by}, {score}) AS tied FROM {table})
        GROUP BY ALL)"""


def limits(
    metric: str, lowest: str = "NULL", highest: str = "NULL", over: str = ""
) -> str:
    """Build 3-sigma ``lower_threshold`` and ``upper_threshold`` aggregates, or window functions if ``over`` is set."""
    return ", ".join(
        f"""CASE WHEN count({metric}) {over} > 0 THEN least(greatest(
            avg({metric}) {over} {sign} 3 * stddev_pop({metric}) {over}, {lowest}), {highest}) END AS {name}"""
        for sign, name in (("-", "lower_threshold"), ("+", "upper_threshold"))
    )


def is_outside_limits(metric: str, tolerance: float = 0.0) -> str:
    return f"coalesce(lower_threshold - {metric} > {tolerance} OR {metric} - upper_threshold > {tolerance}, false)"


SUMMARY_STATS = """count(*) AS n_rows, count(*) - count(v) AS n_missing, n_missing / n_rows AS missing_rate,
                   avg(v) AS mean, stddev_samp(v) AS std"""

BASELINE_METRICS = f"""
    chunked_baseline AS {chunked("baseline_scores", "row_id")},
    baseline_figures AS (
        SELECT feature, metric, figure
        FROM (SELECT chunk_index, feature, {SUMMARY_STATS}
              FROM {cells("chunked_baseline", keep="chunk_index")} GROUP BY 1, 2)
        UNPIVOT INCLUDE NULLS (figure FOR metric IN (missing_rate, mean, std)))"""

AUC_LIMITS = f"""
    auc_limits AS (
        SELECT count(auc) AS n_chunks, avg(auc) AS center, {limits("auc", "0", "1")}
        FROM {auc(chunked(LABELLED_BASELINE, "row_id"), "chunk_index")})"""

# The isotonic fit is the slope of the lower convex hull of (cumulative rows, cumulative positives).
# Requires WITH RECURSIVE. ``chances`` gives the calibrated probability ``q`` for each valid score in the log.
CALIBRATED_PROBABILITIES = f"""
    totals AS MATERIALIZED (
        SELECT prob, sum(count(*)) OVER (ORDER BY prob)::bigint AS x,
               sum(sum(defaulted)) OVER (ORDER BY prob)::bigint AS y
        FROM {LABELLED_BASELINE} GROUP BY prob),
    hull(x, y, slope) AS (
        SELECT 0::bigint, 0::bigint, NULL::double
        UNION ALL
        SELECT t.x, t.y, (t.y - h.y) / (t.x - h.x) AS rise FROM hull h JOIN totals t ON t.x > h.x
        QUALIFY row_number() OVER (ORDER BY rise, t.x DESC) = 1),
    fit AS (SELECT prob, slope FROM totals t ASOF JOIN hull h ON t.x <= h.x),
    chances AS (
        SELECT s.prob, CASE WHEN a.prob < b.prob
                            THEN a.slope + (b.slope - a.slope) * (s.prob - a.prob) / (b.prob - a.prob)
                            ELSE coalesce(a.slope, b.slope) END AS q
        FROM (SELECT DISTINCT prob FROM prediction_log WHERE {HAS_VALID_SCORE}) s
        ASOF LEFT JOIN fit a ON s.prob >= a.prob ASOF LEFT JOIN fit b ON s.prob <= b.prob),
    calibrated AS (SELECT *, {DAY} AS log_date, {WEEK} AS week_start FROM prediction_log JOIN chances USING (prob))"""


def is_json_object(text: str) -> str:
    """Check for a strict JSON object. DuckDB accepts NaN, Infinity and trailing commas; reject them outside strings."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' AND NOT {is_nonstandard} ELSE false END"


REQUESTS = f"""
    requests AS (SELECT DISTINCT *, {is_json_object("body")} AS well_formed FROM scoring_requests),
    entries AS (
        SELECT request_id, e.key AS feature, arg_max_null(e.value ->> '$', e.id) AS spelled
        FROM requests, json_each(if(well_formed, body, '{{}}')) e GROUP BY ALL),
    fields AS (
        SELECT *, if(regexp_full_match(spelled, '{JSON_NUMBER_PATTERN}'), try_cast(spelled AS double), NULL) AS v,
               CASE WHEN spelled IS NULL THEN 'missing'
                    WHEN v IS NULL OR isinf(v)
                      OR feature IN ('age', 'pay_delay', 'education') AND v != floor(v) THEN 'type'
                    WHEN {TOO_LOW} OR {TOO_HIGH} THEN 'range' END AS reason
        FROM (FROM requests, {names(FEATURES)}) LEFT JOIN entries USING (request_id, feature)),
    checked AS (
        SELECT request_id, received_at, broker_id, well_formed, count(reason) = 0 AS is_valid,
               if(well_formed, coalesce(list(feature || ':' || reason ORDER BY list_position({list(FEATURES)}, feature))
                                        FILTER (reason IS NOT NULL), []), ['body:malformed']) AS errors,
               {", ".join(f"max(v) FILTER (feature = '{name}' AND reason IS NULL) AS {name}" for name in FEATURES)}
        FROM fields GROUP BY 1, 2, 3, 4)"""

REPORTS = f"""
readable AS MATERIALIZED (FROM report_archive WHERE {is_json_object("body")}),
entries AS (
    SELECT report_id, broker_id, written_at, e.key AS feature, arg_max(e.value::varchar, e.id) AS verdict
    FROM readable,
         json_each(if(json_type(body, '$.drift_by_column') = 'OBJECT', (body -> '$.drift_by_column'), '{{}}')) e
    WHERE kind = 'drift' GROUP BY ALL)"""

PARSED_LOG_LINES = f"""
WITH lines AS (
    SELECT line_id, trim(coalesce(raw_line, ''), ' ' || chr(13)) AS line, string_split(line, ',') AS part,
           try_strptime(part[8], ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS instant
    FROM service_log_lines),
judged AS (
    SELECT *, CASE
        WHEN line = '' THEN 'blank'
        WHEN line = '{",".join(FEATURES)},prob,timestamp' THEN 'header'
        WHEN len(part) = 8 AND year(instant) > 0
         AND part[8] IN (strftime(instant, '%Y-%m-%dT%H:%M:%S'), strftime(instant, '%Y-%m-%dT%H:%M:%S.%f'))
         AND list_bool_and([regexp_full_match(part[i], '(-?[0-9]{{1,9}})?') FOR i IN [1, 3, 6]])
         AND list_bool_and([part[i] = '' OR regexp_full_match(part[i], '{JSON_NUMBER_PATTERN}')
                            AND coalesce(isfinite(try_cast(part[i] AS double)), false) FOR i IN [2, 4, 5, 7]])
        THEN 'loaded' ELSE 'rejected' END AS status,
        if(status = 'loaded', [try_cast(field AS double) FOR field IN part[1:7]], NULL) AS n
    FROM lines)
SELECT line_id, status, n[1]::int AS age, n[2] AS limit_bal, n[3]::int AS pay_delay, n[4] AS bill_amt, n[5] AS pay_amt,
       n[6]::int AS education, n[7] AS prob,
       if(status = 'loaded', make_timestamptz(epoch_us(instant)), NULL) AS logged_at
FROM judged"""
