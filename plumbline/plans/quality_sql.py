"""Reference DuckDB SQL for the data quality reports."""

from plumbline.plans import shared_sql as sql

_SIDE_CELLS = f"""{sql.BOTH_SIDES},
side_cells AS (
    FROM (FROM {sql.SIDES}, {sql.names(sql.FEATURES)})
    LEFT JOIN {sql.cells("both_sides", keep="side, id")} USING (side, feature))"""
_BUREAU_CELLS = f"bureau_cells AS {sql.cells('bureau_attributes', sql.ATTRIBUTES, 'cohort, sample_id')}"

COLUMN_PROFILE = f"""
WITH {_SIDE_CELLS}
SELECT side, feature, count(v) AS n_values, count(id) - count(v) AS n_missing,
       {sql.count_if("isinf(raw)")} AS n_infinite,
       avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value,
       count(DISTINCT v) AS n_distinct,
       first(v ORDER BY copies DESC, v) AS most_common, max(copies) AS most_common_count
FROM (SELECT *, count(v) OVER (PARTITION BY side, feature, v) AS copies FROM side_cells) GROUP BY ALL"""

MISSING_BY_COLUMN = f"""
WITH {_SIDE_CELLS}
SELECT side, coalesce(feature, 'all') AS feature, count(id) AS n_cells, count(id) - count(raw) AS n_null,
       {sql.count_if("isnan(raw)")} AS n_nan, {sql.count_if("isinf(raw)")} AS n_infinite,
       count(id) - count(v) AS n_missing, n_missing / nullif(n_cells, 0) AS missing_share
FROM side_cells GROUP BY side, ROLLUP (side_cells.feature)"""

MISSING_BY_ROW = f"""
WITH {sql.BOTH_SIDES},
gaps AS (
    SELECT side, list_filter([{", ".join(f"if({sql.finite(name)} IS NULL, '{name}', NULL)" for name in sql.FEATURES)}],
                             lambda name: name IS NOT NULL) AS absent
    FROM both_sides)
SELECT side, if(absent = [], 'none', array_to_string(absent, ',')) AS pattern, len(absent)::int AS n_missing,
       count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY side) AS row_share
FROM gaps GROUP BY side, absent"""

RANGE_VIOLATIONS = f"""
WITH seen AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM {sql.cells("baseline_scores")} GROUP BY ALL)
SELECT feature, bounds, count(v) AS n_values,
       {sql.count_if(f"if(bounds = 'declared', {sql.TOO_LOW}, v < lo)")} AS n_below,
       {sql.count_if(f"if(bounds = 'declared', {sql.TOO_HIGH}, v > hi)")} AS n_above,
       (n_below + n_above) / nullif(n_values, 0) AS violation_share
FROM (FROM {sql.names(sql.FEATURES)}, {sql.names(["declared", "baseline"], "bounds")})
LEFT JOIN {sql.cells("prediction_log")} USING (feature) LEFT JOIN seen USING (feature)
GROUP BY feature, bounds"""

DUPLICATE_ROWS = f"""
WITH {sql.BOTH_SIDES}
SELECT side, min(id) AS first_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids, n_rows - 1 AS surplus
FROM both_sides GROUP BY side, {", ".join(map(sql.finite, sql.FEATURES))} HAVING n_rows > 1"""

DATASET_SUMMARY = f"""
WITH {_BUREAU_CELLS},
by_row AS (
    SELECT cohort, count(*) AS n_rows, sum(gaps)::bigint AS missing_cells,
           {sql.count_if("gaps > 0")} AS rows_with_missing, count(*) - count(DISTINCT content) AS duplicate_rows
    FROM (SELECT cohort, sample_id, count(*) - count(v) AS gaps, list(v ORDER BY feature) AS content
          FROM bureau_cells GROUP BY ALL)
    GROUP BY ALL),
by_column AS (
    SELECT cohort, {sql.count_if("levels = 0")} AS empty_columns, {sql.count_if("levels = 1")} AS constant_columns,
           {sql.count_if("levels BETWEEN 2 AND 5")} AS discrete_columns,
           {sql.count_if("levels > 5")} AS continuous_columns
    FROM (SELECT cohort, feature, count(DISTINCT v) AS levels FROM bureau_cells GROUP BY ALL) GROUP BY ALL)
SELECT * EXCLUDE (duplicate_rows), duplicate_rows FROM by_row JOIN by_column USING (cohort)"""

CONSTANT_COLUMNS = f"""
WITH {_BUREAU_CELLS}
SELECT cohort, feature AS attribute, count(v) AS n_values, first(v ORDER BY copies DESC, v) AS top_value,
       max(copies) / nullif(n_values, 0) AS top_share,
       CASE WHEN n_values = 0 THEN 'empty' WHEN count(DISTINCT v) = 1 THEN 'constant'
            WHEN top_share >= 0.95 THEN 'almost_constant' ELSE 'varying' END AS status
FROM (SELECT *, count(v) OVER (PARTITION BY cohort, feature, v) AS copies FROM bureau_cells) GROUP BY cohort, feature"""

IDENTICAL_COLUMNS = f"""
WITH {_BUREAU_CELLS},
contents AS (
    SELECT cohort, feature, count(v) AS n_values, list(v ORDER BY sample_id) AS content FROM bureau_cells GROUP BY ALL)
SELECT a.cohort, a.feature AS attribute_a, b.feature AS attribute_b, a.n_values
FROM contents a JOIN contents b
ON a.cohort = b.cohort AND a.feature < b.feature AND a.content IS NOT DISTINCT FROM b.content"""

REJECTION_RATES = f"""
WITH {sql.REQUESTS},
faults AS (
    SELECT {sql.utc_day("received_at")} AS fault_date, broker_id AS sender, feature, count(*) AS n
    FROM fields WHERE well_formed AND reason IS NOT NULL GROUP BY ALL),
rates AS (
    SELECT {sql.utc_day("received_at")} AS request_date, broker_id, count(*) AS n_requests,
           {sql.count_if("NOT is_valid")} AS n_rejected, n_rejected / n_requests AS rejected_share,
           {sql.count_if("NOT well_formed")} AS n_malformed
    FROM checked GROUP BY 1, 2)
SELECT rates.*, first(feature ORDER BY n DESC, feature) AS worst_feature
FROM rates LEFT JOIN faults ON fault_date = request_date AND sender IS NOT DISTINCT FROM broker_id GROUP BY ALL"""
