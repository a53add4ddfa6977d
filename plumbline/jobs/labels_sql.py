"""DuckDB SQL equivalent of the final label table."""

from plumbline.plans import shared_sql as sql

MERGE_LATE_LABELS = f"""
SELECT prediction_id, {sql.DAY} AS log_date, last(defaulted ORDER BY arrived_at, outcome_id) AS label,
       last(outcome_id ORDER BY arrived_at, outcome_id) AS outcome_id, max(arrived_at) AS arrived_at,
       min(arrived_at) AS first_arrived_at, count(DISTINCT defaulted) = 2 AS disputed
FROM loan_outcomes JOIN prediction_log USING (prediction_id) WHERE defaulted IN (0, 1) GROUP BY 1, 2"""
