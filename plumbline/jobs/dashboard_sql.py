"""DuckDB reference query for the dashboard cards."""

from plumbline.plans import shared_sql as sql


def _typed_json_field(
    table_alias: str, key: str, json_type_pattern: str, sql_type: str
) -> str:
    cast_expr = f"try_cast(({table_alias}.body ->> '$.{key}') AS {sql_type})"
    return f"if(json_type({table_alias}.body, '$.{key}') SIMILAR TO '{json_type_pattern}', {cast_expr}, NULL)"


DASHBOARD_STATUS = f"""
WITH {sql.REPORTS},
newest AS (
    FROM readable QUALIFY row_number() OVER (PARTITION BY broker_id, kind ORDER BY written_at DESC, report_id DESC) = 1)
SELECT d.broker_id, d.report_id AS drift_report_id,
       {_typed_json_field("d", "dataset_drift_detected", "BOOLEAN", "boolean")} AS drift_detected,
       {_typed_json_field("d", "number_of_drifted_columns", "U?BIGINT", "bigint")} AS drifted_features,
       (SELECT count(*) FROM entries WHERE report_id = d.report_id) AS total_features,
       ARRAY(SELECT feature FROM entries WHERE report_id = d.report_id AND verdict = 'true' ORDER BY feature)
           AS drifted_names,
       e.report_id AS estimate_report_id,
       {_typed_json_field("e", "estimated_auc_mean", "U?BIGINT|DOUBLE", "double")} AS estimated_auc,
       {_typed_json_field("e", "alert_detected", "BOOLEAN", "boolean")} AS alert_detected
FROM (FROM newest WHERE kind = 'drift') d
LEFT JOIN (FROM newest WHERE kind = 'estimate') e ON e.broker_id IS NOT DISTINCT FROM d.broker_id"""
