"""DuckDB SQL implementations of the closed-form training steps."""

from plumbline.plans import shared_sql as sql

BALANCED_CLASS_WEIGHTS = f"""
SELECT record_id, defaulted, count(*) OVER () / (2 * count(*) OVER (PARTITION BY defaulted)) AS weight
FROM {sql.TRAINABLE}"""

STANDARDIZE_FEATURES = f"""
WITH scales AS (
    SELECT feature, avg(v) AS center, if(min(v) = max(v), 1, stddev_pop(v)) AS spread
    FROM {sql.cells("credit_history")} GROUP BY ALL)
SELECT prediction_id,
       {", ".join(f"max((v - center) / spread) FILTER (feature = '{name}') AS z_{name}" for name in sql.FEATURES)}
FROM {sql.cells("prediction_log", keep="prediction_id")} LEFT JOIN scales USING (feature) GROUP BY ALL"""
