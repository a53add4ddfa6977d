"""DuckDB reference query for the final result of the streaming label join."""

from plumbline.plans import shared_sql as sql

STREAM_LABEL_JOIN = f"""
WITH {sql.PREDICTIONS}
SELECT {sql.DAY} AS log_date, {sql.CONFUSION_COUNTS}, {sql.count_if("defaulted IS NULL")} AS n_waiting
FROM predictions WHERE {sql.HAS_VALID_SCORE} GROUP BY ALL"""
