"""The scored baseline in plain DuckDB SQL."""

from plumbline.plans import shared_sql as sql

BUILD_BASELINE = f"""
SELECT record_id, {sql.FEATURE_LIST}, new_prob AS prob, defaulted FROM {sql.with_model_score(sql.TRAINABLE, "lr-v2")}"""
