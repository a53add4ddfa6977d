"""Check that each approximate report is within its documented error bound of the exact result."""

import numpy as np
from pytest import approx

from plumbline.jobs.periodic import approx_monthly_quantiles
from plumbline.operators import approximate as operators
from plumbline.operators.ranking import roc_auc, aggregate_by_score
from plumbline.plans import approximate
from plumbline.plans import shared_sql as sql
from tests.support import index_by_key, to_records, run_sql


def assert_quantiles(
    row: dict, levels: dict[str, float], values: list[float] | None, rank_error: float
) -> None:
    quantiles = [row[name] for name in levels]
    if not values:
        assert quantiles == [None] * len(levels)
        return
    values = np.array(values)
    assert quantiles == sorted(quantiles)
    for quantile, level in zip(quantiles, levels.values(), strict=True):
        assert quantile in values
        assert np.mean(values < quantile) <= level + rank_error
        assert np.mean(values <= quantile) >= level - rank_error


def test_column_profile(spark, data_dir):
    query = f"""WITH {sql.BOTH_SIDES} SELECT side, feature, list(v) FILTER (v IS NOT NULL) AS present
                FROM {sql.cells("both_sides", keep="side")} GROUP BY ALL"""
    exact = index_by_key(run_sql(query, data_dir), "side", "feature")
    rows = index_by_key(
        approximate.approx_column_profile(spark, data_dir), "side", "feature"
    )
    assert rows.keys() == exact.keys()
    for key, row in rows.items():
        values = exact[key]["present"] or []
        assert row["n_values"] == len(values)
        assert (row["min_value"], row["max_value"]) == (
            min(values, default=None),
            max(values, default=None),
        )
        assert row["n_distinct"] == approx(len(set(values)), rel=0.03)
        assert_quantiles(row, {"p25": 0.25, "p50": 0.5, "p75": 0.75}, values, 0.002)


def test_quartiles_stay_within_rank_error_across_input_sizes(spark):
    sizes = [1, 2, 251, 437, 499, 751, 1499, 3001, 4293, 20_000]
    columns = {f"first_{size}": size for size in sizes}
    df = spark.range(0, max(sizes), 1, 3).selectExpr(
        *[f"IF(id < {n}, id, NULL) AS {c}" for c, n in columns.items()]
    )
    for row in to_records(
        operators.approx_column_profile(df, df.repartition(7), list(columns))
    ):
        assert_quantiles(
            row,
            {"p25": 0.25, "p50": 0.5, "p75": 0.75},
            list(range(columns[row["feature"]])),
            0.002,
        )


def test_weekly_ks(spark, data_dir):
    query = f"WITH {sql.log_comparison_ctes(sql.WEEK, sql.NUMERIC_FEATURES)} SELECT g, feature, n_values, ks FROM compared"
    exact = index_by_key(run_sql(query, data_dir), "g", "feature")
    rows = index_by_key(
        approximate.approx_ks_drift(spark, data_dir), "week_start", "feature"
    )
    assert rows.keys() == exact.keys()
    for key, row in rows.items():
        assert (row["n_values"], row["statistic"]) == (
            exact[key]["n_values"],
            approx(exact[key]["ks"], abs=0.01),
        )
        assert row["drift_detected"] == ((row["statistic"] or 0) > 0.1)


def test_roc_auc_per_model(spark, data_dir):
    query = f"""
        WITH {sql.PREDICTIONS},
        scores AS (SELECT month_start, defaulted, m.model_version, 1 / (1 + exp(-({sql.LOG_ODDS}))) AS prob
                   FROM predictions, model_registry m WHERE defaulted IS NOT NULL AND {sql.HAS_ALL_FEATURES})
        FROM {sql.auc("scores", "month_start, model_version")}"""
    exact = index_by_key(run_sql(query, data_dir), "month_start", "model_version")
    rows = index_by_key(
        approximate.approx_roc_auc(spark, data_dir), "month_start", "model_version"
    )
    assert rows.keys() == exact.keys()
    for key, row in rows.items():
        assert (row["n_positive"], row["n_positive"] + row["n_negative"]) == (
            exact[key]["positives"],
            exact[key]["n"],
        )
        assert row["roc_auc"] == approx(exact[key]["auc"], abs=0.002)


def test_roc_auc_with_tightly_clustered_scores(spark):
    scores_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "int(id % 7 = 0) AS y", "0.5 + (randn(1) + y) * 1e-9 AS p"
    )
    exact = roc_auc(aggregate_by_score(scores_df, "p", "y")).first().roc_auc
    assert operators.approx_roc_auc(scores_df, "p", "y", []).first().roc_auc == approx(
        exact, abs=0.002
    )


def test_monthly_quantiles_use_bounded_persisted_summaries(
    spark, data_dir, empty, outputs
):
    unpivot_sql = sql.cells(
        "prediction_log",
        sql.NUMERIC_FEATURES,
        f"{sql.MONTH} AS month_start, {sql.DAY} AS log_date",
    )
    query = f"""SELECT month_start, feature, list(v) FILTER (v IS NOT NULL) AS present,
                       count(DISTINCT log_date) FILTER (v IS NOT NULL) AS n_days FROM {unpivot_sql} GROUP BY ALL"""
    exact = index_by_key(run_sql(query, data_dir), "month_start", "feature")
    approx_monthly_quantiles(spark, data_dir, outputs.root)

    rows = index_by_key(
        approx_monthly_quantiles(spark, empty, outputs.root), "month_start", "feature"
    )

    assert rows.keys() == exact.keys()
    for key, row in rows.items():
        assert (row["n_values"], row["n_days"]) == (
            len(exact[key]["present"] or []),
            exact[key]["n_days"],
        )
        assert_quantiles(
            row, {"p05": 0.05, "p50": 0.5, "p95": 0.95}, exact[key]["present"], 0.005
        )
    summaries = to_records(outputs.history("daily_quantiles", "month_start").read())
    assert (
        max(len(summary["points"] or []) for summary in summaries)
        == operators.SUMMARY_POINTS
    )


def test_empty_tables(spark, empty):
    profile = (
        approximate.approx_column_profile(spark, empty)
        .drop("side", "feature")
        .collect()
    )
    assert [tuple(row) for row in profile] == [
        (0, None, None, None, None, None, 0)
    ] * 12
    assert (
        approximate.approx_ks_drift(spark, empty).count()
        == approximate.approx_roc_auc(spark, empty).count()
        == 0
    )
