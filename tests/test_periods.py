"""Tests for periodic monitors: single-period runs, saved state, calendar chunks and reruns on changed input."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pytest import approx

from plumbline.credit import CREDIT
from plumbline.functions.periods import start_of_week
from plumbline.jobs import daily, daily_sql, periodic, periodic_sql
from plumbline.operators.predictions import filter_by_week
from plumbline.plans import chunks, chunks_sql
from plumbline.plans import shared_sql as sql
from plumbline.plans.inputs import Inputs
from tests import brute_force, odd_tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    query_matrix,
    explain_plan,
    to_records,
    run_sql,
)

NEW_YEAR = date(2025, 1, 1)

PERIOD_STARTS = {
    "hour": lambda timestamp: timestamp.replace(minute=0, second=0, microsecond=0),
    "day": lambda timestamp: timestamp.date(),
    "week": lambda timestamp: start_of_week(timestamp.date()),
}


def write_filtered_log(directory, predicate) -> str:
    tables = odd_tables.dirty()
    log = [row for row in tables["prediction_log"] if predicate(row)]
    return odd_tables.write_tables(
        directory, {"baseline_scores": tables["baseline_scores"], "prediction_log": log}
    )


def features_by_period(data_dir: str, period: str) -> dict:
    groups = defaultdict(list)
    for row in to_records(
        run_sql("FROM prediction_log ORDER BY logged_at, prediction_id", data_dir)
    ):
        groups[PERIOD_STARTS[period](row["logged_at"])].append(
            [row[name] for name in CREDIT.names]
        )
    return {start: np.array(rows, float) for start, rows in groups.items()}


def reference_reconstruction(data_dir: str):
    """Return a function that computes mean PCA reconstruction error, along with the baseline control limits."""
    baseline = query_matrix(
        f"SELECT {sql.FEATURE_LIST} FROM baseline_scores ORDER BY row_id", data_dir
    )
    pca = brute_force.Pca(baseline)

    def compute_mean_error(rows: np.ndarray) -> float:
        return np.linalg.norm(pca.residuals(rows), axis=1).mean()

    baseline_errors = [
        compute_mean_error(chunk) for chunk in brute_force.split_into_chunks(baseline)
    ]
    return compute_mean_error, [
        max(np.mean(baseline_errors) + sign * 3 * np.std(baseline_errors), 0)
        for sign in (-1, 1)
    ]


def test_weekly_run_uses_saved_state_without_baseline(spark, dirty, tmp_path, outputs):
    rows = index_by_key(
        periodic.saved_state_weekly_run(spark, dirty, outputs.root),
        "week_start",
        "monitor",
        "chunk_index",
    )

    compute_mean_error, limits = reference_reconstruction(dirty)
    expected = {
        (week, "reconstruction_error", chunk_index): [
            len(chunk),
            compute_mean_error(chunk),
            *limits,
        ]
        for week, features in features_by_period(dirty, "week").items()
        for chunk_index, chunk in enumerate(brute_force.split_into_chunks(features))
    }
    estimates_sql = f"""
        WITH RECURSIVE {sql.CALIBRATED_PROBABILITIES}, {sql.AUC_LIMITS},
        cut AS {sql.chunked("calibrated", "logged_at, prediction_id", "week_start")}
        SELECT week_start, chunk_index, n, auc, lower_threshold, upper_threshold
        FROM {sql.auc("cut", "week_start, chunk_index", "q")}, auc_limits"""
    for week, chunk_index, *metrics in (
        row.values() for row in to_records(run_sql(estimates_sql, dirty))
    ):
        expected[week, "estimated_auc", chunk_index] = metrics
    assert rows.keys() == expected.keys()
    for key, row in rows.items():
        assert [
            row["n_rows"],
            row["figure"],
            row["lower_threshold"],
            row["upper_threshold"],
        ] == approx(expected[key])

    log_only_dir = odd_tables.write_tables(
        tmp_path / "log", {"prediction_log": odd_tables.dirty()["prediction_log"]}
    )
    week_df = periodic.saved_state_weekly_run(
        spark.newSession(), log_only_dir, outputs.root, NEW_YEAR
    )
    assert_same_rows(
        week_df,
        [row for row in rows.values() if row["week_start"] == start_of_week(NEW_YEAR)],
    )
    assert (
        outputs.history("weekly_chunk_checks", "week_start").read().count()
        == len(rows)
        > week_df.count()
        > 0
    )


def test_week_filter_is_pushed_down_to_scan(spark, dirty):
    plan = explain_plan(filter_by_week(Inputs(spark, dirty).log(), CREDIT, NEW_YEAR))
    assert (
        "GreaterThanOrEqual(logged_at,2024-12-" in plan
        and "LessThan(logged_at,2025-01-" in plan
    )


@pytest.mark.parametrize(
    ("job", "definition", "period"),
    [
        (
            periodic.weekly_estimate_run,
            periodic_sql.WEEKLY_ESTIMATE_RUN,
            "week_start = '2025-02-10'",
        ),
        (
            periodic.monthly_performance_audit,
            periodic_sql.MONTHLY_PERFORMANCE_AUDIT,
            "month_start = '2025-02-01'",
        ),
        (
            periodic.month_end_audit_run,
            periodic_sql.MONTH_END_AUDIT_RUN,
            "run_month = '2025-02-01'",
        ),
    ],
    ids=["week", "month", "month_end"],
)
def test_single_period_run_matches_filtered_full_run(
    spark, sample, job, definition, period
):
    expected = run_sql(f"FROM ({definition}) WHERE {period}", sample)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, sample, None, date(2025, 2, 13)), expected)


@pytest.mark.parametrize("period", ["day", "week", "hour"])
def test_calendar_chunk_metrics_match_reference(spark, dirty, period):
    metrics_df = chunks.calendar_chunk_monitors(spark, dirty, period)
    rows = index_by_key(metrics_df, metrics_df.columns[0], "column_name", "metric")

    baseline = query_matrix(f"SELECT {sql.FEATURE_LIST} FROM baseline_scores", dirty)
    compute_mean_error, limits = reference_reconstruction(dirty)
    upper_thresholds = {
        (row["feature"], metric): row["upper_threshold"]
        for metric, query in (("ks", chunks_sql.CHUNK_KS), ("js", chunks_sql.CHUNK_JS))
        for row in to_records(run_sql(query, dirty))
    }
    periods = features_by_period(dirty, period)
    assert len(rows) == 13 * len(periods)
    for start, features in periods.items():
        expected = {
            ("all", "reconstruction_error"): [compute_mean_error(features), *limits]
        }
        for name, baseline_values, current_values in zip(
            CREDIT.names, baseline.T, features.T, strict=True
        ):
            distances = brute_force.distances(baseline_values, current_values)
            expected[name, "ks"] = [distances["ks"], None, upper_thresholds[name, "ks"]]
        js_base2 = distances["jensen_shannon"] and distances[
            "jensen_shannon"
        ] / np.sqrt(np.log(2))
        expected["education", "js"] = [
            js_base2,
            None,
            upper_thresholds["education", "js"],
        ]
        for key, expected_values in expected.items():
            assert list(rows[start, *key].values())[3:7] == approx(
                [len(features), *expected_values]
            )


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (daily.daily_quality_backfill, daily_sql.DAILY_QUALITY_BACKFILL),
        (daily.daily_drift_backfill, daily_sql.DAILY_DRIFT_BACKFILL),
    ],
    ids=["quality", "drift"],
)
def test_backfill_returns_only_days_still_in_log(
    spark, dirty, tmp_path, outputs, job, definition
):
    job(spark, dirty, outputs.root)
    filtered_dir = write_filtered_log(
        tmp_path / "data", lambda row: row["logged_at"].date() >= NEW_YEAR
    )
    assert_same_rows(
        job(spark, filtered_dir, outputs.root), run_sql(definition, filtered_dir)
    )


def test_partial_day_replaces_stored_summary_only_when_requested(
    spark, tmp_path, outputs, caplog
):
    def run_and_count_ages(subdir: str, rows_per_day: list[int], days=None) -> int:
        timestamps = [
            odd_tables.START + timedelta(days=day)
            for day, n in enumerate(rows_per_day)
            for _ in range(n)
        ]
        log = [
            {"prediction_id": id, "logged_at": timestamp, "age": 30}
            for id, timestamp in enumerate(timestamps)
        ]
        data_dir = odd_tables.write_tables(tmp_path / subdir, {"prediction_log": log})
        quantiles_df = periodic.approx_monthly_quantiles(
            spark, data_dir, outputs.root, days
        )
        return index_by_key(quantiles_df, "feature")["age"]["n_values"]

    assert run_and_count_ages("whole", [50, 20]) == 70
    assert run_and_count_ages("stray", [1, 25]) == 75
    assert "partly left the log" in caplog.text
    assert run_and_count_ages("corrected", [1, 99], [odd_tables.START.date()]) == 26
