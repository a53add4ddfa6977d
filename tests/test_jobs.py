"""Tests for batch job outputs, failure handling and idempotency."""

import json
import math
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from plumbline.credit import CREDIT
from plumbline.jobs import (
    checks,
    checks_sql,
    daily,
    daily_sql,
    dashboard,
    extended,
    fitting,
    periodic,
    scoring,
)
from plumbline.jobs.fitting_sql import MONITOR_WITH_SAVED_LIMITS
from plumbline.jobs.training import baseline_table, get_release_outputs
from plumbline.plans import shared_sql as sql
from plumbline.plans.inputs import DAY, MONTH, WEEK, Inputs
from plumbline.plans.performance_sql import CLASS_REPORT, PR_CURVE
from tests import brute_force, odd_tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    query_matrix,
    to_records,
    run_sql,
)

CALM_DAY = date(2025, 1, 20)
DRIFTED_DAY = date(2025, 3, 9)


def run_twice(job, spark, data_dir, outputs):
    job(spark, data_dir, outputs.root)
    return job(spark, data_dir, outputs.root)


def count(query: str, data_dir: str) -> int:
    return run_sql(query, data_dir).num_rows


def test_requests_are_logged_or_quarantined_exactly_once(spark, dirty, outputs):
    responses = index_by_key(
        run_twice(scoring.score_requests_job, spark, dirty, outputs), "request_id"
    )
    logged = index_by_key(scoring.request_log(outputs, CREDIT).read(), "request_id")
    rejected = index_by_key(
        outputs.journal("rejected_requests", ["request_id"]).read(), "request_id"
    )

    assert {
        **dict.fromkeys(logged, "scored"),
        **dict.fromkeys(rejected, "rejected"),
    } == {key: row["status"] for key, row in responses.items()}
    assert not logged.keys() & rejected.keys()
    for key, row in logged.items():
        assert (row[DAY], row["prob"]) == (
            row["received_at"].date(),
            responses[key]["prob"],
        )
    for key, (body, errors) in enumerate(odd_tables.REQUEST_BODIES.items()):
        assert not errors or (rejected[key]["body"], rejected[key]["errors"]) == (
            body,
            errors,
        )


def test_valid_requests_are_stored_with_typed_columns(spark, dirty, outputs):
    validated_df = scoring.validate_requests(spark, dirty, outputs.root)
    valid_requests = index_by_key(
        outputs.journal("valid_requests", ["request_id"]).read(), "request_id"
    )
    assert len(valid_requests) == validated_df.where("is_valid").count()
    assert_same_rows(
        [{name: valid_requests[0][name] for name in CREDIT.names}],
        [odd_tables.APPLICANT],
    )


def test_service_log_lines_are_ingested_or_quarantined_exactly_once(
    spark, dirty, outputs
):
    run_twice(scoring.ingest_service_log, spark, dirty, outputs)
    lines = odd_tables.dirty()["service_log_lines"]
    rejected = [
        line for line in lines if odd_tables.LOG_LINES[line["raw_line"]] == "rejected"
    ]
    assert_same_rows(outputs.journal("rejected_lines", ["line_id"]).read(), rejected)
    assert outputs.journal("service_log", ["line_id"], DAY).read().count() == 5


def test_drift_check_replaces_json_summary(spark, sample, dirty, outputs):
    checks.drift_check_job(spark, sample, outputs.root)
    summary = checks.drift_check_job(spark, dirty, outputs.root).first()

    (summary_path,) = Path(outputs.path("drift_summary/version=2")).glob("*.json")
    assert json.loads(summary_path.read_text()) == summary.asDict()
    drift_df = (
        outputs.snapshot("column_drift").read().select("feature", "drift_detected")
    )
    assert dict(drift_df.collect()) == summary.drift_by_column
    quality = index_by_key(outputs.snapshot("data_quality").read(), "side")
    n_distinct = count(
        f"SELECT DISTINCT {', '.join(map(sql.finite, sql.FEATURES))} FROM prediction_log",
        dirty,
    )
    assert (quality["baseline"]["n_rows"], quality["current"]["duplicate_rows"]) == (
        1201,
        1370 - n_distinct,
    )
    daily_quality = run_sql(daily_sql.DAILY_QUALITY_BACKFILL, dirty)
    for name in ("n_rows", "missing_cells", "invalid_cells"):
        assert quality["current"][name] == sum(daily_quality[name].to_pylist())


@pytest.mark.parametrize(
    "job", [checks.drift_check_job, checks.monitor_status, checks.train_to_monitor_run]
)
def test_drift_check_fails_on_missing_feature_column(
    spark, dirty, tmp_path, outputs, job
):
    inputs = Inputs(spark, dirty)
    inputs.baseline().write.parquet(str(tmp_path / "baseline_scores.parquet"))
    inputs.history().write.parquet(str(tmp_path / "credit_history.parquet"))
    inputs.log().drop("pay_amt").write.parquet(str(tmp_path / "prediction_log.parquet"))
    with pytest.raises(ValueError, match="pay_amt"):
        job(spark, str(tmp_path), outputs.root)
    assert not checks.drift_summary_table(outputs).exists()


def test_train_to_monitor_run_uses_trained_model_and_baseline(
    spark, dirty, tmp_path, outputs, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            checks, "publish_drift_check", Mock(side_effect=OSError("stopped"))
        )
        checks.train_to_monitor_run(spark, dirty, outputs.root)
    assert not checks.estimate_summary_table(outputs).exists()
    first_baseline = to_records(
        baseline_table(get_release_outputs(outputs), CREDIT).read()
    )

    (row,) = to_records(checks.train_to_monitor_run(spark, dirty, outputs.root))

    baseline_df = baseline_table(get_release_outputs(outputs), CREDIT).read()
    assert_same_rows(baseline_df, first_baseline, tolerance=1e-6)
    train_data = baseline_df.select(*CREDIT.names, CREDIT.label).toPandas().to_numpy()
    model = brute_force.Logistic(train_data[:, :-1], train_data[:, -1])
    current = to_records(
        run_sql(f"FROM prediction_log WHERE {sql.HAS_ALL_FEATURES}", dirty)
    )
    scores = model.predict(
        np.array([[record[name] for name in CREDIT.names] for record in current])
    )
    tables = {
        "baseline_scores": to_records(
            baseline_df.withColumnRenamed("record_id", "row_id")
        ),
        "prediction_log": [
            {**record, "prob": score}
            for record, score in zip(current, scores, strict=True)
        ],
    }
    expected_sql = f"""
        SELECT {len(train_data)} AS n_train, {len(current)} AS n_current, chunks, number_of_drifted_columns,
               dataset_drift_detected, e.* EXCLUDE (chunks)
        FROM ({checks_sql.DRIFT_CHECK_JOB}), ({checks_sql.PERFORMANCE_ESTIMATE_JOB}) e"""
    assert_same_rows(
        [row], run_sql(expected_sql, odd_tables.write_tables(tmp_path / "pair", tables))
    )
    assert row["chunks"] == math.ceil(len(current) / 200)


def test_extended_monitoring_metrics_match_reference(spark, data_dir):
    columns = f"{sql.FEATURE_LIST}, {sql.finite('prob')}"
    baseline = query_matrix(f"SELECT {columns} FROM baseline_scores", data_dir)
    log = query_matrix(
        f"SELECT {columns} FROM prediction_log ORDER BY logged_at, prediction_id",
        data_dir,
    )
    positive_class_metrics = index_by_key(
        run_sql(CLASS_REPORT, data_dir), "side", "label"
    )["baseline", 1]
    errors = np.linalg.norm(
        brute_force.Pca(baseline[:, :6]).residuals(log[:, :6]), axis=1
    )
    expected = {
        ("classification", name): positive_class_metrics[name]
        for name in ("precision", "recall", "f1")
    }
    expected["column_drift", "missing_share"] = np.mean(~np.isfinite(log[:, :6]))
    expected["multivariate", "reconstruction_error"] = max(
        chunk.mean() for chunk in brute_force.split_into_chunks(errors)
    )
    distances_sql = f"WITH {sql.log_comparison_ctes(None, ['prob', 'pay_delay', 'bill_amt', 'age'])} FROM compared"
    for row in to_records(run_sql(distances_sql, data_dir)):
        expected[
            "target_drift" if row["feature"] == "prob" else "column_drift",
            row["feature"],
        ] = row["scaled"]
    max_ks_sql = f"""WITH {sql.CHUNKED_LOG}, {sql.log_comparison_ctes("chunk_index", log="chunked_log")}
                  SELECT feature, max(ks) AS ks FROM compared GROUP BY ALL"""
    expected.update(
        {
            ("univariate", row["feature"]): row["ks"]
            for row in to_records(run_sql(max_ks_sql, data_dir))
        }
    )

    metrics_df = extended.extended_monitoring_job(spark, data_dir)

    assert len(expected) == 15
    assert_same_rows(
        metrics_df,
        [
            {"report": key[0], "item": key[1], "figure": value}
            for key, value in expected.items()
        ],
    )


def test_failed_multivariate_report_is_cleared_without_affecting_others(
    spark, degenerate, dirty, outputs, monkeypatch
):
    extended.extended_monitoring_job(spark, degenerate, outputs.root)
    assert outputs.snapshot("multivariate_drift").read().count() > 0
    monkeypatch.setattr(
        extended.ReconstructionModel,
        "fit",
        Mock(side_effect=ArithmeticError("no convergence")),
    )
    metrics = index_by_key(
        extended.extended_monitoring_job(spark, dirty, outputs.root), "report", "item"
    )

    assert [key for key, row in metrics.items() if row["figure"] is None] == [
        ("multivariate", "reconstruction_error")
    ]
    status = outputs.snapshot("multivariate_status", "json").read().first()
    assert not status.succeeded and "no convergence" in status.error
    assert outputs.snapshot("univariate_drift").read().count() == 7 * 6
    assert outputs.snapshot("multivariate_drift").read().count() == 0


def test_daily_run_replaces_only_its_own_partition(spark, dirty, outputs):
    for day in (DRIFTED_DAY, CALM_DAY, DRIFTED_DAY):
        daily.daily_monitor_run(spark, dirty, outputs.root, day)

    history = index_by_key(
        outputs.history("daily_checks", "run_day").read(), "run_day", "column_name"
    )
    assert len(history) == 2 * 7
    assert (
        history[CALM_DAY, "age"]["n_rows"],
        history[CALM_DAY, "age"]["distance"],
    ) == (0, None)
    for day, drifted in ((DRIFTED_DAY, True), (CALM_DAY, False)):
        assert (
            outputs.snapshot(f"daily_summaries/{day}", "json")
            .read()
            .first()
            .dataset_drift_detected
            is drifted
        )
        assert (
            outputs.snapshot(f"daily_alerts/{day}", "json", "run_day date")
            .read()
            .count()
            == drifted
        )


def test_late_row_restatement_idempotently_replaces_affected_partitions(
    spark, dirty, outputs
):
    restated_df = run_twice(daily.late_row_restatement, spark, dirty, outputs)

    assert_same_rows(restated_df, run_sql(daily_sql.LATE_ROW_RESTATEMENT, dirty))
    history_df = outputs.history("restated_daily_drift", DAY).read()
    expected = run_sql(daily_sql.DAILY_DRIFT_BACKFILL, dirty)
    assert_same_rows(history_df.select(*expected.column_names), expected)
    late_days, all_days = (
        {f"{DAY}={row[DAY]}" for row in df.collect()}
        for df in (restated_df, history_df)
    )
    on_time_partitions, late_partitions = (
        {
            path.name
            for path in Path(outputs.path(f"restated_daily_drift/version={n}")).glob(
                f"{DAY}=*"
            )
        }
        for n in (3, 4)
    )
    assert late_partitions == late_days < all_days
    assert on_time_partitions == all_days - late_days


def test_alert_feed_is_idempotent(spark, dirty, outputs):
    alerts_df = run_twice(daily.alert_feed, spark, dirty, outputs)
    assert_same_rows(
        outputs.journal("alert_outbox", [DAY, "monitor", "item"]).read(), alerts_df
    )


def test_weekly_estimate_run_is_idempotent(spark, dirty, outputs):
    weekly_df = run_twice(periodic.weekly_estimate_run, spark, dirty, outputs)
    assert_same_rows(
        outputs.history("weekly_estimates", WEEK).read().select(*weekly_df.columns),
        weekly_df,
    )
    assert_same_rows(
        outputs.journal("weekly_alerts", [WEEK]).read(),
        weekly_df.where("alert_detected"),
    )


def test_monthly_audit_writes_detail_tables(spark, dirty, outputs):
    audit_df = run_twice(periodic.monthly_performance_audit, spark, dirty, outputs)
    assert_same_rows(
        outputs.history("monthly_audit", MONTH).read().select(*audit_df.columns),
        audit_df,
    )
    pr_curve = run_sql(PR_CURVE, dirty)
    assert_same_rows(
        outputs.history("monthly_pr_curve", MONTH)
        .read()
        .select(*pr_curve.column_names),
        pr_curve,
    )
    assert (
        outputs.history("monthly_roc_curve", MONTH).read().count() == pr_curve.num_rows
    )
    for name in ("monthly_confusion", "monthly_class_separation"):
        totals_df = outputs.history(name, MONTH).read().groupBy(MONTH).sum("n_rows")
        assert dict(totals_df.collect()) == dict(
            audit_df.select(MONTH, "n_labelled").collect()
        )


def test_saved_limits_work_without_baseline(spark, dirty, tmp_path, outputs):
    fitting.fit_monitor_limits(spark, dirty, outputs.root)
    log_only_dir = odd_tables.write_tables(
        tmp_path / "log", {"prediction_log": odd_tables.dirty()["prediction_log"]}
    )
    result_df = fitting.monitor_with_saved_limits(
        spark.newSession(), log_only_dir, outputs.root
    )
    assert_same_rows(result_df, run_sql(MONITOR_WITH_SAVED_LIMITS, dirty))


def test_malformed_reports_are_quarantined(spark, dirty, outputs):
    dashboard.dashboard_status(spark, dirty, outputs.root)
    malformed_reports = run_sql(
        f"FROM report_archive WHERE NOT {sql.is_json_object('body')}", dirty
    )
    assert_same_rows(outputs.snapshot("unreadable_reports").read(), malformed_reports)
