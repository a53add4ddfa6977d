"""Tests for serving models from the training job and auditing scores across model versions."""

import json
from unittest.mock import Mock

import numpy as np
import pytest
from pytest import approx

from plumbline.credit import CREDIT, RELEASE_AUC
from plumbline.jobs import scoring, training
from plumbline.jobs.production import serve_to_alert_run
from plumbline.jobs.production_sql import SERVE_TO_ALERT_RUN
from plumbline.plans.performance import model_quality_gate
from plumbline.plans.performance_sql import MODEL_QUALITY_GATE
from plumbline.streaming.ingest import score_requests_stream
from tests import brute_force, odd_tables
from tests.odd_tables import APPLICANT, START, write_table, write_tables
from tests.support import assert_same_rows, index_by_key, to_records, run_sql
from tests.test_training import LOW_RISK


def make_request(request_id: int, features: dict, day: int = 28) -> dict:
    return {
        "request_id": request_id,
        "received_at": START.replace(day=day),
        "body": json.dumps(features),
    }


REQUESTS = [
    make_request(1, LOW_RISK),
    make_request(1, LOW_RISK),
    make_request(2, {**APPLICANT, "pay_delay": 6}),
    make_request(3, {}),
]


def test_trained_model_is_served_logged_and_reported(
    spark, tmp_path, outputs, monkeypatch
):
    requests_dir = write_tables(tmp_path / "requests", {"scoring_requests": REQUESTS})
    history = odd_tables.dirty()["credit_history"]
    data_dir = write_tables(
        tmp_path / "all", {"scoring_requests": REQUESTS, "credit_history": history}
    )

    responses = index_by_key(
        scoring.train_and_serve_model(spark, data_dir, outputs.root), "request_id"
    )

    train_pdf = (
        training.baseline_table(training.get_release_outputs(outputs), CREDIT)
        .read()
        .toPandas()
    )
    reference = brute_force.Logistic(
        train_pdf[CREDIT.names].to_numpy(), train_pdf[CREDIT.label].to_numpy()
    )
    assert [responses[request_id]["risk_level"] for request_id in (1, 2, 3)] == [
        "LOW",
        "HIGH",
        None,
    ]
    assert responses[1]["prob"] == approx(
        reference.predict(np.array([[*LOW_RISK.values()]]))[0], abs=1e-4
    )
    status = training.model_status(spark, outputs.root).first()
    assert status.roc_auc_train >= RELEASE_AUC
    assert {
        (row["model_version"], row["roc_auc_train"]) for row in responses.values()
    } == {("trained-1", status[2])}

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(training, "metadata_table", Mock(side_effect=OSError("stopped")))
        training.train_and_publish_model(spark, data_dir, outputs.root)
    with pytest.raises(LookupError, match="trained-2"):
        scoring.score_requests_job(spark, requests_dir, outputs.root, "trained-2")
    streamed_df = score_requests_stream(
        spark, requests_dir, model_version="trained", model_dir=outputs.root
    )
    assert {row["model_version"] for row in to_records(streamed_df)} == {"trained-1"}

    assert (
        scoring.train_and_serve_model(spark, data_dir, outputs.root)
        .first()
        .model_version
        == "trained-3"
    )
    assert training.load_published_model(outputs, "trained-1").features == CREDIT.names
    logged_requests = index_by_key(
        scoring.request_log(outputs, CREDIT).read(), "request_id"
    )
    assert logged_requests.keys() == {1, 2}
    assert (
        logged_requests[1].items()
        >= {
            **LOW_RISK,
            "prob": responses[1]["prob"],
            "model_version": "trained-1",
        }.items()
    )


def test_production_pipeline_monitors_all_stored_requests_without_duplicate_alerts(
    spark, tmp_path, outputs
):
    tables = {
        name: odd_tables.dirty()[name] for name in ("baseline_scores", "model_registry")
    }
    new_requests = [
        make_request(4, APPLICANT),
        make_request(5, {}, day=29),
        make_request(6, {}, day=31),
    ]
    first_dir, second_dir, combined_dir = (
        write_tables(
            tmp_path / str(len(requests)), {**tables, "scoring_requests": requests}
        )
        for requests in (REQUESTS, new_requests, REQUESTS + new_requests)
    )
    serve_to_alert_run(spark, first_dir, outputs.root)

    daily_summaries = to_records(
        serve_to_alert_run(spark, second_dir, outputs.root).orderBy("log_date")
    )

    assert_same_rows(daily_summaries, run_sql(SERVE_TO_ALERT_RUN, combined_dir))
    assert [
        (row["n_scored"], row["drift_text"], row["share_text"])
        for row in daily_summaries
    ] == [
        (3, "6/6", "100%"),
        (0, "0/6", "0%"),
        (0, "0/6", "0%"),
    ]
    alerts = index_by_key(
        outputs.journal("production_alerts", ["period_start", "monitor"]).read(),
        "period_start",
        "monitor",
    )
    assert len(alerts) == 1 + daily_summaries[0]["week_alert"]


def test_quality_gate_handles_many_models(spark, tmp_path):
    tables = odd_tables.dirty()
    models = [
        {
            **tables["model_registry"][n % 4],
            "model_version": f"v{n}",
            "intercept": n / 300,
        }
        for n in range(1001)
    ]
    write_table(tmp_path, "model_registry", models)
    write_table(tmp_path, "credit_history", tables["credit_history"][:30])
    gate_results = to_records(model_quality_gate(spark, str(tmp_path)))
    assert len(gate_results) == 1001
    assert_same_rows(gate_results, run_sql(MODEL_QUALITY_GATE, tmp_path))


def test_score_audit_writes_mismatches(spark, dirty, outputs):
    daily_audits = to_records(scoring.logged_score_audit(spark, dirty, outputs.root))
    mismatches = index_by_key(
        outputs.snapshot("score_mismatches").read(), "prediction_id"
    )
    assert len(mismatches) == sum(audit["n_mismatched"] for audit in daily_audits) > 0
    assert all(
        abs(row["prob"] - row["expected_score"]) > 0.0001 for row in mismatches.values()
    )
