"""Tests for operators and job steps using a model that shares no column names with the credit model."""

import pytest
from pyspark.sql import DataFrame
from pytest import approx

from plumbline import Feature, ModelSpec
from plumbline.jobs.checks import (
    publish_drift_check,
    publish_estimate,
    read_published_status,
)
from plumbline.jobs.daily import daily_alerts
from plumbline.jobs.extended import publish_extended_reports
from plumbline.jobs.training import publish_model
from plumbline.operators.drift import Thresholds, detect_drift_by_distance
from plumbline.operators.estimation import AucEstimator
from tests.support import index_by_key

CHURN_SPEC = ModelSpec(
    features=(
        Feature("tenure", minimum=0),
        Feature("value"),
        Feature("plan", whole=True, categorical=True),
    ),
    score="churn_risk",
    label="churned",
    baseline_id="record_id",
    prediction_id="visit",
    logged_at="seen_at",
    chunk_size=500,
)


def make_customers(spark, seed: int, tenure_shift: float) -> DataFrame:
    """Generate two days of customers, one region per day, with tenure uniform over 10 years (shifted in region 1)."""
    return (
        spark.range(0, 8000, 1, 2)
        .selectExpr(
            "id",
            "id DIV 4000 AS region",
            "int(id % 3) AS plan",
            f"randn({seed}) AS value",
        )
        .selectExpr("*", f"10 * rand({seed + 10}) + region * {tenure_shift} AS tenure")
        .selectExpr(
            "*",
            "1 / (1 + exp(tenure - 5)) AS churn_risk",
            "timestamp_seconds(id * 21.6) AS seen_at",
        )
        .selectExpr("*", f"int(rand({seed + 20}) < churn_risk) AS churned")
    )


@pytest.fixture(scope="module")
def sides(spark) -> tuple[DataFrame, DataFrame]:
    baseline_df = (
        make_customers(spark, 100, 0)
        .withColumnRenamed("id", "record_id")
        .drop("seen_at")
    )
    return baseline_df, make_customers(spark, 200, 1.5).withColumnRenamed(
        "id", "visit"
    ).drop("churned")


@pytest.mark.parametrize(("distance", "drifted"), [(0.2, [(1, "tenure")]), (0.7, [])])
def test_drift_detection_with_custom_grouping_and_threshold(sides, distance, drifted):
    drift_df = detect_drift_by_distance(
        *sides,
        CHURN_SPEC.names,
        CHURN_SPEC.categorical,
        ["region"],
        Thresholds(distance=distance),
    )
    assert (
        list(index_by_key(drift_df.filter("drift_detected"), "region", "feature"))
        == drifted
    )


def test_training_checks_and_status(sides, outputs):
    holdout_auc = publish_model(sides[0], CHURN_SPEC, outputs).first().roc_auc
    publish_drift_check(*sides, CHURN_SPEC, outputs)
    assert (
        publish_estimate(AucEstimator.fit(sides[0], CHURN_SPEC), sides[1], outputs)
        .first()
        .chunks
        == 16
    )

    status = index_by_key(read_published_status(outputs), "feature")
    assert [name for name, row in status.items() if row["status"] == "DRIFTED"] == [
        "tenure"
    ]
    assert (status["plan"]["drift_text"], status["plan"]["share_text"]) == (
        "1/3",
        "33%",
    )
    assert status["plan"]["estimated_auc"] == approx(holdout_auc, abs=0.02)


def test_extended_reports_and_alerts(sides, outputs):
    metrics = index_by_key(
        publish_extended_reports(*sides, CHURN_SPEC, ["tenure"], outputs),
        "report",
        "item",
    )
    assert metrics["column_drift", "tenure"]["figure"] == approx(
        0.75 / (100 / 12) ** 0.5, abs=0.04
    )
    assert all(row["figure"] is not None for row in metrics.values())
    alerts = daily_alerts(*sides, CHURN_SPEC).filter("monitor = 'drift'").collect()
    assert {(row.log_date.day, row.item) for row in alerts} == {
        (2, "tenure"),
        (2, "churn_risk"),
    }
