import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit
from pytest import approx

from plumbline.credit import CREDIT, RELEASE_AUC
from plumbline.jobs import training as jobs
from plumbline.operators.frames import create_local_df
from plumbline.operators.scoring import predict
from plumbline.operators.training import fit_classifier, stratified_split
from plumbline.plans import modelling
from plumbline.plans import shared_sql as sql
from plumbline.plans.inputs import Inputs
from plumbline.sources.models import load_model
from tests import brute_force
from tests.odd_tables import APPLICANT
from tests.support import index_by_key, query_matrix, to_records, run_sql

LOW_RISK = {
    "age": 30,
    "limit_bal": 500000.0,
    "pay_delay": -1,
    "bill_amt": 10000.0,
    "pay_amt": 50000.0,
    "education": 1,
}


@pytest.fixture(params=["sample", "dirty"])
def trainable_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_valid_records(data_dir: str) -> tuple[list[int], np.ndarray, np.ndarray]:
    matrix = query_matrix(
        f"SELECT record_id, {sql.FEATURE_LIST}, defaulted FROM {sql.TRAINABLE}",
        data_dir,
    )
    return matrix[:, 0].astype(int).tolist(), matrix[:, 1:-1], matrix[:, -1]


def test_split_is_exact_per_class_and_independent_of_ids_and_features(spark, data_dir):
    ids, features, labels = load_valid_records(data_dir)
    rows = index_by_key(modelling.stratified_split(spark, data_dir), "record_id")
    assert sorted(rows) == sorted(ids)
    is_test = np.array([rows[record_id]["split"] == "test" for record_id in ids])
    for label in (0, 1):
        assert is_test[labels == label].sum() == round(0.2 * np.sum(labels == label))
    for values in [np.array(ids), *features.T]:
        assert is_test[values <= np.median(values)].mean() == approx(
            0.2, abs=2 / math.sqrt(len(ids))
        )


@pytest.mark.parametrize(("negatives", "positives"), [(2, 3), (7, 0), (400_003, 8)])
def test_split_is_independent_of_partitioning_and_row_order(
    spark, negatives, positives
):
    df = spark.range(negatives + positives).withColumn(
        "y", (col("id") >= negatives).cast("int")
    )
    original_holdout, repartitioned_holdout = (
        set(stratified_split(input_df, "id", "y").filter("split = 'test'").collect())
        for input_df in (df, df.repartition(5).sortWithinPartitions(desc("id")))
    )
    assert original_holdout == repartitioned_holdout
    assert Counter(row.y for row in original_holdout) == Counter(
        {0: round(negatives / 5), 1: round(positives / 5)}
    )


def test_classifier_converges_to_reference_solution(spark, trainable_dir):
    reference = brute_force.Logistic(*load_valid_records(trainable_dir)[1:])
    terms = index_by_key(modelling.fit_default_classifier(spark, trainable_dir), "term")
    assert [
        terms[name]["coefficient"] for name in [*CREDIT.names, "intercept"]
    ] == approx(reference.coefficients, abs=1e-6)
    assert [terms[name]["center"] for name in CREDIT.names] == approx(reference.center)
    assert [terms[name]["spread"] for name in CREDIT.names] == approx(reference.spread)
    assert (terms["intercept"]["center"], terms["intercept"]["spread"]) == (None, None)


def test_constant_feature_has_zero_coefficient(spark, dirty):
    history_df = (
        Inputs(spark, dirty).trainable_history().withColumn("limit_bal", lit(0.1))
    )
    assert fit_classifier(history_df, CREDIT, "flat").terms[1] == (
        "limit_bal",
        0.1,
        1.0,
        0.0,
    )


def test_single_class_data_produces_no_model(spark, degenerate, outputs):
    assert modelling.fit_default_classifier(spark, degenerate).count() == 0
    with pytest.raises(ValueError, match="both classes"):
        jobs.train_and_publish_model(spark, degenerate, outputs.root)
    with pytest.raises(LookupError):
        jobs.load_published_model(outputs)


def test_holdout_does_not_leak_into_training(spark, trainable_dir, outputs):
    ids, features, labels = load_valid_records(trainable_dir)
    rows = index_by_key(
        jobs.holdout_baseline(spark, trainable_dir, outputs.root), "record_id"
    )
    is_train = np.array([rows[record_id]["split"] == "train" for record_id in ids])
    reference = brute_force.Logistic(features[is_train], labels[is_train])
    assert [rows[record_id]["prob"] for record_id in ids] == approx(
        reference.predict(features), abs=1e-6
    )
    saved_baseline = index_by_key(
        jobs.baseline_table(outputs, CREDIT).read(), "record_id"
    )
    assert {key: row["prob"] for key, row in saved_baseline.items()} == {
        key: row["prob"] for key, row in rows.items() if row["split"] == "test"
    }


def test_published_model_includes_baseline_and_metadata(spark, sample, dirty, outputs):
    jobs.train_and_publish_model(spark, sample, outputs.root)
    (metadata,) = to_records(jobs.train_and_publish_model(spark, dirty, outputs.root))

    ids, features, labels = load_valid_records(dirty)
    baseline = index_by_key(
        jobs.baseline_table(jobs.get_release_outputs(outputs), CREDIT).read(),
        "record_id",
    )
    is_train = np.isin(ids, list(baseline))
    scores = brute_force.Logistic(features[is_train], labels[is_train]).predict(
        features
    )
    assert metadata == {
        "features": CREDIT.names,
        "n_train": len(baseline),
        "n_test": len(ids) - len(baseline),
        "default_rate": round(labels.mean(), 3),
        "roc_auc": round(brute_force.auc(scores[~is_train], labels[~is_train]), 4),
    }
    assert metadata["roc_auc"] >= RELEASE_AUC
    assert [
        baseline[record_id]["prob"] for record_id in ids if record_id in baseline
    ] == approx(scores[is_train], abs=1e-6)
    assert outputs.snapshot("unusable_records").read().count() == 700 - len(ids)

    applicants_df = create_local_df(
        spark,
        [LOW_RISK.values(), {**APPLICANT, "pay_delay": 6}.values()],
        CREDIT.feature_schema,
    )
    predictions_df = predict(applicants_df, jobs.load_published_model(outputs), CREDIT)
    assert [row.risk_level for row in predictions_df.collect()] == ["LOW", "HIGH"]


def test_retrained_model_is_evaluated_on_latest_month(spark, trainable_dir, outputs):
    ctes = f"WITH {sql.PREDICTIONS}, usable AS (FROM labelled WHERE {sql.HAS_ALL_FEATURES})"
    is_latest_month = "month_start = max(month_start) OVER ()"
    matrix = query_matrix(
        f"{ctes} SELECT {sql.FEATURE_LIST}, prob, defaulted, ({is_latest_month})::int FROM usable",
        trainable_dir,
    )
    train = matrix[matrix[:, 8] == 0]
    test = matrix[matrix[:, 8] == 1]
    test_month = run_sql(f"{ctes} SELECT max(month_start) FROM usable", trainable_dir)[
        0
    ][0].as_py()
    reference = brute_force.Logistic(train[:, :6], train[:, 7])

    (row,) = to_records(
        jobs.retrain_on_arrived_labels(spark, trainable_dir, outputs.root)
    )

    assert row == {
        "test_month": test_month,
        "n_train": len(train),
        "n_test": len(test),
        "logged_auc": approx(brute_force.auc(test[:, 6], test[:, 7])),
        "retrained_auc": approx(
            brute_force.auc(reference.log_odds(test[:, :6]), test[:, 7])
        ),
    }
    assert load_model(outputs, f"retrained-{test_month}").intercept == approx(
        reference.coefficients[-1], abs=1e-6
    )


def test_retraining_without_valid_rows_returns_null_metrics(spark, degenerate):
    assert tuple(jobs.retrain_on_arrived_labels(spark, degenerate).first()) == (
        None,
        0,
        0,
        None,
        None,
    )


def test_unknown_model_version_raises_lookup_error(spark, dirty):
    with pytest.raises(LookupError, match="lr-v9"):
        jobs.build_baseline(spark, dirty, model_version="lr-v9")
