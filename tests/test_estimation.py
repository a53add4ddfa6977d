import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, rand, sin, xxhash64
from pytest import approx

from plumbline import Feature, ModelSpec
from plumbline.credit import CREDIT
from plumbline.operators.calibration import Calibration
from plumbline.operators.calibration_need import assess_calibration_need
from plumbline.operators.estimation import AucEstimator, score_counts
from plumbline.operators.frames import create_local_df
from plumbline.operators.ranking import roc_auc, aggregate_by_score
from plumbline.plans.inputs import Inputs
from plumbline.plans.modelling import calibration_need_decision
from tests import brute_force

SPEC = ModelSpec((Feature("x"),), score="p", label="y", baseline_id="id")


def make_scored_df(spark, true_probability_fn, n_rows=20_000):
    """Generate uniform scores and labels that are positive with probability ``true_probability_fn(score)``."""
    df = spark.range(0, n_rows, 1, 2).withColumn("p", rand(1))
    return df.withColumn("y", (rand(77) < true_probability_fn(col("p"))).cast("int"))


def test_roc_auc_matches_pairwise_reference(spark, large):
    df = make_scored_df(spark, lambda p: p, 900).selectExpr(
        "round(p, 2) AS p", "y", "nullif(least(id % 9, 3), 3) AS g"
    )
    pdf = df.toPandas().fillna(-1)
    expected = {
        g: brute_force.auc(group_pdf.p.to_numpy(), group_pdf.y.to_numpy())
        for g, group_pdf in pdf.groupby("g")
    }
    auc_df = roc_auc(aggregate_by_score(df, "p", "y", ["g"]), ["g"]).fillna(-1, ["g"])
    assert dict(auc_df.select("g", "roc_auc").collect()) == approx(expected)


def test_calibration_pools_violations_and_interpolates(spark):
    train_df = create_local_df(
        spark, [(0.1, 0), (0.4, 1), (0.6, 0), (0.9, 1)], "p double, y int"
    )
    scores_df = create_local_df(
        spark, [(0.0,), (0.25,), (0.5,), (0.9,), (1.0,), (None,)], "p double"
    )
    calibrated_df = Calibration.fit(train_df, "p", "y").apply(scores_df, "p", "q")
    assert [row.q for row in calibrated_df.collect()] == approx(
        [0, 0.25, 0.5, 1, 1, None]
    )


def test_calibration_is_exact_across_partitions(spark, large):
    df = make_scored_df(
        spark, lambda p: 0.5 + sin(9 * p) / 4 + (p - 0.5) / 2, 1500
    ).withColumn("p", F.round("p", 3))
    pdf = Calibration.fit(df, "p", "y").apply(df, "p", "q").toPandas()
    scores, fitted = brute_force.fit_isotonic(pdf.p.to_numpy(), pdf.y.to_numpy())
    assert pdf.q.to_numpy() == approx(np.interp(pdf.p, scores, fitted))


def test_calibrated_estimate_matches_realized_auc_under_population_shift(spark):
    df = make_scored_df(spark, lambda p: p**3, 40_000)
    baseline_df = df.where("id % 2 = 0")
    current_df = df.where("id % 2 = 1 AND p > 0.5")
    realized_auc = roc_auc(aggregate_by_score(current_df, "p", "y")).first().roc_auc

    def estimate_auc(calibrate):
        return (
            AucEstimator.fit(baseline_df, SPEC, calibrate)
            .by_group(score_counts(current_df, SPEC, []), [])
            .first()
        )

    calibrated = estimate_auc("auto")
    assert (calibrated.estimated_auc, calibrated.alert) == (
        approx(realized_auc, abs=0.02),
        True,
    )
    assert estimate_auc(False).estimated_auc != approx(realized_auc, abs=0.02)


@pytest.mark.parametrize(("power", "needed"), [(1, False), (3, True)])
def test_only_miscalibrated_scores_need_calibration(spark, power, needed):
    assert (
        assess_calibration_need(make_scored_df(spark, lambda p: p**power), SPEC)
        .first()
        .needs_calibration
        is needed
    )


def test_batched_cross_validation_matches_per_split_fits(spark, data_dir):
    folds = [
        pmod(xxhash64(lit(42), lit(repeat).cast("bigint"), "row_id"), lit(3))
        for repeat in range(3)
    ]
    data = (
        Inputs(spark, data_dir)
        .labelled_baseline()
        .select(CREDIT.score, CREDIT.label, *folds)
        .toPandas()
        .to_numpy()
    )
    metrics = []
    for holdout_mask in (
        data[:, 2 + repeat] == fold for repeat in range(3) for fold in range(3)
    ):
        raw, labels = data[holdout_mask, :2].T
        calibrated = np.interp(
            raw, *brute_force.fit_isotonic(*data[~holdout_mask, :2].T)
        ).round(12)
        bin_residuals = [
            np.bincount(np.minimum(q * 10, 9).astype(int), q - labels)
            for q in (raw, calibrated)
        ]
        ece = [np.abs(residuals).sum() / len(raw) for residuals in bin_residuals]
        metrics.append([*ece, *(np.mean((q - labels) ** 2) for q in (raw, calibrated))])

    row = calibration_need_decision(spark, data_dir).first()

    assert [
        row.raw_ece,
        row.calibrated_ece,
        row.raw_brier,
        row.calibrated_brier,
    ] == approx(np.mean(metrics, axis=0))
    assert (row.n_splits, row.n_improved) == (
        9,
        sum(split[1] < split[0] for split in metrics),
    )


def test_empty_baseline_needs_no_calibration(spark, empty):
    row = calibration_need_decision(spark, empty).first()
    assert (row.n_splits, row.needs_calibration) == (0, False)
