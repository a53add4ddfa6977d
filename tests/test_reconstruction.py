import numpy as np
from pyspark.sql.functions import col, randn
from pytest import approx

from plumbline.credit import BUREAU_ATTRIBUTES
from plumbline.jobs.fitting import fit_reconstruction_model, load_reconstruction_model
from plumbline.operators.drift import column_drift
from plumbline.operators.reconstruction import ReconstructionModel
from plumbline.plans.chunks import reconstruction_drift, wide_reconstruction_drift
from plumbline.plans.inputs import Inputs
from plumbline.plans.shared_sql import FEATURE_LIST
from tests.brute_force import Pca, split_into_chunks
from tests.support import assert_same_rows, query_matrix


def load_cohorts(data_dir: str) -> dict[str, np.ndarray]:
    query = "SELECT COLUMNS('attr_.*') FROM bureau_attributes WHERE cohort = '{}' ORDER BY sample_id"
    return {
        name: query_matrix(query.format(name), data_dir)
        for name in ("baseline", "current")
    }


def chunk_residuals(cohorts: dict[str, np.ndarray]) -> tuple[dict, float, float]:
    """Return each chunk's PCA residuals and their mean L2 norm, plus the lower and upper alert thresholds."""
    pca = Pca(cohorts["baseline"])
    chunks = {
        (cohort, index): (chunk, float(np.linalg.norm(chunk, axis=1).mean()))
        for cohort, rows in cohorts.items()
        for index, chunk in enumerate(split_into_chunks(pca.residuals(rows)))
    }
    baseline_errors = np.array(
        [error for (cohort, _), (_, error) in chunks.items() if cohort == "baseline"]
    )
    return (
        chunks,
        max(float(baseline_errors.mean() - 3 * baseline_errors.std()), 0.0),
        float(baseline_errors.mean() + 3 * baseline_errors.std()),
    )


def test_reconstruction_drift_matches_reference_pca(spark, data_dir):
    chunks, lower, upper = chunk_residuals(
        {
            "baseline": query_matrix(
                f"SELECT {FEATURE_LIST} FROM baseline_scores ORDER BY row_id", data_dir
            ),
            "current": query_matrix(
                f"SELECT {FEATURE_LIST} FROM prediction_log ORDER BY logged_at, prediction_id",
                data_dir,
            ),
        }
    )
    expected = [
        {
            "side": side,
            "chunk_index": index,
            "n_rows": len(residuals),
            "reconstruction_error": error,
            "lower_threshold": lower,
            "upper_threshold": upper,
            "alert": not lower <= error <= upper,
        }
        for (side, index), (residuals, error) in chunks.items()
    ]
    assert_same_rows(reconstruction_drift(spark, data_dir), expected)


def test_wide_reconstruction_drift_matches_reference_pca(spark, data_dir, large):
    chunks, lower, upper = chunk_residuals(load_cohorts(data_dir))

    def find_worst_attribute(residuals: np.ndarray) -> str:
        mse = (residuals**2).mean(axis=0)
        return BUREAU_ATTRIBUTES[np.argmax(mse >= mse.max() - 1e-9)]

    expected = [
        {
            "cohort": cohort,
            "chunk_index": index,
            "reconstruction_error": error,
            "worst_attribute": find_worst_attribute(residuals),
            "alert": not lower - 1e-9 <= error <= upper + 1e-9,
        }
        for (cohort, index), (residuals, error) in chunks.items()
    ]
    assert_same_rows(wide_reconstruction_drift(spark, data_dir), expected)


def test_saved_model_matches_baseline_pca_and_scores_current_cohort(
    spark, data_dir, outputs
):
    cohorts = load_cohorts(data_dir)
    pca = Pca(cohorts["baseline"])
    attributes = zip(
        BUREAU_ATTRIBUTES, pca.center, pca.spread, pca.components.T, strict=True
    )
    expected = [
        {
            "attribute": name,
            "center": None if np.isnan(center) else float(center),
            "spread": None if np.isnan(center) else float(spread),
            "captured": float(loadings @ loadings),
            "n_components": len(pca.components),
            "explained_share": float(pca.explained_share),
        }
        for name, center, spread, loadings in attributes
    ]
    assert_same_rows(fit_reconstruction_model(spark, data_dir, outputs.root), expected)

    result = (
        load_reconstruction_model(outputs)
        .errors(Inputs(spark, data_dir).bureau_cohorts()[1], [])
        .first()
    )
    assert result.reconstruction_error == approx(
        np.linalg.norm(pca.residuals(cohorts["current"]), axis=1).mean()
    )


def test_empty_baseline_yields_no_components(spark, empty, outputs):
    rows = (
        fit_reconstruction_model(spark, empty, outputs.root).drop("attribute").collect()
    )
    assert [tuple(row) for row in rows] == [(None, None, 0.0, 0, 0.0)] * 50
    assert load_reconstruction_model(outputs).projection.components.shape == (50, 0)
    assert (
        reconstruction_drift(spark, empty).count()
        == wide_reconstruction_drift(spark, empty).count()
        == 0
    )


def test_detects_flipped_correlation_missed_by_univariate_drift(spark):
    baseline_df = (
        spark.range(0, 4000, 1, 2)
        .select(randn(1).alias("a"))
        .withColumn("b", col("a") + randn(9) / 10)
    )
    flipped_df = baseline_df.withColumn("b", -col("b"))
    model = ReconstructionModel.fit(baseline_df, ["a", "b"])
    baseline_error, flipped_error = (
        model.errors(df, []).first().reconstruction_error
        for df in (baseline_df, flipped_df)
    )
    assert flipped_error > 10 * baseline_error
    assert (
        column_drift(baseline_df, flipped_df, ["a", "b"])
        .filter("drift_detected")
        .count()
        == 0
    )
