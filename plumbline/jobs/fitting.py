"""Fit and persist monitors so that later runs can load them without the baseline."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plumbline.credit import BUREAU_ATTRIBUTES, CREDIT
from plumbline.operators.calibration import KNOT_SCHEMA, Calibration
from plumbline.operators.estimation import AucEstimator, fit_calibration
from plumbline.operators.frames import create_local_df
from plumbline.operators.monitor_state import MonitorState
from plumbline.operators.multivariate import MultivariateMonitor
from plumbline.operators.predictions import deduplicate_predictions, scored
from plumbline.operators.reconstruction import MODEL_SCHEMA, ReconstructionModel
from plumbline.plans.inputs import Inputs
from plumbline.sources.outputs import Outputs, SnapshotTable
from plumbline.spec import ModelSpec

LIMITS = "monitor_limits"
DISTRIBUTION = "baseline_distribution"
CALIBRATION = "calibration"
RECONSTRUCTION_MODEL = "reconstruction_model"

_LIMIT_SCHEMA = "lower_threshold double, upper_threshold double"


def saved_estimator(
    outputs: Outputs, spec: ModelSpec, baseline: Callable[[], DataFrame]
) -> AucEstimator:
    """Load the estimator from ``auc_estimator``. Calls ``baseline`` to fit and save one only if none exists yet."""
    state = outputs.within("auc_estimator")
    if not _limits_table(state).exists():
        estimator = AucEstimator.fit(baseline(), spec)
        state.snapshot(CALIBRATION).replace(
            estimator.calibration.to_frame(outputs.spark)
        )
        _save_limits(estimator, state)
    return AucEstimator(
        spec, load_calibration(state), *_limits_table(state).read().first()
    )


def saved_multivariate_monitor(
    outputs: Outputs, spec: ModelSpec, baseline: Callable[[], DataFrame]
) -> MultivariateMonitor:
    """Load the monitor's scaling, components and limits from ``multivariate_monitor``; fit and save them if missing."""
    state = outputs.within("multivariate_monitor")
    if not _limits_table(state).exists():
        monitor = MultivariateMonitor.fit(baseline(), spec)
        state.snapshot(RECONSTRUCTION_MODEL).replace(
            monitor.model.to_frame(outputs.spark)
        )
        _save_limits(monitor, state)
    return MultivariateMonitor(
        spec, load_reconstruction_model(state), *_limits_table(state).read().first()
    )


def fit_monitor_limits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the chunk monitors' alert limits, and save them as ``monitor_limits`` with the ``baseline_distribution``."""
    outputs = Outputs(spark, output_dir)
    state = MonitorState.fit(Inputs(spark, data_dir).baseline(), CREDIT)
    outputs.snapshot(DISTRIBUTION).replace(state.distribution)
    return (
        outputs.snapshot(LIMITS)
        .replace(state.limits)
        .read()
        .withColumnRenamed("feature", "column_name")
    )


def load_monitor_state(outputs: Outputs) -> MonitorState:
    return MonitorState(
        outputs.snapshot(LIMITS).read(), outputs.snapshot(DISTRIBUTION).read()
    )


def monitor_with_saved_limits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each feature's missing rate, mean, standard deviation and KS statistic per log chunk against saved limits.

    The baseline is read only if ``output_dir`` has no saved limits yet. Writes ``chunk_checks``.
    """
    outputs = Outputs(spark, output_dir)
    if not outputs.snapshot(LIMITS).exists():
        fit_monitor_limits(spark, data_dir, outputs.root)
    checks = load_monitor_state(outputs).check(Inputs(spark, data_dir).log(), CREDIT)
    return outputs.snapshot("chunk_checks").replace(checks).read()


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a mapping from score to default rate, save it as ``calibration``, and apply it to every scored prediction."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    outputs.snapshot(CALIBRATION).replace(
        fit_calibration(inputs.baseline(), CREDIT).to_frame(spark)
    )
    predictions = deduplicate_predictions(scored(inputs.log(), CREDIT), CREDIT).select(
        CREDIT.prediction_id, CREDIT.score
    )
    return load_calibration(outputs).apply(predictions, CREDIT.score, "calibrated_prob")


def load_calibration(outputs: Outputs) -> Calibration:
    return Calibration.from_frame(
        outputs.snapshot(CALIBRATION, schema=KNOT_SCHEMA).read()
    )


def fit_reconstruction_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the bureau table's reconstruction model, and report each attribute's sum of squared loadings."""
    model = ReconstructionModel.fit(
        Inputs(spark, data_dir).bureau_cohorts()[0], BUREAU_ATTRIBUTES
    )
    model_table = (
        Outputs(spark, output_dir)
        .snapshot(RECONSTRUCTION_MODEL)
        .replace(model.to_frame(spark))
    )
    return model_table.read().selectExpr(
        "feature AS attribute",
        "center",
        "spread",
        "aggregate(loadings, 0D, (total, loading) -> total + loading * loading) AS captured",
        "size(loadings) AS n_components",
        "explained_share",
    )


def load_reconstruction_model(outputs: Outputs) -> ReconstructionModel:
    return ReconstructionModel.from_frame(
        outputs.snapshot(RECONSTRUCTION_MODEL, schema=MODEL_SCHEMA).read()
    )


def _limits_table(state: Outputs) -> SnapshotTable:
    return state.snapshot("limits", schema=_LIMIT_SCHEMA)


def _save_limits(monitor: AucEstimator | MultivariateMonitor, state: Outputs) -> None:
    """Save the monitor's limits. They must be written last, because their presence marks the state as complete."""
    limits = [(monitor.lower_threshold, monitor.upper_threshold)]
    _limits_table(state).replace(create_local_df(state.spark, limits, _LIMIT_SCHEMA))
