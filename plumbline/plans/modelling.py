"""Reports for each model training step. Training uses history records with no missing features and a known label."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.credit import CREDIT
from plumbline.operators import training
from plumbline.operators.calibration_need import assess_calibration_need
from plumbline.operators.frames import create_local_df
from plumbline.operators.predictions import deduplicate_predictions
from plumbline.plans.inputs import Inputs


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic 80/20 train/test split with exact stratification by class."""
    records = (
        Inputs(spark, data_dir).trainable_history().select("record_id", CREDIT.label)
    )
    return training.stratified_split(records, "record_id", CREDIT.label)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the records so that both classes have the same total weight."""
    records = Inputs(spark, data_dir).trainable_history()
    weight = training.balanced_weight(
        CREDIT.label, training.count_classes(records, CREDIT.label)
    )
    return records.select("record_id", CREDIT.label, weight.alias("weight"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each prediction's features using statistics from the full history, including unlabelled records."""
    data = Inputs(spark, data_dir)
    scales = training.fit_scales(data.history(), CREDIT.names)
    scaled_cols = [
        training.standardize_column(name, scales).alias(f"z_{name}")
        for name in CREDIT.names
    ]
    return deduplicate_predictions(data.log(), CREDIT).select(
        CREDIT.prediction_id, *scaled_cols
    )


def fit_default_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standardized, class-balanced logistic regression on all trainable records and return its parameters.

    The result is empty if either class is absent.
    """
    model = training.fit_classifier(
        Inputs(spark, data_dir).trainable_history(), CREDIT, "all-history"
    )
    rows = [*model.terms, ("intercept", None, None, model.intercept)] if model else []
    return create_local_df(
        spark, rows, "term string, center double, spread double, coefficient double"
    )


def calibration_need_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row indicating whether score calibration helps, based on repeated cross-validation on the baseline."""
    return assess_calibration_need(Inputs(spark, data_dir).labelled_baseline(), CREDIT)
