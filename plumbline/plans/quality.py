"""Data quality reports for incoming data. Redelivered log rows are included, since they are part of the raw input."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.credit import BUREAU_ATTRIBUTES, CREDIT
from plumbline.functions.periods import utc_date
from plumbline.operators import profile, quality
from plumbline.operators.frames import union_sides
from plumbline.operators.validation import summarize_rejections, validate_bodies
from plumbline.plans.inputs import Inputs
from plumbline.session import ensure_min_partitions
from plumbline.sources.tables import SCORING_REQUESTS


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature in the baseline and current data: exact counts, moments, quartiles, cardinality and mode."""
    inputs = Inputs(spark, data_dir)
    return profile.column_profile(inputs.baseline(), inputs.log(), CREDIT.names)


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values in the baseline and current data, per feature and overall."""
    inputs = Inputs(spark, data_dir)
    return union_sides(
        *(
            quality.missing_by_column(df, CREDIT.names)
            for df in (inputs.baseline(), inputs.log())
        )
    )


def missing_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by their combination of missing features."""
    inputs = Inputs(spark, data_dir)
    return quality.missing_patterns(
        union_sides(inputs.baseline(), inputs.log()), CREDIT.names, ["side"]
    )


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged values outside the service's accepted range ('declared') and the training range ('baseline')."""
    inputs = Inputs(spark, data_dir)
    bounds = {
        "declared": CREDIT.features,
        "baseline": quality.infer_feature_bounds(inputs.baseline(), CREDIT.names),
    }
    return quality.range_violations(inputs.log(), bounds)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of rows with identical features. One id means a redelivery; several, a resubmitted application."""
    inputs = Inputs(spark, data_dir)
    combined_df = union_sides(
        inputs.baseline().withColumnRenamed(CREDIT.baseline_id, "id"),
        inputs.log().withColumnRenamed(CREDIT.prediction_id, "id"),
    )
    duplicates_df = quality.group_duplicate_rows(
        combined_df, CREDIT.names, "id", ["side"]
    ).filter("n_rows > 1")
    return duplicates_df.selectExpr(
        "side", "first_id", "n_rows", "n_ids", "n_rows - 1 AS surplus"
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each bureau cohort: row count, missing cells, column counts by cardinality and duplicate rows."""
    return quality.dataset_summary(
        Inputs(spark, data_dir).bureau(), BUREAU_ATTRIBUTES, ["cohort"]
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the bureau attributes that are empty, constant or almost constant in each cohort."""
    status_df = quality.constant_columns(
        Inputs(spark, data_dir).bureau(), BUREAU_ATTRIBUTES, ["cohort"]
    )
    return status_df.withColumnRenamed("feature", "attribute")


def identical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of bureau attributes with identical values within a cohort."""
    pairs_df = quality.identical_columns(
        Inputs(spark, data_dir).bureau(), BUREAU_ATTRIBUTES, "sample_id", ["cohort"]
    )
    return pairs_df.withColumnsRenamed(
        {"feature_a": "attribute_a", "feature_b": "attribute_b"}
    )


def rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejection rates and the most frequently invalid field per day and broker. Retries are deduplicated."""
    requests_df = validate_bodies(
        ensure_min_partitions(SCORING_REQUESTS.read(spark, data_dir)), CREDIT
    )
    deduplicated_df = requests_df.dropDuplicates(["request_id"]).withColumn(
        "request_date", utc_date("received_at")
    )
    return summarize_rejections(deduplicated_df, CREDIT, ["request_date", "broker_id"])
