"""Feature and score drift reports against the baseline. Redelivered rows are included unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.credit import BUREAU_ATTRIBUTES, CATEGORICAL_FEATURES, CREDIT, LIVE_MODEL
from plumbline.functions.periods import week_start
from plumbline.functions.values import label_or_null, probability
from plumbline.operators import attribution, correlation, dashboard, drift, profile
from plumbline.operators.frames import join_per_feature, create_local_df, union_sides
from plumbline.operators.labels import with_labels
from plumbline.operators.predictions import nullify_invalid_scores
from plumbline.plans.inputs import MONTH, WEEK, Inputs
from plumbline.session import materialize, ensure_min_partitions
from plumbline.sources.service_log import parse_log_lines
from plumbline.sources.summaries import parse_summaries
from plumbline.sources.tables import REPORT_ARCHIVE, SERVICE_LOG_LINES

TOP_FEATURES = 3


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact two-sample Kolmogorov-Smirnov test per numeric feature, comparing the full log to the baseline."""
    data = Inputs(spark, data_dir)
    return drift.ks_test(data.baseline(), data.log(), CREDIT.numeric)


def chi2_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a monthly chi-squared test per categorical feature and count unseen categories."""
    data = Inputs(spark, data_dir)
    return drift.chi2_test(
        data.baseline(), data.log(MONTH), CATEGORICAL_FEATURES, [MONTH]
    )


def wasserstein_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wasserstein distance per numeric feature. Unlike a p-value, it stays meaningful on large samples."""
    data = Inputs(spark, data_dir)
    return drift.wasserstein_drift(data.baseline(), data.log(), CREDIT.numeric)


def js_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance per feature, over raw values if cardinality is low, otherwise shared bins."""
    data = Inputs(spark, data_dir)
    return drift.binned_js_drift(data.baseline(), data.log(), CREDIT.names)


def proportion_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the binary bureau attributes and run a two-proportion z-test on each."""
    test_results = drift.proportion_test(
        *Inputs(spark, data_dir).bureau_cohorts(), BUREAU_ATTRIBUTES
    )
    return test_results.withColumnRenamed("feature", "attribute")


def column_drift_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in each bureau attribute, selecting the method by column type and baseline size."""
    drift_results = drift.column_drift(
        *Inputs(spark, data_dir).bureau_cohorts(), BUREAU_ATTRIBUTES
    )
    return drift_results.withColumnRenamed("feature", "attribute")


def weekly_drift_by_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekly dataset drift using Kolmogorov-Smirnov (numeric) and chi-squared (categorical) tests."""
    data = Inputs(spark, data_dir)
    drift_results = drift.detect_drift_by_significance(
        data.baseline(), data.log(WEEK), CREDIT.names, CREDIT.categorical, [WEEK]
    )
    return drift.dataset_drift(drift_results, [WEEK, "n_rows"]).selectExpr(
        WEEK,
        "n_rows",
        "sort_array(map_keys(map_filter(drift_by_column, (name, drifted) -> drifted))) AS drifted_features",
        "number_of_drifted_columns",
        "share_of_drifted_columns",
        "dataset_drift_detected",
    )


def broker_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift per broker by comparing its applications to the full baseline."""
    data, by = Inputs(spark, data_dir), ["broker_id"]
    drift_results = drift.detect_drift_by_distance(
        data.baseline(), data.log(), CREDIT.names, CREDIT.categorical, by
    )
    return drift.with_dataset_verdict(drift_results, CREDIT.names, by).select(
        *by, "feature", "n_values", "distance", "drift_detected", "dataset_drift"
    )


def service_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekly feature and score drift directly from the service's CSV logs, skipping malformed lines."""
    lines = parse_log_lines(
        ensure_min_partitions(SERVICE_LOG_LINES.read(spark, data_dir)), CREDIT
    )
    columns = [*CREDIT.names, CREDIT.score]
    current = materialize(
        nullify_invalid_scores(lines, CREDIT).select(
            week_start(CREDIT.logged_at).alias(WEEK), *columns
        )
    )
    baseline = nullify_invalid_scores(Inputs(spark, data_dir).baseline(), CREDIT)
    drift_results = drift.detect_drift_by_distance(
        baseline, current.dropna(subset=WEEK), columns, CREDIT.categorical, [WEEK]
    )
    return drift.with_dataset_verdict(drift_results, CREDIT.names, [WEEK]).selectExpr(
        WEEK,
        "feature AS column_name",
        "n_values",
        "distance",
        "drift_detected",
        "dataset_drift",
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly drift in scores and available labels, using deduplicated predictions."""
    data = Inputs(spark, data_dir)
    output_cols = {
        CREDIT.score: probability(CREDIT.score),
        CREDIT.label: label_or_null(CREDIT.label),
    }
    labelled = with_labels(data.log(MONTH), data.outcomes(), CREDIT)
    current = materialize(labelled.withColumns(output_cols).select(MONTH, *output_cols))
    drift_results = drift.detect_drift_by_distance(
        data.baseline().withColumns(output_cols),
        current,
        [*output_cols],
        [CREDIT.label],
        [MONTH],
    )
    return drift_results.selectExpr(
        MONTH,
        "feature AS column_name",
        "n_values AS n_current",
        "baseline_mean",
        "mean AS current_mean",
        "distance",
        "drift_detected",
    )


def important_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in only the live model's three most important features, to reduce alert noise."""
    data = Inputs(spark, data_dir)
    importance = attribution.feature_importance(data.baseline(), data.model(LIVE_MODEL))
    top_features = list(importance)[:TOP_FEATURES]
    ranking_rows = [
        (rank, name, importance[name])
        for rank, name in enumerate(top_features, start=1)
    ]
    ranking = create_local_df(
        spark, ranking_rows, "importance_rank int, feature string, importance double"
    )
    drift_results = drift.detect_drift_by_distance(
        data.baseline(), data.log(), top_features or CREDIT.names, CREDIT.categorical
    )
    return join_per_feature(
        ranking, drift_results.select("feature", "distance", "drift_detected")
    )


def score_shift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the weekly shift in the live model's log-odds to individual features.

    This helps distinguish a population shift from a single faulty input.
    """
    data = Inputs(spark, data_dir)
    shifts = attribution.shift_attribution(
        data.baseline(), data.log(WEEK), data.model(LIVE_MODEL), [WEEK]
    )
    return shifts.withColumnRenamed("rank", "driver_rank")


def risk_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of applicants at each risk level between the baseline and current data."""
    data = Inputs(spark, data_dir)
    return drift.risk_level_distribution(data.baseline(), data.log(), CREDIT)


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the score in the baseline and current data."""
    data = Inputs(spark, data_dir)
    pairs = [(name, CREDIT.score) for name in CREDIT.names]
    correlations = (
        correlation.correlations(nullify_invalid_scores(df, CREDIT), pairs)
        for df in (data.baseline(), data.log())
    )
    return union_sides(*correlations).selectExpr(
        "side", "feature_a AS feature", "n_pairs", "correlation"
    )


def correlation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature pair's weekly correlation to the baseline to help explain multivariate alerts."""
    data = Inputs(spark, data_dir)
    return correlation.correlation_shift(
        data.baseline(), data.log(WEEK), CREDIT.names, [WEEK]
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin baseline and current histograms per numeric feature for the dashboard overlay."""
    data = Inputs(spark, data_dir)
    return profile.histograms(data.baseline(), data.log(), CREDIT.numeric)


def feature_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift status, drifted report count and start of any ongoing drift per broker and feature."""
    reports = parse_summaries(
        ensure_min_partitions(REPORT_ARCHIVE.read(spark, data_dir))
    )
    return dashboard.feature_status_history(reports, ["broker_id"])
