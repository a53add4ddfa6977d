"""Drift and performance monitors over 200-row chunks of the log, with thresholds derived from the baseline chunks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from plumbline.credit import BUREAU_ATTRIBUTES, CREDIT
from plumbline.functions.periods import utc_date
from plumbline.operators import chunk_drift, chunks
from plumbline.operators.calendar_chunks import compute_calendar_drift
from plumbline.operators.chunks import CHUNK, SIDE_AND_CHUNK
from plumbline.operators.drift import KS_THRESHOLD
from plumbline.operators.estimation import AucEstimator, realized_chunk_auc
from plumbline.operators.frames import (
    BASELINE,
    CURRENT,
    create_feature_df,
    join_per_feature,
)
from plumbline.operators.limits import TOLERANCE, with_alerts
from plumbline.operators.profile import value_counts
from plumbline.operators.reconstruction import ReconstructionModel
from plumbline.plans.drift import TOP_FEATURES
from plumbline.plans.inputs import DAY, WEEK, Inputs
from plumbline.session import run_concurrently


def assign_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundaries of each baseline and log chunk."""
    return chunks.get_chunk_boundaries(
        _chunked_sides(Inputs(spark, data_dir), []), CREDIT
    )


def chunk_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic per feature and chunk against the full baseline."""
    data = Inputs(spark, data_dir)
    _, ks_stats = _chunks_and_ks(
        data, lambda: _chunked_sides(data, CREDIT.names), ["side"]
    )
    return with_alerts(
        ks_stats,
        "statistic",
        ["feature"],
        highest=1.0,
        tolerance=TOLERANCE,
        upper_only=True,
    )


def chunk_js(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance from the baseline histogram per feature and chunk."""
    data = Inputs(spark, data_dir)
    chunked = _chunked_sides(data, CREDIT.names)
    distances = chunk_drift.chunk_js(
        data.baseline(), chunked, CREDIT.names, CREDIT.categorical, ["side"]
    )
    return with_alerts(distances, "distance", ["feature"], highest=1.0, upper_only=True)


def chunk_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing rate per feature and chunk to detect upstream feeds that start sending nulls."""
    rates = _summary_stats(spark, data_dir).select(
        *SIDE_AND_CHUNK, "feature", "n_missing", "missing_rate"
    )
    return with_alerts(
        rates, "missing_rate", ["feature"], lowest=0.0, highest=1.0, tolerance=TOLERANCE
    )


def chunk_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation per feature and chunk as a low-cost drift signal."""
    metrics = chunks.unpivot_metrics(
        _summary_stats(spark, data_dir), ["mean", "std"], SIDE_AND_CHUNK
    )
    lower_bound = when(col("metric") == "std", 0.0)
    return with_alerts(
        metrics,
        "figure",
        ["feature", "metric"],
        lowest=lower_bound,
        tolerance=TOLERANCE,
    )


def chunk_realized_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the realized ROC-AUC for each chunk of labelled predictions."""
    data = Inputs(spark, data_dir)
    chunked = chunks.chunk_baseline_and_log(
        data.labelled_baseline(),
        data.labelled_log(),
        CREDIT,
        [CREDIT.score, CREDIT.label],
    )
    return with_alerts(
        realized_chunk_auc(chunked, CREDIT, ["side"]),
        "roc_auc",
        lowest=0.0,
        highest=1.0,
    )


def chunk_estimated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC-AUC of each log chunk without production labels."""
    data = Inputs(spark, data_dir)
    return AucEstimator.fit(data.baseline(), CREDIT).by_chunk(data.log())


def reconstruction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PCA reconstruction error per chunk to detect correlation changes that univariate checks miss."""
    data = Inputs(spark, data_dir)
    model = ReconstructionModel.fit(data.baseline(), CREDIT.names)
    errors = model.errors(_chunked_sides(data, CREDIT.names), SIDE_AND_CHUNK)
    return with_alerts(errors, "reconstruction_error", lowest=0.0)


def wide_reconstruction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multivariate drift in the bureau attributes and report the worst-reconstructed attribute per chunk."""
    data = Inputs(spark, data_dir)
    model = ReconstructionModel.fit(data.bureau_cohorts()[0], BUREAU_ATTRIBUTES)
    samples = (
        data.bureau()
        .withColumnRenamed("cohort", "side")
        .filter(col("side").isin(BASELINE, CURRENT))
    )
    chunked = chunks.assign_chunks(samples, ["sample_id"], CREDIT.chunk_size, ["side"])
    errors = model.errors_with_culprit(chunked, SIDE_AND_CHUNK)
    return with_alerts(errors, "reconstruction_error", tolerance=TOLERANCE).selectExpr(
        "side AS cohort",
        CHUNK,
        "reconstruction_error",
        "worst_feature AS worst_attribute",
        "alert",
    )


def calendar_chunk_monitors(
    spark: SparkSession, data_dir: str, period: chunks.Period = "day"
) -> DataFrame:
    """Compute the KS statistic, Jensen-Shannon distance and reconstruction error per hour, day or week, with alerts."""
    data = Inputs(spark, data_dir)
    period_start = col("period_start")
    metrics = compute_calendar_drift(
        data.baseline(), data.log(), CREDIT, period
    ).withColumnRenamed("feature", "column_name")
    period_cols = {
        "hour": period_start.alias("hour_start"),
        "day": utc_date(period_start).alias(DAY),
        "week": utc_date(period_start).alias(WEEK),
    }
    return metrics.select(period_cols[period], *metrics.columns[1:])


def drift_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's first chunk with a KS statistic above 0.1 and its longest run of such chunks."""
    data = Inputs(spark, data_dir)
    chunked, ks_stats = _chunks_and_ks(
        data, lambda: chunks.chunk_log(data.log(), CREDIT, CREDIT.names)
    )
    chunk_starts = chunked.groupBy(CHUNK).agg(F.min(CREDIT.logged_at).alias("start_ts"))
    alert = col("statistic") - KS_THRESHOLD > TOLERANCE
    onsets = chunks.find_alert_onset(
        ks_stats.withColumn("alert", alert).join(chunk_starts, CHUNK)
    )
    features = create_feature_df(spark, CREDIT.names)
    return join_per_feature(features, onsets).fillna(0, ["n_alerts", "longest_run"])


def top_drifted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features with the highest mean KS statistic across the log chunks."""
    data = Inputs(spark, data_dir)
    _, ks_stats = _chunks_and_ks(
        data, lambda: chunks.chunk_log(data.log(), CREDIT, CREDIT.names)
    )
    return chunk_drift.select_top_drifted(ks_stats, TOP_FEATURES)


def _chunked_sides(data: Inputs, columns: Sequence[str]) -> DataFrame:
    return chunks.chunk_baseline_and_log(data.baseline(), data.log(), CREDIT, columns)


def _summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunks.summary_stats(
        _chunked_sides(Inputs(spark, data_dir), CREDIT.names),
        CREDIT.names,
        SIDE_AND_CHUNK,
    )


def _chunks_and_ks(
    data: Inputs, build_chunks: Callable[[], DataFrame], by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the chunked rows and their KS statistics, indexing the baseline concurrently with ``build_chunks``."""
    counts = value_counts(data.baseline(), CREDIT.names)
    chunked, baseline = run_concurrently(
        counts.sparkSession,
        build_chunks,
        lambda: chunk_drift.index_baseline(counts, CREDIT.names),
    )
    return chunked, chunk_drift.chunk_ks(baseline, chunked, CREDIT.names, by)
