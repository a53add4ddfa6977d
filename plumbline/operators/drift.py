"""Drift detection: check whether each column's distribution has shifted from the baseline.

Missing values are ignored per column. If a statistic is undefined, because a dataset is empty or has only one value,
it is null and is never flagged as drift.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from plumbline.functions.scores import RISK_LEVELS, risk_level
from plumbline.functions.tails import (
    chi_squared_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
)
from plumbline.functions.values import equal_width_bin, finite, null_to_false
from plumbline.operators.categories import compare_categories
from plumbline.operators.comparison import Baseline, compare_distributions
from plumbline.operators.frames import (
    BASELINE,
    CURRENT,
    collect_column_stats,
    join_per_feature,
    create_local_df,
    melt,
    union_sides,
)
from plumbline.spec import ModelSpec

# Lower bound on the baseline standard deviation used to normalize the Wasserstein distance.
MIN_STDDEV = 0.001

# A column with at most this many distinct values is treated as discrete.
MAX_DISCRETE_VALUES = 5

# With a baseline larger than this, significance tests flag trivial shifts, so distances are used instead.
MAX_TESTED_ROWS = 1_000

# Columns with more distinct values than this are binned before computing the Jensen-Shannon distance.
MAX_UNBINNED_VALUES = 20

# When the Kolmogorov-Smirnov statistic is used without a p-value, values above this indicate drift.
KS_THRESHOLD = 0.1

P_VALUE_DECIMALS = 6


@dataclass(frozen=True)
class Thresholds:
    """Drift detection thresholds.

    A column is flagged if its distance is at least ``distance`` or its p-value is below ``p_value``. A dataset is
    flagged if the fraction of drifted columns is at least ``share``.
    """

    distance: float = 0.1
    p_value: float = 0.05
    share: float = 0.5

    def is_far(self, distance: Column) -> Column:
        return null_to_false(distance >= self.distance)

    def with_test_verdict(self, results_df: DataFrame) -> DataFrame:
        """Replace ``p`` with a rounded ``p_value`` and a ``drift_detected`` flag based on the unrounded value."""
        result_cols = {
            "p_value": F.round("p", P_VALUE_DECIMALS),
            "drift_detected": null_to_false(col("p") < self.p_value),
        }
        return results_df.withColumns(result_cols).drop("p")


DEFAULT_THRESHOLDS = Thresholds()

ColumnNames = Sequence[str]


def ks_test(
    baseline: Baseline,
    current: DataFrame,
    columns: ColumnNames,
    by: ColumnNames = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test, with an exact statistic and an asymptotic p-value."""
    comparison_df = compare_distributions(baseline, current, columns, by).withColumn(
        "p", _ks_p_value()
    )
    metric_exprs = ["n_baseline", "n_values AS n_current", "ks AS statistic", "p"]
    return thresholds.with_test_verdict(
        comparison_df.selectExpr(*by, "feature", *metric_exprs)
    )


def chi2_test(
    baseline: DataFrame,
    current: DataFrame,
    columns: ColumnNames,
    by: ColumnNames = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run Pearson's chi-squared goodness-of-fit test of the current counts against the baseline proportions.

    A category unseen in the baseline has an expected count of zero, so the statistic is null and the p-value is 0.
    """
    comparison_df = compare_categories(baseline, current, columns, by).withColumn(
        "p", _chi2_p_value(col("chi2"))
    )
    count_exprs = ["n_values AS n_current", "n_distinct AS n_categories", "n_new"]
    statistic = "IF(n_distinct > 1, chi2, NULL) AS statistic"
    return thresholds.with_test_verdict(
        comparison_df.selectExpr(*by, "feature", *count_exprs, statistic, "p")
    )


def proportion_test(
    baseline: DataFrame,
    current: DataFrame,
    columns: ColumnNames,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run a pooled, two-sided z-test on the proportion of the larger value in each column with exactly two values."""
    combined_df = union_sides(baseline.select(*columns), current.select(*columns))
    column_stats = collect_column_stats(
        combined_df, columns, distinct=approx_count_distinct
    )
    candidate_cols = [
        name
        for name, stats in column_stats.items()
        if _may_be_at_most(stats.distinct, 2)
    ]
    proportions_df = (
        melt(combined_df, candidate_cols or columns[:1], ["side"])
        .filter(finite("value").isNotNull())
        .groupBy("feature", "value")
        .agg(
            *[
                count_if(col("side") == name).alias(f"in_{name}")
                for name in (BASELINE, CURRENT)
            ]
        )
        .groupBy("feature")
        .agg(
            expr("count(*) AS n_distinct"),
            expr("sum(in_baseline) AS n_baseline"),
            expr("sum(in_current) AS n_current"),
            expr(
                "try_divide(max_by(in_baseline, value), sum(in_baseline)) AS baseline_share"
            ),
            expr(
                "try_divide(max_by(in_current, value), sum(in_current)) AS current_share"
            ),
            expr(
                "max_by(in_baseline + in_current, value) / sum(in_baseline + in_current) AS pooled"
            ),
        )
        .filter("n_distinct = 2")
    )
    standard_error = expr(
        "sqrt(pooled * (1 - pooled) * (try_divide(1, n_baseline) + try_divide(1, n_current)))"
    )
    results_df = proportions_df.withColumn(
        "statistic", expr("current_share - baseline_share") / standard_error
    )
    results_df = results_df.withColumn("p", normal_two_sided_tail(col("statistic")))
    return thresholds.with_test_verdict(results_df.drop("n_distinct", "pooled"))


def wasserstein_drift(
    baseline: Baseline,
    current: DataFrame,
    columns: ColumnNames,
    by: ColumnNames = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the exact Wasserstein distance, both raw and normalized by the baseline standard deviation."""
    return compare_distributions(baseline, current, columns, by).select(
        *by,
        "feature",
        col("wasserstein").alias("distance"),
        _scaled_wasserstein().alias("scaled_distance"),
        thresholds.is_far(_scaled_wasserstein()).alias("drift_detected"),
    )


def binned_js_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: ColumnNames,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the Jensen-Shannon distance, binning high-cardinality columns over the pooled range by Sturges' rule.

    An approximate distinct count identifies columns that may have low cardinality. These are compared both binned and
    unbinned in the same pass, and the exact distinct count determines which result is used.
    """
    pooled_df = baseline.select(*columns).unionByName(current.select(*columns))
    column_stats = collect_column_stats(
        pooled_df,
        columns,
        n=count,
        low=F.min,
        high=F.max,
        distinct=approx_count_distinct,
    )
    variants, binned_cols = [], {}
    for name in columns:
        stats = column_stats.get(name)
        if stats is None or _may_be_at_most(stats.distinct, MAX_UNBINNED_VALUES):
            variants.append((name, name, None))
        if stats is not None:
            num_bins = math.ceil(math.log2(stats.n)) + 1
            binned_cols[f"_binned_{name}"] = equal_width_bin(
                finite(name), stats.low, stats.high, num_bins
            )
            variants.append((f"_binned_{name}", name, num_bins))

    variant_cols = [variant[0] for variant in variants]
    variants_df = create_local_df(
        baseline.sparkSession, variants, "feature string, source string, bins int"
    )
    comparison_df = compare_categories(
        baseline.withColumns(binned_cols),
        current.withColumns(binned_cols),
        variant_cols,
    )
    return (
        join_per_feature(comparison_df, variants_df)
        .filter(f"bins IS NOT NULL OR n_distinct <= {MAX_UNBINNED_VALUES}")
        .groupBy(col("source").alias("feature"))
        .agg(
            expr("int(min_by(coalesce(bins, n_distinct), bins IS NOT NULL)) AS n_bins"),
            expr("min_by(jensen_shannon, bins IS NOT NULL) AS distance"),
        )
        .withColumn("drift_detected", thresholds.is_far(col("distance")))
    )


def detect_drift_by_distance(
    baseline: Baseline,
    current: DataFrame,
    columns: ColumnNames,
    categorical_cols: ColumnNames,
    by: ColumnNames = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run ``compare_distributions`` and add ``distance`` and ``drift_detected``. Intended for large datasets.

    Uses the Jensen-Shannon distance for categorical columns, and otherwise the Wasserstein distance normalized by the
    baseline standard deviation.
    """
    distance = _distance(discrete=col("feature").isin(*categorical_cols))
    comparison_df = compare_distributions(baseline, current, columns, by)
    return comparison_df.withColumns(
        {"distance": distance, "drift_detected": thresholds.is_far(distance)}
    )


def detect_drift_by_significance(
    baseline: Baseline,
    current: DataFrame,
    columns: ColumnNames,
    categorical_cols: ColumnNames,
    by: ColumnNames = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run ``compare_distributions`` and add ``p_value`` and ``drift_detected`` from a significance test.

    Uses the chi-squared test for categorical columns and the Kolmogorov-Smirnov test otherwise.
    """
    p_value = when(
        col("feature").isin(*categorical_cols), _chi2_p_value(col("chi2"))
    ).otherwise(_ks_p_value())
    return thresholds.with_test_verdict(
        compare_distributions(baseline, current, columns, by).withColumn("p", p_value)
    )


def column_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: ColumnNames,
    categorical_cols: ColumnNames = (),
    approach: Literal["auto", "tests", "distances"] = "auto",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Select a drift ``method`` for each column and return its ``column_type``, ``score`` and ``drift_detected``.

    ==========  ===========  ==============  ==============
    approach    continuous   discrete        binary
    ==========  ===========  ==============  ==============
    tests       ks           chi2            z
    distances   wasserstein  jensen_shannon  jensen_shannon
    ==========  ===========  ==============  ==============

    ``auto`` uses ``tests`` for a baseline of up to 1,000 rows and ``distances`` for a larger one.
    """
    if approach not in ("auto", "tests", "distances"):
        raise ValueError(
            f"approach must be 'auto', 'tests' or 'distances': got {approach!r}"
        )
    if approach == "auto":
        is_large = len(baseline.select().take(MAX_TESTED_ROWS + 1)) > MAX_TESTED_ROWS
        approach = "distances" if is_large else "tests"

    comparison_df = compare_distributions(baseline, current, columns)
    is_discrete = col("feature").isin(*categorical_cols) | (
        col("n_distinct") <= MAX_DISCRETE_VALUES
    )
    column_type = (
        when(is_discrete, "discrete").otherwise("continuous").alias("column_type")
    )
    if approach == "distances":
        method = when(is_discrete, "jensen_shannon").otherwise("wasserstein")
        distances_df = comparison_df.select(
            "feature",
            column_type,
            method.alias("method"),
            _distance(is_discrete).alias("score"),
        )
        return distances_df.withColumn(
            "drift_detected", thresholds.is_far(col("score"))
        )

    is_binary = col("n_distinct") <= 2
    method = when(~is_discrete, "ks").when(is_binary, "z").otherwise("chi2")
    chi2_statistic = when(is_binary, col("homogeneity")).otherwise(col("chi2"))
    p_value = when(is_discrete, _chi2_p_value(chi2_statistic)).otherwise(_ks_p_value())
    results_df = comparison_df.select(
        "feature", column_type, method.alias("method"), p_value.alias("p")
    )
    return thresholds.with_test_verdict(results_df).withColumnRenamed(
        "p_value", "score"
    )


def dataset_drift(
    drift_df: DataFrame,
    by: ColumnNames = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate drift results into a dataset flag, the count and share of drifted columns, and per-column flags."""
    drifted_share = avg(col("drift_detected").cast("int"))
    return drift_df.groupBy(*by).agg(
        null_to_false(drifted_share >= thresholds.share).alias(
            "dataset_drift_detected"
        ),
        count_if("drift_detected").alias("number_of_drifted_columns"),
        F.round(drifted_share, 3).alias("share_of_drifted_columns"),
        expr(
            "map_from_entries(sort_array(collect_list(struct(feature, drift_detected)))) AS drift_by_column"
        ),
    )


def with_dataset_verdict(
    drift_df: DataFrame,
    features: ColumnNames,
    by: ColumnNames,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add the group's ``drifted_share`` of ``features`` and the resulting ``dataset_drift`` flag to each row."""
    drift_indicator = when(
        col("feature").isin(*features), col("drift_detected").cast("int")
    )
    drifted_share = avg(drift_indicator).over(Window.partitionBy(*by))
    return drift_df.withColumns(
        {
            "drifted_share": drifted_share,
            "dataset_drift": null_to_false(drifted_share >= thresholds.share),
        }
    )


def risk_level_distribution(
    baseline: DataFrame, current: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Compute each risk level's count and share in the baseline and current data, ignoring invalid scores."""
    level = risk_level(spec.score, spec.risk_cuts).alias("level")

    def count_by_side(prefix: str, condition: Column) -> list[Column]:
        return [
            count_if(condition & (col("side") == name)).alias(prefix + name)
            for name in (BASELINE, CURRENT)
        ]

    level_structs = [
        struct(
            lit(name).alias("risk_level"), *count_by_side("n_", col("level") == name)
        )
        for name in RISK_LEVELS
    ]
    share_cols = {
        f"{name}_share": try_divide(f"n_{name}", f"all_{name}")
        for name in (BASELINE, CURRENT)
    }
    return (
        union_sides(baseline.select(level), current.select(level))
        .agg(
            array(*level_structs).alias("levels"),
            *count_by_side("all_", col("level").isNotNull()),
        )
        .select(inline("levels"), "all_baseline", "all_current")
        .withColumns(share_cols)
        .withColumn("share_change", expr("current_share - baseline_share"))
        .drop("all_baseline", "all_current")
    )


def _distance(discrete: Column) -> Column:
    return when(discrete, col("jensen_shannon")).otherwise(_scaled_wasserstein())


def _scaled_wasserstein() -> Column:
    return expr(f"wasserstein / greatest(baseline_std, {MIN_STDDEV}D)")


def _ks_p_value() -> Column:
    return kolmogorov_tail(
        expr(
            "ks * sqrt(try_divide(double(n_baseline) * n_values, n_baseline + n_values))"
        )
    )


def _chi2_p_value(statistic: Column) -> Column:
    """Return the chi-squared p-value, or null if the test is undefined.

    When the test is defined, a null statistic can only come from an unseen category, so the p-value is 0.
    """
    is_defined = expr("n_baseline > 0 AND n_values > 0 AND n_distinct > 1")
    return when(
        is_defined,
        coalesce(chi_squared_tail(statistic, expr("n_distinct - 1")), lit(0.0)),
    )


def _may_be_at_most(estimated_distinct: int, limit: int) -> bool:
    """Check whether the exact distinct count could be at most ``limit``.

    HyperLogLog estimates low cardinalities from its occupied registers, so any overestimate is well below 2x.
    """
    return estimated_distinct <= 2 * limit
