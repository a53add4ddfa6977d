"""Exact column statistics: value counts, profiles and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, posexplode

from plumbline.functions.values import equal_width_bin, finite
from plumbline.operators.frames import (
    collect_column_stats,
    join_per_feature,
    create_local_df,
    melt,
    melt_sides,
    union_sides,
)
from plumbline.operators.ordering import summarize_counts

QUARTILES = {"p25": 0.25, "p50": 0.50, "p75": 0.75}


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    keep_missing: bool = False,
) -> DataFrame:
    """Return the count ``n`` per ``feature`` and ``value``. Missing values count as null if ``keep_missing`` is set."""
    values = melt(df, columns, by).withColumn("value", finite("value"))
    filtered = values if keep_missing else values.filter("value IS NOT NULL")
    return filtered.groupBy(*by, "feature", "value").agg(count("*").alias("n"))


def column_profile(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute counts, moments, exact quartiles, distinct count and mode for each baseline and current column.

    All statistics are derived from distributed value counts. Spark's ``percentile`` and ``mode`` would collect all of
    a column's distinct values in a single task.
    """
    counts = (
        melt_sides(baseline, current, columns)
        .groupBy("side", "feature", finite("value").alias("value"))
        .agg(
            count_if("is_row").alias("rows"),
            F.expr("count_if(abs(value) = double('inf')) AS infinite"),
        )
        .withColumn("n", F.expr("IF(value IS NULL, 0, rows)"))
    )
    leading_stats = {
        "n_values": "sum(n)",
        "n_missing": "sum(rows - n)",
        "n_infinite": "sum(infinite)",
        "mean": "try_divide(sum(mass), sum(n))",
        "std": "sqrt(try_divide(sum(n * pow(value - try_divide(total_mass, total_n), 2)), sum(n) - 1))",
        "min_value": "min(value)",
    }
    trailing_stats = {
        "max_value": "max(value)",
        "n_distinct": "count(value)",
        "most_common": "min(value) FILTER (WHERE n = largest_n)",
        "most_common_count": "max(n)",
    }
    aggregates = [
        F.expr(f"{expr} AS {name}")
        for name, expr in {**leading_stats, **trailing_stats}.items()
    ]
    by = ["side", "feature"]
    return summarize_counts(counts, QUARTILES, by, aggregates).select(
        *by, *leading_stats, *QUARTILES, *trailing_stats
    )


def histograms(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str], bins: int = 30
) -> DataFrame:
    """Compute equal-width histograms of the baseline and current data, including empty bins.

    When ``edges`` is 'own', each dataset's bins cover its own range; when it is 'shared', they cover the combined range
    so the histograms can be overlaid. A zero-width range has one bin, and a dataset without values has none.
    """
    ranges = [
        collect_column_stats(df, columns, low=F.min, high=F.max)
        for df in (baseline, current)
    ]

    def build_bin_ranges(stats: dict) -> list[tuple]:
        bounds = {
            name: [side[name] for side in ranges if name in side] for name in stats
        }
        shared = [
            (
                "shared",
                name,
                min(r.low for r in bounds[name]),
                max(r.high for r in bounds[name]),
            )
            for name in stats
        ]
        return [("own", *row) for row in stats.values()] + shared

    sides = [
        _count_bins(df, build_bin_ranges(stats), bins)
        for df, stats in zip((baseline, current), ranges, strict=True)
    ]
    return union_sides(*sides).selectExpr(
        "edges",
        "side",
        "feature",
        "bin",
        f"low + bin * (high - low) / {bins} AS bin_low",
        f"low + (bin + 1) * (high - low) / {bins} AS bin_high",
        "coalesce(count, 0) AS n_values",
    )


def _count_bins(df: DataFrame, bin_ranges: Sequence[tuple], bins: int) -> DataFrame:
    """Compute a histogram for each (edges, feature, low, high) tuple in a single scan."""
    bin_indices = array(
        *[
            equal_width_bin(finite(name), low, high, bins)
            for _, name, low, high in bin_ranges
        ]
    )
    counts = (
        df.select(posexplode(bin_indices.cast("array<int>")).alias("span", "bin"))
        .groupBy("span", "bin")
        .count()
    )
    rows = [(index, *bin_range) for index, bin_range in enumerate(bin_ranges)]
    ranges = create_local_df(
        df.sparkSession,
        rows,
        "span int, edges string, feature string, low double, high double",
    )
    all_bins = ranges.withColumn(
        "bin", F.expr(f"explode(sequence(0, IF(low < high, {bins - 1}, 0)))")
    )
    return join_per_feature(all_bins, counts, ["span", "bin"])
