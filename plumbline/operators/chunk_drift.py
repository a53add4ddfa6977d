"""Per-chunk feature drift, measured against the full baseline."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, posexplode, skewness, when

from plumbline.functions.values import equal_width_bin, finite
from plumbline.kernels.chunk_gaps import (
    GAP_SCHEMA,
    CdfKnots,
    bound_gaps,
    build_cdf_knots,
)
from plumbline.operators.categories import compare_categories
from plumbline.operators.chunks import CHUNK, colocate_chunks
from plumbline.operators.frames import (
    cast_to_double,
    collect_column_stats,
    keyed_schema,
)
from plumbline.operators.ordering import running_totals
from plumbline.session import materialize

# Maximum number of baseline values (CDF knots), across all features, sent to each task.
MAX_LANDMARKS = 1_000_000

_OUTSIDE_BIN = -1


class IndexedBaseline(NamedTuple):
    """Materialized baseline ``value_counts`` and per-feature CDF knots. ``complete`` means every value is a knot."""

    distribution: DataFrame
    landmarks: dict[str, CdfKnots]
    complete: bool


def index_baseline(counts_df: DataFrame, columns: Sequence[str]) -> IndexedBaseline:
    """Build the baseline index for ``chunk_ks``. It needs no chunks, so it can run concurrently with chunking."""
    counts_df = materialize(counts_df)
    is_complete = counts_df.count() <= MAX_LANDMARKS
    knots_df = (
        counts_df if is_complete else _downsample_distribution(counts_df, len(columns))
    )
    return IndexedBaseline(
        counts_df, _collect_landmarks(knots_df, columns), is_complete
    )


def chunk_ks(
    baseline: DataFrame | IndexedBaseline,
    chunked_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``statistic`` and ``n_values`` per group, chunk and ``feature``.

    ``baseline`` is passed as its ``value_counts``. Each task holds whole chunks and looks up their values in at most
    ``MAX_LANDMARKS`` baseline CDF knots. If the knots cover every baseline value, the result is already exact. Otherwise
    they bound each CDF gap tightly enough to leave only one or two candidates per chunk for the maximum, and only those
    are ranked against the full distributed baseline. Both paths reuse the partitioning from ``assign_chunks``.
    """
    keys = [*by, CHUNK]
    counts_df, knots, is_complete = (
        index_baseline(baseline, columns)
        if isinstance(baseline, DataFrame)
        else baseline
    )
    gaps_df = cast_to_double(colocate_chunks(chunked_df, by), columns, keys).mapInArrow(
        lambda batches: bound_gaps(batches, keys, knots),
        keyed_schema(chunked_df, keys, GAP_SCHEMA),
    )
    if not is_complete:
        gaps_df = _resolve_exact_ranks(materialize(gaps_df), counts_df, keys)
    return gaps_df.selectExpr(*keys, "feature", "n_values", "gap AS statistic")


def chunk_js(
    baseline: DataFrame,
    chunked_df: DataFrame,
    columns: Sequence[str],
    categorical: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the base-2 Jensen-Shannon ``distance`` between each chunk's histogram and the baseline's.

    Numeric features use equal-width bins over the baseline range, with the bin count from Doane's rule (1976), plus one
    bin for out-of-range values. Categorical and constant features are compared without binning.
    """
    numeric_cols = [name for name in columns if name not in categorical]
    column_stats = (
        collect_column_stats(
            baseline, numeric_cols, n=count, low=F.min, high=F.max, skew=skewness
        )
        if numeric_cols
        else {}
    )
    bin_exprs = {
        name: _doane_bin(name, stats)
        for name, stats in column_stats.items()
        if stats.n >= 3 and stats.low < stats.high
    }
    comparison_df = compare_categories(
        baseline.withColumns(bin_exprs),
        chunked_df.withColumns(bin_exprs),
        columns,
        [*by, CHUNK],
    )
    return comparison_df.select(
        *by,
        CHUNK,
        "feature",
        (col("jensen_shannon") / math.sqrt(math.log(2))).alias("distance"),
    )


def select_top_drifted(ks_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` features with the highest mean ``chunk_ks`` statistic, breaking ties by ascending name."""
    feature_stats_df = (
        ks_df.filter("statistic IS NOT NULL")
        .groupBy("feature")
        .agg(avg("statistic").alias("mean_ks"), F.max("statistic").alias("max_ks"))
    )
    # Round so that means differing only by floating-point summation order count as ties.
    ranking_expr = "sort_array(collect_list(struct(-round(mean_ks, 12), feature, mean_ks, max_ks)))"
    top_df = feature_stats_df.selectExpr(
        f"slice({ranking_expr}, 1, {k}) AS top"
    ).select(posexplode("top"))
    return top_df.selectExpr(
        "pos + 1 AS drift_rank", "col.feature", "col.mean_ks", "col.max_ks"
    )


def _downsample_distribution(counts_df: DataFrame, n_features: int) -> DataFrame:
    """Keep each feature's maximum and the values where its cumulative count crosses a multiple of a fixed stride."""
    stride = f"ceil(total_n / {max(MAX_LANDMARKS // n_features, 1)})"
    return running_totals(counts_df, ["n"], ["value"], ["feature"]).filter(
        f"running_n DIV {stride} > (running_n - n) DIV {stride} OR running_n = total_n"
    )


def _collect_landmarks(
    knots_df: DataFrame, columns: Sequence[str]
) -> dict[str, CdfKnots]:
    table = knots_df.toArrow().sort_by("value")

    def build_feature_knots(name: str) -> CdfKnots:
        rows = table.filter(pc.field("feature") == name)
        counts = rows["n"].to_numpy()
        ranks = (
            rows["running_n"].to_numpy()
            if "running_n" in rows.column_names
            else np.cumsum(counts)
        )
        return build_cdf_knots(rows["value"].to_numpy(), counts, ranks)

    return {name: build_feature_knots(name) for name in columns}


def _resolve_exact_ranks(
    gaps_df: DataFrame, counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rank candidate values against the full baseline by merging them into its sorted counts with a count of zero."""
    candidates_df = gaps_df.filter("value IS NOT NULL")
    zero_counts_df = candidates_df.selectExpr("feature", "value", "0L AS n")
    merged_df = (
        counts_df.unionByName(zero_counts_df)
        .groupBy("feature", "value")
        .agg(F.sum("n").alias("n"))
    )
    exact_gap = expr(
        "greatest(share_upto - running_n / total_n, (running_n - n) / total_n - share_below)"
    )
    ranked_df = candidates_df.join(
        running_totals(merged_df, ["n"], ["value"], ["feature"]), ["feature", "value"]
    )
    return (
        gaps_df.filter("value IS NULL")
        .unionByName(ranked_df.withColumn("gap", exact_gap).select(*gaps_df.columns))
        .groupBy(*keys, "feature", "n_values")
        .agg(F.max("gap").alias("gap"))
    )


def _doane_bin(name: str, stats: Row) -> Column:
    skew_std_error = math.sqrt(6 * (stats.n - 2) / ((stats.n + 1) * (stats.n + 3)))
    n_bins = math.ceil(
        1
        + math.log2(stats.n)
        + math.log2(1 + abs(round(stats.skew, 12)) / skew_std_error)
    )
    value = finite(name)
    bin_index = equal_width_bin(value, stats.low, stats.high, n_bins)
    return when(value.between(stats.low, stats.high), bin_index).when(
        value.isNotNull(), _OUTSIDE_BIN
    )
