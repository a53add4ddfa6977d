"""Exact distribution distances between the baseline and each group of current data, for many columns at once.

Each input is scanned once to compute value counts, and all later steps use those counts. Neither input has to fit in
memory, and the baseline is never replicated per group. Each column is range-partitioned into slices with similar
numbers of count rows, a window over the slice totals gives each group's cumulative count at the start of each slice,
and the inputs are compared slice by slice. A large group is distributed across all slices, and a value shared by many
groups across several shards. Slice boundaries come from a sample, but only affect load balancing, not the results.

The steps exchange three kinds of row:

* a *count* is the frequency of one value of one column, in one group or in the baseline;
* a *slice range* locates a group in a slice, with its number of preceding values and its total number of values;
* a *partial aggregate* is one slice range's contribution to its group's statistics.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    count,
    lag,
    lit,
    pmod,
    posexplode,
)

from plumbline.functions.values import finite
from plumbline.kernels.distances import (
    PART_SCHEMA,
    SUMMARY_SCHEMA,
    SliceBoundaries,
    BaselineSummary,
    boundaries_from_quantiles,
    measure_slice,
    merge_slice_summaries,
    slice_at_share,
    summarize_slice,
)
from plumbline.operators.curves import with_floor_index
from plumbline.operators.frames import (
    broadcast_if_small,
    join_per_feature,
    keyed_schema,
    create_local_df,
)
from plumbline.operators.ordering import cumulative_window
from plumbline.session import materialize, get_shuffle_parallelism, run_concurrently

MIN_SLICE_ROWS = 500_000
MAX_SLICE_ROWS = 2_000_000

# Limit across all columns. It bounds the sample and baseline summaries, the only data collected and sent to tasks.
MAX_SLICES = 1 << 20

_SAMPLES_PER_SLICE = 20
_SLICES_PER_TASK = 4


class CountedBaseline(NamedTuple):
    """Materialized baseline ``value_counts``, used in place of the raw baseline for repeated comparisons."""

    counts: DataFrame


Baseline = DataFrame | CountedBaseline


def compare_distributions(
    baseline: Baseline,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare each group of ``current`` with the full ``baseline``, column by column, ignoring missing values.

    Returns one row per group and ``feature``; without ``by``, one per feature even if ``current`` is empty:

    * ``n_rows``, ``n_values`` and ``mean`` of the group; ``n_baseline``, ``baseline_mean`` and ``baseline_std``;
    * ``n_distinct`` values across both inputs, of which ``n_new`` do not occur in the baseline;
    * ``ks``, the maximum distance between the CDFs, and ``wasserstein``, the area between them;
    * ``jensen_shannon``, the distance between the relative value frequencies, using the natural logarithm;
    * ``chi2``, the goodness of fit of the group's counts to the baseline proportions, null if any value is new;
    * ``homogeneity``, Pearson's two-sample statistic. With two distinct values it is the squared pooled z-statistic.

    The last five are null if either input has no values.
    """
    counts_df = _count_values(baseline, current, columns, by)
    n_counts = counts_df.count()
    non_null_df = counts_df.filter("_value IS NOT NULL")
    boundaries = _compute_balanced_cuts(non_null_df, n_counts, len(columns))
    sliced_df = _assign_slices(non_null_df, boundaries)

    summaries = _summarize_baseline_slices(sliced_df.filter("_baseline"), boundaries)
    partials_df = _compute_slice_stats(
        sliced_df, summaries, by, may_crowd=bool(by) and n_counts > MAX_SLICE_ROWS
    )
    missing_df = counts_df.filter("_value IS NULL AND NOT _baseline").selectExpr(
        *by, "_column", "_n AS _missing"
    )
    return _merge_slice_stats(
        partials_df.unionByName(missing_df, allowMissingColumns=True),
        dict(zip(columns, summaries, strict=True)),
        by,
    )


def _count_values(
    baseline: Baseline, current: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return both inputs' materialized value counts, keyed by column index. Missing values are grouped under null."""

    def compute_counts(
        df: DataFrame, keys: Sequence[str], is_baseline: bool
    ) -> DataFrame:
        values_df = df.select(
            *keys, posexplode(array(*map(finite, columns))).alias("_column", "_value")
        )
        counts_df = values_df.groupBy(*values_df.columns).agg(count("*").alias("_n"))
        return materialize(counts_df).withColumn("_baseline", lit(is_baseline))

    def get_baseline_counts() -> DataFrame:
        if isinstance(baseline, DataFrame):
            return compute_counts(baseline, [], is_baseline=True)
        col_index = array_position(lit(list(columns)), col("feature")).cast("int") - 1
        precomputed_df = baseline.counts.withColumn("_column", col_index).filter(
            "_column >= 0"
        )
        return precomputed_df.selectExpr(
            "_column", "value AS _value", "n AS _n", "true AS _baseline"
        )

    current_counts_df, baseline_counts_df = run_concurrently(
        current.sparkSession,
        lambda: compute_counts(current, by, is_baseline=False),
        get_baseline_counts,
    )
    return current_counts_df.unionByName(baseline_counts_df, allowMissingColumns=True)


def _compute_balanced_cuts(
    counts_df: DataFrame, n_counts: int, n_columns: int
) -> list[SliceBoundaries]:
    target_rows = n_counts / (
        _SLICES_PER_TASK * get_shuffle_parallelism(counts_df.sparkSession)
    )
    rows_per_slice = max(
        min(target_rows, MAX_SLICE_ROWS), MIN_SLICE_ROWS, n_counts / MAX_SLICES
    )
    if n_counts <= rows_per_slice:
        return [boundaries_from_quantiles(np.empty(0))] * n_columns

    stride = int(min(_SAMPLES_PER_SLICE, rows_per_slice))
    sample = (
        counts_df.select("_column", "_value")
        .sample(stride / rows_per_slice, seed=0)
        .toArrow()
    )
    col_indices, values = (column.to_numpy() for column in sample.columns)
    return [
        boundaries_from_quantiles(
            np.sort(values[col_indices == col_index])[stride::stride]
        )
        for col_index in range(n_columns)
    ]


def _assign_slices(
    counts_df: DataFrame, boundaries: Sequence[SliceBoundaries]
) -> DataFrame:
    """Add each value's slice index (``_slice``) and that slice's shard count (``_shards``)."""
    max_slices = max(len(shards) for _, shards in boundaries)
    if max_slices == 1:
        return counts_df.selectExpr("*", "0 AS _slice", "1 AS _shards")
    rows = [
        (col_index, np.append(-np.inf, edges), shards)
        for col_index, (edges, shards) in enumerate(boundaries)
    ]
    slices_df = create_local_df(
        counts_df.sparkSession,
        rows,
        "_column int, _starts array<double>, _spread array<int>",
    )
    indexed_df = with_floor_index(
        join_per_feature(counts_df, slices_df, ["_column"]),
        col("_starts"),
        col("_value"),
        max_slices,
        "_slice",
    )
    return indexed_df.select(
        *counts_df.columns, "_slice", F.expr("_spread[_slice] AS _shards")
    )


def _summarize_baseline_slices(
    baseline_counts_df: DataFrame, boundaries: Sequence[SliceBoundaries]
) -> list[BaselineSummary]:
    slice_summaries = (
        baseline_counts_df.select("_column", "_slice", "_value", "_n")
        .groupBy("_column", "_slice")
        .applyInArrow(summarize_slice, SUMMARY_SCHEMA)
        .toArrow()
        .sort_by("_slice")
    )
    return [
        merge_slice_summaries(
            edges, slice_summaries.filter(pc.field("_column") == col_index)
        )
        for col_index, edges in enumerate(boundaries)
    ]


def _build_slice_ranges(
    counts_df: DataFrame, summaries: Sequence[BaselineSummary], by: Sequence[str]
) -> DataFrame:
    """Split each group's value domain into ranges, each covering the slices ``_first`` to ``_last``.

    Each slice in which the group has values gets a range. Consecutive slices in which it has none, a *gap*, collapse
    into one range, so the range count is bounded by the number of values rather than groups times slices. A gap is
    routed to the only one of its slices that needs value-level data: where the baseline CDF crosses the group's.
    """

    @arrow_udf("int")
    def find_crossing_slice(col_indices: pa.Array, cdf_values: pa.Array) -> pa.Array:
        return pa.array(
            slice_at_share(summaries, col_indices.to_numpy(), cdf_values.to_numpy())
        )

    group_cols = [*by, "_column"]
    offsets_df = (
        counts_df.groupBy(*group_cols, "_slice", "_shards")
        .agg(F.sum("_n").alias("_n"))
        .select(
            "*",
            (
                F.sum("_n").over(cumulative_window(group_cols, ["_slice"])) - col("_n")
            ).alias("_before"),
            F.sum("_n").over(Window.partitionBy(*group_cols)).alias("_total"),
            lag("_slice")
            .over(Window.partitionBy(*group_cols).orderBy("_slice"))
            .alias("_previous"),
        )
        .withColumn(
            "_overtaking", find_crossing_slice("_column", F.expr("_before / _total"))
        )
    )
    last_slice = f"array({', '.join(str(len(summary.cuts.edges)) for summary in summaries)})[_column]"
    occupied_range = f"""struct(false AS _gap, _slice, _shards, IF(_before = 0, 0, _slice) AS _first,
                          IF(_before + _n = _total, {last_slice}, _slice) AS _last)"""
    gap_range = """struct(true AS _gap, least(greatest(_overtaking, _previous + 1), _slice - 1) AS _slice, 1 AS _shards,
                    _previous + 1 AS _first, _slice - 1 AS _last)"""
    ranges_expr = f"inline(IF(_previous + 1 < _slice, array({gap_range}, {occupied_range}), array({occupied_range})))"
    return offsets_df.select(*group_cols, "_before", "_total", F.expr(ranges_expr))


def _shard_skewed_slices(
    ranges_df: DataFrame, baseline_counts_df: DataFrame
) -> DataFrame:
    """Salt slices that receive too many gaps into extra shards, replicating the baseline slice to each shard.

    For example, every group with two values looks up the baseline median. One replica is created per
    ``MAX_SLICE_ROWS`` gaps, so replication adds no more work than the gaps themselves.
    """
    slice_keys = ["_column", "_slice"]
    extra_shards_df = (
        ranges_df.filter("_gap")
        .groupBy(*slice_keys)
        .agg(F.expr(f"int(count(*) / {MAX_SLICE_ROWS}) AS _extra"))
    )
    skewed_df = broadcast_if_small(extra_shards_df.filter("_extra > 0"))
    shard_expr = F.expr("IF(_gap AND _extra > 0, -1 - pmod(_draw, _extra), _shard)")
    replicas_df = baseline_counts_df.join(skewed_df, slice_keys).withColumn(
        "_shard", F.expr("explode(sequence(-_extra, -1))")
    )
    return (
        ranges_df.join(skewed_df, slice_keys, "left")
        .withColumn("_shard", shard_expr)
        .unionByName(replicas_df, allowMissingColumns=True)
    )


def _compute_slice_stats(
    counts_df: DataFrame,
    summaries: Sequence[BaselineSummary],
    by: Sequence[str],
    may_crowd: bool,
) -> DataFrame:
    def assign_shards(df: DataFrame) -> DataFrame:
        group_hash = F.hash("_column", *by)
        return df.withColumns(
            {"_draw": group_hash, "_shard": pmod(group_hash, col("_shards"))}
        )

    ranges_df = assign_shards(
        _build_slice_ranges(counts_df.filter("NOT _baseline"), summaries, by)
    )
    if may_crowd:
        ranges_df = _shard_skewed_slices(
            materialize(ranges_df), counts_df.filter("_baseline")
        )
    return (
        assign_shards(counts_df)
        .unionByName(ranges_df, allowMissingColumns=True)
        .groupBy("_column", "_slice", "_shard")
        .applyInArrow(
            lambda table: measure_slice(table, by, summaries),
            keyed_schema(counts_df, by, PART_SCHEMA),
        )
    )


def _merge_slice_stats(
    partials_df: DataFrame, summaries: Mapping[str, BaselineSummary], by: Sequence[str]
) -> DataFrame:
    """Merge the per-slice partial aggregates, accounting for baseline values absent from each group."""
    baseline_stats_df = create_local_df(
        partials_df.sparkSession,
        [
            (
                col_index,
                name,
                int(summary.ranks[-1]),
                summary.n_distinct,
                summary.mean,
                summary.std,
            )
            for col_index, (name, summary) in enumerate(summaries.items())
        ],
        "_column int, feature string, n_baseline bigint, _distinct bigint, _mean double, _std double",
    )
    if not by:
        partials_df = partials_df.unionByName(
            baseline_stats_df.select("_column"), allowMissingColumns=True
        )
    sum_cols = [
        "_n",
        "_missing",
        "_new",
        "_matched",
        "_sum",
        "_area",
        "_divergence",
        "_fit",
        "_homogeneity",
    ]
    totals_df = partials_df.groupBy(*by, "_column").agg(
        F.max("_ks").alias("_ks"),
        *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_cols],
    )
    unmatched_fraction = "(n_baseline - _matched) / n_baseline"
    metric_exprs = {
        "ks": "_ks",
        "wasserstein": "greatest(_area, 0)",
        "jensen_shannon": f"sqrt(greatest(_divergence + {unmatched_fraction} * ln(2), 0) / 2)",
        "chi2": f"IF(_new = 0, (_fit + {unmatched_fraction}) * _n, NULL)",
        "homogeneity": f"(_homogeneity * n_baseline + {unmatched_fraction}) * _n",
    }
    return join_per_feature(totals_df, baseline_stats_df, ["_column"]).selectExpr(
        *by,
        "feature",
        "_n + _missing AS n_rows",
        "_n AS n_values",
        "try_divide(_sum, _n) AS mean",
        "n_baseline",
        "IF(n_baseline > 0, _mean, NULL) AS baseline_mean",
        "IF(n_baseline > 0, _std, NULL) AS baseline_std",
        "_distinct + _new AS n_distinct",
        "_new AS n_new",
        *[
            f"IF(_n > 0 AND n_baseline > 0, {expr}, NULL) AS {name}"
            for name, expr in metric_exprs.items()
        ],
    )
