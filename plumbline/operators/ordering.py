"""Skew-resistant row numbers, running totals and quantiles over groups of any size.

A window function processes each group in a single task. These operators instead range-partition the rows, compute
within each partition (a *slice*), and add an offset from the group's preceding partitions. A group with a third of all
rows is therefore spread across a third of the partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from plumbline.functions.values import ColumnOrName
from plumbline.operators.frames import broadcast_if_small, join_null_safe
from plumbline.session import materialize

SLICE = "_slice"
NEIGHBOURS = "_neighbours"


def assign_range_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition rows roughly evenly and add ``SLICE``, a partition id that is non-decreasing in ``order_by``.

    Spark resamples the range boundaries on each execution, so the result must be materialized if it is read twice.
    """
    return df.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id())


def cumulative_window(
    by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    """Build a window spec for running totals. Only suitable for groups of bounded size."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    has_copies: bool = False,
    with_neighbours: bool = False,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    Only exact duplicates may tie on the sort keys. With ``has_copies``, rows are salted with a unique id so that
    heavily duplicated rows spread across partitions. The id is assigned after sorting within partitions, so it is
    deterministic across task retries.

    ``with_neighbours`` adds ``NEIGHBOURS``, a struct of the group's ``first`` and ``last`` positions known to be in
    the row's partition. It is null if there are too many groups to broadcast the offsets, which forces another shuffle.
    """
    sort_keys = [*by, *order_by]
    row_id = monotonically_increasing_id()
    if has_copies:
        partitioned_df = (
            df.sortWithinPartitions(*sort_keys)
            .withColumn("_copy", row_id)
            .repartitionByRange(*sort_keys, "_copy")
        )
    else:
        partitioned_df = df.repartitionByRange(*sort_keys)
    id_cols = spark_partition_id().alias(SLICE), row_id.alias("_serial")
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_keys).select(*df.columns, *id_cols)
    )
    partition_stats_df = sorted_df.groupBy(SLICE, *by).agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    preceding_count = F.sum("_size").over(cumulative_window(by, [SLICE])) - col("_size")
    offsets_df = partition_stats_df.select(
        SLICE,
        *by,
        (preceding_count - col("_first")).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*by)).alias("group_size"),
        struct(
            preceding_count.alias("first"),
            (preceding_count + col("_size") - 1).alias("last"),
        ).alias(NEIGHBOURS),
    )
    lookup_df = broadcast_if_small(offsets_df)
    neighbour_cols = (
        [when(lit(lookup_df is not offsets_df), col(NEIGHBOURS)).alias(NEIGHBOURS)]
        if with_neighbours
        else []
    )
    return join_null_safe(sorted_df, lookup_df, [SLICE, *by]).select(
        *df.columns,
        expr("_serial + _offset AS position"),
        "group_size",
        *neighbour_cols,
    )


def running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<name>`` and group total ``total_<name>`` for each value column.

    Values must not be null, and rows must be unique on ``by`` and ``order_by``: aggregate ties first.
    """
    running_cols = {
        f"running_{name}": _running_sum(name, order_by, by) for name in value_cols
    }
    total_cols = [f"total_{name}" for name in value_cols]
    return (
        _with_slice_offsets(df, value_cols, order_by, by)
        .withColumns(running_cols)
        .select(*df.columns, *running_cols, *total_cols)
    )


def summarize_counts(
    counts_df: DataFrame,
    quantile_levels: Mapping[str, float],
    by: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Compute ``agg_exprs`` and exact quantiles from the count ``n`` of each distinct ``value``.

    Each quantile is interpolated at position ``level * (total - 1)``. Partition subtotals locate these positions, so
    only the partitions containing one are sorted. ``agg_exprs`` may reference the group's ``total_n``, ``largest_n``
    and ``total_mass`` (the count-weighted sum of its values). A null value is allowed if its count is zero.
    """
    weighted_df = counts_df.withColumn("mass", expr("coalesce(value * n, 0)"))
    with_offsets_df = _with_slice_offsets(weighted_df, ["n", "mass"], ["value"], by)
    positions = {
        name: f"{level}D * (total_n - 1)" for name, level in quantile_levels.items()
    }
    contains_quantile = " OR ".join(
        f"_before_n <= ceil({pos}) AND floor({pos}) < _through_n"
        for pos in positions.values()
    )

    def interpolate_quantile(name: str, pos: str) -> Column:
        low, high = (
            f"min(value) FILTER (WHERE running > {round_func}({pos}))"
            for round_func in ("floor", "ceil")
        )
        return expr(f"{low} + ({high} - {low}) * max({pos} - floor({pos})) AS {name}")

    cumulative_df = with_offsets_df.filter(contains_quantile).withColumn(
        "running", _running_sum("n", ["value"], by)
    )
    quantiles_df = cumulative_df.groupBy(*by).agg(
        *[interpolate_quantile(name, pos) for name, pos in positions.items()]
    )
    return join_null_safe(
        with_offsets_df.groupBy(*by).agg(*agg_exprs), quantiles_df, by, "left"
    )


def _with_slice_offsets(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str],
) -> DataFrame:
    """Range-partition rows and add each group's totals, maxima, and exclusive and inclusive partition prefix sums."""
    partitioned_df = materialize(assign_range_slices(df, [*by, *order_by]))
    subtotals_df = partitioned_df.groupBy(SLICE, *by).agg(
        *[F.sum(name).alias(name) for name in value_cols],
        *[F.max(name).alias(f"largest_{name}") for name in value_cols],
    )
    window_cols = {}
    for name in value_cols:
        cumulative_sum = F.sum(name).over(cumulative_window(by, [SLICE]))
        window_cols[f"_before_{name}"], window_cols[f"_through_{name}"] = (
            cumulative_sum - col(name),
            cumulative_sum,
        )
        window_cols[f"total_{name}"] = F.sum(name).over(Window.partitionBy(*by))
        window_cols[f"largest_{name}"] = F.max(f"largest_{name}").over(
            Window.partitionBy(*by)
        )
    return join_null_safe(
        partitioned_df,
        broadcast_if_small(subtotals_df.withColumns(window_cols).drop(*value_cols)),
        [SLICE, *by],
    )


def _running_sum(
    value_col: str, order_by: Sequence[ColumnOrName], by: Sequence[str]
) -> Column:
    return col(f"_before_{value_col}") + F.sum(value_col).over(
        cumulative_window([SLICE, *by], order_by)
    )
