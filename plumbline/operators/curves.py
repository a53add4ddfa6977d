"""Binary search and interpolation on sorted array columns, compatible with whole-stage code generation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, get, greatest, least, lit, when


def with_floor_index(
    df: DataFrame, sorted_array: Column, value: Column, max_size: int, output_col: str
) -> DataFrame:
    """Add the index of the last element of an ascending array that is at most ``value``, or 0 if there is none.

    The binary search uses one projection per step, which is several times faster than a loop in a lambda function.
    """
    index = col(output_col)
    indexed_df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_size.bit_length())):
        candidate = index + (1 << bit)
        indexed_df = indexed_df.withColumn(
            output_col,
            when(get(sorted_array, candidate) <= value, candidate).otherwise(index),
        )
    # The generator blocks predicate pushdown: a filter on the result would otherwise triple in size at every step.
    return indexed_df.withColumn(output_col, explode(array(index)))


def with_interpolated(
    df: DataFrame, xs: Column, ys: Column, x: Column, max_size: int, output_col: str
) -> DataFrame:
    """Add the linear interpolation of the points (xs, ys) at ``x``, using the endpoint values outside their range."""
    index = col("_segment")
    x0 = get(xs, index)
    y0 = get(ys, index)
    x1 = get(xs, index + 1)
    y1 = get(ys, index + 1)
    interpolated = least(y0 + (y1 - y0) * ((x - x0) / (x1 - x0)), greatest(y0, y1))
    y = when((x > x0) & x1.isNotNull(), interpolated).when(x.isNotNull(), y0)
    return (
        with_floor_index(df, xs, x, max_size, "_segment")
        .withColumn(output_col, y)
        .drop("_segment")
    )
