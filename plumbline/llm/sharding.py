"""Shard documents by Hilbert curve order over several metadata columns.

A lexicographic sort only enables data skipping on the leading column. A contiguous range of the Hilbert curve has a
small bounding box in every column, so file-level min/max statistics can prune on any of them.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    expr,
    get,
    lit,
    when,
    xxhash64,
)

from plumbline.llm.frames import ROW, pack_rows, quoted_column, unpack_rows
from plumbline.llm.kernels.hilbert import hilbert_index
from plumbline.operators.ordering import number_rows, running_totals
from plumbline.session import materialize, run_concurrently

MAX_BITS = 12


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], n_shards: int, *, bits: int = 8
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, the zero-based row number within the shard.

    Each of the ``dimensions`` (numeric, string or date columns) is split into ``2 ** bits`` equal-frequency cells using
    exact counts. Rows are sorted by Hilbert index and split into shards whose sizes differ by at most one, even if most
    rows fall into the same cell.

    Nulls go to the lowest cell. Ties are broken by a row hash, so the result does not depend on the input partitioning.
    Duplicate rows get consecutive slots. If there are fewer rows than shards, some shards are empty.
    """
    if (
        n_shards < 1
        or not 1 <= bits <= MAX_BITS
        or not 1 <= len(dimensions) * bits <= 63
    ):
        raise ValueError(
            f"Need a shard, a dimension, 1 to {MAX_BITS} bits for each, and at most 63 bits in all"
        )
    values = [quoted_column(name) for name in dimensions]
    cells = [
        _find_cell(value, boundaries, bits)
        for value, boundaries in zip(
            values, _compute_cell_boundaries(docs, values, bits), strict=True
        )
    ]

    @arrow_udf("long")
    def hilbert_index_udf(points):
        return pa.array(
            hilbert_index(
                points.flatten().to_numpy().reshape(-1, len(dimensions)), bits
            )
        )

    hash_cols = [
        quoted_column(name).cast("string") if "map<" in dtype else quoted_column(name)
        for name, dtype in docs.dtypes
    ]
    packed = pack_rows(
        docs,
        curve_index=hilbert_index_udf(array(*cells)),
        tiebreak=xxhash64(*hash_cols),
    )
    numbered = number_rows(packed, ["curve_index", "tiebreak"], has_copies=True)
    sharded = numbered.withColumn(
        "shard", expr(f"int(position * {n_shards} DIV group_size)")
    ).selectExpr(
        ROW,
        "curve_index",
        "shard",
        f"position - (shard * group_size + {n_shards - 1}) DIV {n_shards} AS slot",
    )
    return unpack_rows(sharded, "curve_index", "shard", "slot")


def write_shards(
    sharded: DataFrame, path: str, *, rows_per_file: int = 1_000_000
) -> None:
    """Write ``assign_shards`` output to a new path, partitioned by shard. Each file holds a contiguous curve range."""
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def shard_manifest(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and its ``min_<name>`` and ``max_<name>`` statistics for data skipping."""
    bounds = [
        agg_fn(quoted_column(name)).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def _compute_cell_boundaries(
    docs: DataFrame, values: Sequence[Column], bits: int
) -> list[list[tuple]]:
    """Return (cell, minimum value) pairs for each dimension's non-empty cells. Values are binned by their midrank."""
    names = [f"dimension_{index}" for index in range(len(values))]
    point_counts = materialize(
        docs.select(*values).toDF(*names).groupBy(*names).count()
    )

    def collect_boundaries(name: str) -> list[tuple]:
        counts = point_counts.groupBy(col(name).alias("value")).agg(
            F.sum("count").alias("n")
        )
        cell = expr(f"int((running_n - n / 2) / total_n * {1 << bits}) AS cell")
        ranked = running_totals(counts, ["n"], ["value"]).filter("value IS NOT NULL")
        return sorted(map(tuple, ranked.groupBy(cell).agg(F.min("value")).collect()))

    return run_concurrently(
        docs.sparkSession, *[partial(collect_boundaries, name) for name in names]
    )


def _find_cell(value: Column, boundaries: list[tuple], bits: int) -> Column:
    """Binary search for the last cell whose lower bound is at most ``value``."""
    if not boundaries:
        return lit(0)
    cells = lit([0, *(cell for cell, _ in boundaries)])
    lower_bounds = lit([bound for _, bound in boundaries])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(lower_bounds, index + step - 1) <= value, index + step
        ).otherwise(index)

    return cells[
        aggregate(lit([1 << bit for bit in range(bits, -1, -1)]), lit(0), advance)
    ]
