"""Split data into chunks for monitoring over time, and compute the monitors that only aggregate those chunks."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from plumbline.functions.periods import SECONDS_PER_DAY, SECONDS_PER_HOUR
from plumbline.functions.values import finite, null_to_false
from plumbline.operators.frames import explode_records, union_sides
from plumbline.operators.ordering import NEIGHBOURS, number_rows
from plumbline.session import materialize, run_concurrently
from plumbline.spec import ModelSpec

CHUNK = "chunk_index"
SIDE_AND_CHUNK = ("side", CHUNK)

Period = Literal["hour", "day", "week"]

_IS_COLOCATED = "_in_one_place"
_PERIOD_SECONDS = {
    "hour": SECONDS_PER_HOUR,
    "day": SECONDS_PER_DAY,
    "week": 7 * SECONDS_PER_DAY,
}
_FIRST_MONDAY_EPOCH_SECONDS = 4 * SECONDS_PER_DAY


def assign_chunks(
    df: DataFrame,
    order_by: Sequence[str],
    chunk_size: int,
    by: Sequence[str] = (),
    short_last: Literal["keep", "drop", "merge"] = "keep",
    has_copies: bool = False,
) -> DataFrame:
    """Split each group into chunks of ``chunk_size`` consecutive rows, adding 0-based ``position`` and ``chunk_index``.

    ``short_last`` controls whether an incomplete final chunk is kept, dropped, or merged into the previous chunk.
    """
    numbered_df = number_rows(df, order_by, by, has_copies, with_neighbours=True)
    chunked_df = numbered_df.withColumn(CHUNK, expr(f"position DIV {chunk_size}"))
    n_full_chunks = expr(f"group_size DIV {chunk_size}")
    max_chunk_size = 2 * chunk_size if short_last == "merge" else chunk_size
    if short_last == "drop":
        chunked_df = chunked_df.filter(col(CHUNK) < n_full_chunks)
    elif short_last == "merge":
        chunked_df = chunked_df.withColumn(
            CHUNK, least(col(CHUNK), greatest(n_full_chunks - 1, lit(0)))
        )
    elif short_last != "keep":
        raise ValueError(
            f"short_last must be 'keep', 'drop' or 'merge': got {short_last!r}"
        )
    start_pos = f"{CHUNK} * {chunk_size}"
    end_pos = f"least({CHUNK} * {chunk_size} + {max_chunk_size}, group_size) - 1"
    is_colocated = null_to_false(
        expr(f"{NEIGHBOURS}.first <= {start_pos} AND {end_pos} <= {NEIGHBOURS}.last")
    )
    return chunked_df.withColumn(_IS_COLOCATED, is_colocated).drop(
        "group_size", NEIGHBOURS
    )


def colocate_chunks(
    chunked_df: DataFrame, by: Sequence[str] = (), then_by: Sequence[str] = ()
) -> DataFrame:
    """Make each chunk's rows contiguous within a single partition.

    The input must come from ``assign_chunks`` with no shuffle in between. It is already sorted, so only the few chunks
    that span a partition boundary are repartitioned. ``then_by`` orders the rows within a chunk.
    """
    boundary_chunks_df = chunked_df.filter(~col(_IS_COLOCATED)).repartition(*by, CHUNK)
    return (
        chunked_df.filter(_IS_COLOCATED)
        .union(boundary_chunks_df)
        .sortWithinPartitions(CHUNK, *by, *then_by)
    )


def assign_calendar_chunks(
    df: DataFrame, timestamp_col: str, period: Period
) -> DataFrame:
    """Assign one variable-size chunk per UTC hour, day or week (starting Monday). No sort is required."""
    if period not in _PERIOD_SECONDS:
        raise ValueError(
            f"period must be one of {list(_PERIOD_SECONDS)}: got {period!r}"
        )
    return df.withColumn(
        CHUNK,
        floor(
            (unix_seconds(timestamp_col) - _FIRST_MONDAY_EPOCH_SECONDS)
            / _PERIOD_SECONDS[period]
        ),
    )


def calendar_chunk_start(period: Period) -> Column:
    return timestamp_seconds(
        col(CHUNK) * _PERIOD_SECONDS[period] + _FIRST_MONDAY_EPOCH_SECONDS
    )


def chunk_baseline(
    baseline: DataFrame, spec: ModelSpec, columns: Sequence[str]
) -> DataFrame:
    return assign_chunks(
        baseline.select(spec.baseline_id, *columns), [spec.baseline_id], spec.chunk_size
    )


def chunk_log(
    log: DataFrame, spec: ModelSpec, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    order_by = [spec.logged_at, spec.prediction_id]
    return assign_chunks(
        log.select(*by, *order_by, *columns),
        order_by,
        spec.chunk_size,
        by,
        has_copies=True,
    )


def chunk_baseline_and_log(
    baseline: DataFrame, log: DataFrame, spec: ModelSpec, columns: Sequence[str] = ()
) -> DataFrame:
    """Chunk the baseline and log independently, rename each ID column to ``id``, and union the results."""
    baseline_chunks_df, log_chunks_df = run_concurrently(
        baseline.sparkSession,
        lambda: chunk_baseline(baseline, spec, columns).withColumnRenamed(
            spec.baseline_id, "id"
        ),
        lambda: chunk_log(log, spec, columns).withColumnRenamed(
            spec.prediction_id, "id"
        ),
    )
    return union_sides(baseline_chunks_df, log_chunks_df)


def get_chunk_boundaries(chunked_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return the position, ID and timestamp of the first and last row of each ``chunk_baseline_and_log`` chunk."""
    return chunked_df.groupBy(*SIDE_AND_CHUNK).agg(
        F.min("position").alias("start_index"),
        F.max("position").alias("end_index"),
        count("*").alias("n_rows"),
        min_by("id", "position").alias("first_id"),
        max_by("id", "position").alias("last_id"),
        F.min(spec.logged_at).alias("start_ts"),
        F.max(spec.logged_at).alias("end_ts"),
    )


def summary_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, ``n_missing``, ``missing_rate``, ``mean`` and sample ``std`` per group and ``feature``.

    A group may be a chunk or a calendar period, and ``df`` may be a streaming DataFrame.
    """

    def build_stats_struct(name: str) -> Column:
        return struct(
            lit(name).alias("feature"),
            count(name).alias("n_values"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("std"),
        )

    return (
        df.select(*by, *[finite(name).alias(name) for name in columns])
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            array(*map(build_stats_struct, columns)).alias("figures"),
        )
        .select(*by, "n_rows", inline("figures"))
        .withColumn("n_missing", expr("n_rows - n_values"))
        .selectExpr(
            *by,
            "feature",
            "n_rows",
            "n_missing",
            "n_missing / n_rows AS missing_rate",
            "mean",
            "std",
        )
    )


def unpivot_metrics(
    stats_df: DataFrame, metrics: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns to rows, with the name in ``metric`` and the value in ``figure``."""
    return stats_df.select(
        *by,
        "feature",
        explode_records({"metric": name, "figure": col(name)} for name in metrics),
    )


def find_alert_onset(results_df: DataFrame) -> DataFrame:
    """Return each alerting ``feature``'s first alert chunk and the start and length of its longest run of alerts.

    ``results_df`` has one row per feature and chunk, with ``alert`` and ``start_ts``. Runs are found with the
    gaps-and-islands technique: the chunk index minus the alert's row number is constant across consecutive alerts.
    """
    alerts_df = materialize(
        results_df.filter("alert").select("feature", CHUNK, "start_ts")
    )
    runs_df = (
        number_rows(alerts_df, [CHUNK], ["feature"])
        .groupBy("feature", col(CHUNK) - col("position"))
        .agg(
            count("*").alias("length"),
            F.min(CHUNK).alias("chunk"),
            min_by("start_ts", CHUNK).alias("ts"),
        )
    )
    return runs_df.groupBy("feature").agg(
        expr("sum(length) AS n_alerts"),
        expr("min(chunk) AS first_chunk"),
        expr("min_by(ts, chunk) AS first_ts"),
        expr("max(length) AS longest_run"),
        expr("max_by(chunk, struct(length, -chunk)) AS run_chunk"),
        expr("max_by(ts, struct(length, -chunk)) AS run_ts"),
    )
