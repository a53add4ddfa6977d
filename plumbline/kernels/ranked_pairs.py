"""Weighted counts of concordant (positive, negative) pairs, over rows that Spark has sorted by group and score.

A window function would add another shuffle, because Spark cannot tell that each group is already within one partition.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from plumbline.kernels.arrays import (
    first_row_indices,
    coalesce_batches,
    coalesce_grouped_batches,
    group_codes,
    keyed_table,
    run_starts,
)

_ROWS_PER_BLOCK = 100_000


def merge_score_ranges(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Merge any number of ascending score ranges into one row per group.

    Concordant pairs across ranges are computed from the ``positive`` and ``negative`` weights and added to ``wins``.
    Other columns are summed.
    """
    pending = []
    for ranges in coalesce_batches(batches, _ROWS_PER_BLOCK):
        merged = _merge_score_ranges(pa.concat_tables([*pending, ranges]), keys)
        yield from merged[:-1].to_batches()
        pending = [merged[-1:]]
    for last_group in pending:
        yield from last_group.to_batches()


def compute_chunk_metrics(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    score: str,
    prob_cols: Mapping[str, str],
    least: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Compute each chunk's ``n_rows``, the minimum of each ``least`` column, and a ROC-AUC per ``prob_cols`` entry."""
    for table in coalesce_grouped_batches(batches, keys, _ROWS_PER_BLOCK):
        codes = group_codes(table, keys)
        tie_starts = run_starts(codes, table[score].to_numpy())
        aucs = {
            name: _roc_auc_by_group(codes, tie_starts, _to_float_array(table[col]))
            for name, col in prob_cols.items()
        }
        metrics = {
            "n_rows": np.bincount(codes),
            **_aggregate(table.select(least), codes, "min"),
            **aucs,
        }
        yield from keyed_table(
            table, keys, first_row_indices(codes), **metrics
        ).to_batches()


def _merge_score_ranges(ranges: pa.Table, keys: Sequence[str]) -> pa.Table:
    codes = group_codes(ranges, keys)
    positive, negative, concordant = (
        _to_float_array(ranges[name]) for name in ("positive", "negative", "wins")
    )
    concordant = pa.array(
        concordant + positive * _exclusive_cumsum_by_group(codes, negative),
        from_pandas=True,
    )
    totals = _aggregate(
        ranges.drop_columns([*keys, "wins"]).append_column("wins", concordant),
        codes,
        "sum",
    )
    return (
        keyed_table(ranges, keys, first_row_indices(codes), **totals)
        .select(ranges.column_names)
        .cast(ranges.schema)
    )


def _roc_auc_by_group(
    codes: np.ndarray, tie_starts: np.ndarray, probs: np.ndarray
) -> pa.Array:
    """Return each group's ROC-AUC, or null if either class has zero weight.

    ``tie_starts`` holds the start index of each run of equal scores.
    """
    groups = codes[tie_starts]
    positive = np.add.reduceat(probs, tie_starts)
    negative = np.add.reduceat(1 - probs, tie_starts)
    concordant = np.bincount(
        groups, positive * (_exclusive_cumsum_by_group(groups, negative) + negative / 2)
    )
    total_pairs = np.bincount(groups, positive) * np.bincount(groups, negative)
    return pa.array(
        concordant / np.where(total_pairs > 0, total_pairs, np.nan), from_pandas=True
    )


def _exclusive_cumsum_by_group(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total weight of the preceding rows in each row's group.

    The sum resets for each group, so large weights in one group do not reduce precision in the next.
    """
    return pd.Series(weights).groupby(codes, sort=False).cumsum().to_numpy() - weights


def _aggregate(
    table: pa.Table, codes: np.ndarray, agg_func: str
) -> dict[str, pa.ChunkedArray]:
    grouped = table.append_column("_code", pa.array(codes)).group_by(
        "_code", use_threads=False
    )
    results = grouped.aggregate(
        [(name, agg_func) for name in table.column_names]
    ).sort_by("_code")
    return {name: results[f"{name}_{agg_func}"] for name in table.column_names}


def _to_float_array(values: pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().astype(np.float64, copy=False)
