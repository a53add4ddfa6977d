"""Gaps between the empirical CDFs of small chunks and the baseline CDF."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plumbline.kernels.arrays import (
    first_row_indices,
    coalesce_grouped_batches,
    group_codes,
    keyed_table,
    running,
    sort_order,
)

GAP_SCHEMA = "feature string, n_values bigint, gap double, value double, share_below double, share_upto double"

_ROWS_PER_BLOCK = 30_000


class CdfKnots(NamedTuple):
    """Ascending values at which the baseline CDF is known exactly.

    ``shares`` holds 0, then P(X < value) and P(X <= value) for each value, then 1.
    """

    values: np.ndarray
    shares: np.ndarray


def build_cdf_knots(
    values: np.ndarray, counts: np.ndarray, ranks: np.ndarray
) -> CdfKnots:
    """Build CDF knots. ``ranks`` counts the baseline values at or below each knot; the last knot is the maximum."""
    cdf_steps = np.column_stack((ranks - counts, ranks)).ravel() / ranks.max(initial=1)
    return CdfKnots(values, np.concatenate(([0.0], cdf_steps, [1.0])))


def bound_gaps(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    baseline: Mapping[str, CdfKnots],
) -> Iterator[pa.RecordBatch]:
    """Compute a lower bound on each complete chunk's maximum CDF gap, using only the baseline knots.

    Emits one row per chunk and feature with the bound as ``gap``, plus one row for each candidate ``value`` at which
    the true gap could exceed it.
    """
    for table in coalesce_grouped_batches(batches, keys, _ROWS_PER_BLOCK):
        yield from _bound_gaps(table, keys, baseline).to_batches()


def _bound_gaps(
    table: pa.Table, keys: Sequence[str], baseline: Mapping[str, CdfKnots]
) -> pa.Table:
    codes = group_codes(table, keys)
    chunk_starts = first_row_indices(codes)
    n_chunks = len(chunk_starts)
    results = []
    for feature, (knots, baseline_cdf) in baseline.items():
        raw_values = table[feature].to_numpy()
        finite_indices = np.flatnonzero(np.isfinite(raw_values))
        finite_indices = finite_indices[
            sort_order(codes[finite_indices], raw_values[finite_indices])
        ]
        chunk_ids = codes[finite_indices]
        values = raw_values[finite_indices]
        chunk_sizes = np.bincount(chunk_ids, minlength=n_chunks)
        rank_in_chunk = np.arange(len(chunk_ids)) - running(chunk_sizes)[chunk_ids]
        cdf_left = rank_in_chunk / chunk_sizes[chunk_ids]
        cdf_right = (rank_in_chunk + 1) / chunk_sizes[chunk_ids]

        # An odd step falls exactly on a knot. An even step falls between knots, where the baseline CDF is only bounded.
        knot_indices = np.searchsorted(knots, values)
        step = 2 * knot_indices + (np.append(knots, np.nan)[knot_indices] == values)
        low = baseline_cdf[step]
        high = baseline_cdf[step + 1]
        lower_bounds = np.maximum(cdf_right - high, low - cdf_left)
        chunk_bounds = np.zeros(n_chunks)
        np.maximum.at(chunk_bounds, chunk_ids, lower_bounds)
        is_candidate = (
            (step % 2 == 0)
            & (lower_bounds + (high - low) > chunk_bounds[chunk_ids])
            & (len(knots) > 0)
        )

        output_chunk_ids = np.concatenate(
            (np.arange(n_chunks), chunk_ids[is_candidate])
        )
        detail_columns = {
            "value": values,
            "share_below": cdf_left,
            "share_upto": cdf_right,
        }
        results.append(
            keyed_table(
                table,
                keys,
                chunk_starts[output_chunk_ids],
                feature=pa.repeat(feature, len(output_chunk_ids)),
                n_values=chunk_sizes[output_chunk_ids],
                gap=pa.array(
                    chunk_bounds[output_chunk_ids],
                    mask=(chunk_sizes[output_chunk_ids] == 0) | (len(knots) == 0),
                ),
                **{
                    name: _prepend_nulls(n_chunks, column[is_candidate])
                    for name, column in detail_columns.items()
                },
            )
        )
    return pa.concat_tables(results)


def _prepend_nulls(count: int, values: np.ndarray) -> pa.Array:
    return pa.concat_arrays(
        [pa.nulls(count, pa.float64()), pa.array(values, pa.float64())]
    )
