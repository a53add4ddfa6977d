"""Per-slice partial aggregates for the distribution distances between the baseline and each group of current data."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.kernels.arrays import (
    group_codes,
    keyed_table,
    run_starts,
    running,
    sort_order,
)

SUMMARY_SCHEMA = "_column int, _slice int, n bigint, n_distinct bigint, least double, excess double, squares double"
PART_SCHEMA = (
    "_column int, _n bigint, _new bigint, _matched bigint, "
    "_sum double, _ks double, _area double, _divergence double, _fit double, _homogeneity double"
)


class SliceBoundaries(NamedTuple):
    """Range partition boundaries for a column. Slice ``i`` holds the values in ``[edges[i - 1], edges[i])``.

    A slice with more than one shard holds a single hot value. The groups containing that value are distributed across
    ``shards[i]`` tasks.
    """

    edges: np.ndarray
    shards: np.ndarray


def boundaries_from_quantiles(quantiles: np.ndarray) -> SliceBoundaries:
    """Build slice boundaries from evenly spaced quantiles. A value spanning several quantiles gets its own slice."""
    values, counts = np.unique(quantiles, return_counts=True)
    is_hot = counts > 1
    edges = np.union1d(values, np.nextafter(values[is_hot], np.inf))
    shards = np.ones(len(edges) + 1, np.int32)
    shards[np.searchsorted(edges, values[is_hot], "right")] = counts[is_hot]
    return SliceBoundaries(edges, shards)


class BaselineSummary(NamedTuple):
    """Summary statistics of a baseline column, used by a task in place of the slices it does not hold.

    ``ranks[i]`` counts the baseline values before slice ``i``, and ``sums[i]`` sums their deviations from ``mean``.
    """

    cuts: SliceBoundaries
    ranks: np.ndarray
    sums: np.ndarray
    mean: float
    std: float
    n_distinct: int


def summarize_slice(rows: pa.Table) -> pa.Table:
    """Summarize one slice. Its mean is split into ``least + excess`` to preserve precision for large magnitudes."""
    values, counts = _sorted_value_counts(rows)
    shifted_mean = np.average(values - values[0], weights=counts)
    return keyed_table(
        rows,
        ["_column", "_slice"],
        np.array([0]),
        n=[counts.sum()],
        n_distinct=[len(values)],
        least=values[:1],
        excess=[shifted_mean],
        squares=[np.sum(counts * (values - values[0] - shifted_mean) ** 2)],
    )


def merge_slice_summaries(
    boundaries: SliceBoundaries, summaries: pa.Table
) -> BaselineSummary:
    """Merge the per-slice summaries of one column."""
    _, slices, n, n_distinct, minima, shifted_means, sum_squares = (
        column.to_numpy() for column in summaries.columns
    )
    mean = (
        float(minima[0] + np.average(minima - minima[0] + shifted_means, weights=n))
        if len(n)
        else 0.0
    )
    offsets = minima - mean + shifted_means
    variance = np.sum(sum_squares + n * offsets**2) / max(n.sum(), 1)
    ranks, sums = (
        running(np.bincount(slices, weights, len(boundaries.shards)))
        for weights in (n, n * offsets)
    )
    return BaselineSummary(
        boundaries, ranks, sums, mean, float(np.sqrt(variance)), int(n_distinct.sum())
    )


def slice_at_share(
    outlines: Sequence[BaselineSummary],
    column_indices: np.ndarray,
    cdf_values: np.ndarray,
) -> np.ndarray:
    """Return the index of the slice in which each column's baseline CDF reaches the given value."""
    slices = np.zeros(len(column_indices), np.int32)
    for column_index in np.unique(column_indices):
        ranks = outlines[column_index].ranks
        mask = column_indices == column_index
        slices[mask] = np.searchsorted(ranks, cdf_values[mask] * ranks[-1], "right") - 1
    return slices


def measure_slice(
    rows: pa.Table, keys: Sequence[str], outlines: Sequence[BaselineSummary]
) -> pa.Table:
    """Merge one baseline slice with the same slice of many groups, returning one row of partial aggregates per cell.

    ``rows`` holds the baseline and current value counts, plus the cells. A cell is a group's metadata row for the
    slice: its number of values before the slice (``_before``), its total count (``_total``) and the slices it covers.
    """
    cells = rows.filter(rows["_total"].is_valid())
    current = rows.filter(pc.invert(rows["_baseline"]))
    column_index = rows["_column"][0].as_py()
    slice_index = rows["_slice"][0].as_py()
    baseline = _BaselineSlice(
        outlines[column_index], slice_index, rows.filter(rows["_baseline"])
    )
    steps = _CdfSteps(cells, current, keys, baseline)

    baseline_counts = steps.rank_upto - steps.rank_below
    p = baseline_counts / baseline.size
    q = steps.counts / steps.totals
    return keyed_table(
        cells,
        [*keys, "_column"],
        np.arange(cells.num_rows),
        _n=steps.per_cell(steps.counts).astype(np.int64),
        _new=steps.per_cell(baseline_counts == 0).astype(np.int64),
        _matched=steps.per_cell(baseline_counts).astype(np.int64),
        _sum=steps.per_cell(steps.values * steps.counts),
        _ks=_max_cdf_gaps(steps, baseline),
        _area=_areas_between_cdfs(steps, baseline, cells),
        _divergence=steps.per_cell(
            _entropy_term(p, (p + q) / 2) + _entropy_term(q, (p + q) / 2)
        ),
        _fit=steps.per_cell((q - p) ** 2 / np.where(baseline_counts > 0, p, np.inf)),
        _homogeneity=steps.per_cell((q - p) ** 2 / (baseline_counts + steps.counts)),
    )


class _BaselineSlice:
    """A task-local view of the baseline: exact values within one slice, and summary statistics for all others."""

    def __init__(self, whole: BaselineSummary, index: int, rows: pa.Table):
        if whole.cuts.shards[index] > 1:
            # A sharded slice holds a single value whose count is in the summary, so shards need no baseline rows.
            values = whole.cuts.edges[index - 1 : index]
            counts = np.diff(whole.ranks[index : index + 2])
        else:
            values, counts = _sorted_value_counts(rows)
        self.whole = whole
        self.size = max(whole.ranks[-1], 1.0)
        self.values = values
        self.ranks = whole.ranks[index] + running(counts)
        self.sums = whole.sums[index] + running(counts * (values - whole.mean))

    def rank(self, values: np.ndarray, side: str) -> np.ndarray:
        return self.ranks[np.searchsorted(self.values, values, side)]

    def sum_to(self, rank: np.ndarray) -> np.ndarray:
        """Return the sum of the ``rank`` smallest centred values. Exact within this slice and at any slice boundary."""
        in_slice = (self.ranks[0] < rank) & (rank < self.ranks[-1])
        summary_sums = np.interp(rank, self.whole.ranks, self.whole.sums)
        return np.where(in_slice, np.interp(rank, self.ranks, self.sums), summary_sums)


class _CdfSteps:
    """The steps of each group's empirical CDF within a slice, sorted by cell and value.

    Each step stores the group's CDF and the baseline rank, both excluding and including the step's value.
    """

    def __init__(
        self,
        cells: pa.Table,
        rows: pa.Table,
        keys: Sequence[str],
        baseline: _BaselineSlice,
    ):
        self.n_cells = cells.num_rows
        cell_ids = group_codes(pa.concat_tables([cells, rows]), keys)[self.n_cells :]
        values = rows["_value"].to_numpy()
        order = sort_order(cell_ids, values)
        self.cell = cell_ids[order]
        self.values = values[order]
        self.counts = rows["_n"].to_numpy()[order]

        n_before = cells["_before"].to_numpy()
        n_total = cells["_total"].to_numpy()
        n_in_slice = self.per_cell(self.counts)
        cum_counts = (
            np.cumsum(self.counts) + (n_before - running(n_in_slice)[:-1])[self.cell]
        )
        self.totals = n_total[self.cell]
        self.share_below, self.share_upto = (
            cum_counts - self.counts
        ) / self.totals, cum_counts / self.totals
        self.rank_below, self.rank_upto = baseline.rank(
            self.values, "left"
        ), baseline.rank(self.values, "right")
        self.share_after_cell = (n_before + n_in_slice) / n_total

    def per_cell(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.cell, weights, self.n_cells).astype(np.float64)


def _max_cdf_gaps(steps: _CdfSteps, baseline: _BaselineSlice) -> np.ndarray:
    """Return each cell's maximum CDF gap, for the Kolmogorov-Smirnov statistic.

    A group's CDF is furthest above the baseline at one of its own steps, and furthest below it just before one.
    """
    d_plus = steps.share_upto - steps.rank_upto / baseline.size
    d_minus = steps.rank_below / baseline.size - steps.share_below
    max_gaps = np.zeros(steps.n_cells)
    np.maximum.at(max_gaps, steps.cell, np.maximum(d_plus, d_minus))
    return max_gaps


def _areas_between_cdfs(
    steps: _CdfSteps, baseline: _BaselineSlice, cells: pa.Table
) -> np.ndarray:
    """Return each cell's contribution to the area between the two CDFs (the Wasserstein distance).

    Using summation by parts, the area is the sum of each value on either side times the amount its step reduces the
    gap. Baseline steps between two consecutive group values reduce the gap until they cross the group's CDF and
    increase it afterwards, so each such run needs only three prefix sums.
    """

    def baseline_run_area(
        start_rank: np.ndarray, end_rank: np.ndarray, group_cdf: np.ndarray
    ) -> np.ndarray:
        crossover = np.clip(group_cdf * baseline.size, start_rank, end_rank)
        return (
            2 * baseline.sum_to(crossover)
            - baseline.sum_to(start_rank)
            - baseline.sum_to(end_rank)
        ) / baseline.size

    baseline_cdf = steps.rank_upto / baseline.size
    gap_reduction = np.abs(baseline_cdf - steps.share_below) - np.abs(
        baseline_cdf - steps.share_upto
    )
    step_areas = (steps.values - baseline.whole.mean) * gap_reduction

    cell_start = baseline.whole.ranks[cells["_first"].to_numpy()]
    cell_end = baseline.whole.ranks[cells["_last"].to_numpy() + 1]
    previous_rank = np.roll(steps.rank_upto, 1)
    first_steps = run_starts(steps.cell)
    previous_rank[first_steps] = cell_start[steps.cell[first_steps]]
    run_areas = baseline_run_area(previous_rank, steps.rank_upto, steps.share_below)

    last_rank = cell_start.copy()
    np.maximum.at(last_rank, steps.cell, steps.rank_upto)
    return steps.per_cell(step_areas + run_areas) + baseline_run_area(
        last_rank, cell_end, steps.share_after_cell
    )


def _sorted_value_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(rows["_value"].to_numpy())
    return rows["_value"].to_numpy()[order], rows["_n"].to_numpy()[order]


def _entropy_term(probability: np.ndarray, mixture: np.ndarray) -> np.ndarray:
    return probability * np.log(np.where(probability > 0, probability / mixture, 1.0))
