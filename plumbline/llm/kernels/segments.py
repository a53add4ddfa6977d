"""Substring deduplication kernels: segment texts, find each window's first occurrence by suffix array, remove the rest.

A segment is the bytes covered by one run of consecutive windows. Its row holds the ``anchor``, the ``body``, and its
position in the corpus: ``doc``, ``variant`` and ``start``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from plumbline.kernels.arrays import run_starts, running
from plumbline.llm.kernels.anchors import find_anchor_runs
from plumbline.llm.kernels.batches import (
    rebatch_by_size,
    byte_ranges_to_binary,
    slice_by_size,
    concat_ranges,
    rebatch_by_group,
)
from plumbline.llm.kernels.spans import (
    SPANS_TYPE,
    merge,
    slices_outside_spans,
    iter_tuple_lists,
    subtract_spans,
)
from plumbline.llm.kernels.suffix_array import suffix_arrays
from plumbline.llm.kernels.symbols import byte_symbols

_PORTION_BYTES = 2 << 20
_SORT_BYTES = 1 << 18


def suspect_stretches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``body`` and position of each contiguous range of candidate duplicate windows (``suspects``)."""
    for docs in rebatch_by_size(batches, _PORTION_BYTES):
        row_indices, starts, bodies = [], [], []
        for row_idx, candidates in enumerate(iter_tuple_lists(docs["suspects"])):
            body = docs["body"][row_idx].as_py()
            for start, end in merge(candidates):
                row_indices.append(row_idx)
                starts.append(start)
                bodies.append(body[start : end + window - 1])
        yield _with_positions(
            docs, row_indices, np.array(starts), body=pa.array(bodies, pa.binary())
        )


def cut_segments(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Split candidate ranges, or longer segments, into segments keyed by anchors of ``gram`` bytes."""
    for batch in rebatch_by_size(batches, _PORTION_BYTES):
        data, offsets = byte_symbols(batch["body"].to_pylist())
        runs = find_anchor_runs(data, offsets, window, gram)
        lengths = runs.end - runs.start + window - 1
        for chunk in slice_by_size(lengths, _PORTION_BYTES):
            text_indices = runs.text[chunk]
            starts = runs.start[chunk]
            bodies = byte_ranges_to_binary(
                data, offsets[text_indices] + starts, lengths[chunk]
            )
            yield _with_positions(
                batch,
                text_indices,
                batch["start"].to_numpy()[text_indices] + starts,
                body=bodies,
                anchor=runs.anchor[chunk],
            )


def first_windows(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of window starts that are first occurrences. Each anchor's segments must be in corpus order."""
    for batch in rebatch_by_group(batches, "anchor"):
        # A bucket with a single run cannot contain duplicate windows, so it skips the sort.
        data, offsets = byte_symbols(batch["body"].to_pylist())
        n_runs = np.bincount(find_anchor_runs(data, offsets, window, gram).text)
        needs_sort = (n_runs > 1) | (batch["bucket_size"].to_numpy() > 1)
        singletons = np.flatnonzero(~needs_sort)
        starts = batch["start"].to_numpy()[singletons]
        yield _with_positions(
            batch,
            singletons,
            starts,
            end=(starts + np.diff(offsets)[singletons] - window + 1).astype(np.int32),
        )

        batch = batch.filter(needs_sort)
        bounds = np.append(run_starts(batch["anchor"].to_numpy()), batch.num_rows)
        bucket_bytes = np.diff(running(np.diff(offsets)[needs_sort])[bounds])
        for buckets in slice_by_size(bucket_bytes, _SORT_BYTES):
            yield _find_first_occurrences(
                batch[bounds[buckets.start] : bounds[buckets.stop]], window
            )


def remove_duplicate_windows(
    bodies: pa.Array, candidates: pa.Array, first_occurrences: pa.Array, window: int
) -> pa.StructArray:
    """Remove from each text the candidate windows that are not first occurrences. A null body stays null."""
    deduped_bodies, removed_spans = [], []
    for body, candidate_spans, first_spans in zip(
        bodies,
        iter_tuple_lists(candidates),
        iter_tuple_lists(first_occurrences),
        strict=True,
    ):
        duplicate_spans = merge(
            (start, end + window - 1)
            for start, end in subtract_spans(candidate_spans, first_spans)
        )
        deduped_bodies.append(
            b"".join(slices_outside_spans(body.as_py(), duplicate_spans))
            if body.is_valid
            else None
        )
        removed_spans.append(duplicate_spans)
    return pa.StructArray.from_arrays(
        [pa.array(deduped_bodies, pa.binary()), pa.array(removed_spans, SPANS_TYPE)],
        ["kept", "removed"],
    )


def _with_positions(
    batch: pa.RecordBatch,
    row_indices: np.ndarray | list[int],
    starts: np.ndarray,
    **columns
) -> pa.RecordBatch:
    position_columns = {
        "doc": batch["doc"].take(row_indices),
        "variant": batch["variant"].take(row_indices),
        "start": starts.astype(np.int32),
    }
    return pa.record_batch(position_columns | columns)


def _find_first_occurrences(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = byte_symbols(segments["body"].to_pylist())
    bucket_offsets = np.append(
        offsets[run_starts(segments["anchor"].to_numpy())], len(data)
    )
    order = suffix_arrays(data, bucket_offsets)

    # Equal windows are adjacent in the suffix array, and the one with the lowest offset occurs first in the corpus.
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
    order = order[is_window_start[order]]
    windows = sliding_window_view(data, window)[order]
    is_group_start = np.concatenate(([True], (windows[1:] != windows[:-1]).any(axis=1)))
    first_offsets = np.sort(np.minimum.reduceat(order, np.flatnonzero(is_group_start)))

    segment_indices = np.searchsorted(offsets, first_offsets, "right") - 1
    positions = (
        segments["start"].to_numpy()[segment_indices]
        + first_offsets
        - offsets[segment_indices]
    )
    span_starts = run_starts(
        segment_indices, first_offsets - np.arange(len(first_offsets))
    )
    return _with_positions(
        segments,
        segment_indices[span_starts],
        positions[span_starts],
        end=np.maximum.reduceat(positions + 1, span_starts).astype(np.int32),
    )
