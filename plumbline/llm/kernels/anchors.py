"""Sliding-window anchors (minimizers). A window's anchor is its minimum n-gram hash, so equal windows share one."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plumbline.kernels.arrays import run_starts
from plumbline.llm.kernels.batches import rebatch_by_size
from plumbline.llm.kernels.symbols import ngram_hashes

ToSymbols = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]

_PORTION_BYTES = 16 << 20
_CACHE_BLOCK = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. A run's windows start in ``start:end`` of its ``text``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> AnchorRuns:
    """Split the windows of all texts into short runs. Every window belongs to exactly one run.

    A duplicated window is always in a run that shares its anchor with another run. To guarantee this for periodic
    text, a run is also split where its anchor's n-gram recurs.
    """
    width = window - gram + 1
    changes, anchors, ties = ([np.empty(0, np.int64)] for _ in range(3))
    for block_start in range(0, len(symbols) - window + 1, _CACHE_BLOCK):
        hashes = ngram_hashes(
            symbols[block_start : block_start + _CACHE_BLOCK + window], gram
        ).view(np.int64)
        min_hashes = _sliding_minimum(hashes, width)
        starts = run_starts(min_hashes)[1 if block_start else 0 :]
        changes.append(block_start + starts)
        anchors.append(min_hashes[starts])
        ties.append(block_start + 1 + np.flatnonzero(hashes[width:] == min_hashes[:-1]))
    changes, anchors, ties = map(np.concatenate, (changes, anchors, ties))

    past_last_window = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = _sorted_union(changes, offsets, past_last_window)
    ties = ties[bounds[np.searchsorted(bounds, ties)] != ties]
    bounds = _sorted_union(
        bounds, ties[run_starts(np.searchsorted(bounds, ties), ties // width)]
    )

    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < past_last_window[text_idx]
    text_idx = text_idx[is_valid]
    start = bounds[:-1][is_valid]
    end = bounds[1:][is_valid]
    anchor = anchors[np.searchsorted(changes, start, "right") - 1]
    return AnchorRuns(
        text_idx, start - offsets[text_idx], end - offsets[text_idx], anchor
    )


def list_runs(
    batches: Iterable[pa.RecordBatch], to_symbols: ToSymbols, window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor runs of each ``body``. Per batch, runs after an anchor's first two are flagged ``surplus``."""
    for batch in rebatch_by_size(batches, _PORTION_BYTES):
        runs = find_anchor_runs(*to_symbols(batch["body"].to_pylist()), window, gram)
        order = np.argsort(runs.anchor, kind="stable")
        surplus = np.zeros(len(order), bool)
        surplus[order[2:]] = runs.anchor[order[2:]] == runs.anchor[order[:-2]]
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(runs.text),
                "variant": batch["variant"].take(runs.text),
                "start": runs.start.astype(np.int32),
                "end": runs.end.astype(np.int32),
                "anchor": runs.anchor,
                "surplus": surplus,
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _sorted_union(*sorted_arrays: np.ndarray) -> np.ndarray:
    merged = np.sort(np.concatenate(sorted_arrays), kind="stable")
    return merged[run_starts(merged)]
