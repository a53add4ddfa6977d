"""Utilities for resizing Arrow batches and working with ragged arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.kernels.arrays import coalesce_grouped_batches, run_starts, running


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.concatenate((starts[1:], [total]))[: len(starts)] - starts


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size exceeds ``limit`` by at most one item."""
    starts = run_starts(running(sizes)[:-1] // limit).tolist()
    return [
        slice(start, end)
        for start, end in zip(starts, [*starts[1:], len(sizes)], strict=False)
    ]


def slice_by_text_size(texts: pa.Array, target_bytes: int) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to roughly ``target_bytes`` of ``body`` data."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_text_size(batch["body"], target_bytes)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. Rows with equal keys must already be adjacent."""
    return (
        pa.concat_batches(table.to_batches())
        for table in coalesce_grouped_batches(batches, [key], rows=1)
    )


def byte_ranges_to_binary(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Build an Arrow binary column from ranges of a byte array."""
    buffers = [
        None,
        pa.py_buffer(running(lengths).astype(np.int32)),
        pa.py_buffer(data[concat_ranges(starts, lengths)]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
