"""Conversion and grouping helpers shared by the kernels."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Coalesce Spark's small record batches into tables of about ``rows`` rows."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def coalesce_grouped_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.Table]:
    """Like ``coalesce_batches``, but never split a group across tables. Each group's rows must be contiguous."""
    pending = []
    for table in coalesce_batches(batches, rows):
        table = pa.concat_tables([*pending, table])
        if last_group_start := first_row_indices(group_codes(table, keys))[-1]:
            yield table[:last_group_start]
        pending = [table[last_group_start:]]
    yield from pending


def group_codes(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return each row's zero-based group code, in order of first appearance. Null is treated as a regular key."""
    codes = np.zeros(table.num_rows, np.int64)
    for key in keys:
        encoded = table[key].combine_chunks().dictionary_encode(null_encoding="encode")
        combined = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        codes = (
            pa.array(combined).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return codes


def first_row_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of each group's first row, given the output of ``group_codes``."""
    return run_starts(np.maximum.accumulate(codes))


def keyed_table(
    source: pa.Table, keys: Sequence[str], rows: np.ndarray, **columns
) -> pa.Table:
    """Build a table from the key columns of ``source`` at the indices ``rows``, plus the given ``columns``."""
    return pa.table({**{key: source[key].take(rows) for key in keys}, **columns})


def sort_order(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices that sort by group, then value. Downcasting the group codes lets NumPy use a radix sort."""
    value_order = np.argsort(values)
    downcast_codes = codes.astype(np.min_scalar_type(codes.max(initial=0)))
    return value_order[np.argsort(downcast_codes[value_order], kind="stable")]


def run_starts(*arrays: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the arrays changes value, including index 0."""
    is_run_start = np.zeros(len(arrays[0]), bool)
    is_run_start[:1] = True
    for array in arrays:
        is_run_start[1:] |= array[1:] != array[:-1]
    return np.flatnonzero(is_run_start)


def running(values: np.ndarray) -> np.ndarray:
    """Return prefix sums with a leading 0, so the result has ``len(values) + 1`` elements."""
    return np.concatenate(([0], np.cumsum(values)))
