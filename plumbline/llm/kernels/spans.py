"""Operations on spans: half-open intervals of positions within one text."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa

Span = tuple[int, int]

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def iter_tuple_lists(list_array: pa.ListArray) -> Iterator[list[tuple]]:
    """Yield each row's list of numeric structs as a list of tuples. A null row yields an empty list."""
    fields = [field.to_numpy() for field in list_array.values.flatten()]
    for start, end in pairwise(list_array.offsets.to_numpy().tolist()):
        yield list(zip(*[field[start:end].tolist() for field in fields], strict=True))


def merge(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them sorted."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def subtract_spans(spans: Iterable[Span], excluded: Iterable[Span]) -> list[Span]:
    """Return the parts of ``spans`` not covered by ``excluded``, which must lie within ``spans``."""
    endpoints = sorted(
        endpoint for span in (*merge(spans), *merge(excluded)) for endpoint in span
    )
    return [
        (start, end)
        for start, end in zip(endpoints[::2], endpoints[1::2], strict=True)
        if start < end
    ]


def slices_outside_spans(sequence: Sequence, spans: Iterable[Span]) -> list[Sequence]:
    return [
        sequence[start:end]
        for start, end in subtract_spans([(0, len(sequence))], spans)
    ]
