"""Text-processing kernels for word-level deduplication: listing k-mers, hashing spans and removing spans."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa

from plumbline.llm.kernels.batches import rebatch_by_size
from plumbline.llm.kernels.spans import (
    SPANS_TYPE,
    merge,
    slices_outside_spans,
    iter_tuple_lists,
)
from plumbline.llm.kernels.symbols import ngram_hashes, word_hashes

_PORTION_BYTES = 4 << 20


def list_walks(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each document's candidate spans (``suspects``) and yield the ``start`` and hashed ``kmers`` of each."""
    for docs in rebatch_by_size(batches, _PORTION_BYTES):
        rows, starts, kmers = [], [], []
        for row, candidate_spans in enumerate(iter_tuple_lists(docs["suspects"])):
            words = docs["body"][row].as_py().split()
            for start, end in merge(candidate_spans):
                rows.append(row)
                starts.append(start)
                kmers.append(
                    ngram_hashes(word_hashes(words[start : end + k - 1]), k).view(
                        np.int64
                    )
                )
        yield _with_document_keys(
            docs,
            rows,
            start=pa.array(starts, pa.int32()),
            kmers=pa.array(kmers, pa.list_(pa.int64())),
        )


def digest_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each of a document's ``spans`` with the SHA-256 ``digest`` of the actual words it covers."""
    for docs in rebatch_by_size(batches, _PORTION_BYTES):
        rows, starts, ends, digests = [], [], [], []
        for row, spans in enumerate(iter_tuple_lists(docs["spans"])):
            words = docs["body"][row].as_py().split()
            for start, end in spans:
                rows.append(row)
                starts.append(start)
                ends.append(end)
                digests.append(sha256(b" ".join(words[start:end])).digest())
        start = pa.array(starts, pa.int32())
        end = pa.array(ends, pa.int32())
        yield _with_document_keys(
            docs, rows, start=start, end=end, digest=pa.array(digests, pa.binary())
        )


def remove_spans(bodies: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Return each text's original word count, the space-joined words outside the spans, and the merged spans."""
    word_counts, kept_texts, removed = [], [], []
    for body, duplicates in zip(bodies, iter_tuple_lists(spans), strict=True):
        words = body.as_py().split()
        word_counts.append(len(words))
        removed.append(merge(duplicates))
        kept_texts.append(
            b" ".join(
                chain.from_iterable(slices_outside_spans(words, removed[-1]))
                if duplicates
                else words
            )
        )
    columns = [
        pa.array(word_counts, pa.int64()),
        pa.array(kept_texts, pa.binary()),
        pa.array(removed, SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "kept", "removed"])


def _with_document_keys(
    docs: pa.RecordBatch, rows: list[int], **columns: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc": docs["doc"].take(rows),
            "variant": docs["variant"].take(rows),
            **columns,
        }
    )
