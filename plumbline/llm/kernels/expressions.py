"""Word unigram and bigram counting and weight lookup.

Each word is encoded as a nonzero 32-bit hash. An *expression* is an n-gram packed into 64 bits: the previous word (or 0
for a unigram) in the high bits and the current word in the low bits.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_128_digest

from plumbline.kernels.arrays import run_starts
from plumbline.llm.kernels.batches import rebatch_by_size, slice_by_text_size
from plumbline.llm.kernels.symbols import (
    FILLER,
    MULTIPLIER,
    SPACE,
    normalize_to_code_points,
)

CLASSES = ("ordinary", "toxic")
WORD_BITS = 32
BOUNDARY = 1

# The largest prime below 2^27, so both words of a bigram affect its bit index and the Bloom filter takes 16 MB.
BLOOM_FILTER_BITS = 134_217_689

_NORMALIZE_BATCH_BYTES = 1 << 17
_PORTION_BYTES = 4 << 20


def tokenize(bodies: pa.Array) -> np.ndarray:
    """Hash the normalized words of all texts into one array, with ``BOUNDARY`` before, between and after the texts."""
    parts = [
        _hash_words(bodies[chunk].to_pylist())[1:]
        for chunk in slice_by_text_size(bodies, _NORMALIZE_BATCH_BYTES)
    ]
    return np.concatenate([np.array([BOUNDARY]), *parts])


def describe_texts(bodies: pa.Array) -> pa.StructArray:
    """Return each text's ``n_tokens`` (words plus the end marker) and a 128-bit ``digest`` of its word sequence."""
    token_counts, digests = [], []
    for chunk in slice_by_text_size(bodies, _PORTION_BYTES):
        words = tokenize(bodies[chunk])
        for start, end in pairwise(np.flatnonzero(words == BOUNDARY).tolist()):
            token_counts.append(end - start)
            digests.append(xxh3_128_digest(words[start:end].tobytes()))
    columns = [pa.array(token_counts, pa.int64()), pa.array(digests, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "digest"])


def count_expressions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per n-gram and class: term frequency ``n_*`` and document frequency ``docs_*``."""
    for batch in rebatch_by_size(batches, _PORTION_BYTES):
        words = tokenize(batch["body"])
        doc_idx = _text_indices(words)
        toxic_labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for ngrams in _unigrams_and_bigrams(words):
            yield _count(ngrams, doc_idx, toxic_labels)


class WeightLookup:
    """A bounded lookup table from ``expression`` to its weight in each class. Unknown n-grams have zero weight."""

    def __init__(self, weights: pa.Table):
        self._expressions = pd.Index(weights["expression"].to_numpy())
        self._weights = np.array(
            [np.append(weights[name].to_numpy(), 0.0) for name in CLASSES]
        )

    def add_up(self, bodies: pa.Array) -> pa.StructArray:
        """Return each text's ``n_tokens`` and the sum of its unigram and bigram weights per class."""
        token_counts = [np.empty(0, np.int64)]
        sums = [np.empty((len(CLASSES), 0))]
        for chunk in slice_by_text_size(bodies, _NORMALIZE_BATCH_BYTES):
            words = tokenize(bodies[chunk])
            bounds = np.flatnonzero(words == BOUNDARY)
            indexers = map(self._expressions.get_indexer, _unigrams_and_bigrams(words))
            token_counts.append(np.diff(bounds))
            sums.append(
                np.add.reduceat(
                    sum(self._weights.take(idx, axis=1) for idx in indexers),
                    bounds[:-1],
                    axis=1,
                )
            )
        columns = [np.concatenate(token_counts), *np.concatenate(sums, axis=1)]
        return pa.StructArray.from_arrays(
            [pa.array(values) for values in columns], ["n_tokens", *CLASSES]
        )


class BloomFilter:
    """An n-gram filter with few false positives and no false negatives, from 64 ``bits`` per non-empty ``block``."""

    def __init__(self, blocks: pa.Table):
        self._blocks = np.zeros(BLOOM_FILTER_BITS // 64 + 1, np.int64)
        self._blocks[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()

    def sift(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every occurrence of an ``expression`` that passes the filter, with the ``serial`` of its text."""
        for batch in rebatch_by_size(batches, _PORTION_BYTES):
            words = tokenize(batch["body"])
            serials = batch["serial"].to_numpy()[_text_indices(words)]
            for ngrams in _unigrams_and_bigrams(words):
                block, bit = np.divmod(ngrams % BLOOM_FILTER_BITS, 64)
                is_candidate = self._blocks[block] >> bit & 1 == 1
                yield pa.record_batch(
                    {
                        "serial": serials[is_candidate],
                        "expression": ngrams[is_candidate],
                    }
                )


def _unigrams_and_bigrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram ending at each word except the first."""
    return words[1:], words[:-1] << WORD_BITS | words[1:]


def _text_indices(words: np.ndarray) -> np.ndarray:
    """Return the index of the source text for each word except the first."""
    return np.cumsum(words[:-1] == BOUNDARY, dtype=np.int32) - 1


def _hash_words(texts: Sequence[bytes]) -> np.ndarray:
    codes = normalize_to_code_points(texts, gap=1)
    starts = np.concatenate(([0], np.flatnonzero(codes == SPACE) + 1))
    char_offsets = np.arange(len(codes)) - np.repeat(
        starts, np.diff(starts, append=len(codes))
    )
    powers = np.cumprod(np.full(char_offsets.max() + 1, MULTIPLIER, np.uint64))
    hashes = (
        np.add.reduceat(powers[char_offsets] * codes, starts) >> np.uint64(WORD_BITS)
    ).astype(np.int64)
    return np.where(codes[starts] == FILLER, BOUNDARY, np.maximum(hashes, BOUNDARY + 1))


def _count(
    ngrams: np.ndarray, doc_idx: np.ndarray, toxic_labels: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(ngrams, kind="stable")
    ngrams, doc_idx = ngrams[order], doc_idx[order]
    starts = run_starts(ngrams)
    in_toxic = toxic_labels[doc_idx]
    first_in_doc = np.zeros(len(doc_idx), bool)
    first_in_doc[run_starts(ngrams, doc_idx)] = True
    flags = {
        "n_ordinary": ~in_toxic,
        "n_toxic": in_toxic,
        "docs_ordinary": first_in_doc & ~in_toxic,
        "docs_toxic": first_in_doc & in_toxic,
    }
    counts = {
        name: np.add.reduceat(flag, starts, dtype=np.int32)
        for name, flag in flags.items()
    }
    return pa.record_batch({"expression": ngrams[starts], **counts})
