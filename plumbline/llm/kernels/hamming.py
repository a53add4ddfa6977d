"""SimHash fingerprints and meet-in-the-middle search over their Hamming balls."""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from plumbline.kernels.arrays import run_starts
from plumbline.llm.kernels.batches import (
    slice_by_size,
    concat_ranges,
    run_lengths,
    rebatch_by_group,
)
from plumbline.llm.kernels.links import spanning_star_edges
from plumbline.llm.kernels.symbols import MULTIPLIER

SEED = 42

_SHINGLES_PER_BATCH = 1 << 15
_VARIANTS_PER_BATCH = 1 << 17


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the text's signed 64-bit SimHash: the bits that are set in more than half of its shingle hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *[islice(words, offset, None) for offset in range(shingle_size)],
            strict=False
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    n_shingles = len(words) - shingle_size + 1
    for _ in range(0, n_shingles, _SHINGLES_PER_BATCH):
        hash_batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def hash_to_cell(values: np.ndarray, cell_bits: int) -> np.ndarray:
    """XOR-fold 64-bit values to ``cell_bits`` bits. Flipping one bit of a value flips one bit of its cell."""
    unsigned = values.view(np.uint64)
    folded = np.bitwise_xor.reduce(
        [unsigned >> np.uint64(shift) for shift in range(0, 64, cell_bits)]
    )
    return folded.view(np.int64) & (1 << cell_bits) - 1


class HammingBall:
    """All masks that flip up to ``ceil(radius / 2)`` bits, grouped by their XOR delta on a fingerprint's cell."""

    def __init__(self, radius: int, cell_bits: int):
        flips = [
            bits
            for count in range((radius + 1) // 2 + 1)
            for bits in combinations(range(64), count)
        ]
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in flips], np.uint64
        ).view(np.int64)
        self._radius, self._cell_bits = radius, cell_bits
        self._masks = masks[np.argsort(hash_to_cell(masks, cell_bits), kind="stable")]
        self._moves, self._first, self._count = np.unique(
            hash_to_cell(self._masks, cell_bits), return_index=True, return_counts=True
        )

    def emit(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per ``fingerprint`` and ``cell``, representing all of its bit-flip variants in that cell."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            cells = hash_to_cell(fingerprints, self._cell_bits)
            for delta in self._moves:
                yield pa.record_batch(
                    {"cell": cells ^ delta, "fingerprint": fingerprints}
                )

    def collide(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield verified edges ``a``, ``b`` with the same connectivity as all fingerprint pairs sharing a variant."""
        for batch in rebatch_by_group(batches, "cell"):
            cells = batch["cell"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            delta_idx = np.searchsorted(
                self._moves, cells ^ hash_to_cell(fingerprints, self._cell_bits)
            )
            bounds = np.append(run_starts(cells), len(cells))
            edges = []
            for chunk in slice_by_size(
                np.add.reduceat(self._count[delta_idx], bounds[:-1]),
                _VARIANTS_PER_BATCH,
            ):
                rows = slice(bounds[chunk.start], bounds[chunk.stop])
                edges.append(
                    spanning_star_edges(
                        self._links(fingerprints[rows], delta_idx[rows])
                    )
                )
            yield pa.record_batch(
                list(spanning_star_edges(np.concatenate(edges, axis=1))), ["a", "b"]
            )

    def _links(self, fingerprints: np.ndarray, delta_idx: np.ndarray) -> np.ndarray:
        """Connect fingerprints sharing a variant to the one nearest that variant, if within the radius of that hub.

        Any two fingerprints within the radius of each other share a variant at which both pass this check, so
        connectivity is preserved without enumerating pairs.
        """
        counts = self._count[delta_idx]
        masks = self._masks[concat_ranges(self._first[delta_idx], counts)]
        variants = np.repeat(fingerprints, counts) ^ masks
        shared = _find_duplicate_candidates(variants)
        order = shared[
            np.lexsort(
                (
                    variants[shared] ^ masks[shared],
                    _hamming_weight(masks[shared]),
                    variants[shared],
                )
            )
        ]
        sources = variants[order] ^ masks[order]
        starts = run_starts(variants[order])
        hubs = np.repeat(sources[starts], run_lengths(starts, len(sources)))
        return np.array([hubs, sources])[
            :, (hubs != sources) & (_hamming_weight(hubs ^ sources) <= self._radius)
        ]


def _hamming_weight(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _find_duplicate_candidates(values: np.ndarray) -> np.ndarray:
    """Return indices of all duplicates and a few false positives. Sorts hashes packed with their index for speed."""
    index_bits = len(values).bit_length()
    hashes = (values.view(np.uint64) * np.uint64(MULTIPLIER)).view(np.int64)
    packed = np.sort(hashes >> index_bits << index_bits | np.arange(len(values)))
    collisions = np.flatnonzero((packed[1:] ^ packed[:-1]) >> index_bits == 0)
    return packed[np.union1d(collisions, collisions + 1)] & (1 << index_bits) - 1
