"""Approximate multi-passage search using the q-gram lemma (Jokinen and Ukkonen 1991; Rasmussen et al. 2006).

One edit changes at most q of a passage's q-grams. A text within k edits of an m-character passage therefore shares at
least ``m + 1 - q (k + 1)`` q-grams with it, on at most k + 1 adjacent diagonals. Diagonals are grouped into strips
wider than k, and each pair of adjacent strips forms a band, so at least one band contains the entire alignment.

A passage is any substring of an item that meets a minimum length. A passage of at least twice that length has a half
with an equal or lower error rate, so only shorter passages need to be searched. Long items are split into sections
that overlap enough for each such passage to fit entirely in one section. This bounds the size of a band, within which
passages are tested at every offset.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from plumbline.kernels.arrays import run_starts, running
from plumbline.llm.kernels.batches import concat_ranges, run_lengths, slice_by_text_size
from plumbline.llm.kernels.symbols import FILLER, normalize_to_code_points, ngram_hashes

LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))

_PORTION_BYTES = 4 << 20
_STRETCH = 1 << 17
_MAX_HITS = 1 << 21
_ALIGNMENTS = 256
_SHORT_Q = 4


class PassageIndex:
    def __init__(
        self,
        ids: Sequence[int],
        texts: Sequence[bytes],
        q: int,
        error_rate: float,
        passage_chars: int,
        min_chars: int,
    ):
        self._q, self._longest = q, 2 * passage_chars - 1
        size = 2 * self._longest
        sections = [
            (item_id, section)
            for item_id, text in zip(ids, texts, strict=True)
            for section in _split_with_overlap(
                normalize_to_code_points([text], gap=1)[2:-2], size
            )
            if len(section) >= min_chars
        ]
        self._ids = [item_id for item_id, _ in sections]
        self._length = np.array([len(section) for _, section in sections], np.int64)
        self._characters = np.zeros((len(sections), size), np.uint32)
        for row, (_, section) in zip(self._characters, sections, strict=True):
            row[: len(section)] = section

        # For each section and edit count, compute the minimum passage length that allows that many edits.
        lengths = np.arange(self._longest + 1)
        budgets = np.minimum((lengths * error_rate).astype(np.int64), lengths // q - 1)
        edits = np.arange(budgets[-1] + 1)
        self._shortest = np.maximum(
            np.minimum(self._length, passage_chars)[:, None],
            np.searchsorted(budgets, edits),
        )
        fits = self._shortest <= self._length[:, None]
        self._needed = (self._shortest + 1 - q * (edits + 1)).min(
            axis=1, where=fits, initial=size
        )
        self._strip_bits = int(edits.max(initial=1)).bit_length()

        # Q-grams that hash to the same slot are treated as equal. Collisions can add candidates but never drop one.
        positions = concat_ranges(np.arange(len(sections)) * size, self._length - q + 1)
        self._slot_bits = len(positions).bit_length() + 3
        slots = self._slots(self._characters.ravel())[positions]
        self._entries_at = running(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._entries_at) > 0
        section, offset = np.divmod(positions[np.argsort(slots)], size)
        self._margin = (size >> self._strip_bits) + 2 << self._strip_bits
        self._diagonals = (section << 32) + self._margin - offset

    def search(self, bodies: pa.Array) -> pa.Array:
        """For each text, return the items with a matching passage and the minimum edit distance for each item."""
        leaks: list[dict] = [{} for _ in range(len(bodies))]
        gap = 4 << self._strip_bits
        for chunk in slice_by_text_size(bodies, _PORTION_BYTES) if self._ids else ():
            texts = bodies[chunk]
            parts = [
                normalize_to_code_points(texts[part].to_pylist(), gap)
                for part in slice_by_text_size(texts, _STRETCH)
            ]
            codes = np.concatenate([parts[0], *(part[gap:] for part in parts[1:])])
            text_bounds = np.flatnonzero(codes == FILLER)[gap // 2 :: gap]
            for bands in self._candidates(codes):
                sections, ends, edits = self._align(codes, *bands)
                rows = chunk.start + np.searchsorted(text_bounds, ends) - 1
                verified = np.array([rows, sections, edits])
                for row, section, n_edits in verified[
                    :, run_starts(*verified)
                ].T.tolist():
                    item_id = self._ids[section]
                    leaks[row][item_id] = min(n_edits, leaks[row].get(item_id, n_edits))
        return pa.array([list(edits_by_item.items()) for edits_by_item in leaks], LEAKS)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (ngram_hashes(codes, self._q) >> np.uint64(64 - self._slot_bits)).view(
            np.int64
        )

    def _candidates(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the section and lowest diagonal of each band with enough shared q-grams, in bounded batches."""
        buffer = np.empty((2, 0), np.int64)
        for low in range(0, len(codes), _STRETCH):
            for bands in self._full_bands(codes, low, _STRETCH):
                buffer = np.concatenate([buffer, bands], axis=1)
                while buffer.shape[1] >= _ALIGNMENTS:
                    yield buffer[:, :_ALIGNMENTS]
                    buffer = buffer[:, _ALIGNMENTS:]
        if buffer.size:
            yield buffer

    def _full_bands(
        self, codes: np.ndarray, low: int, size: int
    ) -> Iterator[np.ndarray]:
        """Yield candidate bands for all matches starting in a text range, bisecting it while it has too many hits."""
        lookahead = self._longest + (1 << self._strip_bits)
        slots = self._slots(codes[low : low + size + lookahead])
        positions = np.flatnonzero(self._occupied[slots])
        first = self._entries_at[slots[positions]]
        hits = self._entries_at[slots[positions] + 1] - first
        if hits.sum() > _MAX_HITS and size > lookahead:
            yield from self._full_bands(codes, low, size // 2)
            yield from self._full_bands(codes, low + size // 2, size - size // 2)
        elif len(positions):
            strips = np.sort(
                self._diagonals[concat_ranges(first, hits)] + np.repeat(positions, hits)
                >> self._strip_bits
            )
            starts = run_starts(strips)
            counts = run_lengths(starts, len(strips))
            strips = strips[starts]
            min_hits = self._needed[strips >> 32 - self._strip_bits]
            next_counts = np.append(counts[1:] * (np.diff(strips) == 1), 0)
            bands = np.union1d(
                strips[counts + next_counts >= min_hits], strips[counts >= min_hits] - 1
            )
            sections, diagonals = np.divmod(bands << self._strip_bits, 1 << 32)
            yield np.array([sections, low + diagonals - self._margin])

    def _align(
        self, codes: np.ndarray, sections: np.ndarray, origins: np.ndarray
    ) -> np.ndarray:
        """Return the section, text end position and minimum edit count for each matching passage offset in a band.

        For each edit count, tracks the furthest-reaching alignment on each diagonal (Landau and Vishkin 1989).
        """
        width = 2 << self._strip_bits
        lengths = self._length[sections]
        size = int(lengths.max())
        offsets = np.arange(size + 1, dtype=np.int32)
        text = codes.take(origins[:, None] + np.arange(size + width - 1), mode="clip")
        char_matches = (
            sliding_window_view(text, size, axis=1)
            == self._characters[sections, None, :size]
        )
        char_matches &= offsets[:-1] < lengths[:, None, None]
        bands, starts = np.nonzero(self._possible_starts(char_matches, sections))
        candidate_bands, bands = np.unique(bands, return_inverse=True)
        sections = sections[candidate_bands]
        origins = origins[candidate_bands]

        mismatches = np.where(
            np.pad(char_matches[candidate_bands], ((0, 0), (0, 0), (0, 1))),
            size,
            offsets,
        )
        next_mismatch = np.minimum.accumulate(mismatches[..., ::-1], axis=2)[..., ::-1]
        frontier = starts[:, None]
        matches = [np.empty((3, 0), np.int64)]
        for edits, min_lengths in enumerate(self._shortest[sections].T):
            if not len(bands):
                break
            frontier = next_mismatch[bands[:, None], np.arange(width), frontier]
            furthest = frontier.max(axis=1)
            is_match = furthest - starts >= min_lengths[bands]
            ends = origins[bands] + furthest + frontier.argmax(axis=1)
            matches.append(
                np.array([sections[bands], ends, np.full(len(bands), edits)])[
                    :, is_match
                ]
            )
            bands = bands[~is_match]
            starts = starts[~is_match]
            prev_frontier = frontier[~is_match]
            frontier = prev_frontier + 1
            np.maximum(frontier[:, :-1], prev_frontier[:, 1:] + 1, out=frontier[:, :-1])
            np.maximum(frontier[:, 1:], prev_frontier[:, :-1], out=frontier[:, 1:])
            frontier = np.minimum(frontier, self._length[sections[bands], None])
        return np.concatenate(matches, axis=1)

    def _possible_starts(
        self, char_matches: np.ndarray, sections: np.ndarray
    ) -> np.ndarray:
        """Return a (band, offset) mask of passage starts meeting the q-gram bound, which is tighter for small q."""
        q = min(self._q, _SHORT_Q)
        size = char_matches.shape[2]
        qgram_matches = reduce(
            np.logical_and, (char_matches[..., i : size - q + 1 + i] for i in range(q))
        )
        cum_hits = np.pad(
            qgram_matches.any(axis=1), ((0, 0), (1, self._longest))
        ).cumsum(axis=1, dtype=np.int32)
        shifted = sliding_window_view(cum_hits, size, axis=1)
        remaining = self._length[sections, None] - np.arange(size)
        is_candidate = np.zeros((len(sections), size), bool)
        for edits, min_lengths in enumerate(self._shortest[sections].T):
            hits = (
                shifted[np.arange(len(sections)), min_lengths - q + 1]
                - cum_hits[:, :size]
            )
            is_candidate |= (hits >= min_lengths[:, None] + 1 - q * (edits + 1)) & (
                remaining >= min_lengths[:, None]
            )
        return is_candidate


def _split_with_overlap(item: np.ndarray, size: int) -> list[np.ndarray]:
    """Split an item into sections of length ``size`` that overlap by at least half. Shorter items are not split."""
    last_start = max(len(item) - size, 0)
    return [
        item[start : start + size]
        for start in [*range(0, last_start, max(size // 2, 1)), last_start]
    ]
