"""Suffix array construction by Lyndon grouping (Baier 2016, "Linear-time suffix sorting: a new approach").

The first phase groups suffixes by their Lyndon prefix, the substring up to the next smaller suffix. The second sorts
within each group. The algorithm needs neither alphabet renaming nor recursion.

Both phases are sequential within a text, so they are vectorized across many independent texts, called *lanes*: each
NumPy call advances every lane by one step. A group is identified by its first slot in the suffix array.
"""

import numpy as np

from plumbline.kernels.arrays import run_starts, running
from plumbline.llm.kernels.batches import concat_ranges, run_lengths


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the lanes ``data[offsets[i]:offsets[i + 1]]``, as indices into data."""
    lanes = np.arange(len(offsets) - 1)
    lane_starts = offsets[:-1] + lanes
    sentinels = offsets[1:] + lanes
    text = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
    lane_ids = np.repeat(lanes, sentinels - lane_starts + 1)
    group_ids, next_smaller = _group_by_lyndon_prefix(
        text, lane_ids, lane_starts, sentinels
    )
    order = _order_groups(group_ids, next_smaller, lane_starts, sentinels)
    return np.delete(order - lane_ids, lane_starts)


class _SuffixGroups:
    """An ordered partition of the suffixes. Members that move to a new group are lazily deleted from the old one."""

    def __init__(self, keys: np.ndarray):
        n_suffixes = len(keys)
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        self.of, self.size, self.ending_at, self._listed_at, self._listed = np.empty(
            (5, n_suffixes), np.intp
        )
        self._lists = np.empty(2 * n_suffixes, np.intp)
        self._used = 0
        self._create(starts, order, starts, run_lengths(starts, n_suffixes))

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in ``groups``, in text order within each group."""
        counts = self._listed[groups]
        candidates = self._lists[concat_ranges(self._listed_at[groups], counts)]
        return candidates[self.of[candidates] == np.repeat(groups, counts)]

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move suffixes into new groups directly after their old ones, one group per rank, in ascending rank order."""
        keys = self.of[suffixes] * len(self.of) + ranks
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        starts = run_starts(keys[order])
        sizes = run_lengths(starts, len(suffixes))
        source_groups = self.of[suffixes[starts]]
        source_starts = run_starts(source_groups)
        old_groups = source_groups[source_starts]
        moved_starts = starts[source_starts]
        n_remaining = self.size[old_groups] - run_lengths(moved_starts, len(suffixes))
        self.size[old_groups] = n_remaining
        self.ending_at[old_groups + np.maximum(n_remaining, 1) - 1] = old_groups
        new_groups = (
            np.repeat(
                old_groups + n_remaining - moved_starts,
                run_lengths(source_starts, len(starts)),
            )
            + starts
        )
        self._create(new_groups, suffixes, starts, sizes)

    def _create(
        self,
        groups: np.ndarray,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[suffixes] = np.repeat(groups, sizes)
        self.size[groups] = self._listed[groups] = sizes
        self.ending_at[groups + sizes - 1] = groups
        self._listed_at[groups] = self._used + starts
        self._lists[self._used : self._used + len(suffixes)] = suffixes
        self._used += len(suffixes)


def _group_by_lyndon_prefix(
    text: np.ndarray,
    lane_ids: np.ndarray,
    lane_starts: np.ndarray,
    sentinels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group and its next smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. The current group's
    prefix is complete, and is appended to the prefix of each member's previous smaller suffix, which is promoted
    accordingly. Unprocessed suffixes form a linked list, so the previous smaller suffix is simply the predecessor of a
    run of members.
    """
    groups = _SuffixGroups(lane_ids * 257 + text)
    prev_links = np.arange(-1, len(text) - 1)
    next_links = np.arange(1, len(text) + 1)
    slots, first_slots = sentinels, lane_starts
    while (is_active := slots > first_slots).any():
        current_groups = groups.ending_at[slots[is_active]]
        first_slots = first_slots[is_active]
        members = groups.members(current_groups)
        predecessors = prev_links[members]
        run_offsets = np.flatnonzero(
            np.concatenate(([True], predecessors[1:] != members[:-1]))
        )
        run_sizes = run_lengths(run_offsets, len(members))
        previous_smaller = predecessors[run_offsets]
        successors = next_links[members[run_offsets + run_sizes - 1]]
        next_links[previous_smaller], prev_links[successors] = (
            successors,
            previous_smaller,
        )
        within_lane = text[previous_smaller] > 0
        groups.promote(previous_smaller[within_lane], run_sizes[within_lane])
        slots = current_groups - 1
    next_links[sentinels] = len(text)
    return groups.of, next_links


def _order_groups(
    group_ids: np.ndarray,
    next_smaller: np.ndarray,
    lane_starts: np.ndarray,
    sentinels: np.ndarray,
) -> np.ndarray:
    """Fill the suffix array in ascending order by induced sorting.

    Members of a group share the prefix up to their next smaller suffixes, so those suffixes determine their order. When
    the scan reaches a suffix, every suffix whose Lyndon prefix ends there goes into the first free slot of its group.
    """
    dependents = np.argsort(next_smaller, kind="stable")
    counts = np.bincount(next_smaller, minlength=len(group_ids))
    dependent_offsets = running(counts)
    order = np.empty(len(group_ids), np.intp)
    next_free = np.arange(len(group_ids))
    order[lane_starts] = sentinels
    slots, last_slots = lane_starts, sentinels
    while (is_active := slots < last_slots).any():
        slots = slots[is_active]
        last_slots = last_slots[is_active]
        current = order[slots]
        induced = dependents[concat_ranges(dependent_offsets[current], counts[current])]
        target_groups = group_ids[induced]
        target_slots = next_free[target_groups]
        order[target_slots], next_free[target_groups] = induced, target_slots + 1
        slots = slots + 1
    return order
