"""Bin packing on a length histogram, so the cost depends only on the bin capacity.

The Martello-Toth reduction ("Lower bounds and reduction procedures for the bin packing problem",
1990) first fixes bins of up to three items that dominate every other feasible set containing their
first item; some optimal packing includes these bins. Best-fit decreasing packs the remaining items.
Both phases process identical bins together in one step.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Bins(NamedTuple):
    """A group of ``count`` identical bins, with contents as ordered (length, quantity) ``runs``."""

    runs: tuple[tuple[int, int], ...]
    count: int
    load: int

    def adding(self, length: int, quantity: int, count: int) -> "Bins":
        """Return ``count`` of these bins, each with ``quantity`` more items of the given length."""
        return Bins(
            (*self.runs, (length, quantity)), count, self.load + length * quantity
        )


def find_dominant_items(
    sorted_lengths: np.ndarray, free_space: int
) -> list[int] | None:
    """Return up to two lengths that dominate every way to fill ``free_space``, or None.

    ``sorted_lengths`` must be in ascending order.
    """
    candidates = sorted_lengths[sorted_lengths <= free_space]
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if largest == free_space:
        return [largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two items fit. For each item, find the index of the largest that fits with it.
    partner_idx = np.searchsorted(candidates, free_space - candidates, "right") - 1
    smaller_idx = np.flatnonzero(partner_idx > np.arange(len(candidates)))
    longer_pair_idx = smaller_idx[
        candidates[smaller_idx] + candidates[partner_idx[smaller_idx]] > largest
    ]
    if not len(longer_pair_idx):
        return [largest]
    # Any pair longer than the largest item must fit element-wise into the dominating pair.
    second = int(candidates[longer_pair_idx[-1]])
    return [largest, second] if largest + second <= free_space else None


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Bins], dict]:
    """Return the bins fixed by dominance reduction and the remaining item counts by length."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed_bins: list[Bins] = []
    prev_num_fixed = None
    while prev_num_fixed != len(fixed_bins):
        prev_num_fixed = len(fixed_bins)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length] and (
                bins := _find_dominant_bins(remaining, length, capacity)
            ):
                fixed_bins.append(bins)
                for item_length, quantity in bins.runs:
                    remaining[item_length] -= quantity * bins.count
    return fixed_bins, {
        length: count for length, count in enumerate(remaining.tolist()) if count
    }


def _find_dominant_bins(
    remaining: np.ndarray, length: int, capacity: int
) -> Bins | None:
    """Return as many dominant bins for ``length`` as the remaining items allow, or None.

    Consuming items only removes alternatives, so a set stays dominant while its items remain.
    """
    lengths = np.arange(len(remaining))
    other_lengths = np.repeat(lengths, np.minimum(remaining - (lengths == length), 3))
    dominant_items = find_dominant_items(other_lengths, capacity - length)
    if dominant_items is None:
        return None
    runs = tuple(Counter([length, *dominant_items]).items())
    count = min(
        int(remaining[item_length]) // quantity for item_length, quantity in runs
    )
    return Bins(runs, count, length + sum(dominant_items))


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Bins]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    packing: list[Bins] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        candidate_bins = [bins for bins in packing if bins.load + length <= capacity]
        packing = [bins for bins in packing if bins.load + length > capacity]
        for bins in [
            *sorted(candidate_bins, key=lambda bins: -bins.load),
            Bins((), remaining, 0),
        ]:
            # A bin that receives an item stays the best fit until no more of this length fit.
            items_per_bin = (capacity - bins.load) // length
            num_filled = min(bins.count, remaining // items_per_bin)
            remainder = (
                remaining - num_filled * items_per_bin if num_filled < bins.count else 0
            )
            remaining -= num_filled * items_per_bin + remainder
            bin_groups = (
                bins.adding(length, items_per_bin, num_filled),
                bins.adding(length, remainder, min(remainder, 1)),
                bins._replace(count=bins.count - num_filled - min(remainder, 1)),
            )
            packing += [group for group in bin_groups if group.count and group.runs]
    return packing


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Bins]:
    """Pack all items into bins, given item counts by length from 1 to ``capacity``."""
    fixed_bins, remaining = reduce_by_dominance(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)
