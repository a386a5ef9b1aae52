"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best fit decreasing.

Items of equal length are interchangeable, so bins are planned as patterns with a repeat count.
Time and memory depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, islice, repeat


@dataclass(frozen=True, order=True)
class Pattern:
    """A group of `bins` identical bins, each with `free` capacity left. `runs` lists the contents as (length, count)."""

    free: int
    runs: tuple[tuple[int, int], ...]
    bins: int

    def adding(self, length: int, n_items: int, n_bins: int) -> "Pattern":
        return Pattern(
            self.free - length * n_items,
            self.runs + ((length, n_items),) * (n_items > 0),
            n_bins,
        )


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack exactly `counts[length]` items of each length from 1 to `capacity`."""
    fixed_patterns, remaining_counts = fix_dominating_sets(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)


def fix_dominating_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], dict[int, int]]:
    """Return bins of up to three items that belong to some optimal packing, and the remaining item counts.

    A set dominates if any other items that could share a bin with its first item can be partitioned
    into subsets that each fit in place of one of its other items. Removing items preserves dominance,
    so the set is fixed as many times as the item counts allow.
    """
    remaining = _RemainingItems(counts)
    fixed_patterns = []
    changed = True
    while changed:
        changed = False
        for length in remaining.lengths[::-1]:
            while remaining.counts[length] and (
                dominating_set := _find_dominating_set(remaining, length, capacity)
            ):
                runs = Counter(dominating_set)
                n_bins = min(
                    remaining.counts[item_length] // n_items
                    for item_length, n_items in runs.items()
                )
                for item_length, n_items in runs.items():
                    remaining.change(item_length, -n_items * n_bins)
                fixed_patterns.append(
                    Pattern(capacity - sum(dominating_set), tuple(runs.items()), n_bins)
                )
                changed = True
    return fixed_patterns, {
        length: remaining.counts[length] for length in remaining.lengths
    }


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign each item, longest first, to the fullest bin with enough free capacity.

    That bin remains the best fit until no more items of that length fit, so identical bins are filled in bulk.
    """
    patterns: list[Pattern] = []
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            index = bisect_left(patterns, length, key=lambda pattern: pattern.free)
            n_new_bins = -(-n_remaining // (capacity // length))
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else Pattern(capacity, (), n_new_bins)
            )
            per_bin = best_fit.free // length
            n_placed = min(n_remaining, per_bin * best_fit.bins)
            n_full, remainder = divmod(n_placed, per_bin)
            n_partial = int(remainder > 0)
            for n_items, n_bins in (
                (per_bin, n_full),
                (remainder, n_partial),
                (0, best_fit.bins - n_full - n_partial),
            ):
                if n_bins:
                    insort(patterns, best_fit.adding(length, n_items, n_bins))
            n_remaining -= n_placed
    return patterns


class _RemainingItems:
    """Sorted multiset of the item lengths that have not been packed yet."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def change(self, length: int, delta: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += delta
        if not self.counts[length]:
            self.lengths.remove(length)

    def ascending(self, above: int = 0) -> Iterator[int]:
        return self._items(range(bisect_right(self.lengths, above), len(self.lengths)))

    def descending(self, max_length: int) -> Iterator[int]:
        return self._items(range(bisect_right(self.lengths, max_length))[::-1])

    def _items(self, indices: range) -> Iterator[int]:
        return chain.from_iterable(
            repeat(self.lengths[i], self.counts[self.lengths[i]]) for i in indices
        )


def _find_dominating_set(
    remaining: _RemainingItems, length: int, capacity: int
) -> tuple[int, ...] | None:
    remaining.change(length, -1)
    completion = _find_dominating_completion(remaining, capacity - length)
    remaining.change(length, 1)
    return None if completion is None else (length, *completion)


def _find_dominating_completion(
    remaining: _RemainingItems, capacity: int
) -> tuple[int, ...] | None:
    """Return up to two items that dominate every other way to fill `capacity`, or None if no such set is found."""
    longest = next(remaining.descending(capacity), None)
    if longest is None:
        return ()
    if longest == capacity:
        return (longest,)
    if _fit_together(remaining.ascending(), 3, capacity):
        return None
    if all(
        length + _longest_fitting_item(remaining, length, capacity) <= longest
        for length in remaining.lengths
        if 2 * length <= capacity
    ):
        return (longest,)
    second = _longest_fitting_item(remaining, longest, capacity)
    if second and not _fit_together(remaining.ascending(above=second), 2, capacity):
        return longest, second
    return None


def _longest_fitting_item(
    remaining: _RemainingItems, length: int, capacity: int
) -> int:
    """Return the longest other item that fits in `capacity` together with an item of `length`, or 0 if none fits."""
    first, second = islice(chain(remaining.descending(capacity - length), repeat(0)), 2)
    return second if first == length else first


def _fit_together(items: Iterator[int], count: int, capacity: int) -> bool:
    selected = list(islice(items, count))
    return len(selected) == count and sum(selected) <= capacity
