"""Minimum bin slack packing over a histogram of lengths (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Items of equal length are interchangeable, so the running time depends on the capacity rather than the item count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """The contents of one bin (``items``, a count per length) and the number of ``bins`` packed that way."""

    items: dict[int, int]
    bins: int


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Pack all items, given as a count per length, into bins of size ``capacity``.

    Each bin takes the longest remaining item, which is the hardest to place, plus the subset of other items that
    minimizes slack. The pattern stays optimal while its items are available, so it is repeated as often as possible.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must lie between 1 and {capacity}.")
    remaining = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    while remaining:
        max_length = next(iter(remaining))
        remaining[max_length] -= 1
        items = Counter({max_length: 1}) + best_subset_sum(
            remaining, capacity - max_length
        )
        remaining[max_length] += 1
        num_bins = min(remaining[length] // count for length, count in items.items())
        for length, count in items.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(dict(sorted(items.items(), reverse=True)), num_bins)


def best_subset_sum(histogram: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the items with the largest sum not exceeding ``capacity``, preferring earlier lengths in ``histogram``.

    Bit s of a bitset is set if some subset of the items seen so far sums to s. Copies of each length are added in
    groups of 1, 2, 4 and so on (binary splitting), which can represent any count. Listing long items first saves the
    short ones for later bins.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in histogram.items():
        if length > capacity:
            continue
        usable_count = min(count, capacity // length)
        group_size = 1
        while usable_count:
            group_size = min(group_size, usable_count)
            history.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            usable_count = usable_count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, group_size in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected
