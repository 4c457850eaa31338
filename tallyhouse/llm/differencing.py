"""Multiway number partitioning using the Karmarkar-Karp (1982) differencing method."""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

# A subset's total size and the indices of its items.
_Subset = tuple[int, list[int]]


class Part(NamedTuple):
    """A contiguous slice of one item."""

    item: int
    start: int
    size: int


# A group of parts treated as a single item in the next partitioning pass.
_Bundle = list[Part]


def partition(sizes: Sequence[int], num_subsets: int) -> list[_Subset]:
    """Partition the items into at most ``num_subsets`` subsets with nearly equal totals.

    Each item starts as its own partial partition. The two most imbalanced partitions are merged,
    pairing the largest subsets of one with the smallest of the other, until one remains. Each
    partition is a heap of its non-empty subsets, so merge cost scales with the smaller partition.
    """
    # Heap entries are (negated imbalance, unique tiebreaker, largest total, subsets).
    heap = [(-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, max_total, target = heapq.heappop(heap)
        _, _, other_max_total, source = heapq.heappop(heap)
        if len(target) < len(source):
            target, source = source, target
        # Large subsets pair with the other side's empty slots, so only the smallest need merging.
        overlap = range(len(target) + len(source) - num_subsets)
        ascending = [heapq.heappop(target) for _ in overlap]
        descending = [heapq.heappop(source) for _ in overlap][::-1]
        merged = [
            (a + b, a_items + b_items)
            for (a, a_items), (b, b_items) in zip(ascending, descending)
        ]
        for subset in source + merged:
            heapq.heappush(target, subset)
        max_total = max(max_total, other_max_total, *(total for total, _ in merged))
        min_total = target[0][0] if len(target) == num_subsets else 0
        heapq.heappush(heap, (min_total - max_total, tiebreaker, max_total, target))
    return heap[0][-1] if heap else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack whole items into windows and return the item indices in each window.

    Sizes must be between 1 and ``capacity``. The window count starts at its lower bound and
    increases until every window in the balanced partition fits within the capacity.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError("an item is larger than a window")
    num_windows = -(-sum(sizes) // capacity)
    while True:
        subsets = partition(sizes, num_windows)
        if all(total <= capacity for total, _ in subsets):
            return sorted(sorted(items) for _, items in subsets)
        num_windows += 1


def pack_windows_with_splitting(
    sizes: Sequence[int], capacity: int
) -> list[list[Part]]:
    """Pack items into windows, splitting them as needed, and return the parts in each window.

    Sizes must be between 1 and ``capacity``. Whole items can pack poorly: those just over half the
    capacity would each need a window. Instead, use the minimum window count, split off the overflow
    and repartition it with the trimmed windows. Once the overflow is small or stops shrinking,
    :func:`pack_windows` adds any extra windows needed.
    """
    num_windows = -(-sum(sizes) // capacity)
    bundles = [[Part(item, 0, size)] for item, size in enumerate(sizes)]
    prev_overflow = math.inf
    while True:
        subsets = partition(list(map(_bundle_size, bundles)), num_windows)
        merged = [[bundles[member] for member in members] for _, members in subsets]
        bundles = [
            bundle for window in merged for bundle in _split_overflow(window, capacity)
        ]
        overflow = sum(max(0, total - capacity) for total, _ in subsets)
        if not capacity / 2 < overflow < prev_overflow:
            break
        prev_overflow = overflow
    windows = pack_windows(list(map(_bundle_size, bundles)), capacity)
    return [
        sorted(part for member in members for part in bundles[member])
        for members in windows
    ]


def _bundle_size(bundle: _Bundle) -> int:
    return sum(part.size for part in bundle)


def _split_overflow(window: list[_Bundle], capacity: int) -> Iterator[_Bundle]:
    """Yield each overflowing part as its own bundle, then one bundle of the parts that fit."""
    packed_parts, remaining_capacity = [], capacity
    for item, start, size in chain.from_iterable(
        sorted(window, key=_bundle_size, reverse=True)
    ):
        packed_size = min(size, remaining_capacity)
        remaining_capacity -= packed_size
        if packed_size:
            packed_parts.append(Part(item, start, packed_size))
        if packed_size < size:
            yield [Part(item, start + packed_size, size - packed_size)]
    yield packed_parts
