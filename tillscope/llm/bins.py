"""Bin packing for a bounded batch of lengths: best-fit decreasing, then local search."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

Bundle = tuple[int, ...]


class _SizeIndex:
    """Index of bins by integer size, with a bitset for finding the nearest size in use."""

    def __init__(self) -> None:
        self._bins: dict[int, dict[int, Bundle]] = defaultdict(dict)
        self._in_use = 0

    def add(self, size: int, bin_id: int, bundle: Bundle = ()) -> None:
        self._bins[size][bin_id] = bundle
        self._in_use |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._bins[size][bin_id]
        if not self._bins[size]:
            self._in_use ^= 1 << size

    def newest(self, size: int) -> tuple[int, Bundle]:
        return next(reversed(self._bins[size].items()))

    def smallest_from(self, size: int) -> int | None:
        high_bits = self._in_use >> size
        return size + (high_bits & -high_bits).bit_length() - 1 if high_bits else None

    def largest_up_to(self, size: int) -> int:
        return (self._in_use & ((2 << size) - 1)).bit_length() - 1


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each length, longest first, to the fullest bin with enough remaining capacity."""
    bins: list[list[int]] = []
    free_space_index = _SizeIndex()
    for length in sorted(lengths, reverse=True):
        free_space = free_space_index.smallest_from(length)
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id, _ = free_space_index.newest(free_space)
            free_space_index.remove(free_space, bin_id)
        bins[bin_id].append(length)
        free_space_index.add(free_space - length, bin_id)
    return bins


def refine_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Improve a packing by exchanging items between underfull bins and dropping emptied bins.

    An exchange is a move, a one-for-one swap, or a two-for-one swap in either direction. It always
    shifts load to a bin that is at least as full, so the sum of squared loads increases and the
    search terminates. Bins that remain underfull are repacked and searched again until the result
    stops improving.
    """
    bins = _run_local_search([list(items) for items in bins], capacity)
    while True:
        to_repack = [
            length for items in bins if sum(items) < capacity for length in items
        ]
        candidate = [items for items in bins if sum(items) == capacity]
        candidate += _run_local_search(
            best_fit_decreasing(to_repack, capacity), capacity
        )
        if len(candidate) >= len(bins) or _sum_squared_loads(
            candidate
        ) <= _sum_squared_loads(bins):
            return bins
        bins = candidate


def _sum_squared_loads(bins: list[list[int]]) -> int:
    return sum(sum(items) ** 2 for items in bins)


def _run_local_search(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Run exchange passes until nothing changes or the bin count reaches its lower bound."""
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_exchange_pass(bins, capacity):
        bins = [items for items in bins if items]
    return bins


def _candidate_bundles(items: list[int]) -> Iterator[Bundle]:
    """Yield a bin's exchange candidates: each distinct length, and one pair per distinct sum."""
    counts = Counter(items)
    pairs = [
        *combinations(counts, 2),
        *((n, n) for n, count in counts.items() if count > 1),
    ]
    yield from ((length,) for length in counts)
    yield from {sum(pair): pair for pair in pairs}.values()


class _DonorIndex:
    """Index of the bundles available from donor bins, keyed by total length."""

    def __init__(self) -> None:
        self._by_count = {1: _SizeIndex(), 2: _SizeIndex()}

    def add(self, bin_id: int, items: list[int]) -> None:
        for bundle in _candidate_bundles(items):
            self._by_count[len(bundle)].add(sum(bundle), bin_id, bundle)

    def remove(self, bin_id: int, items: list[int]) -> None:
        for bundle in _candidate_bundles(items):
            self._by_count[len(bundle)].remove(sum(bundle), bin_id)

    def best_for(
        self, items: list[int], free_space: int
    ) -> tuple[Bundle, int, Bundle] | None:
        """Return the (outgoing, donor ID, incoming) exchange that best fills the bin, or None."""
        best, best_gain = None, 0
        for outgoing in ((), *_candidate_bundles(items)):
            outgoing_size = sum(outgoing)
            for count in (1, 2) if len(outgoing) == 1 else (1,):
                size = self._by_count[count].largest_up_to(outgoing_size + free_space)
                if size - outgoing_size > best_gain:
                    best = (outgoing, *self._by_count[count].newest(size))
                    best_gain = size - outgoing_size
            if best_gain == free_space:
                break
        return best


def _run_exchange_pass(bins: list[list[int]], capacity: int) -> bool:
    """Fill underfull bins, fullest first, from emptier ones. Return True if any bin changed."""
    queue = sorted(
        (-sum(items), i) for i, items in enumerate(bins) if sum(items) < capacity
    )
    donor_index, changed = _DonorIndex(), False
    for _, bin_id in queue:
        donor_index.add(bin_id, bins[bin_id])

    while queue:
        neg_load, bin_id = heapq.heappop(queue)
        items = bins[bin_id]
        if -neg_load != sum(items):
            continue
        donor_index.remove(bin_id, items)
        while exchange := donor_index.best_for(items, capacity - sum(items)):
            outgoing, donor_id, incoming = exchange
            donor_index.remove(donor_id, bins[donor_id])
            _move_bundle(outgoing, items, bins[donor_id])
            _move_bundle(incoming, bins[donor_id], items)
            donor_index.add(donor_id, bins[donor_id])
            heapq.heappush(queue, (-sum(bins[donor_id]), donor_id))
            changed = True
    return changed


def _move_bundle(bundle: Bundle, source: list[int], target: list[int]) -> None:
    for length in bundle:
        source.remove(length)
        target.append(length)
