"""Bin packing for one shard, using local search with exchanges between bins.

Two underfull bins swap items one for one or two for one, or simply move items, whenever that
increases the sum of squared loads (Loh, Golden and Wasil, 2008). This shifts load from lighter
bins to heavier ones until some are empty.
"""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

Bins = list[list[int]]


def pack_bins(sizes: list[int], capacity: int, max_sweeps: int) -> Bins:
    """Run local search from two initial packings and return the result with fewer bins.

    Starting from one bin per item usually gives fewer bins. Starting from best-fit decreasing
    guarantees a result no worse than best fit.
    """
    packings = (
        [[size] for size in sorted(sizes)],
        best_fit_decreasing(sizes, capacity),
    )
    return min(
        (improve_packing(bins, capacity, max_sweeps) for bins in packings), key=len
    )


def best_fit_decreasing(sizes: list[int], capacity: int) -> Bins:
    """Assign each item, largest first, to the bin with the least free space that fits it."""
    bins: Bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        # Bit r of `free_space_mask` is set while some bin has exactly r units free.
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(size)
        bins_by_free_space[free_space - size].append(best_bin)
        free_space_mask |= 1 << free_space - size
    return bins


def improve_packing(bins: Bins, capacity: int, max_sweeps: int) -> Bins:
    """Improve a packing with up to `max_sweeps` exchange sweeps, dropping emptied bins.

    Stop early when no exchange improves the packing or the bin count reaches its lower bound.
    """
    bins = [list(items) for items in bins]
    sizes = [size for items in bins for size in items]
    lower_bound = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    for _ in range(max_sweeps):
        if len(bins) <= lower_bound or not _ExchangeSweep(bins, capacity).trade():
            break
        bins = [items for items in bins if items]
    return bins


class _ExchangeSweep:
    """One sweep in which each underfull bin, fullest first, makes at most one exchange."""

    def __init__(self, bins: Bins, capacity: int):
        self.capacity = capacity
        underfull = (items for items in bins if sum(items) < capacity)
        self.bins = sorted(underfull, key=sum, reverse=True)
        self.fills = list(map(sum, self.bins))
        self.offers = list(map(_get_exchange_candidates, self.bins))
        self.left: set[int] = set()
        # Indexed by candidate total size: the donor bins by descending load, and their minimum load.
        self.givers: dict[int, list[int]] = defaultdict(list)
        self.lightest = np.full(capacity + 1, np.inf)
        for bin_idx, candidates in enumerate(self.offers):
            for total in candidates:
                self.givers[total].append(bin_idx)
                self.lightest[total] = self.fills[bin_idx]

    def trade(self) -> int:
        """Apply improving exchanges in place and return how many were made."""
        exchange_count = 0
        for receiver, load in enumerate(self.fills):
            if receiver in self.left:
                continue
            self._leave(receiver)
            outgoing_sizes = np.array([0, *self.offers[receiver]])
            deltas = np.arange(1, self.capacity - load + 1)
            gains = deltas * (
                load + deltas - self.lightest[outgoing_sizes[:, None] + deltas]
            )
            row, column = divmod(gains.argmax(), len(deltas))
            if gains[row, column] > 0:
                incoming_size = outgoing_sizes[row] + deltas[column]
                donor = self.givers[incoming_size][-1]
                self._leave(donor)
                self._hand_over(donor, receiver, incoming_size)
                self._hand_over(receiver, donor, outgoing_sizes[row])
                exchange_count += 1
        return exchange_count

    def _hand_over(self, source: int, target: int, total: int) -> None:
        for size in self.offers[source].get(total, ()):
            self.bins[source].remove(size)
            self.bins[target].append(size)

    def _leave(self, bin_idx: int) -> None:
        self.left.add(bin_idx)
        for total in self.offers[bin_idx]:
            donors = self.givers[total]
            while donors and donors[-1] in self.left:
                donors.pop()
            self.lightest[total] = self.fills[donors[-1]] if donors else np.inf


def _get_exchange_candidates(items: list[int]) -> dict[int, tuple[int, ...]]:
    """Map each total size of one or two of a bin's items to a combination with that total."""
    counts = Counter(items)
    equal_pairs = [(size, size) for size, count in counts.items() if count > 1]
    return {
        sum(subset): subset
        for subset in (*combinations(counts, 2), *equal_pairs, *zip(counts))
    }
