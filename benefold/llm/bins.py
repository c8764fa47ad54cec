"""Bin packing within one partition: best-fit decreasing and a lower bound on the bin count."""

from collections import defaultdict

import numpy as np

_ROUNDING_ORDERS = range(1, 21)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, assigning items largest first to the fullest bin they fit in."""
    bins, n_bins = np.empty(len(sizes), np.int64), 0
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack `sizes`.

    A dual feasible function rescales sizes so that any items that fit in a bin still do, so the
    rescaled total also gives a bound. For each threshold, items below it count as zero, items that
    leave less free space than it count as a full bin, and the rest are rounded down to k-ths.
    See Fekete and Schepers, "New classes of fast lower bounds for bin packing problems" (2001).
    """
    size_range = np.arange(capacity + 1)
    counts = np.bincount(sizes, minlength=capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large = len(sizes) - np.cumsum(counts)[capacity - thresholds]
    scalings = [(size_range, capacity)]
    for k in _ROUNDING_ORDERS:
        quotient, remainder = np.divmod(size_range * (k + 1), capacity)
        scalings.append(
            (
                np.where(remainder == 0, size_range * k, quotient * capacity),
                capacity * k,
            )
        )
    bounds = []
    for scaled_sizes, scaled_capacity in scalings:
        cumulative = np.cumsum(counts * scaled_sizes)
        medium_total = cumulative[capacity - thresholds] - cumulative[thresholds - 1]
        bounds.append(
            (n_large + (medium_total + scaled_capacity - 1) // scaled_capacity).max()
        )
    return int(max(bounds))


def repack_bins(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Return whichever uses fewest bins: `bins`, a repack of underfilled bins, or a full repack."""
    underfilled = np.bincount(bins, sizes)[bins] < capacity
    repacked = bins.copy()
    repacked[underfilled] = (
        bins.max() + 1 + best_fit_decreasing(sizes[underfilled], capacity)
    )
    candidates = (
        bins,
        np.unique(repacked, return_inverse=True)[1],
        best_fit_decreasing(sizes, capacity),
    )
    return min(candidates, key=np.max)


def offsets_in_bins(sizes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each item's start offset in its bin, with items packed contiguously in input order."""
    order = np.argsort(bins, kind="stable")
    starts = np.cumsum(sizes[order]) - sizes[order]
    offsets = np.empty_like(starts)
    offsets[order] = starts - starts[np.searchsorted(bins[order], bins[order])]
    return offsets
