"""Brute-force reference implementations of the iterative algorithms."""

from fractions import Fraction


def components(edges):
    """Return the connected components of `edges` as sets of nodes."""
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return groups


def sigma_clip(values, max_rounds):
    """Return the values left by three-sigma clipping and how many rounds removed outliers."""
    for n_rounds in range(max_rounds):
        mean = Fraction(sum(values), len(values))
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
        if inliers == values:
            return values, n_rounds
        values = inliers
    return values, max_rounds
