"""Longest common subsequence (LCS) of two sequences, in linear space.

Rows of the DP table are computed as bit vectors (Hyyrö, "Bit-parallel LCS-length computation
revisited", 2004), and the alignment is recovered by divide and conquer (Hirschberg, 1975).
"""

from collections.abc import Hashable, Sequence
from itertools import accumulate

_COLUMNS_AT_ONCE = 8192


def _lcs_lengths(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[int]:
    """Return the LCS length of `a` and each prefix of `b`."""
    increments, carries = [], [0] * len(a)
    for start in range(0, len(b), _COLUMNS_AT_ONCE):
        block, match_masks = b[start : start + _COLUMNS_AT_ONCE], {}
        for i, value in enumerate(block):
            match_masks[value] = match_masks.get(value, 0) | 1 << i
        row_bits = full_mask = (1 << len(block)) - 1
        for row, value in enumerate(a):
            matched = row_bits & match_masks.get(value, 0)
            total = row_bits + matched + carries[row]
            row_bits, carries[row] = (
                total | (row_bits - matched)
            ) & full_mask, total >> len(block)
        increments += [bit == "0" for bit in reversed(f"{row_bits:0{len(block)}b}")]
    return list(accumulate(increments, initial=0))


def _lcs_indices(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[int]:
    if a == b:
        return list(range(len(a)))
    if len(a) <= 1 or not b:
        return [0] if a and a[0] in b else []
    mid = len(a) // 2
    forward = _lcs_lengths(a[:mid], b)
    backward = _lcs_lengths(a[mid:][::-1], b[::-1])[::-1]
    split = max(range(len(b) + 1), key=lambda i: forward[i] + backward[i])
    return _lcs_indices(a[:mid], b[:split]) + [
        mid + i for i in _lcs_indices(a[mid:], b[split:])
    ]


def longest_common_subsequence(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[int]:
    """Return the ascending indices in `a` of one longest common subsequence of `a` and `b`."""
    common = set(a) & set(b)
    indices = [i for i, value in enumerate(a) if value in common]
    aligned = _lcs_indices(
        [a[i] for i in indices], [value for value in b if value in common]
    )
    return [indices[index] for index in aligned]
