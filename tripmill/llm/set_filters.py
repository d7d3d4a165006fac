"""Filter and verify individual candidate pairs in a set similarity join.

The filters follow Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008). Sets are arrays sorted in ascending order. Thresholds are integer percentages,
so rounding errors cannot change whether a pair matches.
"""

from __future__ import annotations

import numpy as np

SUFFIX_FILTER_DEPTH = 2


def prefix_length(size: int, threshold_percent: int) -> int:
    """Return the prefix filter length. Two similar sets must have a token in common between their prefixes."""
    return min(size - -(-size * threshold_percent // 100) + 1, size)


def required_overlap(left_size: int, right_size: int, threshold_percent: int) -> int:
    return -(-(left_size + right_size) * threshold_percent // (100 + threshold_percent))


def hamming_lower_bound(
    left: np.ndarray, right: np.ndarray, depth: int = SUFFIX_FILTER_DEPTH
) -> int:
    """Return a lower bound on the symmetric difference size by partitioning both sets on pivots from ``right``."""
    if not depth or not len(left) or not len(right):
        return abs(len(left) - len(right))
    middle = len(right) // 2
    split = int(left.searchsorted(right[middle]))
    found = int(split < len(left) and left[split] == right[middle])
    prefix_bound = hamming_lower_bound(left[:split], right[:middle], depth - 1)
    return (
        prefix_bound
        + 1
        - found
        + hamming_lower_bound(left[split + found :], right[middle + 1 :], depth - 1)
    )


def has_required_overlap(
    left: np.ndarray, right: np.ndarray, boundary: int, min_overlap: int
) -> bool:
    """Return whether the sets share at least ``min_overlap`` tokens.

    The prefixes, up to and including the token ``boundary``, are intersected first. The suffixes are
    intersected only if the suffix filter cannot rule out the remaining overlap.
    """
    left_split = left.searchsorted(boundary, "right")
    right_split = right.searchsorted(boundary, "right")
    min_overlap -= _intersection_size(left[:left_split], right[:right_split])
    left = left[left_split:]
    right = right[right_split:]
    if hamming_lower_bound(left, right) > len(left) + len(right) - 2 * min_overlap:
        return False
    return _intersection_size(left, right) >= min_overlap


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return (
        np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
        if len(left)
        else 0
    )
