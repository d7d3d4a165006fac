"""Front coding and loser tree merging of sorted string runs, using longest common prefix (LCP) lengths.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020), and Bingmann,
Eberle and Sanders, "Engineering Parallel String Sorting" (2017). Strings are stored as zero-padded
rows of a byte matrix.
"""

from __future__ import annotations

import numpy as np

from tripmill.llm.arrays import lengths_to_offsets

# Sentinel LCP for an exhausted run, which sorts after every string.
EXHAUSTED = -1


def sort_order(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows."""
    if not strings.shape[1]:
        return np.arange(len(strings))
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(),
        kind="stable",
    )


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes each row shares with the previous row, or 0 for the first row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)


def front_encode(
    strings: np.ndarray, lengths: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Front-code consecutive sorted runs. Return each string's LCP with its predecessor and the remaining bytes."""
    lcps = common_prefix_lengths(strings)
    lcps[run_starts] = 0
    columns = np.arange(strings.shape[1])
    return lcps, strings[(columns >= lcps[:, None]) & (columns < lengths[:, None])]


def tail_offsets(lcps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the offset of each string's tail within the bytes returned by :func:`front_encode`."""
    return lengths_to_offsets(np.maximum(lengths.astype(np.int64) - lcps, 0))


def merge_runs(
    lcps: np.ndarray,
    lengths: np.ndarray,
    tails: bytes,
    run_offsets: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs. Return the string indices in sorted order and the corresponding LCP array.

    Each tree node stores the loser of its last comparison and that string's LCP with the winner.
    Once a string is emitted, its successor is compared only with strings that lost to it, so the
    one with the longer LCP sorts first. Bytes are compared only on a tie, starting after the common prefix.
    """
    tail_starts = tail_offsets(lcps, lengths).tolist()
    input_lcps = lcps.tolist()
    cursors = run_offsets[:-1].tolist()
    ends = run_offsets[1:].tolist()
    num_runs = len(cursors)
    heads = [b""] * num_runs
    losers: list[int | None] = [None] * num_runs
    loser_lcps = [0] * num_runs

    def push_next(run: int) -> tuple[int | None, int]:
        """Decode a run's next string and sift it up the tree. During initialisation, stop at the first empty node."""
        index = cursors[run]
        if index < ends[run]:
            lcp = input_lcps[index]
            heads[run] = (
                heads[run][:lcp] + tails[tail_starts[index] : tail_starts[index + 1]]
            ).ljust(width, b"\0")
        else:
            lcp = EXHAUSTED
        node = (num_runs + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None or other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
                if run is None:
                    break
            elif other_lcp == lcp and EXHAUSTED < lcp < width:
                key = int.from_bytes(heads[run][lcp:])
                other_key = int.from_bytes(heads[other_run][lcp:])
                loser_lcps[node] = width - (((key ^ other_key).bit_length() + 7) >> 3)
                if other_key < key:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner, lcp = None, EXHAUSTED
    for run in range(num_runs):
        winner, lcp = push_next(run)
    order, merged_lcps = [], []
    while lcp != EXHAUSTED:
        order.append(cursors[winner])
        merged_lcps.append(lcp)
        cursors[winner] += 1
        winner, lcp = push_next(winner)
    return np.array(order, np.int64), np.array(merged_lcps, np.int64)
