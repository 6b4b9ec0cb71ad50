"""Divide-and-conquer search for the token boundaries shared by two tokenizations of the same bytes.

Each interval of A's tokens is probed outwards from its midpoint, and each probed end offset is looked up in B's end
offsets by binary search. The first shared boundary splits the interval, and both halves are processed recursively.
An interval with no shared boundary is a leaf. Probing is vectorized across all intervals at the same recursion depth.
"""

import numpy as np


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative token counts of A and B at the end of each leaf group, in order.

    ``a_ends`` and ``b_ends`` must be strictly increasing. ``offsets`` defines the initial intervals over A's tokens.
    """
    b_boundaries = np.zeros(len(a_ends), np.int32)
    lows = offsets[:-1].astype(np.int32)
    highs = offsets[1:].astype(np.int32)
    while (active := np.flatnonzero(lows < highs)).size:
        lows, highs = lows[active], highs[active]
        left, right = _split_near_midpoints(a_ends, b_ends, lows, highs, b_boundaries)
        # Keep the halves in order so that consecutive binary searches have good memory locality.
        lows = np.column_stack([lows, right]).ravel()
        highs = np.column_stack([left, highs]).ravel()
    a_boundaries = np.flatnonzero(b_boundaries)
    return a_boundaries + 1, b_boundaries[a_boundaries]


def _split_near_midpoints(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    b_boundaries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Write the shared boundary nearest each interval's midpoint to ``b_boundaries`` and return the probed ranges."""
    left = (lows + highs) // 2
    right = left + 1
    active = np.arange(len(lows))
    probes = left
    while active.size:
        target_ends = a_ends[probes]
        b_indices = b_ends.searchsorted(target_ends)
        is_shared = b_ends[b_indices] == target_ends
        b_boundaries[probes] = (b_indices + 1) * is_shared

        active = active[np.flatnonzero(~is_shared)]
        left_remaining = left[active] - lows[active]
        right_remaining = highs[active] - right[active]
        unfinished = np.flatnonzero(left_remaining + right_remaining)
        active = active[unfinished]
        probe_left = (left_remaining > right_remaining)[unfinished]
        left[active] -= probe_left
        right[active] += ~probe_left
        probes = np.where(probe_left, left[active], right[active] - 1)
    return left, right
