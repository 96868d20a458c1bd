"""Best-fit decreasing bin packing for a whole corpus, computed from a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are context windows with equal remaining capacity. The
algorithm can therefore assign a group of equal chunks to a range of equivalent windows in one step. The
result is identical to packing one chunk at a time, at a cost that depends only on the window size.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns chunks of `length`, from index `first_piece`, to consecutive windows from `first_window`.

    Each window takes `per_window` chunks, starting at `offset`. Applies until the next placement of that length.
    """

    length: int
    first_piece: int
    first_window: int
    per_window: int
    offset: int


class OpenWindows:
    """Ranges of consecutive window ids, stored in a segment tree indexed by remaining capacity."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest_room = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, windows: range) -> None:
        if capacity and windows:
            self._runs[capacity].append(windows)
            self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the range with the least capacity that fits `length`. Return (capacity, window ids), or None."""
        if self._largest_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest_room[2 * node] < length)
        capacity = node - self._leaves
        windows = self._runs[capacity].pop()
        self._refresh(capacity)
        return capacity, windows

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest_room[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._largest_room[node] = max(
                self._largest_room[2 * node], self._largest_room[2 * node + 1]
            )


def plan_best_fit(histogram: Mapping[int, int], window: int) -> list[Placement]:
    """Plan the packing of `histogram[length]` chunks of each length from 1 to `window`, longest first.

    Each length adds at most three window ranges, and a window holds fewer than sqrt(2 * window) distinct
    lengths. The plan therefore has fewer than 3 * window * sqrt(2 * window) entries, regardless of corpus size.
    """
    plan = []
    open_windows = OpenWindows(window)
    n_windows = 0
    for length in sorted(histogram, reverse=True):
        n_placed = 0
        while n_unplaced := histogram[length] - n_placed:
            if best_fit := open_windows.take_tightest(length):
                capacity, windows = best_fit
            else:
                capacity = window
                windows = range(
                    n_windows, n_windows - (-n_unplaced // (window // length))
                )
                n_windows = windows.stop
            # After taking a chunk, a window remains the best fit as long as it has capacity for another.
            per_window = capacity // length
            n_chunks = min(n_unplaced, per_window * len(windows))
            n_filled, remainder = divmod(n_chunks, per_window)
            n_used = n_filled + (remainder > 0)
            plan.append(
                Placement(
                    length, n_placed, windows.start, per_window, window - capacity
                )
            )
            open_windows.add(capacity - per_window * length, windows[:n_filled])
            open_windows.add(capacity - remainder * length, windows[n_filled:n_used])
            open_windows.add(capacity, windows[n_used:])
            n_placed += n_chunks
    return plan
