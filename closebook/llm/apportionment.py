"""Weighted apportionment of a total, with a cap per party."""

import heapq
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def allocate_capped_shares(
    weights: Sequence[float], total: Fraction, caps: Sequence[Fraction]
) -> list[float]:
    """Allocate `total` by weight using exact arithmetic, redistributing any excess until no share exceeds its cap."""
    shares = [0.0] * len(weights)
    positive_weights = {
        party: Fraction(weight) for party, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(positive_weights.values())
    for party in sorted(
        positive_weights, key=lambda party: caps[party] / positive_weights[party]
    ):
        share = min(caps[party], total * positive_weights[party] / remaining_weight)
        shares[party], total, remaining_weight = (
            float(share),
            total - share,
            remaining_weight - positive_weights[party],
        )
    return shares


def allocate_sainte_lague(
    votes: np.ndarray, seats: int, caps: np.ndarray
) -> np.ndarray:
    """Allocate each seat to the party with the highest votes / (2 * allocated seats + 1) among those below their cap.

    Ties are broken by the lower party index, and parties without votes get no seats. Quotients above a common divisor
    are guaranteed a seat, so those seats are allocated in bulk and the runtime does not grow with the number of seats.
    """
    caps = np.where(votes > 0, caps, 0)
    if seats >= caps.sum():
        return caps

    def allocate_by_divisor(divisor: float) -> np.ndarray:
        return np.minimum(np.floor((votes / divisor + 1) / 2), caps).astype(np.int64)

    low = votes[votes > 0].min() / (2 * caps.max() + 1)
    high = 2.0 * votes.max()
    while high > low * (1 + 1e-13):
        mid = np.sqrt(low * high)
        low, high = (
            (mid, high) if allocate_by_divisor(mid).sum() > seats else (low, mid)
        )
    # Use a slightly larger divisor so that ties are resolved by the exact comparison below.
    allocated = allocate_by_divisor(high * (1 + 1e-12))

    def make_heap_entry(party: int) -> tuple[float, int]:
        return -votes[party] / (2 * allocated[party] + 1), party

    heap = [make_heap_entry(party) for party in np.flatnonzero(allocated < caps)]
    heapq.heapify(heap)
    for _ in range(seats - allocated.sum()):
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return allocated
