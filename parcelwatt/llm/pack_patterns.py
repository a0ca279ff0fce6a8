"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

Lengths are grouped into bins. A *pattern* is a small combination of bins that exactly fills a sequence.
Pattern repeat counts are fitted to the histogram and rounded, then the remaining pieces are packed greedily,
longest first. Time and memory depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

N_BINS = 128
MAX_PIECES_PER_PATTERN = 3


@dataclass(frozen=True)
class Layout:
    """A layout shared by ``repeats`` sequences, each holding ``copies[length]`` pieces of every listed length."""

    copies: dict[int, int]
    repeats: int
    from_pattern: bool


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    n_bins: int = N_BINS,
    max_pattern_size: int = MAX_PIECES_PER_PATTERN,
) -> list[Layout]:
    """Return layouts that place every piece in ``histogram`` (length to count) exactly once."""
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    n_bins = min(n_bins, capacity)
    bin_counts = np.zeros(n_bins)
    for length, count in histogram.items():
        bin_counts[-(-length * n_bins // capacity) - 1] += count

    unplaced = _UnplacedPieces(histogram, capacity)
    layouts = []
    for pattern, repeats in fit_patterns(bin_counts, max_pattern_size):
        # Fill the last slot by best fit, which also reclaims the space lost to binning in the other slots.
        ranges = [
            ((b - 1) * capacity // n_bins + 1, b * capacity // n_bins)
            for b in pattern[:-1] or pattern
        ]
        while repeats and (copies := unplaced.choose(ranges)):
            layouts.append(
                Layout(copies, unplaced.withdraw(copies, repeats), from_pattern=True)
            )
            repeats -= layouts[-1].repeats
    while copies := unplaced.choose([]):
        layouts.append(Layout(copies, unplaced.withdraw(copies), from_pattern=False))
    return layouts


def fit_patterns(
    bin_counts: np.ndarray, max_pattern_size: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return the patterns (longest bins first) and rounded repeat counts that best fit ``bin_counts``."""
    n_bins = len(bin_counts)
    patterns = list(enumerate_patterns(n_bins, max_pattern_size, n_bins))
    packing_matrix = np.stack(
        [np.bincount(pattern, minlength=n_bins + 1)[1:] for pattern in patterns], axis=1
    )
    # Weight residuals by token count, since short leftover pieces are easy to place.
    weights = np.arange(1, n_bins + 1) / n_bins
    repeats = np.rint(
        nonnegative_least_squares(
            packing_matrix * weights[:, None], bin_counts * weights
        )
    )
    return [(patterns[index], int(repeats[index])) for index in np.flatnonzero(repeats)]


def enumerate_patterns(
    total: int, max_parts: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield the integer partitions of ``total`` into at most ``max_parts`` descending parts of up to ``max_size``."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_size), (total - 1) // max_parts, -1):
            yield from (
                (first, *rest)
                for rest in enumerate_patterns(total - first, max_parts - 1, first)
            )


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes ``|matrix @ x - target|``, using the Lawson-Hanson active-set method.

    The solution has no more nonzero entries than the matrix has rows, so rounding it adds little error.
    """
    support = np.empty(0, np.int64)
    coefs = np.empty(0)
    residual = target
    tolerance = 1e-10 * np.linalg.norm(target)
    while (neg_gradient := residual @ matrix).max() > tolerance:
        new_support, feasible = np.append(support, neg_gradient.argmax()), np.append(
            coefs, 0.0
        )
        while (
            (unconstrained := np.linalg.lstsq(matrix[:, new_support], target)[0]) < 0
        ).any():
            negative_idx = np.flatnonzero(unconstrained < 0)
            steps = feasible[negative_idx] / (
                feasible[negative_idx] - unconstrained[negative_idx]
            )
            feasible = np.maximum(
                feasible + steps.min() * (unconstrained - feasible), 0
            )
            new_support, feasible = (
                np.delete(arr, negative_idx[steps.argmin()])
                for arr in (new_support, feasible)
            )
        new_residual = target - matrix[:, new_support] @ unconstrained
        # Each iteration reduces the error unless the solution has converged to machine precision.
        if new_residual @ new_residual >= residual @ residual:
            break
        support = new_support
        coefs = unconstrained
        residual = new_residual
    return np.bincount(support, coefs, matrix.shape[1])


class _UnplacedPieces:
    """Counts of the pieces not yet assigned to a sequence, keyed by length."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = {length: count for length, count in histogram.items() if count}
        self.lengths = sorted(self.counts)
        self.capacity = capacity

    def choose(self, ranges: list[tuple[int, int]]) -> dict[int, int]:
        """Select pieces for one sequence: the longest in each length range, then the longest that still fit.

        Returns an empty dict if any range has no pieces left.
        """
        selected = Counter()
        remaining_capacity = self.capacity
        for min_length, max_length in ranges:
            length = self._longest(max_length, selected)
            if length < min_length:
                return {}
            selected[length] += 1
            remaining_capacity -= length
        while length := self._longest(remaining_capacity, selected):
            copies = min(
                remaining_capacity // length, self.counts[length] - selected[length]
            )
            selected[length] += copies
            remaining_capacity -= copies * length
        return dict(selected)

    def withdraw(
        self, copies: dict[int, int], max_repeats: float = float("inf")
    ) -> int:
        """Remove ``copies`` as many times as possible, up to ``max_repeats``, and return the repeat count."""
        repeats = min(
            max_repeats, *(self.counts[length] // n for length, n in copies.items())
        )
        for length, n in copies.items():
            self.counts[length] -= repeats * n
            if not self.counts[length]:
                del self.lengths[bisect_right(self.lengths, length) - 1]
        return repeats

    def _longest(self, max_length: int, selected: Counter) -> int:
        """Return the longest available length up to ``max_length``, excluding ``selected`` pieces, or 0 if none."""
        candidates = (
            self.lengths[index]
            for index in range(bisect_right(self.lengths, max_length) - 1, -1, -1)
        )
        return next(
            (length for length in candidates if self.counts[length] > selected[length]),
            0,
        )
