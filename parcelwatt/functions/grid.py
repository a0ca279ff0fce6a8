"""Hierarchical square grid used to find candidate pairs in spatial joins."""

import math
from typing import NamedTuple, Self

import numpy as np

# Each cell contains 2**4 by 2**4 cells of the next finer level.
LEVEL_STEP = 4
# A geometry is assigned to the finest level at which it is at most this many cells wide and high.
MAX_SPAN = 32
# Complex geometries are split into strips narrower than a cell, with about this many edges each.
EDGES_PER_STRIP = 24
_MAX_HALVINGS = 16


class Grid(NamedTuple):
    """A grid whose level 0 cells are ``2**exponent`` degrees wide. Powers of two keep cell boundaries exact.

    The default cell size, about 100 m, covers a few urban parcels.
    """

    exponent: int = -10

    @classmethod
    def of_size(cls, cell_size: float) -> Self:
        return cls(round(math.log2(cell_size)))

    def cell_size(self, level):
        return 2.0 ** (self.exponent + LEVEL_STEP * level)

    def level_for(self, extent: np.ndarray) -> np.ndarray:
        span_ratio = np.maximum(1, extent / (MAX_SPAN * self.cell_size(0)))
        return np.ceil(np.log2(span_ratio) / LEVEL_STEP).astype(np.int32)

    def strip_width(
        self, level: np.ndarray, n_edges: np.ndarray, total_x_extent: np.ndarray
    ) -> np.ndarray:
        """Return the cell size or, for a complex geometry, a small multiple of its edges' mean x extent.

        Strips narrower than the edges would only duplicate those edges.
        """
        cell_size = self.cell_size(level)
        adaptive_width = total_x_extent / np.maximum(n_edges, 1) * EDGES_PER_STRIP / 2
        target_width = np.where(n_edges > EDGES_PER_STRIP, adaptive_width, cell_size)
        return 2.0 ** np.ceil(
            np.log2(np.clip(target_width, cell_size / 2**_MAX_HALVINGS, cell_size))
        )
