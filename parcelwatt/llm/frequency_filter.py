"""A log-frequency Bloom filter, which stores approximate counts without keys (Talbot and Osborne, 2007).

A count ``c`` is quantised to the *level* ``1 + floor(log2(c))``. The filter stores the events (key, 1)
through (key, level), and a lookup probes them in order until one is missing. A level is never
underestimated, and is overestimated by ``d`` with a probability of about ``0.01 ** d``.

All four bits of an event are in the same 64-bit cell, so each probe needs one memory access.
"""

import numpy as np

from parcelwatt.llm.arrays import expand_counts
from parcelwatt.llm.hashing import mix64, scale_to_range

BITS_PER_EVENT = 12

_LEVEL_SALTS = mix64(np.arange(63, dtype=np.uint64))
_ONE_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = (_ONE_BIT_MASKS[:, None] | _ONE_BIT_MASKS).ravel()
# The geometric mean of the minimum and maximum count of each level.
_DEQUANTISED_COUNTS = np.sqrt(2.0 ** np.arange(-1, 63) * (2.0 ** np.arange(64) - 1))


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Return the approximate count for each level."""
    return _DEQUANTISED_COUNTS[levels]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct key hashes and their counts, and return its cells."""
    key_idx, level = expand_counts(quantise(counts))
    event_hashes = mix64(keys[key_idx] + _LEVEL_SALTS[level])
    cells = np.zeros(len(event_hashes) * BITS_PER_EVENT // 64 + 1, np.uint64)
    np.bitwise_or.at(
        cells, scale_to_range(event_hashes, len(cells)), _bit_masks(event_hashes)
    )
    return cells


def probe_levels(
    cells: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Look up the level of each key in its corresponding filter, ``cells[start : start + size]``."""
    levels = np.zeros(len(keys), np.int8)
    active = np.arange(len(keys))
    for level, salt in enumerate(_LEVEL_SALTS, 1):
        event_hashes = mix64(keys[active] + salt)
        masks = _bit_masks(event_hashes)
        active = active[
            cells[starts[active] + scale_to_range(event_hashes, sizes[active])] & masks
            == masks
        ]
        if not len(active):
            break
        levels[active] = level
    return levels


def _bit_masks(event_hashes: np.ndarray) -> np.ndarray:
    signed = event_hashes.view(np.int64)
    return _TWO_BIT_MASKS[signed & 0xFFF] | _TWO_BIT_MASKS[signed >> 12 & 0xFFF]
