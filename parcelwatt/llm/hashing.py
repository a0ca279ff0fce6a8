"""Vectorized 64-bit hashing of byte strings. Hashes are deterministic across machines but not cryptographic."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values, so every output bit depends on every input bit."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def scale_to_range(hashes: np.ndarray, sizes) -> np.ndarray:
    """Map hashes uniformly to ``range(size)``, preserving order. Each size must be less than 2**32."""
    return (((hashes >> 32) * np.asarray(sizes, np.uint64)) >> 32).view(np.int64)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span."""
    blocks = _sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_idx] - 1) // 8
    tail_starts = np.cumsum(n_tail_blocks) - n_tail_blocks
    span_idx = np.repeat(long_idx, n_tail_blocks)
    offsets = 8 * (
        np.arange(1, len(span_idx) + 1) - np.repeat(tail_starts, n_tail_blocks)
    )
    tail_blocks = (
        blocks[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(tail_blocks + offsets.view(np.uint64) * GOLDEN_GAMMA), tail_starts
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


def hash_windows(data: bytes, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` bytes by repeatedly doubling the window size."""
    current_width = min(width, 8)
    hashes = mix64(
        _sliding_uint64(data)[: max(len(data) - current_width + 1, 0)]
        & _LOW_BYTE_MASKS[current_width]
    )
    while current_width < width:
        shift = min(current_width, width - current_width)
        combined = hashes[:-shift] * (GOLDEN_GAMMA + np.uint64(2 * current_width))
        combined += hashes[shift:]
        hashes = combined
        current_width = current_width + shift
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine item hashes into one hash per n-gram."""
    n_ngrams = max(len(hashes) - n + 1, 0)
    combined = hashes[:n_ngrams].copy()
    for shift in range(1, n):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + n_ngrams]
    return mix64(combined)


def _sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
