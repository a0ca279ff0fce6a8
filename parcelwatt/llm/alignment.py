"""Longest common subsequence (LCS) of two integer lists in linear memory (Hirschberg, 1975)."""

import numpy as np


def lcs_positions(source: list[int], target: list[int]) -> list[int]:
    """Return the ascending positions in ``source`` of a longest common subsequence with ``target``."""
    return _align(list(enumerate(source)), target)


def _align(source: list[tuple[int, int]], target: list[int]) -> list[int]:
    common = {value for _, value in source}.intersection(target)
    source, target = [item for item in source if item[1] in common], [
        value for value in target if value in common
    ]
    positions = [position for position, _ in source]
    values = [value for _, value in source]
    if len(source) <= 1 or values == target:
        return positions
    prefix_len = _common_prefix_length(values, target)
    suffix_len = _common_prefix_length(
        values[prefix_len:][::-1], target[prefix_len:][::-1]
    )
    end, target = (
        len(source) - suffix_len,
        target[prefix_len : len(target) - suffix_len],
    )
    mid = (prefix_len + end) // 2
    forward = _lcs_lengths(values[prefix_len:mid], target)
    backward = _lcs_lengths(values[mid:end][::-1], target[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    inner_positions = _align(source[prefix_len:mid], target[:split]) + _align(
        source[mid:end], target[split:]
    )
    return positions[:prefix_len] + inner_positions + positions[end:]


def _common_prefix_length(a: list[int], b: list[int]) -> int:
    """Return the length of the common prefix."""
    return next(
        (n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y),
        min(len(a), len(b)),
    )


def _lcs_lengths(values: list[int], target: list[int]) -> np.ndarray:
    """Return the LCS length between ``values`` and each prefix of ``target``."""
    target_array = np.array(target, np.int64)
    lengths = np.zeros(len(target) + 1, np.int32)
    for value in values:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (target_array == value)),
            out=lengths[1:],
        )
    return lengths
