"""Suffix array construction by Lyndon prefix grouping, and detection of repeated windows.

Uses the algorithm of Baier (2016), applied to *sampled* suffixes as in Kempa and Kociumaka (2019).
Positions are sampled based on the bytes that follow them, so identical strings are sampled consistently,
and the substring between consecutive samples is treated as one symbol. Results are byte-exact.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from parcelwatt.llm.arrays import run_start_mask, sliding_min
from parcelwatt.llm.hashing import hash_windows
from parcelwatt.llm.texts import Texts

_ROWS_AT_ONCE = 2048


def build_suffix_array(symbols: list) -> list[int]:
    """Return the start positions of all suffixes of a list of comparable symbols, in lexicographic suffix order."""
    group, previous_smaller = _group_by_lyndon_prefix(symbols)
    n = len(symbols)
    suffix_array = [n] * (n + 1)
    next_free = list(range(n + 1))
    is_placed = [False] * n + [True]
    # Within a group, suffixes are ordered by what follows their Lyndon prefixes. The prefixes that
    # end just before a suffix are found by following previous_smaller from the preceding position.
    for suffix in suffix_array:
        position = suffix - 1
        while not is_placed[position]:
            suffix_array[next_free[group[position]]] = position
            next_free[group[position]] += 1
            is_placed[position] = True
            position = previous_smaller[position]
    return suffix_array[1:]


def _group_by_lyndon_prefix(symbols: list) -> tuple[list[int], list[int]]:
    """Return each suffix's group id and the position of the nearest smaller suffix to its left.

    A group's id is its first slot in the suffix array. The empty suffix has slot 0. As the last
    entry of each list, it also serves as the sentinel for position -1.
    """
    n = len(symbols) + 1
    group = [0] * n
    previous_smaller = [-1] * n
    group_size = [1] * n
    previous_group = [0] * (n + 1)
    members = {}

    def create_group(slot: int, positions: list[int]) -> None:
        members[slot], group_size[slot], previous_group[slot + len(positions)] = (
            positions,
            len(positions),
            slot,
        )
        for position in positions:
            group[position] = slot

    positions_by_symbol, slot = {}, 1
    for position, symbol in enumerate(symbols):
        positions_by_symbol.setdefault(symbol, []).append(position)
    for symbol in sorted(positions_by_symbol):
        create_group(slot, positions_by_symbol[symbol])
        slot += group_size[slot]

    while slot := previous_group[slot]:
        n_children = {}
        for position in members.pop(slot):
            if group[position] == slot:
                parent = position - 1
                while group[parent] >= slot:
                    parent = previous_smaller[parent]
                previous_smaller[position] = parent
                if group_size[group[parent]] > 1:
                    n_children[parent] = n_children.get(parent, 0) + 1
        # A parent's prefix is extended by this group's prefix once per child, so the parent sorts after
        # the rest of its group. Parents with more children sort later.
        subgroups = {}
        for parent, count in n_children.items():
            subgroups.setdefault((count, group[parent]), []).append(parent)
        for (_, old_group), parents in sorted(subgroups.items(), reverse=True):
            if len(parents) < group_size[old_group]:
                group_size[old_group] -= len(parents)
                previous_group[old_group + group_size[old_group]] = old_group
                create_group(old_group + group_size[old_group], parents)
    return group, previous_smaller


def find_repeated_starts(
    texts: Texts, text_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the buffer positions that start a repeated window of ``length`` bytes.

    Windows never cross text boundaries, and text ``i`` counts as ``text_counts[i]`` occurrences. Each
    window is anchored at its first sampled position. Two windows are equal if their anchors have the
    same offset, their sampled suffixes match up to the window end, and the bytes before the anchors match.
    """
    step = max(1, length // 4)
    positions, text_idx, symbols = _sample_positions(
        texts, step, min(8, length - 2 * step + 1)
    )
    suffix_lengths = texts.ends[text_idx] - positions
    # Range of offsets that each sample can have within the windows it anchors.
    min_offset = np.maximum(length - suffix_lengths, 0)
    max_offset = positions - np.where(
        run_start_mask(text_idx), texts.offsets[text_idx], np.roll(positions, 1) + 1
    )

    order = np.array(build_suffix_array(symbols), np.int64)
    order = order[(min_offset <= max_offset)[order]]
    positions, suffix_lengths, min_offset, max_offset, weights = (
        v[order]
        for v in (
            positions,
            suffix_lengths,
            min_offset,
            max_offset,
            text_counts[text_idx],
        )
    )
    padded = np.frombuffer(bytes(step) + texts.raw + bytes(length), np.uint8)
    forward_lcp = _adjacent_lcp_lengths(
        sliding_window_view(padded[step:], length), positions
    )
    forward_lcp = np.minimum(
        forward_lcp, np.minimum(suffix_lengths, np.roll(suffix_lengths, 1))
    )
    left_contexts = np.ascontiguousarray(
        sliding_window_view(padded, step)[positions, ::-1]
    )
    backward_order = np.argsort(left_contexts.view(f"S{step}").ravel())
    backward_lcp = _adjacent_lcp_lengths(left_contexts, backward_order)
    backward_rank = np.argsort(backward_order)

    is_repeated = np.zeros(len(texts.raw), bool)
    for offset in range(step):
        anchor_idx = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        forward_group = np.cumsum(forward_lcp < length - offset)[anchor_idx]
        backward_group = np.cumsum(backward_lcp < offset)[backward_rank[anchor_idx]]
        window_ids = np.unique(
            forward_group * (len(positions) + 1) + backward_group, return_inverse=True
        )[1]
        is_repeated[positions[anchor_idx] - offset] = (
            np.bincount(window_ids, weights[anchor_idx])[window_ids] > 1
        )
    return is_repeated


def _sample_positions(
    texts: Texts, step: int, kgram_size: int
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return the sampled positions, their text indices, and the symbol starting at each.

    A position is sampled if the first or last of the ``step + 1`` k-grams starting there has the minimum
    hash. This holds for at least one of any ``step`` consecutive positions. Each symbol extends through the
    last byte that determines the next sample, so symbols sort in the same order as the byte suffixes.
    """
    hashes = (hash_windows(texts.raw, kgram_size) >> 32).astype(np.uint32)
    min_hashes = sliding_min(hashes, step + 1)
    positions = np.flatnonzero(
        (hashes[: len(min_hashes)] == min_hashes) | (hashes[step:] == min_hashes)
    )
    positions = positions[
        positions + step + kgram_size <= texts.ends[texts.owners(positions)]
    ]
    text_idx = texts.owners(positions)
    ends = np.where(
        np.roll(run_start_mask(text_idx), -1),
        texts.ends[text_idx],
        np.roll(positions, -1) + step + kgram_size,
    )
    return (
        positions,
        text_idx,
        [
            texts.raw[start:end]
            for start, end in zip(positions.tolist(), ends.tolist(), strict=True)
        ],
    )


def _adjacent_lcp_lengths(strings: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length between each row of ``strings[order]`` and the previous row."""
    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _ROWS_AT_ONCE):
        rows = strings[order[start - 1 : start + _ROWS_AT_ONCE]]
        mismatches = rows[1:] != rows[:-1]
        lcp[start : start + _ROWS_AT_ONCE] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]
        )
    return lcp
