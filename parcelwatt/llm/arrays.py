"""NumPy and Arrow idioms for the ragged data that tasks work on."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def counts_to_offsets(counts) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of consecutive groups of these sizes: its group, and its place in the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element is the first of a run in which all ``keys`` stay the same."""
    heads = np.zeros(len(keys[0]), bool)
    heads[:1] = True
    for key in keys:
        heads[1:] |= key[1:] != key[:-1]
    return heads


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices, each of which weighs at most ``limit`` without its last element."""
    starts = np.flatnonzero(run_start_mask(counts_to_offsets(weights)[:-1] // limit))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    ]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered += shift
    return values


def merge_spans(
    owner: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the half-open spans of each owner that overlap or touch; the result is sorted."""
    order = np.lexsort((start, owner))
    owner = owner[order]
    start = start[order]
    end = end[order]
    base = owner.astype(np.int64) * (int(end.max(initial=0)) + 1)
    heads = np.ones(len(order), bool)
    heads[1:] = (base + start)[1:] > np.maximum.accumulate(base + end)[:-1]
    first = np.flatnonzero(heads)
    return owner[first], start[first], np.maximum.reduceat(end, first)


def group_spans_by_owner(
    owner: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """The owners that have spans, and the maximal spans of each as a ``SPANS`` value."""
    owner, start, end = merge_spans(owner, start, end)
    return group_into_lists(
        owner, pa.StructArray.from_arrays([start, end], ["start", "end"])
    )


def group_into_lists(keys: np.ndarray, *values) -> tuple:
    """The distinct sorted ``keys``, followed by each of ``values`` cut into one list per key."""
    first = np.flatnonzero(run_start_mask(keys))
    offsets = pa.array(np.append(first, len(keys)), pa.int32())
    return keys[first], *(
        pa.ListArray.from_arrays(offsets, column) for column in values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The lengths of non-null ``lists``, and all their elements in order."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.value_lengths().to_numpy(), lists.flatten()
