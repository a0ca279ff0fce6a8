"""Word n-gram sets, MinHash LSH banding, and vectorized exact set intersection sizes."""

import math
from dataclasses import dataclass

import numpy as np

from parcelwatt.llm.arrays import expand_counts, counts_to_offsets, run_start_mask
from parcelwatt.llm.hashing import hash_ngrams, mix64
from parcelwatt.llm.texts import Texts

_COLUMNS_PER_BATCH = 1024


def ngram_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Return the sorted, distinct word n-gram hashes of each text after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than ``n`` words produces a single n-gram
    containing all of them, and a text with no words produces none.
    """
    words = Texts.of(texts).lower().words()
    # Pad each text with zeros so that n-grams do not cross text boundaries.
    ngrams = hash_ngrams(
        np.insert(words.hashes(), np.repeat(words.offsets[1:], n - 1), 0), n
    )
    starts = words.offsets[:-1] + np.arange(len(texts)) * (n - 1)
    ends = starts + np.where(words.counts > 0, np.maximum(words.counts - n + 1, 1), 0)
    sorted_hashes = (
        np.sort(ngrams[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets are candidates if all ``n_rows`` MinHash values match in any of ``n_bands`` bands."""

    n_bands: int
    n_rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the banding with the most rows per band (to minimize false positives) that still reaches
        ``recall`` for pairs with similarity ``threshold``. Recall is higher for more similar pairs.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for n_rows in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // n_rows + 1):
                if cls(n_bands, n_rows).recall(threshold) >= recall:
                    return cls(n_bands, n_rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.n_rows, self.n_bands)

    def band_hashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of ``n_bands`` hashes per non-empty set. Per-band seeds avoid collisions across bands."""
        values = np.concatenate(sets).astype(np.uint32)
        starts = counts_to_offsets(list(map(len, sets)))[:-1]
        # Multiplying by an odd number permutes 32-bit values, which suffices as they are already hashed.
        multipliers = (
            mix64(np.arange(self.n_bands * self.n_rows, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        signatures = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        hashes = mix64(np.arange(self.n_bands, dtype=np.uint64))
        for row in np.hsplit(signatures, self.n_rows):
            hashes = mix64(hashes + row)
        return hashes.view(np.int64)


def overlaps(sets: list[np.ndarray], n_left: int | None = None) -> np.ndarray:
    """Return the pairwise intersection sizes between the first ``n_left`` sets and the remaining sets.

    If ``n_left`` is omitted, all pairs are compared and the diagonal is set to 0. The result is computed
    as a product of incidence matrices, excluding elements that no compared pair shares.
    """
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = expand_counts(list(map(len, sets)))[0][order]
    element_ids = np.cumsum(run_start_mask(values[order])) - 1
    set_counts = np.bincount(element_ids)
    if n_left is None:
        is_shared = set_counts > 1
    else:
        left_set_counts = np.bincount(element_ids, set_ids < n_left)
        is_shared = (left_set_counts > 0) & (left_set_counts < set_counts)
    set_ids = set_ids[is_shared[element_ids]]
    columns = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]

    n_columns = np.count_nonzero(is_shared)
    intersection_sizes = np.zeros((len(sets[:n_left]), len(sets[n_left:])), np.int32)
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH])
        )
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_BATCH, n_columns - start)), np.float32
        )
        incidence[set_ids[batch_slice], columns[batch_slice] - start] = 1
        intersection_sizes += (incidence[:n_left] @ incidence[n_left:].T).astype(
            np.int32
        )
    if n_left is None:
        np.fill_diagonal(intersection_sizes, 0)
    return intersection_sizes
