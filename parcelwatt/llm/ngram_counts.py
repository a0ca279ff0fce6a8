"""Count all n-grams in a corpus and store the counts in log-frequency Bloom filters.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token; a null text
contains only the end token. The end token also serves as the context of a text's first word.

Each n-gram is keyed by a 63-bit hash. The hash space is range-partitioned into *shards*, each with its
own filter, and the shard count scales with the corpus. Tasks pre-aggregate counts before the shuffle, so
frequent n-grams do not cause skew. No n-grams are pruned. Exact counts are also stored for unigrams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from parcelwatt.llm.arrays import (
    expand_counts,
    flatten_lists,
    group_into_lists,
    counts_to_offsets,
    run_start_mask,
)
from parcelwatt.llm.frequency_filter import build_filter, probe_levels
from parcelwatt.llm.hashing import GOLDEN_GAMMA, mix64, scale_to_range
from parcelwatt.llm.tables import (
    arrow_schema,
    map_batches,
    materialize_with_metrics,
    text_bytes,
)
from parcelwatt.llm.texts import Texts, as_bytes, iter_chunks

ORDER = 2
# Approximate amount of input text per shard.
SHARD_TEXT_BYTES = 8 << 20

_COUNT_BATCH_BYTES = 8 << 20
_SHARDS_SCHEMA = (
    "shard int, cells binary, tokens binary, counts binary, n_tokens bigint"
)
# The lowest bit of a key is set only for unigrams.
_UNIGRAM_FLAG = np.uint64(1)
_END_TOKEN_HASH = GOLDEN_GAMMA | _UNIGRAM_FLAG


@dataclass(frozen=True)
class Ngrams:
    """The n-grams ending at each token in a batch of texts.

    ``keys[k]`` holds the n-gram keys with ``k`` context tokens. They are valid only where ``has_context(k)`` is true.
    """

    keys: np.ndarray
    place: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Ngrams":
        words = Texts.of(as_bytes(texts)).lower().words()
        keys = [
            np.insert(
                words.hashes() | _UNIGRAM_FLAG, words.offsets[1:], _END_TOKEN_HASH
            )
        ]
        for _ in range(1, order):
            keys.append(
                mix64(np.roll(keys[-1], 1) * GOLDEN_GAMMA + keys[0]) & ~_UNIGRAM_FLAG
            )
        return cls(
            np.stack(keys),
            expand_counts(words.counts + 1)[1],
            counts_to_offsets(words.counts + 1),
        )

    def has_context(self, n_tokens: int) -> np.ndarray:
        return self.place >= n_tokens - 1

    def existing(self) -> np.ndarray:
        return np.concatenate(
            [keys[self.has_context(k)] for k, keys in enumerate(self.keys)]
        )


@dataclass(frozen=True)
class NgramCounts:
    """A materialized table with one row per non-empty shard, plus totals for the training corpus."""

    shards: DataFrame
    n_shards: int
    order: int
    n_tokens: int
    n_distinct: int
    n_bytes: int

    @classmethod
    def gather(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> "NgramCounts":
        """Count n-grams of up to ``order`` tokens in the ``text`` column, including duplicate rows."""
        if order < 1:
            raise ValueError("The order of a model is at least 1")
        texts = docs.select(text_bytes().alias("text"))
        n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
        n_shards = n_bytes * max(order - 1, 1) // shard_text_bytes + 1
        partials = map_batches(
            texts,
            _count_ngrams,
            "shard int, keys array<bigint>, counts array<int>",
            order,
            n_shards,
        )
        schema = arrow_schema(_SHARDS_SCHEMA)
        shards, metrics = materialize_with_metrics(
            partials.groupBy("shard").applyInArrow(
                lambda group: pa.table(_build_shard(group), schema), _SHARDS_SCHEMA
            ),
            n_tokens=F.sum("n_tokens"),
            n_distinct=expr("sum(length(tokens) DIV 8)"),
            n_bytes=expr("sum(length(cells) + length(tokens) + length(counts))"),
        )
        return cls(shards.drop("n_tokens"), n_shards, order, **metrics)


@dataclass(frozen=True)
class LoadedShards:
    """Consecutive shards in memory. Shard ``first + i`` has ``sizes[i]`` filter cells at offset ``starts[i]``."""

    n_shards: int
    first: int
    starts: np.ndarray
    sizes: np.ndarray
    cells: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        rows: Iterator[tuple[int, bytes, bytes, bytes]],
        shards: range,
        n_shards: int,
    ) -> "LoadedShards":
        """Load rows, which must be in ascending shard order. A shard with no row gets an empty filter."""
        starts = np.zeros(len(shards), np.int64)
        sizes = np.ones(len(shards), np.uint64)
        cells = bytearray(8)
        tokens = bytearray(8)
        counts = bytearray(8)
        for shard, shard_cells, shard_tokens, shard_counts in rows:
            starts[shard - shards.start], sizes[shard - shards.start] = (
                len(cells) // 8,
                len(shard_cells) // 8,
            )
            cells += shard_cells
            tokens += shard_tokens
            counts += shard_counts
        arrays = (
            np.frombuffer(cells, "<u8"),
            np.frombuffer(tokens, "<u8"),
            np.frombuffer(counts, "<i8"),
        )
        return cls(n_shards, shards.start, starts, sizes, *arrays)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's quantized frequency level and its exact count (unigrams only, otherwise 0)."""
        shard_idx = scale_to_range(keys, self.n_shards) - self.first
        unigram_idx = np.flatnonzero(keys & _UNIGRAM_FLAG)
        token_idx = np.searchsorted(self.tokens, keys[unigram_idx], "right") - 1
        exact_counts = np.zeros(len(keys), np.int64)
        exact_counts[unigram_idx] = self.counts[token_idx] * (
            self.tokens[token_idx] == keys[unigram_idx]
        )
        return (
            probe_levels(
                self.cells, keys, self.starts[shard_idx], self.sizes[shard_idx]
            ),
            exact_counts,
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[tuple]:
    for batch in iter_chunks(batches, _COUNT_BATCH_BYTES):
        all_keys = np.concatenate(
            [
                Ngrams.of(chunk["text"], order).existing()
                for chunk in iter_chunks([batch])
            ]
        )
        keys, counts = np.unique(all_keys, return_counts=True)
        yield group_into_lists(
            scale_to_range(keys, n_shards), keys.view(np.int64), counts.astype(np.int32)
        )


def _build_shard(partials: pa.Table) -> dict[str, list]:
    keys, counts = (
        flatten_lists(partials[name])[1].to_numpy() for name in ("keys", "counts")
    )
    order = np.argsort(keys.view(np.uint64))
    keys = keys.view(np.uint64)[order]
    run_starts = np.flatnonzero(run_start_mask(keys))
    keys = keys[run_starts]
    counts = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
    unigram_idx = np.flatnonzero(keys & _UNIGRAM_FLAG)
    return {
        "shard": [partials["shard"][0].as_py()],
        "cells": [build_filter(keys, counts).tobytes()],
        "tokens": [keys[unigram_idx].tobytes()],
        "counts": [counts[unigram_idx].tobytes()],
        "n_tokens": [counts[unigram_idx].sum()],
    }
