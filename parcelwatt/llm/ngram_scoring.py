"""Score texts with an n-gram language model backed by log-frequency Bloom filters.

Unigram probabilities use add-one smoothing. Each additional token of context ``h`` updates the
probability ``p`` of token ``w`` using two-stage smoothing (Zhai and Lafferty, 2002):

    (1 - BACKOFF_SHARE) * (count(h w) + PRIOR_COUNT * p) / (count(h) + PRIOR_COUNT) + BACKOFF_SHARE * p

All of these counts are estimated from the filters. Each n-gram's count is capped at the counts of the
lower-order n-grams it contains, which removes most false positives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col

from parcelwatt.llm.arrays import (
    flatten_lists,
    group_into_lists,
    counts_to_offsets,
    run_start_mask,
)
from parcelwatt.llm.frequency_filter import dequantise
from parcelwatt.llm.hashing import scale_to_range
from parcelwatt.llm.ngram_counts import LoadedShards, NgramCounts, Ngrams
from parcelwatt.llm.tables import arrow_schema, map_batches, store, text_bytes
from parcelwatt.llm.texts import iter_chunks
from parcelwatt.operators.joins import union_all

PRIOR_COUNT = 100
BACKOFF_SHARE = 0.5
# Each Python worker holds its own copy of the broadcast model.
MAX_MODEL_BROADCAST_BYTES = 256 << 20

_SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_QUESTIONS = "block bigint, first_row int, shard int, keys array<bigint>"
_ANSWERS = (
    "block bigint, first_row int, shard int, levels array<tinyint>, exact array<bigint>"
)
_CHUNK_BYTES = 1 << 20
_BLOCK_BYTES = 4 << 20

Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def score_texts(
    docs: DataFrame,
    counts: NgramCounts,
    max_broadcast_bytes: int = MAX_MODEL_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row, regardless of ID.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is the same under an
    add-one unigram model with exact counts. ``n_known`` counts the tokens seen in training. Null text
    is treated as empty. A model trained on an empty corpus returns 0 for both scores.

    Models of up to ``max_broadcast_bytes`` are broadcast to avoid a shuffle. For larger models, the
    lookup keys are shuffled to their shards instead. Both strategies produce the same result.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    model = _NgramModel(counts.order, counts.n_tokens + counts.n_distinct + 1)
    if counts.n_bytes > max_broadcast_bytes:
        return _score_by_shuffle(texts, counts, model)
    shard_rows = counts.shards.orderBy("shard").toLocalIterator()
    loaded = LoadedShards.of(shard_rows, range(counts.n_shards), counts.n_shards)
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(vars(loaded))
    return map_batches(texts, _score_by_broadcast, _SCORES, model, broadcast_shards)


@dataclass(frozen=True)
class _NgramModel:
    order: int
    add_one_total: int

    def score(self, texts: pa.RecordBatch | pa.Table, lookup_fn: Lookup) -> list:
        """Compute the ``_SCORES`` columns. ``lookup_fn`` receives the distinct n-gram keys in ascending order."""
        ngrams = Ngrams.of(texts["text"], self.order)
        keys, inverse = np.unique(ngrams.keys, return_inverse=True)
        levels, exact_counts = lookup_fn(keys)
        exact_counts = exact_counts[inverse[0]]
        counts = dequantise(levels[inverse[0]])
        probability = np.minimum((counts + 1) / self.add_one_total, 1)
        for n_context in range(1, self.order):
            context_counts = np.roll(counts, 1)
            counts = np.minimum(
                dequantise(levels[inverse[n_context]]),
                np.minimum(counts, context_counts),
            )
            smoothed = (counts + PRIOR_COUNT * probability) / (
                context_counts + PRIOR_COUNT
            )
            probability += (
                ngrams.has_context(n_context)
                * (1 - BACKOFF_SHARE)
                * (smoothed - probability)
            )
        per_token = (
            np.sign(exact_counts),
            np.log10((exact_counts + 1) / self.add_one_total),
            np.log10(probability),
        )
        sums = (np.add.reduceat(values, ngrams.offsets[:-1]) for values in per_token)
        return [texts["doc_id"], np.diff(ngrams.offsets), *sums]


def _score_by_broadcast(
    batches: Iterator[pa.RecordBatch], model: _NgramModel, shared: Broadcast
) -> Iterator[list]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        yield model.score(chunk, LoadedShards(**shared.value).look_up)


def _score_by_shuffle(
    texts: DataFrame, counts: NgramCounts, model: _NgramModel
) -> DataFrame:
    """Shuffle each text block's distinct keys to their shards, then score the block from the lookup responses."""
    blocks = store(
        map_batches(
            texts,
            _assign_block_ids,
            "doc_id bigint, text binary, block bigint, row int",
        )
    )
    n_shards = counts.n_shards
    schema = arrow_schema(_SCORES)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(cols, schema=schema)
            for cols in _score_from_responses(block, responses, model)
        )

    shards_and_requests = union_all(
        [
            counts.shards,
            map_batches(
                blocks, _build_lookup_requests, _QUESTIONS, model.order, n_shards
            ),
        ]
    )
    partitioned = shards_and_requests.repartition("shard").sortWithinPartitions(
        "shard", asc_nulls_first("block")
    )
    responses = map_batches(partitioned, _serve_lookup_requests, _ANSWERS, n_shards)
    return (
        blocks.groupBy("block")
        .cogroup(store(responses).groupBy("block"))
        .applyInArrow(score_block, _SCORES)
    )


def _assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for block_id, chunk in enumerate(
        iter_chunks(batches, _BLOCK_BYTES), TaskContext.get().partitionId() << 32
    ):
        yield *chunk.columns, np.full(chunk.num_rows, block_id), np.arange(
            chunk.num_rows
        )


def _split_by_key(rows: pa.RecordBatch | pa.Table, key: str) -> Iterator:
    starts = np.flatnonzero(run_start_mask(rows[key].to_numpy()))
    return (rows[start:end] for start, end in pairwise([*starts, rows.num_rows]))


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[tuple]:
    """Yield per-shard requests. A scan may split a block, so each part's requests carry its first row number."""
    for batch in batches:
        for part in _split_by_key(batch, "block"):
            keys = np.sort(Ngrams.of(part["text"], order).keys, axis=None)
            keys = keys[run_start_mask(keys)]
            shards, key_lists = group_into_lists(
                scale_to_range(keys, n_shards), keys.view(np.int64)
            )
            yield pa.repeat(part["block"][0], len(shards)), pa.repeat(
                part["row"][0], len(shards)
            ), shards, key_lists


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[tuple]:
    """Stream lookup responses one shard at a time. Each shard's stored row must directly precede its requests."""
    loaded = None
    for batch in batches:
        for rows in _split_by_key(batch, "shard"):
            shard = rows["shard"][0].as_py()
            n_shard_rows = rows["block"].null_count
            if loaded is None or loaded.first != shard:
                shard_rows = (
                    rows[:n_shard_rows]
                    .select(["shard", "cells", "tokens", "counts"])
                    .to_pylist()
                )
                loaded = LoadedShards.of(
                    (row.values() for row in shard_rows),
                    range(shard, shard + 1),
                    n_shards,
                )
            rows = rows[n_shard_rows:]
            sizes, keys = flatten_lists(rows["keys"])
            results = loaded.look_up(keys.to_numpy().view(np.uint64))
            result_lists = (
                pa.ListArray.from_arrays(counts_to_offsets(sizes), values)
                for values in results
            )
            yield rows["block"], rows["first_row"], rows["shard"], *result_lists


def _score_from_responses(
    block: pa.Table, responses: pa.Table, model: _NgramModel
) -> Iterator[list]:
    block = block.sort_by("row")
    parts = list(_split_by_key(responses.sort_by("first_row"), "first_row"))
    starts = [part["first_row"][0].as_py() for part in parts]
    for part, (start, end) in zip(
        parts, pairwise([*starts, block.num_rows]), strict=True
    ):
        results = tuple(
            flatten_lists(part.sort_by("shard")[name])[1].to_numpy()
            for name in ("levels", "exact")
        )
        yield model.score(block[start:end], lambda keys, results=results: results)
