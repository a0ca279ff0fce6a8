"""Exact substring deduplication: remove every occurrence of long substrings that repeat in a corpus.

A corpus-wide suffix array does not fit on one machine, so the corpus is partitioned to co-locate
identical windows. A window's *bucket* is the minimum hash of its k-grams (its minimizer), and
consecutive windows in the same bucket form a *segment*. Buckets that occur once cannot contain a
duplicate and are pruned by hash alone. Each remaining distinct segment is added to a suffix array
once, weighted by its occurrence count. Oversized buckets are split recursively using longer k-grams.

Texts are processed as UTF-8 bytes, with null treated as empty. Matches never cross document
boundaries, but may overlap or occur within one document. Ids are ignored when matching, so a
duplicate row counts as another occurrence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from parcelwatt.llm.arrays import (
    SPANS_TYPE,
    expand_counts,
    flatten_lists,
    run_start_mask,
    sliding_min,
    group_spans_by_owner,
)
from parcelwatt.llm.hashing import hash_windows
from parcelwatt.llm.suffix_array import find_repeated_starts
from parcelwatt.llm.tables import (
    arrow_schema,
    join_on_doc_key,
    keyed_texts,
    map_batches,
    store,
    materialize_with_metrics,
    text_bytes,
)
from parcelwatt.llm.texts import Texts, as_bytes, iter_chunks
from parcelwatt.operators.joins import broadcast_if_small, join_lookup, filter_by_keys

MIN_BYTES = 400
# Maximum text size per bucket, and target text size per suffix array.
SUFFIX_ARRAY_BYTES = 1 << 20

_MATCHES_SCHEMA = f"owner binary, spans {SPANS_TYPE}"
_WINDOWS_PER_BATCH = 1 << 17
_CHUNK_BYTES = 1 << 15
# Periodic text is split after this many periods, which produces identical segments.
_PERIODS_PER_SEGMENT = 64


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    suffix_array_bytes: int = SUFFIX_ARRAY_BYTES,
) -> DataFrame:
    """Return ``doc`` and ``spans``: the sorted, maximal half-open byte ranges covered by repeated
    substrings of at least ``min_bytes``. Documents with no such spans are omitted."""
    if min_bytes < 2:
        raise ValueError("Repeated strings must have at least two bytes")
    texts = keyed_texts(docs).selectExpr("doc AS owner", "1L AS copies", "text")
    return store(
        _covered(
            texts, min_bytes, min_bytes * 3 // 4, suffix_array_bytes
        ).withColumnRenamed("owner", "doc")
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct with its ``spans`` and the remaining bytes in ``kept``.

    A span may end inside a multibyte character; use ``make_valid_utf8`` to convert ``kept`` back to text.
    """
    remaining_bytes = arrow_udf(_remove_span_bytes, "binary")(
        text_bytes("row.text"), "spans"
    )
    # Spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    joined_df = join_on_doc_key(docs, spans.hint("shuffle_hash"))
    return joined_df.select(
        "row", coalesce("spans", array()).alias("spans"), remaining_bytes.alias("kept")
    )


def _covered(
    texts: DataFrame, length: int, reach: int, suffix_array_bytes: int
) -> DataFrame:
    """Find the repeated ``spans`` per ``owner`` in texts weighted by ``copies``, with ``reach`` k-grams per window."""
    owner_ddl = f"owner {texts.schema['owner'].dataType.simpleString()}"
    schema = f"{owner_ddl}, copies bigint, start int, size int, bucket bigint, n_periods int, content binary"
    segments = store(map_batches(texts, _segment_batches, schema, length, reach))
    bucket_counts = segments.groupBy("bucket").agg(expr("sum(copies * n_periods) AS n"))
    candidates = store(
        filter_by_keys(segments, bucket_counts.filter("n > 1").select("bucket"))
    )

    distinct_segments, metrics = materialize_with_metrics(
        candidates.groupBy("content", "bucket", "size").agg(
            F.sum("copies").alias("copies"),
            F.min(struct("owner", "start")).alias("source"),
        ),
        n_bytes=F.sum("size"),
    )
    segment_texts = _with_segment_text(distinct_segments, texts)
    n_arrays = metrics["n_bytes"] // suffix_array_bytes + 1
    bucket_sizes = distinct_segments.groupBy("bucket").agg(F.sum("size").alias("size"))
    oversized_buckets, metrics = materialize_with_metrics(
        bucket_sizes.filter(col("size") > suffix_array_bytes).select("bucket"),
        n=count("*"),
    )
    # With one k-gram per window, a bucket only holds duplicates of a single window, so its size is bounded.
    if metrics["n"] and reach > 1:
        segment_texts = store(segment_texts)
        oversized_buckets = broadcast_if_small(oversized_buckets, metrics["n"])
        oversized_matches = _covered(
            segment_texts.join(oversized_buckets, "bucket", "left_semi"),
            length,
            max(reach // 8, 1),
            suffix_array_bytes,
        )
        matches = _search_segments(
            segment_texts.join(oversized_buckets, "bucket", "left_anti"),
            length,
            n_arrays,
        ).unionByName(store(oversized_matches))
    else:
        matches = _search_segments(segment_texts, length, n_arrays)

    matched_segments = join_lookup(
        candidates, matches.withColumnRenamed("owner", "content"), "content", "inner"
    )
    shifted_span_expr = "explode(transform(spans, s -> named_struct('start', start + s.start, 'end', start + s.end)))"
    spans = matched_segments.selectExpr("owner", f"{shifted_span_expr} AS span")
    spans_by_owner = spans.groupBy("owner").agg(collect_set("span").alias("spans"))
    return map_batches(
        spans_by_owner, _merge_span_batches, f"{owner_ddl}, spans {SPANS_TYPE}"
    )


def _with_segment_text(distinct_segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text row per distinct segment, extracted from one of its occurrences."""
    segment = struct("source.start", "size", "content", "copies", "bucket")
    segments_by_owner = distinct_segments.groupBy("source.owner").agg(
        collect_list(segment).alias("segments")
    )
    source_df = (
        texts.select("owner", "text")
        .dropDuplicates(["owner"])
        .join(segments_by_owner, "owner")
    )
    return map_batches(
        source_df,
        _extract_segment_text,
        "owner binary, copies bigint, bucket bigint, text binary",
    )


def _search_segments(segments: DataFrame, length: int, n_arrays: int) -> DataFrame:
    """Hash-partition segments by bucket into ``n_arrays`` suffix arrays and find each segment's repeated spans."""
    output_schema = arrow_schema(_MATCHES_SCHEMA)

    def find_matches(group: pa.Table) -> pa.Table:
        texts = Texts.of(as_bytes(group["text"]))
        boundaries = np.flatnonzero(
            np.diff(
                find_repeated_starts(texts, group["copies"].to_numpy(), length),
                prepend=False,
            )
        )
        row_idx = texts.owners(boundaries[::2])
        row_idx, spans = group_spans_by_owner(
            row_idx,
            boundaries[::2] - texts.offsets[row_idx],
            boundaries[1::2] - 1 + length - texts.offsets[row_idx],
        )
        return pa.table([group["owner"].take(row_idx), spans], schema=output_schema)

    partitioned_df = segments.withColumn(
        "array", pmod(xxhash64("bucket"), lit(n_arrays))
    ).drop("bucket")
    return partitioned_df.groupBy("array").applyInArrow(find_matches, _MATCHES_SCHEMA)


def _segment_batches(
    batches: Iterator[pa.RecordBatch], length: int, reach: int
) -> Iterator[list]:
    for input_batch in iter_chunks(batches):
        output_batches = [
            batch
            for chunk in iter_chunks([input_batch], _CHUNK_BYTES)
            for batch in _segment_chunk(chunk, length, reach)
        ]
        if output_batches:
            yield pa.concat_batches(output_batches).columns


def _segment_chunk(
    chunk: pa.RecordBatch, length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    texts = Texts.of(as_bytes(chunk["text"]))
    boundaries = np.concatenate([texts.offsets, texts.ends - length + 1])
    for base in range(0, len(texts.raw) - length, _WINDOWS_PER_BATCH):
        raw = texts.raw[base : base + _WINDOWS_PER_BATCH + length - 1]
        hashes = hash_windows(raw, length - reach + 1)
        # Pack each k-gram's position into the low 32 bits of its hash so ties resolve to the leftmost.
        minimizers = sliding_min(
            hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64), reach
        )
        is_start = run_start_mask(minimizers)
        is_start[
            boundaries[(boundaries >= base) & (boundaries < base + len(is_start))]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        ends, row_idx = np.append(starts[1:], len(is_start)) - 1 + length, texts.owners(
            base + starts
        )
        in_bounds = base + ends <= texts.ends[row_idx]
        starts, ends, row_idx = starts[in_bounds], ends[in_bounds], row_idx[in_bounds]
        buckets = hashes[minimizers[starts] & 0xFFFFFFFF].view(np.int64)

        period_idx = expand_counts(
            np.diff(
                np.flatnonzero(run_start_mask(row_idx, buckets)), append=len(row_idx)
            )
        )[1]
        split_idx = np.flatnonzero(period_idx % _PERIODS_PER_SEGMENT == 0)
        n_periods = np.diff(split_idx, append=len(row_idx))
        starts, ends, row_idx = (
            starts[split_idx],
            ends[split_idx + n_periods - 1],
            row_idx[split_idx],
        )
        content_hashes = [
            xxh3_128_digest(raw[start:end])
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        yield pa.record_batch(
            {
                "owner": chunk["owner"].take(row_idx),
                "copies": chunk["copies"].take(row_idx),
                "start": base + starts - texts.offsets[row_idx],
                "size": ends - starts,
                "bucket": buckets[split_idx],
                "n_periods": n_periods,
                "content": pa.array(content_hashes, pa.binary()),
            }
        )


def _extract_segment_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for chunk in iter_chunks(batches):
        texts = as_bytes(chunk["text"])
        counts, segments = flatten_lists(chunk["segments"])
        starts, sizes, *metadata_columns = segments.flatten()
        locations = zip(
            expand_counts(counts)[0].tolist(),
            starts.to_numpy().tolist(),
            sizes.to_numpy().tolist(),
            strict=True,
        )
        yield *metadata_columns, [
            texts[row_idx][start : start + size] for row_idx, start, size in locations
        ]


def _merge_span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        counts, spans = flatten_lists(batch["spans"])
        row_idx, merged_spans = group_spans_by_owner(
            expand_counts(counts)[0], *(field.to_numpy() for field in spans.flatten())
        )
        yield batch["owner"].take(row_idx), merged_spans


def _remove_span_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = as_bytes(texts)
    for row_idx, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            starts, ends = [0, *(span["end"] for span in row_spans)], [
                *(span["start"] for span in row_spans),
                None,
            ]
            cleaned_texts[row_idx] = b"".join(
                cleaned_texts[row_idx][start:end]
                for start, end in zip(starts, ends, strict=True)
            )
    return pa.array(cleaned_texts, pa.binary())
