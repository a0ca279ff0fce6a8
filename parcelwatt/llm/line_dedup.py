"""Deduplicate lines shared by many documents, such as notices and signatures, keeping each in one document.

Lines are compared only by their 128-bit hashes. Rows are range-partitioned and sorted by hash, descending
``doc_id`` and position, so a skewed key (e.g. a line in a third of all documents) is spread across many
tasks, and the first document in sort order keeps the line. The result is one bitmap per document;
texts are shuffled only to apply it.

Texts are split on line feeds; a null or empty text is one empty line. A line's dedup key is the line
trimmed of ASCII whitespace, with ASCII letters lowercased. Rows that share a ``doc_id`` count as one
document. So do all rows with a null ``doc_id``, which ranks below every other id.
"""

import zlib
from collections.abc import Iterator
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    desc_nulls_last,
    inline,
    length,
    lit,
    spark_partition_id,
    when,
)
from xxhash import xxh3_128_digest

from parcelwatt.llm.arrays import flatten_lists, counts_to_offsets, run_start_mask
from parcelwatt.llm.tables import (
    DOC_KEY_TYPE,
    join_on_doc_key,
    keyed_texts,
    map_batches,
    store,
    text_bytes,
)
from parcelwatt.llm.texts import as_bytes, iter_chunks
from parcelwatt.operators.joins import join_lookup

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_HASH_COLUMNS = ["hash_high", "hash_low"]
_LINES_SCHEMA = f"hash_high bigint, hash_low bigint, doc {DOC_KEY_TYPE}, position int"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc``, ``n_dropped`` and a ``keep`` bitmap for each document with lines to drop.

    Keys of at least ``min_chars`` code points that occur in at least ``min_documents`` documents
    are kept only in the document with the largest id. ``keep`` is zlib-compressed with one bit per
    line, most significant bit first. Lines past the end of the bitmap are kept.
    """
    line_hashes = map_batches(keyed_texts(docs), _hash_lines, _LINES_SCHEMA, min_chars)
    # Salt with the source partition id so that even identical rows can be split across range partitions.
    salted_lines = store(line_hashes.withColumn("origin", spark_partition_id()))
    sort_keys = [*_HASH_COLUMNS, desc_nulls_last("doc.doc_id"), "position"]
    sorted_lines = (
        salted_lines.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    flagged = store(
        map_batches(
            sorted_lines,
            _scan_sorted_lines,
            f"{_LINES_SCHEMA}, decided boolean",
            min_documents,
        )
    )
    dropped = flagged.filter("decided").unionByName(
        _resolve_boundary_hashes(flagged.filter("NOT decided"), min_documents)
    )
    dropped_positions = dropped.groupBy("doc").agg(
        collect_set("position").alias("positions")
    )
    return store(
        map_batches(
            dropped_positions,
            _encode_bitmaps,
            f"doc {DOC_KEY_TYPE}, n_dropped bigint, keep binary",
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply ``bitmaps``, returning the ``row`` struct, ``n_lines``, ``n_dropped`` and ``kept_text`` per input row."""
    filtered = arrow_udf(_filter_lines, "n_lines bigint, text binary")(
        text_bytes("row.text"), "keep"
    )
    # Compression makes the bitmaps look far smaller than they are, so Spark must not auto-broadcast them.
    # A shuffle hash join built on the bitmaps also avoids sorting the texts.
    return join_on_doc_key(docs, bitmaps.hint("shuffle_hash")).select(
        "row",
        filtered["n_lines"].alias("n_lines"),
        coalesce("n_dropped", lit(0)).alias("n_dropped"),
        filtered["text"].cast("string").alias("kept_text"),
    )


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    length_column: str | None = None,
) -> DataFrame:
    """Remove common lines from ``text``. Rows with nothing to remove, including null texts, are unchanged.

    If ``docs`` has an integer ``length_column``, it is updated to each modified text's length in code points.
    """
    updated_row = col("row").withField("text", col("kept_text"))
    if (length_type := dict(docs.dtypes).get(length_column)) in ("int", "bigint"):
        updated_row = updated_row.withField(
            length_column, length("kept_text").cast(length_type)
        )
    deduplicated = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars, min_documents)
    )
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    return deduplicated.select(inline(array(row)))


def _hash_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[tuple]:
    for chunk in iter_chunks(batches):
        hashed_lines = [
            (xxh3_128_digest(key), row, position)
            for row, text in enumerate(as_bytes(chunk["text"]))
            for position, key in enumerate(map(bytes.strip, text.lower().split(b"\n")))
            if len(key) >= 4 * min_chars
            or len(key.translate(None, _CONTINUATION_BYTES)) >= min_chars
        ]
        if hashed_lines:
            digests, rows, positions = zip(*hashed_lines, strict=True)
            hash_high, hash_low = (
                np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
            )
            yield hash_high, hash_low, chunk["doc"].take(np.array(rows)), np.array(
                positions, np.int32
            )


def _scan_sorted_lines(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[tuple]:
    """Scan sorted lines, yielding those to drop and those that cannot be resolved within a single batch.

    Only a batch's first and last hashes can span batch boundaries. Even for those hashes, the line
    is always dropped from every document after the first ``min_documents``.
    """
    for batch in batches:
        doc_ids = batch["doc"].field("doc_id")
        is_new_key = run_start_mask(*(batch[name].to_numpy() for name in _HASH_COLUMNS))
        is_new_doc = is_new_key | run_start_mask(
            doc_ids.fill_null(0).to_numpy(), np.asarray(doc_ids.is_null())
        )
        key_indices = np.cumsum(is_new_key) - 1
        doc_indices = np.cumsum(is_new_doc)
        doc_rank = doc_indices - doc_indices[is_new_key][key_indices]
        is_common = np.bincount(key_indices[is_new_doc])[key_indices] >= min_documents
        is_unresolved = ((key_indices == 0) | (key_indices == key_indices[-1])) & (
            doc_rank < min_documents
        )
        output_mask = is_unresolved | (is_common & (doc_rank > 0))
        yield *batch.filter(output_mask).columns, ~is_unresolved[output_mask]


def _resolve_boundary_hashes(unresolved: DataFrame, min_documents: int) -> DataFrame:
    """Aggregate unresolved batch-boundary hashes across batches and return the lines to drop."""
    hash_docs = unresolved.select(*_HASH_COLUMNS, "doc.doc_id").distinct()
    hash_stats = hash_docs.groupBy(_HASH_COLUMNS).agg(
        count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )
    common_lines = join_lookup(
        unresolved,
        hash_stats.filter(col("n_docs") >= min_documents),
        _HASH_COLUMNS,
        "inner",
    )
    return common_lines.filter("NOT doc.doc_id <=> keeper").select(unresolved.columns)


def _encode_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        counts, positions = flatten_lists(batch["positions"])
        dropped_by_doc = np.split(positions.to_numpy(), counts_to_offsets(counts)[1:-1])
        yield batch["doc"], counts, [
            zlib.compress(~np.packbits(np.bincount(dropped) > 0))
            for dropped in dropped_by_doc
        ]


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    output_texts = as_bytes(texts)
    n_lines = pa.array([text.count(b"\n") + 1 for text in output_texts], pa.int64())
    for row, bitmap in enumerate(bitmaps.to_pylist()):
        if bitmap is not None:
            keep_mask = np.unpackbits(
                np.frombuffer(zlib.decompress(bitmap), np.uint8)
            ).tolist()
            output_texts[row] = b"\n".join(
                compress(output_texts[row].split(b"\n"), chain(keep_mask, repeat(1)))
            )
    return pa.StructArray.from_arrays(
        [n_lines, pa.array(output_texts, pa.binary())], ["n_lines", "text"]
    )
