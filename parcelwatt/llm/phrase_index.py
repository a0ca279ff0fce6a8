"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a table in shared storage, partitioned by document into *segments* of a few megabytes
of text. It has one row per segment and term, holding a delta-encoded posting list. This lets it be
built without a shuffle and keeps posting lists short even for the most frequent words. A search
shuffles only the posting lists of its query terms, and each segment is searched independently.

Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. A null
text has no words. Every row is indexed, regardless of its ID.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, inline

from parcelwatt.llm.arrays import (
    expand_counts,
    flatten_lists,
    merge_spans,
    counts_to_offsets,
    slice_by_weight,
)
from parcelwatt.llm.tables import (
    DOC_KEY_TYPE,
    arrow_schema,
    keyed_texts,
    map_batches,
    store,
    text_bytes,
)
from parcelwatt.llm.texts import ALPHANUMERIC, Texts, Words, as_bytes, iter_chunks
from parcelwatt.operators.joins import union_all

WINDOW_WORDS = 10
SEGMENT_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 2 << 20

_INDEX_SCHEMA = f"segment bigint, term binary, gaps binary, docs array<struct<doc: {DOC_KEY_TYPE}, n_words: bigint>>"
_MATCHES_SCHEMA = f"doc {DOC_KEY_TYPE}, item_id string, start bigint, end bigint"
_CANDIDATES_PER_BATCH = 1 << 20
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class PhraseIndex:
    """A materialized index. Each segment has one row in ``table`` with a null ``term`` that lists its documents."""

    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        return cls(
            store(
                map_batches(
                    keyed_texts(docs), _index_segments, _INDEX_SCHEMA, segment_bytes
                )
            )
        )

    def documents(self) -> DataFrame:
        """Return ``doc`` and ``n_words`` for every indexed row."""
        return self.table.filter("term IS NULL").select(inline("docs"))

    def search(
        self,
        items: DataFrame,
        window: int = WINDOW_WORDS,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find where any ``window`` consecutive words of an item (``item_id``, ``text``) occur in a document.

        A shorter item is treated as a single window, and an item with no words never matches. ``slop`` is
        the maximum total number of extra words allowed between a window's words, which must stay in order.

        Returns ``doc``, ``item_id`` as a string, and the half-open range of word positions ``start`` to
        ``end``. The ranges for a document and item cover exactly its matches, and may overlap.
        Items are broadcast in blocks of ``block_bytes``, with one index scan per block.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "A window has at least one word, and slack cannot be negative"
            )
        blocks = _item_blocks(items, block_bytes)
        return union_all(
            self._search_block(ids, _split_words(texts), window, slop)
            for ids, texts in blocks
        )

    def _search_block(
        self, item_ids: list[str], words: Words, window: int, slop: int
    ) -> DataFrame:
        spark = self.table.sparkSession
        terms, term_ids = words.numbered()
        item_idx, window_offsets = expand_counts(
            np.where(words.counts > 0, np.maximum(words.counts - window + 1, 1), 0)
        )
        windows = (
            item_idx,
            words.offsets[item_idx] + window_offsets,
            np.minimum(words.counts, window)[item_idx],
        )
        query = spark.sparkContext.broadcast(
            (pa.array(item_ids, pa.string()), terms, term_ids, windows)
        )
        query_terms = broadcast(spark.createDataFrame(pa.table({"term": terms})))
        posting_lists = self.table.select("segment", "term", "gaps").join(
            query_terms, "term", "left_semi"
        )
        segments = self.table.filter("term IS NULL").select(
            col("segment").alias("number"), "docs"
        )
        schema = arrow_schema(_MATCHES_SCHEMA)

        def search_segment(segment_postings: pa.Table, segment: pa.Table) -> pa.Table:
            results = _find_segment_matches(
                segment_postings, flatten_lists(segment["docs"])[1], *query.value, slop
            )
            return pa.concat_tables(
                [
                    schema.empty_table(),
                    *(pa.table(list(cols), schema=schema) for cols in results),
                ]
            )

        by_segment = posting_lists.groupBy("segment").cogroup(
            segments.groupBy("number")
        )
        matches = store(by_segment.applyInArrow(search_segment, _MATCHES_SCHEMA))
        query.destroy()
        return matches


def _split_words(texts: list[bytes]) -> Words:
    return Texts.of(texts).lower().words(ALPHANUMERIC)


def _index_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[tuple]:
    for segment_id, chunk in enumerate(
        iter_chunks(batches, segment_bytes), TaskContext.get().partitionId() << 32
    ):
        words = _split_words(as_bytes(chunk["text"]))
        docs = pa.StructArray.from_arrays(
            [chunk["doc"], words.counts], ["doc", "n_words"]
        )
        yield [segment_id], [None], [None], pa.ListArray.from_arrays(
            [0, len(docs)], docs
        )

        terms, term_ids = words.numbered()
        positions = (
            np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids)))
            & _POSITION_MASK
        ).astype("<u4")
        offsets = counts_to_offsets(np.bincount(term_ids))
        gaps = positions - np.roll(positions, 1)
        gaps[offsets[:-1]] = positions[offsets[:-1]]
        postings = pa.Array.from_buffers(
            pa.large_binary(),
            len(terms),
            [None, *map(pa.py_buffer, (4 * offsets, gaps))],
        )
        yield np.full(len(terms), segment_id), terms, postings, pa.nulls(len(terms))


def _item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[tuple[list[str], list[bytes]]]:
    """Yield the IDs and texts of the distinct items in blocks. Empty input yields one empty block."""
    ids, texts, n_bytes = [], [], 0
    for item_id, text in (
        items.select(col("item_id").cast("string"), text_bytes())
        .distinct()
        .toLocalIterator()
    ):
        if n_bytes >= block_bytes:
            yield ids, texts
            ids, texts, n_bytes = [], [], 0
        ids.append(item_id)
        texts.append(bytes(text))
        n_bytes += len(text) + len(item_id or "") + 1
    yield ids, texts


class _Postings:
    """A segment's postings for the query terms, as one sorted array of bit-packed (term, position) pairs."""

    def __init__(self, posting_lists: pa.Table, terms: pa.Array):
        gaps = as_bytes(
            posting_lists["gaps"].take(
                pc.index_in(terms, posting_lists["term"].combine_chunks())
            )
        )
        self.sizes = np.array([len(term_gaps) // 4 for term_gaps in gaps], np.int64)
        self.offsets = counts_to_offsets(self.sizes)
        prefix_sums = counts_to_offsets(np.frombuffer(b"".join(gaps), "<u4"))
        bases = (np.arange(len(terms)) << _POSITION_BITS) - prefix_sums[
            self.offsets[:-1]
        ]
        self.entries = np.append(
            prefix_sums[1:] + np.repeat(bases, self.sizes), np.iinfo(np.int64).max
        )

    def next_at(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, or a value far past the segment if none."""
        bases = terms << _POSITION_BITS
        return self.entries[np.searchsorted(self.entries, bases + positions)] - bases

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row, start and end of each match of ``phrases`` (a matrix of term IDs) in bounded batches.

        Candidate starts are the positions of a phrase's rarest term minus its offset in the phrase. They
        are then filtered against the posting lists of the remaining terms, rarest first.
        """
        term_order = np.argsort(self.sizes[phrases], axis=1)
        rarest = phrases[np.arange(len(phrases)), term_order[:, 0]]
        for batch_slice in slice_by_weight(
            self.sizes[rarest] * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            row, candidate_idx = expand_counts(
                self.sizes[rarest[batch_slice]] * (slop + 1)
            )
            row += batch_slice.start
            posting, shift = np.divmod(candidate_idx, slop + 1)
            start = (
                (self.entries[self.offsets[rarest[row]] + posting] & _POSITION_MASK)
                - term_order[row, 0]
                - shift
            )
            row, start = row[start >= 0], start[start >= 0]
            for offsets in term_order.T[1:]:
                expected = start + offsets[row]
                within_slop = (
                    self.next_at(phrases[row, offsets[row]], expected)
                    <= expected + slop
                )
                row, start = row[within_slop], start[within_slop]
            yield (
                self._in_order(phrases, row, start, slop)
                if slop
                else (row, start, start + phrases.shape[1])
            )

    def _in_order(
        self, phrases: np.ndarray, row: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple:
        """Return the candidates whose terms occur in order from ``start`` within ``slop``, with their earliest ends."""
        end = start
        for offset, terms in enumerate(phrases.T):
            positions = self.next_at(terms[row], end)
            within_slop = positions <= start + offset + (slop if offset else 0)
            row = row[within_slop]
            start = start[within_slop]
            end = positions[within_slop] + 1
        return row, start, end


def _find_segment_matches(
    posting_lists: pa.Table,
    docs: pa.StructArray,
    item_ids: pa.Array,
    terms: pa.Array,
    term_ids: np.ndarray,
    windows: tuple[np.ndarray, np.ndarray, np.ndarray],
    slop: int,
) -> Iterator[tuple]:
    """Yield the ``_MATCHES_SCHEMA`` columns for one segment. ``windows`` holds item indices, starts and lengths."""
    postings = _Postings(posting_lists, terms)
    doc_starts = counts_to_offsets(docs.field("n_words").to_numpy())
    window_items, window_starts, window_lengths = windows
    n_missing = counts_to_offsets(postings.sizes[term_ids] == 0)
    has_all_terms = (
        n_missing[window_starts + window_lengths] == n_missing[window_starts]
    )
    for length in np.unique(window_lengths[has_all_terms]):
        selected = np.flatnonzero(has_all_terms & (window_lengths == length))
        for row, start, end in postings.occurrences(
            term_ids[window_starts[selected, None] + np.arange(length)], slop
        ):
            doc = np.searchsorted(doc_starts, start, "right") - 1
            within_doc = end <= doc_starts[doc + 1]
            doc_item_key = doc * len(item_ids) + window_items[selected[row]]
            doc_item_key, start, end = merge_spans(
                doc_item_key[within_doc], start[within_doc], end[within_doc]
            )
            doc, item = np.divmod(doc_item_key, len(item_ids))
            yield docs.field("doc").take(doc), item_ids.take(item), start - doc_starts[
                doc
            ], end - doc_starts[doc]
