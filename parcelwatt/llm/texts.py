"""Executor-side text utilities for size-bounded chunking and vectorized word splitting."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelwatt.llm.arrays import counts_to_offsets, slice_by_weight
from parcelwatt.llm.hashing import hash_spans

# Sized so that a chunk's working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_BYTES_PER_ROW = 64


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that maps each byte value to 1 if it matches ``pattern`` and 0 otherwise."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# Every byte of a non-ASCII character counts as a letter.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about ``chunk_bytes`` each, without splitting any text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, chunk_bytes
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks with about ``chunk_bytes`` in the ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


@dataclass(frozen=True)
class Texts:
    """Newline-terminated texts packed into a single buffer. Text ``i`` starts at ``offsets[i]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Texts":
        return cls(
            b"\n".join([*texts, b""]),
            counts_to_offsets([len(text) + 1 for text in texts]),
        )

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:] - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each buffer position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.offsets)

    def words(self, word_class: bytes = NON_SPACE) -> "Words":
        """Split the texts into words, defined as maximal runs of bytes in ``word_class``."""
        is_word_byte = np.frombuffer(self.raw.translate(word_class), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Words(self.raw, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. The words of text ``i`` start at index ``offsets[i]``."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.raw, self.starts, self.ends)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct binary values and each word's index into them."""
        boundaries = np.append(0, np.column_stack([self.starts, self.ends]))
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.raw)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        encoded = gaps_and_words.take(
            np.arange(1, len(boundaries), 2)
        ).dictionary_encode()
        return encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy().astype(
            np.int64
        )
