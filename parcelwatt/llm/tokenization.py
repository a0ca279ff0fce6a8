"""Tokenize documents with the ``tokenizers`` library and split the token ids into bounded-length pieces."""

import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from parcelwatt.llm.arrays import expand_counts, counts_to_offsets
from parcelwatt.llm.tables import DOC_KEY_TYPE, keyed_texts, map_batches
from parcelwatt.llm.texts import Texts, Words, as_bytes, byte_class, iter_chunks

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
# Each cached word uses about 150 bytes.
MAX_CACHED_WORDS = 1_000_000

_CHUNK_BYTES = 2 << 20
_LETTERS = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!#$%&*,.:;?]")
# Lower bound on the leading UTF-8 byte of any combining mark.
_FIRST_MARK_BYTE = 0xCC
_PROBE_TEXT = " The QUICK  fox's den,\tabout 1,024 m²...\n\nÉtude naïve!! x.y;z? Tokenization ".encode()


def default_tokenizer_path() -> str:
    """Return the path to ``TOKENIZER_FILE`` in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Encode each text without special tokens, append ``end_id``, and split it every ``max_length`` tokens.

    Returns ``doc``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (packed little-endian uint32). Null or empty text yields just ``end_id``, and duplicate
    rows are encoded separately. The tokenizer file is read on the driver and broadcast to the executors.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    schema = f"doc {DOC_KEY_TYPE}, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        keyed_texts(docs), _tokenize_batches, schema, shared, max_length, end_id
    )


class CachingEncoder:
    """Produces the same ids as ``Tokenizer.encode``, caching the result for each distinct word.

    Per-word caching is valid for tokenizers that ignore case and whitespace and split letters from
    punctuation. A probe text checks for this; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.added_tokens = [token.content.encode().lower() for token in added_tokens]
        self.remembered: dict[bytes, bytes] = {}
        self.by_word = self._encode_by_word([_PROBE_TEXT]) == self._encode_whole(
            [_PROBE_TEXT]
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each text."""
        if not self.by_word:
            return self._encode_whole(texts)
        cacheable_mask = [
            not any(token in text for token in self.added_tokens)
            for text in map(bytes.lower, texts)
        ]
        encoded_by_word = iter(
            self._encode_by_word(
                [
                    text
                    for text, cacheable in zip(texts, cacheable_mask, strict=True)
                    if cacheable
                ]
            )
        )
        return [
            next(encoded_by_word) if cacheable else self._encode_whole([text])[0]
            for text, cacheable in zip(texts, cacheable_mask, strict=True)
        ]

    def _encode_whole(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode_by_word(self, texts: list[bytes]) -> list[bytes]:
        words = _pretokenize(Texts.of(texts))
        distinct_words, word_idx = words.numbered()
        ids_by_word = pa.array(
            self._word_ids(distinct_words.to_pylist()), pa.large_binary()
        ).take(word_idx)
        ids_by_text = pa.LargeListArray.from_arrays(words.offsets, ids_by_word)
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        if len(self.remembered) > MAX_CACHED_WORDS:
            self.remembered.clear()
        ids_by_word = list(map(self.remembered.get, words))
        tokenize = self.tokenizer.model.tokenize
        slow_path_indices = []
        for index in [index for index, ids in enumerate(ids_by_word) if ids is None]:
            word = words[index]
            # Fast path: normalization and pre-tokenization cost more than the model and are no-ops for a-z.
            if word.isalpha() and word.islower():
                ids = array("I", [token.id for token in tokenize(word.decode())])
                ids_by_word[index] = self.remembered[word] = ids.tobytes()
            else:
                slow_path_indices.append(index)
        for index, ids in zip(
            slow_path_indices,
            self._encode_whole([words[index] for index in slow_path_indices]),
            strict=True,
        ):
            ids_by_word[index] = self.remembered[words[index]] = ids
        return ids_by_word


def _pretokenize(texts: Texts) -> Words:
    """Split on whitespace and where punctuation follows a letter, and lowercase ASCII letters.

    Uppercase letters before a combining mark are preserved, because the two cases may compose differently.
    """
    original = np.frombuffer(texts.raw, np.uint8)
    lowercased = np.frombuffer(bytearray(texts.raw.lower()), np.uint8)
    before_mark = np.flatnonzero(original[1:] >= _FIRST_MARK_BYTE)
    lowercased[before_mark] = original[before_mark]
    is_letter, is_punctuation = (
        np.frombuffer(texts.raw.translate(table), bool)
        for table in (_LETTERS, _PUNCTUATION)
    )
    split_points = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
    words = texts.words()
    starts, ends = (
        np.sort(np.concatenate([boundaries, split_points]), kind="stable")
        for boundaries in (words.starts, words.ends)
    )
    return Words(
        lowercased.tobytes(), starts, ends, np.searchsorted(starts, texts.offsets)
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, max_length: int, end_id: int
) -> Iterator[tuple]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Workers reuse a broadcast value across a job's tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = CachingEncoder(shared.value["definition"])
    eos_bytes = end_id.to_bytes(4, "little")
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        encoded = shared.value["encoder"].encode(as_bytes(chunk["text"]))
        n_tokens = np.array([len(ids) // 4 + 1 for ids in encoded])
        row_idx, piece_idx = expand_counts(-(-n_tokens // max_length))
        lengths = np.minimum(n_tokens[row_idx] - piece_idx * max_length, max_length)
        buffers = [
            None,
            pa.py_buffer(4 * counts_to_offsets(lengths)),
            pa.py_buffer(eos_bytes.join([*encoded, b""])),
        ]
        ids = pa.Array.from_buffers(pa.large_binary(), len(row_idx), buffers)
        yield chunk["doc"].take(
            row_idx
        ), piece_idx, piece_idx * max_length, lengths, ids
