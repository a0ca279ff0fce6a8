import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelwatt.llm.pack_patterns import (
    enumerate_patterns,
    nonnegative_least_squares,
    plan_layouts,
)
from parcelwatt.llm.packing import assemble_sequences, pack_pieces
from parcelwatt.llm.tokenization import (
    CachingEncoder,
    default_tokenizer_path,
    tokenize_into_pieces,
)
from tests.llm.corpus import edge_case_rows, documents, generate_text

TEXT_FRAGMENTS = [
    *"aJZİΣßé1٣'.,!#<|> \n\t\x00\x1f ̸́̌",
    "'s",
    "'RE",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(Path(default_tokenizer_path()).read_text())


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.by_word
    assert (
        list(map(unpacked, encoder.encode([text.encode() for text in texts])))
        == expected
    )


def test_case_and_whitespace_sensitive_tokenizer_encodes_full_text():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Hello  there, World"
    (ids,) = CachingEncoder(path.read_text()).encode([text.encode()])
    assert unpacked(ids) == Tokenizer.from_file(str(path)).encode(text).ids


def test_enumerates_all_exact_fit_patterns():
    assert list(enumerate_patterns(6, 3, 6)) == [
        (6,),
        (5, 1),
        (4, 2),
        (4, 1, 1),
        (3, 3),
        (3, 2, 1),
        (2, 2, 2),
    ]


@pytest.mark.parametrize("shape", [(12, 5), (8, 30)])
def test_nonnegative_least_squares_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(3)
    for _ in range(20):
        matrix = rng.random(shape)
        target = rng.normal(1, 1, shape[0])
        x = nonnegative_least_squares(matrix, target)
        gradient = (matrix @ x - target) @ matrix
        assert (x >= 0).all() and (gradient > -1e-8).all() and abs(gradient @ x) < 1e-8


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12) | st.integers(1, 5)))
def test_layouts_include_every_piece_exactly_once(histogram):
    packed_counts = Counter()
    for layout in plan_layouts(histogram, 50, n_bins=16):
        assert (
            layout.repeats > 0
            and 0 < sum(length * n for length, n in layout.copies.items()) <= 50
        )
        packed_counts.update(
            {length: n * layout.repeats for length, n in layout.copies.items()}
        )
    assert packed_counts == histogram


def test_pattern_packing_outperforms_greedy_longest_first():
    # Greedy longest-first packing pairs the length-4 pieces and needs 117 sequences in total.
    layouts = plan_layouts({4: 100, 3: 200}, 10)
    assert [
        (layout.copies, layout.repeats, layout.from_pattern) for layout in layouts
    ] == [({4: 1, 3: 2}, 100, True)]


def test_realistic_histogram_is_packed_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(6.6, 1, 200_000).astype(int) % 4096 + 1
    layouts = plan_layouts(Counter(lengths.tolist()), 4096)
    n_sequences = sum(layout.repeats for layout in layouts)
    assert n_sequences <= 1.001 * lengths.sum() / 4096
    assert (
        sum(layout.repeats for layout in layouts if layout.from_pattern)
        > 0.8 * n_sequences
    )


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, like_a_cluster
):
    rows = (
        [(seed, generate_text(seed, seed)) for seed in range(60)]
        + [(70, "a " * 255), (71, "a " * 256)]
        + edge_case_rows()
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), default_tokenizer_path(), 256), 256
    )
    sequences = {
        row.sequence_id: unpacked(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    actual = Counter(
        (
            p.doc.doc_id,
            p.piece,
            p.start,
            *sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in pieces
    )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (i, s // 256, s, *ids[s : s + 256])
        for i, ids in encoded
        for s in range(0, len(ids), 256)
    )
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 256
    )


def test_accepts_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), default_tokenizer_path(), 8), 8
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_layouts({9: 1}, 8)
