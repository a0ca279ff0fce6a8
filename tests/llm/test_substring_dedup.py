import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelwatt.llm.substring_dedup import remove_spans, find_repeated_spans
from parcelwatt.llm.suffix_array import find_repeated_starts, build_suffix_array
from parcelwatt.llm.texts import Texts
from tests.llm.corpus import edge_case_rows, documents, generate_text
from tests.support import assert_same_rows


def reference_substring_dedup(rows, length: int) -> list[tuple]:
    """Count all sliding windows and return each row's ID, duplicate spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows, strict=True):
        duplicate_mask = bytearray(len(text))
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            duplicate_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                kept_bytes,
            )
        )
    return result


def cut(spark, rows, *dedup_args) -> list[tuple]:
    docs = documents(spark, rows)
    deduped_rows = remove_spans(docs, find_repeated_spans(docs, *dedup_args)).collect()
    return [
        (row.row.doc_id, list(map(tuple, row.spans)), bytes(row.kept))
        for row in deduped_rows
    ]


@settings(max_examples=500)
@given(st.text("ab", max_size=60) | st.text("abcde", max_size=60))
def test_suffix_array_sorts_suffixes(text):
    assert build_suffix_array(list(text)) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(max_examples=300, deadline=None)
@given(st.randoms(use_true_random=True), st.integers(2, 40))
def test_sampled_suffixes_find_exactly_the_repeated_windows(rng, length):
    blocks = [
        bytes(rng.choices(b"a\0\n\xff", k=rng.randint(1, length)))
        * rng.choice([1, 1, 6])
        for _ in range(4)
    ]
    raw_texts = [
        b"".join(rng.choices(blocks, k=rng.randint(0, 6)))[rng.randrange(5) :]
        for _ in range(5)
    ]
    texts = Texts.of(raw_texts)
    copy_counts = [1, 1, 1, 1, rng.randint(1, 2)]
    windows = [
        (row, s, text[s : s + length])
        for row, text in enumerate(raw_texts)
        for s in range(len(text) - length + 1)
    ]
    counts = Counter(
        window for row, _, window in windows for _ in range(copy_counts[row])
    )
    expected = [
        texts.offsets[row] + start
        for row, start, window in windows
        if counts[window] > 1
    ]
    assert (
        np.flatnonzero(
            find_repeated_starts(texts, np.array(copy_counts), length)
        ).tolist()
        == expected
    )


def test_length_threshold_is_exact_and_matches_respect_document_boundaries(spark):
    shared, short, split = (
        generate_text(seed, 200).replace("é", "e")[:n]
        for seed, n in ((1, 400), (2, 399), (3, 400))
    )
    texts = [
        f"<{shared}>",
        f"[{shared}]",
        f"<{short}>",
        f"[{short}]",
        split[:200],
        split[201:],
    ]
    rows = list(
        enumerate([*texts, f"{split[:200]}\n{split[201:]}", "a" * 400, "b" * 401])
    )
    assert {i: spans for i, spans, _ in cut(spark, rows) if spans} == {
        0: [(1, 401)],
        1: [(1, 401)],
        8: [(0, 401)],
    }


@pytest.mark.parametrize(("length", "array_bytes"), [(400, 1 << 20), (60, 1500)])
def test_matches_brute_force_reference(spark, like_a_cluster, length, array_bytes):
    rng = random.Random(5)
    passage = generate_text(0, 300)
    excerpts = [
        passage[rng.randrange(300) : rng.randrange(300, 1500)] for _ in range(89)
    ]
    rows = [
        (n, generate_text(n, 20) + excerpt + generate_text(-n, 9))
        for n, excerpt in enumerate(excerpts, 1)
    ]
    rows += [
        (100, "ab " * 900),
        (101, generate_text(7, 90) * 3),
        (102, generate_text(9100, 500)[700:2000]),
        *edge_case_rows(),
    ]
    assert_same_rows(
        cut(spark, rows, length, array_bytes), reference_substring_dedup(rows, length)
    )


def test_empty_input_and_short_text_are_unchanged(spark):
    assert cut(spark, []) == []
    assert cut(spark, [(1, "short")]) == [(1, [], b"short")]
