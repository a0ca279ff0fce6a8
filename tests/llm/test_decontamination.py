import re

import pytest

from parcelwatt.llm.decontamination import measure_contamination, drop_contaminated
from parcelwatt.llm.phrase_index import PhraseIndex
from tests.llm.corpus import edge_case_rows, documents, generate_text
from tests.support import assert_same_rows, make_df, tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"
ROWS = [(seed, generate_text(seed, 60, vocabulary=12)) for seed in range(60)]
BENCHMARK_ROWS = [
    (seed, generate_text(seed, seed % 9, vocabulary=12).upper())
    for seed in range(95, 120)
]


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_covered_positions(
    text: str, item_text: str, window: int, slack: int
) -> set[int]:
    doc_words = words(text)
    item_words = words(item_text)
    covered = set()
    for phrase_start in range(
        max(len(item_words) - window + 1, 1) if item_words else 0
    ):
        phrase = item_words[phrase_start : phrase_start + window]
        for start in (i for i, word in enumerate(doc_words) if word == phrase[0]):
            remaining = list(phrase)
            for position, word in enumerate(
                doc_words[start : start + len(phrase) + slack], start
            ):
                remaining = remaining[word == remaining[0] :]
                if not remaining:
                    covered.update(range(start, position + 1))
                    break
    return covered


@pytest.fixture(scope="module")
def index(spark):
    return PhraseIndex.build(documents(spark, ROWS), segment_bytes=3000)


@pytest.mark.parametrize(
    ("window", "slack", "block_bytes"), [(4, 0, 250), (5, 2, 10_000), (10, 0, 10_000)]
)
def test_search_matches_brute_force_scan(spark, index, window, slack, block_bytes):
    matches = index.search(
        make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ROWS), window, slack, block_bytes
    ).collect()
    expected = {
        (doc_id, str(item_id), position)
        for doc_id, text in ROWS
        for item_id, item_text in BENCHMARK_ROWS
        for position in reference_covered_positions(text, item_text, window, slack)
    }
    assert (
        expected
        and {
            (m.doc.doc_id, m.item_id, p) for m in matches for p in range(m.start, m.end)
        }
        == expected
    )


def test_contamination_handles_windows_casing_document_boundaries_and_edge_cases(spark):
    items = [
        (10, "a b c d e f g h i j k"),
        (9, "J, k!"),
        (9, "J, k!"),
        (None, "nameless"),
        (3, None),
        (4, "?!"),
    ]
    rows = [
        (1, "x A-b c d e f g h i j k y"),
        (1, "x A-b c d e f g h i j k y"),
        (1, "a b c d e f g h i"),
        (2, "j"),
        (3, "k"),
        (None, "so Nameless"),
    ]
    docs = documents(spark, rows + edge_case_rows(), n_partitions=1)
    items = make_df(spark, BENCHMARK_SCHEMA, items)
    expected = [(1, 13, 11, ["10", "9"])] * 2 + [
        (1, 9, 0, []),
        (2, 1, 0, []),
        (3, 1, 0, []),
        (None, 2, 1, []),
    ]
    expected += [(doc_id, len(words(text)), 0, []) for doc_id, text in edge_case_rows()]
    assert_same_rows(
        tuples(measure_contamination(PhraseIndex.build(docs), items)), expected
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(tuples(clean_df, "doc_id", "text"), rows[2:5] + edge_case_rows())


def test_empty_tables_and_null_text(spark, index):
    items = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ROWS)
    assert set(
        tuples(
            measure_contamination(index, make_df(spark, BENCHMARK_SCHEMA, [])), "n_hit"
        )
    ) == {(0,)}
    assert drop_contaminated(documents(spark, []), items).count() == 0
    assert drop_contaminated(documents(spark, [(1, None)]), items).count() == 1
