import math
from collections import Counter

import numpy as np
import pytest

from parcelwatt.llm import ngram_scoring
from parcelwatt.llm.frequency_filter import (
    build_filter,
    probe_levels,
    quantise,
    dequantise,
)
from parcelwatt.llm.ngram_counts import NgramCounts
from parcelwatt.llm.ngram_scoring import BACKOFF_SHARE, PRIOR_COUNT, score_texts
from parcelwatt.llm.tables import store
from tests.llm.corpus import edge_case_rows, documents, generate_text
from tests.support import assert_same_rows, tuples

END = None
TRAINING_ROWS = [
    (seed, generate_text(seed, 200, vocabulary=300)) for seed in range(40)
] + edge_case_rows()
SCORING_ROWS = TRAINING_ROWS + [
    (seed, generate_text(seed, 150, vocabulary=9000).upper())
    for seed in range(100, 110)
]


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


def reference_unigram_scores(training_rows, scoring_rows) -> list[tuple]:
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    denominator = counts.total() + len(counts) + 1
    doc_token_counts = [
        (doc_id, [counts[token] for token in tokens(text)])
        for doc_id, text in scoring_rows
    ]
    return [
        (
            i,
            len(cs),
            sum(c > 0 for c in cs),
            sum(math.log10((c + 1) / denominator) for c in cs),
        )
        for i, cs in doc_token_counts
    ]


@pytest.fixture(scope="module")
def counts(spark):
    return NgramCounts.gather(
        documents(spark, TRAINING_ROWS), order=3, shard_text_bytes=100_000
    )


def test_frequency_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(1 << 64, size=60_000, dtype=np.uint64)
    true_counts = np.concatenate([rng.zipf(1.8, 30_000), np.zeros(30_000, np.int64)])
    cells = build_filter(keys, true_counts)
    levels = probe_levels(
        cells, keys, np.zeros(len(keys), np.int64), np.full(len(keys), len(cells))
    )
    assert quantise(np.array([0, 1, 2, 3, 4, 1 << 40])).tolist() == [0, 1, 2, 2, 3, 41]
    assert (levels >= quantise(true_counts)).all()
    assert (levels > quantise(true_counts)).mean() < 0.02


def test_base_scores_are_exact(spark, counts):
    scores = score_texts(documents(spark, SCORING_ROWS), counts)
    assert counts.n_shards > 5 and counts.n_tokens == sum(
        len(tokens(text)) for _, text in TRAINING_ROWS
    )
    assert_same_rows(
        tuples(scores.drop("score")),
        reference_unigram_scores(TRAINING_ROWS, SCORING_ROWS),
    )


def test_scores_match_reference_with_quantised_counts(spark, counts):
    streams = [[END, *tokens(text)] for _, text in TRAINING_ROWS]
    exact_counts = Counter(
        tuple(s[i - k : i + 1])
        for s in streams
        for i in range(1, len(s))
        for k in range(min(i, 2) + 1)
    )

    def get_count(ngram: list) -> float:
        return dequantise(exact_counts[tuple(ngram)].bit_length())

    def reference_score(text: str) -> float:
        stream, log_prob = [END, *tokens(text)], 0
        for i in range(1, len(stream)):
            p = (get_count(stream[i : i + 1]) + 1) / (
                counts.n_tokens + counts.n_distinct + 1
            )
            for k in range(1, min(i, 2) + 1):
                conditional_p = (get_count(stream[i - k : i + 1]) + PRIOR_COUNT * p) / (
                    get_count(stream[i - k : i]) + PRIOR_COUNT
                )
                p = (1 - BACKOFF_SHARE) * conditional_p + BACKOFF_SHARE * p
            log_prob += math.log10(p)
        return log_prob

    rows = SCORING_ROWS[:10] + SCORING_ROWS[-10:]
    actual = dict(
        tuples(score_texts(documents(spark, rows), counts), "doc_id", "score")
    )
    assert actual == pytest.approx(
        {doc_id: reference_score(text) for doc_id, text in rows}, rel=0.02
    )


def test_word_order_affects_ngram_score_but_not_base_score(spark, counts):
    text = TRAINING_ROWS[0][1]
    docs = documents(spark, [(0, text), (1, " ".join(reversed(text.split())))])
    original_row, reversed_row = score_texts(docs, counts).orderBy("doc_id").collect()
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > reversed_row.score + 10


def test_scores_match_with_and_without_broadcast(
    spark, counts, like_a_cluster, configure, monkeypatch
):
    def store_and_change_batch_size(df):
        stored_df = store(df)
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
        return stored_df

    monkeypatch.setattr(ngram_scoring, "store", store_and_change_batch_size)
    docs = documents(spark, SCORING_ROWS)
    assert_same_rows(
        tuples(score_texts(docs, counts, max_broadcast_bytes=0)),
        tuples(score_texts(docs, counts)),
    )


@pytest.mark.parametrize("limit", [-1, 1 << 30])
def test_empty_tables(spark, counts, limit):
    empty_df = documents(spark, [])
    assert score_texts(empty_df, counts, limit).count() == 0
    assert tuples(
        score_texts(documents(spark, [(1, "a b")]), NgramCounts.gather(empty_df), limit)
    ) == [(1, 3, 0, 0, 0)]
