"""Validate the corpus jobs on full tables against SQL, Python reference implementations and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from parcelwatt.llm import jobs, jobs_sql
from parcelwatt.llm.tokenization import default_tokenizer_path
from tests.llm.test_jaccard_join import reference_jaccard_join
from tests.llm.test_ngram_scoring import reference_unigram_scores
from tests.llm.test_quality import METRIC_COLUMNS, reference_quality_metrics
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.support import assert_matches_sql, assert_same_rows, query_duckdb, tuples


@pytest.fixture(scope="module")
def rows(data_dir):
    return query_duckdb(data_dir, "SELECT doc_id, text FROM documents")


def test_page_main_text_extracts_articles(spark, data_dir):
    def extract_article(page: str | None) -> str:
        article_html = "".join(
            re.findall("<article>(.*)</article>", page or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (i, url, extract_article(page))
        for i, url, page in query_duckdb(
            data_dir, "SELECT page_id, url, html FROM pages"
        )
    ]
    actual = tuples(
        jobs.page_main_text(spark, data_dir), "page_id", "url", "text", "n_chars"
    )
    assert_same_rows(actual, [(*row, len(row[2])) for row in expected])


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(
        query_duckdb(
            data_dir,
            "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL AND text IS NOT NULL",
        )
    )
    predictions = jobs.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id]
                for row in predictions
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.97
    )


def test_quality_audit_matches_reference_metrics_and_labels(spark, data_dir, rows):
    audit_df = jobs.quality_audit(spark, data_dir)
    metrics = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metrics]
    assert_same_rows(
        tuples(audit_df, "doc_id", *METRIC_COLUMNS, "base_failed"), expected
    )
    assert audit_df.filter("base_failed AND kept").isEmpty()
    kept_by_id = dict(tuples(audit_df.filter("NOT base_failed"), "doc_id", "kept"))
    for condition, should_keep in (
        ("quality = 1 AND toxic = 0", True),
        ("quality = 0", False),
    ):
        labelled = query_duckdb(
            data_dir, f"SELECT doc_id FROM labels WHERE {condition}"
        )
        assert (
            np.mean(
                [
                    kept_by_id[doc_id] == should_keep
                    for (doc_id,) in labelled
                    if doc_id in kept_by_id
                ]
            )
            > 0.9
        )


def test_language_model_base_scores(spark, data_dir, rows):
    training_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 7 != 2]
    scores = jobs.language_model_scores(spark, data_dir).collect()
    assert_same_rows(
        [(s.doc_id, s.n_tokens, s.n_known, s.base_score) for s in scores],
        reference_unigram_scores(training_rows, rows),
    )
    assert {s.train_tokens for s in scores} == {
        sum(s.n_tokens for s in scores if not s.held_out)
    }
    assert sum(s.score - s.base_score for s in scores if s.held_out) > 0


def test_common_line_removal_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.common_line_removal(spark, data_dir),
        data_dir,
        jobs_sql.COMMON_LINE_REMOVAL,
    )


def test_benchmark_contamination_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.benchmark_contamination(spark, data_dir),
        data_dir,
        jobs_sql.BENCHMARK_CONTAMINATION,
    )


def test_shards_are_balanced_and_colocate_duplicates(spark, data_dir, rows):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    assignments = jobs.balanced_shards(spark, data_dir).collect()
    loads = Counter()
    for row in assignments:
        loads[row.shard] += row.size
    assert_same_rows(
        [row[:4] for row in assignments],
        [(i, len(t) + 1, zlib.crc32(t), "bytes") for i, t in texts.items()],
    )
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )
    assert sorted(loads) == list(range(16)) and max(loads.values()) < 1.001 * min(
        loads.values()
    )


def test_pieces_are_packed_contiguously_with_minimal_padding(spark, data_dir, rows):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = np.split(ids, range(4096, len(ids), 4096))
        expected += [
            (doc_id, i, 4096 * i, len(chunk), zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    pieces = jobs.packed_pieces(spark, data_dir).orderBy("offset").collect()
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 4096 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert len(sequence_lengths) <= 1.002 * sum(sequence_lengths.values()) / 4096 + 1


def test_repeated_substring_removal_matches_reference(spark, data_dir, rows):
    expected = []
    for doc_id, spans, kept_bytes in reference_substring_dedup(rows, 400):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(tuples(jobs.repeated_substring_removal(spark, data_dir)), expected)


def test_near_duplicate_classes_match_reference(spark, data_dir, rows):
    assert_same_rows(
        tuples(jobs.near_duplicate_classes(spark, data_dir)),
        reference_jaccard_join(rows),
    )
