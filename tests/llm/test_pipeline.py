import random
import string

from pyspark.sql.functions import col, lit

import corpus_pipeline
from parcelwatt.llm.tables import store as stored
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import make_df, store, tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"


def generate_sentence(seed: int, n_words: int = 100) -> str:
    """Generate random words that pass the quality rules."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(n_words)
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    boilerplate = generate_sentence(100, 12)
    benchmark_text = generate_sentence(101, 14)
    rows = [
        *((n, f"{generate_sentence(n)}\n{boilerplate}") for n in range(5)),
        (5, generate_sentence(5).upper()),
        (6, None),
        (7, ""),
        (8, generate_sentence(8)),
        (8, generate_sentence(8)),
        (9, f"{generate_sentence(8)} more"),
        (10, f"{generate_sentence(10)} {benchmark_text}"),
        (11, generate_sentence(11, 100_000)),
        (None, generate_sentence(12)),
    ]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
    )
    docs = docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    data_dir = store(tmp_path, "benchmark", [(1, benchmark_text)], BENCHMARK_SCHEMA)
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], data_dir)))
    _, filtered_df, line_deduped_df, deduped_df, clean_df, pieces_df = results

    def collect_ids(df) -> list:
        return [row.doc_id for row in df.select("doc_id").orderBy("doc_id").collect()]

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert (
        collect_ids(filtered_df)
        == collect_ids(line_deduped_df)
        == [None, 0, 1, 2, 3, 4, 8, 8, 9, 10, 11]
    )
    assert collect_ids(line_deduped_df.filter(col("text").contains(boilerplate))) == [4]
    assert collect_ids(line_deduped_df.filter("n_chars != length(text)")) == []
    assert collect_ids(deduped_df) == [None, 0, 1, 2, 3, 4, 8, 10, 11]
    assert (
        collect_ids(clean_df)
        == collect_ids(pieces_df.filter("piece = 0"))
        == [None, 0, 1, 2, 3, 4, 8, 11]
    )


def test_runs_on_empty_tables(spark, tmp_path):
    store(tmp_path, "benchmark", [], BENCHMARK_SCHEMA)
    assert (
        tuples(
            corpus_pipeline.run(
                spark, store(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
            )
        )
        == []
    )
