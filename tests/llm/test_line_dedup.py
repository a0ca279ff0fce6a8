import random
import zlib
from collections import defaultdict

import pytest

from parcelwatt.llm.line_dedup import drop_common_lines, build_keep_bitmaps
from tests.llm.corpus import edge_case_rows, documents, generate_text
from tests.support import assert_same_rows, tuples

BOILERPLATE_LINE = "This made-up notice is longer than forty characters."


def reference_line_dedup(rows) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < 5
            or doc_id == max(doc_ids - {None})
        )

    return [
        (
            i,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(i, line)),
        )
        for i, text in rows
    ]


def test_common_line_is_kept_only_in_document_with_max_id(spark):
    rows = [(n, f"own {n}\n{BOILERPLATE_LINE}") for n in range(3)] + [
        (7, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        (5, f"\t{BOILERPLATE_LINE.upper()}\r\n"),
    ]
    docs = documents(spark, rows)
    result = drop_common_lines(docs)
    assert result.dtypes == docs.dtypes
    assert tuples(result, "doc_id", "text", "keep") == [
        (0, "own 0", "keep"),
        (1, "own 1", "keep"),
        (2, "own 2", "keep"),
        (5, "", "keep"),
        (7, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}", "keep"),
    ]
    bitmaps = {
        row.doc.doc_id: zlib.decompress(row.keep)
        for row in build_keep_bitmaps(docs).collect()
    }
    assert bitmaps == {0: b"\xbf", 1: b"\xbf", 2: b"\xbf", 5: b"\x7f"}


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_matches_reference_across_arrow_batch_sizes(
    spark, like_a_cluster, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rng = random.Random(4)
    line_pool = (
        [generate_text(seed, 9) for seed in range(120)]
        + ["é" * 39, "é" * 40, "É" * 40, "", "short"] * 3
        + [BOILERPLATE_LINE] * 30
    )
    doc_ids = [*range(-20, 100), None, None, 99, 3]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))))
        for doc_id in doc_ids
    ]
    rows += rows[:4] + edge_case_rows()
    assert_same_rows(
        tuples(drop_common_lines(documents(spark, rows)), "doc_id", "text"),
        reference_line_dedup(rows),
    )


def test_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0
