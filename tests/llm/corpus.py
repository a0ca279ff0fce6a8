"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "keep",
    "spans",
    "size",
    "n_words",
    "failures",
    "rank",
    "_group",
    "odd.name",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text with skewed word frequencies and some non-ASCII characters."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        f"{'é' * (word_id % 7 == 0)}w{word_id}{'x' * (word_id % 11)}"
        for word_id in word_ids
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null and duplicate IDs, duplicate rows, and null, empty, blank and very long texts."""
    duplicate_row = (first_id + 4, generate_text(first_id, 120))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n\x0b\x0c\r\n"),
        (
            first_id + 3,
            "\n".join(generate_text(first_id + line, 500) for line in range(10, 170)),
        ),
        duplicate_row,
        duplicate_row,
        (first_id + 4, generate_text(first_id + 1, 90)),
        (None, generate_text(first_id + 2, 70)),
        (None, None),
        (-first_id, "\x00   \U0001f600 İß " + "z" * 3000),
    ]


def documents(spark, rows, n_partitions: int = 3) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns that collide with internal column names."""
    docs_df = make_df(spark, "doc_id bigint, text string", rows).repartition(
        n_partitions
    )
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
