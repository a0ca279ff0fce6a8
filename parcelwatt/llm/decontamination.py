"""Detect and remove documents that contain benchmark text, using a positional index of the corpus.

A null text has no words and is never contaminated. Duplicate documents each produce an output row, and
items with the same id count as one. Items with a null id still contaminate documents, but are omitted
from ``item_ids``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from parcelwatt.llm.phrase_index import WINDOW_WORDS, PhraseIndex
from parcelwatt.llm.tables import join_on_doc_key, materialize_lookup
from parcelwatt.operators.joins import join_lookup

_COVERED_WORDS_SQL = """
    aggregate(
        sort_array(spans),
        named_struct('n', 0L, 'reached', 0L),
        (so_far, span) -> named_struct(
            'n', so_far.n + greatest(span.end - greatest(span.start, so_far.reached), 0),
            'reached', greatest(span.end, so_far.reached))
    ).n
"""


def measure_contamination(
    index: PhraseIndex, items: DataFrame, window: int = WINDOW_WORDS, slack: int = 0
) -> DataFrame:
    """Return contamination metrics for every indexed row: ``doc_id``, ``n_words``, ``n_hit`` (the number
    of words covered by a match) and the matching ``item_ids``, sorted lexicographically.
    """
    hits_df = (
        index.search(items, window, slack)
        .groupBy("doc")
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            collect_set("item_id").alias("item_ids"),
        )
        .selectExpr("doc", f"{_COVERED_WORDS_SQL} AS n_hit", "item_ids")
    )
    return join_lookup(index.documents(), hits_df, "doc").selectExpr(
        "doc.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(sort_array(item_ids), array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slack: int = 0
) -> DataFrame:
    """Drop rows of ``docs`` that match an n-gram of any benchmark item, leaving the other rows unchanged."""
    matches_df = PhraseIndex.build(docs).search(items, window, slack)
    return join_on_doc_key(
        docs, materialize_lookup(matches_df.select("doc").distinct()), "left_anti"
    ).select("row.*")
