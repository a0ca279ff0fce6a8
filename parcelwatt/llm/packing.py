"""Pack tokenized pieces into as few fixed-capacity sequences as possible.

A single packing plan is built from the length histogram of the whole corpus (see ``pack_patterns``).
Spark then ranks the pieces within each length and joins them to the plan on length and rank.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from parcelwatt.llm.pack_patterns import Layout, plan_layouts
from parcelwatt.llm.tables import arrow_schema, store
from parcelwatt.operators.joins import broadcast_if_small
from parcelwatt.operators.ranking import number_rows

MAX_SEQUENCE_LENGTH = 4096

_PLACEMENTS_SCHEMA = (
    "length bigint, first_rank bigint, last_rank bigint, copies bigint, "
    "first_sequence bigint, first_offset bigint, from_pattern boolean"
)


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign ``tokenize_into_pieces`` rows to sequences. Only ``doc``, ``piece`` and ``length`` are required.

    Adds ``sequence_id`` (zero-based), ``offset`` (zero-based, without gaps) and ``from_pattern`` (false for
    sequences of leftover pieces), overwriting any columns with those names. Pieces of equal length are
    assigned in document order, and each duplicate gets its own slot. Empty input produces no rows.
    """
    materialized = store(pieces.select(struct("*").alias("row"), "length"))
    histogram = dict(materialized.groupBy("length").count().collect())
    placements = list(_iter_placements(plan_layouts(histogram, capacity)))
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(placements, arrow_schema(_PLACEMENTS_SCHEMA)),
        _PLACEMENTS_SCHEMA,
    )
    ranked = number_rows(materialized, ["length"], ["row.doc", "row.piece"], "rank")
    joined = ranked.join(broadcast_if_small(plan, len(placements)), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV copies")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % copies * length")
        )
        .withField("from_pattern", col("from_pattern"))
    )
    return joined.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc.doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _iter_placements(layouts: list[Layout]) -> Iterator[dict]:
    """Yield the range of piece ranks assigned to each layout and length."""
    n_placed, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.copies.items():
            yield {
                "length": length,
                "first_rank": n_placed[length] + 1,
                "last_rank": n_placed[length] + copies * layout.repeats,
                "copies": copies,
                "first_sequence": sequence_id,
                "first_offset": offset,
                "from_pattern": layout.from_pattern,
            }
            n_placed[length] += copies * layout.repeats
            offset += copies * length
        sequence_id += layout.repeats
