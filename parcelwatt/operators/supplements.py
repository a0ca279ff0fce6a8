"""Merge supplemental deliveries into stored records.

Changed rows carry their provenance (delivery, file and line), and the latest row takes precedence.
Merges are therefore idempotent and independent of how deliveries are batched or ordered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    max_by,
    struct,
)

from parcelwatt.defaults import ROLL_YEAR
from parcelwatt.functions.text import quoted
from parcelwatt.operators.joins import (
    materialize_lookup,
    force_reshuffle,
    join_lookup,
    filter_by_keys,
    union_all,
)
from parcelwatt.operators.ranking import top_n_per_key
from parcelwatt.operators.roll import Roll, RollTables
from parcelwatt.operators.summaries import floor_summary
from parcelwatt.sources.exports import ATTRIBUTES, FEEDS, PROPERTIES, Export, Feed
from parcelwatt.sources.landing import PROVENANCE_COLUMNS


def split_changes(
    records: DataFrame, feed: Feed, year: int = ROLL_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Split records into valid rows (non-null IDs, matching year) and rejected rows with a ``problem`` column."""
    has_null_id = " OR ".join(f"{column} IS NULL" for column in feed.ids)
    is_valid = f"prop_val_yr <=> {year} AND NOT ({has_null_id})"
    rejected = records.filter(f"NOT ({is_valid})").selectExpr(
        "*", f"IF({has_null_id}, 'bad_id', 'wrong_year') AS problem"
    )
    return records.filter(is_valid), rejected


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = PROVENANCE_COLUMNS
) -> DataFrame:
    return top_n_per_key(df, keys, [desc_nulls_last(column) for column in order_by])


def resolve_restatements(
    records: DataFrame, feed: Feed, year: int = ROLL_YEAR
) -> DataFrame:
    """Return the latest snapshot of a feed, where each delivery fully restates the properties it contains."""
    valid_df, _ = split_changes(records, feed, year)
    if feed == PROPERTIES:
        valid_df = valid_df.withColumn("rec_no", col("line_no"))
    else:
        valid_df = filter_by_keys(
            valid_df,
            valid_df.groupBy("prop_id").agg(
                F.max("delivered_at").alias("delivered_at")
            ),
        )
    if feed != ATTRIBUTES:
        valid_df = get_latest_records(valid_df, feed.ids[-1:])
    return valid_df.drop(*PROVENANCE_COLUMNS).withColumn(
        "prop_val_yr", col("prop_val_yr").cast("int")
    )


def build_restated_roll(export: Export, year: int = ROLL_YEAR) -> Roll:
    """Build the latest snapshot of the roll from all deliveries in an export."""
    return Roll(
        RollTables(
            *(
                resolve_restatements(export.parse(feed, PROVENANCE_COLUMNS), feed, year)
                for feed in FEEDS
            )
        )
    )


def apply_restatement(
    existing: DataFrame, restated: DataFrame, feed: Feed
) -> DataFrame:
    """Merge ``resolve_restatements`` output into ``existing``, replacing rows with a matching property or record ID."""
    unchanged = existing
    for key in dict.fromkeys(
        ["prop_id"] if feed == ATTRIBUTES else ["prop_id", feed.ids[-1]]
    ):
        unchanged = join_lookup(
            unchanged, restated.select(key).distinct(), key, "left_anti"
        )
    return _align_to_schema(restated, existing).unionByName(unchanged)


def find_affected_properties(existing: RollTables, incoming: RollTables) -> DataFrame:
    """Return the IDs of all properties whose summary the incoming records could change.

    This includes indirectly affected properties: a record can be filed under a different property
    than its building, and is only included while that property is also a home.
    """

    def get_incoming_tables(key: str) -> list[DataFrame]:
        return [table for table in incoming if key in table.columns]

    def build_id_lookup(key: str, *related_tables: DataFrame) -> DataFrame:
        return materialize_lookup(
            union_all(
                table.select(key)
                for table in (*get_incoming_tables(key), *related_tables)
            ).distinct()
        )

    property_ids = build_id_lookup(
        "prop_id", filter_by_keys(existing.improvements, build_id_lookup("imprv_id"))
    )
    building_ids = build_id_lookup(
        "imprv_id", filter_by_keys(existing.improvements, property_ids)
    )
    detail_ids = build_id_lookup(
        "imprv_det_id",
        *(
            filter_by_keys(existing.attributes, keys)
            for keys in (property_ids, building_ids)
        ),
    )
    parent_building_ids = build_id_lookup(
        "imprv_id",
        *(
            filter_by_keys(existing.details, keys)
            for keys in (property_ids, detail_ids)
        ),
    )
    return build_id_lookup(
        "prop_id", filter_by_keys(existing.improvements, parent_building_ids)
    )


def with_null_provenance(df: DataFrame) -> DataFrame:
    """Add null provenance columns so that certified roll rows rank as older than any delivery."""
    return df.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS delivered_at",
        "CAST(NULL AS string) AS file_name",
        "CAST(NULL AS bigint) AS line_no",
    )


def mark_as_kept(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Align a table's original rows to the schema of ``changes`` and set ``outcome`` to 'kept'."""
    return _align_to_schema(df, changes).withColumn("outcome", lit("kept"))


def _align_to_schema(df: DataFrame, target_df: DataFrame) -> DataFrame:
    source_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(c) if c in source_columns else 'NULL'} AS {sql_type}) AS {quoted(c)}"
            for c, sql_type in target_df.dtypes
        )
    )


def mark_as_inserted(df: DataFrame) -> DataFrame:
    """Mark incoming rows as 'inserted', their default outcome unless they match an existing row."""
    return df.withColumn("outcome", lit("inserted"))


def resolve_upserts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = PROVENANCE_COLUMNS
) -> DataFrame:
    """Return the latest row per key, with ``outcome`` set to 'updated' if it replaces an original row."""
    outcome_expr = "IF(min(outcome) = max(outcome), min(outcome), 'updated')"
    return get_latest_with_aggregates(df, keys, order_by, outcome=outcome_expr)


def get_latest_with_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest row per key, computing the ``aggregates`` columns in SQL over all rows for that key."""
    value_columns = [
        column for column in df.columns if column not in (*keys, *aggregates)
    ]
    return (
        df.groupBy(*keys)
        .agg(
            max_by(struct(*value_columns), struct(*order_by)).alias("_newest"),
            *[expr(sql).alias(name) for name, sql in aggregates.items()],
        )
        .select(*[f"_newest.{c}" if c in value_columns else c for c in df.columns])
    )


def value_versions(states: DataFrame, value: str = "appraised_val") -> DataFrame:
    """Build a versioned history of each property's ``value``, ordered by delivery time.

    ``opens_version`` flags the first row and each change in value. Unchanged rows are retained
    because a late-arriving delivery can fall between two of them.
    """
    window = "OVER (PARTITION BY prop_id ORDER BY delivered_at NULLS FIRST)"
    per_delivery = get_latest_records(
        states, ["prop_id", "delivered_at"], PROVENANCE_COLUMNS[1:]
    )
    flagged = per_delivery.selectExpr(
        "prop_id",
        value,
        *PROVENANCE_COLUMNS,
        f"row_number() {window} = 1 OR NOT ({value} <=> lag({value}) {window}) AS opens_version",
    )
    return flagged.selectExpr(
        "*",
        f"int(count_if(opens_version) {window}) AS version_no",
        f"lead(IF(opens_version, delivered_at, NULL)) IGNORE NULLS {window} AS valid_to",
    )


def find_affected_buildings(
    before: DataFrame, after: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the IDs of buildings that the changed details reference before or after a merge."""
    detail_ids = changes.select("imprv_det_id").distinct()
    detail_to_building = union_all(
        details.select("imprv_det_id", "imprv_id") for details in (before, after)
    )
    return (
        detail_to_building.join(detail_ids, "imprv_det_id", "left_semi")
        .select("imprv_id")
        .distinct()
    )


def compute_floor_summary_changes(
    details: DataFrame, building_ids: DataFrame
) -> DataFrame:
    """Recompute floor summaries for ``building_ids``; ``removed`` flags those with no floor or HVAC records."""
    summaries = floor_summary(
        force_reshuffle(
            filter_by_keys(details, materialize_lookup(building_ids)), "imprv_id"
        )
    )
    return building_ids.join(summaries, "imprv_id", "left").withColumn(
        "removed", isnull("main_area")
    )
