"""Incrementally update the building table from a stream of supplement lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from parcelwatt.defaults import ROLL_YEAR
from parcelwatt.operators.supplements import (
    get_latest_with_aggregates,
    split_changes,
    with_null_provenance,
)
from parcelwatt.sources.exports import IMPROVEMENTS, Export
from parcelwatt.sources.fixed_width import Field
from parcelwatt.sources.landing import PROVENANCE_COLUMNS
from parcelwatt.storage.merge_table import partition_by_id_range
from parcelwatt.streaming.sink import TableSink

BUILDING_COLUMNS = (
    "imprv_id",
    "prop_id",
    "imprv_type_desc",
    "imprv_state_cd",
    "imprv_homesite",
    "imprv_homesite_pct",
    "imprv_val",
)


def initial_buildings(improvements_df: DataFrame) -> DataFrame:
    """Build the initial table from the roll, with zero changes and null provenance that sorts before any delivery."""
    buildings_df = improvements_df.select(*BUILDING_COLUMNS).distinct()
    return with_null_provenance(buildings_df).selectExpr("*", "0L AS n_changes")


def buildings_sink(
    folder: str, layouts: Mapping[str, Sequence[Field]], year: int = ROLL_YEAR
) -> TableSink:
    """Create a sink that maintains the latest record and change count for each building."""

    def parse_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        records_df = Export(lines_df, layouts).parse(
            IMPROVEMENTS, [*PROVENANCE_COLUMNS, "line_text"]
        )
        return split_changes(records_df, IMPROVEMENTS, year)

    def merge_records(df: DataFrame) -> DataFrame:
        return get_latest_with_aggregates(
            df, ["imprv_id"], PROVENANCE_COLUMNS, n_changes="sum(n_changes)"
        )

    def get_changes(lines_df: DataFrame) -> DataFrame:
        valid_df, _ = parse_lines(lines_df)
        return merge_records(
            valid_df.selectExpr(
                *BUILDING_COLUMNS, *PROVENANCE_COLUMNS, "1L AS n_changes"
            )
        )

    def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
        _, rejected_df = parse_lines(lines_df)
        return rejected_df.select(*PROVENANCE_COLUMNS, "line_text", "problem")

    return TableSink(
        folder,
        ["imprv_id"],
        partition_by_id_range("imprv_id"),
        get_changes,
        merge_records,
        get_rejected_lines,
    )
