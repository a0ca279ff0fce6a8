"""Definitions and readers for the four fixed-width feeds of an appraisal export."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from parcelwatt.sources.fixed_width import (
    Field,
    build_fields_from_widths,
    parse_fixed_width,
    read_layouts,
)
from parcelwatt.sources.landing import filter_by_feeds, read_lines
from parcelwatt.storage.parquet import read_table


@dataclass(frozen=True)
class Feed:
    """An export file format with its target table and required ID columns."""

    name: str
    table: str
    ids: tuple[str, ...]


PROPERTIES = Feed("PROP", "roll_properties", ("prop_id",))
IMPROVEMENTS = Feed("IMP_INFO", "roll_improvements", ("prop_id", "imprv_id"))
DETAILS = Feed("IMP_DET", "roll_details", ("prop_id", "imprv_id", "imprv_det_id"))
ATTRIBUTES = Feed("IMP_ATR", "roll_attributes", ("prop_id", "imprv_id", "imprv_det_id"))
FEEDS = (PROPERTIES, IMPROVEMENTS, DETAILS, ATTRIBUTES)

# The details feed is not in the layout table, so its field names, widths and types are defined here.
DETAIL_FIELDS = build_fields_from_widths(
    [
        ("prop_id", 12, "bigint"),
        ("prop_val_yr", 4, "int"),
        ("imprv_id", 12, "bigint"),
        ("imprv_det_id", 12, "bigint"),
        ("imprv_det_type_cd", 10, "string"),
        ("imprv_det_type_desc", 25, "string"),
        ("imprv_det_class_cd", 10, "string"),
        ("yr_built", 4, "int"),
        ("depreciation_yr", 4, "int"),
        ("imprv_det_area", 15, "bigint"),
        ("imprv_det_val", 14, "bigint"),
    ]
)

# Fields that are never stored.
UNUSED_FIELDS = ("filler", "mineral_lease_name", "mineral_lease_operator")
# Name patterns for owner, agent and tax-detail fields, which are stored only on request.
# The patterns exclude the energy, pollution control and solar power exemptions.
OPTIONAL_NAME_PARTS = (
    "sup_",
    "flag",
    "mineral",
    "ag_",
    "rendition_",
    "timber_",
    "_agent_",
    "py_",
    "jan1_",
    "appr_",
    "ex_",
    "mortgage_",
    "(?<!co|en|so|pc)_exempt",
    "qualify_yr",
    "_prorate",
)


def is_optional(field_name: str) -> bool:
    return any(re.search(pattern, field_name) for pattern in OPTIONAL_NAME_PARTS)


@dataclass(frozen=True)
class Export:
    """Raw export lines and the layouts used to parse them."""

    lines: DataFrame
    layouts: Mapping[str, Sequence[Field]]

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, *feeds: Feed, **read_options
    ) -> Self:
        """Read ``feeds`` (all four by default) from ``data_dir``, passing ``read_options`` to ``read_lines``."""
        feeds = feeds or FEEDS
        lines_df = read_lines(
            spark, data_dir, *[feed.name for feed in feeds], **read_options
        )
        return cls(lines_df, load_export_layouts(spark, data_dir, feeds))

    def fields(self, feed: Feed, all_fields: bool = False) -> list[Field]:
        """Return the fields to store for ``feed``, ordered by position."""
        fields = [
            field
            for field in self.layouts[feed.name]
            if field.name not in UNUSED_FIELDS
        ]
        if feed == PROPERTIES and not all_fields:
            return [field for field in fields if not is_optional(field.name)]
        return fields

    def parse(
        self, feed: Feed, keep_columns: Sequence[str] = (), all_fields: bool = False
    ) -> DataFrame:
        """Parse the lines of ``feed`` into typed records, passing through ``keep_columns``."""
        return parse_fixed_width(
            filter_by_feeds(self.lines, feed.name),
            self.fields(feed, all_fields),
            keep_columns,
        )


def load_export_layouts(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> dict[str, list[Field]]:
    """Load the layouts for ``feeds``, reading the layout table only if one of them needs it."""
    layouts = {DETAILS.name: DETAIL_FIELDS}
    if any(feed != DETAILS for feed in feeds):
        layouts = read_layouts(read_table(spark, data_dir, "export_layout")) | layouts
    missing_feeds = [feed.name for feed in feeds if feed.name not in layouts]
    if missing_feeds:
        raise ValueError(f"export_layout has no fields for {', '.join(missing_feeds)}")
    return layouts
