"""Parsers for the utility's CSV files: one readings file per meter group, and the list of groups."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, from_csv, regexp_extract, translate

from parcelwatt.functions.clock import parse_timestamp
from parcelwatt.functions.text import is_blank, parse_number_sql
from parcelwatt.operators.joins import join_lookup
from parcelwatt.operators.ranking import top_n_per_key
from parcelwatt.sources.landing import PROVENANCE_COLUMNS

# Fields may be double-quoted. Anything after the second field is ignored.
_HEADER_PATTERN = r'^("?)-([0-9]+) kWh DateTime\1,("?)-[0-9]+ kWh Value\3(?:,|\z)'
_FIRST_FIELD_PATTERN = r'^("?)([^,"]*)\1(?:,|\z)'
_SECOND_FIELD_PATTERN = r'^[^,]*,("?)([^,"]*)\1(?:,|\z)'


def parse_meter_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-blank data lines into ``spid``, ``ts`` and ``kwh``, with any rejection reason in ``problem``.

    Each file's header identifies its meter group. Records have one more field than the header, so
    fields are extracted by position rather than by name.
    """
    is_header = (col("line_no") == 1) & col("line_text").rlike(_HEADER_PATTERN)
    groups_df = lines_df.filter(is_header).select(
        "file_name",
        regexp_extract("line_text", _HEADER_PATTERN, 2)
        .try_cast("bigint")
        .alias("spid"),
    )
    records_df = join_lookup(
        lines_df.filter(~is_header & ~is_blank("line_text")), groups_df, "file_name"
    )
    parsed_df = records_df.withColumns(
        {
            "ts": parse_timestamp(regexp_extract("line_text", _FIRST_FIELD_PATTERN, 2)),
            "value_text": regexp_extract("line_text", _SECOND_FIELD_PATTERN, 2),
        }
    )
    return parsed_df.selectExpr(
        *PROVENANCE_COLUMNS,
        "line_text",
        "spid",
        "ts",
        f"{parse_number_sql('value_text', 'double')} AS kwh",
        "CASE WHEN spid IS NULL THEN 'no_header' WHEN ts IS NULL THEN 'bad_time' END AS problem",
    )


def split_meter_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split meter file lines into parsed readings and rejected lines."""
    parsed_df = parse_meter_lines(lines_df)
    readings_df = parsed_df.filter("problem IS NULL").selectExpr(
        *PROVENANCE_COLUMNS, "spid", "ts", "year(ts) AS reading_year", "kwh"
    )
    return readings_df, parsed_df.filter("problem IS NOT NULL").select(
        *PROVENANCE_COLUMNS, "line_text", "problem"
    )


def parse_meter_groups(lines_df: DataFrame, rate_class: str = "RES") -> DataFrame:
    """Return the latest ``zip`` and ``n_meters`` listed under ``rate_class`` for each ``spid``."""
    label_pattern = (
        rf"^Total ([0-9]{{5}})_{re.escape(rate_class)} \(([0-9][0-9,]*)\) meters\z"
    )
    fields = from_csv("line_text", "id string, label string", {"escape": '"'})
    groups_df = (
        lines_df.select(*PROVENANCE_COLUMNS, fields.alias("field"))
        .filter(
            col("field.id").rlike(r"^-[0-9]+\z")
            & col("field.label").rlike(label_pattern)
        )
        .select(
            *PROVENANCE_COLUMNS,
            regexp_extract("field.id", "[0-9]+", 0).try_cast("bigint").alias("spid"),
            regexp_extract("field.label", label_pattern, 1).alias("zip"),
            translate(regexp_extract("field.label", label_pattern, 2), ",", "")
            .try_cast("bigint")
            .alias("n_meters"),
        )
    )
    return top_n_per_key(
        groups_df, ["spid"], [desc(c) for c in PROVENANCE_COLUMNS]
    ).drop(*PROVENANCE_COLUMNS)
