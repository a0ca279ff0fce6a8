"""Parsers for unquoted delimited files with a header row."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, get, lpad, split

from parcelwatt.operators.joins import join_lookup

# Columns of the zone-to-county file.
ZONE_COLUMN = "GEOID_ZCTA5_20"
COUNTY_COLUMN = "NAMELSAD_COUNTY_20"


def parse_delimited(
    lines_df: DataFrame, columns: Sequence[str], separator: str
) -> DataFrame:
    """Extract ``columns`` as strings using each file's header. Columns missing from a file are null."""
    fields = split("line_text", re.escape(separator))
    column_indexes = array(
        *[array_position(fields, column).cast("int") - 1 for column in columns]
    )
    headers_df = lines_df.filter("line_no = 1").select(
        "file_name", column_indexes.alias("places")
    )
    records_df = join_lookup(
        lines_df.filter("line_no > 1"), headers_df, "file_name", "inner"
    )
    return records_df.select(
        *[
            get(fields, col("places")[i]).alias(column)
            for i, column in enumerate(columns)
        ]
    )


def parse_zone_counties(lines_df: DataFrame) -> DataFrame:
    """Parse ``zip`` and ``county`` pairs, zero-padding ZIP codes and dropping invalid ones."""
    pairs_df = parse_delimited(lines_df, [ZONE_COLUMN, COUNTY_COLUMN], "|")
    return pairs_df.filter(col(ZONE_COLUMN).rlike(r"^[0-9]{1,5}\z")).select(
        lpad(ZONE_COLUMN, 5, "0").alias("zip"), col(COUNTY_COLUMN).alias("county")
    )
