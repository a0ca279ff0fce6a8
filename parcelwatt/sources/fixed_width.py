"""Layout-driven parsing of fixed-width text into typed columns in a single projection."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelwatt.functions.text import (
    is_blank,
    parse_number_sql,
    quoted,
    clean_amount_sql,
    trim_sql,
)

# Maximum declared digit count for each integer type.
_INTEGER_DIGITS = {"smallint": 4, "int": 9}


@dataclass(frozen=True)
class Field:
    """A fixed-width field. Character positions are 1-based and inclusive."""

    name: str
    start: int
    end: int
    sql_type: str
    repair_amount: bool = False

    def text_sql(self, ascii_bytes: str = "binary(NULL)") -> str:
        """Build SQL that extracts the field from ``line_text``, trims it and optionally cleans the amount.

        A character substring rescans the line from the start for every field. When the line is
        ASCII and ``ascii_bytes`` is provided, the field is sliced directly by byte offset instead.
        """
        substring_args = f"{self.start}, {self.end - self.start + 1}"
        text_expr = trim_sql(
            f"coalesce(string(substring({ascii_bytes}, {substring_args})), substring(line_text, {substring_args}))"
        )
        return clean_amount_sql(text_expr) if self.repair_amount else text_expr

    def value_sql(self, text_expr: str | None = None) -> str:
        """Build SQL that casts ``text_expr`` to the field's type. Empty strings and invalid numbers become null."""
        text_expr = text_expr or self.text_sql()
        if self.sql_type == "string":
            return f"IF({text_expr} = '', NULL, {text_expr})"
        return parse_number_sql(text_expr, self.sql_type)


def to_spark_type(field_name: str, datatype: str) -> str:
    """Map a layout's ``int(n)``, ``numeric(n)`` or text type to a Spark SQL type."""
    type_match = re.fullmatch(r"(int|numeric)\((\d+)\)", datatype)
    if type_match is None:
        return "string"
    if type_match[1] == "numeric":
        return "smallint" if "_yr" in field_name else "double"
    candidate_types = (
        sql_type
        for sql_type, max_digits in _INTEGER_DIGITS.items()
        if int(type_match[2]) <= max_digits
    )
    return next(candidate_types, "bigint")


def read_layouts(layout_df: DataFrame) -> dict[str, list[Field]]:
    """Collect each feed's fields, ordered by position. The layout is schema metadata with one row per field."""
    layouts: dict[str, list[Field]] = {}
    for row in sorted(layout_df.collect(), key=lambda row: row.start_pos):
        name = row.field_name
        sql_type = to_spark_type(name, row.datatype)
        field = Field(
            name, row.start_pos, row.end_pos, sql_type, repair_amount="_val" in name
        )
        layouts.setdefault(row.feed, []).append(field)
    return layouts


def build_fields_from_widths(
    field_specs: Iterable[tuple[str, int, str]],
) -> list[Field]:
    """Build a layout of contiguous fields from (name, width, type) tuples."""
    fields: list[Field] = []
    for name, width, sql_type in field_specs:
        offset = fields[-1].end if fields else 0
        fields.append(Field(name, offset + 1, offset + width, sql_type))
    return fields


def parse_fixed_width(
    lines_df: DataFrame, fields: Sequence[Field], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-blank line into typed columns, followed by ``keep_columns`` from the input."""
    ascii_bytes = (
        "IF(length(line_text) = octet_length(line_text), binary(line_text), NULL)"
    )
    fields_by_name = {quoted(field.name): field for field in fields}
    return (
        lines_df.filter(~is_blank("line_text"))
        .selectExpr("*", f"{ascii_bytes} AS _bytes")
        .selectExpr(
            *[
                f"{f.text_sql('_bytes')} AS {name}"
                for name, f in fields_by_name.items()
            ],
            *keep_columns,
        )
        .selectExpr(
            *[f"{f.value_sql(name)} AS {name}" for name, f in fields_by_name.items()],
            *keep_columns,
        )
    )
