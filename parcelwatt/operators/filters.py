"""Row filters that support Parquet predicate pushdown, and projections that tolerate missing columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    explode,
    expr,
    when,
)

from parcelwatt.functions.text import quoted
from parcelwatt.session import create_local_dataframe

Labels = str | Sequence[str] | None


def normalize_labels(labels: Labels, field_name: str) -> list[str]:
    """One string or a list of strings as a list; nothing or an empty string as an empty one."""
    if labels is None:
        return []
    if isinstance(labels, str):
        return [labels] if labels else []
    if not isinstance(labels, list | tuple) or any(
        not isinstance(x, str) for x in labels
    ):
        raise ValueError(
            f"Give {field_name} as one string or a list of strings, not {labels!r}"
        )
    return list(labels)


def filter_labels(df: DataFrame, column: str, labels: Labels) -> DataFrame:
    """Return the rows where ``column`` exactly matches one of ``labels``, or all rows if none are given."""
    allowed_labels = normalize_labels(labels, column)
    return df.filter(col(column).isin(allowed_labels)) if allowed_labels else df


def lookup_by_key(df: DataFrame, key: str, ids: int | Iterable[int]) -> DataFrame:
    """Return the rows where ``key`` matches the given ID or IDs."""
    return df.filter(col(key).isin(list(ids) if isinstance(ids, Iterable) else [ids]))


def filter_by_large_key_list(df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Filter like ``lookup_by_key`` when the key list is too large to inline in the query plan.

    Uses a broadcast semi join and pushes the list's min/max range down to the scan.
    """
    if not values:
        return df.filter("false")
    keys_df = create_local_dataframe(
        df.sparkSession, zip(values), df.select(key).schema
    )
    in_range = df.filter(col(key).between(min(values), max(values)))
    return in_range.join(broadcast(keys_df), key, "left_semi").selectExpr(
        *map(quoted, df.columns)
    )


def matching_condition_names(conditions: Mapping[str, Column | str]) -> Column:
    """Build an array column with the names of the conditions (Columns or SQL strings) that a row satisfies."""
    predicates = {
        name: expr(c) if isinstance(c, str) else c for name, c in conditions.items()
    }
    names = array(*[when(predicate, name) for name, predicate in predicates.items()])
    return array_compact(names.cast("array<string>"))


def tag_matches(
    df: DataFrame, conditions: Mapping[str, Column | str], tag_column: str
) -> DataFrame:
    """Emit each row once per matching condition in a single scan, with the condition name in ``tag_column``."""
    return df.select(
        explode(matching_condition_names(conditions)).alias(tag_column), "*"
    )


def select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are missing from ``df``."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[quoted(column) for column in columns if column in existing_columns]
    )


def page(
    df: DataFrame, start: int, size: int, position_column: str = "sort_pos"
) -> DataFrame:
    """Return up to ``size`` rows from row ``start``, using the 1-based row numbers in ``position_column``."""
    return df.filter(col(position_column).between(start, start + size - 1))


def get_first_rows(
    df: DataFrame, n: int, position_column: str = "sort_pos"
) -> DataFrame:
    return page(df, 1, n, position_column)


def get_nth_row(df: DataFrame, n: int, position_column: str = "sort_pos") -> DataFrame:
    return page(df, n, 1, position_column)
