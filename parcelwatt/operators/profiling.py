"""Data profiling: value domains, duplicate keys, sparse and constant columns, and type downcasting.

Each profile runs as a single aggregation, so it scans the table once regardless of column count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from parcelwatt.functions.text import literal, quoted
from parcelwatt.operators.joins import union_all
from parcelwatt.operators.ranking import number_rows

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
FLOAT_TYPES = ("float", "double")
# 2**15 registers give a standard error of about 0.6 percent.
SKETCH_BITS = 15


def profile_columns(
    df: DataFrame, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row per column, with its ``column_name`` and its SQL aggregates from ``metrics``."""
    struct_exprs = [
        f"named_struct('column_name', {literal(column)}, "
        + ", ".join(f"'{name}', {sql}" for name, sql in aggregates.items())
        + ")"
        for column, aggregates in metrics.items()
    ]
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS columns").selectExpr(
        "inline(columns)"
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count."""
    metrics = {
        column: {
            "column_pos": str(position),
            "type_name": literal(dtype),
            "n_rows": "count(*)",
            "n_filled": f"count({quoted(column)})",
        }
        for position, (column, dtype) in enumerate(df.dtypes, 1)
    }
    return profile_columns(df, metrics)


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct non-null count with a HyperLogLog sketch."""

    def build_metrics(c: str) -> dict[str, str]:
        sketch = f"hll_sketch_agg(IF({c} IS NULL, NULL, xxhash64({c})), {SKETCH_BITS})"
        return {
            "n_rows": "count(*)",
            "n_filled": f"count({c})",
            "approx_distinct": f"hll_sketch_estimate({sketch})",
        }

    return profile_columns(
        df, {column: build_metrics(quoted(column)) for column in df.columns}
    )


def profile_variation(df: DataFrame, always_keep: Sequence[str] = ()) -> DataFrame:
    """Whether each column has two different non-null values, and so is worth keeping."""

    def build_metrics(column: str) -> dict[str, str]:
        c = quoted(column)
        varies_expr = f"coalesce(min({c}) < max({c}), false)"
        keep_expr = "true" if column in always_keep else varies_expr
        return {"n_filled": f"count({c})", "varies": varies_expr, "kept": keep_expr}

    return profile_columns(df, {column: build_metrics(column) for column in df.columns})


def drop_constant_columns(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Drop the columns that ``profile_variation`` did not flag as ``kept``, preserving column order."""
    return df.drop(*[row.column_name for row in profile.filter("NOT kept").collect()])


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Return each numeric column's range and the narrowest type that stores its values losslessly."""

    def build_metrics(c: str, dtype: str) -> dict[str, str]:
        is_integral = f"bool_and({c} = rint({c}))" if dtype in FLOAT_TYPES else "true"
        integer_cases = " ".join(
            f"WHEN {is_integral} AND min({c}) >= {-(2 ** (bits - 1))} AND max({c}) < {2 ** (bits - 1)}"
            f" THEN '{name}'"
            for name, bits in INTEGER_BITS.items()
        )
        narrow_type = f"""CASE WHEN count({c}) = 0 THEN 'tinyint' {integer_cases}
            WHEN bool_and(double(float({c})) = {c}) THEN 'float' ELSE 'double' END"""
        return {
            "n_filled": f"count({c})",
            "min_value": f"double(min({c}))",
            "max_value": f"double(max({c}))",
            "narrow_type": narrow_type,
        }

    numeric_columns = [
        (c, dtype) for c, dtype in df.dtypes if dtype in (*INTEGER_BITS, *FLOAT_TYPES)
    ]
    return profile_columns(
        df, {c: build_metrics(quoted(c), dtype) for c, dtype in numeric_columns}
    )


def downcast_numeric_columns(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast each numeric column to the type inferred by ``profile_numeric_columns``."""
    target_types = {row.column_name: row.narrow_type for row in profile.collect()}
    return df.withColumns(
        {c: col(quoted(c)).cast(dtype) for c, dtype in target_types.items()}
    )


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicates on ``keys``. Null counts as a key value."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("n"))
        .selectExpr(
            "coalesce(sum(n), 0) AS n_rows",
            "count(*) AS n_keys",
            "coalesce(sum(n - 1), 0) AS surplus_rows",
            "count_if(n > 1) AS repeated_keys",
            "coalesce(max(n), 0) AS max_rows",
        )
    )


def count_domain_values(df: DataFrame) -> DataFrame:
    """Count rows per ``domain_value`` in each ``domain_name``, numbering values in order, nulls last."""
    value_counts = df.groupBy("domain_name", "domain_value").agg(
        count("*").alias("n_rows")
    )
    numbered = number_rows(
        value_counts, ["domain_name"], [asc_nulls_last("domain_value")], "sort_pos"
    )
    return numbered.select("domain_name", "sort_pos", "domain_value", "n_rows")


def union_with_labels(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the tables, recording each row's source table name in ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
