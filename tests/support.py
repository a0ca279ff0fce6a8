"""Test helpers for building small inputs, running SQL in DuckDB, and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelwatt.sources.schemas import SCHEMAS

# Maps DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def store(
    data_dir, name: str, rows, schema: str | None = None, part: str | None = None
) -> str:
    """Write tuples to the Parquet table ``name``, as a single file or as the file ``part`` in its directory."""
    path = Path(data_dir) / f"{name}.parquet"
    path = path / f"{part}.parquet" if part else path
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema or name, rows), path)
    return str(data_dir)


def make_landing_rows(
    file_name: str, feed: str, delivered_at: str, lines
) -> list[tuple]:
    """Build the ``landing_lines`` rows for one file."""
    return [
        (file_name, line_no, feed, at(delivered_at), text)
        for line_no, text in enumerate(lines, 1)
    ]


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(name, name)
            for name in (str(dtype).lower() for dtype in expected.types)
        ]
        assert result.dtypes == list(
            zip(expected.columns, types, strict=True)
        ), f"{result.dtypes} instead of {types}"
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def final_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_metric_values(rows: DataFrame, operator: str, metric: str) -> list[int]:
    """Run the query and return the value of ``metric`` for each ``operator`` node in the executed plan."""
    rows.collect()
    values = []
    nodes = [rows._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        if name == operator:
            values.append(node.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [children.apply(i) for i in range(children.size())]
    return values


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        round(value, 6) for value in row if isinstance(value, float)
    ]
