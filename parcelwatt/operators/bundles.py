"""Pack narrow rows into bundles (single rows of arrays) to reduce shuffle and sort overhead.

In a shuffle or sort, a row of a few numbers takes several times the space of its values, and per-row
overhead dominates the runtime. A bundle stores its keys once and every other column as an array.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BUNDLE = 4096
_ROWS_AT_ONCE = 1 << 19
_ROWS_PER_PIECE = 1 << 16


def bundle_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Bundle rows by ``keys`` without a shuffle. Keys must be non-null numeric or temporal values."""
    return df.mapInArrow(
        lambda batches: bundle_batches(batches, keys), bundle_schema(df.schema, keys)
    )


def bundle_schema(schema: StructType, keys: Sequence[str]) -> StructType:
    return StructType(
        [
            StructField(f.name, f.dataType if f.name in keys else ArrayType(f.dataType))
            for f in schema
        ]
    )


def bundle_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Bundle rows in bounded-size batches, so one key may span several bundles."""
    for batch in coalesce_batches(batches):
        group_ids = np.zeros(len(batch), np.int64)
        for key in keys:
            encoded = batch[key].dictionary_encode()
            group_ids = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
        )
        is_first = np.diff(group_ids[order], prepend=-1) != 0
        is_first[::ROWS_PER_BUNDLE] = True
        offsets = np.append(np.flatnonzero(is_first), len(batch)).astype(np.int32)
        columns = [
            (
                values.take(order[is_first])
                if name in keys
                else pa.ListArray.from_arrays(offsets, values.take(order))
            )
            for name, values in zip(batch.column_names, batch.columns, strict=True)
        ]
        yield pa.record_batch(columns, batch.column_names)


def unbundle(
    bundles: pa.Table, keys: Sequence[str], columns: Sequence[str]
) -> pa.Table:
    """Explode ``bundles`` back into rows, preserving bundle order."""
    parent_ids = pc.list_parent_indices(bundles[columns[0]])
    return pa.table(
        {k: bundles[k].take(parent_ids) for k in keys}
        | {c: pc.list_flatten(bundles[c]) for c in columns}
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches of bundles to limit their exploded row count, measured on the array ``column``."""
    for batch in batches:
        split_points = (
            np.flatnonzero(
                np.diff(batch[column].offsets.to_numpy()[:-1] // _ROWS_PER_PIECE)
            )
            + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into larger, non-empty batches of bounded size."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _ROWS_AT_ONCE:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)
