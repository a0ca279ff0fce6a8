"""Weighted sums of many time series, computed as a sparse weight matrix times a matrix of readings.

A plain join would produce one row per weight and timestamp, fanning out each reading by the number
of ZIPs that use its profile. Instead, weights are partitioned by ZIP and archetype into bands of
bounded size, and readings are hash-partitioned by timestamp into slots, whose count scales with
the data volume. Each task processes one tile (a band and a slot): it holds the band in memory,
streams the slot's readings in timestamp order, and emits only sums. The intermediate product is
never stored or shuffled. Weights, readings and partial sums are shuffled and sorted in bundles.
"""

import math
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, asc_nulls_first, expr, struct
from pyspark.sql.types import StructType

from parcelwatt.operators.bundles import (
    bundle_batches,
    bundle_schema,
    bundle_rows,
    coalesce_batches,
    split_batches,
    unbundle,
)
from parcelwatt.operators.joins import materialize_lookup, broadcast_if_small, union_all
from parcelwatt.session import get_full_parallelism

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEIGHTS_PER_BAND = 1_000_000
# Weights are replicated to every slot, so a tile should have many more readings than weights.
READINGS_PER_TILE = 8_000_000
# Small inputs are still parallelized across the available cores, up to this limit.
_MAX_SPARE_SLOTS = 128
_TERMS_PER_CHUNK = 1 << 16

Batches = Iterator[pa.RecordBatch]


class Tiling(NamedTuple):
    """Partition counts along the key, archetype and time dimensions."""

    key_parts: int
    archetype_parts: int
    slots: int

    @classmethod
    def choose(
        cls, n_bands: int, n_keys: int, n_archetypes: int, n_readings: int, n_cores: int
    ) -> "Tiling":
        """Choose partition counts that minimize shuffle volume.

        Each reading is shuffled once per key partition, and each sum once per archetype partition.
        The total is smallest when the two partition counts are in the ratio of keys to archetypes.
        """
        key_parts = min(
            n_bands, max(1, round(math.sqrt(n_bands * n_keys / n_archetypes)))
        )
        archetype_parts = math.ceil(n_bands / key_parts)
        min_slots = math.ceil(n_readings / archetype_parts / READINGS_PER_TILE)
        return cls(
            key_parts,
            archetype_parts,
            max(min_slots, math.ceil(min(n_cores, _MAX_SPARE_SLOTS) / n_bands)),
        )


def compute_weighted_sums(
    weights: DataFrame,
    n_weights: int,
    readings: DataFrame,
    band_size: int = WEIGHTS_PER_BAND,
) -> DataFrame:
    """Return weighted sums per key and timestamp where any of the key's archetypes has a row in ``readings``.

    ``weights`` is a materialized table of ``n_weights`` rows: a string key such as ``zip``, ``bldg_id``
    and integer weight columns. For each weight column ``w``, the result has ``w_kwh``, the sum of
    weight times kWh, and ``w_covered``, the sum of the weights whose archetype has a non-null reading.
    """
    return _compute_tiled_sums(weights, n_weights, readings, band_size)


def compute_weighted_peaks(
    weights: DataFrame,
    n_weights: int,
    readings: DataFrame,
    decimals: int,
    band_size: int = WEIGHTS_PER_BAND,
) -> DataFrame:
    """Return ``total_kwh``, ``peak_ts`` and ``peak_kwh`` per key for a single weight column.

    Sums are defined as in ``compute_weighted_sums``. The peak is the largest sum after rounding to
    ``decimals``, with ties broken by earliest timestamp; ``peak_kwh`` itself is not rounded. Sums that
    cannot be the peak are pruned in the task that finalizes them, so they are never shuffled.
    """
    key, weight_column = weights.drop("bldg_id").columns
    candidates = _compute_tiled_sums(
        weights,
        n_weights,
        readings,
        band_size,
        lambda sums: _find_peak_candidates(
            sums, f"{weight_column}_kwh", margin=2 * 10.0**-decimals
        ),
        "zip string, ts timestamp_ntz, kwh double, total double",
    )
    peak = F.min(struct(-F.round("kwh", decimals), "ts", "kwh"))
    return candidates.groupBy(key).agg(
        F.sum("total").alias("total_kwh"),
        peak["ts"].alias("peak_ts"),
        peak["kwh"].alias("peak_kwh"),
    )


def _compute_tiled_sums(
    weights: DataFrame,
    n_weights: int,
    readings: DataFrame,
    band_size: int,
    postprocess: Callable[[Batches], Batches] = iter,
    output_schema: str | None = None,
) -> DataFrame:
    """Compute weighted sums by tile and apply ``postprocess`` to each partition's final sums."""
    key, *weight_columns = weights.drop("bldg_id").columns
    weights = weights.withColumnRenamed(key, "zip")
    n_bands = max(1, math.ceil(n_weights / band_size))
    cardinalities = (
        weights.agg(*map(approx_count_distinct, ("zip", "bldg_id"))).first()
        if n_bands > 1
        else (1, 1)
    )
    tiling = Tiling.choose(
        n_bands,
        *cardinalities,
        readings.count(),
        get_full_parallelism(weights.sparkSession),
    )
    n_bands = tiling.key_parts * tiling.archetype_parts
    n_slots = tiling.slots

    banded_weights = _assign_bands(weights, tiling)
    band_lookup = banded_weights.select("bldg_id", "band").distinct()
    # Even a large weight table may have few archetypes, in which case the join need not shuffle the readings.
    band_lookup = (
        materialize_lookup(band_lookup)
        if n_bands > 1
        else broadcast_if_small(band_lookup, n_weights)
    )
    banded_readings = (
        readings.filter("ts IS NOT NULL")
        .join(band_lookup, "bldg_id")
        .select("bldg_id", "ts", "kwh", "band")
    )
    tiles = union_all(
        [
            bundle_rows(banded_weights, "band").selectExpr(
                "*", f"explode(sequence(0, {n_slots - 1})) AS slot"
            ),
            bundle_rows(banded_readings, "band", "ts").selectExpr(
                "*", f"pmod(hash(ts), {n_slots}) AS slot"
            ),
        ]
    )
    tiles = _partition_by_band_and_slot(tiles, n_bands, n_slots)
    sum_columns_ddl = ", ".join(
        f"{name}_kwh double, {name}_covered bigint" for name in weight_columns
    )
    schema = StructType.fromDDL(f"zip string, ts timestamp_ntz, {sum_columns_ddl}")
    if tiling.archetype_parts == 1:
        sums = tiles.mapInArrow(
            lambda tile: postprocess(_sum_tile(tile, weight_columns)),
            output_schema or schema,
        )
        return sums.withColumnRenamed("zip", key)

    # A partial sum with its key is about twice the size of a reading.
    n_slots *= 2 * tiling.archetype_parts
    partial_sums = tiles.mapInArrow(
        lambda tile: bundle_batches(_sum_tile(tile, weight_columns), ["ts"]),
        bundle_schema(schema, ["ts"]),
    )
    partial_sums = partial_sums.selectExpr(
        "*",
        f"pmod(xxhash64(zip[0]), {tiling.key_parts}) AS band",
        f"pmod(hash(ts), {n_slots}) AS slot",
    )
    return (
        _partition_by_band_and_slot(partial_sums, tiling.key_parts, n_slots)
        .mapInArrow(
            lambda tile: postprocess(_add_partial_sums(tile)), output_schema or schema
        )
        .withColumnRenamed("zip", key)
    )


def _partition_by_band_and_slot(df: DataFrame, n_bands: int, n_slots: int) -> DataFrame:
    """Repartition to one partition per ``band`` and ``slot``, sorted by ``ts`` with nulls first."""
    return (
        df.repartitionById(n_bands * n_slots, expr(f"int(band * {n_slots} + slot)"))
        .drop("band", "slot")
        .sortWithinPartitions(asc_nulls_first("ts"))
    )


def _assign_bands(weights: DataFrame, tiling: Tiling) -> DataFrame:
    """Add a hash-based ``band``. A key has at most one weight per archetype, regardless of its home count."""
    key_part = f"pmod(xxhash64(zip), {tiling.key_parts})"
    archetype_part = f"pmod(xxhash64(bldg_id), {tiling.archetype_parts})"
    return weights.withColumn(
        "band", expr(f"int({key_part} * {tiling.archetype_parts} + {archetype_part})")
    )


def _sum_tile(tile: Batches, weight_columns: list[str]) -> Batches:
    """Compute a tile's weighted sums per timestamp. Weight rows have a null ``ts`` and must come first."""
    band = None
    for table in _rebatch_by_timestamp(split_batches(tile, "bldg_id")):
        n_weight_bundles = table["ts"].null_count
        band = band or _Band(
            unbundle(
                table.slice(0, n_weight_bundles),
                [],
                ["zip", "bldg_id", *weight_columns],
            ),
            weight_columns,
        )
        if len(table) > n_weight_bundles:
            yield from band.sums(
                unbundle(table.slice(n_weight_bundles), ["ts"], ["bldg_id", "kwh"])
            )


def _add_partial_sums(tile: Batches) -> Batches:
    """Merge the partial sums from all archetype partitions by key and timestamp."""
    for table in _rebatch_by_timestamp(split_batches(tile, "zip")):
        value_columns = table.column_names[2:]
        groups = unbundle(table, ["ts"], ["zip", *value_columns]).group_by(
            ["zip", "ts"], use_threads=False
        )
        sums = groups.aggregate([(name, "sum") for name in value_columns])
        yield from sums.rename_columns(
            {f"{name}_sum": name for name in value_columns}
        ).select(table.column_names).to_batches()


def _find_peak_candidates(sums: Batches, column: str, margin: float) -> Batches:
    """Yield the sums within ``margin`` of their key's maximum, keeping the earliest row per value.

    Summing ``total`` over a key's output rows gives the total of all its sums, including pruned ones.
    """
    candidates = []
    for batch in coalesce_batches(sums):
        incoming = pa.record_batch(
            {
                "zip": batch["zip"],
                "ts": batch["ts"],
                "kwh": batch[column],
                "total": batch[column],
            }
        )
        combined = pa.concat_batches([*candidates, incoming])
        key_idx = combined["zip"].dictionary_encode().indices.to_numpy()
        kwh = combined["kwh"].to_numpy()
        totals = np.bincount(key_idx, combined["total"].to_numpy())
        max_kwh = np.full(len(totals), -np.inf)
        np.maximum.at(max_kwh, key_idx, kwh)
        candidate_idx = np.flatnonzero(~(kwh < max_kwh[key_idx] - margin))
        candidate_idx = candidate_idx[
            np.lexsort(
                (
                    combined["ts"].to_numpy()[candidate_idx],
                    kwh[candidate_idx],
                    key_idx[candidate_idx],
                )
            )
        ]
        is_new_key = np.diff(key_idx[candidate_idx], prepend=-1) != 0
        is_new_value = is_new_key | (np.diff(kwh[candidate_idx], prepend=0) != 0)
        total_column = pa.array(
            np.where(is_new_key, totals[key_idx[candidate_idx]], 0)[is_new_value]
        )
        candidates = [
            combined.drop_columns(["total"])
            .take(candidate_idx[is_new_value])
            .append_column("total", total_column)
        ]
    yield from candidates


def _rebatch_by_timestamp(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``ts`` so that no timestamp is split across output tables."""
    buffer, buffered_ts = [], None
    for batch in batches:
        timestamps = batch["ts"].to_numpy(zero_copy_only=False).view(np.int64)
        if timestamps[-1] != buffered_ts:
            split_idx = np.searchsorted(timestamps, timestamps[-1])
            if buffer or split_idx:
                yield pa.Table.from_batches([*buffer, batch.slice(0, split_idx)])
            buffer = []
            buffered_ts = timestamps[-1]
            batch = batch.slice(split_idx)
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


class _Band:
    """One band of the sparse weight matrix, indexed by archetype for per-reading lookups."""

    def __init__(self, table: pa.Table, weight_columns: list[str]):
        table = table.sort_by("bldg_id")
        encoded_zips = table["zip"].combine_chunks().dictionary_encode()
        self.zips = encoded_zips.dictionary
        self.zip_no = encoded_zips.indices.to_numpy()
        self.bldg_ids, self.first, self.uses = np.unique(
            table["bldg_id"], return_index=True, return_counts=True
        )
        self.weights = {
            name: table[name].to_numpy().astype(np.float64) for name in weight_columns
        }

    def sums(self, readings: pa.Table) -> Batches:
        """Yield weighted sums in chunks of timestamps, adding archetypes in a fixed order for determinism."""
        archetype_idx = np.searchsorted(self.bldg_ids, readings["bldg_id"])
        timestamps, ts_idx = np.unique(readings["ts"], return_inverse=True)
        order = np.argsort(ts_idx * len(self.bldg_ids) + archetype_idx, kind="stable")
        archetype_idx = archetype_idx[order]
        kwh = readings["kwh"].to_numpy()[order]
        cumulative_terms = np.cumsum(np.bincount(ts_idx, self.uses[archetype_idx]))
        chunk_boundaries = (
            np.flatnonzero(np.diff(cumulative_terms // _TERMS_PER_CHUNK)) + 1
        )
        for start, end in pairwise([0, *chunk_boundaries, len(timestamps)]):
            chunk = slice(*np.searchsorted(ts_idx, [start, end]))
            yield self._multiply(
                timestamps[start:end],
                ts_idx[chunk] - start,
                archetype_idx[chunk],
                kwh[chunk],
            )

    def _multiply(
        self,
        timestamps: np.ndarray,
        ts_idx: np.ndarray,
        archetype_idx: np.ndarray,
        kwh: np.ndarray,
    ) -> pa.RecordBatch:
        fanout = self.uses[archetype_idx]
        weight_idx = np.repeat(
            self.first[archetype_idx] - (np.cumsum(fanout) - fanout), fanout
        ) + np.arange(fanout.sum())
        cell_idx = np.repeat(ts_idx * len(self.zips), fanout) + self.zip_no[weight_idx]
        n_cells = len(timestamps) * len(self.zips)
        # When few archetypes share a timestamp, the output is sparse, so skip empty (timestamp, ZIP) cells.
        cells, cell_idx = (
            (np.arange(n_cells), cell_idx)
            if n_cells <= len(cell_idx)
            else np.unique_inverse(cell_idx)
        )

        def sum_by_cell(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(cell_idx, values, len(cells))

        expanded_kwh = np.repeat(np.nan_to_num(kwh), fanout)
        has_reading = np.repeat(~np.isnan(kwh), fanout)
        columns = {
            "zip": self.zips.take(cells % len(self.zips)),
            "ts": timestamps[cells // len(self.zips)],
        }
        for name, all_weights in self.weights.items():
            weights = all_weights[weight_idx]
            columns[f"{name}_kwh"] = sum_by_cell(weights * expanded_kwh)
            columns[f"{name}_covered"] = sum_by_cell(weights * has_reading).astype(
                np.int64
            )
        return pa.record_batch(columns).filter(sum_by_cell(None) > 0)
