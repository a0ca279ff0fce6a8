"""A merge-on-read Parquet table that supports upserts without a rewrite on every commit."""

import json
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from parcelwatt.session import create_local_dataframe
from parcelwatt.storage.folders import (
    create_marker,
    exists,
    list_numbered_entries,
    read_text,
    size_in_bytes,
    write_text,
)
from parcelwatt.storage.parquet import is_complete, write_parquet

MergeFunction = Callable[[DataFrame], DataFrame]

# Compaction thresholds: the number of change sets, or their size relative to the affected partitions.
MAX_CHANGE_SETS = 32
MAX_CHANGED_SHARE = 0.1
MAX_PARTITIONS = 4096
IDS_PER_PARTITION = 1 << 20


def partition_by_id_range(column: str) -> str:
    """Return a SQL partition expression that groups IDs into contiguous ranges."""
    return f"{column} DIV {IDS_PER_PARTITION}"


def partition_by_month(column: str) -> str:
    return f"year({column}) * 12 + month({column})"


class _TableState(NamedTuple):
    """The latest snapshot, subsequent change sets, and a map of partition ID to snapshot version."""

    snapshot: int | None
    change_sets: list[int]
    partitions: dict[int, int]
    schema: StructType | None


class MergeTable:
    """A table stored as compacted partitions plus the versioned change sets committed after them.

    ``fold`` merges existing and changed rows that share ``keys``. It must preserve its input columns
    and give the same result when applied incrementally. ``partitioning`` is an integer SQL expression
    that depends only on ``keys``; it must not change over the table's lifetime.

    Each commit writes a new directory that becomes visible only once complete, so an interrupted job
    leaves the previous version intact. A snapshot contains only the changed partitions, plus a manifest
    that locates the rest. Superseded directories are retained for active readers. Concurrent writers
    are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold: MergeFunction,
        partitioning: str,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.fold = fold
        self._partition = expr(
            f"int(pmod(coalesce({partitioning}, 0), {MAX_PARTITIONS}))"
        )

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table does not exist yet."""
        state = self._state()
        return max(state.change_sets, default=state.snapshot)

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as version 0, unless the table already exists."""
        if self.version() is None:
            self._write_snapshot(df, 0, {})

    def append(self, changes: DataFrame, version: int | None = None) -> None:
        """Commit a change set, skipping it as a replay if the table has already reached ``version``."""
        state = self._state()
        latest_version = max(state.change_sets, default=state.snapshot or 0)
        if version is not None and version <= latest_version:
            return
        write_parquet(changes, self._changes_path(version or latest_version + 1))
        if len(state.change_sets) + 1 >= MAX_CHANGE_SETS:
            self.compact()

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Commit a change set, and compact the affected partitions if a threshold is reached."""
        self.append(changes, version)
        self.compact(MAX_CHANGED_SHARE)

    def read(self) -> DataFrame:
        """Read the latest committed version. Unchanged partitions are scanned without merging."""
        state = self._state()
        if state.snapshot is None and not state.change_sets:
            raise FileNotFoundError(f"No complete version of a table in {self.path}")
        if not state.change_sets:
            return self._stored(state, state.partitions)
        affected_partitions, merged_df = self._merged(state)
        if state.snapshot is None:
            return merged_df
        return self._stored(
            state, state.partitions.keys() - affected_partitions
        ).unionByName(merged_df)

    def merge(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` to ``existing_df``. Only rows whose keys appear in ``changes`` are passed to ``fold``."""
        changed_keys_df = changes.select(self.keys).distinct()
        unmatched_df = existing_df.join(changed_keys_df, self.keys, "left_anti")
        matched_df = existing_df.join(changed_keys_df, self.keys, "left_semi")
        return unmatched_df.unionByName(
            self.fold(matched_df.unionByName(changes))
        ).select(existing_df.columns)

    def compact(self, min_changed_share: float = 0) -> None:
        """Merge change sets into the affected partitions if they total at least ``min_changed_share`` of their size."""
        state = self._state()
        if not state.change_sets:
            return
        affected_partitions, merged_df = self._merged(state)
        partition_bytes = sum(
            size_in_bytes(self.spark, path)
            for path in self._partition_paths(state, affected_partitions)
        )
        change_bytes = sum(
            size_in_bytes(self.spark, self._changes_path(n)) for n in state.change_sets
        )
        if change_bytes >= min_changed_share * partition_bytes:
            unchanged_partitions = {
                part: version
                for part, version in state.partitions.items()
                if part not in affected_partitions
            }
            self._write_snapshot(merged_df, state.change_sets[-1], unchanged_partitions)

    def superseded(self) -> list[str]:
        """List the directories that the table no longer references and its owner may delete."""
        state = self._state()
        snapshots, change_sets = (
            [
                n
                for n in list_numbered_entries(self.spark, self.path, prefix)
                if n <= (state.snapshot or 0)
            ]
            for prefix in ("snapshot-", "changes-")
        )
        stale_paths = list(map(self._changes_path, change_sets))
        for version in snapshots:
            path = self._snapshot_path(version)
            if (
                version < (state.snapshot or 0)
                and version not in state.partitions.values()
            ):
                stale_paths.append(path)
            else:
                partition_ids = list_numbered_entries(self.spark, path, "part=")
                stale_paths += [
                    f"{path}/part={part}"
                    for part in partition_ids
                    if state.partitions.get(part) != version
                ]
        return stale_paths

    def _state(self) -> _TableState:
        versions_desc = reversed(
            list_numbered_entries(self.spark, self.path, "snapshot-")
        )
        snapshot = next(
            (
                n
                for n in versions_desc
                if exists(self.spark, f"{self._snapshot_path(n)}/_LISTED")
            ),
            None,
        )
        change_sets = [
            n
            for n in list_numbered_entries(self.spark, self.path, "changes-")
            if n > (snapshot or 0) and is_complete(self.spark, self._changes_path(n))
        ]
        if snapshot is None:
            return _TableState(None, change_sets, {}, None)
        manifest = json.loads(
            read_text(self.spark, f"{self._snapshot_path(snapshot)}/_partitions.json")
        )
        return _TableState(
            snapshot,
            change_sets,
            dict(manifest["partitions"]),
            StructType.fromJson(manifest["schema"]),
        )

    def _merged(self, state: _TableState) -> tuple[set[int], DataFrame]:
        """Return the IDs of the partitions affected by the change sets, and their merged rows."""
        changes = self.spark.read.parquet(*map(self._changes_path, state.change_sets))
        if state.snapshot is None:
            return set(), self.fold(changes)
        affected_partitions = {
            part for (part,) in changes.select(self._partition).distinct().collect()
        }
        return affected_partitions, self.merge(
            self._stored(state, affected_partitions), changes
        )

    def _stored(self, state: _TableState, partition_ids: Collection[int]) -> DataFrame:
        paths = self._partition_paths(state, partition_ids)
        if not paths:
            return create_local_dataframe(self.spark, [], state.schema)
        return self.spark.read.schema(state.schema).parquet(*paths)

    def _write_snapshot(
        self, df: DataFrame, version: int, unchanged_partitions: dict[int, int]
    ) -> None:
        path = self._snapshot_path(version)
        write_parquet(
            df.withColumn("part", self._partition).hint("rebalance", "part"),
            path,
            ["part"],
        )
        partitions = unchanged_partitions | dict.fromkeys(
            list_numbered_entries(self.spark, path, "part="), version
        )
        manifest = {
            "partitions": sorted(partitions.items()),
            "schema": df.schema.toNullable().jsonValue(),
        }
        write_text(self.spark, f"{path}/_partitions.json", json.dumps(manifest))
        create_marker(self.spark, f"{path}/_LISTED")

    def _partition_paths(
        self, state: _TableState, partition_ids: Collection[int]
    ) -> list[str]:
        return [
            f"{self._snapshot_path(n)}/part={part}"
            for part, n in state.partitions.items()
            if part in partition_ids
        ]

    def _snapshot_path(self, version: int) -> str:
        return f"{self.path}/snapshot-{version:08d}"

    def _changes_path(self, version: int) -> str:
        return f"{self.path}/changes-{version:08d}"
