"""A ledger for resumable incremental loads, and a table populated by such loads."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame, Row, SparkSession

from parcelwatt.session import create_local_dataframe
from parcelwatt.storage.folders import exists, list_numbered_entries
from parcelwatt.storage.parquet import is_complete, write_parquet


@dataclass(frozen=True)
class Ledger:
    """Tracks which source items, such as files, have been processed, in ``<folder>/_ledger``.

    A load's items are recorded only after it succeeds. An interrupted load has no entry, so the
    next run reuses its load ID.
    """

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        return exists(self.spark, f"{self.folder}/_ledger")

    def work_off(
        self,
        items_df: DataFrame,
        load_fn: Callable[[int, list[Row]], None],
        batch_size: int | None = None,
    ) -> None:
        """Call ``load_fn(load_id, batch)`` until all rows of ``items_df``, assumed distinct, are processed.

        Items are processed in sorted order, ``batch_size`` at a time or all at once if it is None. The
        initial load runs even when there are no items, so that it can initialize its output.
        """
        if batch_size is not None and batch_size < 1:
            raise ValueError("A load takes at least one unit")
        completed_ids = self.finished_loads()
        pending_df = (
            items_df.join(self.finished_units(), items_df.columns, "left_anti")
            if completed_ids
            else items_df
        )
        pending_rows = pending_df.orderBy(items_df.columns).toLocalIterator()
        for load_id in count(max(completed_ids, default=0) + 1):
            batch = list(islice(pending_rows, batch_size))
            if not batch and load_id > 1:
                return
            load_fn(load_id, batch)
            write_parquet(
                create_local_dataframe(self.spark, batch, items_df.schema).coalesce(1),
                self._entry(load_id),
            )

    def finished_loads(self) -> list[int]:
        load_ids = list_numbered_entries(self.spark, f"{self.folder}/_ledger", "load=")
        return [n for n in load_ids if is_complete(self.spark, self._entry(n))]

    def finished_units(self) -> DataFrame:
        return self.spark.read.parquet(*map(self._entry, self.finished_loads()))

    def _entry(self, load_id: int) -> str:
        return f"{self.folder}/_ledger/load={load_id}"


class LedgerTable(Ledger):
    """A Parquet table that stores load ``n`` in the directory ``load=n``."""

    def load(
        self,
        items_df: DataFrame,
        read_batch: Callable[[list], DataFrame],
        batch_size: int,
    ) -> None:
        """Write ``read_batch(names)`` for the unprocessed names in the single-column ``items_df``."""

        def write_batch(load_id: int, batch: list[Row]) -> None:
            write_parquet(
                read_batch([name for (name,) in batch]), f"{self.folder}/load={load_id}"
            )

        self.work_off(items_df, write_batch, batch_size)

    def read(self) -> DataFrame:
        """Read the rows of all completed loads."""
        return self.spark.read.parquet(
            *(f"{self.folder}/load={n}" for n in self.finished_loads())
        )
