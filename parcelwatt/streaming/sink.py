"""Exactly-once updates to a stored table from a stream.

These jobs accept arbitrarily late data, so no watermark could bound executor state. They are stateless
instead: each micro-batch is reduced independently and committed to a ``MergeTable`` under a version derived
from its batch ID. A batch that Spark replays after a restart is skipped if that version is already committed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelwatt.storage.merge_table import MAX_CHANGED_SHARE, MergeFunction, MergeTable
from parcelwatt.storage.parquet import table_path, write_parquet

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSink:
    """A streaming sink that stores its table, checkpoint and quarantined rows in ``folder``.

    ``changes`` transforms a micro-batch into table rows, ``fold`` merges rows that share ``keys``,
    and ``rejects`` selects the rows to quarantine. See ``MergeTable`` for ``partitioning``.
    """

    folder: str
    keys: Sequence[str]
    partitioning: str
    changes: Transform
    fold: MergeFunction
    rejects: Transform | None = None

    def table(self, spark: SparkSession) -> MergeTable:
        return MergeTable(
            spark, f"{self.folder}/table", self.keys, self.fold, self.partitioning
        )

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime='5 minutes'``."""
        return (
            stream_df.writeStream.foreachBatch(self.commit)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self.start(stream_df, availableNow=True).awaitTermination()
        spark = stream_df.sparkSession
        table = self.table(spark)
        if table.version() is None:
            table.create(self.changes(spark.createDataFrame([], stream_df.schema)))
        table.compact(MAX_CHANGED_SHARE)
        return table.read()

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch. This is idempotent, so it is safe to retry after a failure at any point."""
        if self.rejects:
            quarantine_path = table_path(self.folder, "quarantine")
            write_parquet(self.rejects(batch_df), f"{quarantine_path}/batch={batch_id}")
        self.table(batch_df.sparkSession).append(
            self.changes(batch_df), version=batch_id + 1
        )
