"""Shared ``foreachBatch`` runner for streaming jobs that write to stored tables.

No job uses a watermark, because reports can arrive up to two months late and must still be counted.
State is kept in RocksDB or in stored tables, never on the executor heap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldtally.sinks.stored_table import StoredTable
from fieldtally.workspace import scratch_scope

_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A streaming job that incrementally updates ``table``.

    Attributes:
        stream: The input rows; for an aggregation, the groups updated by each micro-batch.
        apply: Callback that takes a micro-batch and its ID. Spark may replay a batch after a
            restart, so it must be idempotent: write under that ID and read only the output of
            earlier batches.
        table: The target table. The stream's checkpoint is stored in its folder.
    """

    stream: DataFrame
    apply: Callable[[DataFrame, int], object]
    table: StoredTable

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.stream.writeStream.outputMode("update").trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{self.table.folder}/checkpoint")
        with _use_rocksdb_state_store(self.stream.sparkSession):
            return writer.foreachBatch(self._run_batch).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the target table."""
        self.start().awaitTermination()
        return self.table.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_id)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB for queries started in this context, keeping explicit session settings."""
    unset_keys = [key for key in _STATE_CONFIG if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
