"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberledger.scratch import scratch_path

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamJob:
    """A stream's target table and checkpoint location. The two are a pair and must not be mixed with another job's.

    With a trigger ``interval`` such as ``"5 minutes"`` the stream keeps running. Without one it stops once caught up.
    """

    target: str
    checkpoint: str
    interval: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> StreamJob:
        """Create a job whose table and checkpoint last until the application ends."""
        folder = scratch_path(spark, "stream")
        return cls(target=f"{folder}/table", checkpoint=f"{folder}/checkpoint")

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        name: str = "main",
    ) -> StreamingQuery:
        """Pass each micro-batch of new or changed rows to ``write_batch``. A restart may replay the last batch.

        There is no watermark, so state never expires. The state store therefore defaults to RocksDB, which keeps state
        off-heap, unless the session configures a provider. An existing checkpoint keeps its original provider.
        """
        if stream_df.sparkSession.conf.get(_STATE_STORE_SETTING, None) is None:
            stream_df.sparkSession.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.checkpoint}/{name}"
        )
        return writer.foreachBatch(write_batch).trigger(**trigger).start()

    def poll(self, spark: SparkSession, callback: Callable[[], None]) -> StreamingQuery:
        """Call ``callback`` on every trigger. Useful for folders, since Spark's file source reads each path only once."""
        ticks = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        return self.start(ticks, lambda *_: callback(), name="polling")


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
