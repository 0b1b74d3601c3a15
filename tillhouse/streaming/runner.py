"""Trigger and checkpoint configuration for starting streaming queries."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import defaults
from tillhouse.sources.files import Folder

# Streams keep request IDs in state, which would soon outgrow the default on-heap state store.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs one streaming query. Restarting with the same ``checkpoint`` directory resumes it.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Without one, it
    processes all available data and stops, which suits a scheduled job.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        df: DataFrame,
        write_fn: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, calling ``write_fn`` on each micro-batch.

        Spark replays the last batch after a failure. ``write_fn`` receives an idempotency key that
        is unique to the query and batch, so it can detect batches it has already written.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            metadata = json.loads(
                Folder(batch.sparkSession, self.checkpoint).read_text("metadata")
            )
            write_fn(batch, f"{metadata['id']}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with defaults(df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
            return (
                df.writeStream.outputMode(output_mode)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .foreachBatch(write_batch)
                .start()
            )
