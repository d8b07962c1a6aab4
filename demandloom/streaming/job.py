"""Base class for streaming jobs: result table, checkpointing and exactly-once batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from demandloom.sources.stored import SegmentedTable


class StreamingJob(ABC):
    """Incrementally update a `result` table from a stream, resuming when restarted with the same `folder`.

    No job sets a watermark, because sales can arrive months late and no row may be dropped. State that grows with
    sales is therefore kept in Parquet tables instead of the executors' state stores.
    """

    def __init__(self, folder: str, result: SegmentedTable) -> None:
        self.folder = folder
        self.result = result

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables. Must be idempotent, since Spark may replay the last batch after a restart."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every `interval` (e.g. '10 minutes'); if omitted, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self.apply_batch)
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result.read()


def is_pending(table: SegmentedTable, batch_id: int) -> bool:
    """Return True if the batch has not yet been committed to the table."""
    last_id = table.progress.get("batch", -1)
    if batch_id not in (last_id, last_id + 1):
        raise RuntimeError(
            f"The stream is at batch {batch_id} but its table at {last_id}: they do not belong together"
        )
    return batch_id > last_id
