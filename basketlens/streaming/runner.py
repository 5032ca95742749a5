"""Apply a stream's micro-batches to a table store with exactly-once semantics.

Arbitrarily late rows must still be counted, so no watermark could evict Spark's streaming state.
These jobs keep their state in stored tables instead, which use no executor memory and are queryable.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from basketlens.sources.scratch import short_lived_scratch
from basketlens.sources.store import Changes, Store

Merge = Callable[[DataFrame], Changes]


@dataclass(frozen=True)
class StreamJob:
    """A stream with callbacks to compute each micro-batch's `store` changes and read the result."""

    store: Store
    rows: DataFrame
    merge: Merge
    result: Callable[[], DataFrame]

    def run(self, interval: str = "") -> None:
        """Process files added since the last run, either once or indefinitely at `interval`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # Batch IDs are only meaningful with their offsets, so keep the checkpoint inside the store.
        writer = self.rows.writeStream.option(
            "checkpointLocation", f"{self.store.root}/_stream"
        )
        query = writer.foreachBatch(self._apply).trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.run()
        return self.result()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's changes with its batch ID, so that replays are idempotent."""
        if batch_id > self.store.note("batch_id", -1):
            with short_lived_scratch(self.store.spark):
                self.store.commit(self.merge(batch_df), {"batch_id": batch_id})
