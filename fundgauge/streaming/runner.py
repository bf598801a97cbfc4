"""Shared utilities for starting streaming jobs and looking up stored rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundgauge.functions.sql import exprs
from fundgauge.store.store import Store
from fundgauge.store.table import IdempotencyKey, Table


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``foreachBatch`` handler that writes it to a store.

    The checkpoint is kept inside the store, so a job recreated for the same store resumes where
    the previous one stopped.
    """

    store: Store
    name: str
    stream: DataFrame
    apply: Callable[[DataFrame, IdempotencyKey], None]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute".

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(self._apply_batch)
            .option("checkpointLocation", self.store.folder.path_of(self._checkpoint))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start().awaitTermination()

    @property
    def _checkpoint(self) -> str:
        return f"checkpoints/{self.name}"

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, so the key includes both.
        query_id = self.store.folder.read_json(f"{self._checkpoint}/metadata")["id"]
        self.apply(batch_df, IdempotencyKey(f"stream {self.name} {query_id}", batch_id))


def read_rows_by_keys(table: Table, keys_df: DataFrame) -> DataFrame:
    """Read the rows matching the distinct keys in ``keys_df``, scanning only their partitions."""
    return table.read_near(keys_df).join(keys_df, keys_df.columns, "left_semi")


def get_earliest_changes(batch_df: DataFrame) -> DataFrame:
    """Return each fund's earliest date in the micro-batch as ``changed_from``."""
    return batch_df.groupBy("fund_symbol").agg(*exprs("min(date) AS changed_from"))
