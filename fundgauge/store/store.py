"""The store: one directory holding the tables, saved models, reports and run state of all jobs."""

import logging
import math
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fundgauge.session import Result
from fundgauge.store.files import Folder
from fundgauge.store.table import IdempotencyKey, Table, TableSpec
from fundgauge.store.tables import quarantine_of

log = logging.getLogger(__name__)

BYTES_PER_BUCKET = 4 << 30
MAX_BUCKETS = 1024


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def estimate_bucket_count(spark: SparkSession, source_path: str) -> int:
    """Estimate the number of fund buckets from the size of the source prices or metrics."""
    num_buckets = math.ceil(Folder(spark, source_path).size() / BYTES_PER_BUCKET)
    return min(max(num_buckets, 1), MAX_BUCKETS)


class Store:
    """A handle to the store, scoped to a single run.

    ``run_time`` identifies the run and timestamps the rows it creates. ``buckets`` is the bucket
    count for new tables. ``on_event`` is called with each progress event, such as
    "fund_metrics written" or "train done", and may raise to abort the run at that point.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        run_time: datetime | None = None,
        *,
        buckets: int = 1,
        on_event: Callable[[str], None] | None = None,
    ) -> None:
        run_time = run_time or utc_now()
        if run_time.tzinfo:
            run_time = run_time.astimezone(UTC).replace(tzinfo=None)
        self.spark = spark
        self.folder = Folder(spark, path)
        self.run_time = run_time
        self.run_id = f"{self.run_time:%Y%m%dT%H%M%S.%f}"
        self.buckets = buckets
        self._on_event = on_event
        self._tables: dict[str, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``. A table that has never been written reads as empty."""
        if spec.name not in self._tables:
            path = self.folder.path_of(spec.name)
            table = Table(
                self.spark, path, spec, self.run_time, self.buckets, self._notify
            )
            self._tables[spec.name] = table
        return self._tables[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(spec).read()

    def quarantine(
        self, source: str, rejected_df: DataFrame, once: IdempotencyKey | None = None
    ) -> None:
        """Idempotently append rejected rows to the quarantine table for ``source``."""
        table = self.table(quarantine_of(source))
        if once is None and not table.is_blank():
            rejected_df = rejected_df.exceptAll(table.read())
        table.append(rejected_df, once)

    def run_step(self, step: str, action: Callable[[], Result]) -> Result:
        """Run ``action``, or return its saved result if an earlier attempt of this run finished it.

        The result must be JSON-serializable. An interrupted step is rerun from the beginning,
        so it must be idempotent.
        """
        marker = f"runs/{self.run_id}/{step}.json"
        if self.folder.exists(marker):
            log.info("Skipping %s, which run %s has finished", step, self.run_id)
            return self.folder.read_json(marker)["result"]
        result = action()
        self.folder.publish_json(
            marker, {"finished_at": utc_now().isoformat(), "result": result}
        )
        self._notify(f"{step} done")
        return result

    def _notify(self, event: str) -> None:
        log.debug("%s: %s", self.folder.path, event)
        if self._on_event:
            self._on_event(event)
