"""A partitioned Parquet table with atomic appends and upserts.

Plain Parquet has no ``MERGE``, and overwriting a partition in place loses it if the job fails
midway. Every write here goes to a new directory and is then committed by a small version file.
An interrupted write therefore has no effect, and an upsert rewrites only the changed partitions::

    <table>/data/<write_id>/quarter=2025-04-01/bucket=3/*.parquet
    <table>/versions/0000000007.json
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from fundgauge.functions.sql import literal
from fundgauge.operators.merge import (
    DELETE_FLAG_COLUMN,
    MergeSpec,
    split_by_date_overlap,
)
from fundgauge.session import cached, estimate_size_bytes
from fundgauge.sources.inputs import create_local_df
from fundgauge.store.files import Folder, VersionLog

# Maximum number of appends a partition can accumulate before it is compacted.
MAX_WRITES = 64
# Above this bucket count, skipping the shuffle would make each task write too many small files.
MAX_BUCKETS_IN_PLACE = 4
# Partitions up to this size are cheap to shuffle, which keeps each in one file.
SMALL_PARTITION_BYTES = 1 << 20


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and partitioning.

    Rows are partitioned by the calendar quarter of the date column ``dated_by``, which must not be
    null, and by a hash bucket of ``bucketed_by``. Files are sorted by the key.
    """

    name: str
    schema: StructType
    key: Sequence[str] = ()
    dated_by: str | None = None
    bucketed_by: str | None = None


class IdempotencyKey(NamedTuple):
    """Identifies a write so it is applied at most once. Sequence numbers increase per writer."""

    writer: str
    sequence: int = 0


@dataclass(frozen=True)
class _Version:
    number: int
    schema: str
    buckets: int
    writes_by_partition: dict[str, list[str]] = field(default_factory=dict)
    attached: str | None = None
    applied: dict[str, int] = field(default_factory=dict)

    @property
    def is_blank(self) -> bool:
        return not self.writes_by_partition and not self.attached

    def has_applied(self, once: IdempotencyKey | None) -> bool:
        return once is not None and self.applied.get(once.writer, -1) >= once.sequence

    def without(self, partitions: Collection[str]) -> Self:
        remaining = {
            name: w
            for name, w in self.writes_by_partition.items()
            if name not in partitions
        }
        return replace(self, writes_by_partition=remaining)

    def emptied(self) -> Self:
        return replace(self, writes_by_partition={}, attached=None)


def _parse_partition_name(partition: str) -> dict[str, str]:
    """Parse the quarter and bucket from a partition path. Single-bucket tables omit the bucket."""
    return {"bucket": "0"} | dict(
        segment.split("=") for segment in partition.split("/") if segment
    )


class Table:
    """A versioned Parquet table that supports a single writer and concurrent readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        run_time: datetime,
        buckets: int,
        notify: Callable[[str], None],
    ) -> None:
        self.spec = spec
        self._spark = spark
        self._folder = Folder(spark, path)
        self._versions = VersionLog(self._folder)
        self._blank = _Version(0, spec.schema.simpleString(), buckets)
        self._run_time = run_time
        self._notify = notify

    def create(self) -> None:
        """Commit the table's schema and bucket count if the table does not exist yet."""
        if self._current().number == 0:
            self._publish(self._blank)

    def attach(self, path: str) -> None:
        """Initialize an empty table from external Parquet files without copying or modifying them.

        The first upsert migrates their rows into the table's own partition layout.
        """
        current = self._current()
        if not current.is_blank:
            raise ValueError(f"{self.spec.name} has rows already")
        self._publish(replace(current, attached=path))

    @property
    def buckets(self) -> int:
        """The number of hash buckets, which is fixed when the table is created."""
        return self._current().buckets

    def is_blank(self) -> bool:
        """Return whether the table has no data files."""
        return self._current().is_blank

    def has_applied(self, once: IdempotencyKey) -> bool:
        """Return whether the write with idempotency key ``once`` has been committed."""
        return self._current().has_applied(once)

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the result."""
        current = self._current()
        return self._scan(current, current.writes_by_partition)

    def read_between(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read an inclusive date range, without listing or opening other quarters' partitions."""
        current = self._current()
        quarter_start = date(
            start_date.year, start_date.month - (start_date.month - 1) % 3, 1
        )
        partitions = [
            partition
            for partition in current.writes_by_partition
            if quarter_start
            <= date.fromisoformat(_parse_partition_name(partition)["quarter"])
            <= end_date
        ]
        date_filter = f"{self.spec.dated_by} BETWEEN {literal(start_date)} AND {literal(end_date)}"
        return self._scan(current, partitions).filter(date_filter)

    def read_since(self, start_dates_df: DataFrame) -> DataFrame:
        """Read each fund's rows on or after its ``since`` date.

        ``start_dates_df`` has one row per fund. Each bucket is scanned only from the earliest
        quarter requested for any of its funds.
        """
        current = self._current()
        fund_col = self.spec.bucketed_by
        date_col = self.spec.dated_by
        start_dates_df, min_quarters = start_dates_df.select(fund_col, "since"), {}
        if current.writes_by_partition:
            bucket_expr = self._layout(current, [fund_col]).get("bucket", "0")
            by_bucket = start_dates_df.groupBy(F.expr(f"string({bucket_expr})"))
            min_quarters = dict(
                by_bucket.agg(trunc(F.min("since"), "quarter")).collect()
            )
        partition_values = {
            partition: _parse_partition_name(partition)
            for partition in current.writes_by_partition
        }
        partitions = [
            partition
            for partition, values in partition_values.items()
            if date.fromisoformat(values["quarter"])
            >= (min_quarters.get(values["bucket"]) or date.max)
        ]
        df = self._scan(current, partitions).join(start_dates_df, fund_col)
        return df.filter(f"{date_col} >= since").select(*self.spec.schema.names)

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read only the rows in the given hash buckets."""
        current = self._current()
        partitions = [
            p
            for p in current.writes_by_partition
            if int(_parse_partition_name(p)["bucket"]) in buckets
        ]
        bucket_expr = self._layout(current, self.spec.schema.names).get("bucket", "0")
        return self._scan(current, partitions).filter(
            F.expr(bucket_expr).isin(*buckets)
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that ``df`` maps to, pruning on the partitioning columns it has."""
        current = self._current()
        if current.is_blank or not self._layout(current, df.columns):
            return self._scan(current, current.writes_by_partition)
        return self._scan(current, self._partitions_near(current, df) or ())

    def read_fund(self, symbol: str) -> DataFrame:
        """Read one fund's rows, scanning only its bucket."""
        fund_col = self.spec.bucketed_by
        symbol_df = create_local_df(
            self._spark, [(symbol,)], StructType([self.spec.schema[fund_col]])
        )
        return self.read_near(symbol_df).filter(col(fund_col) == symbol)

    def append(self, df: DataFrame, once: IdempotencyKey | None = None) -> None:
        """Append ``df`` without deduplicating it."""
        self._write(self._current(), df, once)

    def replace(
        self,
        df: DataFrame,
        once: IdempotencyKey | None = None,
        *,
        in_place: bool = False,
    ) -> None:
        """Overwrite the whole table with ``df``.

        Set ``in_place`` if ``df`` already has balanced, well-sized partitions, so that it can be
        written without another shuffle.
        """
        self._write(self._current().emptied(), df, once, in_place)

    def upsert(
        self,
        df: DataFrame,
        *,
        newer_by: Sequence[str] = (),
        delete_when: str = "false",
        once: IdempotencyKey | None = None,
        in_place: bool = False,
    ) -> None:
        """Insert or update the rows of ``df``, whose keys must be non-null and unique.

        An incoming row overwrites all stored values, even with nulls, except that ``created_at``
        is preserved from the first insert. The row is ignored if it is older according to the
        ``newer_by`` columns, and it deletes its key if the SQL predicate ``delete_when`` is true.

        Only partitions in which a stored row changes are rewritten. New rows are appended to the
        others, and nothing is written if nothing changes. Cache ``df`` if it is costly to compute.
        Stored rows outside their fund's incoming date range are copied without a shuffle. See
        :meth:`replace` for ``in_place``.
        """
        current = self._current()
        if (
            current.has_applied(once)
            or (candidate_partitions := self._partitions_near(current, df)) is None
        ):
            return
        insert_only_cols = (
            {"created_at"}.intersection(self.spec.schema.names).difference(newer_by)
        )
        merge_spec = MergeSpec(self.spec.key, newer_by, list(insert_only_cols))
        df = df.selectExpr(
            *self._columns_from(df), f"({delete_when}) IS TRUE AS {DELETE_FLAG_COLUMN}"
        )
        if current.attached:
            full_table_df = self._scan(current, current.writes_by_partition)
            target_df, unchanged_df = self._by_reach(full_table_df, df)
            overlapping_df, new_df = self._by_reach(df, full_table_df)
            inserts_df = new_df.filter(f"NOT {DELETE_FLAG_COLUMN}").drop(
                DELETE_FLAG_COLUMN
            )
            merged_df = merge_spec.merged(target_df, overlapping_df).unionByName(
                inserts_df
            )
            self._write(current.emptied(), merged_df, once, in_place, unchanged_df)
        elif not candidate_partitions:
            self._write(current, df.filter(f"NOT {DELETE_FLAG_COLUMN}"), once, in_place)
        else:
            target_df = self._by_reach(self._scan(current, candidate_partitions), df)[0]
            with cached(merge_spec.changes(target_df, df)) as changes_df:
                matched_df = changes_df.filter("matched")
                changed_partitions = self._partitions_near(current, matched_df) or ()
                if changed_partitions or not changes_df.isEmpty():
                    target_df, unchanged_df = (
                        self._scan(current, changed_partitions),
                        None,
                    )
                    if estimate_size_bytes(target_df) > SMALL_PARTITION_BYTES * len(
                        changed_partitions
                    ):
                        target_df, unchanged_df = self._by_reach(target_df, matched_df)
                    patched_df = merge_spec.patched(target_df, changes_df)
                    self._write(
                        current.without(changed_partitions),
                        patched_df,
                        once,
                        kept=unchanged_df,
                    )

    def superseded_folders(self) -> list[str]:
        """List unreferenced data directories left by older or interrupted writes."""
        current = self._current()
        return [
            self._folder.path_of(f"data/{write_id}/{partition}")
            for write_id in self._folder.names_in("data")
            for partition in self._partitions_of(current, write_id)
            if write_id not in current.writes_by_partition.get(partition, ())
        ]

    def _by_reach(
        self, df: DataFrame, other_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may match a key in ``other_df`` and rows that cannot."""
        fund_col = self.spec.bucketed_by
        date_col = self.spec.dated_by
        if fund_col in self.spec.key and date_col in self.spec.key:
            return split_by_date_overlap(df, other_df, fund_col, date_col)
        return df, df.filter("false")

    def _columns_from(self, df: DataFrame) -> list[str]:
        """Validate the schema of ``df`` and return select expressions for the table's columns.

        A missing ``created_at`` defaults to the run time.
        """
        input_types = dict(df.dtypes)
        select_exprs = []
        for column in self.spec.schema:
            expected_type = column.dataType.simpleString()
            if column.name == "created_at" and column.name not in input_types:
                select_exprs.append(f"{literal(self._run_time)} AS created_at")
            elif input_types.get(column.name) == expected_type:
                select_exprs.append(column.name)
            else:
                actual_type = input_types.get(column.name, "missing")
                raise TypeError(
                    f"{self.spec.name}.{column.name} must be {expected_type} but is {actual_type}"
                )
        return select_exprs

    def _layout(self, version: _Version, columns: Collection[str]) -> dict[str, str]:
        """Map each partition column derivable from ``columns`` to its SQL expression."""
        partition_exprs = {}
        if self.spec.dated_by in columns:
            partition_exprs["quarter"] = f"trunc({self.spec.dated_by}, 'quarter')"
        if self.spec.bucketed_by in columns and version.buckets > 1:
            partition_exprs["bucket"] = (
                f"pmod(xxhash64({self.spec.bucketed_by}), {version.buckets})"
            )
        return partition_exprs

    def _partitions_near(self, version: _Version, df: DataFrame) -> set[str] | None:
        """Return the existing partitions that ``df`` maps to, or None if ``df`` is empty."""
        partition_exprs = self._layout(version, df.columns)
        if not partition_exprs or not version.writes_by_partition:
            return None if df.isEmpty() else set(version.writes_by_partition)
        segment_exprs = [
            f"concat('{name}=', {expr})" for name, expr in partition_exprs.items()
        ]
        # Safe to collect: there is at most one row per quarter and bucket.
        partition_keys = {
            tuple(row) for row in df.selectExpr(*segment_exprs).distinct().collect()
        }
        if not partition_keys:
            return None
        return {
            partition
            for partition in version.writes_by_partition
            if tuple(
                s
                for s in partition.split("/")
                if s.partition("=")[0] in partition_exprs
            )
            in partition_keys
        }

    def _partitions_of(self, version: _Version, write_id: str) -> list[str]:
        partitions = [""]
        for _ in self._layout(version, self.spec.schema.names):
            partitions = [
                f"{parent}/{name}".lstrip("/")
                for parent in partitions
                for name in self._folder.names_in(f"data/{write_id}/{parent}")
            ]
        return partitions

    def _scan(self, version: _Version, partitions: Collection[str]) -> DataFrame:
        paths = [
            self._folder.path_of(f"data/{write_id}/{partition}")
            for partition in sorted(partitions)
            for write_id in version.writes_by_partition[partition]
        ]
        if version.attached:
            paths.append(version.attached)
        if not paths:
            return create_local_df(self._spark, [], self.spec.schema)
        return self._spark.read.schema(self.spec.schema).parquet(*paths)

    def _write(
        self,
        base_version: _Version,
        df: DataFrame,
        once: IdempotencyKey | None,
        in_place: bool = False,
        kept: DataFrame | None = None,
    ) -> None:
        """Write ``df`` to a new directory and commit it on top of ``base_version``.

        ``kept`` holds additional, unchanged rows that are copied directly from the table's files.
        """
        if base_version.has_applied(once):
            return
        df = df.selectExpr(*self._columns_from(df))
        if partitions_to_compact := [
            p
            for p, w in base_version.writes_by_partition.items()
            if len(w) >= MAX_WRITES
        ]:
            df = df.unionByName(
                self._scan(replace(base_version, attached=None), partitions_to_compact)
            )
            base_version = base_version.without(partitions_to_compact)
        partition_exprs = self._layout(base_version, self.spec.schema.names)
        aliased_exprs = [f"{expr} AS {name}" for name, expr in partition_exprs.items()]
        df, *unchanged_dfs = (
            part.selectExpr("*", *aliased_exprs)
            for part in (df, kept)
            if part is not None
        )
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        if base_version.buckets > MAX_BUCKETS_IN_PLACE:
            df = reduce(DataFrame.unionByName, unchanged_dfs, df).hint(
                "rebalance", *partition_exprs
            )
        else:
            df = df if in_place else df.hint("rebalance", *partition_exprs)
            df = reduce(DataFrame.unionByName, unchanged_dfs, df)
        if self.spec.key:
            df = df.sortWithinPartitions(*partition_exprs, *self.spec.key)
        write_id = uuid.uuid4().hex
        df.write.partitionBy(*partition_exprs).parquet(
            self._folder.path_of(f"data/{write_id}")
        )
        self._notify(f"{self.spec.name} written")

        writes = dict(base_version.writes_by_partition)
        for partition in self._partitions_of(base_version, write_id):
            writes[partition] = [*writes.get(partition, ()), write_id]
        applied = (
            {**base_version.applied, once.writer: once.sequence}
            if once
            else base_version.applied
        )
        self._publish(
            replace(base_version, writes_by_partition=writes, applied=applied)
        )
        self._notify(f"{self.spec.name} published")

    def _current(self) -> _Version:
        metadata = self._versions.latest()
        current = _Version(**metadata) if metadata else self._blank
        if current.schema != self._blank.schema:
            raise TypeError(
                f"{self._folder.path} holds {current.schema}, not {self._blank.schema}"
            )
        return current

    def _publish(self, version: _Version) -> None:
        next_number = version.number + 1
        self._versions.publish(
            next_number, asdict(replace(version, number=next_number))
        )
