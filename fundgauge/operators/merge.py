"""Upsert logic, implemented as joins between target and source rows on the merge key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fundgauge.functions.sql import exprs

DELETE_FLAG_COLUMN = "deletes"

# Funds are hashed into this many buckets, each with one date range, to bound the broadcast size.
MAX_SPANS = 1 << 19


@dataclass(frozen=True)
class MergeSpec:
    """Rules for upserting source rows into a target. Keys must be non-null and unique in both.

    Source rows have the target's columns plus a ``deletes`` flag that marks their key for deletion.
    A source row overwrites all target values, even with nulls, unless it is older according to the
    ``newer_by`` columns. The ``set_once`` columns keep the value from the first insert.
    """

    key: Sequence[str]
    newer_by: Sequence[str] = ()
    set_once: Sequence[str] = ()

    def merged(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the full target after the merge, computed in one pass."""
        return (
            self._paired(target, source, "full")
            .filter(f"NOT (wins AND new.{DELETE_FLAG_COLUMN})")
            .selectExpr(*self._resulting(target.columns))
        )

    def changes(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return only inserts, updates and deletes. ``matched`` flags keys found in the target."""
        compare_cols = [
            name for name in target.columns if name not in (*self.key, *self.set_once)
        ]
        is_changed = f"old IS NULL OR NOT {_fields('new', compare_cols)} <=> {_fields('old', compare_cols)}"
        return (
            self._paired(target, source, "left")
            .filter(
                f"wins AND if(new.{DELETE_FLAG_COLUMN}, old IS NOT NULL, {is_changed})"
            )
            .selectExpr(
                *self._resulting(target.columns),
                f"new.{DELETE_FLAG_COLUMN}",
                "old IS NOT NULL AS matched",
            )
        )

    def patched(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply :meth:`changes` to the target. A small change set avoids shuffling the target."""
        unchanged_df = target.join(changes, list(self.key), "left_anti")
        return unchanged_df.unionByName(
            changes.filter(f"NOT {DELETE_FLAG_COLUMN}").selectExpr(*target.columns)
        )

    def _resulting(self, columns: Sequence[str]) -> list[str]:
        column_exprs = {name: f"if(wins, new.{name}, old.{name})" for name in columns}
        column_exprs |= {
            name: f"if(old IS NULL, new.{name}, old.{name})" for name in self.set_once
        }
        column_exprs |= {name: name for name in self.key}
        return [f"{expr} AS {name}" for name, expr in column_exprs.items()]

    def _paired(self, target: DataFrame, source: DataFrame, how: str) -> DataFrame:
        should_apply = "new IS NOT NULL"
        if self.newer_by:
            is_newer = (
                f"{_fields('new', self.newer_by)} >= {_fields('old', self.newer_by)}"
            )
            should_apply += f" AND (old IS NULL OR {is_newer})"
        old_df = self._keyed(target, "old")
        new_df = self._keyed(source, "new")
        return new_df.join(old_df, list(self.key), how).selectExpr(
            "*", f"{should_apply} AS wins"
        )

    def _keyed(self, df: DataFrame, alias: str) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in self.key or name in self.newer_by
        ]
        return df.selectExpr(*self.key, f"struct({', '.join(value_cols)}) AS {alias}")


def split_by_date_overlap(
    df: DataFrame, other_df: DataFrame, fund_col: str, date_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``other_df`` on fund and date, and rows that cannot.

    The latter fall outside their fund's date range in ``other_df``. ``df`` is not shuffled.
    """
    bucket_expr = f"pmod(xxhash64({fund_col}), {MAX_SPANS}) AS span"
    range_aggs = exprs(f"min({date_col}) AS span_start", f"max({date_col}) AS span_end")
    date_ranges_df = broadcast(other_df.groupBy(*exprs(bucket_expr)).agg(*range_aggs))
    joined_df = df.selectExpr("*", bucket_expr).join(date_ranges_df, "span", "left")
    in_range = f"coalesce({date_col} >= span_start AND {date_col} <= span_end, false)"
    return tuple(
        joined_df.filter(condition).select(*df.columns)
        for condition in (in_range, f"NOT {in_range}")
    )


def _fields(struct_col: str, field_names: Sequence[str]) -> str:
    return f"struct({', '.join(f'{struct_col}.{name}' for name in field_names)})"
