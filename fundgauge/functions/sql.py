"""Small pieces of SQL syntax."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over(groups: Sequence[str], order: Sequence[str] = (), frame: str = "") -> str:
    """The ``OVER`` clause of a window function."""
    partitioning = f"PARTITION BY {', '.join(groups)}" if groups else ""
    ordering = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partitioning} {ordering} {frame})"


def exprs(*texts: str) -> list[Column]:
    """SQL expressions as columns, for methods such as ``agg`` that take no text."""
    return [expr(text) for text in texts]


def literal(value: float | date | datetime) -> str:
    """A double, date or zoneless timestamp that reads the same in every session time zone."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"double('{float(value)!r}')"


def matching_condition_names(conditions: Mapping[str, str]) -> str:
    """The names of the conditions that hold, joined by commas; null if none does."""
    names = ", ".join(
        f"CASE WHEN {test} THEN '{name}' END" for name, test in conditions.items()
    )
    # Filters repeat the operand of nullif, which can make their code too long for Java to compile.
    return names if len(conditions) == 1 else f"nullif(concat_ws(',', {names}), '')"
