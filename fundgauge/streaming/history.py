"""Fund history tables that let a micro-batch read only the lookback its changes require.

Windows are row-based, and a fund may have gaps and long runs of null prices, so no fixed date
cutoff is safe. A small table of bar counts per fund and quarter determines the lookback instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fundgauge.functions.sql import CUMULATIVE_FRAME, exprs, over
from fundgauge.session import cached
from fundgauge.store.table import IdempotencyKey, Table


@dataclass(frozen=True)
class HistoryTable:
    """A table keyed by fund and date (``rows``) and its quarterly bar counts (``tally``).

    ``is_bar`` and ``has_price`` are SQL predicates. The first selects the rows that count toward
    a window, and the second selects those among them whose price needs no forward fill.
    """

    rows: Table
    tally: Table
    has_price: str
    is_bar: str = "true"

    def upsert(
        self, incoming_df: DataFrame, newer_by: tuple[str, ...], once: IdempotencyKey
    ) -> None:
        """Upsert the rows, then refresh the bar counts of the affected partitions."""
        self._tally_old_rows()
        self.rows.upsert(incoming_df, newer_by=newer_by, once=once)
        with cached(self._counts(self.rows.read_near(incoming_df))) as counts_df:
            self.tally.upsert(counts_df, once=once)

    def with_context(self, changes_df: DataFrame, lookback_bars: int) -> DataFrame:
        """Add ``since``, a start date that covers ``lookback_bars`` bars before ``changed_from``.

        The range has a price at or before the first lookback bar. If no such range exists, it
        covers the fund's full history. A quarter's bars count only if they all precede the change,
        so call this before upserting a batch.
        """
        self._tally_old_rows()
        newest_first = over(["fund_symbol"], ["quarter_start DESC"], CUMULATIVE_FRAME)
        covers_lookback = f"priced > 0 AND sum(bars) {newest_first} - bars + priced >= {lookback_bars}"
        start_expr = (
            "coalesce(max(quarter_start) FILTER (WHERE suffices), min(quarter_start))"
        )
        start_dates_df = (
            self.tally.read_near(changes_df)
            .join(changes_df, "fund_symbol")
            .filter("quarter_start <= changed_from")
            .selectExpr(
                "fund_symbol",
                "quarter_start",
                *(
                    f"if(last_date < changed_from, {c}, 0) AS {c}"
                    for c in ("bars", "priced")
                ),
            )
            .selectExpr("*", f"{covers_lookback} AS suffices")
            .groupBy("fund_symbol")
            .agg(*exprs(f"{start_expr} AS context_from"))
        )
        return changes_df.join(start_dates_df, "fund_symbol", "left").selectExpr(
            *changes_df.columns, "coalesce(context_from, changed_from) AS since"
        )

    def _tally_old_rows(self) -> None:
        if self.tally.is_blank() and not self.rows.is_blank():
            self.tally.replace(self._counts(self.rows.read()))

    def _counts(self, df: DataFrame) -> DataFrame:
        return df.groupBy(
            "fund_symbol", *exprs("trunc(date, 'quarter') AS quarter_start")
        ).agg(
            *exprs(
                "max(date) AS last_date",
                f"count_if({self.is_bar}) AS bars",
                f"count_if({self.has_price}) AS priced",
            )
        )
