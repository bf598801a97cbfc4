"""Price ingestion from CSV exports and feed responses."""

from functools import partial

from pyspark.sql import DataFrame

from fundgauge.operators.bars import merge_sources
from fundgauge.operators.validation import get_rejected_deliveries
from fundgauge.session import run_in_parallel
from fundgauge.sources.feed import explode_fetched_bars, find_unusable_responses
from fundgauge.sources.price_files import GOOD, parse_price_lines, rejected_lines
from fundgauge.store import tables
from fundgauge.store.store import Store


def load_price_lines(store: Store, lines: DataFrame) -> None:
    """Append valid price file lines to the store as bars and quarantine the malformed ones.

    Lines already stored by an earlier load are skipped.
    """
    table = store.table(tables.FILE_BARS)
    parsed = parse_price_lines(lines)
    bars = parsed.filter(GOOD).selectExpr(*table.spec.schema.names)
    if not table.is_blank():
        bars = bars.exceptAll(table.read_near(bars))
    run_in_parallel(
        store.spark,
        partial(table.append, bars),
        partial(store.quarantine, "price_lines", rejected_lines(parsed)),
    )


def unpack_responses(store: Store, fetches: DataFrame) -> DataFrame:
    """Record failed and empty feed responses in the store, and return the fetched bars."""
    store.table(tables.UNUSABLE_RESPONSES).replace(find_unusable_responses(fetches))
    return explode_fetched_bars(fetches)


def merge_price_sources(
    store: Store, deliveries: DataFrame, fetches: DataFrame, lines: DataFrame
) -> None:
    """Merge raw deliveries, feed responses and CSV lines into one stored price history.

    Bars stored by earlier price file loads are included.
    """
    parsed = parse_price_lines(lines)
    existing_bars = store.read(tables.FILE_BARS)
    file_bars = parsed.filter(GOOD).select(*existing_bars.columns).union(existing_bars)
    merged = merge_sources(deliveries, explode_fetched_bars(fetches), file_bars)
    run_in_parallel(
        store.spark,
        partial(store.table(tables.MERGED_PRICES).replace, merged, in_place=True),
        partial(store.quarantine, "price_bars", get_rejected_deliveries(deliveries)),
        partial(store.quarantine, "price_lines", rejected_lines(parsed)),
    )
