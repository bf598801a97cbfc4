"""Join key-level decisions back to their source rows without shuffling every row's text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fundgauge.functions.sql import exprs
from fundgauge.llm.frames import ROW_KEY, TEXT, materialize, materialize_aggregate

WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32
# Caps the broadcast bit array of a filter at 64 MB.
MAX_BLOCKS = 1 << 20


class KeyBloomFilter:
    """A blocked Bloom filter (Putze et al., 2007) over a materialized column, as a broadcast table.

    It has no false negatives and a false positive rate of about 0.1%. Beyond 33 million keys the
    size is capped and that rate keeps rising, so always follow the filter with an exact join.
    """

    def __init__(self, keys: DataFrame, column: str):
        num_blocks = min(keys.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        block_expr = f"pmod(xxhash64({column}), {num_blocks})"
        bit_masks = {
            f"word_{i}": f"shiftleft(1L, int(shiftright(xxhash64(1, {column}), {6 * i}) & 63))"
            for i in range(WORDS_PER_BLOCK)
        }
        word_aggs = exprs(
            *(f"bit_or({mask}) AS {word}" for word, mask in bit_masks.items())
        )
        self._table = materialize_aggregate(
            keys.groupBy(*exprs(f"{block_expr} AS filter_block")).agg(*word_aggs)
        )
        conditions = [
            f"filter_block = {block_expr}",
            *(f"{word} & {mask} != 0" for word, mask in bit_masks.items()),
        ]
        self._passes = " AND ".join(conditions)

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return rows.join(broadcast(self._table), expr(self._passes), "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return rows.join(broadcast(self._table), expr(self._passes), "left_anti")


def fetch_texts(keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto ``keys``, returning one row per matching row of ``docs``.

    ``keys`` must be unique on ``row_key``.
    """
    keys = materialize(keys)
    texts = KeyBloomFilter(keys, "row_key").passed(docs.selectExpr(ROW_KEY, TEXT))
    return texts.join(keys.hint("shuffle_hash"), "row_key")


def select_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` that ``decisions`` marks as ``kept``.

    Expects one decision per input row. Only rows that may be dropped or duplicated are shuffled.
    """
    key_decisions = decisions.groupBy("row_key").agg(
        *exprs("any(kept) AS kept", "count(*) AS rows")
    )
    flagged_keys = materialize(key_decisions.filter("NOT kept OR rows > 1"))
    bloom_filter = KeyBloomFilter(flagged_keys, "row_key")
    keyed_rows = docs.selectExpr(ROW_KEY, "struct(*) AS row")
    candidates = bloom_filter.passed(keyed_rows).dropDuplicates(["row_key"])
    kept_candidates = candidates.join(
        flagged_keys.filter("NOT kept"), "row_key", "left_anti"
    )
    return bloom_filter.stopped(keyed_rows).union(kept_candidates).select("row.*")
