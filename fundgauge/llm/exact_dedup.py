"""Exact deduplication using a minimal perfect hash over the distinct digests of historical documents.

The index is a table with one row per shard, which can be saved as Parquet and reused. Each slot
stores the full SHA-256 digest and the id of the canonical document. To guard against hash
collisions, a match is accepted only after a byte comparison with the canonical document.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundgauge.functions.sql import exprs
from fundgauge.llm.fetching import KeyBloomFilter, select_kept_rows, fetch_texts
from fundgauge.llm.frames import (
    DOC_ID,
    ROW_KEY,
    TEXT,
    arrow_schema,
    scratch_tables,
    materialize,
)
from fundgauge.llm.perfect_hash import PerfectHash, digests_to_keys
from fundgauge.operators.skew import skew_aware_join
from fundgauge.session import get_shuffle_partitions

DIGESTS_PER_SHARD = 65_536

NORMALISED_TEXT = r"regexp_replace(text, r'[\x20\x09-\x0D]+', '')"
DIGEST = f"unhex(sha2({NORMALISED_TEXT}, 256))"

_PRECEDENCE_COLUMNS = (
    "-chars AS shortness, row_key.doc_id IS NULL AS unnamed, row_key.doc_id AS doc_id"
)
_INDEX_SCHEMA = (
    "shard long, shards long, level_sizes array<long>, bits binary, "
    "digests binary, locators array<long>"
)
_LOOKUP_SCHEMA = "digest binary, copies long, member boolean, locator long"


class History(NamedTuple):
    """Previously seen documents and their index from :func:`build_index`."""

    docs: DataFrame
    index: DataFrame


def build_index(docs: DataFrame) -> DataFrame:
    """Build a perfect hash index of the distinct normalised texts in ``docs``, one row per shard."""
    with scratch_tables(docs.sparkSession) as materialize_result:
        return materialize_result(_build_sharded_index(_compute_fingerprints(docs)))


def find_exact_duplicates(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Return a deduplication decision for each ``doc_id, text`` row.

    The output columns are ``doc_id, keep_id, group_size, kept, digest, in_history, row_key``.

    Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
    empty. The canonical document of a group has the longest raw text, with ties broken by smallest
    id, nulls last. A duplicate of a text in ``history`` resolves to the canonical document there,
    and all other texts are deduplicated within ``docs``. Without a history, the index is built from
    the rows of at least the mean length: if a group has any such row, its canonical document is
    one of them.

    ``group_size`` counts the matching rows in ``docs``. Text length is not limited. Among fully
    identical rows, at most one is kept. Other columns are ignored, and empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession) as materialize_result:
        fingerprints = materialize(_compute_fingerprints(docs))
        index = (
            history.index
            if history
            else materialize(_build_sharded_index(_filter_longer_rows(fingerprints)))
        )
        lookups = materialize(_probe_index(_aggregate_by_digest(fingerprints), index))
        fingerprints = materialize(skew_aware_join(fingerprints, lookups, ["digest"]))

        matches_history = "member" if history else "false"
        unique_rows = fingerprints.filter(
            f"copies = 1 AND NOT {matches_history}"
        ).selectExpr(
            "row_key.doc_id AS keep_id",
            "1L AS group_size",
            "true AS kept",
            "digest",
            "member AS in_history",
            "row_key",
        )
        candidates = fetch_texts(
            fingerprints.filter(f"copies > 1 OR {matches_history}").distinct(), docs
        )
        extra_columns = (
            f"{NORMALISED_TEXT} AS content",
            "monotonically_increasing_id() AS row_no",
        )
        candidates = materialize(
            candidates.selectExpr(*fingerprints.columns, *extra_columns)
        )
        canonical_docs = candidates.filter(
            f"row_key.doc_id <=> locator AND NOT {matches_history}"
        )
        canonical_docs = canonical_docs.select("digest", "content")
        if history:
            canonical_docs = canonical_docs.union(
                _fetch_indexed_content(lookups.filter("member"), history.docs)
            )
        canonical_texts = materialize(
            canonical_docs.groupBy("digest").agg(*exprs("min(content) AS original"))
        )
        decisions = unique_rows.union(_resolve_duplicates(candidates, canonical_texts))
        return materialize_result(decisions.selectExpr("row_key.doc_id AS doc_id", "*"))


def drop_exact_duplicates(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    return select_kept_rows(docs, find_exact_duplicates(docs, history))


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    texts = docs.selectExpr(ROW_KEY, TEXT)
    return texts.selectExpr("row_key", "length(text) AS chars", f"{DIGEST} AS digest")


def _filter_longer_rows(rows: DataFrame) -> DataFrame:
    (mean_length,) = rows.agg(*exprs("sum(chars) DIV nullif(count(*), 0)")).first()
    return rows.filter(f"chars >= {mean_length or 0}")


def _aggregate_by_digest(rows: DataFrame) -> DataFrame:
    canonical_id_expr = f"min(struct({_PRECEDENCE_COLUMNS})).doc_id AS winner"
    return rows.groupBy("digest").agg(*exprs("count(*) AS copies", canonical_id_expr))


def _assign_shards(digests: DataFrame, shards: int) -> DataFrame:
    return digests.selectExpr("*", f"pmod(xxhash64(digest), {shards}) AS shard")


def _digest_keys(table: pa.Table) -> np.ndarray:
    return digests_to_keys(b"".join(table["digest"].to_pylist()))


def _build_sharded_index(rows: DataFrame) -> DataFrame:
    digests = materialize(_aggregate_by_digest(rows))
    num_shards = max(
        4 * get_shuffle_partitions(digests.sparkSession),
        digests.count() // DIGESTS_PER_SHARD + 1,
    )
    output_schema = arrow_schema(_INDEX_SCHEMA)

    def build_shard(shard: pa.Table) -> pa.Table:
        keys = _digest_keys(shard)
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        row = perfect_hash._asdict() | {
            "shard": shard["shard"][0].as_py(),
            "shards": num_shards,
            "digests": keys[slot_order].tobytes(),
            "locators": shard["winner"].take(slot_order).to_pylist(),
        }
        return pa.Table.from_pylist([row], output_schema)

    return (
        _assign_shards(digests, num_shards)
        .groupBy("shard")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def _probe_index(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Look up each digest in the index, returning a ``member`` flag and a ``locator``.

    The locator is the indexed document id on a hit, and the digest's own ``winner`` on a miss.
    """
    output_schema = arrow_schema(_LOOKUP_SCHEMA)

    def probe_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        is_member = np.zeros(len(queries), bool)
        locators = pa.nulls(len(queries), pa.int64())
        if len(queries) and len(shard):
            keys = _digest_keys(queries)
            perfect_hash = PerfectHash(
                shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
            )
            slots = perfect_hash.slots(keys).clip(0)
            is_member = (
                digests_to_keys(shard["digests"][0].as_py())[slots] == keys
            ).all(axis=1)
            locators = shard["locators"][0].values.take(
                pa.array(slots, mask=~is_member)
            )
        locators = pc.if_else(is_member, locators, queries["winner"])
        return pa.table(
            [queries["digest"], queries["copies"], is_member, locators],
            schema=output_schema,
        )

    first_shard = index.select("shards").first()
    queries = _assign_shards(digests, first_shard.shards if first_shard else 1)
    return (
        queries.groupBy("shard")
        .cogroup(index.groupBy("shard"))
        .applyInArrow(probe_shard, _LOOKUP_SCHEMA)
    )


def _fetch_indexed_content(index_hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch the normalised ``content`` of the documents referenced by ``index_hits``."""
    bloom_filter = KeyBloomFilter(index_hits.selectExpr("locator AS doc_id"), "doc_id")
    texts = bloom_filter.passed(docs.selectExpr(DOC_ID, TEXT))
    texts = texts.join(index_hits, *exprs("doc_id <=> locator"))
    return texts.filter(f"{DIGEST} = digest").selectExpr(
        "digest", f"{NORMALISED_TEXT} AS content"
    )


def _resolve_duplicates(candidates: DataFrame, canonical_texts: DataFrame) -> DataFrame:
    """Resolve verified duplicates to their locator, and group the remaining rows by content."""
    matches_canonical = "content <=> original"
    compared = materialize(
        skew_aware_join(candidates, canonical_texts, ["digest"], "left").selectExpr(
            "* EXCEPT (content, original)",
            f"{matches_canonical} AS repeat",
            f"if({matches_canonical}, '', content) AS unknown_content",
        )
    )
    group_keys = ["digest", "repeat", "unknown_content"]
    canonical_row_expr = f"min(struct({_PRECEDENCE_COLUMNS}, row_no)) AS winner"
    groups = materialize(
        compared.groupBy(*group_keys).agg(
            *exprs("count(*) AS group_size", canonical_row_expr)
        )
    )
    keep_id_expr = "if(repeat, locator, winner.doc_id)"
    return skew_aware_join(compared, groups, group_keys).selectExpr(
        f"{keep_id_expr} AS keep_id",
        "group_size",
        f"row_no = winner.row_no AND row_key.doc_id <=> {keep_id_expr} AS kept",
        "digest",
        "member AND repeat AS in_history",
        "row_key",
    )
