"""Top-k document retrieval per item with integer BM25 scores (Robertson and Zaragoza, 2009).

A single scan reduces each document to its length and its query term frequencies, which Spark
aggregates into corpus statistics. Each task then builds trees over its documents and searches them
against one tree over the items, see :mod:`dual_tree`. Only per-task term totals and top results are
shuffled, not texts or postings, so frequent terms and duplicate documents do not create hot keys.

Items are broadcast in size-bounded batches, and each batch is searched against all documents.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundgauge.functions.sql import exprs, over
from fundgauge.llm.dual_tree import TopKSearch, build_tree_levels
from fundgauge.llm.frames import (
    DOC_ID,
    TEXT,
    map_texts,
    to_list_array,
    scratch_tables,
    materialize,
)
from fundgauge.llm.text import utf8_bytes
from fundgauge.operators.ordered import range_partition, with_running_totals

BATCH_BYTES = 16 << 20
DOCS_PER_TREE = 1024

_TERM_OVERHEAD_BYTES = 24
_RESULTS_SCHEMA = "item long, doc_id long, score long"


class Bm25Params(NamedTuple):
    """BM25 parameters: term saturation k1 in tenths and length normalisation b in hundredths."""

    k1: int = 8
    b: int = 90


DEFAULT_BM25 = Bm25Params()


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25Params = DEFAULT_BM25,
    batch_bytes: int = BATCH_BYTES,
    docs_per_tree: int = DOCS_PER_TREE,
) -> DataFrame:
    """Return the top ``k`` documents per ``item_id, text`` as ``item_id, rank, doc_id, score``.

    The full text is tokenised into runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased. Let N be the number of documents with at least one term, L their total length in
    terms, and df a term's document frequency. For each distinct item term with frequency tf in a
    document of n terms, the score increases by ``w * (10^9 * tf DIV (1000 * tf + k1 * m))``, where
    ``m = 100 - b + b * n * N DIV L`` and ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. Only
    positive scores are ranked. Ranks start at 1; ties break by ascending ``doc_id``, nulls last.

    Null or empty texts have no terms. Rows in ``docs`` are not deduplicated. Rows that share an
    ``item_id``, including null, are merged into one item with the union of their terms. An item
    batch exceeds ``batch_bytes`` by at most one item. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if k < 1 or bm25.k1 < 0 or not 0 <= bm25.b <= 100:
        raise ValueError("k must be positive, k1 not negative, and b from 0 to 100")
    with scratch_tables(docs.sparkSession) as persist_result:
        terms, item_index = _batch_items(items, batch_bytes)
        results = [docs.sparkSession.createDataFrame([], _RESULTS_SCHEMA).limit(0)]
        for (batch,) in item_index.select("batch").distinct().collect():
            query_terms = terms.join(
                item_index.filter(f"batch = {batch}"), "key"
            ).select("item", "term")
            results.append(
                _search_batch(docs, query_terms.toArrow(), k, bm25, docs_per_tree)
            )
        rank_expr = f"row_number() {over(['item'], ['score DESC', 'doc_id NULLS LAST'])} AS rank"
        ranked = (
            reduce(DataFrame.union, results)
            .selectExpr("*", rank_expr)
            .filter(f"rank <= {k}")
        )
        return persist_result(
            ranked.join(item_index, "item").select(
                "key.item_id", "rank", "doc_id", "score"
            )
        )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise ``texts`` and return a flat binary array of terms and the term count per text."""
    data, bounds = utf8_bytes(pc.ascii_lower(texts))
    in_term = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    continues_term = np.r_[False, in_term] & np.r_[in_term, False]
    continues_term[bounds] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    ends = np.flatnonzero(in_term & ~continues_term[1:])
    offsets = np.r_[0, np.cumsum(ends + 1 - starts)]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[in_term])]
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return terms, np.diff(np.searchsorted(starts, bounds))


def _batch_items(items: DataFrame, batch_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``key, term`` pairs and each key's numeric ``item`` ID and ``batch``."""

    def tokenise(batch: pa.RecordBatch) -> dict:
        terms, counts = split_terms(batch["text"])
        row_indices = np.repeat(np.arange(len(batch)), counts)
        return {"key": batch["key"].take(row_indices), "term": terms.cast(pa.binary())}

    keyed = items.selectExpr("struct(item_id) AS key", TEXT)
    schema = f"key {keyed.schema['key'].dataType.simpleString()}, term binary"
    terms = materialize(map_texts(keyed, lambda: tokenise, schema).distinct())
    sizes = terms.groupBy("key").agg(
        *exprs(f"sum(length(term) + {_TERM_OVERHEAD_BYTES}) AS bytes")
    )
    running_totals = with_running_totals(
        range_partition(sizes, ["key"]), [], ["key"], item="bytes"
    )
    batch_expr = f"(item - bytes) DIV {batch_bytes} AS batch"
    return terms, materialize(running_totals.selectExpr("key", "item", batch_expr))


def _search_batch(
    docs: DataFrame, query_terms: pa.Table, k: int, bm25: Bm25Params, docs_per_tree: int
) -> DataFrame:
    """Return each partition's top ``k`` documents per item, given distinct ``item, term`` rows."""
    terms = (
        query_terms["term"].combine_chunks().cast(pa.large_binary()).dictionary_encode()
    )
    term_counts = materialize(_count_terms(docs, terms.dictionary))
    num_docs, total_length, weights = _compute_corpus_stats(
        term_counts, len(terms.dictionary)
    )
    item_ids, *vectors = _build_item_vectors(
        query_terms["item"].to_numpy(), terms.indices.to_numpy(), weights
    )
    broadcast_items = docs.sparkSession.sparkContext.broadcast((item_ids, vectors))
    k1, b = bm25

    def score_docs(top_k: TopKSearch, rows: pa.RecordBatch) -> None:
        sizes = rows["terms"].value_lengths().to_numpy()
        counts = rows["counts"].flatten().to_numpy().astype(np.int64)
        norms = [
            100 - b + b * n * num_docs // total_length
            for n in rows["length"].to_pylist()
        ]
        impacts = 10**9 * counts // (1000 * counts + k1 * np.repeat(norms, sizes))
        tree = build_tree_levels(sizes, rows["terms"].flatten().to_numpy(), impacts)
        doc_ids = rows["doc_id"]
        top_k.visit(
            tree, np.asarray(doc_ids.is_null()), doc_ids.fill_null(0).to_numpy()
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, vectors = broadcast_items.value
        top_k = TopKSearch(build_tree_levels(*vectors), k)
        for batch in batches:
            for offset in range(0, len(batch), docs_per_tree):
                score_docs(top_k, batch.slice(offset, docs_per_tree))
        hits = np.nonzero(top_k.best["score"])
        score, null_mask, doc_ids = (
            top_k.best[field][hits] for field in top_k.best.dtype.names
        )
        doc_ids = pa.array(doc_ids, mask=null_mask)
        yield pa.record_batch(
            {"item": item_ids[hits[0]], "doc_id": doc_ids, "score": score}
        )

    # Sort so that documents with the same most frequent term and similar length share a subtree.
    top_term_expr = (
        "element_at(terms, int(array_position(counts, array_max(counts)))) AS favourite"
    )
    matching = term_counts.filter("size(terms) > 0").selectExpr("*", top_term_expr)
    return matching.sortWithinPartitions("favourite", "length").mapInArrow(
        search_partition, _RESULTS_SCHEMA
    )


def _count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return ``doc_id, length, terms, counts`` for documents with any term, queried or not."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(batch: pa.RecordBatch) -> dict:
        terms, lengths = split_terms(batch["text"])
        term_ids = pc.index_in(terms, broadcast_vocab.value).fill_null(-1).to_numpy()
        keys = np.repeat(np.arange(len(batch)) << 32, lengths) | term_ids
        keys, counts = np.unique(keys[term_ids >= 0], return_counts=True)
        sizes = np.bincount(keys >> 32, minlength=len(batch))
        return {
            "doc_id": batch["doc_id"],
            "length": lengths,
            "terms": to_list_array(keys.astype(np.int32), sizes),
            "counts": to_list_array(counts.astype(np.int32), sizes),
        }

    schema = "doc_id long, length long, terms array<int>, counts array<int>"
    term_counts = map_texts(
        docs.selectExpr(DOC_ID, TEXT), lambda: count_batch, schema, slice_bytes=1 << 21
    )
    return term_counts.filter("length > 0")


def _compute_corpus_stats(
    term_counts: DataFrame, vocab_size: int
) -> tuple[int, int, np.ndarray]:
    """Return the document count, the total document length and each term's IDF weight."""
    num_docs, total_length = term_counts.agg(*exprs("count(*)", "sum(length)")).first()
    doc_freqs = (
        term_counts.selectExpr("explode(terms) AS term")
        .groupBy("term")
        .count()
        .toArrow()
    )
    weights = np.zeros(vocab_size, np.int64)
    weights[doc_freqs["term"].to_numpy()] = [
        math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs["count"].to_pylist()
    ]
    return num_docs, total_length, weights


def _build_item_vectors(
    items: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return item IDs, sizes, terms and weights, with items that share frequent terms adjacent."""
    frequency_order = np.lexsort((terms, weights[terms], weights[terms] == 0, items))
    item_ids, starts = np.unique(items[frequency_order], return_index=True)
    term_lists = [
        item_terms.tolist()
        for item_terms in np.split(terms[frequency_order], starts[1:])
    ]
    order = sorted(range(len(item_ids)), key=term_lists.__getitem__)
    terms = np.concatenate([term_lists[i] for i in order])
    return (
        item_ids[order],
        np.array([len(term_lists[i]) for i in order]),
        terms,
        weights[terms],
    )
