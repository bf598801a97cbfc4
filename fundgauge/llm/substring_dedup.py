"""Detect and remove paragraphs and passages that are duplicated across documents.

Paragraphs are matched with MinHash LSH (Broder, 1997). Candidates that collide in a band are
verified by exact Jaccard similarity, and the paragraphs of a connected component count as
duplicates everywhere except in its earliest document.

Paragraph matching misses a passage embedded in otherwise different paragraphs, because the overlap
is too small. Each sliding window of words therefore also gets a single-row MinHash, which adjacent
windows usually share (winnowing; Schleimer et al., 2003). Identical windows always collide on this
hash, and colliding windows are then compared.

Paragraphs are matched regardless of length. The minimum length is applied afterwards to each run of
adjacent duplicates, so a passage of short paragraphs is removed but an isolated common line is kept.
"""

import math
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from fundgauge.functions.sql import exprs
from fundgauge.llm.fetching import KeyBloomFilter, fetch_texts
from fundgauge.llm.frames import (
    ROW_KEY,
    ROW_KEY_FIELD,
    TEXT,
    map_texts,
    to_list_array,
    scratch_tables,
    materialize,
)
from fundgauge.llm.linking import BLOCK_MEMBERS, assign_blocks, link_blocks
from fundgauge.llm.text import Words, mix64, concat_ranges
from fundgauge.operators.skew import skew_aware_join

_RANK = f"coalesce(row_key.doc_id, {2**63 - 1}L) AS rank"


def tune_bands(threshold: float, recall: float, max_bands: int) -> tuple[int, int]:
    """Return the LSH ``(bands, rows)`` with the most rows that reaches ``recall`` at ``threshold``."""

    def required_bands(rows: int) -> int:
        return math.ceil(
            math.log1p(-recall) / math.log1p(-(min(threshold, 0.99) ** rows))
        )

    rows = next(rows for rows in count(1) if required_bands(rows + 1) > max_bands)
    return required_bands(rows), rows


def remove_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.75,
    shingle_size: int = 5,
    recall: float = 0.9995,
    max_bands: int = 16,
    block: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Remove spans of text that already appear in a document with a smaller id.

    Takes rows of ``doc_id, text`` and returns ``doc_id, text, spans, removed_chars`` for each.
    ``spans`` lists the removed ranges as ``start`` and ``end`` code point offsets in the input text.

    A duplicate is either a matching window of ``min_words`` words, or a paragraph (line) of any
    length that is linked to an earlier document's paragraph by Jaccard similarities of at least
    ``threshold`` over ``shingle_size``-word shingles. Adjacent or overlapping duplicates are merged,
    and runs of at least ``min_words`` words are removed. ``recall`` is the probability of finding a
    link exactly at the threshold. Matching ignores whitespace and ASCII case, and duplicates within
    a single document are kept.

    Null text stays null. Rows that share an id are treated as one document, as are all rows with a
    null id, which ranks last. Other columns are ignored, and empty input produces empty output.
    """
    banding = tune_bands(threshold, recall, max_bands)
    with scratch_tables(docs.sparkSession) as materialize_result:
        texts, paragraphs = _match_paragraphs(
            docs, min_words, threshold, shingle_size, banding, block
        )
        duplicates_by_doc = paragraphs.union(
            _find_duplicate_windows(texts, min_words)
        ).groupBy("row_key")
        agg_exprs = exprs(
            "collect_set(array(first, first + words)) AS cuts", "sum(words) AS words"
        )
        cuts = materialize_result(
            duplicates_by_doc.agg(*agg_exprs)
            .filter(f"words >= {min_words}")
            .drop("words")
        )
    return _remove_spans(docs, cuts, min_words)


def _match_paragraphs(
    docs: DataFrame,
    min_words: int,
    threshold: float,
    shingle_size: int,
    banding: tuple[int, int],
    block: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the texts with a hash collision, and ``row_key, first, words`` of duplicate paragraphs."""
    keyed_docs = docs.selectExpr(ROW_KEY, TEXT)
    with scratch_tables(docs.sparkSession) as materialize_result:
        signatures = materialize(
            _compute_signatures(keyed_docs, min_words, shingle_size).selectExpr(
                "*", _RANK
            ),
            "zstd",
        )
        # Collapse all paragraphs with identical words into a single node.
        earliest_expr = "min(struct(rank, row_key, first, words, bands)) AS earliest"
        nodes = materialize(
            _compute_band_keys(keyed_docs, shingle_size, *banding)
            .groupBy("digest")
            .agg(*exprs(earliest_expr, "max(rank) AS last_rank"))
            .select("digest", "earliest.*", "last_rank")
            .selectExpr("*", "monotonically_increasing_id() AS node")
        )
        bands = nodes.selectExpr(
            "node", "words AS size", "0D AS oddness", "explode(bands) group"
        )
        collisions = materialize(assign_blocks(bands, block))

        candidate_nodes = nodes.join(collisions.select("node"), "node", "left_semi")
        paragraph_expr = (
            "struct(node, struct(rank, digest) AS label, first, words) AS paragraph"
        )
        candidate_docs = (
            candidate_nodes.selectExpr("row_key", paragraph_expr)
            .unionByName(_find_window_collisions(signatures), allowMissingColumns=True)
            .groupBy("row_key")
            .agg(
                *exprs(
                    "collect_list(paragraph) AS paragraphs",
                    "collect_set(minimum) AS minima",
                )
            )
        )
        texts = fetch_texts(candidate_docs, docs).dropDuplicates(["row_key"])
        texts = materialize_result(texts.selectExpr("*", _RANK), "zstd")

        shingle_sets = materialize(_paragraph_shingle_sets(texts, shingle_size))
        components = link_blocks(collisions, shingle_sets, threshold, block)
        paragraphs = signatures.selectExpr("row_key", "rank", "inline(paragraphs)")
        return texts, materialize_result(
            _find_duplicate_paragraphs(paragraphs, nodes, components)
        )


def _minimizer_runs(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive ``size``-word windows that share a MinHash (minimum phrase hash).

    Returns each run's text index, first word index, window count and MinHash as parallel arrays.
    """
    phrase_words = (size + 2) // 3
    phrases_per_window = size - phrase_words + 1
    window_counts = np.maximum(words.counts - size + 1, 0)
    text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    first_words = concat_ranges(words.firsts, window_counts)
    minhashes = words.phrases(
        np.arange(len(words.starts) - phrase_words + 1), phrase_words
    )
    span = 1
    while span < phrases_per_window:
        step = min(span, phrases_per_window - span)
        minhashes = np.minimum(minhashes[:-step], minhashes[step:])
        span = span + step
    minhashes = minhashes[first_words]
    run_starts = np.flatnonzero(
        (np.diff(text_idx, prepend=-1) != 0) | (np.diff(minhashes, prepend=0) != 0)
    )
    return (
        text_idx[run_starts],
        first_words[run_starts],
        np.diff(run_starts, append=len(text_idx)),
        minhashes[run_starts],
    )


def _extract_paragraphs(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, dict, np.ndarray, np.ndarray]:
    """Split texts into paragraphs and hash their shingles.

    Returns each paragraph's text index, the ``first, words, digest`` columns, a flat array of all
    shingle hashes, and each paragraph's start offset in that array.
    """
    line_ends = np.r_[words.bounds, np.flatnonzero(words.data == ord("\n"))]
    word_offsets = np.unique(np.searchsorted(words.starts, line_ends))
    first_words = word_offsets[:-1]
    word_counts = np.diff(word_offsets)
    text_idx = np.searchsorted(words.firsts, first_words, side="right") - 1
    shingle_sizes = np.minimum(word_counts, shingle_size)
    shingle_counts = word_counts - shingle_sizes + 1
    shingles = words.phrases(
        concat_ranges(first_words, shingle_counts),
        np.repeat(shingle_sizes, shingle_counts),
    ).view(np.uint64)
    shingle_offsets = np.r_[0, np.cumsum(shingle_counts)]
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(shingle_offsets)
    ]
    columns = {
        "first": first_words - words.firsts[text_idx],
        "words": word_counts,
        "digest": pa.array(digests, pa.binary()),
    }
    return text_idx, columns, shingles, shingle_offsets[:-1]


def _compute_band_keys(
    texts: DataFrame, shingle_size: int, bands: int, rows: int
) -> DataFrame:
    """Compute each paragraph's LSH band keys, which are too large to store for every duplicate."""
    permutations = (mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)) | 1).reshape(
        bands, rows
    )

    def hash_bands(batch: pa.RecordBatch) -> dict:
        text_idx, columns, shingles, shingle_starts = _extract_paragraphs(
            Words(batch["text"]), shingle_size
        )
        keys = np.zeros((bands, len(text_idx)), np.uint64)
        for key, band in zip(keys, permutations):
            for permutation in band:
                key[:] = mix64(
                    key + np.minimum.reduceat(shingles * permutation, shingle_starts)
                )
        band_keys = to_list_array(
            keys.T.ravel().view(np.int64), np.full(len(text_idx), bands)
        )
        return {
            "row_key": batch["row_key"].take(text_idx),
            **columns,
            "bands": band_keys,
        }

    schema = (
        f"{ROW_KEY_FIELD}, first long, words long, digest binary, bands array<long>"
    )
    return map_texts(texts, lambda: hash_bands, schema).selectExpr("*", _RANK)


def _compute_signatures(
    texts: DataFrame, min_words: int, shingle_size: int
) -> DataFrame:
    """Compute each document's paragraph positions and digests, and its window MinHashes."""

    def compute_batch_signatures(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        paragraph_text_idx, columns, *_ = _extract_paragraphs(words, shingle_size)
        paragraphs = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        run_text_idx, *_, minhashes = _minimizer_runs(words, min_words)
        return {
            "row_key": batch["row_key"],
            "paragraphs": to_list_array(
                paragraphs, np.bincount(paragraph_text_idx, minlength=len(batch))
            ),
            "minima": to_list_array(
                minhashes, np.bincount(run_text_idx, minlength=len(batch))
            ),
        }

    paragraph_type = "struct<first: long, words: long, digest: binary>"
    schema = f"{ROW_KEY_FIELD}, paragraphs array<{paragraph_type}>, minima array<long>"
    return map_texts(texts, lambda: compute_batch_signatures, schema)


def _find_window_collisions(signatures: DataFrame) -> DataFrame:
    """Return ``row_key, minimum`` for window MinHashes that occur in more than one document."""
    minhashes = signatures.selectExpr("row_key", "rank", "explode(minima) AS minimum")
    collision_flags = minhashes.groupBy("minimum").agg(
        *exprs("min(rank) < max(rank) AS several")
    )
    return skew_aware_join(
        minhashes.drop("rank"),
        materialize(collision_flags.filter("several")),
        ["minimum"],
        "left_semi",
    )


def _paragraph_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    def build_shingle_sets(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        paragraph_lists = batch["paragraphs"]
        node, label, relative_starts, word_counts = paragraph_lists.flatten().flatten()
        first_words = (
            np.repeat(words.firsts, paragraph_lists.value_lengths())
            + relative_starts.to_numpy()
        )
        shingle_sets = words.shingle_sets(
            first_words, word_counts.to_numpy(), shingle_size
        )
        return {"node": node, "label": label, "values": shingle_sets}

    candidates = texts.filter("size(paragraphs) > 0").select("paragraphs", "text")
    schema = "node long, label struct<rank: long, digest: binary>, values array<long>"
    return map_texts(candidates, lambda: build_shingle_sets, schema)


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``row_key, first, words`` for paragraphs outside their component's earliest document."""
    exact_duplicates = nodes.filter("rank < last_rank").select("digest", "rank")
    digest_ranks = exact_duplicates.union(components.select("node.digest", "root.rank"))
    earliest_ranks = materialize(
        digest_ranks.groupBy("digest").agg(*exprs("min(rank) AS keeper"))
    )
    duplicates = skew_aware_join(paragraphs, earliest_ranks, ["digest"]).filter(
        "rank > keeper"
    )
    return duplicates.select("row_key", "first", "words")


def _find_duplicate_windows(texts: DataFrame, size: int) -> DataFrame:
    """Return ``row_key, first, words`` for windows that also appear in an earlier document.

    A run that appears in full in an earlier document needs no further checks, so only distinct runs
    are compared window by window. Both comparisons use a 128-bit key made up of the MinHash and a
    hash of all the words.
    """
    runs = materialize(_find_colliding_runs(texts, size))
    run_key = ["minimum", "whole"]
    agg_exprs = exprs(
        "min(rank) AS earliest", "max(rank) AS latest", "first(phrases) AS phrases"
    )
    distinct_runs = materialize(runs.groupBy(*run_key).agg(*agg_exprs))

    windows = distinct_runs.selectExpr(
        *run_key, "earliest", "posexplode(phrases) AS (place, phrase)"
    )
    agg_exprs = exprs("min(earliest) AS keeper", "max(earliest) AS last")
    shared_windows = materialize(
        windows.groupBy("minimum", "phrase").agg(*agg_exprs).filter("keeper < last")
    )
    partial_matches = (
        skew_aware_join(
            KeyBloomFilter(shared_windows, "phrase").passed(windows),
            shared_windows,
            ["minimum", "phrase"],
        )
        .filter("earliest > keeper")
        .groupBy(*run_key)
        .agg(*exprs("collect_list(place) AS places"))
    )
    duplicate_runs = distinct_runs.drop("phrases").join(
        partial_matches, run_key, "left"
    )
    duplicate_runs = materialize(
        duplicate_runs.filter("earliest < latest OR places IS NOT NULL")
    )
    window_spans_expr = (
        f"transform(places, place -> struct(first + place AS first, {size}L AS words))"
    )
    spans_expr = (
        f"inline(if(rank > earliest, array(struct(first, words)), {window_spans_expr}))"
    )
    return skew_aware_join(runs.drop("phrases"), duplicate_runs, run_key).selectExpr(
        "row_key", spans_expr
    )


def _find_colliding_runs(texts: DataFrame, size: int) -> DataFrame:
    """Return runs whose MinHash is in ``minima``, hashed in full (``whole``) and per window."""

    def hash_colliding_runs(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        columns = _minimizer_runs(words, size)
        has_collision = np.isin(columns[-1], batch["minima"].flatten().to_numpy())
        text_idx, first_words, window_counts, minhashes = (
            column[has_collision] for column in columns
        )
        return {
            "row_key": batch["row_key"].take(text_idx),
            "first": first_words - words.firsts[text_idx],
            "words": window_counts + size - 1,
            "minimum": minhashes,
            "whole": words.phrases(first_words, window_counts + size - 1),
            "phrases": to_list_array(
                words.phrases(concat_ranges(first_words, window_counts), size),
                window_counts,
            ),
        }

    candidates = texts.filter("size(minima) > 0").select("row_key", "minima", "text")
    hash_fields = "minimum long, whole long, phrases array<long>"
    schema = f"{ROW_KEY_FIELD}, first long, words long, {hash_fields}"
    return map_texts(candidates, lambda: hash_colliding_runs, schema).selectExpr(
        "*", _RANK
    )


def _remove_spans(docs: DataFrame, cuts: DataFrame, min_words: int) -> DataFrame:
    """Merge each document's word ranges and remove those at least ``min_words`` words long."""

    def remove_batch_spans(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        spans = [[] for _ in texts]
        affected_rows = np.flatnonzero(batch["cuts"].is_valid())
        words = Words(batch["text"].take(affected_rows))
        for row, text_offset, first_word in zip(
            affected_rows, words.bounds, words.firsts
        ):
            data = texts[row].encode()
            kept_parts = []
            byte_pos = 0
            char_pos = 0
            for start_word, end_word in _merged(
                batch["cuts"][row].values.flatten().to_numpy()
            ):
                if end_word - start_word < min_words:
                    continue
                start_byte = words.starts[first_word + start_word] - text_offset
                end_byte = words.ends[first_word + end_word - 1] - text_offset
                kept_parts.append(data[byte_pos:start_byte].decode())
                start_char = char_pos + len(kept_parts[-1])
                byte_pos = end_byte
                char_pos = start_char + len(data[start_byte:end_byte].decode())
                spans[row].append((start_char, char_pos))
            texts[row] = "".join(kept_parts) + data[byte_pos:].decode()
        return {
            "doc_id": batch["doc_id"],
            "absent": batch["absent"],
            "text": texts,
            "spans": spans,
        }

    bloom_filter = KeyBloomFilter(cuts, "row_key")
    rows = docs.selectExpr(ROW_KEY, "text IS NULL AS absent", TEXT)
    unchanged = bloom_filter.stopped(rows).selectExpr(
        "row_key.doc_id", "absent", "text", "array()"
    )
    rows = bloom_filter.passed(rows).join(cuts.hint("shuffle_hash"), "row_key", "left")
    schema = "doc_id long, absent boolean, text string, spans array<struct<start: long, end: long>>"
    result = map_texts(
        rows.select("row_key.doc_id", "absent", "text", "cuts"),
        lambda: remove_batch_spans,
        schema,
    )
    return result.union(unchanged).selectExpr(
        "doc_id",
        "if(absent, NULL, text) AS text",
        "spans",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS removed_chars",
    )


def _merged(endpoints: np.ndarray) -> list[list[int]]:
    merged = []
    for start, end in sorted(endpoints.reshape(-1, 2).tolist()):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
