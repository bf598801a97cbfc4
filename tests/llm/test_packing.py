import math
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundgauge.llm import queries, tokens
from fundgauge.llm.fill_patterns import (
    SumIndex,
    best_fit_decreasing,
    build_packing_patterns,
    sequence_count,
)
from fundgauge.llm.packing import pack_sequences, sequences
from fundgauge.llm.tokens import CachingEncoder, tokenize_into_pieces
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpus import make_documents_df, prose, with_clashing_columns

FRAGMENTS = [
    *"a1.é語😀\0 \n\t\x0b\x1c\x85\xa0\u2003\u3000",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]
HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 9))
deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 300)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(tokenizer)

    @deterministic_settings
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_matches_tokenizer(texts):
        token_ids, end_offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, end_offsets[:-1])
        ] == expected

    assert_matches_tokenizer()


@deterministic_settings
@given(HISTOGRAMS)
def test_patterns_use_each_piece_once_within_capacity(histogram):
    for patterns in (
        build_packing_patterns(histogram, 40),
        best_fit_decreasing(histogram, 40),
    ):
        assert all(sum(lengths) <= 40 and count > 0 for lengths, count in patterns)
        assert (
            Counter(length for lengths, count in patterns for length in lengths * count)
            == histogram
        )


@deterministic_settings
@given(HISTOGRAMS, st.integers(1, 40))
def test_sum_index_finds_complement_when_one_exists(histogram, gap):
    index = SumIndex(histogram, 40)
    for length in list(histogram)[::2]:
        index.take(length, histogram.pop(length))
    lengths = [0, *histogram]
    candidates = (
        Counter(filter(None, (a, b, gap - a - b))) for a in lengths for b in lengths
    )
    feasible = [
        candidate for candidate in candidates if candidate <= Counter(histogram)
    ]
    complement = index.complement(gap, Counter())
    assert complement in feasible if feasible else complement is None


def test_exact_complements_need_fewer_sequences_than_best_fit_alone():
    histogram = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert (
        sum(pattern.sequences for pattern in build_packing_patterns(histogram, 100))
        == 9 * 10**9
    )
    assert (
        sum(pattern.sequences for pattern in best_fit_decreasing(histogram, 100))
        == 11 * 10**9
    )


@deterministic_settings
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 60)))
def test_never_needs_more_sequences_than_naive_best_fit_decreasing(histogram):
    gaps = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not any(gap >= length for gap in gaps):
            gaps.append(40)
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length
    assert sequence_count(best_fit_decreasing(histogram, 40)) == len(gaps)
    assert sequence_count(build_packing_patterns(histogram, 40)) <= len(gaps)


@pytest.mark.parametrize(
    ("mean", "deviation"), [(750, 150), (900, 300), (600, 100), (500, 60)]
)
def test_exact_fills_beat_best_fit_on_normally_distributed_lengths(mean, deviation):
    lengths = (
        np.random.default_rng(0)
        .normal(mean, deviation, 20_000)
        .clip(1, 2048)
        .astype(int)
    )
    histogram = Counter(lengths.tolist())
    patterns = build_packing_patterns(histogram, 2048)
    assert sequence_count(patterns) < sequence_count(
        best_fit_decreasing(histogram, 2048)
    )
    full_patterns = [pattern for pattern in patterns if sum(pattern.lengths) == 2048]
    assert sequence_count(full_patterns) > 0.4 * sequence_count(patterns)


def test_query_packs_all_tokens_contiguously_into_fewest_sequences(
    spark, small, ids_of
):
    docs = collect_sorted_tuples(
        queries.read_table(spark, small, "documents"), "doc_id", "text"
    )
    token_ids = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in docs}
    pieces = (
        queries.sequence_packing(spark, small)
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    assert list(pieces.groupby("doc_id").length.sum()) == list(
        map(len, token_ids.values())
    )
    assert (
        pieces.start + pieces.length == pieces.groupby("doc_id").length.cumsum()
    ).all()
    assert set(pieces[pieces.piece > 0].length) == {2048}
    for row in pieces.itertuples():
        assert (
            zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
            == row.ids_crc32
        )
    pieces = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        pieces.offset + pieces.length == end_offsets
    ).all() and end_offsets.max() == 2048
    assert pieces.sequence_id.nunique() == math.ceil(pieces.length.sum() / 2048)


def test_edge_case_rows_round_trip_through_packing(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, " a" * 63),
    ]
    rows += [(5, " a" * 64), (6, prose(1, 30_000))]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), get_tokenizer_path(), capacity=64
    )
    unpacked = Counter()
    for row in sequences(pack_sequences(pieces_df, capacity=64)).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        unpacked.update(
            (doc_id, tuple(part))
            for doc_id, part in zip(row.doc_ids, parts, strict=True)
        )
    assert unpacked == Counter(
        (doc_id, tuple(token_ids[max(0, end - 64) : end]))
        for doc_id, token_ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for end in range(len(token_ids), 0, -64)
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces_df = with_clashing_columns(
        make_df(spark, "doc_id long, piece int, offset int", [(1, 0, 9)])
    )
    pieces_df = pieces_df.drop("length").selectExpr("*", "5 AS length")
    expected = pieces_df.first().asDict() | {"sequence_id": 0, "offset": 0}
    assert pack_sequences(pieces_df).first().asDict() == expected
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        pack_sequences(pieces_df, capacity=4)


def test_assembles_sequences_from_edge_case_pieces(spark):
    rows = [
        (None, 1, None, b"b"),
        (None, 0, 7, b"a"),
        (None, 0, 7, b"a"),
        (None, 0, 6, None),
    ]
    packed_df = make_df(
        spark, "sequence_id long, offset long, doc_id long, ids binary", rows
    )
    sequences_df = sequences(with_clashing_columns(packed_df))
    assert collect_sorted_tuples(sequences_df) == [
        (None, b"aab", [6, 7, 7, None], [0, 0, 0, 1])
    ]
    assert sequences(packed_df.limit(0)).collect() == []


def test_handles_empty_table(spark):
    assert queries.tokenize_and_pack(make_documents_df(spark, [])).collect() == []
