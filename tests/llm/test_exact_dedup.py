import numpy as np
import pytest

from fundgauge.llm import exact_dedup, plain_sql, queries
from fundgauge.llm.exact_dedup import (
    History,
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from fundgauge.llm.perfect_hash import PerfectHash, digests_to_keys
from tests.builders import collect_sorted_tuples
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_df, prose, run_duckdb_query

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("count", [0, 1, 2, 20_000])
def test_hash_is_minimal_and_perfect(count):
    keys = digests_to_keys(np.random.default_rng(count).bytes(32 * count))
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert sum(perfect_hash.level_sizes) <= 3.5 * count + 16


def test_query_matches_reference_sql(spark, small):
    docs_df = queries.read_table(spark, small, "documents")
    expected = run_duckdb_query(plain_sql.EXACT_DEDUP, documents=docs_df)
    result_df = queries.exact_dedup(spark, small)
    assert_same_rows(result_df, expected)
    assert len(set(collect_sorted_tuples(result_df, "in_history", "kept"))) == 4


def test_short_duplicate_matches_whitespace_padded_document_in_history(spark):
    rows = [(1, "ab"), (2, "a" + " " * 50 + "b"), (3, "cd"), (4, "c d"), (5, "e" * 40)]
    assert collect_sorted_tuples(
        find_exact_duplicates(make_documents_df(spark, rows)),
        *DECISION_COLUMNS,
        "in_history",
    ) == [
        (1, 2, 2, False, True),
        (2, 2, 2, True, True),
        (3, 4, 2, False, False),
        (4, 4, 2, True, False),
        (5, 5, 1, True, True),
    ]


def test_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    rows = [(1, "ab"), (3, "a\x0b b"), (2, " a\tb"), (4, "a\xa0b")]
    rows += [(5, None), (6, ""), (7, " \r\n")]
    rows += [(8, "twice"), (8, "twice"), (8, "other"), (None, "twice"), (None, "alone")]
    docs_df = make_documents_df(
        spark, [*rows, (9, long_text), (10, long_text + " "), (11, long_text + "!")]
    )
    assert collect_sorted_tuples(find_exact_duplicates(docs_df), *DECISION_COLUMNS) == [
        (None, None, 1, True),
        (None, 8, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 1, True),
        (8, 8, 3, False),
        (8, 8, 3, True),
        (9, 10, 2, False),
        (10, 10, 2, True),
        (11, 11, 1, True),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_tuples(deduped_df)] == [
        None,
        2,
        4,
        7,
        8,
        8,
        10,
        11,
    ]


def test_deduplicates_against_saved_history_and_within_new_batch(spark, tmp_path):
    history_df = make_documents_df(spark, [(n, f"text {n % 500}") for n in range(1000)])
    build_index(history_df).write.parquet(str(tmp_path / "index"))
    history = History(history_df, spark.read.parquet(str(tmp_path / "index")))
    duplicate_rows = [(2000 + n, f"  text {n}") for n in range(300)]
    new_rows = [(3000 + n, f"new {n // 2}") for n in range(300)]
    assert collect_sorted_tuples(
        find_exact_duplicates(
            make_documents_df(spark, duplicate_rows + new_rows), history
        ),
        *DECISION_COLUMNS,
    ) == [
        *((2000 + n, n, 1, False) for n in range(300)),
        *((3000 + n, 3000 + n - n % 2, 2, n % 2 == 0) for n in range(300)),
    ]


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGEST", "unhex(sha2(left(text, 1), 256))")
    docs_df = make_documents_df(
        spark, [(1, "ab"), (2, "ac"), (3, "ab"), (4, "ac"), (5, "ad")]
    )
    assert collect_sorted_tuples(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size"
    ) == [
        (1, 1, 2),
        (2, 2, 2),
        (3, 1, 2),
        (4, 2, 2),
        (5, 5, 1),
    ]


def test_empty_table_and_empty_history(spark):
    empty_df = make_documents_df(spark, [])
    assert find_exact_duplicates(empty_df).collect() == []
    docs_df = make_documents_df(spark, [(1, "a"), (2, "a")])
    history = History(empty_df, build_index(empty_df))
    assert collect_sorted_tuples(
        find_exact_duplicates(docs_df, history), *DECISION_COLUMNS
    ) == [(1, 1, 2, True), (2, 1, 2, False)]
