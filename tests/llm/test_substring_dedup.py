import re
from collections import defaultdict
from itertools import groupby, product

import pytest

from fundgauge.llm import linking, queries, substring_dedup
from fundgauge.llm.substring_dedup import remove_duplicate_spans, tune_bands
from fundgauge.llm.text import Words
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    brute_force_components,
    make_documents_df,
    replace_random_words,
    prose,
    shingles,
    similar,
    words,
)


def brute_force_remaining_words(texts):
    """Return each text's words after removing long runs of duplicate windows and similar lines."""
    removed_positions = defaultdict(set)
    seen_windows = set()
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        tokens, start = text.encode().lower().split(), 0
        windows = [tuple(tokens[n : n + 50]) for n in range(len(tokens) - 49)]
        duplicate_starts = [
            n for n, window in enumerate(windows) if window in seen_windows
        ]
        removed_positions[doc_id].update(
            n + k for n in duplicate_starts for k in range(50)
        )
        seen_windows.update(windows)
        for line in text.split("\n"):
            if word_count := len(line.encode().split()):
                paragraphs[doc_id, start, word_count] = shingles(line)
            start += word_count
    for (doc_id, start, word_count), (canonical_doc_id, *_) in brute_force_components(
        paragraphs, similar
    ).items():
        removed_positions[doc_id].update(
            range(start, start + word_count) if doc_id != canonical_doc_id else ()
        )
    for positions in removed_positions.values():
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        ):
            if len(run := [position for _, position in run]) < 50:
                positions.difference_update(run)
    return {
        doc_id: [
            word
            for n, word in enumerate(text.encode().split())
            if n not in removed_positions[doc_id]
        ]
        for doc_id, text in texts.items()
    }


def assert_matches_brute_force(result_df, texts):
    rows = result_df.collect()
    assert {
        row.doc_id: row.text.encode().split() for row in rows
    } == brute_force_remaining_words(texts)
    for row in rows:
        text = texts[row.doc_id]
        for start, end in reversed(row.spans):
            text = text[:start] + text[end:]
        assert (row.text, row.removed_chars) == (
            text,
            len(texts[row.doc_id]) - len(text),
        )
    return sum(bool(row.spans) for row in rows)


def test_lsh_bands_meet_target_recall():
    num_bands, rows_per_band = tune_bands(0.75, 0.9995, 16)
    assert (num_bands, rows_per_band) == (14, 3)
    assert 1 - (1 - 0.75**rows_per_band) ** num_bands >= 0.9995


def test_query_matches_brute_force(spark, tiny):
    texts = dict(
        collect_sorted_tuples(
            queries.read_table(spark, tiny, "documents"), "doc_id", "text"
        )
    )
    assert assert_matches_brute_force(queries.substring_dedup(spark, tiny), texts) > 10


def test_removes_edited_paragraphs_and_embedded_passages_unless_too_short(spark):
    paragraph = words(1, 70)
    texts = [
        f"{prose(n, 9)}\n{replace_random_words(paragraph, n, n % 4)}\n{prose(-n, 3)}"
        for n in range(2, 90)
    ]
    for n in range(100, 140):
        passage = prose(n, 49 + n % 2)
        reformatted = re.sub("[a-z]", lambda match: match[0].upper(), passage).replace(
            " ", "\n", 9
        )
        texts.append(f"{prose(1000 + n, n)} {passage} {prose(2000 + n, 60)}")
        texts.append(
            f"😀 {prose(3000 + n, n % 7)} {reformatted} {prose(4000 + n, n % 3)}"
        )
    result_df = remove_duplicate_spans(
        make_documents_df(spark, enumerate(texts)), block=8
    )
    assert 60 < assert_matches_brute_force(result_df, dict(enumerate(texts))) < 108


def test_removes_short_paragraphs_when_adjacent_duplicates_reach_min_length(spark):
    # The texts and their edits are synthetic test data.
    lines = {
        word_count: prose(word_count, word_count)
        for word_count in (3, 24, 25, 26, 41, 42, 60)
    }
    edited_lines = {
        word_count: f"{line.rpartition(' ')[0]} edit"
        for word_count, line in lines.items()
    }
    wrapped_lines = [prose(100 + n, 12) for n in range(6)]
    removal_cases = [
        (f"own\n{edited_lines[41]}\n\n{edited_lines[42]}\nend", "own\n\nend"),
        (f"{edited_lines[26]}\n{edited_lines[24]}", ""),
        ("\n".join(f"{line} edit" for line in wrapped_lines), ""),
        (f"{prose(200, 40)} {lines[60]}\n{edited_lines[25]}", f"{prose(200, 40)} "),
    ]
    unchanged_texts = [
        f"{edited_lines[25]}\n{edited_lines[24]}",
        f"{edited_lines[41]}\nsomething new\n{edited_lines[42]}",
        f"{prose(201, 70)}\n{lines[3]}\n{prose(202, 70)}\n{lines[42]}",
    ]
    source_text = "\n".join([*lines.values(), "between", *wrapped_lines])
    texts, expected = zip(
        (source_text, source_text),
        *removal_cases,
        *zip(unchanged_texts, unchanged_texts),
    )
    result_df = remove_duplicate_spans(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_tuples(result_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_sparse_bucket_is_regrouped_by_rare_shingles_and_skips_tiling(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "_rim_tiles", pytest.fail)
    # All texts share a prefix, and each suffix has three near-duplicate variants.
    texts = [
        f"{prose(1, 50)} {prose(n, 25)} {last_word}"
        for n, last_word in product(range(2, 152), "abc")
    ]
    result_df = remove_duplicate_spans(
        make_documents_df(spark, enumerate(texts)), min_words=60, block=16
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [
        (n, text * (n % 3 == 0)) for n, text in enumerate(texts)
    ]


def test_hash_collisions_do_not_remove_distinct_windows(spark, monkeypatch):
    class CollidingWords(Words):
        def phrases(self, firsts, lengths):
            is_window = isinstance(lengths, int) and lengths == 50
            return Words.phrases(self, firsts, lengths) * (not is_window)

    monkeypatch.setattr(substring_dedup, "Words", CollidingWords)
    texts = [prose(1, 50), prose(2, 50)]
    result_df = remove_duplicate_spans(make_documents_df(spark, enumerate(texts * 2)))
    assert collect_sorted_tuples(result_df, "doc_id", "text") == list(
        enumerate([*texts, "", ""])
    )


def test_handles_edge_case_rows(spark):
    passage = prose(1, 60)
    long_text = prose(2, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{passage}\n{passage}"),
        (3, f"{passage}\n{passage}"),
    ]
    rows += [(4, f"{long_text} {passage}"), (None, f"{passage}\nend")]
    assert collect_sorted_tuples(
        remove_duplicate_spans(make_documents_df(spark, rows)), "doc_id", "text"
    ) == [
        (None, "\nend"),
        *rows[:4],
        (4, f"{long_text} "),
    ]


def test_handles_empty_and_whitespace_only_tables(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []
    assert collect_sorted_tuples(
        remove_duplicate_spans(make_documents_df(spark, [(1, " ")]))
    ) == [(1, " ", [], 0)]
