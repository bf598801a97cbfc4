"""Tests for preference pair formatting. All chat turns are synthetic."""

from itertools import groupby, takewhile
from random import Random

import pytest

from fundgauge.llm import plain_sql, queries
from fundgauge.llm.chat import (
    ChatTemplate,
    format_preferences,
    format_preference_pairs,
    infer_preference_sides,
)
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpus import run_duckdb_query, with_clashing_columns
from tests.test_plans import nodes

PLAIN = ChatTemplate("[", "]", ".")


def make_turns_df(spark, rows):
    rows = make_df(spark, "conv_id long, turn long, role string, text string", rows)
    return with_clashing_columns(rows)


def render_chatml(conversation):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


def assert_matches_reference_rendering(row, pair):
    prefix_len = len(list(takewhile(lambda turns: turns[0] == turns[1], zip(*pair))))
    assert (row.shared_turns, row.prompt) == (
        prefix_len,
        render_chatml(pair[0][:prefix_len]),
    )
    has_response = []
    for side, conversation in zip(("chosen", "rejected"), pair):
        assert row[side] == render_chatml(conversation[prefix_len:])
        masked_spans = [row[side][start:end] for start, end in row[f"{side}_mask"]]
        responses = [
            text for role, text in conversation[prefix_len:] if role == "assistant"
        ]
        assert masked_spans == [f"{text}<|im_end|>\n" for text in responses]
        has_response.append(bool(responses))
    assert row.usable == all(has_response)


def test_pairs_match_reference_rendering(spark):
    rng = Random(1)

    def make_chat(max_turns):
        texts = ["yes", "Yes", "", "😀 é", "<|im_end|>\n"]
        roles = rng.choices(
            ["user", "assistant", "system"], k=rng.randint(0, max_turns)
        )
        return [(role, rng.choice(texts)) for role in roles]

    pairs = [
        (prefix + make_chat(3), prefix + make_chat(3))
        for prefix in (make_chat(5) for _ in range(150))
    ]
    # The chosen and rejected sides use different turn numbering.
    rows_by_side = [
        [
            (n, step * k, *message)
            for n, pair in enumerate(pairs)
            for k, message in enumerate(pair[side])
        ]
        for side, step in ((0, 1), (1, 10))
    ]
    formatted_df = format_preferences(
        *(make_turns_df(spark, rows[::-1]) for rows in rows_by_side)
    )
    assert not [
        node for node in nodes(formatted_df) if "Python" in node or "Arrow" in node
    ]
    assert nodes(formatted_df).count("Exchange") == 1
    rows = sorted(formatted_df.collect())
    for row, pair in zip(rows, filter(any, pairs), strict=True):
        assert_matches_reference_rendering(row, pair)


@pytest.mark.parametrize(("shared", "own"), [(1025, 1), (3, 40_000)])
def test_long_pair_produces_single_row(spark, shared, own):
    def make_chat(side):
        texts = [*map(str, range(shared)), *(f"{side} {n}" for n in range(own))]
        return [(("user", "assistant")[n % 2], text) for n, text in enumerate(texts)]

    pair = make_chat("good"), make_chat("bad")
    side_dfs = (
        make_turns_df(spark, [(1, n, *message) for n, message in enumerate(side)])
        for side in pair
    )
    (row,) = format_preferences(*side_dfs).collect()
    assert_matches_reference_rendering(row, pair)


def test_edge_case_rows(spark):
    long_text = "word " * 200_000
    prefix = [*[(None, 0, None, None)] * 2, (None, 1, "u", "b"), (None, 1, "u", "a")]
    chosen = [
        *prefix,
        (None, None, "assistant", long_text),
        (7, 0, "assistant", "alone"),
    ]
    rejected = [*prefix, (None, 5, "assistant", "no")]
    formatted_df = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected), PLAIN
    )
    assert collect_sorted_tuples(
        formatted_df, "conv_id", "prompt", "chosen", "rejected", "usable"
    ) == [
        (
            None,
            "[unknown].[u]a.[u]b.",
            f"[assistant]{long_text}.",
            "[assistant]no.",
            True,
        ),
        (7, "", "[assistant]alone.", "", False),
    ]


def test_single_table_input_assigns_unlabeled_turns_to_both_sides(spark):
    rows = [(1, None, 0, "system", "s"), (1, "prompt", 1, "user", "q")]
    rows += [(1, side, 2, "user", "r") for side in ("chosen", "rejected")]
    rows += [
        (1, "chosen", 3, "assistant", "yes"),
        (1, "rejected", 3, "assistant", "no"),
    ]
    labeled_df = make_df(
        spark, "conv_id long, side string, turn long, role string, text string", rows
    )
    (row,) = format_preference_pairs(labeled_df, PLAIN).collect()
    texts = [row.prompt, row.chosen, row.rejected]
    assert texts == ["[system]s.[user]q.[user]r.", "[assistant]yes.", "[assistant]no."]


def test_empty_tables(spark):
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).collect()
        == []
    )
    assert (
        format_preference_pairs(
            infer_preference_sides(make_turns_df(spark, []))
        ).collect()
        == []
    )


def test_query_prefers_final_response_over_previous_attempt(spark, small):
    conversations_df = queries.read_table(spark, small, "conversations")
    all_turns = collect_sorted_tuples(
        conversations_df, "conv_id", "turn", "role", "text"
    )
    formatted_df = queries.preference_formatting(spark, small)
    assert not [
        node for node in nodes(formatted_df) if "Python" in node or "Arrow" in node
    ]
    rows = sorted(formatted_df.collect())
    for row, (_, turns) in zip(
        rows, groupby(all_turns, lambda turn: turn[0]), strict=True
    ):
        messages = [turn[2:] for turn in turns]
        response_indices = [
            n for n, (role, _) in enumerate(messages) if role == "assistant"
        ]
        chosen = (
            messages[: response_indices[-2]] + messages[response_indices[-1] :]
            if len(response_indices) > 1
            else messages
        )
        assert_matches_reference_rendering(row, (chosen, messages))
    assert sum(row.usable for row in rows) > len(rows) / 2
    expected = run_duckdb_query(
        plain_sql.PREFERENCE_FORMATTING, conversations=conversations_df
    )
    assert [row.asDict(True) for row in rows] == expected.sort_by("conv_id").to_pylist()


def test_infer_preference_sides_handles_edge_case_rows(spark):
    shared_turns = [
        (None, 0, "user", None),
        (None, 5, "assistant", ""),
        (None, None, "assistant", "late"),
    ]
    shared_turns += [
        (1, 1, "assistant", "tied"),
        (1, 1, "assistant", "word " * 200_000),
        (2, 0, None, ""),
    ]
    rejected_turns = [(None, 1, "assistant", "twice")] * 2 + [
        (None, 1, "user", "tie"),
        (None, 2, None, ""),
    ]
    expected = [("both", *row) for row in shared_turns] + [
        ("rejected", *row) for row in rejected_turns
    ]
    labeled_df = infer_preference_sides(
        make_turns_df(spark, shared_turns + rejected_turns)
    )
    actual = collect_sorted_tuples(
        labeled_df, "side", "conv_id", "turn", "role", "text"
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    usable = collect_sorted_tuples(
        format_preference_pairs(labeled_df), "conv_id", "usable"
    )
    assert usable == [(None, True), (1, False), (2, False)]
