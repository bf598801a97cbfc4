"""Format preference pairs as a prompt and two loss-masked completions, without UDFs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    floor,
    get,
    least,
    length,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from fundgauge.functions.sql import exprs
from fundgauge.llm.frames import materialize
from fundgauge.operators.skew import skew_aware_join

SIDES = ("chosen", "rejected")


class ChatTemplate(NamedTuple):
    """Delimiters placed around a turn's role and after its content. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>\n"


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = CHATML, **options
) -> DataFrame:
    """Run :func:`format_preference_pairs` on one ``conv_id, turn, role, text`` table per side."""
    chosen, rejected = (
        df.selectExpr("conv_id", f"'{side}' AS side", "turn", "role", "text")
        for side, df in zip(SIDES, (chosen, rejected))
    )
    return format_preference_pairs(chosen.union(rejected), template, **options)


def format_preference_pairs(
    conversations: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
) -> DataFrame:
    """Build one preference pair per ``conv_id`` from ``conv_id, side, turn, role, text`` rows.

    ``side`` is ``chosen`` or ``rejected``; a turn with any other value, or null, belongs to both.

    ``prompt`` renders the common prefix of the two sides: the first ``shared_turns`` turns, which
    match on role and text. ``chosen`` and ``rejected`` render the remaining turns of each side.
    ``chosen_mask`` and ``rejected_mask`` list the ``start`` to ``end`` code point spans of each
    completion that contribute to the loss: the content and end marker of every ``trained_role``
    turn. A pair is ``usable`` if both completions contain such a turn.

    Each pair must fit in a single row, regardless of the number and length of its turns. Texts are
    shuffled only once, after map-side deduplication of turns.

    Turns are sorted by ``turn``, nulls last, then by role and text; only their relative order
    matters. Exact duplicate rows count once. A null role becomes ``unknown``, a null text becomes
    empty, and a null ``conv_id`` is a valid key. A conversation with only one side has an empty
    prompt. Other columns are ignored, and empty input returns no rows.
    """
    turns = conversations.selectExpr(
        "conv_id",
        f"explode(if(side IN {SIDES}, array(side), array{SIDES})) AS side",
        "struct(turn IS NULL AS unnumbered, turn, "
        "struct(coalesce(role, 'unknown') AS role, coalesce(text, '') AS text) AS said) AS turn",
    )
    side_aggs = (
        f"sort_array(collect_set(turn) FILTER (WHERE side = '{s}')).said {s}"
        for s in SIDES
    )
    turn_matches = (
        "array_append(zip_with(chosen, rejected, (one, other) -> one <=> other), false)"
    )
    pairs = (
        turns.groupBy("conv_id")
        .agg(*exprs(*side_aggs))
        .selectExpr("*", f"array_position({turn_matches}, false) - 1 AS shared_turns")
        .selectExpr(
            "conv_id",
            "shared_turns",
            "filter(chosen, (said, n) -> n < shared_turns) AS prompt",
            *(
                f"filter({side}, (said, n) -> n >= shared_turns) AS {side}"
                for side in SIDES
            ),
        )
    )
    has_trained_role = (array_contains(col(side).role, trained_role) for side in SIDES)
    return pairs.select(
        "conv_id",
        "shared_turns",
        *(_render_turns(name, template).alias(name) for name in ("prompt", *SIDES)),
        *(_mask(side, template, trained_role).alias(f"{side}_mask") for side in SIDES),
        least(*has_trained_role).alias("usable"),
    )


def infer_preference_sides(
    chat_log: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Infer a ``side`` for each row of an unlabeled ``conv_id, turn, role, text`` chat log.

    A conversation's final response is assumed to be better than the previous one, which needed a
    follow-up. Turns from that previous response up to, but excluding, the final one are labeled
    ``rejected``; all others are labeled ``both``. The chosen side therefore skips straight to the
    final response. No rows are added or otherwise modified.

    Responses are ``trained_role`` rows with a non-null ``turn``; rows that share a turn number
    count as one response. With fewer than two responses, the sides are identical. A null
    ``conv_id`` is a valid key, duplicate rows get the same side, and texts are not inspected. Other
    columns are ignored, and empty input returns no rows.
    """
    turns = chat_log.selectExpr("struct(conv_id) AS chat", "turn", "role", "text")
    rejected_ranges = (
        turns.filter(col("role") == trained_role)
        .groupBy("chat")
        .agg(*exprs("sort_array(collect_set(turn), false) AS answers"))
        .filter("size(answers) > 1")
        .selectExpr("chat", "answers[1] AS detour", "answers[0] AS last_answer")
    )
    side_expr = "if(turn >= detour AND turn < last_answer, 'rejected', 'both') AS side"
    joined = skew_aware_join(turns, materialize(rejected_ranges), ["chat"], "left")
    return joined.selectExpr("chat.conv_id", side_expr, "turn", "role", "text")


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.before_role), turn.role, lit(template.after_role))


def _render_body(turn: Column, template: ChatTemplate) -> Column:
    return concat(turn.text, lit(template.end_of_turn))


def _render_turns(turns_col: str, template: ChatTemplate) -> Column:
    rendered = transform(
        turns_col,
        lambda turn: concat(
            _render_header(turn, template), _render_body(turn, template)
        ),
    )
    return array_join(rendered, "")


def _mask(turns_col: str, template: ChatTemplate, trained_role: str) -> Column:
    def loss_span(turn: Column, end: Column) -> Column:
        start = end - length(_render_body(turn, template))
        return when(
            turn.role == trained_role, struct(start.alias("start"), end.alias("end"))
        )

    def rendered_length(turn: Column) -> Column:
        return (
            length(_render_header(turn, template))
            + length(_render_body(turn, template))
        ).cast("long")

    return array_compact(
        zip_with(
            turns_col, _prefix_sums(transform(turns_col, rendered_length)), loss_span
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums in O(n log n) with a Hillis-Steele (stride-doubling) scan."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step)
