"""All insults and obfuscated spellings in this module are synthetic test data."""

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundgauge.llm import queries
from fundgauge.llm.lexicon import (
    Lexicon,
    normalise_texts,
    folding_table,
    build_evidence_scorer,
)
from fundgauge.llm.toxicity import (
    ENGLISH_LEXICON,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpus import make_documents_df, prose

LABELS_SCHEMA = "doc_id long, toxic int"
WORD = st.text("ab", min_size=1, max_size=2)
PHRASE = st.lists(WORD, min_size=1, max_size=3).map(" ".join)
TERM = PHRASE | PHRASE.map("{}*".format)


def compute_evidence(text, lexicon=ENGLISH_LEXICON):
    return build_evidence_scorer(lexicon, folding_table())(
        *normalise_texts([text], folding_table())
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT!!",
        "1d10t",
        "іdіоt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200biot",
        "id!ot",
        "(lo$3r)",
    ],
)
def test_detects_obfuscated_terms(disguised):
    assert compute_evidence(f"you {disguised}") == compute_evidence("you idiot") > 0


def test_ignores_substrings_and_exception_phrases():
    assert (
        compute_evidence(
            "An oxymoron: take out the\ntrash to the trash can, with the soap scum."
        )
        == 0
    )
    assert compute_evidence("soap scum, idiot") == compute_evidence("soap bar, idiot")


def test_evidence_uses_max_weight_per_word_and_is_length_normalised():
    lexicon = Lexicon({"blarg*": 0.5, "blargle": 1.0, "go away": 0.25})
    assert compute_evidence("blargle", lexicon) == 2 * compute_evidence(
        "blarghs", lexicon
    )
    assert compute_evidence("blargle blargle", lexicon) == 8 * compute_evidence(
        "go, away", lexicon
    )
    assert (
        compute_evidence("blargle" + " fine" * 1000, lexicon)
        < compute_evidence("blargle", lexicon) / 5
    )
    assert compute_evidence("blargle", Lexicon({})) == 0


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(WORD, min_size=8), st.dictionaries(TERM, st.integers(1, 9)), st.lists(TERM)
)
def test_automaton_matches_brute_force_search(words, weights, exceptions):
    text = f" {' '.join(words)} "

    def find_spans(term):
        pattern = f" {term} ".replace("* ", "")
        return [
            (n, n + len(pattern))
            for n in range(len(text))
            if text.startswith(pattern, n)
        ]

    exception_spans = [span for phrase in exceptions for span in find_spans(phrase)]
    max_weights = {}
    for term in sorted(weights, key=weights.get):
        for start, end in find_spans(term):
            if not any(
                first <= start and end <= last for first, last in exception_spans
            ):
                max_weights[start] = weights[term]
    expected = sum(max_weights.values()) / (len(words) + 25) ** 0.5
    obfuscated = text.replace("a", "4").replace("b", "В")
    assert compute_evidence(obfuscated, Lexicon(weights, exceptions)) == pytest.approx(
        expected
    )


def test_held_out_recall_and_false_positive_rate(spark, small):
    labels = queries.read_table(spark, small, "labels")
    scored = queries.toxicity(spark, small).join(labels, "doc_id", "left").toPandas()
    assert list(scored.held_out) == list(map(is_held_out, scored.doc_id))
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    held_out = scored[scored.held_out]
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.75
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.02


def test_fit_lexicon_learns_stems_without_leaking_held_out_labels(spark):
    def make_insults(n):
        return f"zorbl{n} zorblo{n}" if is_held_out(n) else f"grumpf{n} grumpfa{n}"

    texts = [f"clown {prose(n, 40)} {make_insults(n) * (n < 80)}" for n in range(400)]
    docs = make_documents_df(spark, enumerate(texts))
    labels = [*((n, int(n < 80)) for n in range(400)), (None, 1), (399, None), (0, 1)]
    lexicon = fit_lexicon(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert compute_evidence("grumpfen grumpfig", lexicon) > lexicon.threshold
    assert compute_evidence("zorblen zorblig clown", lexicon) == 0
    assert compute_evidence("moron", lexicon) > 0


def test_handles_null_empty_duplicate_and_long_documents(spark):
    long_text = prose(1, 200_000)
    clean_rows = [
        (None, "fine"),
        (1, None),
        (2, ""),
        (3, "!@|\u0301"),
        (3, "!@|\u0301"),
        (4, long_text),
    ]
    docs = make_documents_df(
        spark, [*clean_rows, (5, long_text + " moron" * 99), (None, "stupid moron")]
    )
    scores = collect_sorted_tuples(
        score_toxicity(docs).selectExpr("doc_id", "ceil(2 * score)")
    )
    assert scores == [
        (None, 0),
        (None, 2),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 0),
        (4, 0),
        (5, 2),
    ]
    assert collect_sorted_tuples(drop_toxic(docs)) == collect_sorted_tuples(
        make_documents_df(spark, clean_rows)
    )
    assert drop_toxic(docs).columns == docs.columns


def test_fit_lexicon_returns_base_lexicon_without_both_classes(spark):
    empty_df = make_documents_df(spark, [])
    labels = make_df(spark, LABELS_SCHEMA, [(1, 1)])
    for docs in (empty_df, make_documents_df(spark, [(1, "x")])):
        assert fit_lexicon(docs, labels) == ENGLISH_LEXICON
    assert score_toxicity(empty_df).collect() == drop_toxic(empty_df).collect() == []


def test_uninformative_labels_leave_term_count_and_threshold_unchanged(spark):
    docs = make_documents_df(spark, [(1, None), (2, "fine")])
    lexicon = fit_lexicon(docs, make_df(spark, LABELS_SCHEMA, [(1, 1), (2, 0)]))
    assert (len(lexicon.weights), lexicon.threshold) == (
        len(ENGLISH_LEXICON.weights),
        ENGLISH_LEXICON.threshold,
    )
