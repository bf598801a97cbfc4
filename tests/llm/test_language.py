from collections import Counter
from random import Random

import numpy as np
import pytest

from fundgauge.llm import language, queries
from fundgauge.llm.frames import HOLDOUT_CONDITION
from fundgauge.llm.language import FtrlOptimizer, fit_language_model, identify_languages
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpus import make_documents_df, with_clashing_columns

# Synthetic languages. The first two differ only in their letter frequencies.
ALPHABETS = {"north": "aaabbcde ", "south": "abcddeee ", "east": "語言文字 "}


def generate_text(lang, seed, length):
    return "".join(Random(seed).choices(ALPHABETS[lang], k=length))


def labelled(spark, seeds):
    rows = [
        (seed, generate_text(lang := list(ALPHABETS)[seed % 3], seed, 8), lang)
        for seed in seeds
    ]
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string, lang string", rows)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled(spark, range(6000)))


def test_scores_are_calibrated_on_unseen_ambiguous_texts(spark, model):
    holdout_df = labelled(spark, range(6000, 12_000))
    scored = identify_languages(holdout_df, model).join(
        holdout_df.select("doc_id", "lang"), "doc_id"
    )
    scored = scored.selectExpr("score", "lang = lang_pred AS right").toPandas()
    assert 0.85 < scored.right.mean() < 0.99
    for _, score_bin in scored.groupby(scored.score > 0.85):
        assert score_bin.score.mean() == pytest.approx(score_bin.right.mean(), abs=0.05)


def test_fit_matches_dense_tf_idf_and_ftrl_reference(spark, monkeypatch):
    # Use enough hash bits to avoid collisions between these n-grams.
    monkeypatch.setattr(language, "HASH_BITS", 24)
    docs_df = labelled(spark, range(120))
    languages = sorted(ALPHABETS)
    ftrl = FtrlOptimizer()
    texts = [text for _, text in collect_sorted_tuples(docs_df, "doc_id", "text")]
    padded_texts = [f" {' '.join(text.split())} " for text in texts]
    ngrams = [
        Counter(
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        )
        for text in padded_texts
    ]
    counts = np.array(
        [
            [doc_ngrams[ngram] for ngram in sorted(set().union(*ngrams))]
            for doc_ngrams in ngrams
        ]
    )
    idf = 1 + np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0)))
    features = (counts > 0) * (1 + np.log(counts.clip(1))) * idf
    features = np.c_[
        features / np.linalg.norm(features, axis=1, keepdims=True),
        np.full(len(texts), 0.1),
    ]

    def compute_weights(linear, grad_sq_sum):
        denominator = (ftrl.beta + np.sqrt(grad_sq_sum)) / ftrl.alpha + ftrl.l2
        return np.where(
            np.abs(linear) > ftrl.l1,
            (np.sign(linear) * ftrl.l1 - linear) / denominator,
            0,
        )

    def softmax(logits):
        return np.exp(logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True))

    train_df = language._stratified_sample(docs_df, languages, [40] * 3, 2000).where(
        "NOT calibrates"
    )
    examples = collect_sorted_tuples(train_df, "shard", "place", "label", "text")
    state = np.zeros((2, features.shape[1], 3))
    for _ in range(ftrl.passes):
        shard_states = np.array([state] * language.SHARDS)
        for shard, _, label, text in examples:
            (linear, grad_sq_sum), row = (
                shard_states[shard],
                features[texts.index(text)],
            )
            weights = compute_weights(linear, grad_sq_sum)
            gradient = np.outer(row, softmax(row @ weights) - np.eye(3)[label])
            sigma = (
                np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)
            ) / ftrl.alpha
            shard_states[shard] += gradient - sigma * weights, gradient**2
        state = shard_states.mean(axis=0)

    fitted_model = fit_language_model(docs_df)
    assert len(fitted_model.features.idf) == len(idf)
    probabilities = softmax(
        features @ compute_weights(*state) / fitted_model.temperature
    )
    _, predicted, scores = zip(
        *collect_sorted_tuples(identify_languages(docs_df, fitted_model))
    )
    assert list(predicted) == [
        languages[index] for index in probabilities.argmax(axis=1)
    ]
    assert scores == pytest.approx(probabilities.max(axis=1), abs=1e-5)


def test_breaks_ties_by_language_name(spark, model):
    zero_weight_model = model._replace(weights=model.weights * 0)
    result_df = identify_languages(
        make_documents_df(spark, [(1, "abc")]), zero_weight_model
    )
    assert collect_sorted_tuples(result_df) == [(1, "east", pytest.approx(1 / 3))]


def test_stronger_l1_penalty_gives_sparser_weights(spark, model):
    sparse_model = fit_language_model(
        labelled(spark, range(6000)), ftrl=FtrlOptimizer(l1=0.5)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    )


def test_classifies_holdout_documents_without_label_leakage(spark, small, tmp_path):
    docs_df = queries.read_table(spark, small, "documents")
    masked_df = docs_df.selectExpr(
        "doc_id", "text", f"if({HOLDOUT_CONDITION}, 'secret', lang) AS lang"
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = (
        queries.language_id(spark, str(tmp_path)).join(docs_df, "doc_id").toPandas()
    )
    assert len(predictions) == docs_df.count() and "secret" not in set(
        predictions.lang_pred
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98


def test_handles_edge_case_rows(spark, model):
    mostly_south = generate_text("north", 1, 50_000) + generate_text(
        "south", 2, 1_000_000
    )
    rows = [
        (None, "文"),
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (3, "12 + 3 😀"),
        (4, mostly_south),
    ]
    result_df = identify_languages(make_documents_df(spark, [*rows, (5, "ж")]), model)
    unambiguous_df = result_df.where("doc_id IS DISTINCT FROM 5")
    assert collect_sorted_tuples(
        unambiguous_df.selectExpr("doc_id", "lang_pred", "ceil(score)")
    ) == [
        (None, "east", 1),
        *((doc_id, "und", 0) for doc_id in (1, 2, 3, 3)),
        (4, "south", 1),
    ]
    assert result_df.where("doc_id = 5").first().lang_pred in ALPHABETS


def test_handles_empty_and_single_language_training_data(spark):
    docs_df = make_df(
        spark, "doc_id long, text string, lang string", [(1, "a", "x"), (2, "b", None)]
    )
    assert collect_sorted_tuples(
        identify_languages(docs_df, fit_language_model(docs_df))
    ) == [(1, "x", 1), (2, "x", 1)]
    empty_model = fit_language_model(docs_df.limit(0))
    assert collect_sorted_tuples(identify_languages(docs_df, empty_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert identify_languages(docs_df.limit(0), empty_model).collect() == []
