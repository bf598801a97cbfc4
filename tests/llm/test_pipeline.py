from collections import Counter

import pytest

import corpus_pipeline
from fundgauge.llm.frames import materialize
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpus import replace_random_words, prose, with_clashing_columns, words

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, "doc_id long, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_every_stage_takes_effect(spark, folder):
    clean_rows = [(n, prose(n, 80), "large" if n < 270 else None) for n in range(300)]
    # The toxic text is synthetic test data.
    dirty_rows = [
        (300, "you stupid m0r0n", "large"),
        (301, prose(1, 80), "large"),
        clean_rows[2],
    ]
    dirty_rows += [
        (302, replace_random_words(words(3, 80), 1, 1), "large"),
        (303, None, None),
        (304, "", None),
    ]
    docs_df = input_df = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, clean_rows + dirty_rows)
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        )
    assert ids_by_stage["toxicity"] == Counter([*range(300), 2, 301, 302, 303, 304])
    assert ids_by_stage["exact_dedup"] == Counter([*range(300), 302, 303])
    assert ids_by_stage["near_dedup"] == Counter([*range(300), 303])
    small_source_count = sum(
        copies for doc_id, copies in ids_by_stage["source_mix"].items() if doc_id >= 270
    )
    assert small_source_count / ids_by_stage["source_mix"].total() == pytest.approx(
        0.25, abs=0.07
    )
    assert ids_by_stage["sequence_packing"] == ids_by_stage["source_mix"]


def test_each_stage_handles_edge_case_rows(spark, folder):
    long_text = prose(1, 120_000)
    rows = [
        (1, long_text, "a"),
        (2, f"{long_text} ", "a"),
        (3, f"{long_text} end", "a"),
        (4, None, "a"),
    ]
    rows += [
        (5, "", "a"),
        (6, "tie", "a"),
        (None, "tie", "a"),
        *[(7, "twice", "a")] * 2,
    ]
    rows += [(7, "Twice", "a"), (8, None, None)]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    stages = corpus_pipeline.STAGES
    outputs = {name: stage(spark, docs_df, folder) for name, stage in stages}
    ids_by_stage = {
        name: [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for name, df in outputs.items()
    }
    assert ids_by_stage["toxicity"] == [None, 1, 2, 3, 4, 5, 6, 7, 7, 7, 8]
    assert ids_by_stage["exact_dedup"] == [2, 3, 4, 6, 7, 7]
    assert ids_by_stage["near_dedup"] == [1, 4, 5, 6, 7, 7, 8]
    assert 8 not in ids_by_stage["source_mix"]
    assert outputs["source_mix"].where("text = 'twice'").count() % 2 == 0
    for name, _ in stages[:-1]:
        assert set(collect_sorted_tuples(outputs[name])) <= set(
            collect_sorted_tuples(docs_df)
        )
    piece_counts = Counter(ids_by_stage["sequence_packing"])
    assert [piece_counts[doc_id] for doc_id in (None, 4, 5, 6, 7, 8)] == [
        1,
        1,
        1,
        1,
        3,
        1,
    ]
    token_counts = dict(
        collect_sorted_tuples(
            outputs["sequence_packing"].groupBy("doc_id").sum("length")
        )
    )
    assert (
        token_counts[4] == token_counts[5] == 1
        and token_counts[2] == token_counts[3] == token_counts[1] + 1 > 120_000
    )


def test_packs_sample_documents_into_nearly_full_sequences(spark, tiny):
    sequence_lengths = (
        corpus_pipeline.run(spark, tiny).groupBy("sequence_id").sum("length").toPandas()
    )
    assert (
        2000
        < sequence_lengths["sum(length)"].mean()
        <= sequence_lengths["sum(length)"].max()
        == 2048
    )


def test_handles_empty_corpus(spark, folder):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
