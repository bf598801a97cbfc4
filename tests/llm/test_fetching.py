import pytest

from fundgauge.llm import fetching
from fundgauge.llm.fetching import KeyBloomFilter, select_kept_rows, fetch_texts
from fundgauge.llm.frames import ROW_KEY
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import make_documents_df


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    bloom_filter = KeyBloomFilter(df.filter("id % 10 = 0"), "id")
    assert bloom_filter.stopped(df).filter("id % 10 = 0").isEmpty()
    assert (
        20_000
        <= bloom_filter.passed(df).count()
        == 200_000 - bloom_filter.stopped(df).count()
        < 20_400
    )


@pytest.mark.parametrize("most_blocks", [1, fetching.MAX_BLOCKS])
def test_results_are_exact_even_if_bloom_filter_is_saturated(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(fetching, "MAX_BLOCKS", most_blocks)
    rows = [(None, None), (None, "no id"), *((n, f"text {n}") for n in range(900))]
    docs_df = make_documents_df(spark, rows + rows[:50])
    expected = [row for row in rows if not row[0] or row[0] % 3 == 0]
    decisions_df = docs_df.selectExpr(ROW_KEY, "coalesce(doc_id % 3 = 0, true) AS kept")
    assert collect_sorted_tuples(
        select_kept_rows(docs_df, decisions_df)
    ) == collect_sorted_tuples(make_documents_df(spark, expected))
    texts_df = fetch_texts(decisions_df.filter("kept").distinct(), docs_df).distinct()
    assert collect_sorted_tuples(texts_df, "row_key.doc_id", "text") == [
        (doc_id, text or "") for doc_id, text in expected
    ]
