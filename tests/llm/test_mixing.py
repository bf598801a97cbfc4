import math
from collections import Counter

import numpy as np
import pytest
import xxhash

from fundgauge.llm import queries
from fundgauge.llm.mixing import mix_sources, replicate, compute_source_rates
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpus import with_clashing_columns
from tests.test_plans import nodes

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = (
        "CASE WHEN id < 30000 THEN 'web' WHEN id < 39000 THEN 'books' END AS source"
    )
    return spark.range(40_000).selectExpr(
        "id AS doc_id", "repeat('x', 10) AS text", source_expr
    )


def test_poisson_sampling_matches_target_source_weights(docs):
    rates_df = compute_source_rates(
        docs, {"web": 1, "books": 2, None: 1, "absent": 5}, epochs=1.5
    )
    expected_rates = {"web": 0.5, "books": 10 / 3, None: 15}
    assert dict(collect_sorted_tuples(rates_df, "source", "rate")) == pytest.approx(
        expected_rates
    )
    mixed = replicate(docs, rates_df).select("document.*").toPandas().fillna("null")
    assert dict(mixed.source.value_counts()) == pytest.approx(
        {"web": 15_000, "books": 30_000, "null": 15_000}, rel=0.03
    )
    copy_histogram = Counter(mixed[mixed.source == "books"].doc_id.value_counts())
    for copies in range(1, 9):
        expected = (
            9000 * math.exp(-10 / 3) * (10 / 3) ** copies / math.factorial(copies)
        )
        assert abs(copy_histogram[copies] - expected) < 4 * math.sqrt(expected)
    assert abs(np.corrcoef(mixed.doc_id, range(len(mixed)))[0, 1]) < 0.02
    assert (mixed.doc_id.diff() == 0).mean() < 0.001


def test_query_copy_counts_match_poisson_inverse_cdf(spark, small):
    def xxhash64(*values):
        digest = 42
        for value in values:
            data = (
                value.encode()
                if isinstance(value, str)
                else value.to_bytes(8, "little")
            )
            digest = xxhash.xxh64_intdigest(data, digest)
        return digest

    rows = collect_sorted_tuples(
        queries.read_table(spark, small, "documents"), "doc_id", "text", "source"
    )
    source_sizes, expected = Counter(), []
    for _, text, source in rows:
        source_sizes[source] += len(text)
    for doc_id, text, source in rows:
        share = math.sqrt(source_sizes[source]) / sum(
            map(math.sqrt, source_sizes.values())
        )
        rate = share * source_sizes.total() / source_sizes[source]
        residual = (xxhash64(xxhash64(0, doc_id, text)) >> 11) / 2**53
        copy_index = 0
        while (
            residual := residual
            - math.exp(-rate) * rate**copy_index / math.factorial(copy_index)
        ) >= 0:
            expected.append((doc_id, copy_index))
            copy_index += 1
    assert (
        collect_sorted_tuples(queries.source_mix(spark, small), "doc_id", "copy")
        == expected
    )


def test_mix_depends_on_seed_but_not_partitioning(docs):
    baseline = mix_sources(docs).collect()
    assert sorted(mix_sources(docs.repartition(3)).collect()) == sorted(baseline)
    assert sorted(mix_sources(docs, seed=1).collect()) != sorted(baseline)


def test_large_sampling_rate_does_not_underflow(spark):
    docs_df = make_df(spark, SCHEMA, [(n, "x", "tiny") for n in range(40)])
    copy_counts = (
        mix_sources(docs_df, epochs=5000).groupBy("doc_id").count().toPandas()["count"]
    )
    assert copy_counts.mean() == pytest.approx(5000, rel=0.01)
    assert copy_counts.std() == pytest.approx(math.sqrt(5000), rel=0.35)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "x" * 10**6, "a"),
        (1, None, "a"),
        (2, "", "a"),
        (3, "y", "a"),
        (3, "y", "a"),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, SCHEMA, [*rows, (4, "", "blank"), (5, "z", "other")])
    )
    mixed_df = mix_sources(docs_df, weights={"a": 1, "blank": 1}, epochs=12)
    assert mixed_df.columns == docs_df.columns
    assert set(collect_sorted_tuples(mixed_df)) == set(
        collect_sorted_tuples(docs_df.where("source = 'a'"))
    )
    assert mixed_df.where("doc_id = 3").count() % 2 == 0
    assert (
        mix_sources(docs_df.limit(0)).collect()
        == mix_sources(docs_df, weights={}).collect()
        == []
    )
    assert compute_source_rates(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="negative"):
        compute_source_rates(docs_df, {"a": -1})


def test_query_plan_has_one_shuffle_and_no_python_udfs(spark, small):
    plan_nodes = nodes(queries.source_mix(spark, small))
    assert plan_nodes.count("Exchange") == 1
    assert not [node for node in plan_nodes if "Python" in node or "Arrow" in node]
