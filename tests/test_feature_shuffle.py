"""Check that features are computed after the shuffle by fund, so they add no shuffle volume."""

from fundgauge.operators.features import training_rows
from fundgauge.schemas import METRIC_TYPES
from tests.builders import bar_date
from tests.work import shuffled


def test_training_rows_shuffle_no_more_than_repartitioning_metrics(spark):
    # Synthetic metrics: 200 days of random values for each of 50 funds.
    value_exprs = [
        f"cast(1 + pmod(xxhash64(id, '{name}'), 9000) / 100 AS {data_type.simpleString()}) AS {name}"
        for name, data_type in METRIC_TYPES.items()
    ]
    key_exprs = (
        "string(id DIV 200) AS fund_symbol",
        f"DATE '{bar_date(1)}' + int(id % 200) AS date",
    )
    metrics = spark.range(10_000).selectExpr(*key_exprs, *value_exprs)
    with shuffled(spark) as baseline_shuffle:
        metrics.repartition("fund_symbol").collect()
    with shuffled(spark) as training_shuffle:
        assert len(training_rows(metrics).collect()) == 50 * 195
    assert (
        training_shuffle.rows == baseline_shuffle.rows
        and training_shuffle.size <= baseline_shuffle.size
    )
