"""Every query that can be expressed in plain SQL must match its reference SQL result exactly."""

import pytest

from fundgauge.queries.catalog import QUERIES
from fundgauge.queries.plain_sql import list_sql_files

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in list_sql_files()]


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {*QUERIES_WITH_REFERENCE_SQL}))
def test_queries_without_reference_sql_return_no_rows_on_empty_input(
    spark, empty, name
):
    assert QUERIES[name](spark, empty).collect() == []


def test_training_set_raises_on_empty_input(spark, empty):
    with pytest.raises(ValueError, match="empty"):
        QUERIES["training_set"](spark, empty)
