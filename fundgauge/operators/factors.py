"""Common factors in the funds' daily returns, found by principal component analysis (PCA).

Tasks sum the outer products of their funds' series into a date-by-date Gram matrix. Only that sum
is decomposed and only the factors are sent back to the executors, so the cost is linear in the
number of funds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundgauge.functions.numbers import ZERO_TOLERANCE
from fundgauge.functions.sql import exprs
from fundgauge.operators.bars import filter_to_catalog
from fundgauge.operators.indicators import with_daily_changes
from fundgauge.operators.return_series import (
    IS_MEASURABLE,
    MATRIX_ROW_SCHEMA,
    rows_to_matrix,
    matrix_to_batch,
    iter_blocks,
    collect_distinct_days,
    collect_series_sql,
    sum_matrices,
    normalize_series,
)
from fundgauge.session import materialize

MIN_LOADING = 1e-9

_LOADINGS_SCHEMA = "fund_symbol string, factor_no int, return_count int, loading double, explained_share double"


def compute_factor_loadings(
    bars: DataFrame, funds: DataFrame, num_factors: int = 3
) -> DataFrame:
    """Compute each catalogued fund's loading on the top ``num_factors`` principal components.

    A fund is included if it has at least 30 daily returns that are not all equal. Its series is
    centred, zero-filled on missing dates and scaled to unit norm, so all funds are weighted
    equally. A factor's sign is chosen so that its loadings sum to 0 or more, and
    ``explained_share`` is their mean square. Factors that explain no variance are dropped.
    """
    changes = with_daily_changes(filter_to_catalog(bars, funds))
    series = changes.groupBy("fund_symbol").agg(
        *exprs(collect_series_sql("daily_return"))
    )
    series = materialize(series.filter(IS_MEASURABLE))
    days = collect_distinct_days(series)
    if not len(days):
        return bars.sparkSession.createDataFrame([], _LOADINGS_SCHEMA)
    components, explained_shares = _compute_principal_components(
        series, days, num_factors
    )

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            loadings = (normalize_series(block, days)[0] @ components).ravel()
            fund_idx, factor_idx = np.divmod(
                np.arange(len(loadings), dtype=np.int32), len(explained_shares)
            )
            columns = {
                "fund_symbol": block["fund_symbol"].take(fund_idx),
                "factor_no": factor_idx + 1,
                "return_count": block["series"].value_lengths().take(fund_idx),
                "loading": np.where(np.abs(loadings) < MIN_LOADING, 0.0, loadings),
                "explained_share": explained_shares[factor_idx],
            }
            yield pa.record_batch(columns)

    return series.mapInArrow(compute_loadings, _LOADINGS_SCHEMA)


def _compute_principal_components(
    series: DataFrame, days: np.ndarray, num_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the principal components as columns, and the explained variance ratio of each."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(days) + 1, len(days)))
        for block in iter_blocks(batches):
            unit_series, _ = normalize_series(block, days)
            total += np.vstack([unit_series.T @ unit_series, unit_series.sum(axis=0)])
        if total.any():
            yield matrix_to_batch(total)

    total = rows_to_matrix(
        sum_matrices(
            series.mapInArrow(compute_partial_gram, MATRIX_ROW_SCHEMA)
        ).toArrow()
    )
    gram_matrix, series_sum = total[:-1], total[-1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    # Every series has unit norm, so the trace equals the number of funds.
    explained_shares = np.minimum(
        eigenvalues[::-1][:num_factors] / round(gram_matrix.trace()), 1
    )
    explained_shares = explained_shares[explained_shares > ZERO_TOLERANCE]
    eigenvectors = eigenvectors[:, ::-1][:, : len(explained_shares)]
    return (
        eigenvectors * np.where(series_sum @ eigenvectors < 0, -1, 1),
        explained_shares,
    )
