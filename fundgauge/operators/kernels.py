"""NumPy kernels that run on executors, each processing a bounded-size block of funds.

This module imports nothing from the package and is pickled by value, so executors do not need the
package installed.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A variance below this fraction of the sum of squares is unreliable due to cancellation error.
_CONDITIONING_THRESHOLD = 1e-4
_PAIR_BATCH_SIZE = 4096

# Missing-day counts for which angle bounds are computed. An extra final step covers any count.
GAP_STEPS = (0, 2, 4, 8, 12, 16, 24, 32)

# Coordinates are quantized to fixed point with 20 integer and 20 fractional bits. A z-score of n
# values is below sqrt(n), so the grid is large enough for any realistic number of funds.
_CURVE_BYTES = 5
_CURVE_GRID_SIZE = 2.0**20


def find_correlated_pairs(
    tile: pd.DataFrame, block_ids: tuple[int, int], min_days: int, threshold: float
) -> pd.DataFrame:
    """Return fund pairs, one fund per block, with a return correlation of at least ``threshold``.

    Matrix products compute each pair's moments over only the days that both funds share.
    """
    symbols = tile["symbol"].to_numpy()
    days, col_idx = np.unique(
        np.concatenate(tile["days"].to_list()), return_inverse=True
    )
    returns = np.full((len(tile), len(days)), np.nan)
    row_idx = np.repeat(np.arange(len(tile)), tile["days"].map(len))
    returns[row_idx, col_idx] = np.concatenate(tile["returns"].to_list())

    left, right = (np.flatnonzero(tile["block"] == block_id) for block_id in block_ids)
    with np.errstate(all="ignore"):
        valid_mask = 1.0 - np.isnan(returns)
        centred = np.nan_to_num(returns - np.nanmedian(returns, axis=1, keepdims=True))
        x = centred[left]
        y = centred[right].T
        mask_x = valid_mask[left]
        mask_y = valid_mask[right].T
        shared_days = mask_x @ mask_y
        sum_x = x @ mask_y
        sum_y = mask_x @ y
        sum_sq_x, sum_sq_y = x**2 @ mask_y, mask_x @ y**2
        sq_dev_x = sum_sq_x - sum_x**2 / shared_days
        sq_dev_y = sum_sq_y - sum_y**2 / shared_days
        pearson = (
            (x @ y - sum_x * sum_y / shared_days)
            / np.sqrt(sq_dev_x)
            / np.sqrt(sq_dev_y)
        )
        well_conditioned = (
            np.minimum(sq_dev_x / sum_sq_x, sq_dev_y / sum_sq_y)
            > _CONDITIONING_THRESHOLD
        )

    eligible = (shared_days >= min_days) & (sum_sq_x != 0) & (sum_sq_y != 0)
    if block_ids[0] == block_ids[1]:
        eligible = np.triu(eligible, 1)
    ill_conditioned_pairs = np.argwhere(eligible & ~well_conditioned)
    for offset in range(0, len(ill_conditioned_pairs), _PAIR_BATCH_SIZE):
        i, j = ill_conditioned_pairs[offset : offset + _PAIR_BATCH_SIZE].T
        pearson[i, j] = _compute_pairwise_pearson(
            np.stack([returns[left[i]], returns[right[j]]])
        )
    i, j = np.nonzero(eligible & (pearson >= threshold))
    left_symbols = symbols[left[i]]
    right_symbols = symbols[right[j]]
    return pd.DataFrame(
        {
            "symbol_a": np.minimum(left_symbols, right_symbols),
            "symbol_b": np.maximum(left_symbols, right_symbols),
            "category": tile["category"].iloc[0],
            "shared_days": shared_days[i, j].astype(np.int32),
            "correlation": np.minimum(pearson[i, j], 1.0),
        }
    )


def _compute_pairwise_pearson(pairs: np.ndarray) -> np.ndarray:
    """Return each pair's correlation over its shared days, or NaN if either is constant on them."""
    pairs = np.where(np.isnan(pairs).any(axis=0), np.nan, pairs)
    with np.errstate(all="ignore"):
        pairs /= np.fmax.reduce(np.abs(pairs), axis=2, keepdims=True)
        shared_days = (~np.isnan(pairs)).sum(axis=2, keepdims=True)
        x, y = np.nan_to_num(
            pairs - np.nansum(pairs, axis=2, keepdims=True) / shared_days
        )
        return (x * y).sum(axis=1) / np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))


def angle_bounds(returns: pd.Series, market: pd.Series) -> pd.DataFrame:
    """Compute lower and upper bounds on each fund's angle to the market when days are dropped.

    The angle is the arc cosine of the absolute correlation. Its squared sine is the residual sum
    of squares (RSS) divided by the total sum of squares (TSS) in a linear regression of the fund's
    returns on the market's. Dropping m days lowers either sum by at most its m largest terms,
    divided by one minus their leverage. The result has one entry for each of ``GAP_STEPS``, plus a
    final entry with the trivial bounds 0 and pi/2.
    """
    steps, bounds = np.array(GAP_STEPS), []

    def sum_top_k(terms: np.ndarray) -> np.ndarray:
        return np.r_[0, np.cumsum(-np.sort(-terms))].take(steps, mode="clip")

    for fund_returns, market_returns in zip(returns, market, strict=True):
        with np.errstate(all="ignore"):
            x, y = (
                z - z.mean()
                for z in (
                    fund_returns / abs(fund_returns).max(),
                    market_returns / abs(market_returns).max(),
                )
            )
            well_conditioned = np.minimum(x @ x, y @ y) > _CONDITIONING_THRESHOLD
            sq_residuals = (x - y * (x @ y) / (y @ y)) ** 2
            dropped_fraction, leverage = steps / len(x), sum_top_k(
                1 / len(x) + y**2 / (y @ y)
            )
            min_rss = sq_residuals.sum() - sum_top_k(sq_residuals) / np.maximum(
                1 - leverage, 0
            )
            min_tss = x @ x - sum_top_k(x**2) / np.maximum(1 - dropped_fraction, 0)
            low = np.where(well_conditioned & (min_rss > 0), min_rss / (x @ x), 0)
            high = np.where(
                well_conditioned & (min_tss > 1e-9), sq_residuals.sum() / min_tss, 1
            )
        squared_sines = np.clip([[*low, 0], [*high, 1]], 0, 1)
        bounds.append(list(np.arcsin(np.sqrt(squared_sines))))
    return pd.DataFrame(bounds, columns=["low", "high"])


def find_local_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Return each fund's degree and the root (smallest symbol) of its connected component."""
    node_ids, symbols = pd.factorize(
        pd.concat([edges["symbol_a"], edges["symbol_b"]]), sort=True
    )
    src, dst = node_ids.reshape(2, len(edges))
    roots = np.arange(len(symbols))
    while (roots[src] != roots[dst]).any():
        min_roots, max_roots = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, max_roots, min_roots)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pd.DataFrame(
        {"symbol": symbols, "root": symbols[roots], "links": np.bincount(node_ids)}
    )


def curve_keys(curves: pd.Series, points: pd.Series) -> pd.Series:
    """Compute each point's Z-order key after a random rotation and shift seeded by its curve ID."""
    coordinates = np.stack(points.to_list())
    num_dims = coordinates.shape[1]
    for curve_id in curves.unique():
        rng = np.random.default_rng(curve_id)
        rotation = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))[0]
        shift = rng.uniform(0.25, 0.75, num_dims) * _CURVE_GRID_SIZE
        curve_mask = (curves == curve_id).to_numpy()
        coordinates[curve_mask] = coordinates[curve_mask] @ rotation + shift
    quantized = (coordinates.clip(0, _CURVE_GRID_SIZE - 1) * _CURVE_GRID_SIZE).astype(
        ">u8"
    )
    bits = np.unpackbits(
        quantized[..., None].view(np.uint8)[..., -_CURVE_BYTES:], axis=2
    )
    interleaved = np.packbits(
        bits.transpose(0, 2, 1).reshape(len(quantized), -1), axis=1
    )
    return pd.Series([key.tobytes() for key in interleaved])


def find_nearest_in_block(block: pd.DataFrame, num_neighbours: int) -> pd.DataFrame:
    """Return each fund's nearest neighbours within a block, with their Euclidean distances."""
    block = block.sort_values("fund_symbol")
    symbols = block["fund_symbol"].to_numpy()
    points = np.stack(block["point"].to_list())
    sq_distances = sum((axis[:, None] - axis) ** 2 for axis in points.T)
    np.fill_diagonal(sq_distances, np.inf)
    k = min(num_neighbours, len(block) - 1)
    nearest_idx = np.argpartition(sq_distances, k, axis=1)[:, :k]
    return pd.DataFrame(
        {
            "fund_symbol": symbols.repeat(k),
            "similar_symbol": symbols[nearest_idx.ravel()],
            "distance": np.sqrt(
                np.take_along_axis(sq_distances, nearest_idx, axis=1).ravel()
            ),
        }
    )
