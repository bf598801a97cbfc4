"""Peer-group clustering and nearest-neighbour search on funds' standardized current features."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, pandas_udf

from fundgauge.functions.sql import exprs, literal, over
from fundgauge.model.scaling import Scaler
from fundgauge.operators.kernels import curve_keys, find_nearest_in_block
from fundgauge.operators.ordered import with_position
from fundgauge.schemas import BAR_KEY, DATE, DOUBLE, FEATURES, INT, LONG, STRING, struct
from fundgauge.session import materialize
from fundgauge.sources.inputs import create_local_df

NUM_CLUSTERS = 5
NUM_NEIGHBOURS = 5
FUNDS_PER_BLOCK = 1024
MIN_CURVES = 8

CLUSTER_SCHEMA = struct(
    fund_symbol=STRING, date=DATE, cluster_no=INT, cluster_funds=LONG, distance=DOUBLE
)

_FEATURE_INDICES = range(len(FEATURES))


def _build_feature_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Return each fund's key and ``point``, standardized over ``df``, and the number of funds."""
    df = materialize(df)
    scaler = Scaler.fit(df)
    return df.selectExpr(*BAR_KEY, f"{scaler.point()} AS point"), scaler.rows


def fund_clusters(
    df: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 42
) -> DataFrame:
    """Cluster funds with k-means, given one complete feature row per fund.

    Returns fewer than ``num_clusters`` clusters only if there are fewer distinct points. Clusters
    are numbered from 0, ordered by their smallest fund symbol.
    """
    points, num_funds = _build_feature_vectors(df)
    if not num_funds:
        return create_local_df(df.sparkSession, [], CLUSTER_SCHEMA)
    assignments = _assign_kmeans_clusters(points, num_clusters, seed)

    # While there are too few clusters, seed a new one with the point farthest from its centroid.
    while len(summary := _summarize_clusters(assignments).collect()) < num_clusters:
        farthest_point = (
            _with_centroid_distances(assignments, summary)
            .where("divisible")
            .selectExpr("max(struct(distance, point)).point")
            .first()[0]
        )
        if farthest_point is None:
            break
        is_farthest = f"point = array({', '.join(map(literal, farthest_point))})"
        new_cluster_id = max(row.cluster for row in summary) + 1
        assignments = assignments.withColumn(
            "cluster", expr(f"if({is_farthest}, {new_cluster_id}, cluster)")
        )
    return _with_centroid_distances(assignments, summary).selectExpr(
        *CLUSTER_SCHEMA.names
    )


def _assign_kmeans_clusters(
    points: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    # MLlib fails if initialization finds fewer than k centroids. That cannot happen with more than
    # k distinct points and one initialization step per cluster.
    if (
        points.select("point").distinct().limit(num_clusters + 1).count()
        <= num_clusters
    ):
        return points.selectExpr("*", "0 AS cluster")
    vectors = points.withColumn("features", array_to_vector(col("point")))
    kmeans = KMeans(k=num_clusters, initSteps=num_clusters, maxIter=100, seed=seed)
    return (
        kmeans.setPredictionCol("cluster")
        .fit(vectors)
        .transform(vectors)
        .drop("features")
    )


def _summarize_clusters(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cluster").agg(
        *exprs(
            "min(fund_symbol) AS first_symbol",
            "count(*) AS cluster_funds",
            "min(point) != max(point) AS divisible",
            f"array({', '.join(f'avg(point[{axis}])' for axis in _FEATURE_INDICES)}) AS centre",
        )
    )


def _with_centroid_distances(assignments: DataFrame, summary: list[Row]) -> DataFrame:
    sorted_clusters = sorted(summary, key=lambda row: row.first_symbol)
    centroids = create_local_df(
        assignments.sparkSession,
        [(*row, cluster_no) for cluster_no, row in enumerate(sorted_clusters)],
        _summarize_clusters(assignments).schema.add("cluster_no", INT),
    )
    squared_distance = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in _FEATURE_INDICES
    )
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        "*", f"if(divisible, sqrt({squared_distance}), 0D) AS distance"
    )


def find_similar_funds(
    df: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    block_funds: int = FUNDS_PER_BLOCK,
) -> DataFrame:
    """Find each fund's approximate nearest neighbours, given one complete feature row per fund.

    Funds are sorted along several randomly rotated Z-order curves, which preserve locality. Each
    curve is split into evenly sized blocks and searched only within each block, so the cost per
    fund stays nearly constant as the number of funds grows, even with many duplicate points.
    """
    points, num_funds = _build_feature_vectors(df)
    num_blocks = max(1, math.ceil(num_funds / max(block_funds, 2 * num_neighbours + 2)))
    candidates = (
        _assign_z_order_blocks(points, num_blocks)
        .groupBy("curve", "block")
        .applyInPandas(
            lambda block: find_nearest_in_block(block, num_neighbours),
            "fund_symbol string, similar_symbol string, distance double",
        )
    )
    rank_sql = f"row_number() {over(['fund_symbol'], ['distance', 'similar_symbol'])} AS position"
    return (
        candidates.repartition("fund_symbol")
        .distinct()
        .selectExpr("fund_symbol", rank_sql, "similar_symbol", "distance")
        .where(f"position <= {int(num_neighbours)}")
    )


def _assign_z_order_blocks(points: DataFrame, num_blocks: int) -> DataFrame:
    """Return one row per fund and ``curve``, with the fund's ``block`` on that curve."""
    num_curves = MIN_CURVES + math.ceil(math.log2(num_blocks))
    keyed = points.selectExpr(
        "fund_symbol", "point", f"explode(sequence(1, {num_curves})) AS curve"
    ).withColumn("curve_key", pandas_udf(curve_keys, "binary")("curve", "point"))
    return with_position(keyed, ["curve"], ["curve_key", "fund_symbol"]).selectExpr(
        "fund_symbol",
        "point",
        "curve",
        f"position * {num_blocks} DIV group_rows AS block",
    )
