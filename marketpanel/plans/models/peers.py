"""K-means clustering of tickers into peer groups with similar risk and liquidity."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_set,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    transform,
    zeroifnull,
)

from marketpanel.functions.numbers import has_multiple_values
from marketpanel.plans.analytics.risk import risk_summary
from marketpanel.plans.models.training import SEED, repartition_deterministically
from marketpanel.sources.scratch import materialize

FEATURES = ("log_volatility", "max_drawdown", "log_volume")
N_GROUPS = 8
MIN_RETURNS = 60

Point = Sequence[float]


def peer_features(current_bars: DataFrame) -> DataFrame:
    """Compute risk and volume features for tickers with enough returns and non-zero volatility."""
    risk = risk_summary(current_bars.where(isnotnull("close")))
    eligible = risk.where(
        (col("n_returns") >= MIN_RETURNS) & (col("annual_volatility") > 0)
    )
    volumes = current_bars.groupBy("ticker").agg(avg("volume").alias("avg_volume"))
    return eligible.join(volumes, "ticker").select(
        "ticker",
        log("annual_volatility").alias("log_volatility"),
        "max_drawdown",
        log1p(zeroifnull("avg_volume")).alias("log_volume"),
    )


def assign_peer_groups(features: DataFrame, n_groups: int = N_GROUPS) -> DataFrame:
    """Add each ticker's `cluster`, numbered from 0 in order of each cluster's minimum ticker."""
    points = _standardise_features(materialize(features))
    point_counts = materialize(points.groupBy("point").count())
    assigned = points.withColumn(
        "centre", _nearest_centroid(_fit_centroids(point_counts, n_groups))["centre"]
    )
    min_tickers = (
        assigned.groupBy("centre").agg(F.min("ticker").alias("ticker")).collect()
    )
    centroid_order = lit(
        [row.centre for row in sorted(min_tickers, key=lambda row: row.ticker)]
    )
    cluster = array_position(centroid_order.cast("array<int>"), col("centre")) - 1
    return assigned.select("ticker", *FEATURES, cluster.cast("int").alias("cluster"))


def _standardise_features(features: DataFrame) -> DataFrame:
    """Add `point`, an array of each ticker's feature z-scores. Constant features map to 0."""
    stats = features.agg(
        *(
            struct(avg(name), stddev_pop(name), has_multiple_values(name))
            for name in FEATURES
        )
    ).first()
    # Round to ten significant digits, as further digits depend on floating-point summation order.
    scaled = [
        (
            (col(name) - float(f"{mean:.10g}")) / float(f"{stddev:.10g}")
            if has_variance
            else lit(0.0)
        )
        for name, (mean, stddev, has_variance) in zip(FEATURES, stats)
    ]
    return features.withColumn("point", array(*scaled))


def _fit_centroids(point_counts: DataFrame, n_groups: int) -> list[Point]:
    """Fit `n_groups` centroids with no empty cluster, or one per point if there are fewer points."""
    n_points = point_counts.count()
    if n_points <= n_groups:
        return [row.point for row in point_counts.collect()]

    train_df = repartition_deterministically(point_counts, n_points, "point")
    kmeans = KMeans(k=n_groups, weightCol="count", maxIter=100, seed=SEED)
    model = kmeans.fit(train_df.withColumn("features", array_to_vector("point")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        nearest = point_counts.select(
            "point", _nearest_centroid(centroids).alias("nearest")
        )
        used_indices, farthest = nearest.agg(
            collect_set("nearest.centre"), F.max(struct("nearest.distance", "point"))
        ).first()
        if len(used_indices) == n_groups:
            return centroids
        centroids = [
            *(centroids[index] for index in sorted(used_indices)),
            farthest.point,
        ]


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and index (`centre`)."""

    def compute_distance(centroid: Column, index: Column) -> Column:
        deltas = [col("point")[axis] - centroid[axis] for axis in range(len(FEATURES))]
        return struct(
            sum(delta * delta for delta in deltas).alias("distance"),
            index.alias("centre"),
        )

    return array_min(
        transform(lit(list(centroids)).cast("array<array<double>>"), compute_distance)
    )
