"""Market segmentation using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from marketpanel.runtime.scratch import materialize
from marketpanel.runtime.threads import run_concurrently

NUM_SEGMENTS = 4
FEATURES = {"level_z": "kg_per_capita", "growth_z": "per_capita_growth_5y"}

# A single initialisation often places centroids on outliers, so keep the best of several runs.
NUM_RESTARTS = 5

POINTS_PER_TASK = 100_000
MIN_TASKS = 2


def market_segments(
    market_metrics: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each market's standardised per-capita consumption and growth, and its ``segment``.

    Segments are numbered from 0 in ascending order of per-capita consumption.
    """
    markets = materialize(market_metrics.select("iso3", *FEATURES.values()).dropna())
    row_count, *feature_stats = markets.selectExpr(
        "count(*)",
        *(
            f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in FEATURES.values()
        ),
    ).first()
    z_score_exprs = [
        f"({x} - {mean!r}D) / {stddev!r}D AS {z}" if stddev else f"0D AS {z}"
        for (z, x), (mean, stddev) in zip(FEATURES.items(), feature_stats)
    ]
    # Random initialisation depends on partitioning and row order, so derive both from the data.
    points = (
        markets.groupBy(*FEATURES.values())
        .count()
        .repartition(max(MIN_TASKS, row_count // POINTS_PER_TASK), *FEATURES.values())
        .sortWithinPartitions(*FEATURES.values())
        .selectExpr(*z_score_exprs, "count")
    )
    distances = ", ".join(
        f"struct(pow(level_z - {level!r}D, 2) + pow(growth_z - {growth!r}D, 2), {n} AS segment)"
        for n, (level, growth) in enumerate(_fit_centroids(points, num_segments))
    )
    segment_expr = f"array_min(array({distances})).segment AS segment"
    return markets.selectExpr("iso3", *z_score_exprs).selectExpr("*", segment_expr)


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Cluster the distinct points, weighted by ``count``, and return the sorted centroids."""
    first_points = points.select(*FEATURES).take(num_segments + 1)
    if len(first_points) <= num_segments:
        return sorted(map(list, first_points)) or [[0.0, 0.0]]
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        points
    )

    def fit_kmeans(seed: int) -> tuple:
        estimator = KMeans(
            k=num_segments,
            weightCol="count",
            seed=seed,
            initSteps=4,
            maxIter=200,
            tol=1e-3,
        )
        model = estimator.fit(vectors)
        num_empty_clusters = num_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        return num_empty_clusters, model.summary.trainingCost, centroids

    *_, best_centroids = min(
        run_concurrently(
            points.sparkSession, *(partial(fit_kmeans, n) for n in range(NUM_RESTARTS))
        )
    )
    return best_centroids
