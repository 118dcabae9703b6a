"""Cluster schools by size, staffing and gender balance."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    get,
    lit,
    log,
    stddev_pop,
    struct,
)

from starhouse.operators.neighbours import euclidean_distance
from starhouse.schemas import SCHOOL_KEY
from starhouse.session import materialize

_DIMENSIONS = 4
_ATTEMPTS = 20
_ITERATIONS = 1000


def segment_schools(
    current_df: DataFrame, year: int, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each school in ``year`` a k-means ``segment`` and its ``distance`` to the centroid.

    Segments are numbered from 1 by the mean size of their schools. Raises ``RuntimeError`` if every
    attempt fails to converge or produces too few segments.
    """
    points = _standardise_features(current_df.filter(col("year") == year))
    n_clusters = points.select("point").distinct().limit(n_segments).count()
    # K-means can leave a cluster empty or fail to converge, so retry with a different seed.
    for attempt in range(_ATTEMPTS):
        clustered_df, has_converged = _run_kmeans(points, n_clusters, seed + attempt)
        mean = array(*(avg(col("point")[axis]) for axis in range(_DIMENSIONS)))
        clusters = clustered_df.groupBy("cluster").agg(mean.alias("mean")).collect()
        if has_converged and len(clusters) == n_clusters:
            break
    else:
        raise RuntimeError(
            f"K-means did not settle on {n_clusters} segments. Try another seed."
        )

    clusters.sort(key=lambda row: row.mean)
    cluster_order = lit([row.cluster for row in clusters]).cast("array<int>")
    centroids = lit([row.mean for row in clusters]).cast("array<array<double>>")
    centroid = get(centroids, col("segment").cast("int") - 1)
    return clustered_df.withColumn(
        "segment", array_position(cluster_order, col("cluster"))
    ).select(
        *SCHOOL_KEY,
        "segment",
        euclidean_distance(col("point"), centroid, _DIMENSIONS).alias("distance"),
    )


def _standardise_features(df: DataFrame) -> DataFrame:
    """Convert each valid record to a ``point`` of four features scaled to mean 0 and variance 1."""
    pupils = col("enrollment_total")
    teachers = col("teachers_total")
    girls_pct = col("female_enrollment_pct")
    women_pct = col("female_teacher_pct")
    is_valid = (
        (pupils > 0)
        & (teachers > 0)
        & girls_pct.between(0, 100)
        & women_pct.between(0, 100)
    )
    point = array(log(pupils), log(pupils / teachers), girls_pct, women_pct)
    points = materialize(df.filter(is_valid).select(*SCHOOL_KEY, point.alias("point")))

    features = [col("point")[axis] for axis in range(_DIMENSIONS)]
    moments = points.agg(*(struct(avg(x), stddev_pop(x)) for x in features)).first()
    scaled = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    )
    return points.withColumn("point", array(*scaled))


def _run_kmeans(
    points: DataFrame, n_clusters: int, seed: int
) -> tuple[DataFrame, bool]:
    """Return the points with a ``cluster`` column, and whether k-means converged."""
    if n_clusters < 2:
        return points.withColumn("cluster", lit(0)), True
    vectors = points.withColumn("features", array_to_vector(col("point")))
    kmeans = KMeans(
        predictionCol="cluster", k=n_clusters, maxIter=_ITERATIONS, tol=0.01, seed=seed
    )
    model = kmeans.fit(vectors)
    return model.transform(vectors), model.summary.numIter < _ITERATIONS
