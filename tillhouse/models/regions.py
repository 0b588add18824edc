"""Service regions: k-means clusters of the customers' coordinates."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import cached
from tillhouse.session import run_concurrently

_POINTS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8
# One start can end with two regions merged and another split, so the best of several is kept.
_SEEDS = (1, 2, 3)


def get_geolocated_customers(dim_user: DataFrame) -> DataFrame:
    """Customers with coordinates on the globe. (0, 0) stands for unknown."""
    on_globe = (
        "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND (lat != 0 OR lng != 0)"
    )
    return dim_user.filter(on_globe).selectExpr(
        "user_id", "double(lat) AS lat", "double(lng) AS lng"
    )


def fit_region_centroids(
    customers: DataFrame, regions: int = 8
) -> list[tuple[float, float]]:
    """At most `regions` centres, from south to north.

    K-means seeds itself per partition. The points are therefore laid out by their values alone, which
    gives the same centres for any file layout and cluster size.
    """
    count = customers.count()
    if not count:
        return []
    points = (
        customers.groupBy("lat", "lng")
        .count()
        .repartition(max(count // _POINTS_PER_PARTITION, _MIN_PARTITIONS), "lat", "lng")
        .sortWithinPartitions("lat", "lng")
        .select(array_to_vector(F.array("lat", "lng")).alias("features"), "count")
    )
    # The default solver fails when there are fewer distinct points than regions.
    starts = [
        KMeans(k=regions, weightCol="count", seed=seed, maxIter=300, solver="row")
        for seed in _SEEDS
    ]
    with cached(points):
        fitted = run_concurrently(
            points.sparkSession,
            {start.uid: partial(start.fit, points) for start in starts},
        )
    tightest = min(fitted.values(), key=lambda model: model.summary.trainingCost)
    return sorted(
        (round(float(lat), 6), round(float(lng), 6))
        for lat, lng in tightest.clusterCenters()
    )


def assign_regions(
    customers: DataFrame, centres: list[tuple[float, float]]
) -> DataFrame:
    """Add the nearest centre, by Euclidean distance in degrees, and its index as `cluster`."""
    options = ", ".join(
        f"(hypot(lat - {lat}D, lng - {lng}D), {index}, {lat}D, {lng}D)"
        for index, (lat, lng) in enumerate(centres)
    )
    shape = "array<struct<distance:double, cluster:int, centre_lat:double, centre_lng:double>>"
    nearest = customers.selectExpr(
        "*", f"array_min(array({options})::{shape}) AS nearest"
    )
    return nearest.select(*customers.columns, "nearest.*").drop("distance")
