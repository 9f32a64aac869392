"""Geographic points, distances and k-means clustering of building locations.

Clustering runs on MLlib's distributed k-means; only the k centres and a few
scalars per round (the anchor's label, the cluster radius) reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from quarry.functions.geo import EARTH_RADIUS_KM, haversine_km, haversine_km_as_coded
from quarry.session import checkpointed

POINT_COLUMNS = ["building_id", "latitude_wgs84", "longitude_wgs84", "postal_code"]
LAT, LON = "latitude_wgs84", "longitude_wgs84"

# Reference building of the clustering jobs and its location.
ANCHOR_ID = "031415926K"
ANCHOR_LAT, ANCHOR_LON = 61.4497, 23.8561

CENTRE_SCHEMA = StructType(
    [
        StructField("prediction", IntegerType()),
        StructField("center_lat", DoubleType()),
        StructField("center_lon", DoubleType()),
    ]
)


def points(buildings: DataFrame) -> DataFrame:
    """Distinct (building, coordinates, postal code) rows; an id can repeat."""
    return buildings.select(*POINT_COLUMNS).distinct()


def located(points_df: DataFrame) -> DataFrame:
    """Points with both coordinates present and not NaN."""
    ok = F.col(LAT).isNotNull() & F.col(LON).isNotNull() & ~F.isnan(LAT) & ~F.isnan(LON)
    return points_df.where(ok)


def distance_to(
    points_df: DataFrame, lat: float, lon: float, as_coded: bool = False
) -> DataFrame:
    """Every point with coordinates and its distance in km to ``(lat, lon)``."""
    fn = haversine_km_as_coded if as_coded else haversine_km
    rows = points_df.where(F.col(LAT).isNotNull() & F.col(LON).isNotNull())
    return rows.select(
        *POINT_COLUMNS,
        fn(F.col(LAT), F.col(LON), F.lit(lat), F.lit(lon)).alias("distance_km"),
    )


def grid_assignment(points_df: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Deterministic stand-in clustering: latitude bands of ``1/cells_per_degree`` degrees.

    Latitudes lie in [-90, 90], so there are at most ``180 * cells_per_degree + 1`` labels.
    """
    rows = points_df.where(F.col(LAT).isNotNull() & F.col(LON).isNotNull())
    return rows.select(
        *POINT_COLUMNS, F.floor(F.col(LAT) * cells_per_degree).cast("int").alias("prediction")
    )


def mean_centres(assigned: DataFrame) -> DataFrame:
    """Centre of each cluster as the mean latitude and longitude of its members."""
    return assigned.groupBy("prediction").agg(
        F.avg(LAT).alias("center_lat"), F.avg(LON).alias("center_lon")
    )


def _anchor_row(assigned: DataFrame, anchor_id: str) -> DataFrame:
    """The anchor's point with the lowest latitude, then longitude (at most one row)."""
    return (
        assigned.where(F.col("building_id") == anchor_id)
        .orderBy(F.col(LAT).asc(), F.col(LON).asc())
        .limit(1)
    )


def anchor_cluster(assigned: DataFrame, anchor_id: str = ANCHOR_ID) -> DataFrame:
    """Points of the cluster that holds the anchor; empty when the anchor is absent.

    The anchor's label is one row, so it is broadcast into a semi-join.
    """
    label = _anchor_row(assigned, anchor_id).select("prediction")
    return assigned.join(F.broadcast(label), "prediction", "left_semi").select(
        *POINT_COLUMNS, "prediction"
    )


def cluster_radius(assigned: DataFrame, centres: DataFrame) -> DataFrame:
    """Per cluster: centre, member count and greatest member distance (km) to the centre.

    Centres are one row per cluster label (k rows for k-means, a bounded
    number of bands for the grid), so they are broadcast.
    """
    joined = assigned.join(F.broadcast(centres), "prediction")
    d = haversine_km(F.col(LAT), F.col(LON), F.col("center_lat"), F.col("center_lon"))
    return joined.groupBy("prediction", "center_lat", "center_lon").agg(
        F.count(F.lit(1)).alias("n_points"), F.max(d).alias("max_distance_km")
    )


def postal_share(cluster: DataFrame, postal_code: str = "33720") -> DataFrame:
    """Cluster size, members with ``postal_code`` and their percentage (half up, 2 places).

    One row, or none for an empty cluster.
    """
    agg = cluster.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("postal_code") == postal_code).alias("matching"),
    )
    pct = F.round(
        F.col("matching").cast("decimal(20,0)") * F.lit(100) / F.col("total").cast("decimal(20,0)"), 2
    ).cast("double")
    return agg.where(F.col("total") > 0).select("total", "matching", pct.alias("percent"))


def _fit(points_df: DataFrame, k: int, seed: int, partitions: int | None):
    """Fit k-means; returns the model, the persisted feature rows and the centres."""
    spark = points_df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        located(points_df)
        .select(*POINT_COLUMNS)
        .repartition(n, *POINT_COLUMNS)
        .sortWithinPartitions(*POINT_COLUMNS)
    )
    features = VectorAssembler(inputCols=[LAT, LON], outputCol="features").transform(rows)
    features = features.persist()
    try:
        model = KMeans(k=k, seed=seed, featuresCol="features").fit(features)
    except Exception:
        features.unpersist()
        raise
    return model, features, _centres(spark, model)


def _assign(model, features: DataFrame, centres: DataFrame) -> DataFrame:
    assigned = model.transform(features).select(*POINT_COLUMNS, F.col("prediction").cast("int"))
    return assigned.join(F.broadcast(centres), "prediction").select(
        *POINT_COLUMNS, "prediction", "center_lat", "center_lon"
    )


def kmeans(
    points_df: DataFrame, k: int = 7, seed: int = 1, partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Seeded k-means on raw (latitude, longitude) degrees.

    Returns ``(assigned, centres)``: every located point with ``prediction``,
    ``center_lat`` and ``center_lon``, and the centres table. The input is
    hash-partitioned and sorted within partitions first so a fit does not
    depend on how the source files happened to be split.
    """
    model, features, centres = _fit(points_df, k, seed, partitions)
    features.unpersist()
    return _assign(model, features, centres), centres


def _centres(spark: SparkSession, model) -> DataFrame:
    rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, CENTRE_SCHEMA)


def refine_anchor_cluster(
    points_df: DataFrame,
    anchor_id: str = ANCHOR_ID,
    start_k: int = 7,
    max_km: float = 3.0,
    seed: int = 1,
    max_rounds: int = 50,
) -> DataFrame:
    """Re-cluster the anchor's cluster until it lies within ``max_km`` of its centre.

    Round 1 clusters all located points with ``start_k``; each later round
    clusters the previous anchor cluster with one centre fewer, never below
    two. The radius is measured from the round's k-means centre. Each round's
    cluster is checkpointed to the shared checkpoint folder, so the loop's
    lineage stays short and survives lost executors.

    Returns the final cluster's points with ``center_lat``, ``center_lon``,
    ``rounds`` and ``k``. Raises if the anchor is missing or the loop does
    not finish within ``max_rounds``.
    """
    current = located(points_df).select(*POINT_COLUMNS)
    anchor = _anchor_row(current, anchor_id).collect()
    if not anchor:
        raise ValueError(f"anchor {anchor_id!r} has no located point")
    a = anchor[0]
    is_anchor = (
        (F.col("building_id") == a["building_id"])
        & (F.col(LAT) == a[LAT])
        & (F.col(LON) == a[LON])
    )
    for rounds in range(1, max_rounds + 1):
        k = max(2, start_k - (rounds - 1))
        model, features, centres = _fit(current, k, seed, None)
        try:
            # The fitted features stay cached until the round's cluster is stored.
            assigned = _assign(model, features, centres)
            label = assigned.where(is_anchor).select("prediction").first()
            cluster = checkpointed(assigned.where(F.col("prediction") == label["prediction"]))
        finally:
            features.unpersist()
        d = haversine_km(F.col(LAT), F.col(LON), F.col("center_lat"), F.col("center_lon"))
        radius = cluster.agg(F.max(d)).first()[0]
        if radius is not None and radius <= max_km:
            return cluster.select(
                *POINT_COLUMNS,
                "center_lat",
                "center_lon",
                F.lit(rounds).cast("int").alias("rounds"),
                F.lit(k).cast("int").alias("k"),
            )
        current = cluster.select(*POINT_COLUMNS)
    raise RuntimeError(
        f"the anchor cluster did not fit within {max_km} km after {max_rounds} rounds"
    )


def approx_distinct_buildings(buildings: DataFrame, log_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct building ids per non-NULL postal code.

    The sketch of up to ``2**log_size`` registers counts small groups exactly.
    """
    return (
        buildings.where(F.col("postal_code").isNotNull())
        .groupBy("postal_code")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("building_id", log_size)).cast("double").alias("n_buildings"))
    )


__all__ = [
    "EARTH_RADIUS_KM",
    "points",
    "located",
    "distance_to",
    "grid_assignment",
    "mean_centres",
    "anchor_cluster",
    "cluster_radius",
    "postal_share",
    "kmeans",
    "refine_anchor_cluster",
    "approx_distinct_buildings",
]
