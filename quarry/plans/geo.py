"""Geo jobs over the ``buildings`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import geo, spatial
from quarry.sources.tables import read_typed


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.points(read_typed(spark, data_dir, "buildings"))


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir)


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.distance_to(_points(spark, data_dir), geo.ANCHOR_LAT, geo.ANCHOR_LON)


def geo_distance_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.distance_to(_points(spark, data_dir), geo.ANCHOR_LAT, geo.ANCHOR_LON, as_coded=True)


def geo_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.kmeans(_points(spark, data_dir), k=7, seed=1)[0]


def geo_anchor_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.anchor_cluster(geo.grid_assignment(_points(spark, data_dir)))


def geo_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned = geo.grid_assignment(_points(spark, data_dir))
    return geo.cluster_radius(assigned, geo.mean_centres(assigned))


def geo_share(spark: SparkSession, data_dir: str) -> DataFrame:
    cluster = geo.anchor_cluster(geo.grid_assignment(_points(spark, data_dir)))
    return geo.postal_share(cluster, "33720")


def geo_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.refine_anchor_cluster(_points(spark, data_dir))


def approx_distinct_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.approx_distinct_buildings(read_typed(spark, data_dir, "buildings"))


def nearest_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest other buildings of every building."""
    return spatial.nearest(spatial.locations(read_typed(spark, data_dir, "buildings")), 3)


def building_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densely built areas: buildings with ten within 500 m, chained together, and those beside them."""
    return spatial.dense_areas(spatial.locations(read_typed(spark, data_dir, "buildings")), 0.5, 10)
