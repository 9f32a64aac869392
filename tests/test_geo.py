"""Geo operators: distances, grid clusters, k-means checks and refinement."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.geo import haversine_km
from quarry.operators import geo, geo_sql
from quarry.plans import geo as plans
from quarry.sources.tables import BUILDINGS_SCHEMA

from .conftest import duck_rows, rows_of


def test_haversine_known_values(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (60.0, 24.0, 61.0, 24.0), (10.0, 10.0, 10.0, 10.0)], "a double, b double, c double, d double")
    got = [r.d for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("d")).collect()]
    one_degree = 2 * math.pi * 6378.1 / 360
    assert got[0] == pytest.approx(one_degree, rel=1e-12)
    assert got[1] == pytest.approx(one_degree, rel=1e-12)
    assert got[2] == 0.0


@pytest.fixture(scope="module")
def buildings(spark):
    rows = [
        ("031415926K", "33720", "Main", "1", "Town", 61.4497, 23.8561),
        ("031415926K", "33720", "Side", "2", "Town", 61.4497, 23.8561),  # second address
        ("031415926K", "33720", "Main", "1", "Town", 61.4497, 23.8561),  # exact repeat
        ("100000001A", "33720", "Main", "3", "Town", 61.4501, 23.8570),
        ("100000002B", "33100", "Main", "4", "Town", 61.4400, 23.8400),
        ("100000003C", None, "Main", "5", "Town", 61.4600, 23.8700),
        ("100000004D", "40100", "Far", "6", "Other", 62.2400, 25.7500),
        ("100000005E", "40100", "Far", "7", "Other", 62.2410, 25.7510),
        ("100000006F", "20100", "Gone", "8", "Nowhere", None, None),
    ]
    return spark.createDataFrame(rows, BUILDINGS_SCHEMA)


def test_points_and_share(buildings):
    pts = geo.points(buildings)
    assert pts.count() == 7
    cluster = geo.anchor_cluster(geo.grid_assignment(pts))
    assert {r.building_id for r in cluster.collect()} == {"031415926K", "100000001A", "100000002B", "100000003C"}
    share = geo.postal_share(cluster).first()
    assert (share.total, share.matching, share.percent) == (4, 2, 50.0)


def test_missing_anchor_gives_empty_cluster(buildings):
    pts = geo.points(buildings).where(F.col("building_id") != "031415926K")
    assert geo.anchor_cluster(geo.grid_assignment(pts)).count() == 0
    assert geo.postal_share(geo.anchor_cluster(geo.grid_assignment(pts))).count() == 0
    with pytest.raises(ValueError):
        geo.refine_anchor_cluster(pts)


def test_kmeans_assigns_nearest_centre(spark, sf001):
    out = plans.geo_kmeans(spark, sf001)
    rows = out.collect()
    centres = {(r.prediction, r.center_lat, r.center_lon) for r in rows}
    assert len({c[0] for c in centres}) <= 7 and len(centres) == len({c[0] for c in centres})
    lat = [r.latitude_wgs84 for r in rows]
    lon = [r.longitude_wgs84 for r in rows]
    for _, clat, clon in centres:
        assert min(lat) <= clat <= max(lat) and min(lon) <= clon <= max(lon)
    for r in rows[:2000]:
        best = min((r.latitude_wgs84 - c[1]) ** 2 + (r.longitude_wgs84 - c[2]) ** 2 for c in centres)
        own = (r.latitude_wgs84 - r.center_lat) ** 2 + (r.longitude_wgs84 - r.center_lon) ** 2
        assert own <= best + 1e-12
    n_points = geo.located(plans.geo_points(spark, sf001)).count()
    assert len(rows) == n_points


def test_refine_fits_radius(spark, sf001):
    out = plans.geo_refine(spark, sf001)
    rows = out.collect()
    assert any(r.building_id == geo.ANCHOR_ID for r in rows)
    assert len({(r.center_lat, r.center_lon, r.rounds, r.k) for r in rows}) == 1
    r0 = rows[0]
    assert r0.k == max(2, 8 - r0.rounds)
    d = out.select(
        haversine_km(F.col("latitude_wgs84"), F.col("longitude_wgs84"), F.col("center_lat"), F.col("center_lon")).alias("d")
    ).agg(F.max("d")).first()[0]
    assert d <= 3.0


def test_approx_distinct_buildings(spark, sf001):
    b = spark.read.parquet(f"{sf001}/buildings.parquet").where(F.col("postal_code").isNotNull())
    exact = {r.postal_code: r.n for r in b.groupBy("postal_code").agg(F.countDistinct("building_id").alias("n")).collect()}
    got = {r.postal_code: r.n_buildings for r in plans.approx_distinct_buildings(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize(
    "name", ["geo_points", "geo_distance", "geo_distance_as_coded", "geo_anchor_cluster", "geo_radius", "geo_share"]
)
def test_matches_reference_sql(spark, sf001, name):
    got = rows_of(getattr(plans, name)(spark, sf001))
    assert got == duck_rows(sf001, getattr(geo_sql, name.upper() + "_SQL"))


def test_as_coded_variant_nan_and_clamped_haversine(spark):
    from quarry.functions.geo import haversine_km_as_coded

    df = spark.createDataFrame([(0.0, 0.0, 0.0, 240.0), (0.0, 0.0, 0.0, 180.0), (61.0, 23.0, 61.0, 23.01)], "a double, b double, c double, d double")
    cols = [F.col("a"), F.col("b"), F.col("c"), F.col("d")]
    rows = df.select(haversine_km(*cols).alias("h"), haversine_km_as_coded(*cols).alias("c")).collect()
    assert math.isnan(rows[0].c)  # a gap of 240 degrees makes the variant's term negative
    assert rows[1].h == pytest.approx(math.pi * 6378.1, rel=1e-12)  # antipodes stay finite
    assert rows[2].c == pytest.approx(rows[2].h, abs=1e-6)  # the variant agrees at city scale
