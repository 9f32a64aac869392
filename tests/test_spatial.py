"""Nearest buildings and dense areas, compared with all pairs of buildings."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.operators import spatial
from quarry.plans import geo as plans
from quarry.sources.tables import BUILDINGS_SCHEMA


def rows_at(places: list[tuple[float, float]]) -> list[tuple]:
    return [(f"{i:09d}A", None, "Main", None, "Town", lat, lon) for i, (lat, lon) in enumerate(places)]


def distances(places: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(places).T
    a = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    return 2 * 6378.1 * np.arcsin(np.sqrt(np.clip(a, 0, 1)))


def check_nearest(found, ids: list[str], places: np.ndarray) -> None:
    got = {(r.building_id, r.rank): (r.neighbour_id, r.distance_km) for r in found.collect()}
    assert len(got) == len(ids) * min(3, len(ids) - 1)
    far, at = distances(places), {name: i for i, name in enumerate(ids)}
    for i, name in enumerate(ids):
        order = sorted((d, ids[j]) for j, d in enumerate(far[i]) if j != i)[:3]
        for rank, (d, other) in enumerate(order, 1):
            neighbour, km = got[name, rank]
            assert km == pytest.approx(d, abs=1e-6) and far[i][at[neighbour]] == pytest.approx(d, abs=1e-6)
            assert neighbour == other or d > 0  # at one place the smaller id comes first


@pytest.fixture(scope="module")
def odd_places() -> np.ndarray:
    """A stack of 30 at one place, a dense town, villages, places across the date line and at a pole."""
    rng = np.random.default_rng(4)
    town = rng.normal([61.45, 23.85], 0.01, (300, 2))
    rows = [np.full((30, 2), 61.5), town, rng.uniform([60, 21], [63, 27], (60, 2)), [[10, 180], [10, -179.999], [90, 0], [90, 77], [-5, 3]]]
    return np.vstack(rows)


@pytest.mark.parametrize("few_pairs", [0, 10**9])
def test_nearest_in_odd_places(spark, odd_places, few_pairs):
    rows = rows_at(odd_places.tolist())
    dirt = [("x", None, "a", None, "b", None, None), ("y", None, "a", None, "b", math.nan, 3.0), ("z", None, "a", None, "b", math.inf, 3.0)]
    higher = (rows[0][0], None, "Other", None, "Town", 62.0, 20.0)
    points = spatial.locations(spark.createDataFrame(rows + rows[:9] + dirt + [higher], BUILDINGS_SCHEMA))
    found = spatial.nearest(points, few_places=few_pairs, few_pairs=few_pairs)
    check_nearest(found, [r[0] for r in rows], odd_places)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_buildings(spark, n):
    points = spatial.locations(spark.createDataFrame(rows_at([(60.0, 20.0 + i) for i in range(n)]), BUILDINGS_SCHEMA))
    assert spatial.nearest(points).count() == n * max(0, n - 1)
    assert spatial.dense_areas(points).count() == 0


def brute_areas(ids: list[str], places: np.ndarray, reach: float, least: int) -> dict[str, tuple[str, bool]]:
    far = distances(places)
    core = (far <= reach).sum(1) >= least
    area = {i: i for i in np.flatnonzero(core)}
    changed = True
    while changed:
        changed = False
        for i in area:
            low = min(area[j] for j in np.flatnonzero((far[i] <= reach) & core))
            changed |= low < area[i]
            area[i] = min(low, area[i])
    found = {ids[i]: (ids[a], True) for i, a in area.items()}
    for i in np.flatnonzero(~core):
        near = [(far[i][j], j) for j in area if far[i][j] <= reach]
        if near:
            found[ids[i]] = (ids[area[min(near)[1]]], False)
    return found


def test_areas_in_odd_places(spark, odd_places):
    rng = np.random.default_rng(8)
    chain = np.column_stack([np.linspace(62, 62.2, 200), np.full(200, 25.0)])  # a long thin area
    halves = np.vstack([rng.normal([62.5, 22], 0.001, (60, 2)), rng.normal([62.5, 22.0112], 0.001, (60, 2))])
    places = np.vstack([odd_places, chain, halves])
    rows = rows_at(places.tolist())
    for reach, least in ((0.5, 10), (0.35, 4)):
        found = spatial.dense_areas(spatial.locations(spark.createDataFrame(rows, BUILDINGS_SCHEMA)), reach, least)
        got = {r.building_id: (r.area_id, r.is_core) for r in found.collect()}
        assert got == brute_areas([r[0] for r in rows], places, reach, least)


def test_whole_table(spark, sf001):
    points = spatial.locations(spark.read.parquet(f"{sf001}/buildings.parquet")).toPandas().sort_values("building_id")
    ids, places = points["building_id"].tolist(), points.iloc[:, 1:].to_numpy()
    check_nearest(plans.nearest_buildings(spark, sf001), ids, places)
    got = {r.building_id: (r.area_id, r.is_core) for r in plans.building_areas(spark, sf001).collect()}
    assert got == brute_areas(ids, places, 0.5, 10)


def test_only_neighbours_in_different_areas_are_compared(spark):
    # Two rows of cells, each one area, 0.3 km apart at one end and drifting away from each other.
    steps = [(f"{side}{i:02d}", side, 0.3 * i, y * (0.3 + 0.1 * i)) for side, y in (("a", 0), ("b", 1)) for i in range(30)]
    rows = [(node, area, x, y, 0.0, *(v for c in (x, y, 0.0) for v in (c, c))) for node, area, x, y in steps]
    box = [f"{end}{c}" for c in spatial.SPACE for end in ("min", "max")]
    cells = spark.createDataFrame(rows, ["node", "area", *spatial.SPACE, *box])
    near = [(a[0], b[0]) for a in steps for b in steps if a[1] < b[1] and math.dist(a[2:], b[2:]) <= 0.5]
    assert sorted(map(tuple, spatial._neighbours_apart(cells, 0.5).collect())) == sorted(near)
    assert spatial._neighbours_apart(cells.where("area = 'a'"), 0.5).count() == 0
