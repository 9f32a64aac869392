"""Neighbours and densely built areas of building locations, by a grid of cells in space.

Locations become points on the globe's surface in kilometres, and cells are
cubes. A straight line is never longer than the way along the surface, so
whatever lies within r km of a point is in the cubes that a ball of radius r
touches: at most eight cubes with edges of 2r. Poles and the date line need no
special care.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.geo import EARTH_RADIUS_KM, haversine_km
from quarry.operators.components import connected_components
from quarry.operators.geo import LAT, LON
from quarry.session import checkpointed

#: Half of the globe's circumference: nothing is further away.
FURTHEST_KM = math.pi * EARTH_RADIUS_KM
SPACE = ["_x", "_y", "_z"]
#: Far above the rounding error of a squared distance in space, in square km.
_ROUNDING = 1e-12
NEAR = f"{LAT} double, {LON} double, near array<struct<distance_km:double,neighbour_id:string>>"


def locations(buildings: DataFrame) -> DataFrame:
    """One place per building: its lowest latitude, then longitude, among rows where both are finite numbers."""
    finite = [F.abs(F.col(c)) < float("inf") for c in (LAT, LON)]  # NaN is greater than any number
    place = buildings.where(finite[0] & finite[1]).groupBy("building_id").agg(F.min(F.struct(LAT, LON)).alias("p"))
    return place.select("building_id", "p.*")


def _in_space(points: DataFrame) -> DataFrame:
    """Add the coordinates ``_x, _y, _z`` of each location in kilometres from the globe's centre."""
    lat, lon = F.radians(LAT), F.radians(LON)
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return points.withColumns({name: axis * EARTH_RADIUS_KM for name, axis in zip(SPACE, axes)})


def _cell(edge: float, shift: tuple[float, ...] = (0.0, 0.0, 0.0)) -> Column:
    return F.struct(*[F.floor((F.col(c) + s) / edge).alias(c) for c, s in zip(SPACE, shift)])


def _straight(a: list[str], b: list[str]) -> Column:
    """Square of the straight line between two points in space."""
    x, y, z = [(F.col(p) - F.col(q)) * (F.col(p) - F.col(q)) for p, q in zip(a, b)]
    return x + y + z


def _within(queries: DataFrame, targets: DataFrame, radius: float, few_queries: bool = False) -> DataFrame:
    """Pairs of a query and a target at most ``radius`` km apart, with ``distance_km``; target columns get a ``t_``.

    Both sides have coordinates in space. ``few_queries`` sends the queries to all tasks.
    The straight line between two places is quick to measure and rules out most pairs.
    """
    r = radius * (1 + 1e-9)
    corners = [(a, b, c) for a in (-r, r) for b in (-r, r) for c in (-r, r)]
    touched = queries.withColumn("_cell", F.explode(F.array_distinct(F.array(*[_cell(2 * r, c) for c in corners]))))
    placed = targets.select(*[F.col(c).alias(f"t_{c}") for c in targets.columns], _cell(2 * r).alias("_cell"))
    distance = haversine_km(F.col(LAT), F.col(LON), F.col(f"t_{LAT}"), F.col(f"t_{LON}"))
    pairs = placed.join(F.broadcast(touched) if few_queries else touched, "_cell")
    near = pairs.drop("_cell").where(_straight(SPACE, [f"t_{c}" for c in SPACE]) <= r * r + _ROUNDING)
    return near.withColumn("distance_km", distance).where(F.col("distance_km") <= radius)


def _first_radius(places: DataFrame, wanted: int) -> float:
    """A radius in km that holds about ``wanted`` places where they are densest."""
    densest = places.groupBy(_cell(1.0)).count().agg(F.max("count")).first()[0]
    return math.sqrt(wanted / math.pi / (densest or 1))


def nearest(points: DataFrame, n: int = 3, growth: float = 3.0, few_places: int = 20_000, few_pairs: int = 2_000_000) -> DataFrame:
    """The ``n`` nearest other buildings of every building: (building_id, rank, neighbour_id, distance_km).

    ``points`` is the result of ``locations``. Ties go to the smaller id.
    With ``n`` buildings or fewer, all others are listed.

    Buildings at one place have the same neighbours but for themselves, so each
    place is looked up once, and only its ``n + 1`` smallest ids can be anybody's neighbours. A search within a
    small radius settles the places that have enough neighbours there; the others go on with ``growth``
    times the radius. Up to ``few_places`` waiting places are sent to all tasks, and once they make at most
    ``few_pairs`` pairs with all others, the last round compares these. Each round is checkpointed.
    """
    first_ids = F.row_number().over(Window.partitionBy(LAT, LON).orderBy("building_id"))
    targets = checkpointed(_in_space(points.withColumn("_no", first_ids).where(F.col("_no") <= n + 1).drop("_no")))
    waiting = targets.dropDuplicates([LAT, LON]).drop("building_id")
    n_targets, n_waiting = targets.count(), waiting.count()
    radius, found = _first_radius(waiting, 2 * (n + 1)), targets.sparkSession.createDataFrame([], NEAR)
    by_distance = Window.partitionBy(LAT, LON).orderBy("distance_km", "t_building_id")
    entry = F.struct("distance_km", F.col("t_building_id").alias("neighbour_id"))
    while n_waiting:
        if n_waiting * n_targets <= few_pairs:
            radius = FURTHEST_KM
        near = (
            _within(waiting, targets, radius, few_queries=n_waiting <= few_places)
            .withColumn("_no", F.row_number().over(by_distance))
            .where(F.col("_no") <= n + 1)
            .groupBy(LAT, LON)
            .agg(F.sort_array(F.collect_list(entry)).alias("near"))
        )
        settled = checkpointed(near.where((F.size("near") > n) | (F.lit(radius) >= FURTHEST_KM)))
        found = found.unionByName(settled)
        waiting = checkpointed(waiting.join(settled, [LAT, LON], "left_anti"))
        n_waiting, radius = waiting.count(), min(radius * growth, FURTHEST_KM)
    others = F.slice(F.filter("near", lambda other: other["neighbour_id"] != F.col("building_id")), 1, n)
    return (
        points.join(found, [LAT, LON])
        .select("building_id", F.posexplode(others).alias("at", "other"))
        .select("building_id", (F.col("at") + 1).alias("rank"), "other.neighbour_id", "other.distance_km")
    )


def _gap(a: str, b: str) -> Column:
    """Square of the shortest line between two boxes, whose lowest and highest coordinates start with ``a`` and ``b``."""
    gaps = [F.greatest(F.col(f"{a}min{c}") - F.col(f"{b}max{c}"), F.col(f"{b}min{c}") - F.col(f"{a}max{c}"), F.lit(0.0)) for c in SPACE]
    return sum((gap * gap for gap in gaps), F.lit(0.0))


def _neighbours_apart(cells: DataFrame, reach_km: float) -> DataFrame:
    """Pairs (a, b) of cells in different areas whose boxes are within reach of each other.

    ``cells`` has a node, its area, the place of the node and the box of the cell's cores. Cells are first dealt to
    blocks of space; inside an area, blocks hold nothing else and are left out before any cells are compared.
    """
    # Cells are at most reach_km across, so boxes within reach have nodes within three times that.
    r = 3 * reach_km * (1 + 1e-9)
    corners = [(a, b, c) for a in (-r, r) for b in (-r, r) for c in (-r, r)]
    touched = cells.withColumn("_block", F.explode(F.array_distinct(F.array(*[_cell(2 * r, c) for c in corners]))))
    mixed = touched.groupBy("_block").agg(F.min("area").alias("low"), F.max("area").alias("high")).where("low != high")
    touched = checkpointed(touched.join(mixed.select("_block"), "_block"))
    home = touched.where(F.col("_block") == _cell(2 * r))
    other = home.select("_block", *[F.col(c).alias(f"t_{c}") for c in cells.columns])
    pairs = touched.join(other, "_block").where((F.col("area") < F.col("t_area")) & (_gap("", "t_") <= (reach_km * (1 + 1e-9)) ** 2))
    return pairs.select(F.col("node").alias("a"), F.col("t_node").alias("b"))


def _between_cells(cores: DataFrame, reach_km: float) -> DataFrame:
    """Links (a, b) that join the cells of ``cores`` (node, coordinates) where two cores are close.

    A cell is called by its smallest core. Neighbouring cells are mostly joined by these two alone. Where they
    are too far apart, and no chain of other cells joins the two, the cells' other cores are compared, as far as they are in
    reach of the other cell's bounding box.
    """
    nodes = cores.where("building_id = node")
    joined = checkpointed(
        _within(nodes, nodes.select("node", LAT, LON, *SPACE), reach_km)
        .where("node < t_node")
        .select(F.col("node").alias("a"), F.col("t_node").alias("b"))
    )
    areas = connected_components(joined, "a", "b")
    box = cores.groupBy("node").agg(*[f(c).alias(f"{f.__name__}{c}") for c in SPACE for f in (F.min, F.max)])
    cells = nodes.select("node", *SPACE).join(box, "node").join(areas, "node", "left")
    cells = cells.withColumn("area", F.coalesce("component", "node")).drop("component")
    apart = checkpointed(_neighbours_apart(checkpointed(cells), reach_km))
    sides = []
    for own, other in (("a", "b"), ("b", "a")):
        open_pairs = apart.join(box.withColumnRenamed("node", other), other)
        gaps = [F.greatest(F.col(f"min{c}") - F.col(c), F.col(c) - F.col(f"max{c}"), F.lit(0.0)) for c in SPACE]
        in_reach = sum((gap * gap for gap in gaps), F.lit(0.0)) <= (reach_km * (1 + 1e-9)) ** 2
        members = cores.withColumnRenamed("node", own).join(open_pairs, own).where(in_reach)
        sides.append(members.select("a", "b", F.col(LAT).alias(f"lat_{own}"), F.col(LON).alias(f"lon_{own}")))
    distance = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    closer = sides[0].join(sides[1], ["a", "b"]).where(distance <= reach_km).select("a", "b").distinct()
    return joined.unionByName(closer)


def dense_areas(points: DataFrame, reach_km: float = 0.5, least: int = 10) -> DataFrame:
    """Groups of buildings that lie close together: (building_id, area_id, is_core); others are left out.

    ``points`` is the result of ``locations``. A core has ``least`` buildings, itself included, within
    ``reach_km``. Cores within reach of each other share an area, named after its smallest core; other buildings join
    the area of the nearest core within reach (ties: the smaller id).

    All buildings of a cell less than ``reach_km`` across are cores if it holds ``least`` of them, and share an area. So
    distances are only measured for buildings in emptier cells, however dense a town is.
    """
    edge = reach_km / math.sqrt(3) * (1 - 1e-9)
    placed = _in_space(points).withColumn("_home", _cell(edge))
    full = placed.groupBy("_home").count().where(F.col("count") >= least).select("_home")
    placed = checkpointed(placed.join(full.withColumn("_full", F.lit(True)), "_home", "left"))
    spread = placed.where("_full is null")
    plain = placed.select("building_id", LAT, LON, *SPACE)
    crowded = (
        _within(spread.select(*plain.columns), plain, reach_km).groupBy("building_id").count().where(F.col("count") >= least)
    )
    core_ids = placed.where("_full").select("building_id").unionByName(crowded.select("building_id"))
    cores = placed.join(core_ids, "building_id", "left_semi").drop("_full")
    names = cores.groupBy("_home").agg(F.min("building_id").alias("node"))
    cores = checkpointed(cores.join(names, "_home").drop("_home"))

    areas = connected_components(_between_cells(cores, reach_km), "a", "b")
    named = cores.join(areas, "node", "left").withColumn("area_id", F.coalesce("component", "node"))
    named = checkpointed(named.select(*plain.columns, "area_id"))
    edges = spread.join(named, "building_id", "left_anti").select(*plain.columns)
    nearest_core = F.min(F.struct("distance_km", "t_building_id", "t_area_id"))
    joined = _within(edges, named, reach_km).groupBy("building_id").agg(nearest_core.alias("core"))
    return named.select("building_id", "area_id", F.lit(True).alias("is_core")).unionByName(
        joined.select("building_id", F.col("core.t_area_id").alias("area_id"), F.lit(False).alias("is_core"))
    )
