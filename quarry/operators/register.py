"""A register with one record per building, from rows with one address each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.geo import LAT, LON

ADDRESS = ["street", "house_number", "postal_code", "municipality"]


def building_register(buildings: DataFrame) -> DataFrame:
    """One row per building_id: its location, the number of different ones, and its addresses, sorted with NULL first.

    Of several locations the one with the lowest latitude, then longitude, counts. Rows
    where a coordinate is missing or not finite have none, but still give their address.
    """
    finite = (F.abs(F.col(LAT)) < float("inf")) & (F.abs(F.col(LON)) < float("inf"))
    found = buildings.groupBy("building_id").agg(
        F.sort_array(F.collect_set(F.when(finite, F.struct(LAT, LON)))).alias("places"),
        F.sort_array(F.collect_set(F.struct(*ADDRESS))).alias("addresses"),
    )
    place = F.get("places", F.lit(0))
    return found.select(
        "building_id", place[LAT].alias(LAT), place[LON].alias(LON), F.size("places").cast("long").alias("n_locations"), "addresses"
    )
