"""Great-circle distance as native column expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in kilometres used by every distance in this library.
EARTH_RADIUS_KM = 6378.1


def _half_chord(a: Column, radius_km: float) -> Column:
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def haversine_km(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Haversine distance in km between two points given in degrees.

    The haversine term is clamped to [0, 1] so rounding can never produce NaN;
    a NaN coordinate does.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(F.isnan(a), a).otherwise(F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0)))
    return _half_chord(a, radius_km)


def haversine_km_as_coded(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """The original variant: ``sin(d*d/4)`` in place of ``sin(d/2)**2``, unclamped.

    It agrees with the haversine to well under a metre at city scale; for
    some large longitude gaps the term leaves [0, 1] and the result is NaN.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.sin(dphi * dphi / 4) + F.cos(p1) * F.cos(p2) * F.sin(dlmb * dlmb / 4)
    return _half_chord(a, radius_km)
